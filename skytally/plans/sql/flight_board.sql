, flights AS (
    SELECT CAST(row_number() OVER (ORDER BY s.first_seen DESC, s.callsign) AS INTEGER) AS row_no, s.*,
           r.origin_iata, r.destination_iata
    FROM sightings s LEFT JOIN route_cache r ON r.callsign = s.callsign
    WHERE s.date = DATE '2026-03-31'
),
board AS (
    SELECT callsign, row_no,
           CASE WHEN coalesce(airline, '') = '' THEN '-' ELSE airline END AS airline_text,
           CASE WHEN coalesce(aircraft_type, '') = '' THEN '-' ELSE aircraft_type END AS type_text,
           CASE WHEN coalesce(origin_iata, '') <> '' AND coalesce(destination_iata, '') <> ''
                THEN origin_iata || ' → ' || destination_iata ELSE '-' END AS route,
           strftime(timezone('Europe/Berlin', first_seen), '%H:%M') AS first_time,
           strftime(timezone('Europe/Berlin', last_seen), '%H:%M') AS last_time,
           CASE WHEN coalesce(max_altitude, 0) = 0 THEN '-' ELSE CAST(max_altitude AS VARCHAR) END AS altitude,
           CASE WHEN coalesce(distance_nm, 0) = 0 THEN '-'
                ELSE CAST(CAST(round(distance_nm, 1) AS DECIMAL(20, 1)) AS VARCHAR) END AS distance,
           CASE WHEN coalesce(squawk, '') = '' THEN '-' ELSE squawk END AS squawk_text
    FROM flights
)
SELECT * FROM board
