, moves AS (
    SELECT r.origin_iata AS code, r.origin_name AS name FROM sightings s JOIN route_cache r ON r.callsign = s.callsign
    WHERE s.date = DATE '2026-03-31' AND r.origin_iata IS NOT NULL
    UNION ALL
    SELECT r.destination_iata, r.destination_name FROM sightings s JOIN route_cache r ON r.callsign = s.callsign
    WHERE s.date = DATE '2026-03-31' AND r.destination_iata IS NOT NULL
),
codes AS (
    SELECT DISTINCT code FROM (SELECT code, name, count(*) AS n FROM moves GROUP BY 1, 2
                               ORDER BY n DESC, code, name NULLS FIRST LIMIT 10)
),
hits AS (
    SELECT c.code, s.*, r.origin_iata, r.origin_name, r.destination_iata, r.destination_name
    FROM sightings s JOIN route_cache r ON r.callsign = s.callsign
    JOIN codes c ON c.code = r.origin_iata OR c.code = r.destination_iata
    WHERE s.date = DATE '2026-03-31'
)
SELECT code, CAST(row_number() OVER (PARTITION BY code ORDER BY first_seen DESC, callsign) AS INTEGER) AS row_no,
       callsign, aircraft_type, first_seen, distance_nm, airline, origin_iata, origin_name, destination_iata,
       destination_name
FROM hits
