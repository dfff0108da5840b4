, steps AS (
    SELECT *, lag(observed_at) OVER o AS t0, lag(lat) OVER o AS lat0, lag(lon) OVER o AS lon0 FROM accepted
    WINDOW o AS (PARTITION BY hex, callsign ORDER BY observed_at, doc_id, seq)
),
numbered AS (
    SELECT *, t0 IS NULL OR observed_at > t0 + INTERVAL 30 MINUTE AS fresh,
           count(*) FILTER (t0 IS NULL OR observed_at > t0 + INTERVAL 30 MINUTE)
               OVER (PARTITION BY hex, callsign ORDER BY observed_at, doc_id, seq) AS leg_no
    FROM steps
)
SELECT hex AS icao_hex, callsign, CAST(leg_no AS INTEGER) AS leg_no,
       CAST(timezone('Europe/Berlin', min(observed_at)) AS DATE) AS date,
       min(observed_at) AS first_seen, max(observed_at) AS last_seen,
       arg_min(lat, (observed_at, doc_id, seq)) AS start_lat, arg_min(lon, (observed_at, doc_id, seq)) AS start_lon,
       arg_max(lat, (observed_at, doc_id, seq)) AS end_lat, arg_max(lon, (observed_at, doc_id, seq)) AS end_lon,
       count(*) AS observations, count(DISTINCT receiver_id) AS receivers, max(altitude) AS max_altitude,
       coalesce(sum(2 * 3440.065 * asin(sqrt(least(1.0, pow(sin(radians(lat - lat0) / 2), 2) + cos(radians(lat0)) * cos(radians(lat)) * pow(sin(radians(lon - lon0) / 2), 2))))) FILTER (NOT fresh), 0) AS flown_nm
FROM numbered GROUP BY hex, callsign, leg_no
