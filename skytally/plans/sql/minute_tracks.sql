, seen AS (
    SELECT hex, callsign, CAST(floor(epoch(observed_at)) AS BIGINT) AS t, lat, lon, CAST(altitude AS DOUBLE) AS altitude FROM accepted
    QUALIFY row_number() OVER (PARTITION BY hex, callsign, floor(epoch(observed_at)) ORDER BY doc_id, seq) = 1
),
pairs AS (
    SELECT *, lead(t) OVER o AS t1, lead(lat) OVER o AS lat1, lead(lon) OVER o AS lon1, lead(altitude) OVER o AS altitude1
    FROM seen WINDOW o AS (PARTITION BY hex, callsign ORDER BY t)
),
ways AS (
    SELECT *, CASE WHEN lon1 - lon > 180 THEN lon1 - lon - 360 WHEN lon1 - lon <= -180 THEN lon1 - lon + 360 ELSE lon1 - lon END AS east,
           unnest(range((t // 60 + 1) * 60, t1, 60)) AS m
    FROM pairs WHERE t1 - t <= 1800
),
places AS (
    SELECT hex, callsign, t AS m, lat, lon, altitude, 0 AS span_seconds FROM seen WHERE t % 60 = 0
    UNION ALL
    SELECT hex, callsign, m, lat + (lat1 - lat) * (m - t) / (t1 - t), lon + east * (m - t) / (t1 - t),
           altitude + (altitude1 - altitude) * (m - t) / (t1 - t), t1 - t
    FROM ways
)
SELECT hex AS icao_hex, callsign, to_timestamp(m) AS minute, lat,
       CASE WHEN lon >= 180 THEN lon - 360 WHEN lon < -180 THEN lon + 360 ELSE lon END AS lon,
       altitude, CAST(span_seconds AS BIGINT) AS span_seconds
FROM places
