, pairs AS (
    SELECT a.hex AS hex_a, b.hex AS hex_b, a.date, a.receiver_id, a.observed_at, abs(a.altitude - b.altitude) AS apart,
           2 * 3440.065 * asin(sqrt(least(1.0, pow(sin(radians(b.lat - a.lat) / 2), 2) + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS distance
    FROM accepted a JOIN accepted b ON a.doc_id = b.doc_id AND a.hex < b.hex
    WHERE a.hex <> '' AND abs(a.altitude - b.altitude) < 1000
)
SELECT hex_a, hex_b, date, count(*) AS pairs, count(DISTINCT receiver_id) AS receivers, min(observed_at) AS first_at,
       max(observed_at) AS last_at, min(distance) AS min_distance_nm, min(apart) AS min_vertical_ft
FROM pairs WHERE distance < 5 GROUP BY hex_a, hex_b, date
