, located AS (
    SELECT a.receiver_id, a.distance_nm,
           CASE WHEN a.distance_nm = 0 THEN 0.0 ELSE
               (degrees(atan2(sin(radians(a.lon - r.lon)) * cos(radians(a.lat)),
                              cos(radians(r.lat)) * sin(radians(a.lat))
                              - sin(radians(r.lat)) * cos(radians(a.lat)) * cos(radians(a.lon - r.lon)))) + 360) % 360
           END AS bearing
    FROM accepted a JOIN receivers r ON r.receiver_id = a.receiver_id
    WHERE a.distance_nm IS NOT NULL
)
SELECT receiver_id, CAST(floor(bearing / 10) * 10 AS INTEGER) AS sector, max(distance_nm) AS max_distance_nm,
       count(*) AS observations
FROM located GROUP BY 1, 2
