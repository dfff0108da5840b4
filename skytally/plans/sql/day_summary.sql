SELECT DATE '2026-03-31' AS day, count(*) AS total_flights,
       coalesce(round(max(distance_nm), 1), 0.0) AS max_distance_nm
FROM sightings WHERE date = DATE '2026-03-31'
