, moves AS (
    SELECT s.date, r.origin_iata AS code, 'origin' AS role FROM sightings s JOIN route_cache r USING (callsign)
    WHERE r.origin_iata IS NOT NULL
    UNION ALL
    SELECT s.date, r.destination_iata, 'destination' FROM sightings s JOIN route_cache r USING (callsign)
    WHERE r.destination_iata IS NOT NULL
)
SELECT code, date, count(*) AS movements, count(*) FILTER (WHERE role = 'origin') AS departures,
       count(*) FILTER (WHERE role = 'destination') AS arrivals
FROM moves GROUP BY 1, 2
