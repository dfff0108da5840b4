, top AS (
    SELECT aircraft_type FROM sightings WHERE date = DATE '2026-03-31' AND aircraft_type <> ''
    GROUP BY 1 ORDER BY count(*) DESC, aircraft_type LIMIT 10
)
SELECT s.aircraft_type,
       CAST(row_number() OVER (PARTITION BY s.aircraft_type ORDER BY s.first_seen DESC, s.callsign) AS INTEGER) AS row_no,
       s.callsign, s.first_seen, s.distance_nm, s.airline, r.origin_iata, r.origin_name, r.destination_iata,
       r.destination_name
FROM sightings s JOIN top USING (aircraft_type) LEFT JOIN route_cache r ON r.callsign = s.callsign
WHERE s.date = DATE '2026-03-31'
