, top AS (
    SELECT airline FROM sightings WHERE date = DATE '2026-03-31' AND airline IS NOT NULL
    GROUP BY 1 ORDER BY count(*) DESC, airline LIMIT 10
)
SELECT s.airline,
       CAST(row_number() OVER (PARTITION BY s.airline ORDER BY s.first_seen DESC, s.callsign) AS INTEGER) AS row_no,
       s.callsign, s.aircraft_type, s.first_seen, s.distance_nm, r.origin_iata, r.origin_name, r.destination_iata,
       r.destination_name
FROM sightings s JOIN top USING (airline) LEFT JOIN route_cache r ON r.callsign = s.callsign
WHERE s.date = DATE '2026-03-31'
