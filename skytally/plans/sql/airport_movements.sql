SELECT s.callsign, 'origin' AS role, r.origin_iata AS code, r.origin_name AS name
FROM sightings s JOIN route_cache r ON r.callsign = s.callsign
WHERE s.date = DATE '2026-03-31' AND r.origin_iata IS NOT NULL
UNION ALL
SELECT s.callsign, 'destination', r.destination_iata, r.destination_name
FROM sightings s JOIN route_cache r ON r.callsign = s.callsign
WHERE s.date = DATE '2026-03-31' AND r.destination_iata IS NOT NULL
