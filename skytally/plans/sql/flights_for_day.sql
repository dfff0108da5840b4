SELECT CAST(row_number() OVER (ORDER BY s.first_seen DESC, s.callsign) AS INTEGER) AS row_no, s.callsign,
       s.icao_hex, s.airline, s.aircraft_type, s.first_seen, s.last_seen, s.max_altitude, s.distance_nm,
       s.squawk, r.origin_iata, r.destination_iata, r.origin_name, r.destination_name
FROM sightings s LEFT JOIN route_cache r ON r.callsign = s.callsign
WHERE s.date = DATE '2026-03-31'
