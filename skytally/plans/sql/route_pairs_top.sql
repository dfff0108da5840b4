SELECT CAST(row_number() OVER (ORDER BY flights DESC, origin_iata, destination_iata) AS INTEGER) AS rank,
       origin_iata, destination_iata, flights
FROM (SELECT r.origin_iata, r.destination_iata, count(*) AS flights
      FROM sightings s JOIN route_cache r ON r.callsign = s.callsign
      WHERE s.date = DATE '2026-03-31' AND r.origin_iata IS NOT NULL AND r.destination_iata IS NOT NULL
      GROUP BY 1, 2 ORDER BY flights DESC, origin_iata, destination_iata LIMIT 10)
