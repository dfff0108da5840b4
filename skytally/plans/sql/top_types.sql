SELECT CAST(row_number() OVER (ORDER BY flights DESC, aircraft_type) AS INTEGER) AS rank, aircraft_type, flights
FROM (SELECT aircraft_type, count(*) AS flights FROM sightings
      WHERE date = DATE '2026-03-31' AND aircraft_type <> '' GROUP BY aircraft_type
      ORDER BY flights DESC, aircraft_type LIMIT 10)
