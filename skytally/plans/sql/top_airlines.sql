SELECT CAST(row_number() OVER (ORDER BY flights DESC, airline) AS INTEGER) AS rank, airline, flights
FROM (SELECT airline, count(*) AS flights FROM sightings
      WHERE date = DATE '2026-03-31' AND airline IS NOT NULL GROUP BY airline
      ORDER BY flights DESC, airline LIMIT 10)
