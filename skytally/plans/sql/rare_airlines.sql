SELECT CAST(row_number() OVER (ORDER BY flights, airline) AS INTEGER) AS rank, airline, flights
FROM (SELECT airline, count(*) AS flights FROM sightings WHERE airline IS NOT NULL
      GROUP BY airline HAVING count(*) <= 3 ORDER BY flights, airline LIMIT 5)
