SELECT airline, date, flights, flights / day_total AS share
FROM (SELECT airline, date, count(*) AS flights,
             (SELECT count(*) FROM sightings t WHERE t.date = s.date) AS day_total
      FROM sightings s WHERE airline IS NOT NULL GROUP BY 1, 2)
