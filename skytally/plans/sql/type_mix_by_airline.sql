SELECT airline, aircraft_type, flights, flights / sum(flights) OVER (PARTITION BY airline) AS share
FROM (SELECT airline, aircraft_type, count(*) AS flights FROM sightings
      WHERE airline IS NOT NULL AND coalesce(aircraft_type, '') <> '' GROUP BY 1, 2)
