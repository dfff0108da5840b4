SELECT CAST(row_number() OVER (ORDER BY flights, aircraft_type) AS INTEGER) AS rank, aircraft_type, flights,
       array_to_string(list_sort(callsigns), ', ') AS callsigns
FROM (SELECT aircraft_type, count(*) AS flights, list(callsign) AS callsigns FROM sightings
      WHERE aircraft_type <> '' GROUP BY aircraft_type HAVING count(*) <= 3
      ORDER BY flights, aircraft_type LIMIT 5)
