SELECT CAST(row_number() OVER (ORDER BY date DESC) AS INTEGER) AS rank, date, count(*) AS n_flights
FROM sightings GROUP BY date
