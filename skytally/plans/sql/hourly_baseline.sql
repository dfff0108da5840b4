SELECT CAST(h.hour AS INTEGER) AS hour, coalesce(b.avg_flights, 0.0) AS avg_flights
FROM range(24) AS h(hour)
LEFT JOIN (SELECT hour(timezone('Europe/Berlin', first_seen)) AS hour,
                  round(count(*) / count(DISTINCT date), 1) AS avg_flights
           FROM sightings WHERE date < DATE '2026-04-01' GROUP BY 1) b ON b.hour = h.hour
