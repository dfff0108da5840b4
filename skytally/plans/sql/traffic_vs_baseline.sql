, prof AS (
    SELECT CAST(h.hour AS INTEGER) AS hour, coalesce(a.actual, 0) AS actual, coalesce(b.avg_flights, 0.0) AS expected
    FROM range(24) AS h(hour)
    LEFT JOIN (SELECT hour(timezone('Europe/Berlin', first_seen)) AS hour, count(*) AS actual
               FROM sightings WHERE date = DATE '2026-03-31' GROUP BY 1) a ON a.hour = h.hour
    LEFT JOIN (SELECT hour(timezone('Europe/Berlin', first_seen)) AS hour,
                      round(count(*) / count(DISTINCT date), 1) AS avg_flights
               FROM sightings WHERE date < DATE '2026-04-01' GROUP BY 1) b ON b.hour = h.hour
)
SELECT hour, actual, expected, actual - expected AS difference,
       CASE WHEN expected <> 0 THEN actual / expected END AS ratio, actual > expected AS above
FROM prof
