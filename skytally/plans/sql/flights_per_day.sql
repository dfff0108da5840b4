SELECT date, count(*) AS flights FROM sightings
WHERE date >= DATE '2026-04-01' - INTERVAL 14 DAY GROUP BY date
