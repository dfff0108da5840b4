, win AS (
    SELECT airline, date_trunc('hour', timezone('Europe/Berlin', first_seen)) AS hour_start FROM sightings
    WHERE airline IS NOT NULL AND first_seen >= TIMESTAMPTZ '2026-03-31 23:59:59+00' - INTERVAL 24 HOUR
),
top AS (
    SELECT airline, CAST(row_number() OVER (ORDER BY count(*) DESC, airline) AS INTEGER) AS rank
    FROM win GROUP BY airline ORDER BY count(*) DESC, airline LIMIT 7
),
axis AS (
    SELECT date_trunc('hour', timezone('Europe/Berlin', TIMESTAMPTZ '2026-03-31 23:59:59+00')) - i * INTERVAL 1 HOUR AS hour_start
    FROM range(24) AS t(i)
)
SELECT t.rank, t.airline, a.hour_start, count(w.airline) AS flights
FROM top t CROSS JOIN axis a LEFT JOIN win w ON w.airline = t.airline AND w.hour_start = a.hour_start
GROUP BY 1, 2, 3
