, win AS (
    SELECT aircraft_type, date_trunc('hour', timezone('Europe/Berlin', first_seen)) AS hour_start FROM sightings
    WHERE aircraft_type <> '' AND first_seen >= TIMESTAMPTZ '2026-03-31 23:59:59+00' - INTERVAL 24 HOUR
),
top AS (
    SELECT aircraft_type, CAST(row_number() OVER (ORDER BY count(*) DESC, aircraft_type) AS INTEGER) AS rank
    FROM win GROUP BY aircraft_type ORDER BY count(*) DESC, aircraft_type LIMIT 7
),
axis AS (
    SELECT date_trunc('hour', timezone('Europe/Berlin', TIMESTAMPTZ '2026-03-31 23:59:59+00')) - i * INTERVAL 1 HOUR AS hour_start
    FROM range(24) AS t(i)
)
SELECT t.rank, t.aircraft_type, a.hour_start, count(w.aircraft_type) AS flights
FROM top t CROSS JOIN axis a LEFT JOIN win w ON w.aircraft_type = t.aircraft_type AND w.hour_start = a.hour_start
GROUP BY 1, 2, 3
