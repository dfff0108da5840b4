SELECT count(*) AS total_flights, count(DISTINCT date) AS days,
       coalesce(round(count(*) / nullif(count(DISTINCT date), 0), 1), 0.0) AS avg_per_day,
       min(date) AS first_date, max(date) AS last_date
FROM sightings
