SELECT airline, date, count(*) AS flights, min(s) AS min_seconds,
       list_sort(list(s))[CAST(ceil(count(*) / 4.0) AS INT)] AS p25_seconds,
       list_sort(list(s))[CAST(ceil(count(*) / 2.0) AS INT)] AS p50_seconds,
       list_sort(list(s))[CAST(ceil(count(*) * 3 / 4.0) AS INT)] AS p75_seconds,
       max(s) AS max_seconds, avg(s) AS avg_seconds
FROM (SELECT *, date_diff('second', first_seen, last_seen) AS s FROM sightings WHERE airline IS NOT NULL)
GROUP BY airline, date
