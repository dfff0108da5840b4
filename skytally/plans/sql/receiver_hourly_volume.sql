SELECT d.receiver_id, date_trunc('hour', d.observed_at) AS hour_start, count(*) AS snapshots,
       CAST(sum(d.n_aircraft) AS BIGINT) AS entries, CAST(sum(coalesce(a.n, 0)) AS BIGINT) AS accepted
FROM docs d
LEFT JOIN (SELECT doc_id, count(*) AS n FROM observations
           WHERE callsign <> '' AND coalesce(lat <> 0 AND lon <> 0, false) GROUP BY doc_id) a ON a.doc_id = d.doc_id
WHERE d.valid GROUP BY 1, 2
