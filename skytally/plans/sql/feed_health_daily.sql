WITH every AS (
    SELECT d.*, row_number() OVER (PARTITION BY path ORDER BY doc_id) > 1 AS is_repeat,
           coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS is_json,
           coalesce(CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
                         THEN json_type(body, '$.aircraft') = 'ARRAY' END, false) AS valid
    FROM snapshot_docs d
),
clocked AS (
    SELECT *, coalesce(CASE WHEN valid THEN json_type(body, '$.now') IN ('DOUBLE', 'BIGINT', 'UBIGINT') END, false) AS has_now,
           CASE WHEN valid THEN json_array_length(body, '$.aircraft') ELSE 0 END AS n_aircraft
    FROM every
),
dated AS (
    SELECT *, CASE WHEN has_now THEN to_timestamp(floor(CAST(json_extract(body, '$.now') AS DOUBLE)))
                   ELSE date_trunc('second', file_time) END AS observed_at
    FROM clocked
)
SELECT receiver_id, CAST(timezone('Europe/Berlin', observed_at) AS DATE) AS date, count(*) AS deliveries,
       count(*) FILTER (WHERE is_repeat) AS repeats,
       count(*) FILTER (WHERE NOT is_repeat AND NOT valid) AS invalid,
       count(*) FILTER (WHERE NOT is_repeat AND has_now AND file_time > observed_at + INTERVAL 10 MINUTE) AS late,
       CAST(coalesce(sum(n_aircraft) FILTER (WHERE NOT is_repeat AND valid), 0) AS BIGINT) AS aircraft,
       sum(n_aircraft) FILTER (WHERE NOT is_repeat AND valid) / nullif(count(*) FILTER (WHERE NOT is_repeat AND valid), 0) AS avg_aircraft
FROM dated GROUP BY 1, 2
