SELECT doc_id, receiver_id, path, file_time,
       CASE WHEN delivery > 1 THEN 'duplicate_path'
            WHEN NOT coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) THEN 'not_json'
            ELSE 'no_aircraft' END AS reason
FROM (SELECT *, row_number() OVER (PARTITION BY path ORDER BY doc_id) AS delivery FROM snapshot_docs)
WHERE delivery > 1
   OR NOT coalesce(CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
                        THEN json_type(body, '$.aircraft') = 'ARRAY' END, false)
