SELECT path, count(*) AS deliveries, min(doc_id) AS first_doc_id, max(doc_id) AS last_doc_id,
       min(file_time) AS first_arrival, max(file_time) AS last_arrival,
       count(DISTINCT body) = 1 AS same_body
FROM snapshot_docs GROUP BY path HAVING count(*) > 1
