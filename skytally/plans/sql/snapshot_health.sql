SELECT d.doc_id, d.receiver_id, d.is_json, d.valid AS has_aircraft, d.n_aircraft,
       CAST(coalesce(e.n, 0) AS INTEGER) AS n_accepted, d.valid AS healthy
FROM docs d
LEFT JOIN (SELECT doc_id, count(*) AS n FROM observations
           WHERE callsign <> '' AND coalesce(lat <> 0 AND lon <> 0, false)
           GROUP BY doc_id) e ON e.doc_id = d.doc_id
