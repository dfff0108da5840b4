SELECT callsign, CAST(point_no AS INTEGER) AS point_no, lat, lon, alt, track, gs, time
FROM (SELECT callsign, row_number() OVER (PARTITION BY callsign ORDER BY observed_at, doc_id, seq) AS point_no,
             lat, lon, CASE WHEN NOT on_ground THEN altitude END AS alt, track, gs, observed_at AS time
      FROM accepted
      WHERE observed_at >= TIMESTAMPTZ '2026-03-31 23:59:59+00' - INTERVAL 2 HOUR
        AND observed_at <= TIMESTAMPTZ '2026-03-31 23:59:59+00')
WHERE point_no <= 50
