, far AS (
    SELECT o.doc_id, o.seq, o.receiver_id, o.hex, o.callsign, o.observed_at,
           2 * 3440.065 * atan2(sqrt(least(1.0, hv)), sqrt(1 - least(1.0, hv))) AS distance_nm
    FROM observations o
    JOIN receivers r ON r.receiver_id = o.receiver_id AND r.lat <> 0 AND r.lon <> 0
    CROSS JOIN LATERAL (SELECT
        pow(sin(radians(o.lat - r.lat) / 2), 2)
        + cos(radians(r.lat)) * cos(radians(o.lat)) * pow(sin(radians(o.lon - r.lon) / 2), 2) AS hv)
    WHERE o.lat <> 0 AND o.lon <> 0
      AND CAST(timezone('Europe/Berlin', o.observed_at) AS TIME) >= TIME '06:00:00'
      AND CAST(timezone('Europe/Berlin', o.observed_at) AS TIME) < TIME '22:00:00'
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY hex ORDER BY observed_at, doc_id, seq) AS rn FROM far WHERE distance_nm > 200
),
fired AS (
    SELECT hex, rn, observed_at FROM numbered WHERE rn = 1
    UNION ALL
    SELECT f.hex, n.rn, n.observed_at
    FROM fired f
    JOIN LATERAL (SELECT min(m.rn) AS rn FROM numbered m
                  WHERE m.hex = f.hex AND m.observed_at >= f.observed_at + INTERVAL 30 MINUTE) nx ON nx.rn IS NOT NULL
    JOIN numbered n ON n.hex = f.hex AND n.rn = nx.rn
)
SELECT n.doc_id, n.seq, n.receiver_id, n.hex, n.callsign, n.observed_at AS triggered_at, n.distance_nm
FROM numbered n JOIN fired f ON f.hex = n.hex AND f.rn = n.rn
