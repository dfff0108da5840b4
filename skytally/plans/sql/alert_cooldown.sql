, matches AS (
    SELECT o.doc_id, o.seq, r.id AS rule_id, r.type AS rule_type, o.observed_at, o.hex, o.callsign,
           o.aircraft_type, o.squawk, o.altitude, o.on_ground, o.lat, o.lon,
           row_number() OVER (PARTITION BY r.id, o.hex ORDER BY o.observed_at, o.doc_id, o.seq) AS rn
    FROM observations o JOIN alert_rules r ON r.enabled AND (
           (r.type = 'squawk' AND coalesce(trim(o.squawk, E' \t\n\r\x0b\x0c'), '') = r.value)
        OR (r.type = 'callsign' AND contains(upper(o.callsign), upper(r.value)))
        OR (r.type = 'aircraft_type' AND upper(trim(o.aircraft_type, E' \t\n\r\x0b\x0c')) = upper(r.value)))
),
fired AS (
    SELECT rule_id, hex, rn, observed_at FROM matches WHERE rn = 1
    UNION ALL
    SELECT f.rule_id, f.hex, n.rn, n.observed_at
    FROM fired f
    JOIN LATERAL (SELECT min(m.rn) AS rn FROM matches m
                  WHERE m.rule_id = f.rule_id AND m.hex = f.hex
                    AND m.observed_at >= f.observed_at + INTERVAL 30 MINUTE) nx ON nx.rn IS NOT NULL
    JOIN matches n ON n.rule_id = f.rule_id AND n.hex = f.hex AND n.rn = nx.rn
)
SELECT m.doc_id, m.seq, m.rule_id, m.rule_type, m.observed_at, m.hex, m.callsign, m.aircraft_type, m.squawk,
       m.altitude, m.on_ground, m.lat, m.lon
FROM matches m JOIN fired f ON f.rule_id = m.rule_id AND f.hex = m.hex AND f.rn = m.rn
