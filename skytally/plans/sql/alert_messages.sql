, matches AS (
    SELECT o.doc_id, o.seq, r.id AS rule_id, r.type AS rule_type, o.observed_at, o.hex, o.callsign,
           o.aircraft_type, o.squawk, o.altitude, o.on_ground, o.lat, o.lon,
           row_number() OVER (PARTITION BY r.id, o.hex ORDER BY o.observed_at, o.doc_id, o.seq) AS rn0
    FROM observations o JOIN alert_rules r ON r.enabled AND (
           (r.type = 'squawk' AND coalesce(trim(o.squawk, E' \t\n\r\x0b\x0c'), '') = r.value)
        OR (r.type = 'callsign' AND contains(upper(o.callsign), upper(r.value)))
        OR (r.type = 'aircraft_type' AND upper(trim(o.aircraft_type, E' \t\n\r\x0b\x0c')) = upper(r.value)))
),
open_matches AS (
    SELECT m.*, row_number() OVER (PARTITION BY m.rule_id, m.hex ORDER BY m.observed_at, m.doc_id, m.seq) AS rn
    FROM matches m
    WHERE NOT EXISTS (SELECT 1 FROM alert_history h
                      WHERE h.rule_id = m.rule_id AND h.icao_hex = m.hex
                        AND h.triggered_at > m.observed_at - INTERVAL 30 MINUTE
                        AND h.triggered_at <= m.observed_at)
),
fired AS (
    SELECT rule_id, hex, rn, observed_at FROM open_matches WHERE rn = 1
    UNION ALL
    SELECT f.rule_id, f.hex, n.rn, n.observed_at
    FROM fired f
    JOIN LATERAL (SELECT min(m.rn) AS rn FROM open_matches m
                  WHERE m.rule_id = f.rule_id AND m.hex = f.hex
                    AND m.observed_at >= f.observed_at + INTERVAL 30 MINUTE) nx ON nx.rn IS NOT NULL
    JOIN open_matches n ON n.rule_id = f.rule_id AND n.hex = f.hex AND n.rn = nx.rn
)
SELECT m.doc_id, m.seq, m.rule_id, '🚨 Alert: ' || r.name AS title,
       concat_ws(E'\n',
           'Aircraft: ' || coalesce(trim(json_extract_string(e.a, '$.flight'), E' \t\n\r\x0b\x0c'), 'Unknown')
               || ' (' || coalesce(json_extract_string(e.a, '$.t'), 'Unknown') || ')',
           'ICAO: ' || coalesce(json_extract_string(e.a, '$.hex'), ''),
           CASE WHEN coalesce(json_extract_string(e.a, '$.squawk'), '') <> ''
                THEN 'Squawk: ' || json_extract_string(e.a, '$.squawk') END,
           'Altitude: ' || coalesce(json_extract_string(e.a, '$.alt_baro'), '0') || ' ft',
           '',
           'Triggered: ' || strftime(timezone('Europe/Berlin', m.observed_at), '%H:%M:%S')) AS body
FROM open_matches m JOIN fired f ON f.rule_id = m.rule_id AND f.hex = m.hex AND f.rn = m.rn
JOIN elements e ON e.doc_id = m.doc_id AND e.seq = m.seq
JOIN alert_rules r ON r.id = m.rule_id
