SELECT o.doc_id, o.seq, r.id AS rule_id, r.type AS rule_type, o.observed_at, o.hex, o.callsign,
       o.aircraft_type, o.squawk, o.altitude, o.on_ground, o.lat, o.lon
FROM observations o JOIN alert_rules r ON r.enabled AND (
       (r.type = 'squawk' AND coalesce(trim(o.squawk, E' \t\n\r\x0b\x0c'), '') = r.value)
    OR (r.type = 'callsign' AND contains(upper(o.callsign), upper(r.value)))
    OR (r.type = 'aircraft_type' AND upper(trim(o.aircraft_type, E' \t\n\r\x0b\x0c')) = upper(r.value)))
