SELECT CAST(row_number() OVER (ORDER BY triggered_at DESC, rule_id NULLS FIRST, icao_hex NULLS FIRST,
            callsign NULLS FIRST, aircraft_type NULLS FIRST, squawk NULLS FIRST, altitude NULLS FIRST,
            lat NULLS FIRST, lon NULLS FIRST, sent_push NULLS FIRST) AS INTEGER) AS row_no,
       rule_id, rule_name, icao_hex, callsign, aircraft_type, squawk, altitude, lat, lon, triggered_at, sent_push
FROM (SELECT h.*, r.name AS rule_name FROM alert_history h JOIN alert_rules r ON r.id = h.rule_id
      ORDER BY h.triggered_at DESC, h.rule_id NULLS FIRST, h.icao_hex NULLS FIRST, h.callsign NULLS FIRST,
               h.aircraft_type NULLS FIRST, h.squawk NULLS FIRST, h.altitude NULLS FIRST, h.lat NULLS FIRST,
               h.lon NULLS FIRST, h.sent_push NULLS FIRST
      LIMIT 50)
