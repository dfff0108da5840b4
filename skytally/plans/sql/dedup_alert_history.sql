SELECT rule_id, icao_hex, callsign, aircraft_type, squawk, altitude, lat, lon, triggered_at, sent_push,
       on_ground, count(*) AS copies
FROM alert_history GROUP BY ALL
