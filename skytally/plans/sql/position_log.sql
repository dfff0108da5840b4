SELECT callsign, hex AS icao_hex, lat, lon, CASE WHEN NOT on_ground THEN altitude END AS altitude, on_ground,
       track, gs AS ground_speed, observed_at AS timestamp, doc_id AS seq, seq AS pos
FROM accepted
