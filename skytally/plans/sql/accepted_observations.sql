SELECT doc_id, seq, receiver_id, observed_at, date, hex, callsign, airline, aircraft_type, squawk,
       altitude, on_ground, lat, lon, track, gs, distance_nm
FROM accepted
