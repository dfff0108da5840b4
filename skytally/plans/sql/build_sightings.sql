SELECT date, callsign, icao_hex, airline, aircraft_type, first_seen, last_seen, min_altitude,
       max_altitude, distance_nm, squawk, ever_on_ground, altitude_gap,
       distance_gap, first_seq, last_seq
FROM sightings
