SELECT CAST(row_number() OVER (ORDER BY last_seen DESC, callsign) AS INTEGER) AS rank, callsign, icao_hex,
       airline, aircraft_type, last_seen, max_altitude AS altitude, distance_nm, squawk
FROM (SELECT * FROM sightings
      WHERE date = DATE '2026-04-01' AND last_seen > TIMESTAMPTZ '2026-03-31 23:59:59+00' - INTERVAL 5 MINUTE
      ORDER BY last_seen DESC, callsign LIMIT 100)
