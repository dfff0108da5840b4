SELECT icao_hex, count(*) AS flights, count(DISTINCT date) AS days, count(DISTINCT callsign) AS callsigns,
       min(first_seen) AS first_seen, max(last_seen) AS last_seen
FROM sightings GROUP BY icao_hex
