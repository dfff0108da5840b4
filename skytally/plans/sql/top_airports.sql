, moves AS (
    SELECT r.origin_iata AS code, r.origin_name AS name FROM sightings s JOIN route_cache r ON r.callsign = s.callsign
    WHERE s.date = DATE '2026-03-31' AND r.origin_iata IS NOT NULL
    UNION ALL
    SELECT r.destination_iata, r.destination_name FROM sightings s JOIN route_cache r ON r.callsign = s.callsign
    WHERE s.date = DATE '2026-03-31' AND r.destination_iata IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY movements DESC, code, name NULLS FIRST) AS INTEGER) AS rank, code, name, movements
FROM (SELECT code, name, count(*) AS movements FROM moves GROUP BY 1, 2
      ORDER BY movements DESC, code, name NULLS FIRST LIMIT 10)
