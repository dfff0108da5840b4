, replies AS (
    SELECT upper(callsign) AS key, reply_id, fetched_at, success,
           CASE WHEN success THEN json_extract_string(body, '$.response.flightroute.origin.iata_code') END AS origin_iata,
           CASE WHEN success THEN json_extract_string(body, '$.response.flightroute.destination.iata_code') END AS destination_iata
    FROM (SELECT *, status = 200 AND coalesce(CASE WHEN json_valid(body) THEN json_type(body, '$.response.flightroute') = 'OBJECT' END, false) AS success
          FROM route_replies)
),
latest AS (
    SELECT * FROM replies QUALIFY row_number() OVER (PARTITION BY key ORDER BY fetched_at DESC, reply_id DESC) = 1
),
known AS (
    SELECT s.callsign, s.date, r.* EXCLUDE (key)
    FROM sightings s LEFT JOIN replies r ON r.key = upper(s.callsign) AND CAST(timezone('Europe/Berlin', r.fetched_at) AS DATE) <= s.date
    QUALIFY row_number() OVER (PARTITION BY s.callsign, s.date ORDER BY r.fetched_at DESC NULLS LAST, r.reply_id DESC) = 1
)
SELECT k.callsign, k.date, k.reply_id, k.fetched_at, k.success, k.origin_iata, k.destination_iata,
       k.origin_iata IS DISTINCT FROM l.origin_iata OR k.destination_iata IS DISTINCT FROM l.destination_iata AS changed_since
FROM known k LEFT JOIN latest l ON l.key = upper(k.callsign)
