, stale AS (
SELECT c.callsign, r.callsign IS NOT NULL AS cached, r.last_updated
FROM (SELECT DISTINCT callsign FROM observations
      WHERE callsign <> '' AND observed_at > TIMESTAMPTZ '2026-03-31 23:59:59+00' - INTERVAL 24 HOUR
        AND observed_at <= TIMESTAMPTZ '2026-03-31 23:59:59+00') c
LEFT JOIN route_cache r ON r.callsign = c.callsign
WHERE r.callsign IS NULL OR r.last_updated <= TIMESTAMPTZ '2026-03-31 23:59:59+00' - INTERVAL 7 DAY
)
, latest AS (
    SELECT upper(callsign) AS key, reply_id,
           row_number() OVER (PARTITION BY upper(callsign) ORDER BY fetched_at DESC, reply_id DESC) AS k
    FROM route_replies WHERE fetched_at <= TIMESTAMPTZ '2026-03-31 23:59:59+00'
),
fetched AS (
    SELECT s.callsign, l.reply_id, r.status, r.body
    FROM stale s LEFT JOIN latest l ON l.key = upper(s.callsign) AND l.k = 1
    LEFT JOIN route_replies r ON r.reply_id = l.reply_id
)
SELECT callsign, reply_id, status, body FROM fetched
