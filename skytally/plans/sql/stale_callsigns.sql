SELECT c.callsign, r.callsign IS NOT NULL AS cached, r.last_updated
FROM (SELECT DISTINCT callsign FROM observations
      WHERE callsign <> '' AND observed_at > TIMESTAMPTZ '2026-03-31 23:59:59+00' - INTERVAL 24 HOUR
        AND observed_at <= TIMESTAMPTZ '2026-03-31 23:59:59+00') c
LEFT JOIN route_cache r ON r.callsign = c.callsign
WHERE r.callsign IS NULL OR r.last_updated <= TIMESTAMPTZ '2026-03-31 23:59:59+00' - INTERVAL 7 DAY
