SELECT count(*) AS total,
       count(*) FILTER (WHERE triggered_at > TIMESTAMPTZ '2026-03-31 23:59:59+00' - INTERVAL 24 HOUR
                          AND triggered_at <= TIMESTAMPTZ '2026-03-31 23:59:59+00') AS last_24h
FROM alert_history
