SELECT rule_id, CAST(timezone('Europe/Berlin', triggered_at) AS DATE) AS date, count(*) AS alerts,
       count(DISTINCT icao_hex) AS aircraft, count(*) FILTER (WHERE sent_push) AS pushed,
       count(*) FILTER (WHERE sent_push) / count(*) AS push_share
FROM alert_history GROUP BY 1, 2
