SELECT r.type, count(*) AS alerts FROM alert_history h JOIN alert_rules r ON r.id = h.rule_id GROUP BY r.type
