SELECT receiver_id, outage_start, outage_end, date_diff('second', outage_start, outage_end) AS seconds
FROM (SELECT receiver_id, observed_at AS outage_end,
             lag(observed_at) OVER (PARTITION BY receiver_id ORDER BY observed_at) AS outage_start
      FROM docs WHERE valid)
WHERE outage_end > outage_start + INTERVAL 10 MINUTE
