SELECT date, hex, callsign, trim(squawk, E' \t\n\r\x0b\x0c') AS code, min(observed_at) AS first_seen,
       max(observed_at) AS last_seen, count(*) AS n_observations, count(DISTINCT receiver_id) AS receivers
FROM observations
WHERE trim(squawk, E' \t\n\r\x0b\x0c') IN ('7500', '7600', '7700')
GROUP BY 1, 2, 3, 4
