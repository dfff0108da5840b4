SELECT callsign,
       CASE WHEN length(callsign) >= 3 THEN trim(substr(callsign, 1, 3), E' \t\n\r\x0b\x0c') END AS airline,
       count(*) AS n_observations
FROM observations WHERE callsign <> '' GROUP BY callsign
