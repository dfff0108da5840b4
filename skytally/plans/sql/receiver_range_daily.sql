SELECT receiver_id, date, count(*) AS observations, count(DISTINCT hex) AS aircraft,
       count(DISTINCT callsign) AS callsigns, max(distance_nm) AS max_distance_nm
FROM accepted GROUP BY 1, 2
