SELECT callsign, date, count(DISTINCT hex) AS n_hexes, array_to_string(list_sort(list(DISTINCT hex)), ',') AS hexes,
       count(*) AS observations
FROM accepted GROUP BY 1, 2 HAVING count(DISTINCT hex) > 1
