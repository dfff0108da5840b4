, seen AS (
    SELECT a.callsign, a.date, r.*,
           2 * 3440.065 * asin(sqrt(least(1.0, pow(sin(radians(lat - origin_lat) / 2), 2) + cos(radians(origin_lat)) * cos(radians(lat)) * pow(sin(radians(lon - origin_lon) / 2), 2))))
           + 2 * 3440.065 * asin(sqrt(least(1.0, pow(sin(radians(destination_lat - lat) / 2), 2) + cos(radians(lat)) * cos(radians(destination_lat)) * pow(sin(radians(destination_lon - lon) / 2), 2)))) AS via,
           2 * 3440.065 * asin(sqrt(least(1.0, pow(sin(radians(destination_lat - origin_lat) / 2), 2) + cos(radians(origin_lat)) * cos(radians(destination_lat)) * pow(sin(radians(destination_lon - origin_lon) / 2), 2)))) AS direct
    FROM accepted a JOIN (SELECT * EXCLUDE (last_updated) FROM route_cache) r ON a.callsign = r.callsign
    WHERE api_success AND origin_lat IS NOT NULL AND origin_lon IS NOT NULL
          AND destination_lat IS NOT NULL AND destination_lon IS NOT NULL
)
SELECT callsign, date, any_value(origin_iata) AS origin_iata, any_value(destination_iata) AS destination_iata,
       count(*) AS observations, any_value(direct) AS route_nm, min(via) AS via_nm,
       CASE WHEN any_value(direct) > 0 THEN min(via) / any_value(direct) END AS detour
FROM seen GROUP BY callsign, date
