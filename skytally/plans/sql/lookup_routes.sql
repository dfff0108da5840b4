, stale AS (
SELECT c.callsign, r.callsign IS NOT NULL AS cached, r.last_updated
FROM (SELECT DISTINCT callsign FROM observations
      WHERE callsign <> '' AND observed_at > TIMESTAMPTZ '2026-03-31 23:59:59+00' - INTERVAL 24 HOUR
        AND observed_at <= TIMESTAMPTZ '2026-03-31 23:59:59+00') c
LEFT JOIN route_cache r ON r.callsign = c.callsign
WHERE r.callsign IS NULL OR r.last_updated <= TIMESTAMPTZ '2026-03-31 23:59:59+00' - INTERVAL 7 DAY
)
, latest AS (
    SELECT upper(callsign) AS key, reply_id,
           row_number() OVER (PARTITION BY upper(callsign) ORDER BY fetched_at DESC, reply_id DESC) AS k
    FROM route_replies WHERE fetched_at <= TIMESTAMPTZ '2026-03-31 23:59:59+00'
),
fetched AS (
    SELECT s.callsign, l.reply_id, r.status, r.body
    FROM stale s LEFT JOIN latest l ON l.key = upper(s.callsign) AND l.k = 1
    LEFT JOIN route_replies r ON r.reply_id = l.reply_id
)
, refreshed AS (
    SELECT callsign, CASE WHEN ok THEN origin_iata END AS origin_iata, CASE WHEN ok THEN origin_icao END AS origin_icao, CASE WHEN ok THEN origin_name END AS origin_name, CASE WHEN ok THEN origin_country END AS origin_country, CASE WHEN ok THEN origin_lat END AS origin_lat, CASE WHEN ok THEN origin_lon END AS origin_lon, CASE WHEN ok THEN destination_iata END AS destination_iata, CASE WHEN ok THEN destination_icao END AS destination_icao, CASE WHEN ok THEN destination_name END AS destination_name, CASE WHEN ok THEN destination_country END AS destination_country, CASE WHEN ok THEN destination_lat END AS destination_lat, CASE WHEN ok THEN destination_lon END AS destination_lon,
           TIMESTAMPTZ '2026-03-31 23:59:59+00' AS last_updated, ok AS api_success
    FROM (SELECT f.callsign,
                 coalesce(f.status = 200 AND CASE WHEN json_valid(f.body) THEN json_type(f.body, '$.response.flightroute') = 'OBJECT' END, false) AS ok,
                 json_extract_string(CASE WHEN json_valid(f.body) THEN f.body END, '$.response.flightroute.origin.iata_code') AS origin_iata,
                 json_extract_string(CASE WHEN json_valid(f.body) THEN f.body END, '$.response.flightroute.origin.icao_code') AS origin_icao,
                 json_extract_string(CASE WHEN json_valid(f.body) THEN f.body END, '$.response.flightroute.origin.name') AS origin_name,
                 json_extract_string(CASE WHEN json_valid(f.body) THEN f.body END, '$.response.flightroute.origin.country_iso_name') AS origin_country,
                 CAST(json_extract(CASE WHEN json_valid(f.body) THEN f.body END, '$.response.flightroute.origin.latitude') AS DOUBLE) AS origin_lat,
                 CAST(json_extract(CASE WHEN json_valid(f.body) THEN f.body END, '$.response.flightroute.origin.longitude') AS DOUBLE) AS origin_lon,
                 json_extract_string(CASE WHEN json_valid(f.body) THEN f.body END, '$.response.flightroute.destination.iata_code') AS destination_iata,
                 json_extract_string(CASE WHEN json_valid(f.body) THEN f.body END, '$.response.flightroute.destination.icao_code') AS destination_icao,
                 json_extract_string(CASE WHEN json_valid(f.body) THEN f.body END, '$.response.flightroute.destination.name') AS destination_name,
                 json_extract_string(CASE WHEN json_valid(f.body) THEN f.body END, '$.response.flightroute.destination.country_iso_name') AS destination_country,
                 CAST(json_extract(CASE WHEN json_valid(f.body) THEN f.body END, '$.response.flightroute.destination.latitude') AS DOUBLE) AS destination_lat,
                 CAST(json_extract(CASE WHEN json_valid(f.body) THEN f.body END, '$.response.flightroute.destination.longitude') AS DOUBLE) AS destination_lon
          FROM fetched f)
),
cache_after AS (
    SELECT * FROM refreshed
    UNION ALL
    SELECT c.* FROM route_cache c WHERE c.callsign NOT IN (SELECT callsign FROM refreshed)
)
SELECT c.callsign, c.origin_iata, c.origin_icao, c.origin_name, c.origin_country, c.origin_lat, c.origin_lon, c.destination_iata, c.destination_icao, c.destination_name, c.destination_country, c.destination_lat, c.destination_lon
FROM (SELECT DISTINCT callsign FROM observations
      WHERE callsign <> '' AND observed_at > TIMESTAMPTZ '2026-03-31 23:59:59+00' - INTERVAL 24 HOUR
        AND observed_at <= TIMESTAMPTZ '2026-03-31 23:59:59+00') k
JOIN cache_after c ON c.callsign = k.callsign
WHERE c.api_success
