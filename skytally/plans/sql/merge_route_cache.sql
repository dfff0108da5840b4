WITH parsed AS (
    SELECT *, status = 200 AND coalesce(CASE WHEN json_valid(body) THEN json_type(body, '$.response.flightroute') = 'OBJECT' END, false) AS success
    FROM route_replies
)
, replies AS (
SELECT reply_id, callsign, fetched_at, status, success,
       CASE WHEN success THEN json_extract_string(body, '$.response.flightroute.origin.iata_code') END AS origin_iata,
       CASE WHEN success THEN json_extract_string(body, '$.response.flightroute.origin.icao_code') END AS origin_icao,
       CASE WHEN success THEN json_extract_string(body, '$.response.flightroute.origin.name') END AS origin_name,
       CASE WHEN success THEN json_extract_string(body, '$.response.flightroute.origin.country_iso_name') END AS origin_country,
       CASE WHEN success THEN CAST(json_extract(body, '$.response.flightroute.origin.latitude') AS DOUBLE) END AS origin_lat,
       CASE WHEN success THEN CAST(json_extract(body, '$.response.flightroute.origin.longitude') AS DOUBLE) END AS origin_lon,
       CASE WHEN success THEN json_extract_string(body, '$.response.flightroute.destination.iata_code') END AS destination_iata,
       CASE WHEN success THEN json_extract_string(body, '$.response.flightroute.destination.icao_code') END AS destination_icao,
       CASE WHEN success THEN json_extract_string(body, '$.response.flightroute.destination.name') END AS destination_name,
       CASE WHEN success THEN json_extract_string(body, '$.response.flightroute.destination.country_iso_name') END AS destination_country,
       CASE WHEN success THEN CAST(json_extract(body, '$.response.flightroute.destination.latitude') AS DOUBLE) END AS destination_lat,
       CASE WHEN success THEN CAST(json_extract(body, '$.response.flightroute.destination.longitude') AS DOUBLE) END AS destination_lon
FROM parsed
)
, fetched AS (
    SELECT upper(callsign) AS callsign, origin_iata, origin_icao, origin_name, origin_country, origin_lat, origin_lon, destination_iata, destination_icao, destination_name, destination_country, destination_lat, destination_lon, fetched_at AS last_updated, success AS api_success
    FROM (SELECT *, row_number() OVER (PARTITION BY upper(callsign) ORDER BY fetched_at DESC, reply_id DESC) AS k
          FROM replies
          WHERE fetched_at > TIMESTAMPTZ '2026-03-31 23:59:59+00' - INTERVAL 1 DAY
            AND fetched_at <= TIMESTAMPTZ '2026-03-31 23:59:59+00')
    WHERE k = 1
)
SELECT * FROM fetched
UNION ALL
SELECT c.* FROM route_cache c WHERE c.callsign NOT IN (SELECT callsign FROM fetched)
