WITH o AS (
    SELECT callsign,
           CASE WHEN status <> 200 THEN 'http_error'
                WHEN NOT json_valid(body) OR body = '' THEN 'malformed'
                WHEN coalesce(json_type(body, '$.response.flightroute'), '') <> 'OBJECT' THEN 'not_found'
                WHEN json_extract_string(body, '$.response.flightroute.origin.iata_code') IS NULL
                  OR json_extract_string(body, '$.response.flightroute.destination.iata_code') IS NULL THEN 'partial'
                ELSE 'success' END AS outcome
    FROM route_replies
)
SELECT outcome, count(*) AS replies, count(DISTINCT upper(callsign)) AS callsigns FROM o GROUP BY outcome
