-- Shared definitions: documents (first delivery per path), observations,
-- accepted observations and daily sightings.  Local time zone Europe/Berlin.
WITH RECURSIVE documents AS (
    SELECT doc_id, receiver_id, path, file_time, body,
           coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS is_json,
           coalesce(CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
                         THEN json_type(body, '$.aircraft') = 'ARRAY' END, false) AS valid
    FROM (SELECT *, row_number() OVER (PARTITION BY path ORDER BY doc_id) AS delivery
          FROM snapshot_docs)
    WHERE delivery = 1
),
clocked AS (
    SELECT *,
           coalesce(CASE WHEN valid THEN json_type(body, '$.now') IN ('DOUBLE', 'BIGINT', 'UBIGINT') END,
                    false) AS has_now
    FROM documents
),
docs AS (
    SELECT doc_id, receiver_id, path, file_time, body, is_json, valid,
           CASE WHEN has_now THEN to_timestamp(floor(CAST(json_extract(body, '$.now') AS DOUBLE)))
                ELSE date_trunc('second', file_time) END AS observed_at,
           NOT has_now AS clock_from_file,
           CASE WHEN valid THEN CAST(json_array_length(body, '$.aircraft') AS INTEGER) ELSE 0 END AS n_aircraft
    FROM clocked
),
elements AS (
    SELECT doc_id, receiver_id, observed_at, CAST(i - 1 AS INTEGER) AS seq, a
    FROM (SELECT doc_id, receiver_id, observed_at,
                 generate_subscripts(json_extract(body, '$.aircraft[*]'), 1) AS i,
                 unnest(json_extract(body, '$.aircraft[*]')) AS a
          FROM docs WHERE valid)
),
observations AS (
    SELECT doc_id, seq, receiver_id, observed_at,
           CAST(timezone('Europe/Berlin', observed_at) AS DATE) AS date,
           coalesce(json_extract_string(a, '$.hex'), '') AS hex,
           coalesce(trim(json_extract_string(a, '$.flight'), E' \t\n\r\x0b\x0c'), '') AS callsign,
           coalesce(json_extract_string(a, '$.t'), '') AS aircraft_type,
           json_extract_string(a, '$.squawk') AS squawk,
           CASE WHEN json_type(a, '$.alt_baro') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN CAST(trunc(CAST(json_extract(a, '$.alt_baro') AS DOUBLE)) AS INTEGER) END AS altitude,
           coalesce(json_type(a, '$.alt_baro') = 'VARCHAR'
                    AND json_extract_string(a, '$.alt_baro') = 'ground', false) AS on_ground,
           CAST(json_extract(a, '$.lat') AS DOUBLE) AS lat,
           CAST(json_extract(a, '$.lon') AS DOUBLE) AS lon,
           CAST(json_extract(a, '$.track') AS DOUBLE) AS track,
           CAST(json_extract(a, '$.gs') AS DOUBLE) AS gs
    FROM elements
),
accepted AS (
    SELECT o.*,
           CASE WHEN length(o.callsign) >= 3
                THEN trim(substr(o.callsign, 1, 3), E' \t\n\r\x0b\x0c') END AS airline,
           CASE WHEN r.lat IS NOT NULL AND r.lat <> 0 AND r.lon IS NOT NULL AND r.lon <> 0 THEN
               2 * 3440.065 * atan2(sqrt(least(1.0, hv)), sqrt(1 - least(1.0, hv))) END AS distance_nm
    FROM observations o
    LEFT JOIN receivers r ON r.receiver_id = o.receiver_id
    CROSS JOIN LATERAL (SELECT
        pow(sin(radians(o.lat - r.lat) / 2), 2)
        + cos(radians(r.lat)) * cos(radians(o.lat)) * pow(sin(radians(o.lon - r.lon) / 2), 2) AS hv)
    WHERE o.callsign <> '' AND o.lat IS NOT NULL AND o.lat <> 0 AND o.lon IS NOT NULL AND o.lon <> 0
),
sightings AS (
    SELECT date, callsign,
           arg_min_null(hex, (observed_at, doc_id, seq)) AS icao_hex,
           arg_min_null(airline, (observed_at, doc_id, seq)) AS airline,
           arg_min_null(aircraft_type, (observed_at, doc_id, seq)) AS aircraft_type,
           min(observed_at) AS first_seen,
           max(observed_at) AS last_seen,
           CASE WHEN bool_or(altitude IS NULL AND NOT on_ground) THEN NULL
                ELSE min(altitude) FILTER (WHERE NOT on_ground) END AS min_altitude,
           CASE WHEN bool_or(altitude IS NULL AND NOT on_ground) THEN NULL
                ELSE max(altitude) FILTER (WHERE NOT on_ground) END AS max_altitude,
           CASE WHEN bool_or(distance_nm IS NULL) THEN NULL ELSE max(distance_nm) END AS distance_nm,
           arg_max_null(squawk, (observed_at, doc_id, seq)) AS squawk,
           bool_or(on_ground) AS ever_on_ground,
           bool_or(altitude IS NULL AND NOT on_ground) AS altitude_gap,
           bool_or(distance_nm IS NULL) AS distance_gap,
           arg_min_null(doc_id, (observed_at, doc_id, seq)) AS first_seq,
           arg_max_null(doc_id, (observed_at, doc_id, seq)) AS last_seq
    FROM accepted
    GROUP BY date, callsign
)
