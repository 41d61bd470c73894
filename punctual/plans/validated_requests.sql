-- Validated prediction requests, one row per request_id (DuckDB JSON functions).
WITH d AS (
  SELECT * FROM prediction_requests
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at) = 1
),
p0 AS (
  SELECT request_id, CASE WHEN json_valid(body) THEN body END AS body FROM d
),
p AS (
  SELECT request_id, body, coalesce(json_type(body) = 'OBJECT', false) AS is_object FROM p0
),
v AS (
  SELECT request_id, is_object,
         CASE WHEN (json_type(body, '$.direction_id') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') AND TRY_CAST(json_extract(body, '$.direction_id') AS DOUBLE) = floor(TRY_CAST(json_extract(body, '$.direction_id') AS DOUBLE)) AND TRY_CAST(json_extract(body, '$.direction_id') AS DOUBLE) BETWEEN -2147483648 AND 2147483647) THEN CAST(TRY_CAST(json_extract(body, '$.direction_id') AS DOUBLE) AS INTEGER) WHEN (json_type(body, '$.direction_id') = 'VARCHAR' AND regexp_full_match(json_extract_string(body, '$.direction_id'), '[+-]?[0-9]{1,10}') AND TRY_CAST(json_extract_string(body, '$.direction_id') AS BIGINT) BETWEEN -2147483648 AND 2147483647) THEN CAST(TRY_CAST(json_extract_string(body, '$.direction_id') AS BIGINT) AS INTEGER) END AS v_direction_id,
         coalesce(json_type(body, '$.direction_id'), 'NULL') = 'NULL' AS a_direction_id,
         CASE WHEN (json_type(body, '$.month') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') AND TRY_CAST(json_extract(body, '$.month') AS DOUBLE) = floor(TRY_CAST(json_extract(body, '$.month') AS DOUBLE)) AND TRY_CAST(json_extract(body, '$.month') AS DOUBLE) BETWEEN -2147483648 AND 2147483647) THEN CAST(TRY_CAST(json_extract(body, '$.month') AS DOUBLE) AS INTEGER) WHEN (json_type(body, '$.month') = 'VARCHAR' AND regexp_full_match(json_extract_string(body, '$.month'), '[+-]?[0-9]{1,10}') AND TRY_CAST(json_extract_string(body, '$.month') AS BIGINT) BETWEEN -2147483648 AND 2147483647) THEN CAST(TRY_CAST(json_extract_string(body, '$.month') AS BIGINT) AS INTEGER) END AS v_month,
         coalesce(json_type(body, '$.month'), 'NULL') = 'NULL' AS a_month,
         CASE WHEN (json_type(body, '$.day') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') AND TRY_CAST(json_extract(body, '$.day') AS DOUBLE) = floor(TRY_CAST(json_extract(body, '$.day') AS DOUBLE)) AND TRY_CAST(json_extract(body, '$.day') AS DOUBLE) BETWEEN -2147483648 AND 2147483647) THEN CAST(TRY_CAST(json_extract(body, '$.day') AS DOUBLE) AS INTEGER) WHEN (json_type(body, '$.day') = 'VARCHAR' AND regexp_full_match(json_extract_string(body, '$.day'), '[+-]?[0-9]{1,10}') AND TRY_CAST(json_extract_string(body, '$.day') AS BIGINT) BETWEEN -2147483648 AND 2147483647) THEN CAST(TRY_CAST(json_extract_string(body, '$.day') AS BIGINT) AS INTEGER) END AS v_day,
         coalesce(json_type(body, '$.day'), 'NULL') = 'NULL' AS a_day,
         CASE WHEN (json_type(body, '$.hour') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') AND TRY_CAST(json_extract(body, '$.hour') AS DOUBLE) = floor(TRY_CAST(json_extract(body, '$.hour') AS DOUBLE)) AND TRY_CAST(json_extract(body, '$.hour') AS DOUBLE) BETWEEN -2147483648 AND 2147483647) THEN CAST(TRY_CAST(json_extract(body, '$.hour') AS DOUBLE) AS INTEGER) WHEN (json_type(body, '$.hour') = 'VARCHAR' AND regexp_full_match(json_extract_string(body, '$.hour'), '[+-]?[0-9]{1,10}') AND TRY_CAST(json_extract_string(body, '$.hour') AS BIGINT) BETWEEN -2147483648 AND 2147483647) THEN CAST(TRY_CAST(json_extract_string(body, '$.hour') AS BIGINT) AS INTEGER) END AS v_hour,
         coalesce(json_type(body, '$.hour'), 'NULL') = 'NULL' AS a_hour,
         CASE WHEN (json_type(body, '$.day_of_week') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') AND TRY_CAST(json_extract(body, '$.day_of_week') AS DOUBLE) = floor(TRY_CAST(json_extract(body, '$.day_of_week') AS DOUBLE)) AND TRY_CAST(json_extract(body, '$.day_of_week') AS DOUBLE) BETWEEN -2147483648 AND 2147483647) THEN CAST(TRY_CAST(json_extract(body, '$.day_of_week') AS DOUBLE) AS INTEGER) WHEN (json_type(body, '$.day_of_week') = 'VARCHAR' AND regexp_full_match(json_extract_string(body, '$.day_of_week'), '[+-]?[0-9]{1,10}') AND TRY_CAST(json_extract_string(body, '$.day_of_week') AS BIGINT) BETWEEN -2147483648 AND 2147483647) THEN CAST(TRY_CAST(json_extract_string(body, '$.day_of_week') AS BIGINT) AS INTEGER) END AS v_day_of_week,
         coalesce(json_type(body, '$.day_of_week'), 'NULL') = 'NULL' AS a_day_of_week,
         coalesce(json_type(body, '$.bus_nbr'), 'NULL') = 'NULL' AS a_bus_nbr,
         json_type(body, '$.bus_nbr') = 'VARCHAR' AS s_bus_nbr,
         json_extract_string(body, '$.bus_nbr') AS t_bus_nbr,
         coalesce(json_type(body, '$.stop_sequence'), 'NULL') = 'NULL' AS a_stop_sequence,
         CASE WHEN (json_type(body, '$.stop_sequence') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') AND TRY_CAST(json_extract(body, '$.stop_sequence') AS DOUBLE) = floor(TRY_CAST(json_extract(body, '$.stop_sequence') AS DOUBLE)) AND TRY_CAST(json_extract(body, '$.stop_sequence') AS DOUBLE) BETWEEN -2147483648 AND 2147483647) THEN CAST(TRY_CAST(json_extract(body, '$.stop_sequence') AS DOUBLE) AS INTEGER) WHEN (json_type(body, '$.stop_sequence') = 'VARCHAR' AND regexp_full_match(json_extract_string(body, '$.stop_sequence'), '[+-]?[0-9]{1,10}') AND TRY_CAST(json_extract_string(body, '$.stop_sequence') AS BIGINT) BETWEEN -2147483648 AND 2147483647) THEN CAST(TRY_CAST(json_extract_string(body, '$.stop_sequence') AS BIGINT) AS INTEGER) END AS v_stop_sequence
  FROM p
),
r AS (
  SELECT *, CASE WHEN NOT is_object THEN 'malformed'
              WHEN a_direction_id THEN 'missing:direction_id' WHEN v_direction_id IS NULL THEN 'invalid:direction_id'
              WHEN a_month THEN 'missing:month' WHEN v_month IS NULL THEN 'invalid:month'
              WHEN a_day THEN 'missing:day' WHEN v_day IS NULL THEN 'invalid:day'
              WHEN a_hour THEN 'missing:hour' WHEN v_hour IS NULL THEN 'invalid:hour'
              WHEN a_day_of_week THEN 'missing:day_of_week' WHEN v_day_of_week IS NULL THEN 'invalid:day_of_week'
              WHEN NOT a_bus_nbr AND NOT s_bus_nbr THEN 'invalid:bus_nbr'
              WHEN NOT a_stop_sequence AND v_stop_sequence IS NULL THEN 'invalid:stop_sequence'
         END AS reason
  FROM v
)
SELECT request_id, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason,
       CASE WHEN reason IS NULL THEN v_direction_id END AS direction_id,
       CASE WHEN reason IS NULL THEN v_month END AS month,
       CASE WHEN reason IS NULL THEN v_day END AS day,
       CASE WHEN reason IS NULL THEN v_hour END AS hour,
       CASE WHEN reason IS NULL THEN v_day_of_week END AS day_of_week,
       CASE WHEN reason IS NULL THEN (CASE WHEN a_bus_nbr THEN '541' ELSE t_bus_nbr END) END AS bus_nbr,
       CASE WHEN reason IS NULL THEN (CASE WHEN a_stop_sequence THEN 1 ELSE v_stop_sequence END) END AS stop_sequence
FROM r
