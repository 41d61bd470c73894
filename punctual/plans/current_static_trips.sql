-- Current trip per (service_date, trimmed trip_id) with its same-day route (DuckDB).
WITH t AS (
  SELECT service_date, row_key,
         regexp_replace(trip_id, '^\s+|\s+$', '', 'g') AS trip_id,
         regexp_replace(route_id, '^\s+|\s+$', '', 'g') AS route_id,
         direction_id, trip_headsign, shape_id
  FROM gtfs_trips
),
ct AS (
  SELECT * FROM t WHERE trip_id IS NOT NULL AND trip_id <> ''
  QUALIFY row_number() OVER (PARTITION BY service_date, trip_id ORDER BY row_key DESC) = 1
),
r AS (
  SELECT service_date, row_key, regexp_replace(route_id, '^\s+|\s+$', '', 'g') AS route_id,
         route_short_name, route_type
  FROM gtfs_routes
),
cr AS (
  SELECT * FROM r WHERE route_id IS NOT NULL AND route_id <> ''
  QUALIFY row_number() OVER (PARTITION BY service_date, route_id ORDER BY row_key DESC) = 1
)
SELECT ct.service_date, ct.trip_id, ct.route_id,
       CASE WHEN regexp_full_match(regexp_replace(ct.direction_id, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]{1,9}')
            THEN CAST(regexp_replace(ct.direction_id, '^\s+|\s+$', '', 'g') AS INTEGER) END AS direction_id,
       ct.trip_headsign, ct.shape_id, cr.route_short_name,
       CASE WHEN regexp_full_match(regexp_replace(cr.route_type, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]{1,9}')
            THEN CAST(regexp_replace(cr.route_type, '^\s+|\s+$', '', 'g') AS INTEGER) END AS route_type
FROM ct LEFT JOIN cr ON ct.service_date = cr.service_date AND ct.route_id = cr.route_id
