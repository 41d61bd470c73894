-- De-duplicated trip updates with service date and trimmed trip id (DuckDB); continues a WITH
-- clause that already defines static_trips.
, ent AS (
  SELECT * FROM feed_entities
  QUALIFY row_number() OVER (PARTITION BY snapshot_file, entity_pos ORDER BY landed_at) = 1
),
tu AS (
  SELECT snapshot_file, entity_pos, header_timestamp, entity_id,
         coalesce(CASE WHEN length(trip_update.trip.start_date) = 8
                       THEN CAST(try_strptime(trip_update.trip.start_date, '%Y%m%d') AS DATE) END,
                  CAST(timezone('Europe/Stockholm', to_timestamp(header_timestamp)) AS DATE)) AS service_date,
         regexp_replace(trip_update.trip.trip_id, '^\s+|\s+$', '', 'g') AS trip_id,
         trip_update.trip.route_id AS feed_route_id,
         nullif(trip_update.trip.start_date, '') AS start_date,
         trip_update.trip.start_date AS raw_start_date,
         trip_update.vehicle.id AS vehicle_id, trip_update.timestamp AS ts,
         trip_update.stop_time_update AS stu
  FROM ent WHERE trip_update IS NOT NULL
)
