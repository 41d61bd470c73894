-- Departures of line 541 with the archive weather of their rounded hour (DuckDB).
-- Needs the views built by current_static_trips.sql and archive_weather_hours.sql,
-- available here as CTEs named static_trips and weather_hours.
, ent AS (
  SELECT * FROM feed_entities
  QUALIFY row_number() OVER (PARTITION BY snapshot_file, entity_pos ORDER BY landed_at) = 1
),
tu AS (
  SELECT snapshot_file, entity_pos,
         coalesce(CASE WHEN length(trip_update.trip.start_date) = 8
                       THEN CAST(try_strptime(trip_update.trip.start_date, '%Y%m%d') AS DATE) END,
                  CAST(timezone('Europe/Stockholm', to_timestamp(header_timestamp)) AS DATE)) AS service_date,
         regexp_replace(trip_update.trip.trip_id, '^\s+|\s+$', '', 'g') AS trip_id,
         trip_update.timestamp AS ts, trip_update.stop_time_update AS stu
  FROM ent WHERE trip_update IS NOT NULL
),
kept AS (
  SELECT tu.*, st.direction_id FROM tu
  JOIN static_trips st ON st.service_date = tu.service_date AND st.trip_id = tu.trip_id
  WHERE st.route_short_name = '541'
),
stops AS (SELECT kept.*, unnest(range(len(stu))) AS stop_index FROM kept),
rows AS (
  SELECT snapshot_file, entity_pos, CAST(stop_index AS INTEGER) AS stop_index, service_date, trip_id,
         direction_id, stu[stop_index + 1].stop_sequence AS stop_sequence,
         CASE WHEN stu[stop_index + 1].arrival IS NOT NULL
              THEN coalesce(stu[stop_index + 1].arrival.delay, 0) END AS arrival_delay,
         coalesce(stu[stop_index + 1].departure.delay, 0) AS departure_delay,
         CASE WHEN ts IS NOT NULL AND ts <> 0
              THEN make_timestamp((ts + 1800 - (ts + 1800) % 3600) * 1000000) END AS timestamp_rounded
  FROM stops WHERE stu[stop_index + 1].departure IS NOT NULL
),
obs AS (
  SELECT r.*, CAST(hour(r.timestamp_rounded) AS INTEGER) AS hour, w.weather_code, w.temperature_2m,
         w.precipitation, w.snowfall, w.wind_speed_10m, w.cloud_cover, w.soleil_leve, w.day_of_week,
         w.est_weekend, w.est_jour_ferie, w.vacances_scolaires
  FROM rows r LEFT JOIN weather_hours w ON w.timestamp_rounded = r.timestamp_rounded
)
