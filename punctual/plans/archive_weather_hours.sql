-- One row per UTC hour from the archive weather documents, with daylight, frost-risk and
-- calendar flags (DuckDB). Holidays: fixed days, Easter-based days, Midsummer, All Saints,
-- the three eves and every Sunday; school breaks: ISO weeks 9, 15, 24-33, 44 and 21 Dec - 8 Jan.
WITH docs AS (
  SELECT * FROM weather_payloads WHERE endpoint = 'archive'
  QUALIFY row_number() OVER (PARTITION BY payload_id ORDER BY fetched_at) = 1
),
ok AS (
  SELECT * FROM docs
  WHERE hourly IS NOT NULL AND daily IS NOT NULL
    AND coalesce(len(hourly.temperature_2m), -1) = coalesce(len(hourly.time), -1)
    AND coalesce(len(hourly.precipitation), -1) = coalesce(len(hourly.time), -1)
    AND coalesce(len(hourly.rain), -1) = coalesce(len(hourly.time), -1)
    AND coalesce(len(hourly.snowfall), -1) = coalesce(len(hourly.time), -1)
    AND coalesce(len(hourly.weather_code), -1) = coalesce(len(hourly.time), -1)
    AND coalesce(len(hourly.cloud_cover), -1) = coalesce(len(hourly.time), -1)
    AND coalesce(len(hourly.wind_speed_10m), -1) = coalesce(len(hourly.time), -1)
    AND coalesce(len(hourly.wind_gusts_10m), -1) = coalesce(len(hourly.time), -1)
    AND coalesce(len(hourly.wind_direction_10m), -1) = coalesce(len(hourly.time), -1)
    AND coalesce(len(hourly.dew_point_2m), -1) = coalesce(len(hourly.time), -1)
    AND coalesce(len(hourly.shortwave_radiation), -1) = coalesce(len(hourly.time), -1)
    AND coalesce(len(hourly.uv_index), -1) = coalesce(len(hourly.time), -1)
    AND coalesce(len(daily.sunrise), -1) = coalesce(len(daily.time), -1)
    AND coalesce(len(daily.sunset), -1) = coalesce(len(daily.time), -1)
),
idx AS (SELECT payload_id, fetched_at, hourly, unnest(range(1, len(hourly.time) + 1)) AS i FROM ok),
h AS (
  SELECT payload_id, fetched_at,
         try_strptime(hourly.time[i], '%Y-%m-%dT%H:%M') AS local_ts,
         hourly.temperature_2m[i] AS temperature_2m, hourly.precipitation[i] AS precipitation,
         hourly.rain[i] AS rain, hourly.snowfall[i] AS snowfall, hourly.weather_code[i] AS weather_code,
         hourly.cloud_cover[i] AS cloud_cover, hourly.wind_speed_10m[i] AS wind_speed_10m,
         hourly.wind_gusts_10m[i] AS wind_gusts_10m, hourly.wind_direction_10m[i] AS wind_direction_10m,
         hourly.dew_point_2m[i] AS dew_point_2m, hourly.shortwave_radiation[i] AS shortwave_radiation,
         hourly.uv_index[i] AS uv_index
  FROM idx
),
hu AS (
  SELECT *, timezone('UTC', timezone('Europe/Stockholm', local_ts)) AS ts, CAST(local_ts AS DATE) AS local_date
  FROM h WHERE local_ts IS NOT NULL
),
win AS (
  SELECT * FROM hu
  QUALIFY row_number() OVER (PARTITION BY ts ORDER BY fetched_at DESC, local_ts DESC, payload_id DESC) = 1
),
didx AS (SELECT payload_id, daily, unnest(range(1, len(daily.time) + 1)) AS j FROM ok),
d AS (
  SELECT payload_id, CAST(try_strptime(daily.time[j], '%Y-%m-%d') AS DATE) AS local_date,
         try_strptime(daily.sunrise[j], '%Y-%m-%dT%H:%M') AS sunrise,
         try_strptime(daily.sunset[j], '%Y-%m-%dT%H:%M') AS sunset
  FROM didx
),
e AS (
  SELECT w.*, d.sunrise, d.sunset, year(w.local_date) AS y, month(w.local_date) AS m,
         day(w.local_date) AS dd, isodow(w.local_date) - 1 AS dow
  FROM win w LEFT JOIN d ON w.payload_id = d.payload_id AND w.local_date = d.local_date
),
easter AS (
  SELECT *, y % 19 AS ea, y // 100 AS eb, y % 100 AS ec FROM e
),
easter2 AS (
  SELECT *, (19 * ea + eb - eb // 4 - (eb - (eb + 8) // 25 + 1) // 3 + 15) % 30 AS eh FROM easter
),
easter3 AS (
  SELECT *, (32 + 2 * (eb % 4) + 2 * (ec // 4) - eh - ec % 4) % 7 AS el FROM easter2
),
easter4 AS (
  SELECT *, make_date(y, (eh + el - 7 * ((ea + 11 * eh + 22 * el) // 451) + 114) // 31,
                      ((eh + el - 7 * ((ea + 11 * eh + 22 * el) // 451) + 114) % 31) + 1) AS easter_day
  FROM easter3
)
SELECT ts AS timestamp_rounded,
       lower(substr(md5('archive|' || CAST(epoch(ts) AS BIGINT)), 1, 8) || '-' || substr(md5('archive|' || CAST(epoch(ts) AS BIGINT)), 9, 4) || '-' ||
             substr(md5('archive|' || CAST(epoch(ts) AS BIGINT)), 13, 4) || '-' || substr(md5('archive|' || CAST(epoch(ts) AS BIGINT)), 17, 4) || '-' ||
             substr(md5('archive|' || CAST(epoch(ts) AS BIGINT)), 21, 12)) AS observation_uuid,
       temperature_2m, precipitation, rain, snowfall, weather_code, cloud_cover, wind_speed_10m,
       wind_gusts_10m, wind_direction_10m, dew_point_2m, shortwave_radiation, uv_index,
       CASE WHEN local_ts BETWEEN sunrise AND sunset THEN 1 ELSE 0 END AS soleil_leve,
       CASE WHEN temperature_2m <= 0 AND weather_code IN (61, 63, 65) THEN 1 ELSE 0 END AS risque_gel_pluie,
       CASE WHEN temperature_2m <= 0 AND weather_code IN (71, 73, 75) THEN 1 ELSE 0 END AS risque_gel_neige,
       CASE WHEN temperature_2m > 0 AND weather_code IN (71, 73, 75) THEN 1 ELSE 0 END AS neige_fondue,
       y AS year, m AS month, dow AS day_of_week,
       CASE WHEN dow IN (5, 6) THEN 1 ELSE 0 END AS est_weekend,
       CASE WHEN (m = 1 AND dd IN (1, 6)) OR (m = 5 AND dd = 1) OR (m = 6 AND dd = 6 AND y >= 2005)
                 OR (m = 12 AND dd IN (24, 25, 26, 31))
                 OR date_diff('day', easter_day, local_date) IN (-2, 0, 1, 39, 49)
                 OR (date_diff('day', easter_day, local_date) = 50 AND y <= 2004)
                 OR (m = 6 AND dd BETWEEN 19 AND 25 AND dow = 4)
                 OR (m = 6 AND dd BETWEEN 20 AND 26 AND dow = 5)
                 OR (((m = 10 AND dd = 31) OR (m = 11 AND dd BETWEEN 1 AND 6)) AND dow = 5)
                 OR dow = 6 THEN 1 ELSE 0 END AS est_jour_ferie,
       CASE WHEN week(local_date) IN (9, 15, 44) OR week(local_date) BETWEEN 24 AND 33
                 OR (m = 12 AND dd >= 21) OR (m = 1 AND dd <= 8) THEN 1 ELSE 0 END AS vacances_scolaires
FROM easter4
