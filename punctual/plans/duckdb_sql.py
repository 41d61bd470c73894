"""DuckDB statements that state what some jobs return, over views named like the tables.

They are independent checks of the Spark jobs (tests compare the two); they are not used by
the jobs themselves.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def _read(name: str) -> str:
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return "\n".join(line for line in fh.read().splitlines() if not line.startswith("--"))


def current_static_trips_sql() -> str:
    return _read("current_static_trips")


def archive_weather_hours_sql() -> str:
    return _read("archive_weather_hours")


def _with_observations(select: str) -> str:
    return ("WITH static_trips AS (" + current_static_trips_sql() + "), weather_hours AS ("
            + archive_weather_hours_sql() + ")" + _read("line_delay_observations") + "\n" + select)


def line_delay_observations_sql() -> str:
    return _with_observations(
        "SELECT snapshot_file, entity_pos, stop_index, service_date, trip_id, direction_id, "
        "stop_sequence, arrival_delay, departure_delay, timestamp_rounded, hour, weather_code, "
        "temperature_2m, precipitation, snowfall, wind_speed_10m, cloud_cover, soleil_leve, "
        "day_of_week, est_weekend, est_jour_ferie, vacances_scolaires FROM obs")


def line_delay_by_weather_sql() -> str:
    return _with_observations(
        "SELECT CASE WHEN weather_code = 0 THEN 'clear' WHEN weather_code IN (1, 2, 3) THEN 'cloudy' "
        "WHEN weather_code IN (51, 53, 55) THEN 'drizzle' WHEN weather_code IN (61, 63, 65) THEN 'rain' "
        "WHEN weather_code IN (71, 73, 75) THEN 'snow' ELSE CAST(weather_code AS VARCHAR) END AS weather_class, "
        "CAST(count(*) AS BIGINT) AS n_rows, avg(CASE WHEN departure_delay > 0 THEN 1.0 ELSE 0.0 END) "
        "AS delay_probability, avg(departure_delay) AS mean_delay_s FROM obs "
        "WHERE departure_delay IS NOT NULL AND weather_code IS NOT NULL GROUP BY 1")


def delay_by_hour_sql() -> str:
    return _with_observations(
        "SELECT hour, CAST(count(*) AS BIGINT) AS n_rows, avg(CASE WHEN departure_delay > 0 THEN 1.0 "
        "ELSE 0.0 END) AS delay_probability, avg(departure_delay) AS mean_delay_s FROM obs "
        "WHERE departure_delay IS NOT NULL AND hour IS NOT NULL GROUP BY 1")


def delay_overview_sql() -> str:
    return _with_observations(
        "SELECT CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (departure_delay > 0) AS BIGINT) "
        "AS n_late, 100.0 * count(*) FILTER (departure_delay > 0) / count(*) AS late_pct, "
        "avg(departure_delay / 60.0) AS mean_min, stddev_samp(departure_delay / 60.0) AS std_min, "
        "avg(departure_delay / 60.0) FILTER (departure_delay > 0) AS mean_late_min, "
        "stddev_samp(departure_delay / 60.0) FILTER (departure_delay > 0) AS std_late_min "
        "FROM obs WHERE departure_delay IS NOT NULL")


def coverage_summary_sql() -> str:
    return _with_observations(
        "SELECT CAST(count(*) AS BIGINT) AS n_rows, min(timestamp_rounded) AS first_hour, "
        "max(timestamp_rounded) AS last_hour, CAST(count(DISTINCT CAST(timestamp_rounded AS DATE)) AS BIGINT) "
        "AS n_days, CAST(count(*) FILTER (timestamp_rounded IS NULL) AS BIGINT) AS n_null_time "
        "FROM obs WHERE departure_delay IS NOT NULL")


def validate_requests_sql() -> str:
    return _read("validated_requests")


def delay_by_weekday_sql() -> str:
    return _with_observations(
        "SELECT day_of_week, (['Lun', 'Mar', 'Mer', 'Jeu', 'Ven', 'Sam', 'Dim'])[day_of_week + 1] AS day_name, "
        "CAST(count(*) AS BIGINT) AS n_rows, avg(CASE WHEN departure_delay > 0 THEN 1.0 ELSE 0.0 END) "
        "AS delay_probability, avg(departure_delay) AS mean_delay_s FROM obs "
        "WHERE departure_delay IS NOT NULL AND day_of_week IS NOT NULL GROUP BY 1, 2")


def delay_bands_sql() -> str:
    return _with_observations(
        ", bands(band_order, band, lo, hi) AS (VALUES (1, 'early', -500, 0), (2, '0-1 min', 0, 60), "
        "(3, '1-2 min', 60, 120), (4, '2-5 min', 120, 300), (5, '5-10 min', 300, 600), "
        "(6, 'over 10 min', 600, 3000)), "
        "c AS (SELECT b.band_order, b.band, count(o.departure_delay) AS n FROM bands b LEFT JOIN obs o "
        "ON o.departure_delay > b.lo AND o.departure_delay <= b.hi GROUP BY 1, 2) "
        "SELECT band_order, band, CAST(n AS BIGINT) AS n_rows, "
        "coalesce(100.0 * n / nullif(sum(n) OVER (), 0), 0.0) AS share_pct FROM c")


def delay_median_mode_sql() -> str:
    return _with_observations(
        ", vc AS (SELECT departure_delay AS v, count(*) AS c FROM obs WHERE departure_delay IS NOT NULL "
        "GROUP BY 1), m AS (SELECT v, c FROM vc ORDER BY c DESC, v ASC LIMIT 1) "
        "SELECT (SELECT quantile_cont(departure_delay, 0.5) FROM obs WHERE departure_delay IS NOT NULL) "
        "AS median_s, CAST(m.v AS INTEGER) AS mode_s, CAST(m.c AS BIGINT) AS mode_count FROM m")


def forecast_weather_hours_sql() -> str:
    text = archive_weather_hours_sql()
    return text.replace("endpoint = 'archive'", "endpoint = 'forecast'").replace(
        "md5('archive|'", "md5('forecast|'")


def weather_risk_flags_by_amount_sql() -> str:
    return ("WITH h AS (" + archive_weather_hours_sql() + ") SELECT timestamp_rounded, "
            "CASE WHEN temperature_2m <= 0 AND precipitation > 0 THEN 1 ELSE 0 END AS risque_gel_pluie_amount, "
            "CASE WHEN temperature_2m <= 0 AND snowfall > 0 THEN 1 ELSE 0 END AS risque_gel_neige_amount, "
            "CASE WHEN temperature_2m > 0 AND snowfall > 0 THEN 1 ELSE 0 END AS neige_fondue_amount, "
            "risque_gel_pluie, risque_gel_neige, neige_fondue, "
            "CASE WHEN (CASE WHEN temperature_2m <= 0 AND precipitation > 0 THEN 1 ELSE 0 END) = risque_gel_pluie "
            "AND (CASE WHEN temperature_2m <= 0 AND snowfall > 0 THEN 1 ELSE 0 END) = risque_gel_neige "
            "AND (CASE WHEN temperature_2m > 0 AND snowfall > 0 THEN 1 ELSE 0 END) = neige_fondue "
            "THEN 1 ELSE 0 END AS agree FROM h")


def _with_trip_updates(select: str) -> str:
    return ("WITH static_trips AS (" + current_static_trips_sql() + ")" + _read("feed_trip_updates")
            + "\n" + select)


def summarize_trip_updates_sql() -> str:
    return _with_trip_updates(
        "SELECT tu.snapshot_file, tu.entity_pos, tu.header_timestamp, tu.trip_id, tu.start_date, "
        "tu.vehicle_id, CAST(coalesce(len(tu.stu), 0) AS INTEGER) AS n_stop_updates, "
        "st.route_short_name, st.route_type, st.direction_id FROM tu "
        "LEFT JOIN static_trips st ON st.service_date = tu.service_date AND st.trip_id = tu.trip_id")


def counts_by_line_sql() -> str:
    return _with_trip_updates(
        ", cr AS (SELECT service_date, route_id, route_short_name FROM (SELECT service_date, row_key, "
        "regexp_replace(route_id, '^\\s+|\\s+$', '', 'g') AS route_id, route_short_name FROM gtfs_routes) "
        "WHERE route_id IS NOT NULL AND route_id <> '' "
        "QUALIFY row_number() OVER (PARTITION BY service_date, route_id ORDER BY row_key DESC) = 1), "
        "w AS (SELECT tu.*, coalesce(nullif(regexp_replace(tu.feed_route_id, '^\\s+|\\s+$', '', 'g'), ''), "
        "st.route_id) AS route_id FROM tu LEFT JOIN static_trips st "
        "ON st.service_date = tu.service_date AND st.trip_id = tu.trip_id), "
        "rows AS (SELECT w.trip_id, w.vehicle_id, CASE WHEN w.ts <> 0 THEN w.ts END AS feed_timestamp, "
        "cr.route_short_name, s.arrival, s.departure FROM w, unnest(w.stu) AS u(s) "
        "LEFT JOIN cr ON cr.service_date = w.service_date AND cr.route_id = w.route_id) "
        "SELECT route_short_name, CAST(count(*) AS BIGINT) AS n_rows, "
        "CAST(count(CASE WHEN departure IS NOT NULL THEN 1 END) AS BIGINT) AS n_departure_delay, "
        "CAST(count(CASE WHEN arrival IS NOT NULL THEN 1 END) AS BIGINT) AS n_arrival_delay, "
        "CAST(count(feed_timestamp) AS BIGINT) AS n_feed_timestamp, "
        "CAST(count(vehicle_id) AS BIGINT) AS n_vehicle_id, "
        "CAST(count(DISTINCT trip_id) AS BIGINT) AS n_trips FROM rows "
        "WHERE route_short_name IS NOT NULL GROUP BY 1")


def delay_box_stats_sql() -> str:
    return _with_observations(
        ", m AS (SELECT departure_delay / 60.0 AS m FROM obs WHERE departure_delay IS NOT NULL "
        "AND departure_delay / 60.0 <= 20), g AS (SELECT CASE WHEN m < 2 THEN '< 2 min' ELSE '>= 2 min' END "
        "AS grp, m FROM m), q AS (SELECT grp, count(*) AS n_rows, quantile_cont(m, 0.25) AS q1, "
        "quantile_cont(m, 0.5) AS median, quantile_cont(m, 0.75) AS q3 FROM g GROUP BY 1), "
        "w AS (SELECT g.grp, min(m) FILTER (m >= q1 - 1.5 * (q3 - q1)) AS whisker_low, "
        "max(m) FILTER (m <= q3 + 1.5 * (q3 - q1)) AS whisker_high FROM g JOIN q USING (grp) GROUP BY 1) "
        "SELECT q.grp, CAST(q.n_rows AS BIGINT) AS n_rows, q1, median, q3, whisker_low, whisker_high, "
        "CAST((SELECT count(*) FROM g WHERE g.grp = q.grp AND (g.m < w.whisker_low OR g.m > w.whisker_high)) "
        "AS BIGINT) AS n_outliers FROM q JOIN w USING (grp)")


def delay_histogram_sql() -> str:
    return _with_observations(
        ", m AS (SELECT departure_delay / 60.0 AS m FROM obs WHERE departure_delay IS NOT NULL), "
        "s AS (SELECT min(m) AS lo, max(m) AS hi FROM m), "
        "a AS (SELECT CASE WHEN s.hi = s.lo THEN 1 ELSE least(CAST(floor((m - s.lo) / ((s.hi - s.lo) / 50)) "
        "AS INTEGER) + 1, 50) END AS bin FROM m, s), "
        "ag AS (SELECT b.bin, s.lo, s.hi FROM s, range(1, 51) b(bin) WHERE s.lo IS NOT NULL "
        "AND (s.hi > s.lo OR b.bin = 1)), "
        "allh AS (SELECT 'all' AS histogram, CAST(ag.bin AS INTEGER) AS bin, "
        "CASE WHEN hi = lo THEN lo ELSE lo + (ag.bin - 1) * ((hi - lo) / 50) END AS lower, "
        "CASE WHEN hi = lo THEN hi ELSE lo + ag.bin * ((hi - lo) / 50) END AS upper, "
        "CAST((SELECT count(*) FROM a WHERE a.bin = ag.bin) AS BIGINT) AS n_rows FROM ag), "
        "sm AS (SELECT least(CAST(floor(m / (5.0 / 30)) AS INTEGER) + 1, 30) AS bin FROM m "
        "WHERE m BETWEEN 0 AND 5), "
        "smallh AS (SELECT 'small' AS histogram, CAST(b.bin AS INTEGER) AS bin, (b.bin - 1) * (5.0 / 30) AS lower, "
        "b.bin * (5.0 / 30) AS upper, CAST((SELECT count(*) FROM sm WHERE sm.bin = b.bin) AS BIGINT) AS n_rows "
        "FROM range(1, 31) b(bin)) "
        "SELECT * FROM allh UNION ALL SELECT * FROM smallh")


def distinct_lines_sql() -> str:
    return _with_trip_updates(
        ", cr AS (SELECT service_date, route_id, route_short_name, route_type FROM (SELECT service_date, "
        "row_key, regexp_replace(route_id, '^\\s+|\\s+$', '', 'g') AS route_id, route_short_name, "
        "route_type FROM gtfs_routes) WHERE route_id IS NOT NULL AND route_id <> '' "
        "QUALIFY row_number() OVER (PARTITION BY service_date, route_id ORDER BY row_key DESC) = 1), "
        "crt AS (SELECT service_date, route_id, route_short_name, "
        "CASE WHEN regexp_full_match(regexp_replace(route_type, '^\\s+|\\s+$', '', 'g'), '[+-]?[0-9]{1,9}') "
        "THEN CAST(regexp_replace(route_type, '^\\s+|\\s+$', '', 'g') AS INTEGER) END AS route_type FROM cr), "
        "w AS (SELECT tu.*, coalesce(nullif(regexp_replace(tu.feed_route_id, '^\\s+|\\s+$', '', 'g'), ''), "
        "st.route_id) AS route_id FROM tu LEFT JOIN static_trips st "
        "ON st.service_date = tu.service_date AND st.trip_id = tu.trip_id), "
        "rows AS (SELECT crt.route_short_name, crt.route_type FROM w, unnest(w.stu) AS u(s) "
        "LEFT JOIN crt ON crt.service_date = w.service_date AND crt.route_id = w.route_id) "
        "SELECT 'feed' AS source, route_short_name, route_type, CAST(count(*) AS BIGINT) AS n_rows FROM rows "
        "WHERE route_short_name IS NOT NULL GROUP BY 2, 3 "
        "UNION ALL SELECT 'static', route_short_name, route_type, CAST(count(*) AS BIGINT) FROM crt "
        "WHERE route_short_name IS NOT NULL GROUP BY 2, 3")


_OBS_COLUMNS = ["snapshot_file", "entity_pos", "stop_index", "service_date", "trip_id", "direction_id",
                "stop_sequence", "arrival_delay", "departure_delay", "timestamp_rounded", "hour",
                "weather_code", "temperature_2m", "precipitation", "snowfall", "wind_speed_10m",
                "cloud_cover", "soleil_leve", "day_of_week", "est_weekend", "est_jour_ferie",
                "vacances_scolaires"]


def null_and_cardinality_audit_sql() -> str:
    parts = [f"SELECT '{c}' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, "
             f"CAST(count(*) - count({c}) AS BIGINT) AS n_null, CAST(count(DISTINCT {c}) AS BIGINT) "
             f"AS n_distinct FROM obs" for c in _OBS_COLUMNS]
    return _with_observations(" UNION ALL ".join(parts))


_DESCRIBE_NUMERIC = ["departure_delay", "arrival_delay", "stop_sequence", "hour", "temperature_2m",
                     "precipitation", "wind_speed_10m", "cloud_cover", "weather_code"]


def describe_columns_sql() -> str:
    parts = [f"SELECT '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS n, avg({c}) AS mean, "
             f"stddev_samp({c}) AS std, CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q25, "
             f"quantile_cont({c}, 0.5) AS q50, quantile_cont({c}, 0.75) AS q75, CAST(max({c}) AS DOUBLE) "
             f"AS max, CAST(NULL AS BIGINT) AS n_unique, CAST(NULL AS VARCHAR) AS top, "
             f"CAST(NULL AS BIGINT) AS top_freq FROM d" for c in _DESCRIBE_NUMERIC]
    text = ("SELECT 'trip_id', CAST(count(trip_id) AS BIGINT), NULL, NULL, NULL, NULL, NULL, NULL, NULL, "
            "CAST(count(DISTINCT trip_id) AS BIGINT), (SELECT trip_id FROM d WHERE trip_id IS NOT NULL "
            "GROUP BY 1 ORDER BY count(*) DESC, trip_id ASC LIMIT 1), (SELECT count(*) FROM d "
            "WHERE trip_id IS NOT NULL GROUP BY trip_id ORDER BY count(*) DESC, trip_id ASC LIMIT 1) FROM d")
    return _with_observations(", d AS (SELECT * FROM obs WHERE departure_delay IS NOT NULL) "
                              + " UNION ALL ".join(parts) + " UNION ALL " + text)


def chronological_split_sql() -> str:
    return _with_observations(
        ", d AS (SELECT snapshot_file, entity_pos, stop_index, timestamp_rounded FROM obs "
        "WHERE departure_delay IS NOT NULL), r AS (SELECT *, row_number() OVER (ORDER BY timestamp_rounded "
        "ASC NULLS FIRST, snapshot_file, entity_pos, stop_index) AS pos, count(*) OVER () AS n FROM d) "
        "SELECT snapshot_file, entity_pos, stop_index, timestamp_rounded, "
        "CASE WHEN pos > n - ceil(0.2 * n) THEN 'test' ELSE 'train' END AS split FROM r")


def split_audit_sql() -> str:
    body = chronological_split_sql()
    return ("WITH s AS (" + body + ") SELECT CAST(count(*) FILTER (split = 'train') AS BIGINT) AS n_train, "
            "CAST(count(*) FILTER (split = 'test') AS BIGINT) AS n_test, "
            "count(*) FILTER (split = 'test') / count(*) AS test_ratio, "
            "max(timestamp_rounded) FILTER (split = 'train') AS train_last, "
            "min(timestamp_rounded) FILTER (split = 'test') AS test_first, "
            "coalesce(min(timestamp_rounded) FILTER (split = 'test') >= max(timestamp_rounded) FILTER "
            "(split = 'train'), true) AS ordered FROM s")


_CORR_FEATURES = ["temperature_2m", "precipitation", "wind_speed_10m", "cloud_cover", "stop_sequence",
                  "hour", "snowfall"]


def _pearson(a: str, b: str, cond: str) -> str:
    both = f"({cond}) AND {a} IS NOT NULL AND {b} IS NOT NULL"
    return (f"covar_samp({a}, {b}) FILTER ({both}) / nullif(stddev_samp({a}) FILTER ({both}) * "
            f"stddev_samp({b}) FILTER ({both}), 0)")


def conditional_correlation_sql() -> str:
    parts = [f"SELECT '{f}' AS feature, {_pearson(f, 'departure_delay', 'departure_delay <= 0')} AS "
             f"corr_not_late, {_pearson(f, 'departure_delay', 'departure_delay > 0')} AS corr_late FROM d"
             for f in _CORR_FEATURES]
    return _with_observations(
        ", d AS (SELECT * FROM obs WHERE departure_delay IS NOT NULL), c AS (" + " UNION ALL ".join(parts)
        + ") SELECT feature, corr_not_late, corr_late, corr_late - corr_not_late AS difference FROM c")


_MONITORED = ["departure_delay", "arrival_delay", "stop_sequence", "hour", "direction_id",
              "temperature_2m", "precipitation", "wind_speed_10m", "cloud_cover", "weather_code"]


def _with_monitored(select: str) -> str:
    vals = " UNION ALL ".join(
        f"SELECT dataset, '{c}' AS column_name, CAST({c} AS DOUBLE) AS value FROM mf WHERE {c} IS NOT NULL "
        f"AND NOT isnan(CAST({c} AS DOUBLE)) AND NOT isinf(CAST({c} AS DOUBLE))" for c in _MONITORED)
    return _with_observations(
        ", mf AS (SELECT CASE WHEN service_date < DATE '2024-03-21' THEN 'baseline' ELSE 'current' END "
        "AS dataset, * FROM obs), lv AS (" + vals + "), vc AS (SELECT column_name, value, "
        "count(*) FILTER (dataset = 'baseline') AS n_ref, count(*) FILTER (dataset = 'current') AS n_cur "
        "FROM lv GROUP BY 1, 2), cdf AS (SELECT *, sum(n_ref) OVER (PARTITION BY column_name) AS n, "
        "sum(n_cur) OVER (PARTITION BY column_name) AS m, sum(n_ref) OVER (PARTITION BY column_name "
        "ORDER BY value ROWS UNBOUNDED PRECEDING) AS c_ref, sum(n_cur) OVER (PARTITION BY column_name "
        "ORDER BY value ROWS UNBOUNDED PRECEDING) AS c_cur, lead(value) OVER (PARTITION BY column_name "
        "ORDER BY value) AS next_value FROM vc)\n" + select)


def drift_wasserstein_sql() -> str:
    return _with_monitored(
        ", w AS (SELECT column_name, max(n) AS n, max(m) AS m, sum(coalesce(abs(c_ref / n - c_cur / m) * "
        "(next_value - value), 0)) AS distance, sqrt(greatest(sum(n_ref * value * value) / max(n) - "
        "pow(sum(n_ref * value) / max(n), 2), 0)) AS std_ref FROM cdf GROUP BY 1) "
        "SELECT column_name, CASE WHEN n = 0 OR m = 0 THEN NULL ELSE distance END AS distance, "
        "CASE WHEN n > 0 THEN std_ref END AS std_ref, CASE WHEN n = 0 OR m = 0 THEN NULL "
        "ELSE distance / greatest(coalesce(std_ref, 0), 0.001) END AS score FROM w")


def drift_jensen_shannon_sql() -> str:
    return _with_monitored(
        ", p AS (SELECT column_name, n, m, n_ref / n AS p, n_cur / m AS q FROM cdf), "
        "k AS (SELECT column_name, max(n) AS n, max(m) AS m, sum(CASE WHEN p > 0 THEN p * ln(p / ((p + q) / 2)) "
        "ELSE 0 END) AS klp, sum(CASE WHEN q > 0 THEN q * ln(q / ((p + q) / 2)) ELSE 0 END) AS klq "
        "FROM p GROUP BY 1) SELECT column_name, CASE WHEN n = 0 OR m = 0 THEN NULL "
        "ELSE sqrt(greatest((klp + klq) / 2, 0)) END AS distance FROM k")


def drift_ks_sql() -> str:
    return _with_monitored(
        ", s AS (SELECT column_name, max(n) AS n, max(m) AS m, max(abs(c_ref / n - c_cur / m)) AS d "
        "FROM cdf GROUP BY 1), l AS (SELECT *, d * sqrt(n * m / (n + m)) AS lam FROM s), "
        "ser AS (SELECT column_name, 2 * sum(CASE WHEN k % 2 = 1 THEN 1 ELSE -1 END * exp(-2 * k * k * lam * lam)) "
        "AS p FROM l, range(1, 101) t(k) GROUP BY 1) "
        "SELECT l.column_name, CAST(n AS BIGINT) AS n_ref, CAST(m AS BIGINT) AS n_cur, "
        "CASE WHEN n = 0 OR m = 0 THEN NULL ELSE d END AS statistic, "
        "CASE WHEN n = 0 OR m = 0 THEN NULL WHEN d = 0 THEN 1.0 WHEN lam < 0.1 THEN 1.0 "
        "ELSE least(greatest(ser.p, 0), 1) END AS p_value FROM l JOIN ser USING (column_name)")


def regression_report_sql() -> str:
    return _with_observations(
        ", r AS (SELECT CASE WHEN service_date < DATE '2024-03-21' THEN 'baseline' ELSE 'current' END AS dataset, "
        "hour, CAST(greatest(departure_delay, 0) AS DOUBLE) AS y FROM obs WHERE departure_delay IS NOT NULL), "
        "ph AS (SELECT hour, quantile_cont(y, 0.5) AS ph FROM r WHERE dataset = 'baseline' AND hour IS NOT NULL "
        "GROUP BY 1), pa AS (SELECT quantile_cont(y, 0.5) AS pa FROM r WHERE dataset = 'baseline'), "
        "e AS (SELECT r.dataset, r.y, coalesce(ph.ph, pa.pa) - r.y AS e FROM r LEFT JOIN ph USING (hour), pa) "
        "SELECT dataset, CAST(count(*) AS BIGINT) AS n_rows, avg(e) AS mean_error, avg(abs(e)) AS mae, "
        "100 * avg(abs(e) / y) FILTER (y > 0) AS mape, stddev_samp(e) AS error_std, "
        "quantile_cont(e, 0.05) AS error_q05, quantile_cont(e, 0.95) AS error_q95, "
        "CAST(count(*) FILTER (e < 0) AS BIGINT) AS n_under, CAST(count(*) FILTER (e > 0) AS BIGINT) AS n_over "
        "FROM e GROUP BY 1")


def data_quality_sql() -> str:
    cols = ", ".join(_MONITORED)
    per_col = " UNION ALL ".join(
        f"SELECT dataset, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, "
        f"CAST(count(*) - count({c}) AS BIGINT) AS n_missing, CAST(count(DISTINCT {c}) AS BIGINT) AS n_distinct, "
        f"avg({c}) AS mean, stddev_samp({c}) AS std, CAST(min({c}) AS DOUBLE) AS min, "
        f"CAST(max({c}) AS DOUBLE) AS max, quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.75) AS q3 "
        f"FROM mf GROUP BY 1" for c in _MONITORED)
    outl = " UNION ALL ".join(
        f"SELECT mf.dataset, '{c}' AS column_name, count(*) FILTER ({c} < q1 - 1.5 * (q3 - q1) OR "
        f"{c} > q3 + 1.5 * (q3 - q1)) AS n_outliers FROM mf JOIN st ON st.dataset = mf.dataset "
        f"AND st.column_name = '{c}' GROUP BY 1" for c in _MONITORED)
    return _with_observations(
        ", mf AS (SELECT CASE WHEN service_date < DATE '2024-03-21' THEN 'baseline' ELSE 'current' END "
        f"AS dataset, {cols} FROM obs), st AS (" + per_col + "), o AS (" + outl + "), "
        f"dup AS (SELECT dataset, sum(c - 1) AS n_dup FROM (SELECT dataset, {cols}, count(*) AS c FROM mf "
        "GROUP BY ALL) GROUP BY 1) "
        "SELECT st.dataset, st.column_name, n_rows, n_missing, n_distinct, n_distinct = 1 AS is_constant, "
        "n_distinct = 0 AS is_empty, mean, std, min, max, q1, q3, CAST(coalesce(o.n_outliers, 0) AS BIGINT) "
        "AS n_outliers, CAST(dup.n_dup AS BIGINT) AS n_duplicate_rows FROM st "
        "LEFT JOIN o ON o.dataset = st.dataset AND o.column_name = st.column_name "
        "JOIN dup ON dup.dataset = st.dataset")


def first_per_group_sql() -> str:
    return _with_trip_updates(
        ", kept AS (SELECT tu.*, st.direction_id FROM tu JOIN static_trips st ON st.service_date = "
        "tu.service_date AND st.trip_id = tu.trip_id WHERE st.route_short_name = '541'), "
        "stops AS (SELECT kept.*, unnest(range(len(stu))) AS stop_index FROM kept), "
        "c AS (SELECT snapshot_file, entity_pos, CAST(stop_index AS INTEGER) AS stop_index, service_date, "
        "direction_id, stu[stop_index + 1].stop_sequence AS stop_sequence, "
        "CASE WHEN stu[stop_index + 1].arrival IS NOT NULL THEN coalesce(stu[stop_index + 1].arrival.delay, 0) "
        "END AS arrival_delay, CASE WHEN stu[stop_index + 1].departure IS NOT NULL "
        "THEN coalesce(stu[stop_index + 1].departure.delay, 0) END AS departure_delay, "
        "CASE WHEN ts IS NOT NULL AND ts <> 0 THEN make_timestamp((ts + 1800 - (ts + 1800) % 3600) * 1000000) "
        "END AS timestamp_rounded, header_timestamp FROM stops) "
        "SELECT snapshot_file, entity_pos, stop_index, service_date, direction_id, stop_sequence, arrival_delay, "
        "departure_delay, timestamp_rounded, CAST(hour(timestamp_rounded) AS INTEGER) AS hour FROM c "
        "QUALIFY row_number() OVER (PARTITION BY service_date, hour(timestamp_rounded), direction_id, "
        "stop_sequence ORDER BY header_timestamp, snapshot_file, entity_pos, stop_index) <= 3")


def _wide_rows(select: str, newest_only: bool = False) -> str:
    newest = (" WHERE header_timestamp = (SELECT max(header_timestamp) FROM feed_entities)"
              if newest_only else "")
    return _with_trip_updates(
        ", tun AS (SELECT * FROM tu" + newest + "), "
        "cr AS (SELECT service_date, route_id, route_short_name, route_type FROM (SELECT service_date, "
        "row_key, regexp_replace(route_id, '^\\s+|\\s+$', '', 'g') AS route_id, route_short_name, "
        "route_type FROM gtfs_routes) WHERE route_id IS NOT NULL AND route_id <> '' "
        "QUALIFY row_number() OVER (PARTITION BY service_date, route_id ORDER BY row_key DESC) = 1), "
        "w AS (SELECT tun.*, coalesce(nullif(regexp_replace(tun.feed_route_id, '^\\s+|\\s+$', '', 'g'), ''), "
        "st.route_id) AS route_id FROM tun LEFT JOIN static_trips st "
        "ON st.service_date = tun.service_date AND st.trip_id = tun.trip_id), "
        "x AS (SELECT w.*, unnest(range(len(stu))) AS stop_index FROM w), "
        "wide AS (SELECT x.snapshot_file, x.entity_pos, CAST(x.stop_index AS INTEGER) AS stop_index, "
        "x.entity_id, x.trip_id, x.route_id, cr.route_short_name, "
        "CASE WHEN regexp_full_match(regexp_replace(cr.route_type, '^\\s+|\\s+$', '', 'g'), '[+-]?[0-9]{1,9}') "
        "THEN CAST(regexp_replace(cr.route_type, '^\\s+|\\s+$', '', 'g') AS INTEGER) END AS route_type, "
        "x.raw_start_date AS start_date, x.vehicle_id, stu[stop_index + 1].stop_sequence AS stop_sequence, "
        "stu[stop_index + 1].stop_id AS stop_id, "
        "CASE WHEN stu[stop_index + 1].arrival IS NOT NULL THEN coalesce(stu[stop_index + 1].arrival.delay, 0) "
        "END AS arrival_delay, stu[stop_index + 1].arrival.time AS arrival_time, "
        "CASE WHEN stu[stop_index + 1].departure IS NOT NULL "
        "THEN coalesce(stu[stop_index + 1].departure.delay, 0) END AS departure_delay, "
        "stu[stop_index + 1].departure.time AS departure_time, "
        "CASE WHEN ts <> 0 THEN ts END AS feed_timestamp, "
        "CASE WHEN ts IS NOT NULL AND ts <> 0 THEN make_timestamp((ts - ts % 3600) * 1000000) END AS hour_start "
        "FROM x LEFT JOIN cr ON cr.service_date = x.service_date AND cr.route_id = x.route_id)\n" + select)


def wide_stop_updates_etl_sql() -> str:
    return _wide_rows(
        "SELECT * FROM wide WHERE route_type = 700 OR NOT EXISTS (SELECT 1 FROM wide WHERE route_type = 700)")


def live_bus_metro_rows_sql() -> str:
    return _wide_rows(
        "SELECT snapshot_file, entity_pos, stop_index, entity_id, trip_id, route_id, route_short_name, "
        "route_type, stop_sequence, stop_id, arrival_delay, departure_delay, feed_timestamp, hour_start "
        "FROM wide WHERE route_type IN (700, 401)", newest_only=True)


def overlay_static_lookups_sql() -> str:
    return _with_trip_updates(
        ", tr AS (SELECT service_date, regexp_replace(trip_id, '^\\s+|\\s+$', '', 'g') AS trip_id, row_key, "
        "route_id, direction_id, trip_headsign, shape_id FROM gtfs_trips), "
        "ct AS (SELECT * FROM tr WHERE trip_id IS NOT NULL AND trip_id <> '' "
        "QUALIFY row_number() OVER (PARTITION BY service_date, trip_id ORDER BY row_key DESC) = 1), "
        "cr AS (SELECT service_date, route_id, route_short_name, route_long_name, route_type FROM ("
        "SELECT service_date, row_key, regexp_replace(route_id, '^\\s+|\\s+$', '', 'g') AS route_id, "
        "route_short_name, route_long_name, route_type FROM gtfs_routes) WHERE route_id IS NOT NULL "
        "AND route_id <> '' QUALIFY row_number() OVER (PARTITION BY service_date, route_id "
        "ORDER BY row_key DESC) = 1), "
        "s1 AS (SELECT tu.snapshot_file, tu.entity_pos, tu.service_date, tu.trip_id, ct.trip_id IS NOT NULL "
        "AS trip_hit, CASE WHEN ct.trip_id IS NOT NULL THEN ct.route_id ELSE tu.feed_route_id END AS route_id, "
        "CASE WHEN ct.trip_id IS NOT NULL THEN (CASE WHEN regexp_full_match(regexp_replace(ct.direction_id, "
        "'^\\s+|\\s+$', '', 'g'), '[+-]?[0-9]{1,9}') THEN CAST(regexp_replace(ct.direction_id, '^\\s+|\\s+$', '', "
        "'g') AS INTEGER) END) ELSE e.trip_update.trip.direction_id END AS direction_id, "
        "CASE WHEN ct.trip_id IS NOT NULL THEN ct.trip_headsign END AS trip_headsign, "
        "CASE WHEN ct.trip_id IS NOT NULL THEN ct.shape_id END AS shape_id FROM tu "
        "JOIN ent e ON e.snapshot_file = tu.snapshot_file AND e.entity_pos = tu.entity_pos "
        "LEFT JOIN ct ON ct.service_date = tu.service_date AND ct.trip_id = tu.trip_id) "
        "SELECT s1.snapshot_file, s1.entity_pos, s1.trip_id, s1.route_id, s1.direction_id, s1.trip_headsign, "
        "s1.shape_id, cr.route_short_name, cr.route_long_name, "
        "CASE WHEN cr.route_id IS NOT NULL AND regexp_full_match(regexp_replace(cr.route_type, '^\\s+|\\s+$', '', "
        "'g'), '[+-]?[0-9]{1,9}') THEN CAST(regexp_replace(cr.route_type, '^\\s+|\\s+$', '', 'g') AS INTEGER) "
        "END AS route_type, s1.trip_hit, cr.route_id IS NOT NULL AS route_hit FROM s1 "
        "LEFT JOIN cr ON cr.service_date = s1.service_date "
        "AND cr.route_id = regexp_replace(s1.route_id, '^\\s+|\\s+$', '', 'g')")


def weather_window_coverage_sql() -> str:
    return (
        "WITH d AS (SELECT * FROM weather_payloads QUALIFY row_number() OVER (PARTITION BY payload_id "
        "ORDER BY fetched_at) = 1), "
        "w AS (SELECT payload_id, endpoint, hourly, "
        "CAST(timezone('Europe/Stockholm', fetched_at) AS DATE) AS fetch_date FROM d), "
        "b AS (SELECT *, CASE WHEN endpoint = 'archive' THEN DATE '2024-01-01' ELSE fetch_date END AS window_start, "
        "CASE WHEN endpoint = 'archive' THEN fetch_date - 1 ELSE fetch_date + 7 END AS window_end FROM w), "
        "exp AS (SELECT payload_id, strftime(day + INTERVAL (h) HOUR, '%Y-%m-%dT%H:%M') AS label FROM b, "
        "range(window_start, window_end + 1, INTERVAL 1 DAY) AS r(day), range(0, 24) AS hh(h) "
        "WHERE window_start <= window_end), "
        "t AS (SELECT payload_id, window_start, window_end, unnest(range(1, len(hourly.time) + 1)) AS i, hourly "
        "FROM b), "
        "te AS (SELECT payload_id, hourly.time[i] AS label, hourly.temperature_2m[i] AS temp, "
        "CAST(try_strptime(hourly.time[i], '%Y-%m-%dT%H:%M') AS DATE) BETWEEN window_start AND window_end "
        "AS inside FROM t), "
        "agg AS (SELECT payload_id, count(*) FILTER (NOT coalesce(inside, false)) AS n_outside, "
        "count(*) FILTER (coalesce(inside, false) AND temp IS NULL) AS n_null_temperature FROM te GROUP BY 1), "
        "e AS (SELECT payload_id, count(*) AS n_expected, count(*) FILTER (label NOT IN (SELECT label FROM te "
        "WHERE te.payload_id = exp.payload_id AND label IS NOT NULL)) AS n_missing FROM exp GROUP BY 1) "
        "SELECT b.payload_id, b.endpoint, b.fetch_date, b.window_start, b.window_end, "
        "CAST(coalesce(e.n_expected, 0) AS BIGINT) AS n_expected, CAST(coalesce(e.n_missing, 0) AS BIGINT) "
        "AS n_missing, CAST(coalesce(agg.n_outside, 0) AS BIGINT) AS n_outside, "
        "CAST(coalesce(agg.n_null_temperature, 0) AS BIGINT) AS n_null_temperature, "
        + " AND ".join(f"coalesce(len(b.hourly.{c}), -1) = coalesce(len(b.hourly.time), 0)"
                       for c in ["temperature_2m", "precipitation", "rain", "snowfall", "weather_code",
                                 "cloud_cover", "wind_speed_10m", "wind_gusts_10m", "wind_direction_10m",
                                 "dew_point_2m", "shortwave_radiation", "uv_index"])
        + " AS lengths_equal FROM b LEFT JOIN e USING (payload_id) LEFT JOIN agg USING (payload_id)")


def _candidates(select: str, line_filter: str = "st.route_short_name = '541'") -> str:
    return _with_trip_updates(
        ", kept AS (SELECT tu.*, st.direction_id, st.route_short_name FROM tu JOIN static_trips st "
        "ON st.service_date = tu.service_date AND st.trip_id = tu.trip_id WHERE " + line_filter + "), "
        "stops AS (SELECT kept.*, unnest(range(len(stu))) AS stop_index FROM kept), "
        "c AS (SELECT snapshot_file, entity_pos, CAST(stop_index AS INTEGER) AS stop_index, service_date, "
        "route_short_name, trip_id, direction_id, stu[stop_index + 1].stop_sequence AS stop_sequence, "
        "CASE WHEN stu[stop_index + 1].arrival IS NOT NULL THEN coalesce(stu[stop_index + 1].arrival.delay, 0) "
        "END AS arrival_delay, CASE WHEN stu[stop_index + 1].departure IS NOT NULL "
        "THEN coalesce(stu[stop_index + 1].departure.delay, 0) END AS departure_delay, "
        "CASE WHEN ts IS NOT NULL AND ts <> 0 THEN make_timestamp((ts + 1800 - (ts + 1800) % 3600) * 1000000) "
        "END AS timestamp_rounded FROM stops)\n" + select)


def stream_line_delays_sql() -> str:
    return _candidates(
        "SELECT snapshot_file, entity_pos, stop_index, service_date, trip_id, direction_id, stop_sequence, "
        "arrival_delay, departure_delay, timestamp_rounded, CAST(hour(timestamp_rounded) AS INTEGER) AS hour "
        "FROM c")


def replay_landed_records_sql() -> str:
    return _candidates(
        "SELECT snapshot_file, entity_pos, stop_index, service_date, route_short_name, trip_id, direction_id, "
        "stop_sequence, arrival_delay, departure_delay, timestamp_rounded, "
        "CAST(hour(timestamp_rounded) AS INTEGER) AS hour FROM c")


def stream_hourly_line_delays_sql() -> str:
    return _candidates(
        "SELECT route_short_name, timestamp_rounded, CAST(count(*) AS BIGINT) AS n_rows, "
        "CAST(count(*) FILTER (departure_delay > 0) AS BIGINT) AS n_late, avg(departure_delay) AS mean_delay_s "
        "FROM c WHERE departure_delay IS NOT NULL AND timestamp_rounded IS NOT NULL GROUP BY 1, 2",
        line_filter="st.route_short_name IS NOT NULL")


def correlation_matrix_diff_sql() -> str:
    cols = ["departure_delay", *_CORR_FEATURES]
    groups = {"not_late": "departure_delay <= 0", "late": "departure_delay > 0"}
    parts = []
    for a in cols:
        for b in cols:
            nl, lt = _pearson(a, b, groups["not_late"]), _pearson(a, b, groups["late"])
            parts.append(f"SELECT 'not_late' AS matrix, '{a}' AS col_a, '{b}' AS col_b, {nl} AS r FROM d")
            parts.append(f"SELECT 'late', '{a}', '{b}', {lt} FROM d")
            parts.append(f"SELECT 'difference', '{a}', '{b}', ({lt}) - ({nl}) FROM d")
    return _with_observations(", d AS (SELECT * FROM obs WHERE departure_delay IS NOT NULL) "
                              + " UNION ALL ".join(parts))


def hourly_quantile_baseline_metrics_sql() -> str:
    split = chronological_split_sql()
    return (
        "WITH s AS (" + split + "), o AS (" + _with_observations(
            "SELECT snapshot_file, entity_pos, stop_index, hour, departure_delay FROM obs "
            "WHERE departure_delay IS NOT NULL") + "), "
        "r AS (SELECT s.split, o.hour, CAST(greatest(o.departure_delay, 0) AS DOUBLE) AS y FROM s JOIN o "
        "USING (snapshot_file, entity_pos, stop_index)), "
        "m(model, alpha, k) AS (VALUES ('P50', CAST(0.5 AS DOUBLE), 1), ('P80', CAST(0.8 AS DOUBLE), 2), ('P90', CAST(0.9 AS DOUBLE), 3)), "
        "qh AS (SELECT hour, quantile_cont(y, [0.5, 0.8, 0.9]) AS qs FROM r WHERE split = 'train' "
        "AND hour IS NOT NULL GROUP BY 1), "
        "qa AS (SELECT quantile_cont(y, [0.5, 0.8, 0.9]) AS qs FROM r WHERE split = 'train'), "
        "p AS (SELECT m.model, m.alpha, r.y, coalesce(qh.qs[m.k], qa.qs[m.k]) AS p FROM r CROSS JOIN m "
        "LEFT JOIN qh ON qh.hour = r.hour CROSS JOIN qa WHERE r.split = 'test') "
        "SELECT model, alpha, CAST(count(*) AS BIGINT) AS n_test, avg(abs(y - p)) AS mae, "
        "avg(abs(y - p)) / 60 AS mae_min, sqrt(avg((y - p) * (y - p))) AS rmse, "
        "1 - sum((y - p) * (y - p)) / nullif(var_pop(y) * count(*), 0) AS r2, "
        "avg(CASE WHEN y <= p THEN 1.0 ELSE 0.0 END) AS reliability, avg(p) AS mean_prediction, "
        "avg(y) AS mean_actual, avg(CASE WHEN y >= p THEN alpha * (y - p) ELSE (1 - alpha) * (p - y) END) "
        "AS pinball FROM p GROUP BY 1, 2")
