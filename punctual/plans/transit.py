"""Transit jobs over the landed feed entities and static tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctual.config import BUS_ROUTE_TYPE, DEFAULT_LINE
from punctual.functions.keys import trim_key
from punctual.functions.timecols import round_to_hour
from punctual.operators import transit_etl as T
from punctual.operators.feed import distinct_entities, trip_updates, wide_stop_rows
from punctual.operators.observations import ROW_KEY, candidate_stop_rows
from punctual.operators.sampling import cap_per_group
from punctual.operators.static_lookup import current_routes, current_stops
from punctual.plans.frames import static_trips
from punctual.session import dataset_dir
from punctual.sinks import replace_table, write_partitions
from punctual.tables import read_table
from punctual.versions import last_commit, read_version


CANCELLED = 3  # schedule_relationship of a cancelled trip


def _lines(lines) -> list[str]:
    return [DEFAULT_LINE] if lines is None else list(lines)


def current_static_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current trip lookup per service date, with route and public line name."""
    return static_trips(spark, base_dir)


def stage_candidates(spark: SparkSession, base_dir: str, lines=None) -> DataFrame:
    """Hour-stamped stop rows of the lines' current trips, before the cap."""
    return candidate_stop_rows(read_table(spark, base_dir, "feed_entities"),
                               static_trips(spark, base_dir), _lines(lines))


def staged_line_delays(spark: SparkSession, base_dir: str, lines=None, k: int = 3,
                       seed: int = 42) -> DataFrame:
    """Candidates capped to min(k, n) per (service_date, hour, direction, stop), by seed."""
    return T.cap_stop_rows(stage_candidates(spark, base_dir, lines), k, seed)


def stage_line_delays(spark: SparkSession, base_dir: str, lines=None, k: int = 3,
                      seed: int = 42, target: str | None = None) -> DataFrame:
    """Stage capped stop delays into a table partitioned by service date.

    Rerunning replaces only the service dates of the feed, those without rows included.
    Returns the staged table as written.
    """
    target = target or _staged_path(spark, base_dir, lines)
    staged = staged_line_delays(spark, base_dir, lines, k, seed).select(*T.STAGED_COLUMNS, *ROW_KEY)
    write_partitions(staged, target, "service_date", processed=_feed_dates(spark, base_dir))
    return read_version(spark, target).select(*T.STAGED_COLUMNS)


def _staged_path(spark: SparkSession, base_dir: str, lines=None) -> str:
    return dataset_dir(spark, base_dir, "stg_transport", "_".join(_lines(lines)))


def stored_line_delays(spark: SparkSession, base_dir: str, lines=None) -> DataFrame:
    """The staged table of the lines with each row's key, for training; it is staged first if it never was."""
    path = _staged_path(spark, base_dir, lines)
    if last_commit(spark, path) is None:
        stage_line_delays(spark, base_dir, lines)
    return read_version(spark, path)


def first_per_group(spark: SparkSession, base_dir: str, lines=None, k: int = 3) -> DataFrame:
    """The first k candidates per (service_date, hour, direction, stop) in arrival order."""
    cand = stage_candidates(spark, base_dir, lines)
    order = [F.col(c).asc() for c in ["header_timestamp", "snapshot_file", "entity_pos", "stop_index"]]
    capped = cap_per_group(cand, T.CAP_GROUP, order, k)
    return capped.select("snapshot_file", "entity_pos", "stop_index", "service_date", "direction_id",
                         "stop_sequence", "arrival_delay", "departure_delay", "timestamp_rounded",
                         "hour")


def _trip_updates(spark: SparkSession, base_dir: str, entities: DataFrame | None = None) -> DataFrame:
    """Trip updates, each once. Fields are chosen before copies are dropped, so that no others are shuffled."""
    ent = read_table(spark, base_dir, "feed_entities") if entities is None else entities
    return distinct_entities(trip_updates(ent))


def _feed_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    return trip_updates(read_table(spark, base_dir, "feed_entities")).select("service_date").distinct()


def summarize_trip_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per trip update with its number of stop updates and line details."""
    return T.summarize_trip_updates(_trip_updates(spark, base_dir), static_trips(spark, base_dir))


def overlay_static_lookups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trip updates enriched by the trip lookup, then the route lookup."""
    return T.overlay_static_lookups(_trip_updates(spark, base_dir),
                                    read_table(spark, base_dir, "gtfs_trips"),
                                    read_table(spark, base_dir, "gtfs_routes"))


def wide_rows(spark: SparkSession, base_dir: str, entities: DataFrame | None = None) -> DataFrame:
    """Wide stop-update rows of every route type, routes backfilled from the static trips."""
    return wide_stop_rows(_routed(spark, base_dir, _trip_updates(spark, base_dir, entities)))


def _routed(spark: SparkSession, base_dir: str, tu: DataFrame) -> DataFrame:
    return T.with_routes(tu, static_trips(spark, base_dir), read_table(spark, base_dir, "gtfs_routes"))


def wide_stop_updates_etl(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Wide stop rows, buses only when present, written as Parquet by service date.

    Whether there are buses is read from the routes of trip updates with stops, copies included: no stop list is read.
    """
    target = target or dataset_dir(spark, base_dir, "wide_stop_updates")
    reported = trip_updates(read_table(spark, base_dir, "feed_entities")).where("n_stop_updates > 0")
    kept = T.keep_bus_when_present(_routed(spark, base_dir, _trip_updates(spark, base_dir)),
                                   _routed(spark, base_dir, reported))
    write_partitions(wide_stop_rows(kept).select(*T.WIDE_COLUMNS, "service_date"), target, "service_date",
                     processed=_feed_dates(spark, base_dir))
    return read_version(spark, target).select(*T.WIDE_COLUMNS)


BUS_STOP_COLUMNS = ["snapshot_file", "entity_pos", "stop_index", "service_date", "trip_id", "route_short_name",
                    "stop_sequence", "stop_id", "arrival_delay", "departure_delay", "hour_start", "stop_name", "stop_lat",
                    "stop_lon", "parent_station", "platform_code"]


def bus_stop_updates_with_stops(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stop updates of buses with the name, position and parent station that the stop had on that date."""
    buses = _routed(spark, base_dir, _trip_updates(spark, base_dir)).where(F.col("route_type") == BUS_ROUTE_TYPE)
    stops = current_stops(read_table(spark, base_dir, "gtfs_stops")).withColumnRenamed("stop_id", "stop_key")
    rows = wide_stop_rows(buses).withColumn("stop_key", trim_key("stop_id"))
    return rows.join(stops, ["service_date", "stop_key"], "left").select(*BUS_STOP_COLUMNS)


def service_delivery_by_line(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per date and line, how many timetabled trips were reported, cancelled or never mentioned.

    A trip counts as cancelled when its newest report says so. Only one row per trip leaves each task.
    """
    newest = F.max(F.struct("header_timestamp", F.coalesce(F.col("trip_relationship") == CANCELLED, F.lit(False)).alias("off")))
    reports = (trip_updates(read_table(spark, base_dir, "feed_entities")).groupBy("service_date", "trip_id")
               .agg(newest.alias("newest")))
    trips = static_trips(spark, base_dir).join(reports, ["service_date", "trip_id"], "left")
    lines = trips.groupBy("service_date", "route_short_name").agg(
        F.count(F.lit(1)).alias("n_scheduled"), F.count("newest").alias("n_reported"),
        F.count_if(F.col("newest").isNull()).alias("n_silent"), F.count_if("newest.off").alias("n_cancelled"))
    return lines.withColumn("cancelled_share", F.try_divide("n_cancelled", "n_reported"))


LIVE_COLUMNS = ["snapshot_file", "entity_pos", "stop_index", "entity_id", "trip_id", "route_id",
                "route_short_name", "route_type", "stop_sequence", "stop_id", "arrival_delay",
                "departure_delay", "feed_timestamp", "hour_start"]


def live_bus_metro_rows(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Wide rows of the newest snapshot for bus and metro routes; overwrites the live output."""
    target = target or dataset_dir(spark, base_dir, "live_bus_metro")
    newest = T.newest_snapshot(read_table(spark, base_dir, "feed_entities"))
    rows = T.keep_bus_and_metro(wide_rows(spark, base_dir, newest)).select(*LIVE_COLUMNS)
    replace_table(rows, target)
    return read_version(spark, target)


def counts_by_line(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per public line: stop rows and non-NULL counts of the main fields."""
    rows = wide_rows(spark, base_dir).where(F.col("route_short_name").isNotNull())
    return rows.groupBy("route_short_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("departure_delay").alias("n_departure_delay"),
        F.count("arrival_delay").alias("n_arrival_delay"),
        F.count("feed_timestamp").alias("n_feed_timestamp"),
        F.count("vehicle_id").alias("n_vehicle_id"),
        F.count_distinct("trip_id").alias("n_trips"))


def distinct_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (line, route type) pairs in the feed and in the static routes, with row counts."""
    from punctual.functions.keys import int_or_null
    feed = (wide_rows(spark, base_dir).where(F.col("route_short_name").isNotNull())
            .groupBy("route_short_name", "route_type").agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit("feed").alias("source"), "route_short_name", "route_type", "n_rows"))
    routes = current_routes(read_table(spark, base_dir, "gtfs_routes"))
    static = (routes.where(F.col("route_short_name").isNotNull())
              .groupBy("route_short_name", int_or_null("route_type").alias("route_type"))
              .agg(F.count(F.lit(1)).alias("n_rows"))
              .select(F.lit("static").alias("source"), "route_short_name", "route_type", "n_rows"))
    return feed.unionByName(static)


def all_line_departures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Departure rows of every matched line, without weather."""
    rows = candidate_stop_rows(read_table(spark, base_dir, "feed_entities"),
                               static_trips(spark, base_dir), None)
    return rows.where(F.col("has_departure") & F.col("route_short_name").isNotNull())


def approx_delay_quantiles_by_line(spark: SparkSession, base_dir: str,
                                   accuracy: int = 10000) -> DataFrame:
    """Approximate P50/P80/P90 of departure delay per line and UTC hour.

    ``percentile_approx`` keeps a mergeable sketch per group; its rank error is
    at most n / accuracy, well inside one percent of the group size.
    """
    rows = all_line_departures(spark, base_dir).where(
        F.col("departure_delay").isNotNull() & F.col("hour").isNotNull())
    q = F.percentile_approx("departure_delay", [0.5, 0.8, 0.9], accuracy)
    return rows.groupBy("route_short_name", "hour").agg(
        F.count(F.lit(1)).alias("n_rows"), q.alias("q")).select(
        "route_short_name", "hour", "n_rows", F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p80"), F.col("q")[2].alias("p90"))


def approx_active_vehicles_by_line(spark: SparkSession, base_dir: str, lg_k: int = 14) -> DataFrame:
    """Distinct vehicles per service date and line, from mergeable HLL sketches."""
    tu = _trip_updates(spark, base_dir).where(F.col("vehicle_id").isNotNull())
    st = static_trips(spark, base_dir).where(F.col("route_short_name").isNotNull()).select(
        "service_date", "trip_id", "route_short_name")
    rows = tu.join(st, ["service_date", "trip_id"], "inner")
    return rows.groupBy("service_date", "route_short_name").agg(
        F.count(F.lit(1)).alias("n_entities"),
        F.hll_sketch_estimate(F.hll_sketch_agg("vehicle_id", lg_k)).alias("approx_vehicles"))


REPLAY_COLUMNS = ["snapshot_file", "entity_pos", "stop_index", "service_date", "route_short_name",
                  "trip_id", "direction_id", "stop_sequence", "arrival_delay", "departure_delay",
                  "timestamp_rounded", "hour"]


def replay_landed_records(spark: SparkSession, base_dir: str, lines=None, start: str | None = None,
                          end: str | None = None, target: str | None = None) -> DataFrame:
    """Land raw stop records as JSON by date, read back those of the asked lines and dates, and stage them.

    ``start`` and ``end`` are inclusive service dates. The staged rows also go to a table by service date.
    """
    from punctual.sources.landing import land_records, read_landed
    target = target or dataset_dir(spark, base_dir, "landed_json")
    asked = F.col("route_short_name").isin(_lines(lines))
    if start is not None:
        asked &= F.col("service_date") >= F.to_date(F.lit(start))
    if end is not None:
        asked &= F.col("service_date") <= F.to_date(F.lit(end))
    dates = _feed_dates(spark, base_dir)
    if start is not None:
        dates = dates.where(F.col("service_date") >= F.to_date(F.lit(start)))
    if end is not None:
        dates = dates.where(F.col("service_date") <= F.to_date(F.lit(end)))
    land_records(stage_candidates(spark, base_dir, lines).where(asked), target, "transport")
    back = read_landed(spark, target, "transport").where(asked)
    staged = back.withColumn("timestamp_rounded", round_to_hour("timestamp")).withColumn(
        "hour", F.hour("timestamp_rounded"))
    staged = staged.select(*REPLAY_COLUMNS)
    write_partitions(staged, dataset_dir(spark, base_dir, "replayed", "_".join(_lines(lines))), "service_date",
                     processed=dates)
    return staged
