"""Transit ETL operators over trip updates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctual.config import BUS_ROUTE_TYPE, METRO_ROUTE_TYPE
from punctual.functions.keys import int_or_null, trim_key
from punctual.operators.feed import ENTITY_KEY, backfill_route
from punctual.operators.sampling import random_cap_per_group
from punctual.operators.static_lookup import current_routes, current_trips

CAP_GROUP = ["service_date", "hour", "direction_id", "stop_sequence"]
STOP_KEY = ["snapshot_file", "entity_pos", "stop_index"]

STAGED_COLUMNS = ["service_date", "route_short_name", "trip_id", "direction_id", "stop_sequence",
                  "arrival_delay", "departure_delay", "timestamp_rounded", "hour"]

WIDE_COLUMNS = ["snapshot_file", "entity_pos", "stop_index", "entity_id", "trip_id", "route_id",
                "route_short_name", "route_type", "start_date", "vehicle_id", "stop_sequence",
                "stop_id", "arrival_delay", "arrival_time", "departure_delay", "departure_time",
                "feed_timestamp", "hour_start"]


def cap_stop_rows(candidates: DataFrame, k: int, seed: int, group: list[str] = CAP_GROUP) -> DataFrame:
    """Exactly min(k, n) candidates per (service_date, hour, direction, stop), chosen by seed."""
    return random_cap_per_group(candidates, group, STOP_KEY, k, seed)


def with_routes(tu: DataFrame, static_trips: DataFrame, routes: DataFrame) -> DataFrame:
    """Trip updates with line name and integer type of the (backfilled) route of the day."""
    rows = backfill_route(tu, static_trips)
    r = current_routes(routes).select("service_date", "route_id", "route_short_name",
                                      int_or_null("route_type").alias("route_type"))
    return rows.join(r, ["service_date", "route_id"], "left")


def keep_bus_when_present(rows: DataFrame, witnesses: DataFrame | None = None) -> DataFrame:
    """Only route type 700 when any row has it; otherwise every row.

    ``witnesses`` are rows with the same route types that are cheaper to look through.
    """
    has_bus = (rows if witnesses is None else witnesses).agg(F.max((F.col("route_type") == BUS_ROUTE_TYPE).cast("int"))).scalar()
    return rows.where((F.col("route_type") == BUS_ROUTE_TYPE) | (F.coalesce(has_bus, F.lit(0)) == 0))


def keep_bus_and_metro(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("route_type").isin(BUS_ROUTE_TYPE, METRO_ROUTE_TYPE))


def newest_snapshot(entities: DataFrame) -> DataFrame:
    """Entities whose header time equals the largest header time of the table."""
    newest = entities.agg(F.max("header_timestamp")).scalar()
    return entities.where(F.col("header_timestamp") == newest)


def summarize_trip_updates(tu: DataFrame, static_trips: DataFrame) -> DataFrame:
    st = static_trips.select("service_date", "trip_id", "route_short_name", "route_type",
                             "direction_id")
    return (tu.join(st, ["service_date", "trip_id"], "left")
            .select(*ENTITY_KEY, "header_timestamp", "trip_id", "start_date", "vehicle_id",
                    "n_stop_updates", "route_short_name",
                    "route_type", "direction_id"))


def overlay_static_lookups(tu: DataFrame, trips: DataFrame, routes: DataFrame) -> DataFrame:
    """Apply the trip lookup, then the route lookup; a hit overwrites (even with NULL)."""
    t = current_trips(trips).select(
        "service_date", "trip_id", F.col("raw_route_id").alias("t_route_id"),
        int_or_null("direction_id").alias("t_direction_id"),
        F.col("trip_headsign").alias("t_headsign"), F.col("shape_id").alias("t_shape_id"),
        F.lit(True).alias("trip_hit"))
    step1 = tu.join(t, ["service_date", "trip_id"], "left").select(
        *ENTITY_KEY, "service_date", "trip_id",
        F.coalesce("trip_hit", F.lit(False)).alias("trip_hit"),
        F.when(F.col("trip_hit"), F.col("t_route_id")).otherwise(F.col("feed_route_id"))
        .alias("route_id"),
        F.when(F.col("trip_hit"), F.col("t_direction_id")).otherwise(F.col("feed_direction_id"))
        .alias("direction_id"),
        F.when(F.col("trip_hit"), F.col("t_headsign")).alias("trip_headsign"),
        F.when(F.col("trip_hit"), F.col("t_shape_id")).alias("shape_id"),
    ).withColumn("route_key", trim_key("route_id"))
    r = current_routes(routes).select(
        "service_date", F.col("route_id").alias("route_key"),
        F.col("route_short_name").alias("r_short"), F.col("route_long_name").alias("r_long"),
        int_or_null("route_type").alias("r_type"), F.lit(True).alias("route_hit"))
    step2 = step1.join(r, ["service_date", "route_key"], "left")
    hit = F.coalesce(F.col("route_hit"), F.lit(False))
    return step2.select(
        *ENTITY_KEY, "trip_id", "route_id", "direction_id", "trip_headsign", "shape_id",
        F.when(hit, F.col("r_short")).alias("route_short_name"),
        F.when(hit, F.col("r_long")).alias("route_long_name"),
        F.when(hit, F.col("r_type")).alias("route_type"),
        "trip_hit", hit.alias("route_hit"))
