"""Current static lookups per service date.

Static ids change from day to day, so every join to a static table includes
``service_date``. Within a day the row with the largest ``row_key`` (the one
latest in the file) is current, even when its other fields are empty.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from punctual.functions.keys import int_or_null, nonempty, trim_key


def latest_per_key(df: DataFrame, keys: list[str], order_col: str, fields: list[str]) -> DataFrame:
    """Keep, per key, the fields of the row with the largest ``order_col``.

    A grouped ``max_by`` aggregates partially before the shuffle, so a key with
    many rows costs one partial row per task.
    """
    winner = F.max_by(F.struct(*[F.col(f) for f in fields]), F.col(order_col)).alias("_w")
    return df.groupBy(*keys).agg(winner).select(*keys, *[F.col(f"_w.{f}").alias(f) for f in fields])


def build_lookup(df: DataFrame, key: str, fields: list[str], order_col: str = "row_key",
                 partition_cols: tuple[str, ...] = ("service_date",)) -> DataFrame:
    """Lookup of ``fields`` by trimmed ``key``; NULL or empty keys are skipped, the last row wins."""
    keyed = df.withColumn(key, trim_key(key)).where(F.col(key).isNotNull() & (F.col(key) != ""))
    return latest_per_key(keyed, [*partition_cols, key], order_col, fields)


def current_trips(trips: DataFrame) -> DataFrame:
    """One row per (service_date, trimmed trip_id): the latest trips.txt line."""
    t = trips.select("service_date", "row_key", "trip_id", trim_key("route_id").alias("route_id"),
                     F.col("route_id").alias("raw_route_id"), "direction_id", "trip_headsign",
                     "shape_id")
    return build_lookup(t, "trip_id", ["route_id", "raw_route_id", "direction_id", "trip_headsign",
                                       "shape_id"])


def current_routes(routes: DataFrame) -> DataFrame:
    """One row per (service_date, trimmed route_id): the latest routes.txt line."""
    r = routes.select("service_date", "row_key", "route_id", "route_short_name", "route_long_name",
                      "route_type")
    return build_lookup(r, "route_id", ["route_short_name", "route_long_name", "route_type"])


def current_static_trips(trips: DataFrame, routes: DataFrame) -> DataFrame:
    """Current trips with their route's public line name and type, by service date.

    direction_id and route_type become integers (NULL when empty or not an
    integer); route fields are NULL when the trip's route is unknown that day.
    """
    t = current_trips(trips)
    r = current_routes(routes).select("service_date", "route_id", "route_short_name",
                                      int_or_null("route_type").alias("route_type"))
    return (t.join(r, ["service_date", "route_id"], "left")
            .select("service_date", "trip_id", "route_id",
                    int_or_null("direction_id").alias("direction_id"),
                    "trip_headsign", "shape_id", "route_short_name", "route_type"))


def line_trips(static_trips: DataFrame, lines: list[str]) -> DataFrame:
    """Current trips whose public line name is one of ``lines`` (exact match)."""
    return static_trips.where(F.col("route_short_name").isin(*lines))


@F.pandas_udf(StringType())
def composed(text: pd.Series) -> pd.Series:
    """Text in composed Unicode form (NFC), which no built-in function gives."""
    return text.str.normalize("NFC")


def written_number(c: str) -> Column:
    """The decimal number written in a text, NULL when it is none."""
    text = trim_key(c)
    return F.when(text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"), text.try_cast("double"))


def current_stops(stops: DataFrame) -> DataFrame:
    """One row per (service_date, trimmed stop_id): the latest stops.txt line, with clean name and position."""
    fields = ["stop_name", "stop_lat", "stop_lon", "parent_station", "platform_code"]
    current = build_lookup(stops.select("service_date", "row_key", "stop_id", *fields), "stop_id", fields)
    return current.select("service_date", "stop_id", composed(trim_key("stop_name")).alias("stop_name"),
                          written_number("stop_lat").alias("stop_lat"), written_number("stop_lon").alias("stop_lon"),
                          *(nonempty(trim_key(c)).alias(c) for c in ("parent_station", "platform_code")))
