"""Hourly weather documents: parallel arrays under ``hourly`` and ``daily``.

A document is turned into rows with ``arrays_zip`` + ``posexplode``. Spark pads
unequal arrays with NULL, so lengths are checked first and a document whose
arrays differ is rejected whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

HOURLY_DOUBLE = ["temperature_2m", "precipitation", "rain", "snowfall", "wind_speed_10m",
                 "wind_gusts_10m", "dew_point_2m", "shortwave_radiation", "uv_index"]
HOURLY_INT = ["weather_code", "cloud_cover", "wind_direction_10m"]
HOURLY_MEASURES = ["temperature_2m", "precipitation", "rain", "snowfall", "weather_code",
                   "cloud_cover", "wind_speed_10m", "wind_gusts_10m", "wind_direction_10m",
                   "dew_point_2m", "shortwave_radiation", "uv_index"]
DAILY_FIELDS = ["sunrise", "sunset"]

HOURLY_SCHEMA = T.StructType(
    [T.StructField("time", T.ArrayType(T.StringType()))]
    + [T.StructField(c, T.ArrayType(T.DoubleType())) for c in
       ["temperature_2m", "precipitation", "rain", "snowfall"]]
    + [T.StructField("weather_code", T.ArrayType(T.IntegerType())),
       T.StructField("cloud_cover", T.ArrayType(T.IntegerType())),
       T.StructField("wind_speed_10m", T.ArrayType(T.DoubleType())),
       T.StructField("wind_gusts_10m", T.ArrayType(T.DoubleType())),
       T.StructField("wind_direction_10m", T.ArrayType(T.IntegerType())),
       T.StructField("dew_point_2m", T.ArrayType(T.DoubleType())),
       T.StructField("shortwave_radiation", T.ArrayType(T.DoubleType())),
       T.StructField("uv_index", T.ArrayType(T.DoubleType()))])
DAILY_SCHEMA = T.StructType([T.StructField(c, T.ArrayType(T.StringType()))
                             for c in ["time", "sunrise", "sunset"]])

# Explicit schema of one landed weather document.
DOCUMENT_SCHEMA = T.StructType([
    T.StructField("payload_id", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("elevation", T.DoubleType()),
    T.StructField("timezone", T.StringType()),
    T.StructField("utc_offset_seconds", T.IntegerType()),
    T.StructField("hourly", HOURLY_SCHEMA),
    T.StructField("daily", DAILY_SCHEMA),
])


def _conformed(held: T.StructType, field: T.StructField, path: str) -> Column:
    """One field of the explicit schema, found by its name at every level; NULL where the input lacks it."""
    if field.name not in held.names:
        return F.lit(None).cast(field.dataType).alias(field.name)
    value = F.col(f"{path}{field.name}")
    if isinstance(field.dataType, T.StructType):
        inner = [_conformed(held[field.name].dataType, f, f"{path}{field.name}.") for f in field.dataType]
        return F.when(value.isNotNull(), F.struct(*inner)).alias(field.name)
    return value.cast(field.dataType).alias(field.name)


def conform_documents(docs: DataFrame) -> DataFrame:
    """Cast documents to the explicit schema, whatever the order of their fields."""
    return docs.select(*(_conformed(docs.schema, field, "") for field in DOCUMENT_SCHEMA))


def distinct_documents(docs: DataFrame) -> DataFrame:
    """A document stored twice (same payload_id) counts once."""
    return docs.dropDuplicates(["payload_id"])


def length_check(docs: DataFrame) -> DataFrame:
    """Add ``reject_reason``: NULL when every hourly and every daily array has its time's length."""
    n_hourly = F.coalesce(F.size("hourly.time"), F.lit(-1))
    n_daily = F.coalesce(F.size("daily.time"), F.lit(-1))
    hourly_ok = F.lit(True)
    for c in HOURLY_MEASURES:
        hourly_ok = hourly_ok & (F.coalesce(F.size(f"hourly.{c}"), F.lit(-1)) == n_hourly)
    daily_ok = F.lit(True)
    for c in DAILY_FIELDS:
        daily_ok = daily_ok & (F.coalesce(F.size(f"daily.{c}"), F.lit(-1)) == n_daily)
    reason = (F.when(F.col("hourly").isNull(), F.lit("hourly_missing"))
              .when(~hourly_ok, F.lit("hourly_lengths_differ"))
              .when(F.col("daily").isNull(), F.lit("daily_missing"))
              .when(~daily_ok, F.lit("daily_lengths_differ")))
    return docs.withColumn("reject_reason", reason)


def hourly_rows(docs: DataFrame) -> DataFrame:
    """One row per hourly index: payload fields, ``hour_index``, ``time`` label and measures."""
    zipped = F.arrays_zip(*[F.col(f"hourly.{c}").alias(c) for c in ["time", *HOURLY_MEASURES]])
    rows = docs.select("payload_id", "fetched_at", "endpoint",
                       F.posexplode(zipped).alias("hour_index", "h"))
    return rows.select("payload_id", "fetched_at", "endpoint", "hour_index",
                       F.col("h.time").alias("time"),
                       *[F.col(f"h.{c}").alias(c) for c in HOURLY_MEASURES])


def daily_rows(docs: DataFrame) -> DataFrame:
    """One row per daily index: local date label, sunrise and sunset labels."""
    zipped = F.arrays_zip(*[F.col(f"daily.{c}").alias(c) for c in ["time", *DAILY_FIELDS]])
    rows = docs.select("payload_id", F.explode(zipped).alias("d"))
    return rows.select("payload_id", F.col("d.time").alias("date_label"),
                       F.col("d.sunrise").alias("sunrise_label"),
                       F.col("d.sunset").alias("sunset_label"))
