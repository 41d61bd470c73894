"""Reading the landed input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from punctual.session import pin_utc, ship_package

INPUT_TABLES = (
    "feed_entities", "feed_archives", "gtfs_trips", "gtfs_routes", "gtfs_stops",
    "weather_payloads", "prediction_requests",
)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed Parquet table ``<base_dir>/<name>.parquet``."""
    pin_utc(spark)
    ship_package(spark)
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
