"""Frames shared by several jobs, built from the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from punctual.config import DEFAULT_LINE
from punctual.operators.observations import OBSERVATION_COLUMNS, departures_with_weather
from punctual.operators.static_lookup import current_static_trips
from punctual.operators.weather_etl import weather_hours
from punctual.tables import read_table


def static_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_static_trips(read_table(spark, base_dir, "gtfs_trips"),
                                read_table(spark, base_dir, "gtfs_routes"))


def archive_weather(spark: SparkSession, base_dir: str) -> DataFrame:
    return weather_hours(read_table(spark, base_dir, "weather_payloads"), "archive")


def forecast_weather(spark: SparkSession, base_dir: str) -> DataFrame:
    return weather_hours(read_table(spark, base_dir, "weather_payloads"), "forecast")


def observations_full(spark: SparkSession, base_dir: str, line: str = DEFAULT_LINE) -> DataFrame:
    """Departures of one line with every weather and calendar column of their hour."""
    return departures_with_weather(read_table(spark, base_dir, "feed_entities"),
                                   static_trips(spark, base_dir), archive_weather(spark, base_dir),
                                   [line])


def observations(spark: SparkSession, base_dir: str, line: str = DEFAULT_LINE) -> DataFrame:
    """The analysis frame of one line: its departures with weather and calendar."""
    return observations_full(spark, base_dir, line).select(*OBSERVATION_COLUMNS)
