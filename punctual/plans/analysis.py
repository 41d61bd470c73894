"""Delay analysis jobs over one line's observation frame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from punctual.config import DEFAULT_LINE
from punctual.operators import profiles
from punctual.plans.frames import observations


def line_delay_observations(spark: SparkSession, base_dir: str, line: str = DEFAULT_LINE) -> DataFrame:
    """Every departure of a line with the weather and calendar of its rounded hour."""
    return observations(spark, base_dir, line)


def line_delay_by_weather(spark: SparkSession, base_dir: str, line: str = DEFAULT_LINE) -> DataFrame:
    """How likely and how large a departure delay is in each kind of weather."""
    return profiles.delay_by_weather(observations(spark, base_dir, line))


def delay_by_hour(spark: SparkSession, base_dir: str, line: str = DEFAULT_LINE) -> DataFrame:
    return profiles.delay_by_hour(observations(spark, base_dir, line))


def delay_by_weekday(spark: SparkSession, base_dir: str, line: str = DEFAULT_LINE) -> DataFrame:
    return profiles.delay_by_weekday(observations(spark, base_dir, line))


def delay_bands(spark: SparkSession, base_dir: str, line: str = DEFAULT_LINE) -> DataFrame:
    return profiles.delay_bands(observations(spark, base_dir, line))


def delay_histogram(spark: SparkSession, base_dir: str, line: str = DEFAULT_LINE) -> DataFrame:
    return profiles.delay_histogram(observations(spark, base_dir, line))


def delay_box_stats(spark: SparkSession, base_dir: str, line: str = DEFAULT_LINE) -> DataFrame:
    return profiles.delay_box_stats(observations(spark, base_dir, line))


def delay_overview(spark: SparkSession, base_dir: str, line: str = DEFAULT_LINE) -> DataFrame:
    return profiles.delay_overview(observations(spark, base_dir, line))


def delay_median_mode(spark: SparkSession, base_dir: str, line: str = DEFAULT_LINE) -> DataFrame:
    return profiles.delay_median_mode(observations(spark, base_dir, line))


def coverage_summary(spark: SparkSession, base_dir: str, line: str = DEFAULT_LINE) -> DataFrame:
    return profiles.coverage_summary(observations(spark, base_dir, line))


def conditional_correlation(spark: SparkSession, base_dir: str, line: str = DEFAULT_LINE) -> DataFrame:
    return profiles.conditional_correlation(observations(spark, base_dir, line))


def correlation_matrix_diff(spark: SparkSession, base_dir: str, line: str = DEFAULT_LINE) -> DataFrame:
    return profiles.correlation_matrix_diff(observations(spark, base_dir, line))


def describe_columns(spark: SparkSession, base_dir: str, line: str = DEFAULT_LINE) -> DataFrame:
    return profiles.describe_columns(observations(spark, base_dir, line))


def null_and_cardinality_audit(spark: SparkSession, base_dir: str,
                               line: str = DEFAULT_LINE) -> DataFrame:
    return profiles.null_and_cardinality_audit(observations(spark, base_dir, line))
