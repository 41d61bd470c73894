"""Weather ETL: raw documents -> one row per UTC hour with features.

Local wall-clock labels become UTC instants; per instant the freshest document
wins, and within it the later local label (the spring gap maps two labels to
one instant). Daylight, frost-risk and calendar flags are computed from the
local time and date. The per-instant winner is a grouped ``max_by``, which
aggregates partially before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctual.config import LOCAL_TZ
from punctual.functions.calendar import calendar_columns
from punctual.functions.ids import uuid_from_key
from punctual.functions.timecols import parse_wall_clock, wall_clock_to_utc
from punctual.functions.weather import daylight_flag, risk_flags_by_code
from punctual.sources.weather_docs import (HOURLY_MEASURES, conform_documents, daily_rows,
                                           distinct_documents, hourly_rows, length_check)

WEATHER_COLUMNS = [
    "timestamp_rounded", "observation_uuid", "temperature_2m", "precipitation", "rain",
    "snowfall", "weather_code", "cloud_cover", "wind_speed_10m", "wind_gusts_10m",
    "wind_direction_10m", "dew_point_2m", "shortwave_radiation", "uv_index", "soleil_leve",
    "risque_gel_pluie", "risque_gel_neige", "neige_fondue", "year", "month", "day_of_week",
    "est_weekend", "est_jour_ferie", "vacances_scolaires",
]


def checked_documents(payloads: DataFrame, endpoint: str) -> DataFrame:
    """Distinct documents of one endpoint with their ``reject_reason``."""
    docs = conform_documents(payloads).where(F.col("endpoint") == endpoint)
    return length_check(distinct_documents(docs))


def rejected_documents(payloads: DataFrame, endpoint: str) -> DataFrame:
    """Documents rejected whole, with the reason."""
    return (checked_documents(payloads, endpoint).where(F.col("reject_reason").isNotNull())
            .select("payload_id", "endpoint", "fetched_at", "reject_reason"))


def local_hours(docs: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Hourly rows of accepted documents with local time, local date and UTC instant."""
    rows = hourly_rows(docs.where(F.col("reject_reason").isNull()))
    local = parse_wall_clock("time")
    return (rows.withColumn("local_ts", local)
            .withColumn("local_date", F.to_date("local_ts"))
            .withColumn("timestamp_rounded", wall_clock_to_utc("local_ts", tz))
            .where(F.col("timestamp_rounded").isNotNull()))


def freshest_per_instant(hours: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """Per UTC instant, the row of the latest-fetched document, then the later local label.

    ``within`` names columns to tell apart, such as ``payload_id`` to let no document replace another.
    """
    fields = ["payload_id", "fetched_at", "local_ts", "local_date", *HOURLY_MEASURES]
    win = F.max_by(F.struct(*fields), F.struct("fetched_at", "local_ts", "payload_id")).alias("w")
    return hours.groupBy("timestamp_rounded", *(F.col(c).alias(f"_{c}") for c in within)).agg(win).select(
        "timestamp_rounded", *[F.col(f"w.{f}").alias(f) for f in fields])


def with_features(hours: DataFrame, docs: DataFrame, dataset: str) -> DataFrame:
    """Daylight from the document's own daily row, frost-risk and calendar flags, and the id."""
    daily = daily_rows(docs.where(F.col("reject_reason").isNull())).select(
        "payload_id",
        F.to_date("date_label").alias("local_date"),
        parse_wall_clock("sunrise_label").alias("sunrise"),
        parse_wall_clock("sunset_label").alias("sunset"),
    ).dropDuplicates(["payload_id", "local_date"])
    joined = hours.join(daily, ["payload_id", "local_date"], "left")
    cal = calendar_columns("local_date")
    out = joined.select(
        "timestamp_rounded",
        uuid_from_key(F.lit(dataset), F.unix_seconds("timestamp_rounded")).alias("observation_uuid"),
        *HOURLY_MEASURES,
        daylight_flag("local_ts", "sunrise", "sunset").alias("soleil_leve"),
        *[v.alias(k) for k, v in risk_flags_by_code("temperature_2m", "weather_code").items()],
        *[cal[k].alias(k) for k in ["year", "month", "day_of_week", "est_weekend",
                                    "est_jour_ferie", "vacances_scolaires"]],
        "local_ts", "payload_id", "fetched_at",
    )
    return out


def weather_hours(payloads: DataFrame, endpoint: str, keep_source: bool = False) -> DataFrame:
    """The staged weather table of one endpoint (``archive`` or ``forecast``)."""
    docs = checked_documents(payloads, endpoint)
    hours = freshest_per_instant(local_hours(docs))
    out = with_features(hours, docs, endpoint)
    if keep_source:
        return out
    return out.select(*WEATHER_COLUMNS)
