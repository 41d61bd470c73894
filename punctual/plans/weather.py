"""Weather jobs over the landed weather documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctual.config import ARCHIVE_WEATHER_START, LOCAL_TZ
from punctual.functions.calendar import public_holiday_flag, school_holiday_flag
from punctual.functions.timecols import WALL_CLOCK_FORMAT, parse_wall_clock
from punctual.functions.weather import risk_flags_by_amount
from punctual.operators.weather_etl import (WEATHER_COLUMNS, checked_documents, freshest_per_instant, local_hours,
                                            rejected_documents, weather_hours)
from punctual.session import dataset_dir
from punctual.sinks import replace_keyed_table
from punctual.sources.weather_docs import HOURLY_MEASURES, conform_documents, distinct_documents
from punctual.tables import read_table
from punctual.versions import read_version


def _etl(spark: SparkSession, base_dir: str, endpoint: str, target: str | None) -> DataFrame:
    payloads = read_table(spark, base_dir, "weather_payloads")
    target = target or dataset_dir(spark, base_dir, f"stg_weather_{endpoint}")
    replace_keyed_table(weather_hours(payloads, endpoint), target, "observation_uuid")
    return read_version(spark, target).select(*WEATHER_COLUMNS)


def weather_archive_etl(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Archive documents -> one row per UTC hour; replaces the staged archive table."""
    return _etl(spark, base_dir, "archive", target)


def weather_forecast_etl(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Forecast documents -> one row per UTC hour, freshest forecast first."""
    return _etl(spark, base_dir, "forecast", target)


def weather_document_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents of either endpoint rejected whole, with the reason."""
    payloads = read_table(spark, base_dir, "weather_payloads")
    return rejected_documents(payloads, "archive").unionByName(rejected_documents(payloads, "forecast"))


def weather_risk_flags_by_amount(spark: SparkSession, base_dir: str) -> DataFrame:
    """Amount-based frost-risk flags beside the code-based ones, per archive hour."""
    hours = weather_hours(read_table(spark, base_dir, "weather_payloads"), "archive")
    amount = risk_flags_by_amount("temperature_2m", "precipitation", "snowfall")
    out = hours.select("timestamp_rounded", *[v.alias(k) for k, v in amount.items()],
                       "risque_gel_pluie", "risque_gel_neige", "neige_fondue")
    agree = ((F.col("risque_gel_pluie_amount") == F.col("risque_gel_pluie"))
             & (F.col("risque_gel_neige_amount") == F.col("risque_gel_neige"))
             & (F.col("neige_fondue_amount") == F.col("neige_fondue")))
    return out.withColumn("agree", F.when(agree, 1).otherwise(0))


def weather_window_coverage(spark: SparkSession, base_dir: str,
                            archive_start: str = ARCHIVE_WEATHER_START,
                            forecast_days: int = 7) -> DataFrame:
    """Check each document against the window it should cover.

    Archive: ``archive_start`` to the day before the fetch; forecast: the fetch
    day to ``forecast_days`` later. Per-document work is array arithmetic on
    the document's own row.
    """
    docs = distinct_documents(conform_documents(read_table(spark, base_dir, "weather_payloads")))
    fetch_date = F.to_date(F.from_utc_timestamp("fetched_at", LOCAL_TZ))
    is_archive = F.col("endpoint") == "archive"
    start = F.when(is_archive, F.to_date(F.lit(archive_start))).otherwise(fetch_date)
    end = F.when(is_archive, F.date_sub(fetch_date, 1)).otherwise(F.date_add(fetch_date, forecast_days))
    d = docs.select("payload_id", "endpoint", "hourly", fetch_date.alias("fetch_date"),
                    start.alias("window_start"), end.alias("window_end"))
    dates = F.when(F.col("window_start") <= F.col("window_end"),
                   F.sequence("window_start", "window_end")).otherwise(F.array().cast("array<date>"))
    fmt = WALL_CLOCK_FORMAT
    expected = F.flatten(F.transform(dates, lambda day: F.transform(
        F.sequence(F.lit(0), F.lit(23)),
        lambda h: F.date_format(F.timestamp_seconds(F.unix_date(day).cast("long") * 86400 + h * 3600),
                                fmt))))
    times = F.coalesce(F.col("hourly.time"), F.array().cast("array<string>"))
    label_date = lambda t: F.to_date(F.try_to_timestamp(t, F.lit(fmt)))
    inside = lambda t: label_date(t).between(F.col("window_start"), F.col("window_end"))
    temps = F.col("hourly.temperature_2m")
    idx = F.sequence(F.lit(1), F.greatest(F.size(times), F.lit(1)))
    n_null_temp = F.size(F.filter(idx, lambda i: (i <= F.size(times))
                                  & F.coalesce(inside(F.element_at(times, i)), F.lit(False))
                                  & F.try_element_at(temps, i).isNull()))
    lengths_equal = F.lit(True)
    for c in HOURLY_MEASURES:
        lengths_equal = lengths_equal & (F.coalesce(F.size(f"hourly.{c}"), F.lit(-1)) == F.size(times))
    return d.select(
        "payload_id", "endpoint", "fetch_date", "window_start", "window_end",
        F.size(expected).cast("bigint").alias("n_expected"),
        F.size(F.array_except(expected, times)).cast("bigint").alias("n_missing"),
        F.size(F.filter(times, lambda t: ~F.coalesce(inside(t), F.lit(False)))).cast("bigint")
        .alias("n_outside"),
        n_null_temp.cast("bigint").alias("n_null_temperature"),
        lengths_equal.alias("lengths_equal"))


def weather_hours_frame(spark: SparkSession, base_dir: str, endpoint: str = "archive") -> DataFrame:
    """The staged weather rows of one endpoint, computed without writing the table."""
    return weather_hours(read_table(spark, base_dir, "weather_payloads"), endpoint)


def holiday_calendar(spark: SparkSession, base_dir: str, start: str = "2000-01-01") -> DataFrame:
    """Public holidays, with and without Sundays, and school breaks of every date up to the documents' last year."""
    years = F.transform("hourly.time", lambda t: F.year(parse_wall_clock(t)))
    last = read_table(spark, base_dir, "weather_payloads").agg(F.max(F.array_max(years)).alias("year"))
    first_day, last_day = F.to_date(F.lit(start)), F.make_date("year", F.lit(12), F.lit(31))
    days = last.where(last_day >= first_day).select(F.explode(F.sequence(first_day, last_day)).alias("date"))
    return days.select("date", public_holiday_flag("date").alias("est_jour_ferie"),
                       public_holiday_flag("date", include_sundays=False).alias("ferie_hors_dimanche"),
                       school_holiday_flag("date").alias("vacances_scolaires"))


COMPARED_MEASURES = ["temperature_2m", "precipitation", "rain", "snowfall", "cloud_cover", "dew_point_2m",
                     "wind_speed_10m", "wind_gusts_10m", "weather_code"]


def weather_forecast_skill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Error of the forecast against the archived weather, by measure and days ahead.

    For the weather code, a category, the error is 0 where both agree and else 1.
    """
    payloads = read_table(spark, base_dir, "weather_payloads")
    forecast = freshest_per_instant(local_hours(checked_documents(payloads, "forecast")), within=("payload_id",))
    lead = F.date_diff("local_date", F.to_date(F.from_utc_timestamp("fetched_at", LOCAL_TZ)))
    actual = weather_hours(payloads, "archive").select("timestamp_rounded", F.struct(*COMPARED_MEASURES).alias("actual"))
    differences = []
    for m in COMPARED_MEASURES:
        f, a = F.col(m).cast("double"), F.col(f"actual.{m}").cast("double")
        differences.append(F.struct(F.lit(m).alias("measure"), ((f != a).cast("double") if m == "weather_code" else f - a).alias("error")))
    errors = forecast.join(actual, "timestamp_rounded").select(lead.alias("lead_days"), F.inline(F.array(*differences)))
    return errors.where("error is not null").groupBy("lead_days", "measure").agg(
        F.count(F.lit(1)).alias("n_hours"), F.avg("error").alias("bias"), F.avg(F.abs("error")).alias("mae"),
        F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"))
