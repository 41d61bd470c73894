"""Jobs that hold the feed, the weather and the predictions against timetables and archives, on made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from punctual.operators.static_lookup import current_stops
from punctual.plans import weather

DAY = dt.date(2024, 3, 1)
NOON = 1709290800


def _update(trip_id, relationship=0, stops=()):
    """A made-up trip update with a delay of a minute at each stop."""
    return {"trip": {"trip_id": trip_id, "route_id": "", "start_date": "20240301", "schedule_relationship": relationship},
            "timestamp": NOON, "stop_time_update": [
                {"stop_sequence": i, "stop_id": s, "departure": {"delay": 60}} for i, s in enumerate(stops)]}


@pytest.mark.parametrize("text, number", [("", None), ("NaN", None), ("1d", None), ("-1.5", -1.5), (".5", 0.5), (None, None)])
def test_positions_are_numbers_or_null(spark, text, number):
    stop = spark.createDataFrame([(DAY, 1, "S", None, text, "1", None, None)], "service_date date, row_key long, stop_id string, "
                                 "stop_name string, stop_lat string, stop_lon string, parent_station string, platform_code string")
    assert current_stops(stop).first().stop_lat == number


def test_calendar_has_every_date_once(spark, small_dir):
    days = {r.date: r for r in weather.holiday_calendar(spark, small_dir).collect()}
    assert len(days) == (max(days) - dt.date(2000, 1, 1)).days + 1 and (max(days).month, max(days).day) == (12, 31)
    assert [days[d].ferie_hors_dimanche for d in (dt.date(2004, 5, 31), dt.date(2004, 6, 6), dt.date(2005, 6, 6))] == [1, 0, 1]
    assert all(r.est_jour_ferie == int(r.ferie_hors_dimanche or d.weekday() == 6) for d, r in days.items())


def test_a_forecast_equal_to_the_archive_has_no_error(spark, small_dir, scratch):
    docs = spark.read.parquet(f"{small_dir}/weather_payloads.parquet").where("endpoint = 'archive'").orderBy(F.desc("fetched_at")).limit(1)
    copy = docs.withColumn("endpoint", F.lit("forecast")).withColumn("payload_id", F.lit("copy"))
    docs.union(copy).write.parquet(f"{scratch}/weather_payloads.parquet")
    skill = weather.weather_forecast_skill(spark, scratch).collect()
    assert skill and all(r.mae == r.rmse == r.bias == 0 and r.lead_days < 0 and r.n_hours <= 24 for r in skill)
