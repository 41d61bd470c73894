"""Boundary cases of the column builders."""

import datetime as dt

from pyspark.sql import functions as F

from punctual.functions.calendar import (easter_sunday, holiday_calendar, public_holiday_flag,
                                         school_holiday_flag, weekday)
from punctual.functions.keys import int_or_null, trim_key
from punctual.functions.timecols import floor_to_hour, round_to_hour, wall_clock_to_utc, yyyymmdd_date
from punctual.functions.weather import daylight_flag, risk_flags_by_code, weather_class


def test_round_to_hour_half_up_and_nulls(spark):
    df = spark.createDataFrame([(1799,), (1800,), (-1801,), (1766680403,), (0,), (None,)], "t long")
    out = [r[0] for r in df.select(F.unix_seconds(round_to_hour("t"))).collect()]
    assert out == [0, 3600, -3600, 1766682000, None, None]
    hours = [r[0] for r in df.select(F.hour(round_to_hour("t"))).collect()]
    assert hours[3] == 17


def test_floor_to_hour(spark):
    df = spark.createDataFrame([(3599,), (3600,), (0,)], "t long")
    assert [r[0] for r in df.select(F.unix_seconds(floor_to_hour("t"))).collect()] == [0, 3600, None]


def test_weekday_monday_zero(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 1),), (dt.date(2024, 1, 6),)], "d date")
    assert [r[0] for r in df.select(weekday("d")).collect()] == [0, 5]


def test_school_holidays(spark):
    days = [(dt.date(2024, 1, 8), 1), (dt.date(2024, 1, 9), 0), (dt.date(2024, 2, 26), 1),
            (dt.date(2024, 6, 10), 1), (dt.date(2024, 8, 19), 0), (dt.date(2024, 12, 20), 0),
            (dt.date(2024, 12, 21), 1)]
    df = spark.createDataFrame(days, "d date, want int")
    assert all(r[0] == r[1] for r in df.select(school_holiday_flag("d"), "want").collect())


def test_easter_and_public_holidays(spark):
    df = spark.createDataFrame([(2024,), (2025,), (2000,), (2038,)], "y int")
    got = [r[0] for r in df.select(easter_sunday("y")).collect()]
    assert got == [dt.date(2024, 3, 31), dt.date(2025, 4, 20), dt.date(2000, 4, 23), dt.date(2038, 4, 25)]
    cases = [(dt.date(2024, 4, 1), 1), (dt.date(2025, 4, 21), 1), (dt.date(2024, 4, 2), 0),
             (dt.date(2024, 6, 21), 1), (dt.date(2024, 6, 22), 1), (dt.date(2024, 11, 2), 1),
             (dt.date(2024, 5, 9), 1), (dt.date(2024, 3, 29), 1), (dt.date(2024, 12, 24), 1),
             (dt.date(2024, 3, 3), 1), (dt.date(2024, 3, 4), 0), (None, 0)]
    df = spark.createDataFrame(cases, "d date, want int")
    assert [r[0] for r in df.select(public_holiday_flag("d")).collect()] == [w for _, w in cases]
    no_sun = df.select(public_holiday_flag("d", include_sundays=False)).collect()
    assert no_sun[9][0] == 0


def test_holiday_calendar_table(spark):
    cal = holiday_calendar(spark, "2024-01-01", "2024-12-31", include_sundays=False)
    assert cal.count() == 366
    assert cal.where("est_jour_ferie = 1").count() == 16


def test_risk_flags_and_daylight(spark):
    rows = [(0.0, 61), (0.0, 71), (0.1, 71), (-5.0, 66), (None, 61), (1.0, None)]
    df = spark.createDataFrame(rows, "t double, c int")
    flags = risk_flags_by_code("t", "c")
    got = df.select(*[v.alias(k) for k, v in flags.items()]).collect()
    assert [tuple(r) for r in got] == [(1, 0, 0), (0, 1, 0), (0, 0, 1), (0, 0, 0), (0, 0, 0), (0, 0, 0)]
    ts = spark.createDataFrame([
        (dt.datetime(2024, 1, 1, 8), dt.datetime(2024, 1, 1, 8), dt.datetime(2024, 1, 1, 15)),
        (dt.datetime(2024, 1, 1, 15), dt.datetime(2024, 1, 1, 8), dt.datetime(2024, 1, 1, 15)),
        (dt.datetime(2024, 1, 1, 16), dt.datetime(2024, 1, 1, 8), dt.datetime(2024, 1, 1, 15)),
        (dt.datetime(2024, 1, 1, 9), None, None)], "ts timestamp, r timestamp, s timestamp")
    assert [r[0] for r in ts.select(daylight_flag("ts", "r", "s")).collect()] == [1, 1, 0, 0]


def test_weather_class(spark):
    df = spark.createDataFrame([(0,), (2,), (53,), (65,), (75,), (95,)], "c int")
    assert [r[0] for r in df.select(weather_class("c")).collect()] == \
        ["clear", "cloudy", "drizzle", "rain", "snow", "95"]


def test_keys_and_dates(spark):
    df = spark.createDataFrame([(" 77\t",), ("",), ("1",), ("x1",), (None,)], "s string")
    assert [r[0] for r in df.select(trim_key("s")).collect()] == ["77", "", "1", "x1", None]
    assert [r[0] for r in df.select(int_or_null("s")).collect()] == [77, None, 1, None, None]
    d = spark.createDataFrame([("20240226",), ("",), ("20240230",)], "s string")
    assert [r[0] for r in d.select(yyyymmdd_date("s")).collect()] == [dt.date(2024, 2, 26), None, None]


def test_spring_gap_moves_forward(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 31, 2),), (dt.datetime(2024, 3, 31, 3),),
                                (dt.datetime(2024, 1, 1, 0),)], "l timestamp")
    got = [r[0] for r in df.select(wall_clock_to_utc("l")).collect()]
    assert got == [dt.datetime(2024, 3, 31, 1), dt.datetime(2024, 3, 31, 1), dt.datetime(2023, 12, 31, 23)]
