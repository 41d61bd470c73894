"""Calendar features: weekday, weekend, Swedish public holidays, school breaks.

Every rule is a column expression of a date, so calendar flags need no join.
``holiday_calendar`` lays the same rules out as a table for inspection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def weekday(d) -> Column:
    """Day of week with Monday = 0 and Sunday = 6."""
    return F.weekday(_col(d))


def is_weekend_day(dow) -> Column:
    return F.when(_col(dow).isin(5, 6), 1).otherwise(0)


def easter_sunday(year) -> Column:
    """Gregorian Easter Sunday of a year (anonymous Gregorian computus)."""
    y = _col(year)
    a = y % 19
    b = F.floor(y / 100)
    c = y % 100
    d = F.floor(b / 4)
    e = b % 4
    f = F.floor((b + 8) / 25)
    g = F.floor((b - f + 1) / 3)
    h = (a * 19 + b - d - g + 15) % 30
    i = F.floor(c / 4)
    k = c % 4
    l_ = F.pmod(F.lit(32) + e * 2 + i * 2 - h - k, F.lit(7))
    m = F.floor((a + h * 11 + l_ * 22) / 451)
    n = h + l_ - m * 7 + 114
    month = F.floor(n / 31)
    day = (n % 31) + 1
    return F.make_date(y.cast("int"), month.cast("int"), day.cast("int"))


def public_holiday_flag(d, include_sundays: bool = True, include_eves: bool = True) -> Column:
    """1 when the date is a Swedish public holiday, else 0 (NULL date gives 0).

    Fixed days: 1 and 6 January, 1 May, 6 June (from 2005), 25 and 26 December.
    Movable days: Good Friday, Easter Sunday and Monday, Ascension Day, Whit Sunday,
    Whit Monday (until 2004), Midsummer Day (Saturday 20-26 June) and All Saints' Day
    (Saturday 31 October - 6 November). Eves: Midsummer Eve (Friday 19-25 June),
    Christmas Eve and New Year's Eve. Every Sunday counts when ``include_sundays``.
    """
    d = _col(d)
    y, m, dd, dow = F.year(d), F.month(d), F.dayofmonth(d), F.weekday(d)
    offset = F.datediff(d, easter_sunday(y))
    fixed = (
        ((m == 1) & dd.isin(1, 6))
        | ((m == 5) & (dd == 1))
        | ((m == 6) & (dd == 6) & (y >= 2005))
        | ((m == 12) & dd.isin(25, 26))
    )
    movable = (
        offset.isin(-2, 0, 1, 39, 49)
        | ((offset == 50) & (y <= 2004))
        | ((m == 6) & dd.between(20, 26) & (dow == 5))
        | (((m == 10) & (dd == 31)) | ((m == 11) & dd.between(1, 6))) & (dow == 5)
    )
    cond = fixed | movable
    if include_eves:
        cond = cond | ((m == 6) & dd.between(19, 25) & (dow == 4)) | ((m == 12) & dd.isin(24, 31))
    if include_sundays:
        cond = cond | (dow == 6)
    return F.when(cond, 1).otherwise(0)


def school_holiday_flag(d) -> Column:
    """1 in ISO weeks 9, 15, 24-33 and 44, or from 21 December to 8 January, else 0."""
    d = _col(d)
    w, m, dd = F.weekofyear(d), F.month(d), F.dayofmonth(d)
    cond = (
        w.isin(9, 15, 44) | w.between(24, 33)
        | ((m == 12) & (dd >= 21)) | ((m == 1) & (dd <= 8))
    )
    return F.when(cond, 1).otherwise(0)


def calendar_columns(d) -> dict[str, Column]:
    """year, month, day_of_week, est_weekend, est_jour_ferie, vacances_scolaires of a date."""
    d = _col(d)
    dow = weekday(d)
    return {
        "year": F.year(d),
        "month": F.month(d),
        "day_of_week": dow,
        "est_weekend": is_weekend_day(dow),
        "est_jour_ferie": public_holiday_flag(d),
        "vacances_scolaires": school_holiday_flag(d),
    }


def holiday_calendar(spark: SparkSession, start: str, end: str, include_sundays: bool = True,
                     include_eves: bool = True) -> DataFrame:
    """One row per date in [start, end] with its weekday and holiday flags."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).alias("date"))
    return days.select(
        "date",
        weekday("date").alias("day_of_week"),
        public_holiday_flag("date", include_sundays, include_eves).alias("est_jour_ferie"),
        school_holiday_flag("date").alias("vacances_scolaires"),
    )
