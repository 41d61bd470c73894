"""Time expressions.

Epoch values are whole seconds in UTC. Jobs run with the session zone pinned
to UTC, so a ``timestamp`` value that holds a local wall clock (from
``from_utc_timestamp``) reads as that wall clock.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from punctual.config import LOCAL_TZ

WALL_CLOCK_FORMAT = "yyyy-MM-dd'T'HH:mm"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_epoch(t) -> Column:
    """Epoch seconds with 0 treated as unset."""
    t = _col(t)
    return F.when(t != 0, t)


def round_to_hour(t) -> Column:
    """Nearest UTC hour of epoch seconds, half past rounding up; 0 or NULL gives NULL."""
    t = valid_epoch(t)
    shifted = t + F.lit(1800)
    return F.timestamp_seconds(shifted - F.pmod(shifted, F.lit(3600)))


def floor_to_hour(t) -> Column:
    """Start of the UTC hour of epoch seconds; 0 or NULL gives NULL."""
    t = valid_epoch(t)
    return F.timestamp_seconds(t - F.pmod(t, F.lit(3600)))


def utc_hour(ts) -> Column:
    return F.hour(_col(ts))


def local_wall_clock(ts, tz: str = LOCAL_TZ) -> Column:
    """Local wall clock of a UTC instant."""
    return F.from_utc_timestamp(_col(ts), tz)


def local_date_of_epoch(t, tz: str = LOCAL_TZ) -> Column:
    """Local calendar date of epoch seconds."""
    return F.to_date(local_wall_clock(F.timestamp_seconds(_col(t)), tz))


def parse_wall_clock(s) -> Column:
    """Parse a local wall-clock label ``yyyy-MM-ddTHH:mm``; bad text gives NULL."""
    return F.try_to_timestamp(_col(s), F.lit(WALL_CLOCK_FORMAT))


def wall_clock_to_utc(local_ts, tz: str = LOCAL_TZ) -> Column:
    """UTC instant of a local wall clock; a time in the spring gap moves one hour forward."""
    return F.to_utc_timestamp(_col(local_ts), tz)


def yyyymmdd_date(s) -> Column:
    """Date of a ``yyyyMMdd`` string; empty or invalid text gives NULL."""
    s = _col(s)
    return F.when(F.length(s) == 8, F.try_to_date(s, "yyyyMMdd"))
