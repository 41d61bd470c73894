"""Key normalisation for joins between feeds and static tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_key(c) -> Column:
    """Text key without leading or trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c).cast("string"), r"^\s+|\s+$", "")


def nonempty(c) -> Column:
    """NULL for empty text."""
    c = _col(c)
    return F.when(c != "", c)


def int_or_null(c) -> Column:
    """Integer value of text made of an optional sign and digits, else NULL."""
    s = trim_key(c)
    return F.when(s.rlike(r"^[+-]?[0-9]+\z"), s.try_cast("int"))
