"""Writing staged tables.

All of them are versioned (see ``versions``): a run that fails leaves the old table in place. Rerunning a service
date replaces only that date's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctual.versions import write_version


def write_partitions(df: DataFrame, path: str, column: str, processed: DataFrame | None = None) -> None:
    """Replace the partitions present in ``df``, and those of ``processed`` for which it has no rows."""
    write_version(df, path, by=column, processed=processed)


def replace_table(df: DataFrame, path: str) -> None:
    """Replace the whole table by a new snapshot."""
    write_version(df, path)


def replace_keyed_table(df: DataFrame, path: str, key: str) -> None:
    """Put the key first, refuse duplicate keys, then replace the table."""
    dup = df.groupBy(key).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise ValueError(f"duplicate {key} values, for example {dup[0][key]!r}")
    write_version(df.select(key, *(c for c in df.columns if c != key)), path)
