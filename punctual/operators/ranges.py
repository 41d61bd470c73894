"""Running sums over a whole order, without a task that sees all rows.

Rows are dealt to tasks by ranges of the order. Each range is summed, the sums of the ranges before are added up
in a table of one row for each range, and running sums are then taken inside every range on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGE = "_range"


def in_ranges(df: DataFrame, order: list[str], parts: int | None = None) -> DataFrame:
    """Deal rows to ranges of ``order`` and add the range's number. Rows that are equal in ``order`` share a range.

    The result is checkpointed: a range's edges come from a sample, so another run could put them elsewhere.
    """
    dealt = df.repartitionByRange(*([parts] if parts else []), *order)
    return dealt.withColumn(RANGE, F.spark_partition_id()).checkpoint()


def running_sums(df: DataFrame, group: list[str], order: list[str], sums: dict[str, str], following: dict[str, str] | None = None,
                 parts: int | None = None) -> DataFrame:
    """Add to every row the sum of each column up to this row (``sums``: new name -> column), by group.

    Each ``total_<name>`` is the sum over the group. ``following`` (new name -> column) asks for the next row's value.
    ``order`` must tell the rows of a group apart.
    """
    following = following or {}
    dealt = in_ranges(df, [*group, *order], parts)
    of_range = dealt.groupBy(*group, RANGE).agg(
        *(F.sum(c).alias(f"_{n}") for n, c in sums.items()), *(F.min_by(c, F.struct(*order)).alias(f"_{n}") for n, c in following.items()))
    ranges = Window.partitionBy(*group).orderBy(RANGE)
    offsets = of_range.select(
        *group, RANGE,
        *(F.coalesce(F.sum(f"_{n}").over(ranges.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(f"_{n}") for n in sums),
        *(F.sum(f"_{n}").over(Window.partitionBy(*group)).alias(f"total_{n}") for n in sums),
        *(F.lead(f"_{n}").over(ranges).alias(f"_{n}") for n in following))
    within = Window.partitionBy(*group, RANGE).orderBy(*order)
    met = dealt.join(offsets, [*group, RANGE])
    return met.select(
        *df.columns, *(f"total_{n}" for n in sums),
        *((F.col(f"_{n}") + F.sum(c).over(within.rowsBetween(Window.unboundedPreceding, 0))).alias(n) for n, c in sums.items()),
        *(F.coalesce(F.lead(c).over(within), F.col(f"_{n}")).alias(n) for n, c in following.items()))
