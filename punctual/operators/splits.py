"""Train/test splits with exact sizes and no window over the whole table.

A global row position is computed in two levels: rows are counted per bucket
(a small table), running offsets are taken over that table, and rows are
ranked only within their bucket. Buckets are chosen so that each one stays
bounded (a snapshot within an hour, or a slice of the hash range).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from punctual.operators.ranges import running_sums

ROW_KEY = ["snapshot_file", "entity_pos", "stop_index"]
NULL_FIRST = -(2 ** 63)


def global_positions(df: DataFrame, part: list[str], bucket: list[str], within: list[Column]) -> DataFrame:
    """Add ``_pos`` (1-based, in bucket then ``within`` order, per ``part``) and ``_total``.

    Bucket columns must be non-NULL; their natural order must agree with the
    wanted order.
    """
    counts = df.groupBy(*part, *bucket).agg(F.count(F.lit(1)).alias("_n"))
    wpart = Window.partitionBy(*part) if part else Window.partitionBy(F.lit(0))
    before = F.coalesce(F.sum("_n").over(
        wpart.orderBy(*[F.col(c) for c in bucket]).rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0))
    counts = counts.select(*part, *bucket, before.alias("_before"),
                           F.sum("_n").over(wpart).alias("_total"))
    joined = df.join(counts, [*part, *bucket])
    rank = F.row_number().over(Window.partitionBy(*part, *bucket).orderBy(*within))
    return joined.withColumn("_pos", F.col("_before") + rank).drop("_before")


def chronological_split(rows: DataFrame, ts: str = "timestamp_rounded", test_fraction: float = 0.2,
                        key: list[str] = ROW_KEY) -> DataFrame:
    """The last ceil(test_fraction * n) rows by (ts, NULL first, then key) are 'test'."""
    timed = rows.withColumns({"_ts": F.coalesce(F.unix_micros(F.col(ts)), F.lit(NULL_FIRST)), "_one": F.lit(1)})
    placed = running_sums(timed, [], ["_ts", *key], {"_pos": "_one"})
    n_test = F.ceil(F.col("total__pos") * F.lit(test_fraction))
    split = F.when(F.col("_pos") > F.col("total__pos") - n_test, F.lit("test")).otherwise(F.lit("train"))
    return placed.select(*rows.columns, split.alias("split"))


def stratified_random_split(rows: DataFrame, label: str, seed: int = 42, test_fraction: float = 0.2,
                            key: list[str] = ROW_KEY) -> DataFrame:
    """Per label class of n_c rows, exactly floor(test_fraction * n_c + 0.5) rows are 'test'."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in key])
    b = rows.withColumn("_h", h).withColumn("_hb", F.shiftright(F.col("_h"), 44))
    pos = global_positions(b, [label], ["_hb"], [F.col("_h").asc(), *[F.col(c).asc() for c in key]])
    n_test = F.floor(F.col("_total") * F.lit(test_fraction) + F.lit(0.5))
    split = F.when(F.col("_pos") <= n_test, F.lit("test")).otherwise(F.lit("train"))
    return pos.withColumn("split", split).drop("_h", "_hb", "_pos", "_total")


def seeded_random_split(rows: DataFrame, seed: int = 42, test_fraction: float = 0.2,
                        key: list[str] = ROW_KEY) -> DataFrame:
    """Exactly ceil(test_fraction * n) rows are 'test', chosen by seed."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in key])
    b = rows.withColumn("_h", h).withColumn("_hb", F.shiftright(F.col("_h"), 44))
    pos = global_positions(b, [], ["_hb"], [F.col("_h").asc(), *[F.col(c).asc() for c in key]])
    n_test = F.ceil(F.col("_total") * F.lit(test_fraction))
    split = F.when(F.col("_pos") <= n_test, F.lit("test")).otherwise(F.lit("train"))
    return pos.withColumn("split", split).drop("_h", "_hb", "_pos", "_total")


def split_audit(split_rows: DataFrame, ts: str = "timestamp_rounded") -> DataFrame:
    """Sizes, ratio, and whether the test set starts no earlier than the train set ends."""
    is_train, is_test = F.col("split") == "train", F.col("split") == "test"
    out = split_rows.agg(
        F.count_if(is_train).alias("n_train"), F.count_if(is_test).alias("n_test"),
        F.max(F.when(is_train, F.col(ts))).alias("train_last"),
        F.min(F.when(is_test, F.col(ts))).alias("test_first"))
    ordered = (F.col("train_last").isNull() | F.col("test_first").isNull()
               | (F.col("test_first") >= F.col("train_last")))
    return out.select("n_train", "n_test",
                      F.try_divide(F.col("n_test").cast("double"), F.col("n_train") + F.col("n_test"))
                      .alias("test_ratio"), "train_last", "test_first", ordered.alias("ordered"))


def expected_test_size(n: int, test_fraction: float = 0.2) -> int:
    return math.ceil(n * test_fraction)
