"""Late files, stored baselines and exact tails."""

import math
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from punctual.plans import transit
from punctual.streaming import transit as stream_transit


def test_streams_keep_rows_of_files_that_come_newest_first(spark, small_dir, tmp_path):
    base = str(tmp_path / "landed")
    os.makedirs(base)
    for name in os.listdir(small_dir):
        if name.startswith("gtfs_"):
            os.symlink(os.path.join(small_dir, name), os.path.join(base, name))
    feed = spark.read.parquet(f"{small_dir}/feed_entities.parquet").withColumn(
        "part", F.ntile(3).over(Window.orderBy("landed_at")))
    for part in (3, 2, 1):
        feed.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(f"{base}/feed_entities.parquet")
    got = stream_transit.stream_line_delays(spark, base, max_files_per_trigger=1)
    assert got.count() == transit.stage_candidates(spark, small_dir).count() > 0
    hourly = stream_transit.stream_hourly_line_delays(spark, base, max_files_per_trigger=1)
    at_once = stream_transit.stream_hourly_line_delays(spark, small_dir)
    assert hourly.agg(F.sum("n_rows")).first() == at_once.agg(F.sum("n_rows")).first()


def test_replay_returns_only_the_asked_dates(spark, small_dir):
    days = sorted(r[0] for r in transit.replay_landed_records(spark, small_dir).select("service_date").distinct().collect())
    some = transit.replay_landed_records(spark, small_dir, start=str(days[1]), end=str(days[2]))
    assert sorted(r[0] for r in some.select("service_date").distinct().collect()) == days[1:3]
