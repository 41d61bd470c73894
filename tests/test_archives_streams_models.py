"""Archive quarantine, stream restarts, landing round trips and model laws."""

import gzip
import io
import os
import zipfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from punctual.plans import transit
from punctual.streaming import transit as ST


def _landed_parts(src: str, parts: int) -> list:
    table = pq.read_table(os.path.join(src, "feed_entities.parquet"))
    table = table.take(pa.compute.sort_indices(table, [("landed_at", "ascending")]))
    step = -(-table.num_rows // parts)
    return [table.slice(i * step, step) for i in range(parts)]


def _land(dst: str, parts: list, start: int = 0) -> None:
    out_dir = os.path.join(dst, "feed_entities.parquet")
    os.makedirs(out_dir, exist_ok=True)
    for i, part in enumerate(parts, start):
        pq.write_table(part, os.path.join(out_dir, f"part-{i:03d}.parquet"))


def _split_feed(src: str, dst: str, parts: int) -> None:
    _land(dst, _landed_parts(src, parts))
    for name in ("gtfs_trips", "gtfs_routes", "weather_payloads"):
        pq.write_table(pq.read_table(os.path.join(src, f"{name}.parquet")),
                       os.path.join(dst, f"{name}.parquet"))


def test_stream_line_delays_restart_equals_batch(spark, small_dir, scratch):
    parts = _landed_parts(small_dir, 4)
    first_base = os.path.join(scratch, "first")
    os.makedirs(first_base)
    for name in ("gtfs_trips", "gtfs_routes"):
        pq.write_table(pq.read_table(os.path.join(small_dir, f"{name}.parquet")),
                       os.path.join(first_base, f"{name}.parquet"))
    _land(first_base, parts[:2])
    first = ST.stream_line_delays(spark, first_base, max_files_per_trigger=1).count()
    _land(first_base, parts[2:], start=2)
    # the same rows landed a second time under another file name
    _land(first_base, [parts[1]], start=900)
    got = ST.stream_line_delays(spark, first_base, max_files_per_trigger=1)
    want = transit.stage_candidates(spark, small_dir).select(*ST.STREAM_COLUMNS)
    g = sorted(map(tuple, got.collect()), key=str)
    w = sorted(map(tuple, want.collect()), key=str)
    assert first <= len(w) and g == w


def test_hourly_stream_equals_batch(spark, small_dir, scratch):
    base = os.path.join(scratch, "landed")
    os.makedirs(base)
    _split_feed(small_dir, base, 3)
    got = {(r.route_short_name, r.timestamp_rounded): (r.n_rows, r.n_late)
           for r in ST.stream_hourly_line_delays(spark, base, max_files_per_trigger=1).collect()}
    rows = transit.all_line_departures(spark, small_dir).where(
        "departure_delay is not null and timestamp_rounded is not null")
    want = {(r.route_short_name, r.timestamp_rounded): (r.n, r.l) for r in rows.groupBy(
        "route_short_name", "timestamp_rounded").agg(
        F.count("*").alias("n"), F.count_if(F.col("departure_delay") > 0).alias("l")).collect()}
    assert got == want


def test_live_snapshot_matches_newest_batch(spark, small_dir, scratch):
    base = os.path.join(scratch, "landed")
    os.makedirs(base)
    _split_feed(small_dir, base, 3)
    from punctual.operators.observations import candidate_stop_rows
    from punctual.operators.transit_etl import STAGED_COLUMNS, cap_stop_rows, newest_snapshot
    from punctual.plans.frames import static_trips
    from punctual.tables import read_table
    ent = newest_snapshot(read_table(spark, small_dir, "feed_entities"))
    lines = sorted({r.route_short_name for r in candidate_stop_rows(
        ent, static_trips(spark, small_dir), None).collect() if r.route_short_name})
    assert lines
    live = ST.transit_live_snapshot(spark, base, lines=lines[:1], max_files_per_trigger=1)
    want = cap_stop_rows(candidate_stop_rows(ent, static_trips(spark, small_dir), lines[:1]), 3, 42)
    got = sorted(map(tuple, live.collect()), key=str)
    assert got and got == sorted(map(tuple, want.select(*STAGED_COLUMNS).collect()), key=str)


def test_landing_round_trip_loses_nothing(spark, small_dir, scratch):
    out = transit.replay_landed_records(spark, small_dir, target=os.path.join(scratch, "json"))
    want = transit.stage_candidates(spark, small_dir).select(*transit.REPLAY_COLUMNS)
    assert sorted(map(tuple, out.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_stage_rerun_replaces_only_its_dates(spark, small_dir, scratch):
    target = os.path.join(scratch, "stg")
    a = transit.stage_line_delays(spark, small_dir, target=target).count()
    b = transit.stage_line_delays(spark, small_dir, target=target).count()
    assert a == b and a > 0


def test_static_zip_reader(spark, scratch):
    from punctual.sources.static_gtfs import read_static_folder, read_static_zips
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("routes.txt", "route_id,route_short_name,route_type\nR1,541,700\n\"R2\",\"26M, x\",\n")
        zf.writestr("trips.txt", "trip_id,route_id\r\n\r\nT1\r\n")
    partial = io.BytesIO()
    with zipfile.ZipFile(partial, "w") as zf:
        zf.writestr("routes.txt", "route_id\nR9\n")
    import datetime as dt
    df = spark.createDataFrame([("whole.zip", buf.getvalue()), ("partial.zip", partial.getvalue()),
                                ("cut.zip", buf.getvalue()[:50])], "path string, content binary")
    rows = read_static_zips(df)
    got = rows.where("error is null").orderBy("table_name", "row_pos")
    assert [tuple(r) for r in got.select("table_name", "row_pos", "route_id", "route_short_name", "route_type", "trip_id").collect()] == [
        ("routes", 0, "R1", "541", "700", None), ("routes", 1, "R2", "26M, x", "", None), ("trips", 0, None, None, None, "T1")]
    assert {(r.path, r.error) for r in rows.where("error is not null").collect()} == {
        ("partial.zip", "missing:trips.txt"), ("cut.zip", "unreadable")}
    folder = os.path.join(scratch, "static")
    os.makedirs(folder)
    with open(os.path.join(folder, "routes.txt"), "w", encoding="utf-8") as fh:
        fh.write("route_id,route_short_name\nR1,Sö\n")
    f = read_static_folder(spark, folder, "routes", "2024-01-03").collect()
    assert [(r.route_id, r.route_short_name) for r in f] == [("R1", "Sö")]


def test_logistic_coefficients_ranked(spark):
    from punctual.operators.mllib_models import logistic_coefficients
    rows = [(float(i % 2), float(i % 2) * 3 + (i % 7) * 0.01, float(i % 3)) for i in range(200)]
    df = spark.createDataFrame(rows, "label double, a double, b double")
    out = logistic_coefficients(df, ["a", "b"], top=2).collect()
    assert [r["rank"] for r in out] == [1, 2] and out[0].feature == "a"
    assert abs(out[0].coefficient) >= abs(out[1].coefficient)
