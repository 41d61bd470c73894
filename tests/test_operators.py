"""Operators on small rows built here, compared with hand-computed or brute-force answers."""

import datetime as dt
import math

from pyspark.sql import functions as F
from punctual.operators import profiles
from punctual.operators.splits import chronological_split, stratified_random_split
from punctual.operators.static_lookup import build_lookup, current_static_trips
from punctual.operators.transit_etl import keep_bus_when_present


def test_lookup_skips_empty_keys_and_last_row_wins(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 1), 1, "a", "x"), (dt.date(2024, 1, 1), 2, "a ", "y"),
                                (dt.date(2024, 1, 1), 3, "", "z"), (dt.date(2024, 1, 1), 4, None, "w")],
                               "service_date date, row_key long, k string, v string")
    got = build_lookup(df, "k", ["v"]).collect()
    assert [(r.k, r.v) for r in got] == [("a", "y")]


def test_current_static_trips_joins_same_day_routes(spark):
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    trips = spark.createDataFrame(
        [(d1, 1, "R1 ", "s", "T1", "h1", "0", "1"), (d1, 2, "R1", "s", "T1", "h2", "", "1"),
         (d2, 3, "R9", "s", "T1", "h3", "1", "1"), (d1, 4, "R1", "s", "", "h", "1", "1")],
        "service_date date, row_key long, route_id string, service_id string, trip_id string, "
        "trip_headsign string, direction_id string, shape_id string")
    routes = spark.createDataFrame(
        [(d1, 1, "R1", "a", "541", "L", "700", None), (d1, 2, "R1\t", "a", "541 ", "L", "", None)],
        "service_date date, row_key long, route_id string, agency_id string, route_short_name string, "
        "route_long_name string, route_type string, route_desc string")
    got = {(r.service_date, r.trip_id): r for r in current_static_trips(trips, routes).collect()}
    assert len(got) == 2
    assert got[(d1, "T1")].trip_headsign == "h2" and got[(d1, "T1")].direction_id is None
    assert got[(d1, "T1")].route_short_name == "541 " and got[(d1, "T1")].route_type is None
    assert got[(d2, "T1")].route_short_name is None


def test_bus_rule(spark):
    both = spark.createDataFrame([(700,), (401,)], "route_type int")
    assert [r[0] for r in keep_bus_when_present(both).collect()] == [700]
    none = spark.createDataFrame([(401,), (None,)], "route_type int")
    assert keep_bus_when_present(none).count() == 2


def test_chronological_split_sizes_and_order(spark):
    for n in (81568 // 100, 57096 // 100, 1, 5):
        rows = [(None if i % 9 == 0 else dt.datetime(2024, 1, 1) + dt.timedelta(hours=i % 13),
                 f"f{i % 3}", i, 0) for i in range(n)]
        df = spark.createDataFrame(rows, "timestamp_rounded timestamp, snapshot_file string, "
                                         "entity_pos int, stop_index int")
        out = chronological_split(df).collect()
        n_test = sum(r.split == "test" for r in out)
        assert n_test == math.ceil(0.2 * n)
        order = sorted(out, key=lambda r: (r.timestamp_rounded is not None,
                                           r.timestamp_rounded or dt.datetime.min,
                                           r.snapshot_file, r.entity_pos, r.stop_index))
        assert [r.split for r in order] == ["train"] * (n - n_test) + ["test"] * n_test


def test_stratified_split_exact_per_class(spark):
    rows = [(f"s{i % 7}", i, 0, int(i % 3 == 0)) for i in range(503)]
    df = spark.createDataFrame(rows, "snapshot_file string, entity_pos int, stop_index int, y int")
    out = stratified_random_split(df, "y", 42)
    for cls in (0, 1):
        n_c = sum(1 for r in rows if r[3] == cls)
        got = out.where((F.col("y") == cls) & (F.col("split") == "test")).count()
        assert got == math.floor(0.2 * n_c + 0.5)
    again = stratified_random_split(df.repartition(4), "y", 42)
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, again.collect()))


def test_delay_bands_edges(spark):
    df = spark.createDataFrame([(-500,), (0,), (60,), (3000,), (3001,), (None,)], "departure_delay int")
    got = {r.band: (r.n_rows, r.share_pct) for r in profiles.delay_bands(df).collect()}
    assert got["early"] == (1, 100 / 3) and got["0-1 min"] == (1, 100 / 3)
    assert got["over 10 min"] == (1, 100 / 3) and got["1-2 min"] == (0, 0.0)


def test_histogram_single_value(spark):
    df = spark.createDataFrame([(60,), (60,)], "departure_delay int")
    rows = profiles.delay_histogram(df).where("histogram = 'all'").collect()
    assert [(r.bin, r.lower, r.upper, r.n_rows) for r in rows] == [(1, 1.0, 1.0, 2)]


def test_median_mode_smallest_on_ties(spark):
    df = spark.createDataFrame([(5,), (3,), (3,), (5,), (9,), (None,)], "departure_delay int")
    r = profiles.delay_median_mode(df).collect()[0]
    assert (r.median_s, r.mode_s, r.mode_count) == (5.0, 3, 2)


def test_correlation_nulls_on_constant(spark):
    rows = [(d, 1.0, float(d % 4)) for d in range(1, 20)] + [(-d, 1.0, 2.0) for d in range(5)]
    df = spark.createDataFrame(rows, "departure_delay int, temperature_2m double, hour double")
    out = {r.feature: r for r in profiles.conditional_correlation(
        df, ["temperature_2m", "hour"]).collect()}
    assert out["temperature_2m"].corr_late is None and out["hour"].corr_not_late is None
    assert out["hour"].corr_late is not None and out["hour"].difference is None


def test_overlay_hit_overwrites_even_with_null(spark):
    from punctual.operators.transit_etl import overlay_static_lookups
    d = dt.date(2024, 1, 1)
    tu = spark.createDataFrame(
        [("f", 0, d, "T1", "FEEDR", 1), ("f", 1, d, "T2", "R1", 0), ("f", 2, d, "T3", "", None)],
        "snapshot_file string, entity_pos int, service_date date, trip_id string, feed_route_id string, "
        "feed_direction_id int")
    trips = spark.createDataFrame(
        [(d, 1, "R1 ", "s", "T1", None, "", None), (d, 2, "R9", "s", "T3", "h", "1", "sh")],
        "service_date date, row_key long, route_id string, service_id string, trip_id string, "
        "trip_headsign string, direction_id string, shape_id string")
    routes = spark.createDataFrame([(d, 1, "R1", "a", "541", "L", "700", None)],
                                   "service_date date, row_key long, route_id string, agency_id string, "
                                   "route_short_name string, route_long_name string, route_type string, "
                                   "route_desc string")
    got = {r.entity_pos: r for r in overlay_static_lookups(tu, trips, routes).collect()}
    assert got[0].trip_hit and got[0].route_id == "R1 " and got[0].direction_id is None
    assert got[0].route_hit and got[0].route_short_name == "541" and got[0].route_type == 700
    assert not got[1].trip_hit and got[1].route_id == "R1" and got[1].direction_id == 0
    assert got[1].route_hit and got[1].trip_headsign is None
    assert got[2].trip_hit and got[2].route_id == "R9" and not got[2].route_hit
    assert got[2].route_short_name is None and got[2].shape_id == "sh"


def test_correlation_matrix_pairwise_complete(spark):
    import numpy as np
    rng = np.random.default_rng(5)
    rows = []
    for i in range(60):
        d = int(rng.integers(-100, 300))
        t = None if i % 7 == 0 else float(rng.normal())
        h = None if i % 5 == 0 else float(i % 24)
        rows.append((d, t, h))
    df = spark.createDataFrame(rows, "departure_delay int, temperature_2m double, hour double")
    got = {(r.matrix, r.col_a, r.col_b): r.r for r in profiles.correlation_matrix_diff(
        df, ["temperature_2m", "hour"]).collect()}
    assert len(got) == 27

    def r(group, a, b):
        idx = {"departure_delay": 0, "temperature_2m": 1, "hour": 2}
        pts = [(x[idx[a]], x[idx[b]]) for x in rows
               if (x[0] > 0) == (group == "late") and x[idx[a]] is not None and x[idx[b]] is not None]
        return float(np.corrcoef(np.array(pts, dtype=float).T)[0, 1])

    for g in ("late", "not_late"):
        for a, b in [("departure_delay", "hour"), ("temperature_2m", "hour"), ("hour", "temperature_2m")]:
            assert abs(got[(g, a, b)] - r(g, a, b)) < 1e-9
    assert abs(got[("difference", "hour", "departure_delay")]
               - (got[("late", "hour", "departure_delay")] - got[("not_late", "hour", "departure_delay")])) < 1e-12
