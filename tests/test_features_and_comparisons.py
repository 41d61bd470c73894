"""Features, approximate summaries and the compared models, against plain Python over the smallest tables."""

import math
from collections import defaultdict

import pytest

from punctual.operators import mllib_models
from punctual.plans import modelling, transit
from punctual.plans.frames import static_trips


def test_approximate_summaries_are_close(spark, small_dir):
    delays = defaultdict(list)
    for r in transit.all_line_departures(spark, small_dir).select("route_short_name", "hour", "departure_delay").collect():
        if r.hour is not None:
            delays[r.route_short_name, r.hour].append(r.departure_delay)
    got = {(r.route_short_name, r.hour): r for r in transit.approx_delay_quantiles_by_line(spark, small_dir).collect()}
    assert got.keys() == delays.keys()
    for key, held in delays.items():
        held.sort()
        assert got[key].n_rows == len(held)
        for q in (0.5, 0.8, 0.9):
            value = got[key][f"p{q * 100:.0f}"]
            ranks = [i + 1 for i, d in enumerate(held) if d == value]
            assert ranks[0] - 0.01 * len(held) - 1 <= q * len(held) <= ranks[-1] + 0.01 * len(held) + 1
    vehicles = defaultdict(set)
    trips = {(r.service_date, r.trip_id): r.route_short_name for r in static_trips(spark, small_dir).collect()}
    for r in transit._trip_updates(spark, small_dir).select("service_date", "trip_id", "vehicle_id").collect():
        if r.vehicle_id is not None and trips.get((r.service_date, r.trip_id)) is not None:
            vehicles[r.service_date, trips[r.service_date, r.trip_id]].add(r.vehicle_id)
    for r in transit.approx_active_vehicles_by_line(spark, small_dir).collect():
        assert r.approx_vehicles == pytest.approx(len(vehicles.pop((r.service_date, r.route_short_name))), rel=0.03)
    assert not vehicles


def test_feature_matrix_matches_the_rows(spark, small_dir):
    rows = {(r.snapshot_file, r.entity_pos, r.stop_index): r for r in modelling.split_frame(spark, small_dir).collect()}
    codes = sorted({str(r.weather_code) for r in rows.values() if r.split == "train" and r.weather_code is not None})[1:]
    features = defaultdict(dict)
    for r in modelling.feature_matrix(spark, small_dir).collect():
        key = r.snapshot_file, r.entity_pos, r.stop_index
        features[key][r.feature] = r.value
        assert (r.split, r.label) == (rows[key].split, max(rows[key].departure_delay, 0))
    assert features.keys() == rows.keys()
    for key, mine in features.items():
        r = rows[key]
        assert mine["direction_id_1"] == (r.direction_id == 1) and mine["temperature_2m"] == (r.temperature_2m or 0)
        assert mine["hour_cos"] == pytest.approx(0 if r.hour is None else math.cos(math.pi * r.hour / 12))
        assert {c: mine[f"weather_code_{c}"] for c in codes} == {c: float(str(r.weather_code) == c) for c in codes}
        assert len(mine) == 27 + len(codes)


def test_scaled_features_of_train_rows_are_standard(spark, small_dir):
    values = defaultdict(list)
    for r in modelling.impute_scale_encode(spark, small_dir).where("split = 'train'").collect():
        values[r.feature].append(r.value)
    for name, held in values.items():
        mean = sum(held) / len(held)
        if name.startswith("num_"):
            assert mean == pytest.approx(0, abs=1e-6)
            assert sum(v * v for v in held) / len(held) == pytest.approx(1, rel=1e-6) or not any(held)
        else:
            assert set(held) <= {0.0, 1.0} and mean > 0


def test_compared_models_keep_their_laws(spark, monkeypatch):
    """Delays follow one feature, so every model must find it. Fewer trees than in the jobs, to save time."""
    whole = {n: getattr(mllib_models, n) for n in ("classifiers", "regressors")}

    def smaller(name):
        def make(*args):
            models = whole[name](*args)
            assert models["forest"].getMaxDepth() == 4
            models["forest"].setNumTrees(10), models["boosted"].setMaxIter(10)
            return models
        return make

    for name in whole:
        monkeypatch.setattr(mllib_models, name, smaller(name))
    rows = [(float(i % 10 > 6), float(i % 10), float(i % 3)) for i in range(300)]
    table = spark.createDataFrame(rows, "label double, a double, b double")
    for r in mllib_models.classifier_eval(table, table.limit(100), ["a", "b"], 42, 4).collect():
        assert r.tp + r.fp + r.tn + r.fn == r.n_test == 100 and r.tp + r.fn == 30 and r.f1 > 0.9
    delays = table.selectExpr("a * 60 - 100 as label", "a", "b")
    got = {r.model: r for r in mllib_models.regressor_eval(delays, delays.limit(100), ["a", "b"], 42, 4).collect()}
    assert got.keys() == {"ridge", "forest", "boosted"}
    assert all(r.rmse >= r.mae >= 0 and r.r2 <= 1 and (r.n_train, r.n_test) == (300, 100) for r in got.values())
    assert got["ridge"].r2 > 0.99 and got["forest"].r2 > 0.9
