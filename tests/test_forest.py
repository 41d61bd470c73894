"""Forests and boosted trees on small made-up rows, against plain numpy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor

from punctual.operators import mllib_models
from punctual.operators.forest import _best_splits, _drawn, _level_sums, fit_forest


def test_best_split_of_drawn_rows_matches_brute_force():
    rng = np.random.default_rng(3)
    bins, y = rng.integers(0, 4, (40, 2)).astype(np.uint8), rng.normal(size=500)
    starts = np.sort(rng.choice(np.arange(1, 500), 39, replace=False))
    codes, n, total = _drawn(0, (bins, np.r_[0, starts], y), range(3), 7)
    assert 400 < n[0].sum() < 600 and not np.array_equal(n[0], n[1])
    tried = np.tile([0, 1], (3, 1, 1))
    (start, sums), = _level_sums((codes, n, total), tried, np.zeros((3, 1), int), np.zeros((3, 1), int), 0, 4)
    by, at, fall = _best_splits(sums, tried, 5)
    for t in range(3):
        found = {}
        for j in (0, 1):
            for cut in range(3):
                left = bins[:, j] <= cut
                found[j, cut] = sum(total[t, s].sum() ** 2 / n[t, s].sum() for s in (left, ~left)) - total[t].sum() ** 2 / n[t].sum()
        assert max(found, key=found.get) == (by[t, 0], at[t, 0]) and fall[t, 0] == pytest.approx(max(found.values()))


def test_leaves_hold_enough_rows_though_few_vectors_differ(spark):
    """Three vectors of features with 300, 300 and 2 rows: the last is too small for a leaf."""
    rows = [(float(v), float(v * 10)) for v in (0, 1) for _ in range(300)] + [(2.0, 1000.0)] * 2
    table = spark.createDataFrame(rows, "x double, label double")
    forest = fit_forest(table, ["x"], "label", RandomForestRegressor(numTrees=40, maxDepth=3, minInstancesPerNode=12, seed=1))
    low, mid, high = forest.predict_numpy(np.array([[0.0], [1.0], [2.0]]))[:, 0]
    assert low == pytest.approx(0) and mid == high == pytest.approx(10 + 990 * 2 / 302, rel=0.5)


def test_boosted_trees_are_fitted_to_distinct_features(spark, monkeypatch):
    """Work of the 300 rounds grows with the distinct features, not with the rows, and the trees are those of all rows."""
    rng = np.random.default_rng(5)
    rows = [(float(a), float(b), float(60 * a - 30 * b + e)) for a, b, e in
            zip(rng.integers(0, 6, 3000), rng.integers(0, 4, 3000), rng.normal(0, 20, 3000))]
    table = spark.createDataFrame(rows, "a double, b double, label double")
    fitted, fit = [], GBTRegressor.fit

    def watched(self, data, *args):
        fitted.append(data.count())
        return fit(self, data, *args)

    whole = mllib_models.regressors
    monkeypatch.setattr(GBTRegressor, "fit", watched)
    monkeypatch.setattr(mllib_models, "regressors", lambda *args: {
        k: m.setMaxIter(5) if k == "boosted" else m.setNumTrees(5) if k == "forest" else m for k, m in whole(*args).items()})
    got = {r.model: r for r in mllib_models.regressor_eval(table, table, ["a", "b"]).collect()}
    assert fitted == [24]
    plain = fit(GBTRegressor(maxIter=5, maxDepth=3, stepSize=0.05, seed=42, labelCol="label"), mllib_models.assemble(table, ["a", "b"]))
    off = [r.label - r.prediction for r in plain.transform(mllib_models.assemble(table, ["a", "b"])).collect()]
    assert got["boosted"].mae == pytest.approx(np.mean(np.abs(off)), rel=1e-6)


def test_ridge_and_predictions_take_distinct_features(spark, monkeypatch):
    """Ridge is fitted to 24 weighted vectors and the forest predicts 24 rows, with the errors of all 2,000 rows."""
    rng = np.random.default_rng(6)
    x = np.column_stack([rng.integers(0, 6, 2000), rng.integers(0, 4, 2000)]).astype(float)
    y = np.round(60 * x[:, 0] - 30 * x[:, 1] + rng.normal(0, 20, 2000))
    table = spark.createDataFrame([(*map(float, v), float(label)) for v, label in zip(x, y)], "a double, b double, label double")
    seen, fit, predict, whole = [], LinearRegression.fit, mllib_models.predict_frame, mllib_models.regressors

    def fitted(self, data, *args):
        seen.append(data.count())
        return fit(self, data, *args)

    def predicted(data, *args):
        seen.append(data.count())
        return predict(data, *args)

    monkeypatch.setattr(LinearRegression, "fit", fitted)
    monkeypatch.setattr(mllib_models, "predict_frame", predicted)
    monkeypatch.setattr(mllib_models, "regressors", lambda *args: {
        k: m.setMaxIter(2) if k == "boosted" else m.setNumTrees(5) if k == "forest" else m for k, m in whole(*args).items()})
    got = {r.model: r for r in mllib_models.regressor_eval(table, table, ["a", "b"]).collect()}
    assert seen == [24, 24]
    middle = x - x.mean(axis=0)
    slopes = np.linalg.solve(middle.T @ middle + np.eye(2), middle.T @ (y - y.mean()))
    off = y - y.mean() - middle @ slopes
    assert (got["ridge"].n_train, got["ridge"].n_test) == (2000, 2000)
    assert got["ridge"].mae == pytest.approx(np.abs(off).mean(), rel=1e-6)
    assert got["ridge"].rmse == pytest.approx(np.sqrt((off ** 2).mean()), rel=1e-6)
    assert got["ridge"].r2 == pytest.approx(1 - (off ** 2).sum() / ((y - y.mean()) ** 2).sum(), rel=1e-6)
