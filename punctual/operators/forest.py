"""Random forests of regression trees on Spark, for tables in which many rows share their features.

Follows Breiman's random forest: every tree draws its own sample of the rows, and every node tries a third of the
features, taken first from those that can still split it. A row is drawn Poisson(1) times.

Splits need only the number of drawn rows and the sum of their labels. Tasks draw rows one by one, and add them up per
distinct vector of feature bins. These sums are kept while the trees of a batch grow, so the rows are passed once
for each tree and not once for each level. Histograms of a level are summed and their best splits found in tasks; only
splits and leaf values reach the driver.
"""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctual.operators.boosting import NO_SPLIT, QuantileEnsemble, _bin_edges, _route
from punctual.session import ship_package

# Trees grown at a time, and how many sums of theirs are kept at most, over all tasks.
TREES_AT_ONCE = 100
SUMS_KEPT = 200_000_000
# Histograms of so many trees are summed in one task.
TREES_PER_SUM = 5


def _edges(rows: DataFrame, features: list[str], n_bins: int) -> list[np.ndarray]:
    """Cuts between all values of a feature with up to ``n_bins`` of them, else between quantile bins."""
    different = rows.select(*features).distinct().persist()
    edges, many = {}, []
    for c in features:
        values = np.sort([r[0] for r in different.select(c).distinct().limit(n_bins + 1).collect()])
        edges[c] = (values[:-1] + values[1:]) / 2
        if len(values) > n_bins:
            many.append(c)
    different.unpersist()
    if many:
        edges.update(zip(many, _bin_edges(rows, many, n_bins, 10000)))
    return [edges[c] for c in features]


def _blocks(rows: DataFrame, features: list[str], edges: list[np.ndarray], n_parts: int):
    """Per partition: distinct vectors of bins, the place of each one's first label, and the labels in their order."""
    kind = np.min_scalar_type(max(map(len, edges)))

    def to_block(batches):
        labels, codes = [np.zeros(0)], [np.zeros((0, len(edges)), kind)]
        for b in batches:
            labels.append(b.column(0).to_numpy(zero_copy_only=False))
            codes.append(np.column_stack([np.searchsorted(e, b.column(1 + j).to_numpy(zero_copy_only=False))
                                          for j, e in enumerate(edges)]).astype(kind))
        y, codes = np.concatenate(labels), np.ascontiguousarray(np.concatenate(codes))
        _, first, group = np.unique(codes.view(f"V{codes.itemsize * len(edges)}").ravel(), return_index=True, return_inverse=True)
        order = np.lexsort((y, group))
        block = codes[first], np.searchsorted(group[order], np.arange(len(first))), y[order]
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(block)], pa.binary())], names=["block"])

    return rows.repartition(n_parts, *features).mapInArrow(to_block, "block binary").rdd.map(lambda r: pickle.loads(r[0]))


def _drawn(part: int, block, trees: range, seed: int):
    """Number of drawn rows and sum of their labels, per tree and distinct vector of bins."""
    codes, starts, y = block
    n, total = np.zeros((len(trees), len(codes)), np.int32), np.zeros((len(trees), len(codes)))
    for i, t in enumerate(trees if len(y) else ()):
        # Drawing a Poisson number of places is the same as drawing every row Poisson(1) times, and faster.
        rng = np.random.default_rng([seed, part, t])
        times = np.bincount(rng.integers(0, len(y), rng.poisson(len(y))), minlength=len(y))
        n[i], total[i] = np.add.reduceat(times, starts), np.add.reduceat(times * y, starts)
    return codes, n, total


def _level_sums(drawn, tried: np.ndarray, feat, thr, depth: int, n_bins: int):
    """Drawn rows and label sums by (node, tried feature, bin), for a few trees at a time."""
    codes, n, total = drawn
    width = tried.shape[2]
    for start in range(0, len(tried), TREES_PER_SUM):
        out = []
        for i in range(start, min(start + TREES_PER_SUM, len(tried))):
            rows = np.flatnonzero(n[i])
            node = _route(codes[rows], feat[i], thr[i], depth)
            bins = codes[rows[:, None], tried[i][node]]
            spots = ((node[:, None] * width + np.arange(width)) * n_bins + bins).ravel()
            out.append([np.bincount(spots, np.repeat(v[i, rows], width), (width << depth) * n_bins)
                        .reshape(-1, width, n_bins) for v in (n, total)])
        yield start, np.array(out)


def _best_splits(sums: np.ndarray, tried: np.ndarray, min_rows: int):
    """Per tree and node: feature, last bin of the left side (``NO_SPLIT``: none) and fall of the squared error."""
    n, total = sums[:, 0], sums[:, 1]
    n_left, left = n.cumsum(axis=3), total.cumsum(axis=3)
    n_all, whole = n_left[..., -1:], left[..., -1:]
    n_right = n_all - n_left
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = left ** 2 / n_left + (whole - left) ** 2 / n_right - whole ** 2 / n_all
    gain = np.where((n_left >= min_rows) & (n_right >= min_rows), gain, 0.0).reshape(*n.shape[:2], -1)
    place, cut = np.divmod(gain.argmax(axis=2), n.shape[3])
    gain = gain.max(axis=2)
    return np.take_along_axis(tried, place[..., None], 2)[..., 0], np.where(gain > 1e-9, cut, NO_SPLIT), gain


def _leaf_sums(drawn, feat, thr, depth: int) -> np.ndarray:
    codes, n, total = drawn
    leaves = [_route(codes, f, t, depth) for f, t in zip(feat, thr)]
    return np.array([[np.bincount(leaf, v[i], 1 << depth) for v in (n, total)] for i, leaf in enumerate(leaves)])


def fit_forest(train: DataFrame, features: list[str], label: str, params: RandomForestRegressor,
               rows_per_partition: int = 8_000_000) -> QuantileEnsemble:
    """A forest with the number of trees, depth, bins, rows per leaf and seed of ``params``; a missing feature counts as 0.

    The mean over the trees is returned as an ensemble of one model, whose learning rate is the share of a tree.
    """
    sc = train.sparkSession.sparkContext
    ship_package(train.sparkSession)
    n_trees, depth, n_bins, seed = params.getNumTrees(), params.getMaxDepth(), params.getMaxBins(), params.getSeed()
    min_rows, p = params.getMinInstancesPerNode(), len(features)
    rows = train.select(F.col(label).cast("double").alias("y"),
                        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in features])
    n_rows, mean = rows.agg(F.count("y"), F.avg("y")).first()
    if not n_rows:
        raise ValueError("no training rows")
    edges = _edges(rows, features, n_bins)
    n_parts = max(min(sc.defaultParallelism, -(-n_rows // 20_000)), -(-n_rows // rows_per_partition))
    blocks = _blocks(rows.withColumn("y", F.col("y") - F.lit(mean)), features, edges, n_parts).persist(
        StorageLevel.MEMORY_AND_DISK)
    at_once = int(max(1, min(TREES_AT_ONCE, SUMS_KEPT // blocks.map(lambda b: len(b[0])).sum())))

    feat = np.zeros((n_trees, (1 << depth) - 1), np.int64)
    cut = np.full(feat.shape, NO_SPLIT)
    gain = np.zeros(feat.shape)
    leaf = np.zeros((n_trees, 1 << depth))
    for first in range(0, n_trees, at_once):
        trees = range(first, min(first + at_once, n_trees))
        mine = slice(trees.start, trees.stop)
        drawn = blocks.mapPartitionsWithIndex(
            lambda i, held, trees=trees: (_drawn(i, b, trees, seed) for b in held)).persist(StorageLevel.MEMORY_AND_DISK)
        # The bins of each feature that the path to a node leaves; a feature with one of them cannot split it.
        low = np.zeros((len(trees), 1, p), np.int64)
        high = np.tile([len(e) for e in edges], (len(trees), 1, 1))
        for d in range(depth):
            order = np.random.default_rng([seed, first, d]).random(low.shape) + (low == high)
            tried = order.argsort(axis=2)[..., :-(-p // 3)]
            f, c = feat[mine].copy(), cut[mine].copy()
            sums = drawn.flatMap(lambda b, tried=tried, f=f, c=c, d=d: _level_sums(b, tried, f, c, d, n_bins))
            best = sums.reduceByKey(np.add, min(n_parts, -(-len(trees) // TREES_PER_SUM))).map(
                lambda kv, tried=tried: (kv[0], _best_splits(kv[1], tried[kv[0]:kv[0] + TREES_PER_SUM], min_rows))).collect()
            by, at, fall = (np.concatenate(v) for v in zip(*(found for _, found in sorted(best, key=lambda kv: kv[0]))))
            level = slice((1 << d) - 1, (2 << d) - 1)
            # Rows of a node that none of the tried features could split go left, where others are tried.
            feat[mine, level], cut[mine, level], gain[mine, level] = by, at, fall
            low, high = low.repeat(2, axis=1), high.repeat(2, axis=1)
            t, k = np.nonzero(at != NO_SPLIT)
            high[t, 2 * k, by[t, k]], low[t, 2 * k + 1, by[t, k]] = at[t, k], at[t, k] + 1
        f, c = feat[mine].copy(), cut[mine].copy()
        n, total = np.moveaxis(drawn.map(lambda b, f=f, c=c: _leaf_sums(b, f, c, depth)).treeReduce(np.add), 1, 0)
        leaf[mine] = total / np.maximum(n, 1)
        drawn.unpersist()
    blocks.unpersist()

    threshold = np.full(cut.shape, np.inf)
    for t, k in zip(*np.nonzero(cut != NO_SPLIT)):
        threshold[t, k] = edges[feat[t, k]][cut[t, k]]
    return QuantileEnsemble(["mean"], list(features), np.array([mean]), feat[None], threshold[None], gain[None], leaf[None],
                            depth, 1 / n_trees)
