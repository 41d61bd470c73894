"""Exact search for the vectors with the highest inner product, by columnar branch and bound.

Queries and candidates meet in blocks. Within a pair of blocks the candidates lie
in vertical layout, one row per dimension. Scores accumulate a few dimensions at
a time; what the remaining dimensions can still add is bounded by the norms that
are left, and candidates that can no longer enter any query's best are dropped
from the layout before the next dimensions are read.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from punctual.llm.tables import corpus_table

QUERY_BLOCK, CANDIDATE_BLOCK, MIN_BLOCKS = 512, 8192, 32


def best_in_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int,
                  step: int = 16) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best other vectors of every query as (query row, id, score); ties go to the smaller id.

    Both matrices hold whole numbers, one vector per row.
    """
    order = np.argsort(ids, kind="stable")
    ids, columns = ids[order], np.ascontiguousarray(vectors[order].T)
    by_mass = np.argsort(-(queries ** 2).sum(axis=0), kind="stable")
    queries, columns = queries[:, by_mass], columns[by_mass]
    left_q, left_x = (queries ** 2).sum(axis=1), (columns ** 2).sum(axis=0)
    scores = np.zeros((len(queries), len(ids)))
    scores[query_ids[:, None] == ids[None, :]] = -np.inf
    for at in range(0, len(columns), step):
        part_q, part_x = queries[:, at:at + step], columns[at:at + step]
        scores += part_q @ part_x
        left_q, left_x = left_q - (part_q ** 2).sum(axis=1), left_x - (part_x ** 2).sum(axis=0)
        if len(ids) > k and at + step < len(columns):
            reach = np.sqrt(np.maximum(left_q, 0))[:, None] * np.sqrt(np.maximum(left_x, 0))[None, :] * (1 + 1e-9) + 1
            floor = np.partition(scores - reach, len(ids) - k, axis=1)[:, len(ids) - k]
            alive = ((scores + reach) >= floor[:, None]).any(axis=0)
            if not alive.all():
                scores, columns, left_x, ids = scores[:, alive], columns[:, alive], left_x[alive], ids[alive]
    rows, found, values = [], [], []
    for q, line in enumerate(scores):
        keep = np.flatnonzero(line > -np.inf)
        if len(keep) > k:
            floor = np.partition(line[keep], len(keep) - k)[len(keep) - k]
            above, equal = keep[line[keep] > floor], keep[line[keep] == floor]
            keep = np.concatenate((above, equal[:k - len(above)]))
        rows.append(np.full(len(keep), q)), found.append(ids[keep]), values.append(line[keep])
    return np.concatenate(rows), np.concatenate(found), np.concatenate(values)


def _matrix(table: pa.Table) -> np.ndarray:
    lists = table.column("vector").combine_chunks()
    flat = (lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists).flatten()
    return flat.to_numpy(zero_copy_only=False).astype(float).reshape(table.num_rows, -1)


def search_top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, key: str = "vec_id",
                 vector: str = "embedding", scale: float = 256.0) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each row of ``queries``.

    Components become floor(scale * x). Returns query_id, rank (from 1), vec_id and score (long), ties to the
    smaller id. A query's own id is no candidate. Only vectors of equal length are compared; a NULL vector, or
    one with NULL or non-finite components, takes no part; rows that share an id count once. Scores are exact
    below 2^53.
    """
    def whole(table: DataFrame) -> DataFrame:
        value = F.col(vector).cast("array<double>")
        usable = (F.col(key).isNotNull() & (F.size(vector) > 0)
                  & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
        return (table.where(usable).groupBy(F.col(key).alias("id")).agg(F.min(value).alias("vector"))
                .select("id", F.size("vector").alias("length"),
                        F.transform("vector", lambda x: F.floor(x * scale).cast("double")).alias("vector")))

    n_queries, n_vectors = queries.count(), vectors.count()
    q_blocks = max(1, -(-n_queries // QUERY_BLOCK))
    x_blocks = max(MIN_BLOCKS, -(-n_vectors // CANDIDATE_BLOCK))
    left = (whole(queries).withColumn("q", F.pmod(F.xxhash64("id"), F.lit(q_blocks)))
            .withColumn("x", F.explode(F.sequence(F.lit(0), F.lit(x_blocks - 1)).cast("array<bigint>"))))
    right = (whole(vectors).withColumn("x", F.pmod(F.xxhash64("id"), F.lit(x_blocks)))
             .withColumn("q", F.explode(F.sequence(F.lit(0), F.lit(q_blocks - 1)).cast("array<bigint>"))))

    def compare(asked: pa.Table, given: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not asked.num_rows or not given.num_rows:
            return pa.table([pa.array([], pa.int64())] * 3, names)
        query_ids, ids = (t.column("id").to_numpy() for t in (asked, given))
        rows, found, scores = best_in_block(_matrix(asked), query_ids, _matrix(given), ids, k)
        limit = float(1 << 62)
        return pa.table([pa.array(query_ids[rows]), pa.array(found),
                         pa.array(np.clip(scores, -limit, limit).astype(np.int64))], names)

    near = (left.groupBy("q", "x", "length").cogroup(right.groupBy("q", "x", "length"))
            .applyInArrow(compare, "query_id long, vec_id long, score long"))
    best = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, base_dir: str, every: int = 50, k: int = 5) -> DataFrame:
    """The ``k`` best matches of every embedding whose id is divisible by ``every``, among all others."""
    vectors = corpus_table(spark, base_dir, "embeddings")
    return search_top_k(vectors, vectors.where(F.col("vec_id") % every == 0), k)
