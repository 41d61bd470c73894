"""Quality scores from a logistic regression over hashed word n-grams.

The model learns with follow-the-regularised-leader updates, one document at a
time, and scores a document as a sparse dot product of its n-gram frequencies
with the learnt weights. N-grams run over words and over word shapes (case,
digits, punctuation, repetition of the word before), so that junk made of
unseen words is still recognised.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctual.llm.tables import corpus_table, fold, with_columns_of
from punctual.llm.textbytes import LOWER, SpanHasher, TextBlock, byte_set, mix, owners, runs, text_blocks
from punctual.llm.toxicity import labelled_texts

BUCKET_BITS = 18
# N-gram frequencies are small; this factor brings them to the scale that the learning rate expects.
SCALE = 16.0

_LETTER = byte_set((65, 90), (97, 122), (128, 255))
_UPPER = byte_set((65, 90))
_SPACE = byte_set((0, 0), (9, 13), (32, 32))
_CLASS = np.where(_SPACE, 0, np.where(_LETTER, 1, np.where(byte_set((48, 57)), 2, 3))).astype(np.int8)


def ngram_buckets(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Text index within the block and hash bucket of every n-gram; n-grams never cross texts."""
    kind = _CLASS[block.data]
    change = np.flatnonzero(np.diff(kind, prepend=np.int8(-1), append=np.int8(-1)))
    starts, ends = change[:-1], change[1:]
    keep = kind[starts] != 0
    starts, ends = starts[keep], ends[keep]
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    owner = owners(block, starts)
    word = SpanHasher(LOWER[block.data])(starts, ends)
    capitals = np.concatenate(([0], np.cumsum(_UPPER[block.data])))
    upper = capitals[ends] - capitals[starts]
    case = np.where(upper == 0, 0, np.where(upper == ends - starts, 2, 1))
    same = np.zeros(len(word), np.int64)
    same[1:] = word[1:] == word[:-1]
    same[2:] |= (word[2:] == word[:-2]) << 1
    is_letter = kind[starts] == 1
    shape = mix(np.where(is_letter, case.astype(np.uint64), word) * np.uint64(8) + same.astype(np.uint64))
    odd = np.uint64(0xD6E8FEB86659FD93)
    found_owner, found = [owner, owner], [word, shape]
    for series, length in ((word, 2), (shape, 2), (shape, 3)):
        if len(series) < length:
            continue
        gram = series[:len(series) - length + 1].copy()
        for step in range(1, length):
            gram = mix(gram * odd + series[step:len(series) - length + 1 + step])
        inside = owner[length - 1:] == owner[:len(owner) - length + 1]
        found_owner.append(owner[length - 1:][inside])
        found.append(gram[inside])
    return np.concatenate(found_owner), (np.concatenate(found) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


class FollowTheLeader:
    """Logistic regression with follow-the-regularised-leader updates and per-coordinate rates."""

    def __init__(self, size: int, rate: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.02):
        self.z, self.n, self.bias = np.zeros(size), np.zeros(size), 0.0
        self._bias_n = 0.0
        self.rate, self.beta, self.l1, self.l2 = rate, beta, l1, l2

    def weights(self, index=slice(None)) -> np.ndarray:
        z, n = self.z[index], self.n[index]
        return np.where(np.abs(z) <= self.l1, 0.0,
                        (np.sign(z) * self.l1 - z) / ((self.beta + np.sqrt(n)) / self.rate + self.l2))

    def learn(self, index: np.ndarray, value: np.ndarray, label: float) -> None:
        w = self.weights(index)
        error = sigmoid(w @ value + self.bias) - label
        gradient = error * value
        n = self.n[index]
        grown = n + gradient * gradient
        self.z[index] += gradient - (np.sqrt(grown) - np.sqrt(n)) / self.rate * w
        self.n[index] = grown
        self._bias_n += error * error
        self.bias -= self.rate * error / (self.beta + np.sqrt(self._bias_n))


def sigmoid(x):
    return 1.0 / (1.0 + np.exp(-np.clip(x, -40, 40)))


class QualityModel(NamedTuple):
    weights: np.ndarray
    bias: float


def _train_shard(epochs: int):
    def run(batches):
        examples = []
        for batch in batches:
            labels = batch.column("label").to_pylist()
            for block in text_blocks(batch.column("text")):
                owner, bucket = ngram_buckets(block)
                order = np.argsort(owner, kind="stable")
                bucket, cuts = bucket[order], np.searchsorted(owner[order], np.arange(block.last - block.first + 1))
                for k in range(block.last - block.first):
                    index, count = np.unique(bucket[cuts[k]:cuts[k + 1]], return_counts=True)
                    examples.append((index.astype(np.int32), (count * (SCALE / max(count.sum(), 1))).astype(np.float32),
                                     labels[block.first + k]))
        if not examples:
            return
        model, order = FollowTheLeader(1 << BUCKET_BITS), np.random.default_rng(11)
        for _ in range(epochs):
            for k in order.permutation(len(examples)):
                model.learn(*examples[k])
        weights = model.weights()
        used = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(used, -1)), pa.array(np.append(weights[used], model.bias))],
                                         ["bucket", "weight"])
    return run


def fit_quality(labelled: DataFrame, epochs: int = 4, shard_rows: int = 4000) -> QualityModel:
    """Learn from ``text`` and ``label`` (0 or 1); rows without a label are left out.

    Each shard of about ``shard_rows`` rows learns on its own, and the weights are averaged. Only the
    averaged weights, at most one per hash bucket, reach the driver. Without rows every score is 0.5.
    """
    rows = labelled.where("label is not null").select("text", F.col("label").cast("int").alias("label"))
    shards = max(1, round(rows.count() / shard_rows))
    learnt = (rows.repartition(shards).mapInArrow(_train_shard(epochs), "bucket long, weight double")
              .groupBy("bucket").agg((F.sum("weight") / shards).alias("weight")).toPandas())
    weights, bias = np.zeros(1 << BUCKET_BITS, np.float32), 0.0
    if len(learnt):
        at, value = learnt["bucket"].to_numpy(), learnt["weight"].to_numpy()
        weights[at[at >= 0]] = value[at >= 0]
        bias = float(value[at < 0].sum())
    return QualityModel(weights, bias)


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """The columns ``keep`` and ``score`` (0 to 1) for every row; NULL and empty texts score the bias alone."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(batches):
        weights, bias = shared.value
        for batch in batches:
            out = np.zeros(batch.num_rows)
            for block in text_blocks(batch.column("__text")):
                owner, bucket = ngram_buckets(block)
                n = block.last - block.first
                out[block.first:block.last] = (np.bincount(owner, weights[bucket], n) * SCALE
                                               / np.maximum(np.bincount(owner, minlength=n), 1))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), pa.array(sigmoid(out + bias))],
                                             [*keep, "score"])

    source = docs.select(*keep, F.col(text).alias("__text"))
    return source.mapInArrow(compute, with_columns_of(source, keep, "score double"))


def document_quality(spark: SparkSession, base_dir: str, sample_rows: int = 16_000) -> DataFrame:
    """Quality of every document, learnt from ``sample_rows`` labelled ones outside fold 0.

    Returns doc_id, held_out, score and predicted (1 from a score of 0.3: low-quality documents are
    the minority, and a clean document is dearer to lose than junk is to keep).
    """
    docs = corpus_table(spark, base_dir, "documents")
    model = fit_quality(labelled_texts(docs, corpus_table(spark, base_dir, "labels"), "quality", sample_rows))
    return (score_quality(docs, model, keep=("doc_id",))
            .select("doc_id", (fold("doc_id") == 0).alias("held_out"), "score",
                    (F.col("score") >= 0.3).cast("int").alias("predicted")))
