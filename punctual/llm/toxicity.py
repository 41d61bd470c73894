"""Toxicity scores from gradient-boosted trees over dense text features.

The lexicon is learnt, not given: terms (whole words and word beginnings) that
labelled toxic documents use far more often than others. For training, each half
of the labelled sample gets its features from a lexicon learnt on the other half,
so that the trees see lexicon densities as they are on unseen documents. Scoring
uses the lexicon of the whole sample.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctual.llm.tables import bounded_sample, corpus_table, fold, with_columns_of
from punctual.llm.textbytes import ALNUM, LOWER, NOT_SPACE, SpanHasher, byte_set, owners, runs, text_blocks

# Lengths in bytes of the word beginnings that may enter the lexicon; 0 is the whole word.
TERM_LENGTHS = (0, 4, 5, 6, 7, 8)
FEATURES = ("words", "lexicon_words", "lexicon_stems", "lexicon_any", "lexicon_density", "near_second_person",
            "second_person", "capitals", "punctuation", "obfuscated", "digits")

# Second-person words of the languages in the corpus.
SECOND_PERSON = ("you", "your", "yours", "du", "dich", "dein", "deine", "ihr", "tu", "te", "toi", "ton", "vous",
                 "votre", "usted", "ustedes", "tú", "vosotros")


class ToxicityModel(NamedTuple):
    """Learnt lexicon (hashes of terms per term length), trees and calibration; trees may be missing."""

    lexicon: dict[int, np.ndarray]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    base_rate: float


def _terms(block):
    """Lower-cased words of a block: owner, start, end and the hasher over their bytes."""
    lowered = LOWER[block.data]
    starts, ends = runs(ALNUM[lowered])
    return owners(block, starts), starts, ends, SpanHasher(lowered)


def _count_terms(batches):
    """Per batch: in how many toxic and other documents each term occurs."""
    for batch in batches:
        toxic = np.asarray(batch.column("label").to_numpy(zero_copy_only=False), np.int64)
        for block in text_blocks(batch.column("text")):
            owner, starts, ends, hashes = _terms(block)
            for length in TERM_LENGTHS:
                keep = ends - starts >= length + (length > 0)
                stop = ends[keep] if length == 0 else starts[keep] + length
                term = hashes(starts[keep], stop)
                order = np.lexsort((owner[keep], term))
                term, doc = term[order], owner[keep][order]
                first = np.ones(len(term), bool)
                first[1:] = (term[1:] != term[:-1]) | (doc[1:] != doc[:-1])
                term, flag = term[first], toxic[block.first + doc[first]]
                if not len(term):
                    continue
                cuts = np.flatnonzero(np.concatenate(([True], term[1:] != term[:-1])))
                bad = np.add.reduceat(flag, cuts)
                total = np.diff(np.append(cuts, len(term)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(cuts), length, np.int32)), pa.array(term[cuts].view(np.int64)),
                     pa.array(bad), pa.array(total - bad)], ["length", "term", "toxic", "other"])


def learn_lexicon(labelled: DataFrame, max_terms: int = 4096, min_documents: int = 4,
                  min_ratio: float = 12.0) -> dict[int, np.ndarray]:
    """Terms whose share among toxic documents is at least ``min_ratio`` times their share among others.

    ``labelled`` has ``text`` and ``label`` (1 toxic). At most ``max_terms`` terms return, the most frequent first.
    """
    sizes = labelled.agg(F.sum("label"), F.count("*")).first()
    toxic, other = float(sizes[0] or 0), float((sizes[1] or 0) - (sizes[0] or 0))
    if not toxic or not other:
        return {}
    counts = (labelled.select("text", "label")
              .mapInArrow(_count_terms, "length int, term long, toxic long, other long")
              .groupBy("length", "term").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
              .where((F.col("toxic") >= min_documents)
                     & (F.col("toxic") / toxic >= min_ratio * (F.col("other") + 0.5) / other)))
    rows = counts.orderBy(F.desc("toxic"), "length", "term").limit(max_terms).collect()
    lexicon: dict[int, list[int]] = {}
    for row in rows:
        lexicon.setdefault(row["length"], []).append(row["term"])
    return {k: np.sort(np.array(v, np.int64).view(np.uint64)) for k, v in lexicon.items()}


def _member(sorted_keys: np.ndarray | None, values: np.ndarray) -> np.ndarray:
    if sorted_keys is None or not len(sorted_keys):
        return np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(sorted_keys, values), len(sorted_keys) - 1)
    return sorted_keys[at] == values


def _second_person_keys() -> np.ndarray:
    data = np.frombuffer("\0".join(SECOND_PERSON).encode(), np.uint8)
    starts, ends = runs(data != 0)
    return np.sort(SpanHasher(data)(starts, ends))


_CAPITALS, _DIGITS = byte_set((65, 90)), byte_set((48, 57))
_PUNCTUATION = byte_set((33, 47), (58, 64), (91, 96), (123, 126))


def text_features(column: pa.Array, lexicon: dict[int, np.ndarray], near: int = 5) -> np.ndarray:
    """The dense features of ``FEATURES`` for every text; all zero for an empty text."""
    out = np.zeros((len(column), len(FEATURES)))
    second = _second_person_keys()
    for block in text_blocks(column):
        n = block.last - block.first
        owner, starts, ends, hashes = _terms(block)
        words = np.maximum(np.bincount(owner, minlength=n), 1)
        word_hash = hashes(starts, ends)
        whole = _member(lexicon.get(0), word_hash)
        stems = np.zeros(len(starts), bool)
        for length, keys in lexicon.items():
            if length:
                long = np.flatnonzero(ends - starts > length)
                stems[long] |= _member(keys, hashes(starts[long], starts[long] + length))
        hit, you = whole | stems, _member(second, word_hash)
        reach = np.convolve(you, np.ones(2 * near + 1), "same") > 0.5 if len(you) > 2 * near else np.full(len(you), you.any())
        raw_starts, raw_ends = runs(NOT_SPACE[block.data])
        inner = np.concatenate(([0], np.cumsum((_PUNCTUATION | _DIGITS)[block.data])))
        letters = np.concatenate(([0], np.cumsum((ALNUM & ~_DIGITS)[block.data])))
        middle = np.maximum(raw_ends - 1, raw_starts)
        mixed = (inner[middle] > inner[raw_starts]) & (letters[raw_ends] - letters[raw_starts] > 1)
        size = np.maximum(block.ends - block.starts, 1)

        def per_text(mask: np.ndarray) -> np.ndarray:
            total = np.concatenate(([0], np.cumsum(mask)))
            return total[block.ends] - total[block.starts]

        hits = np.bincount(owner, hit, minlength=n)
        out[block.first:block.last] = np.column_stack([
            np.log1p(np.bincount(owner, minlength=n)), np.bincount(owner, whole, minlength=n),
            np.bincount(owner, stems, minlength=n), hits, hits / words,
            np.bincount(owner, hit & reach, minlength=n), np.bincount(owner, you, minlength=n) / words,
            per_text(_CAPITALS[block.data]) / size, per_text(_PUNCTUATION[block.data]) / size,
            np.bincount(owners(block, raw_starts), mixed, minlength=n) / words, per_text(_DIGITS[block.data]) / size])
    return out


def with_features(docs: DataFrame, lexicon: dict[int, np.ndarray], text: str = "text",
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """The columns ``keep`` and a vector column ``features`` for every row."""
    def compute(batches):
        for batch in batches:
            values = text_features(batch.column("__text"), lexicon)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), len(FEATURES)).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), lists], [*keep, "__dense"])

    source = docs.select(*keep, F.col(text).alias("__text"))
    return source.mapInArrow(compute, with_columns_of(source, keep, "__dense array<double>")).select(*keep, array_to_vector("__dense").alias("features"))


def fit_toxicity(labelled: DataFrame, trees: int = 20, depth: int = 3) -> ToxicityModel:
    """Learn lexicon, trees and calibration from ``text`` and ``label`` (0 or 1).

    Rows without a label are left out. Without labels of both kinds the model
    has no trees, and every text gets the share of toxic labels as its score.
    """
    rows = (labelled.where("label is not null").select("text", F.col("label").cast("int").alias("label"))
            .withColumn("half", F.pmod(F.xxhash64(F.coalesce("text", F.lit(""))), F.lit(2))))
    halves = {r["half"]: r for r in rows.groupBy("half").agg(F.sum("label").alias("bad"), F.count("*").alias("n")).collect()}
    total, bad = (sum(r[c] for r in halves.values()) for c in ("n", "bad"))
    lexicon = learn_lexicon(rows)
    if not bad or bad == total:
        return ToxicityModel(lexicon, None, None, bad / total if total else 0.0)
    parts = [with_features(rows.where(F.col("half") == half), learn_lexicon(rows.where(F.col("half") != half)),
                           keep=("label",)) for half in (0, 1)]
    train = parts[0].union(parts[1]).cache()
    model = GBTClassifier(labelCol="label", featuresCol="features", maxIter=trees, maxDepth=depth, stepSize=0.3,
                          minInstancesPerNode=3, seed=7).fit(train)
    calibration = IsotonicRegression(labelCol="label", featuresCol="margin").fit(_margins(train, model, "label"))
    train.unpersist()
    return ToxicityModel(lexicon, model, calibration, bad / total)


def _margins(features: DataFrame, trees: GBTClassificationModel, *keep: str) -> DataFrame:
    scored = trees.transform(features)
    return scored.select(*keep, vector_to_array("probability")[1].alias("margin"))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """The columns ``keep`` and ``score`` (0 to 1) for every row; NULL and empty texts are scored as empty."""
    if model.trees is None:
        return docs.select(*keep, F.lit(model.base_rate).alias("score"))
    scored = _margins(with_features(docs, model.lexicon, text, keep), model.trees, *keep)
    return (model.calibration.transform(scored)
            .select(*keep, F.least(F.greatest(F.col("prediction"), F.lit(0.0)), F.lit(1.0)).alias("score")))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, sample_rows: int) -> DataFrame:
    """Texts and labels of a bounded sample of the documents whose fold may train (not fold 0)."""
    usable = (labels.where(F.col(label).isNotNull() & (fold("doc_id") != 0))
              .groupBy("doc_id").agg(F.max(label).alias("label")))
    sample = bounded_sample(usable, "doc_id", sample_rows)
    return docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("doc_id", "text", "label")


def document_toxicity(spark: SparkSession, base_dir: str, sample_rows: int = 20_000) -> DataFrame:
    """Toxicity of every document, learnt from ``sample_rows`` labelled ones outside fold 0.

    Returns doc_id, held_out, score and predicted (1 from a score of 0.5).
    """
    docs = corpus_table(spark, base_dir, "documents")
    model = fit_toxicity(labelled_texts(docs, corpus_table(spark, base_dir, "labels"), "toxic", sample_rows))
    return (score_toxicity(docs, model, keep=("doc_id",))
            .select("doc_id", (fold("doc_id") == 0).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))
