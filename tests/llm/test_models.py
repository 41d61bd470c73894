"""Learnt scores on held-out rows, and odd rows. All texts are made up for the tests."""

import math
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from punctual.llm import language_model as lm
from punctual.llm.quality import document_quality, fit_quality, score_quality
from punctual.llm.toxicity import document_toxicity, fit_toxicity, score_toxicity

ODD = [(1, None, 5.0), (2, "", 5.0), (3, "...", 5.0), (3, "...", 5.0), (4, "word " * 50_000, 5.0), (None, "a b", 5.0)]


@pytest.mark.parametrize("job, label, least", [(document_toxicity, "toxic", 0.95), (document_quality, "quality", 0.98)])
def test_held_out_documents_are_told_apart(spark, data_root, job, label, least):
    base = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{base}/labels.parquet").select("doc_id", label)
    rows = job(spark, base).where("held_out").join(labels, "doc_id").groupBy(label).agg(
        F.avg((F.col("predicted") == F.col(label)).cast("int")).alias("right")).collect()
    assert sum(r["right"] for r in rows) / 2 > least


@pytest.mark.parametrize("fit, score", [(fit_toxicity, score_toxicity), (fit_quality, score_quality)])
def test_odd_rows_and_missing_labels(spark, fit, score):
    docs = spark.createDataFrame(ODD, "doc_id long, text string, prediction double")
    for labelled in ([], [("you fool", None)], [("fine words", 0)] * 3, [("fine words", 0), ("you fool", 1)] * 6 + [(None, 1)]):
        model = fit(spark.createDataFrame(labelled, "text string, label int"))
        rows = score(docs, model, keep=("doc_id",)).collect()
        assert len(rows) == len(ODD) and all(0 <= r["score"] <= 1 for r in rows)


def test_trie_chances_sum_to_one():
    rng = random.Random(1)
    symbols = np.array([rng.choice(b"aab c") for _ in range(3000)], np.uint64)
    levels = []
    for n in range(lm.ORDER + 1):
        grams = sum(symbols[n - k:len(symbols) - k] << np.uint64(8 * k) for k in range(n + 1))
        keys, counts = np.unique(grams, return_counts=True)
        levels.append((keys, counts.astype(float)))
    trie = lm.ContextTrie(levels, 3000.0)
    for context in (b"aab ca", b"zzzzzz", b"caabaa", b"zzzzab"):
        high = sum(c << 8 * (len(context) - k) for k, c in enumerate(context))
        chances = 10 ** trie(np.array([high + s for s in range(256)], np.uint64))
        # One more symbol, the end, is not a byte of any text.
        assert math.isclose(chances.sum(), 1.0, abs_tol=0.01)


def test_base_score_matches_its_formula_and_held_out_text_gains(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    rows = lm.document_probabilities(spark, base).collect()
    texts = {r[0]: r[1] for r in spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text").collect()}
    counts, split = {}, {}
    for r in rows:
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in texts[r["doc_id"]] or "")
        split[r["doc_id"]] = [w for w in text.translate({c: " " for c in range(9, 14)}).split(" ") if w] + [None]
        if not r["held_out"]:
            for w in split[r["doc_id"]]:
                counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values())
    for r in rows[::97]:
        words = split[r["doc_id"]]
        expected = sum(math.log10((counts.get(w, 0) + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(w in counts for w in words), total)
        assert math.isclose(r["base_score"], expected, rel_tol=1e-9)
    assert sum(r["score"] - r["base_score"] for r in rows if r["held_out"]) > 0


def test_rare_strings_count_in_a_large_corpus(spark, monkeypatch):
    monkeypatch.setattr(lm, "TASK_POSITIONS", 200_000)
    # One long passage hides a sentence seen once, whose strings make up less than one in 2^22 of the corpus.
    rows = [(i, "the same old story " * 30_000) for i in range(10)] + [(90, "Quick zebras vex jolly dwarf kings")]
    docs = spark.createDataFrame([*rows, (91, "quick zebras vex jumpy dwarf kings"), (92, None)], "doc_id long, text string")
    counts = lm.corpus_counts(docs.where("doc_id < 91"))
    got = {r["doc_id"]: r["score"] for r in lm.score_texts(docs, counts, lm.fit_language_model(counts)).collect()}
    held = counts.where("not is_word").toPandas()
    keys, n = held["key"].to_numpy().astype(np.uint64), held["n"].to_numpy().astype(float)
    whole = lm.ContextTrie([lm._level(keys & lm._low(k + 1), n) for k in range(lm.ORDER + 1)], n.sum())
    for key, text in docs.where("doc_id >= 90").collect():
        block = next(iter(lm.text_blocks(pa.array([text], pa.string()))))
        assert math.isclose(got[key], whole(lm.block_windows(block)[0]).sum(), rel_tol=1e-5)
    assert got[90] > -20


def test_language_model_takes_odd_rows_and_empty_tables(spark):
    docs = spark.createDataFrame(ODD, "doc_id long, text string, score double")
    for training in (docs, docs.where("false")):
        counts = lm.corpus_counts(training)
        rows = lm.score_texts(docs, counts, lm.fit_language_model(counts)).collect()
        assert sorted(r["n_tokens"] for r in rows) == [1, 1, 2, 2, 3, 50_001]
        assert all(r["score"] <= 0 for r in rows)
