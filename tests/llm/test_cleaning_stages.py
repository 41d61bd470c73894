"""Each cleaning stage on documents with odd ids and texts. All texts are made up for the tests."""

import os
import random

import pytest
from pyspark.sql import functions as F

pipeline = pytest.importorskip("corpus_pipeline")

SCHEMA = "doc_id long, text string, key int, n_chars int"


def words(seed, n=60):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(n))


def docs_of(spark, rows):
    return spark.createDataFrame([(i, t, 7, len(t or "")) for i, t in rows], SCHEMA)


def test_one_document_of_each_group_stays(spark, small_dir):
    a, b, c = words(1), words(2), words(3)
    rows = [(1, a), (1, b), (2, a), (None, a + " more"), (None, c), (3, None), (3, None), (4, ""), (5, "?!")]
    kept = pipeline.keep_one_of_each_group(spark, docs_of(spark, rows), small_dir)
    assert kept.columns == ["doc_id", "text", "key", "n_chars"]
    left = [(r["doc_id"], r["text"]) for r in kept.collect()]
    assert len([t for _, t in left if t and t.startswith(a)]) == 1
    assert sorted((x for x in left if not (x[1] or "").startswith(a)), key=str) == sorted(
        [(1, b), (None, c), (3, None), (4, ""), (5, "?!")], key=str)


def test_cuts_leave_whole_characters_and_real_replacement_characters(spark, small_dir):
    passage = words(4, 80)
    # The letters before the passage share their last byte, those after it their first one.
    rows = [(1, f"� one é{passage}é end �"), (2, f"two ũ{passage}è stop"), (3, "� alone"), (4, None)]
    left = {r["doc_id"]: (r["text"], r["n_chars"]) for r in pipeline.cut_repeats(spark, docs_of(spark, rows), small_dir).collect()}
    want = {1: "� one  end �", 2: "two  stop", 3: "� alone", 4: ""}
    assert left == {i: (t, len(t)) for i, t in want.items()}


def test_contaminated_documents_go_whatever_their_ids(spark, small_dir):
    item = max((r[0] or "" for r in spark.read.parquet(f"{small_dir}/benchmark.parquet").select("text").collect()), key=len)
    rows = [(1, words(5)), (1, f"see {item}"), (None, item), (None, words(6)), (2, None), (3, "")]
    left = pipeline.drop_contaminated(spark, docs_of(spark, rows), small_dir)
    assert sorted(((r["doc_id"], r["text"]) for r in left.collect()), key=str) == sorted(
        [(1, words(5)), (None, words(6)), (2, None), (3, "")], key=str)


def test_toxic_documents_go_and_others_stay(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    odd = docs.limit(1).select(*(F.lit(None).cast(docs.schema[c].dataType).alias(c) for c in docs.columns))
    left = pipeline.drop_toxic(spark, docs.union(odd), base)
    assert left.columns == docs.columns and left.where("text is null").count() == 1
    labels = spark.read.parquet(f"{base}/labels.parquet").where("toxic is not null")
    shares = {r["toxic"]: r["kept"] for r in labels.join(left.select("doc_id", F.lit(1).alias("k")), "doc_id", "left")
              .groupBy("toxic").agg(F.avg(F.coalesce("k", F.lit(0))).alias("kept")).collect()}
    assert shares[1] < 0.05 and shares[0] > 0.99


def test_encoding_replaces_a_column_of_the_same_name(spark, small_dir):
    docs = docs_of(spark, [(1, "some text"), (None, None), (2, "")]).withColumn("ids", F.lit("old"))
    rows = {r["doc_id"]: r for r in pipeline.encode(spark, docs, small_dir).collect()}
    assert len(rows[1]["ids"]) == rows[1]["n_ids"] > 0 and all(r["restored"] for r in rows.values())
    assert rows[None]["ids"] == [] and rows[None]["text"] is None and rows[2]["n_ids"] == 0
