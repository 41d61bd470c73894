"""Cleaning of a document corpus in stages, each over all that the one before has kept.

Every stage takes the session, the documents and the folder of the input tables, and returns a table that
is written before the next stage reads it.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctual.llm import decontaminate, near_duplicates, repeated_text, sentence_pieces, toxicity
from punctual.llm.tables import corpus_table, ready
from punctual.session import shared_dir


def _keyed(docs: DataFrame) -> DataFrame:
    """Each document whole in one column, with a key from its id and text: other texts of one id, or of none, stay apart."""
    return docs.select(F.struct(*docs.columns).alias("doc"), F.xxhash64("doc_id", "text").alias("key"), "doc_id", "text")


def _packed(docs: DataFrame) -> DataFrame:
    """Each document whole in one column, so that its other columns meet none of an operator's; with id and text."""
    return docs.select(F.struct(*docs.columns).alias("doc"), "doc_id", "text")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the toxicity model scores at 0.5 or more; a NULL text is scored as an empty one."""
    ready(spark)
    model = toxicity.fit_toxicity(
        toxicity.labelled_texts(docs, corpus_table(spark, sf_dir, "labels"), "toxic", sample_rows=20_000))
    return toxicity.score_toxicity(_packed(docs), model, keep=("doc",)).where("score < 0.5").select("doc.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every near-duplicate group, always the same: that with the smallest hash of id and text.

    Rows with equal id and text count as one document. Other texts without words are no copies of each other.
    """
    ready(spark)
    keyed = _keyed(docs)
    first = near_duplicates.near_duplicates(keyed.select("key", "text"), key="key").where("key = class_id").select("key").distinct()
    return keyed.drop("text").join(first, "key").dropDuplicates(["key", "doc_id"]).select("doc.*")


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut strings of 200 bytes and more that occur elsewhere. Every document stays, if need be with an empty text.
    A NULL text becomes empty.

    Where a cut falls inside a character, its other bytes go too.
    """
    ready(spark)
    others = docs.select(F.struct(*(c for c in docs.columns if c != "text")).alias("doc"), "text")
    left = repeated_text.remove_repeats(others, keep=("doc",), whole_characters=True)
    text = F.col("kept").cast("string")
    new = {"text": text} | ({"n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {})
    return left.select(*((new[c] if c in new else F.col(f"doc.`{c}`")).alias(c) for c in docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents of which benchmark passages make up a twentieth or more."""
    keyed = _keyed(docs)
    found = decontaminate.find_contamination(keyed.select("key", "text"), corpus_table(spark, sf_dir, "benchmark"), key="key")
    bad = found.where(decontaminate.is_contaminated()).select("key").distinct()
    return keyed.join(bad, "key", "left_anti").select("doc.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the piece ids of every text (none for a NULL one), for the model file in the folder TOKENIZER_DIR."""
    ready(spark)
    table = sentence_pieces.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], sentence_pieces.MODEL_FILE))
    added = ("ids", "n_ids", "restored")
    encoded = sentence_pieces.encode_documents(_packed(docs), table, keep=("doc",))
    return encoded.select(*(F.col(f"doc.`{c}`").alias(c) for c in docs.columns if c not in added), *added)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("repeated text", cut_repeats),
    ("benchmark contamination", drop_contaminated),
    ("piece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result lies as Parquet in a new folder under the shared one."""
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = corpus_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
