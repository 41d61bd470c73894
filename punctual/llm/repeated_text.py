"""Removal of long byte strings that occur more than once in a corpus.

Every string of ``SPAN`` bytes belongs to one landmark inside it, the byte run
with the smallest hash. The strings of a landmark lie side by side, and together
they form a segment. Two hashes decide on most segments at once: a segment that
occurs twice as a whole repeats in all its strings, and one whose inner part,
which all its strings hold, occurs once repeats in none. Only segments between
the two are cut into shorter ones and judged again, in the end string by string.
So the work is counting and joining of hashes, and a passage found in a third of
all documents is no more than a large count.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctual.llm.tables import corpus_table, squeezed, with_columns_of
from punctual.llm.textbytes import SpanHasher, TextBlock, expand, owners, text_blocks
from punctual.session import shared_dir

SPAN = 200
# Strings per segment, at most: first per landmark, then for the segments left open.
PARTS = (128, 16, 1)
_PART_COLUMNS = "row long, of long, spot long, inner long, outer long"


def landmarks(block: TextBlock, hashes: SpanHasher, span: int, reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Segments of a block as first start, number of starts and landmark position.

    The landmark of a string is the leftmost smallest of the ``reach`` byte runs in it, so equal strings have it at
    the same distance from their start. Texts shorter than ``span`` bytes have no segments.
    """
    n = len(block.data) - span + 1
    none = np.zeros(0, np.int64)
    long = block.ends - block.starts >= span
    if n <= 0 or not long.any():
        return none, none, none
    at = np.arange(n + reach - 1)
    low = np.uint64((1 << 31) - 1)
    best = (hashes(at, at + span - reach + 1) & ~low) | at.astype(np.uint64)
    width = 1
    while width < reach:
        best = np.minimum(best[:-width], best[width:])
        width *= 2
    anchor = (best & low).astype(np.int64)
    change = np.zeros(n + 1, np.int8)
    np.add.at(change, block.starts[long], 1)
    np.add.at(change, block.ends[long] - span + 1, -1)
    inside = np.cumsum(change[:-1]) > 0
    edge = np.ones(n, bool)
    edge[1:] = (anchor[1:] != anchor[:-1]) | (inside[1:] != inside[:-1])
    edge[block.starts[long]] = True
    first = np.flatnonzero(edge)
    count = np.diff(np.append(first, n))
    keep = inside[first]
    return first[keep], count[keep], anchor[first[keep]]


def _segments(span: int, part: int, whole_texts: bool):
    """Cut texts, or the segments of the level before, into segments of at most ``part`` starts, with both hashes."""
    def run(batches):
        for batch in batches:
            rows, offset = (batch.column(c).to_numpy() for c in ("row", "start"))
            for block in text_blocks(batch.column("data")):
                hashes = SpanHasher(block.data)
                if whole_texts:
                    first, count, anchor = landmarks(block, hashes, span, part)
                else:
                    first = block.starts
                    count = batch.column("count").to_numpy()[block.first:block.last]
                    anchor = first + batch.column("anchor").to_numpy()[block.first:block.last]
                low, high = (anchor - first - count + 1) // part, (anchor - first) // part
                pieces = high - low + 1
                which = np.repeat(np.arange(len(first)), pieces)
                piece = np.arange(len(which)) - np.repeat(np.cumsum(pieces) - pieces, pieces) + low[which]
                earliest, latest = anchor[which] - piece * part - part + 1, anchor[which] - piece * part
                start = np.maximum(first[which], earliest)
                stop = np.minimum(first[which] + count[which] - 1, latest)
                text = owners(block, start)
                yield pa.RecordBatch.from_arrays([
                    pa.array(rows[block.first + text]), pa.array(offset[block.first + text]),
                    pa.array((start - block.starts[text] + offset[block.first + text] << 16) + (anchor[which] - start << 8)
                             + stop - start + 1), pa.array(hashes(latest, earliest + span).view(np.int64)),
                    pa.array(hashes(start, stop + span).view(np.int64))],
                    ["row", "of", "spot", "inner", "outer"])
    return run


def _slices(span: int):
    """Copy the wanted segments out of compressed texts."""
    def run(batches):
        for batch in batches:
            rows, offsets = (batch.column(c).to_pylist() for c in ("row", "of"))
            out = [[], [], [], [], []]
            for row, of, data, spots in zip(rows, offsets, batch.column("data"), batch.column("spots").to_pylist()):
                data = expand(data.as_py())
                for spot in spots:
                    start, anchor, count = spot >> 16, spot >> 8 & 255, spot & 255
                    for column, value in zip(out, (row, start, anchor, count, data[start - of:start - of + count + span - 1])):
                        column.append(value)
            yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in out[:4]), pa.array(out[4], pa.binary())],
                                             ["row", "start", "anchor", "count", "data"])
    return run


def repeated_starts(texts: DataFrame, span: int = SPAN) -> DataFrame:
    """Runs of positions at which a string of ``span`` bytes starts that also starts elsewhere.

    ``texts`` has ``row`` (long) and ``data`` (binary). Equal rows may share a number. Returns row and spot: the
    first position times 65536, plus the number of positions in the lowest 8 bits.
    """
    source = texts.select("row", F.lit(0).cast("long").alias("start"), "data")
    found = None
    for level, part in enumerate(PARTS):
        parts = source.mapInArrow(_segments(span, part, level == 0), _PART_COLUMNS)
        groups = parts.groupBy("inner", "outer").agg(F.count("*").alias("n"))
        # Both sides of the join read the same counts, so Spark shuffles the segments once for them.
        totals = groups.groupBy("inner").agg(F.sum("n").alias("total"))
        state = (groups.join(totals, "inner").where("total > 1")
                 .select("inner", "outer", (F.col("n") > 1).alias("repeated"), (F.col("total") > F.col("n")).alias("mixed"))
                 .checkpoint())
        judged = parts.join(state, ["inner", "outer"])
        if part > 1:
            judged = judged.checkpoint()
            # One copy of each segment goes on; whole repeats stay as partners of those still open.
            still = (judged.where("mixed").groupBy("inner", "outer").agg(F.min(F.struct("row", "of", "spot")).alias("one"))
                     .groupBy("one.row", "one.of").agg(F.collect_set("one.spot").alias("spots")))
            held = squeezed(source.select("row", F.col("start").alias("of"), "data"), ("row", "of"), "data")
            source = (held.join(still, ["row", "of"]).mapInArrow(
                _slices(span), "row long, start long, anchor long, count long, data binary")
                .dropDuplicates(["row", "start", "count"]).checkpoint())
        repeated = judged.where("repeated").select("row", "spot")
        found = repeated if found is None else found.union(repeated)
    return found


def _cut(span: int, keep: tuple[str, ...], whole_characters: bool):
    def run(batches):
        for batch in batches:
            removed, spans, kept, sizes = [], [], [], []
            for data, runs in zip(batch.column("data"), batch.column("spots")):
                data = expand(data.as_py())
                left, at, gone, pieces = 0, 0, 0, []
                for spot in runs.as_py() or []:
                    start, stop = spot >> 16, (spot >> 16) + (spot & 255) + span - 1
                    if start > at or not gone:
                        pieces.append(data[at:start])
                        left, gone = left + 1, gone + stop - start
                    else:
                        gone += max(0, stop - at)
                    at = max(at, stop)
                pieces.append(data[at:])
                if whole_characters and gone:
                    # Only the bytes beside a cut can be part of a broken character.
                    pieces = [piece.decode("utf-8", "ignore").encode() for piece in pieces]
                removed.append(gone), spans.append(left), kept.append(b"".join(pieces)), sizes.append(len(data))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in keep), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
                [*keep, "n_bytes", "n_removed", "n_spans", "kept"])
    return run


def remove_repeats(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",), span: int = SPAN,
                   whole_characters: bool = False) -> DataFrame:
    """Cut every byte that belongs to a string of ``span`` bytes which also starts anywhere else.

    All copies go, overlapping strings count, and what is left is not judged again. Adds to ``keep``: n_bytes,
    n_removed, n_spans (maximal removed runs) and kept (the remaining bytes). A NULL text is empty; rows that are
    equal in text are copies of each other. With ``whole_characters``, kept also loses what a cut leaves of a character.
    """
    shared_dir(docs.sparkSession)
    texts = docs.select(*keep, F.xxhash64(*keep, text).alias("__row"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("data"))
    spots = (repeated_starts(texts.select(F.col("__row").alias("row"), "data"), span).groupBy(F.col("row").alias("__row"))
             .agg(F.array_sort(F.collect_set("spot")).alias("spots")))
    joined = squeezed(texts, (*keep, "__row"), "data").join(spots, "__row", "left").select(*keep, "data", "spots")
    return joined.mapInArrow(_cut(span, keep, whole_characters), with_columns_of(
        docs, keep, "n_bytes long, n_removed long, n_spans long, kept binary"))


def document_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is removed from every document, with a digest of the bytes that stay."""
    return (remove_repeats(corpus_table(spark, base_dir, "documents"))
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))
