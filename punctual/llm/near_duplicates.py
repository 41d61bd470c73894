"""Documents that share most of their word shingles, found with banded MinHash values.

Every text is a set of hashed five-word shingles. Equal sets form one class, so
copies are handled once. Every class has several bands of MinHash values, and
classes meet where a whole band is equal. The bands are as long as the wanted
recall at the wanted similarity allows. Full signatures then weed out chance
meetings, and the surviving neighbourhoods are compared exactly on their whole
shingle sets, block by block.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctual.llm.components import connected_components, local_components
from punctual.llm.tables import corpus_table, squeezed
from punctual.llm.textbytes import ALNUM, LOWER, SpanHasher, expand, mix, owners, runs, text_blocks
from punctual.session import shared_dir

SHINGLE, SIMILARITY, RECALL = 5, 0.8, 0.9999
TREES, DEPTH = 20, 6
# Groups are compared in blocks of this many members; larger groups become pairs of blocks.
BLOCK = 512
TASK_ROWS = 4096


def prefix_length(trees: int = TREES, depth: int = DEPTH, similarity: float = SIMILARITY, recall: float = RECALL) -> int:
    """The longest shared prefix at which pairs of the given similarity still meet with the wanted recall."""
    length = depth
    while length > 1 and 1 - (1 - similarity ** length) ** trees < recall:
        length -= 1
    return length


def block_shingles(block, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of a block, sorted by text, and where each text's begin (with a final end).

    A text of fewer words than a shingle is one shingle of all its words; one without words has none.
    """
    lowered = LOWER[block.data]
    starts, ends = runs(ALNUM[lowered])
    owner, texts = owners(block, starts), block.last - block.first
    word = SpanHasher(lowered)(starts, ends)
    odd, gram = np.uint64(0xC2B2AE3D27D4EB4F), mix(word)
    first = np.searchsorted(owner, np.arange(texts + 1))
    short = np.minimum(first[owner] + size, first[owner + 1]) if len(owner) else owner
    for step in range(1, size):
        at = np.arange(len(word)) + step
        inside = at < (first[owner + 1] if len(owner) else at)
        gram = np.where(inside, mix(gram * odd + word[np.minimum(at, max(len(word) - 1, 0))]), gram) if len(word) else gram
    whole = (np.arange(len(word)) + size <= first[owner + 1]) | (np.arange(len(word)) == first[owner]) if len(word) else short > 0
    gram, owner = gram[whole], owner[whole]
    order = np.lexsort((gram, owner))
    gram, owner = gram[order], owner[order]
    keep = np.ones(len(gram), bool)
    keep[1:] = (gram[1:] != gram[:-1]) | (owner[1:] != owner[:-1])
    return gram[keep], np.searchsorted(owner[keep], np.arange(texts + 1))


_SALTS = np.random.default_rng(977).integers(1, 1 << 62, (2, TREES * DEPTH), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def signatures(shingles: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """One row of ``TREES * DEPTH`` MinHash values per text that has shingles."""
    begins = cuts[:-1][np.diff(cuts) > 0]
    out = np.empty((len(begins), TREES * DEPTH), np.uint32)
    for k in range(TREES * DEPTH):
        values = ((shingles * _SALTS[0, k] + _SALTS[1, k]) >> np.uint64(32)).astype(np.uint32)
        out[:, k] = np.minimum.reduceat(values, begins)
    return out


def _set_keys(shingles: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """A hash of each whole shingle set, for texts that have shingles."""
    begins = cuts[:-1][np.diff(cuts) > 0]
    return mix(np.add.reduceat(mix(shingles ^ np.uint64(0x2545F4914F6CDD1D)), begins)).view(np.int64)


def packed_signatures(rows: np.ndarray, length: int) -> np.ndarray:
    """Per text, the 8-byte key of its prefix in every tree, then the lowest byte of every MinHash value."""
    trees = rows.reshape(len(rows), TREES, DEPTH)[:, :, :length].astype(np.uint64)
    keys = np.repeat(np.arange(TREES, dtype=np.uint64)[None, :], len(rows), axis=0)
    for step in range(length):
        keys = mix(keys * np.uint64(0xD6E8FEB86659FD93) + trees[:, :, step])
    return np.hstack([keys.view(np.uint8).reshape(len(rows), -1), (rows & 0xFF).astype(np.uint8)])


def _sign(length: int):
    """Signs every text; one without words has neither node nor signature."""
    def run(batches):
        for batch in batches:
            for block in text_blocks(batch.column("__text")):
                shingles, cuts = block_shingles(block)
                filled, silent = np.flatnonzero(np.diff(cuts) > 0), np.flatnonzero(np.diff(cuts) == 0)
                if len(silent):
                    yield pa.RecordBatch.from_arrays([batch.column("__id").take(pa.array(silent + block.first)),
                                                      pa.nulls(len(silent), pa.int64()), pa.nulls(len(silent), pa.binary())],
                                                     ["id", "node", "signature"])
                if not len(filled):
                    continue
                rows = packed_signatures(signatures(shingles, cuts), length)
                size = rows.shape[1]
                binary = pa.Array.from_buffers(pa.binary(), len(rows), [
                    None, pa.py_buffer(np.arange(0, size * len(rows) + 1, size, dtype=np.int32)), pa.py_buffer(rows.tobytes())])
                yield pa.RecordBatch.from_arrays([batch.column("__id").take(pa.array(filled + block.first)),
                                                  pa.array(_set_keys(shingles, cuts)), binary], ["id", "node", "signature"])
    return run


def _in_block_pairs(members: DataFrame, group: str, extra: list[str]) -> DataFrame:
    """Deal the members of every group to pairs of blocks, and the pairs to bounded tasks.

    Adds ``i`` and ``j`` (the pair), ``side`` (0 where the member belongs to block i) and ``task``.
    """
    sizes = members.groupBy(group).agg(F.count("*").alias("size")).where("size > 1")
    dealt = (members.join(sizes, group)
             .withColumn("blocks", F.ceil(F.col("size") / BLOCK))
             .withColumn("own", F.pmod(F.xxhash64("node", F.lit(3)), F.col("blocks")))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))))
    rows = sizes.agg(F.sum(F.col("size") * F.ceil(F.col("size") / BLOCK))).first()[0] or 0
    return dealt.select(
        group, "node", *extra, F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
        (F.col("own") > F.col("other")).cast("int").alias("side")).withColumn(
        "task", F.pmod(F.xxhash64(group, "i", "j"), F.lit(max(1, math.ceil(rows / TASK_ROWS)))))


def _each_pair(table: pa.Table, group: str):
    """Row numbers of every pair of blocks in a task, as (rows, whether they are of block i)."""
    keys = [table.column(c).to_numpy() for c in ("side", "j", "i", group)]
    order = np.lexsort(keys)
    side, j, i, g = (k[order] for k in keys)
    cuts = np.flatnonzero(np.concatenate(([True], (g[1:] != g[:-1]) | (i[1:] != i[:-1]) | (j[1:] != j[:-1]), [True]))) \
        if len(g) else np.zeros(1, np.int64)
    for a, b in zip(cuts[:-1], cuts[1:]):
        if b - a > 1:
            yield order[a:b], side[a:b] == 0, i[a] == j[a]


def _across(linked: np.ndarray, left: np.ndarray, same: bool) -> np.ndarray:
    """Keep the links that this pair of blocks has to look at: within one block, or between two."""
    if same:
        np.fill_diagonal(linked, False)
        return linked
    return linked & (left[:, None] != left[None, :])


def _likely(least: float):
    def run(table: pa.Table) -> pa.Table:
        nodes = table.column("node").to_numpy()
        raw = table.column("sketch").to_pylist()
        rows = np.frombuffer(b"".join(raw), np.uint8).reshape(len(raw), -1)
        found_a, found_b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for members, left, same in _each_pair(table, "bucket"):
            part = rows[members]
            agree = np.zeros((len(members), len(members)), np.int16)
            for column in part.T:
                agree += column[:, None] == column[None, :]
            labels = local_components(_across(agree >= least * part.shape[1], left, same))
            tied = np.flatnonzero(labels != np.arange(len(labels)))
            found_a.append(nodes[members[tied]]), found_b.append(nodes[members[labels[tied]]])
        return pa.table([pa.array(np.concatenate(found_a)), pa.array(np.concatenate(found_b))], ["a", "b"])
    return run


def _shingle_rows(batches):
    for batch in batches:
        for block in text_blocks(pa.array([expand(v) for v in batch.column("text").to_pylist()], pa.binary())):
            shingles, cuts = block_shingles(block)
            filled = np.flatnonzero(np.diff(cuts) > 0)
            if len(filled):
                lists = pa.ListArray.from_arrays(pa.array(np.append(cuts[:-1][filled], cuts[-1]).astype(np.int32)),
                                                 pa.array(shingles.view(np.int64)))
                part = batch.take(pa.array(filled + block.first))
                yield pa.RecordBatch.from_arrays(
                    [part.column("node"), part.column("area"), part.column("copies"), pa.array(_set_keys(shingles, cuts)), lists],
                    ["node", "area", "copies", "found", "shingles"])


def common_counts(values: np.ndarray, cuts: np.ndarray, width: int = 4096) -> np.ndarray:
    """The number of shared values of every pair of sets, given one after the other.

    The counts are doubles, so that a pair at exactly the wanted similarity is not lost to rounding.
    """
    owner = np.repeat(np.arange(len(cuts) - 1), np.diff(cuts))
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    new = np.concatenate(([True], values[1:] != values[:-1]))
    column = np.cumsum(new) - 1
    often = np.bincount(column)[column] > 1
    column, owner = column[often], owner[often]
    column = np.unique(column, return_inverse=True)[1] if len(column) else column
    out = np.zeros((len(cuts) - 1,) * 2)
    for at in range(0, int(column.max(initial=-1)) + 1, width):
        low, high = np.searchsorted(column, (at, at + width))
        held = np.zeros((len(cuts) - 1, width), np.float32)
        held[owner[low:high], column[low:high] - at] = 1
        out += held @ held.T
    return out


def _exact(similarity: float):
    def run(table: pa.Table) -> pa.Table:
        nodes, copies = (table.column(c).to_numpy() for c in ("node", "copies"))
        lists = table.column("shingles").combine_chunks()
        offsets, values = lists.offsets.to_numpy(), lists.values.to_numpy()
        a, b, n = ([np.zeros(0, np.int64)] for _ in range(3))
        for members, left, same in _each_pair(table, "area"):
            sizes = offsets[members + 1] - offsets[members]
            cuts = np.concatenate(([0], np.cumsum(sizes)))
            part = np.concatenate([values[offsets[m]:offsets[m + 1]] for m in members])
            total = sizes[:, None] + sizes[None, :]
            linked = _across(common_counts(part, cuts) * (1 + similarity) >= similarity * total - 1e-6, left, same)
            a.append(nodes[members]), b.append(nodes[members[local_components(linked)]]), n.append(linked @ copies[members])
        return pa.table([pa.array(np.concatenate(x).astype(np.int64)) for x in (a, b, n)], ["a", "b", "links"])
    return run


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY,
                    recall: float = RECALL) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``similarity`` over five-word shingles.

    Returns one row per row of ``docs``: the key, class_id (the smallest key of all documents connected by
    links) and n_links (how many other documents are that similar to this one, copies included). Texts without
    words, NULL ones too, are linked to nothing. Rows that repeat a key stay rows of their own. Rows with a NULL key
    are left out.
    """
    shared_dir(docs.sparkSession)
    docs = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("__id"), F.col(text).alias("__text"))
    kind = docs.schema["__id"].dataType.simpleString()
    length = prefix_length(similarity=similarity, recall=recall)
    signed = docs.mapInArrow(_sign(length), f"id {kind}, node long, signature binary").checkpoint()
    classes = signed.where("node is not null").groupBy("node").agg(F.min("id").alias("id"), F.count("*").alias("copies"),
                                         F.max("signature").alias("signature"))
    # Signatures of similar pairs agree in at least this share of values, but for four standard deviations.
    least = similarity - 4 * math.sqrt(similarity * (1 - similarity) / (TREES * DEPTH))
    tree = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1)))
    keys = classes.select("node", tree.alias("tree"), "signature").select(
        "node", F.xxhash64(F.expr("substring(signature, tree * 8 + 1, 8)")).alias("bucket"))
    shared = keys.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    sketches = classes.select("node", F.expr(f"substring(signature, {TREES * 8 + 1}, {TREES * DEPTH})").alias("sketch"))
    buckets = keys.join(shared.select("bucket"), "bucket").join(sketches, "node").checkpoint()
    likely = (_in_block_pairs(buckets, "bucket", ["sketch"]).groupBy("task")
              .applyInArrow(_likely(least), "a long, b long"))
    areas = connected_components(likely)
    areas = areas.select("node", F.col("root").alias("area")).union(areas.select("root", "root").distinct())
    wanted = classes.select("node", "id", "copies").join(areas, "node")
    sets = (squeezed(docs.select(F.col("__id").alias("id"), F.col("__text").alias("text")), ("id",), "text").join(wanted, "id")
            .select("text", "node", "area", "copies")
            .mapInArrow(_shingle_rows, "node long, area long, copies long, found long, shingles array<long>")
            .where("found = node").dropDuplicates(["node"]))
    exact = (_in_block_pairs(sets, "area", ["copies", "shingles"]).groupBy("task")
             .applyInArrow(_exact(similarity), "a long, b long, links long").checkpoint())
    links = exact.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    roots = connected_components(exact.select("a", "b"))
    nodes = (classes.select("node", "id", "copies").join(links, "node", "left").join(roots, "node", "left")
             .withColumn("root", F.coalesce("root", "node")))
    first = nodes.groupBy("root").agg(F.min("id").alias("class_id"))
    nodes = nodes.join(first, "root").select("node", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    found = signed.select("id", "node").join(nodes, "node").select("id", "class_id", "n_links")
    silent = signed.where("node is null")
    return found.union(silent.select("id", "id", F.lit(0).cast("long"))).withColumnRenamed("id", key)


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate group and the number of links of every document."""
    return near_duplicates(corpus_table(spark, base_dir, "documents"))
