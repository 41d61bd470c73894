"""Phrases whose words occur together far more often than apart.

Most phrases are rare and only frequent ones matter, so the texts are read three times, and words leave a task
only once for each frequent phrase:

1. Every run of one to four words is hashed. Each part of the hash range gets a Misra-Gries summary, merged
   from the counts of all tasks. It may forget rare hashes, but none that occurs ``least`` times or more.
2. A table of bits tells all tasks which hashes survived. These are counted again, exactly, and one text that
   holds the phrase is remembered for each.
3. Those texts give the words of their phrases.

Scores, the choice of the weakest cut and the removal of fragments are joins over the table of frequent phrases.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from punctual.llm.tables import corpus_table, ready
from punctual.llm.textbytes import LOWER, SpanHasher, byte_set, mix, owners, runs, text_blocks
from punctual.session import shared_dir

LONGEST, LEAST, FRAGMENT_PERCENT, TOP = 4, 30, 80, 2000
BREAKS = byte_set((10, 13), *((ord(c), ord(c)) for c in ".,;:!?"))
GAPS = byte_set((9, 9), (32, 32))
# Summaries work on this many high bits of a hash; the table of survivors has one bit for each value of fewer.
HASH_BITS, FILTER_BITS = 48, 27
TASK_HASHES = 6_000_000
PART_BYTES = 32 << 20
CAPACITY = 1 << 20


def _words(block):
    """Starts, ends, text numbers and hashes of a block's words, and the number of the piece that holds each."""
    lowered = LOWER[block.data]
    stops = BREAKS[lowered]
    inside = ~(stops | GAPS[lowered])
    inside[block.ends], stops[block.ends] = False, True
    starts, ends = runs(inside)
    owner = owners(block, starts)
    return lowered, starts, ends, owner, SpanHasher(lowered)(starts, ends), np.cumsum(stops, dtype=np.int32)[starts]


def _phrases(hashes: np.ndarray, pieces: np.ndarray, salts: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each size: the size, the first words of its phrases and the hashes of these."""
    first, value = np.arange(len(hashes)), mix(hashes ^ salts)
    for size in range(1, LONGEST + 1):
        if size > 1:
            whole = first + size <= len(hashes)
            first, value = first[whole], value[whole]
            same = pieces[first + size - 1] == pieces[first]
            first, value = first[same], value[same]
            value = mix(value * np.uint64(0xC2B2AE3D27D4EB4F) + hashes[first + size - 1])
        yield size, first, value


def _salts(languages: pa.Array) -> np.ndarray:
    """A number for the language of each text, the same in every task."""
    values = languages.to_pylist()
    known = {v: int.from_bytes(v.encode()[:64], "little") % ((1 << 61) - 1) for v in set(values)}
    return mix(np.array([known[v] for v in values], np.uint64))


def _packed(hashes: np.ndarray, *others: np.ndarray) -> bytes:
    """Sorted hashes as differences, byte plane by byte plane, then other numbers in the same way; compressed."""
    columns = (np.diff(hashes, prepend=np.uint64(0)), *(a.astype(np.uint64) for a in others))
    planes = [np.ascontiguousarray(a.view(np.uint8).reshape(-1, 8).T).tobytes() for a in columns]
    return pa.Codec("zstd", compression_level=1).compress(b"".join(planes), asbytes=True)


def _unpacked(data: bytes, rows: int, columns: int = 2) -> tuple[np.ndarray, ...]:
    raw = np.frombuffer(pa.Codec("zstd").decompress(data, rows * 8 * columns, asbytes=True), np.uint8).reshape(columns, 8, rows)
    steps, *others = (np.ascontiguousarray(a.T).view(np.uint64).ravel() for a in raw)
    return np.cumsum(steps, dtype=np.uint64), *others


def _parts(part_bits: int, hash_bits: int, hashes: np.ndarray, *others: np.ndarray) -> pa.RecordBatch:
    """Sorted hashes and their numbers, packed for each part of the hash range."""
    edges = np.arange(1, 1 << part_bits, dtype=np.uint64) << np.uint64(hash_bits - part_bits)
    cuts = [0, *np.searchsorted(hashes, edges), len(hashes)]
    found = [(p, int(b - a), _packed(hashes[a:b], *(o[a:b] for o in others))) for p, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), (pa.int64(), pa.int64(), pa.binary()))],
                                      ["part", "size", "packed"])


def _each_part(batches, columns: int = 2) -> Iterator[tuple[int, Iterator[tuple[np.ndarray, ...]]]]:
    """For every part in a task: its number and its unpacked rows, joined to pieces of about ``CAPACITY`` hashes."""
    def pieces(rows):
        held, size = [], 0
        for _, rows_in, packed in rows:
            held.append(_unpacked(packed, rows_in, columns))
            size += rows_in
            if size > CAPACITY:
                yield tuple(map(np.concatenate, zip(*held)))
                held, size = [], 0
        if held:
            yield tuple(map(np.concatenate, zip(*held)))

    rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("part", "size", "packed"))))
    for part, group in groupby(rows, key=lambda row: row[0]):
        yield part, pieces(group)


def _summed(hashes: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes in order, with their total counts."""
    if counts is None:
        hashes = np.sort(hashes)
    else:
        order = np.argsort(hashes, kind="stable")
        hashes, counts = hashes[order], counts[order]
    new = np.flatnonzero(np.concatenate((np.ones(min(1, len(hashes)), bool), hashes[1:] != hashes[:-1])))
    total = np.diff(np.append(new, len(hashes))) if counts is None else np.add.reduceat(counts, new) if len(new) else counts
    return hashes[new], total.astype(np.uint64)


class Summary:
    """A Misra-Gries summary: counts of the most frequent hashes, each too low by at most ``error``.

    Holding more than ``capacity`` hashes, it lowers all counts by the largest one that must go. With a
    capacity above total / least, the error stays below ``least``. Where many hashes are about as frequent
    as ``least``, it grows instead of losing one of them.
    """

    def __init__(self, least: int, capacity: int = CAPACITY):
        self._least, self._capacity, self.error = least, capacity, 0
        self.hashes = self.counts = np.zeros(0, np.uint64)

    def merge(self, hashes: np.ndarray, counts: np.ndarray) -> None:
        """Add other counts; a hash may occur several times."""
        self.hashes, self.counts = _summed(np.concatenate((self.hashes, hashes)), np.concatenate((self.counts, counts)))
        if len(self.hashes) <= self._capacity:
            return
        cut = int(np.partition(self.counts, len(self.counts) - self._capacity - 1)[len(self.counts) - self._capacity - 1])
        if self.error + cut >= self._least:
            self._capacity *= 2
            return
        kept = self.counts > cut
        self.hashes, self.counts, self.error = self.hashes[kept], self.counts[kept] - np.uint64(cut), self.error + cut

    def frequent(self) -> np.ndarray:
        """All hashes that may occur ``least`` times or more."""
        return self.hashes[self.counts + np.uint64(self.error) >= self._least]


def _count_hashes(part_bits: int):
    """Counts of the phrase hashes of a task, packed for each part of the hash range."""
    def run(batches):
        held, size = [], 0
        for batch in batches:
            salts = _salts(batch.column("lang"))
            for block in text_blocks(batch.column("text")):
                _, _, _, owner, hashes, pieces = _words(block)
                for _, _, value in _phrases(hashes, pieces, salts[block.first + owner]):
                    held.append(value >> np.uint64(64 - HASH_BITS))
                    size += len(value)
                if size > TASK_HASHES:
                    yield _parts(part_bits, HASH_BITS, *_summed(np.concatenate(held)))
                    held, size = [], 0
        if size:
            yield _parts(part_bits, HASH_BITS, *_summed(np.concatenate(held)))

    return run


def _survivors(least: int, part_bits: int):
    """One slice of the table of bits for each part of the hash range; a task gets whole parts, one after the other."""
    slice_bits = FILTER_BITS - part_bits

    def run(batches):
        for part, pieces in _each_part(batches):
            summary = Summary(least)
            for hashes, counts in pieces:
                summary.merge(hashes, counts)
            bits = np.zeros(1 << slice_bits, np.uint8)
            bits[((summary.frequent() >> np.uint64(HASH_BITS - FILTER_BITS)) & np.uint64((1 << slice_bits) - 1)).astype(np.int64)] = 1
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int64()), pa.array([np.packbits(bits).tobytes()], pa.binary())], ["part", "bits"])

    return run


def _of_language(salts: np.ndarray) -> np.ndarray:
    """The hashes that stand for all words of a language."""
    return mix(salts ^ np.uint64(0x9FB21C651E98DF25))


def _merged(hashes: np.ndarray, counts: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes in order, their total counts and the smallest text key of each."""
    order = np.argsort(hashes, kind="stable")
    hashes, counts, texts = hashes[order], counts[order], texts[order]
    new = np.flatnonzero(np.concatenate((np.ones(min(1, len(hashes)), bool), hashes[1:] != hashes[:-1])))
    return (hashes[new], np.add.reduceat(counts, new), np.minimum.reduceat(texts, new)) if len(new) else (hashes, counts, texts)


def _count_survivors(table, part_bits: int):
    """Exact counts, in whole hashes, of the phrases of a task that survived and of all words; with the key of a text of each."""
    def run(batches):
        alive = np.frombuffer(table.value, np.uint8)
        held, size = [], 0
        for batch in batches:
            salts, keys = _salts(batch.column("lang")), batch.column("key").to_numpy().view(np.uint64)
            for block in text_blocks(batch.column("text")):
                _, _, _, owner, hashes, pieces = _words(block)
                owner = block.first + owner
                texts, words = np.unique(owner, return_counts=True)
                found = [(_of_language(salts[texts]), words.astype(np.uint64), keys[texts])]
                for _, first, value in _phrases(hashes, pieces, salts[owner]):
                    place = value >> np.uint64(64 - FILTER_BITS)
                    kept = (alive[place >> np.uint64(3)] << (place & np.uint64(7)).astype(np.uint8)) & 128 > 0
                    found.append((value[kept], np.ones(np.count_nonzero(kept), np.uint64), keys[owner[first[kept]]]))
                held.append(_merged(*map(np.concatenate, zip(*found))))
                size += len(held[-1][0])
                if size > TASK_HASHES // 2:
                    yield _parts(part_bits, 64, *_merged(*map(np.concatenate, zip(*held))))
                    held, size = [], 0
        if size:
            yield _parts(part_bits, 64, *_merged(*map(np.concatenate, zip(*held))))

    return run


def _exact_counts(least: int):
    """Hash, count and text key of every phrase that occurs ``least`` times or more."""
    def run(batches):
        for _, pieces in _each_part(batches, 3):
            held = next(pieces)
            for piece in pieces:
                held = _merged(*map(np.concatenate, zip(held, piece)))
            hashes, counts, texts = _merged(*held)
            often = counts >= least
            yield pa.RecordBatch.from_arrays([pa.array(a[often].view(np.int64)) for a in (hashes, counts, texts)], ["hash", "n", "key"])

    return run


def _name_phrases(batches):
    """The words of the phrases that each text was remembered for."""
    for batch in batches:
        salts, langs, wanted = _salts(batch.column("lang")), batch.column("lang").to_pylist(), batch.column("found")
        for block in text_blocks(batch.column("text")):
            lowered, starts, ends, owner, hashes, pieces = _words(block)
            raw, salt = lowered.tobytes(), salts[block.first + owner]
            asked = np.concatenate([wanted[i].values.field("hash").to_numpy() for i in range(block.first, block.last)]).view(np.uint64)
            spoken = {}
            for size, first, value in _phrases(hashes, pieces, salt):
                kept = np.isin(value, asked)
                spoken |= {h: (w, size) for h, w in zip(value[kept].tolist(), first[kept].tolist())}
            totals = set(_of_language(salts[block.first:block.last]).tolist())
            out = []
            for i in range(block.first, block.last):
                for item in wanted[i].as_py():
                    h = item["hash"] % (1 << 64)
                    if h in totals:
                        out.append((langs[i], None, item["n"]))
                    else:
                        word, size = spoken[h]
                        out.append((langs[i], b" ".join(raw[starts[w]:ends[w]] for w in range(word, word + size)).decode(), item["n"]))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (pa.string(), pa.string(), pa.int64()))], ["lang", "phrase", "n"])


def frequent_phrases(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """lang, phrase, n: exact counts of all phrases of one to four words that occur ``least`` times or more in a language.

    A phrase NULL stands for all words of the language. Only phrases within one piece between punctuation count.
    """
    spark = ready(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    part_bits = min(20, max(3, (size // PART_BYTES).bit_length()))
    packed = "part long, size long, packed binary"

    def by_part(table):
        return table.repartition("part").sortWithinPartitions("part")

    bits = np.zeros((1 << part_bits, 1 << FILTER_BITS - part_bits - 3), np.uint8)
    for row in by_part(texts.mapInArrow(_count_hashes(part_bits), packed)).mapInArrow(_survivors(least, part_bits), "part long, bits binary").collect():
        bits[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    keyed = texts.select(F.xxhash64("lang", "text").alias("key"), "lang", "text")
    counted = keyed.mapInArrow(_count_survivors(spark.sparkContext.broadcast(bits.tobytes()), part_bits), packed)
    exact = by_part(counted).mapInArrow(_exact_counts(least), "hash long, n long, key long")
    wanted = exact.groupBy("key").agg(F.collect_list(F.struct("hash", "n")).alias("found"))
    return (keyed.dropDuplicates(["key"]).join(wanted, "key").select("lang", "text", "found")
            .mapInArrow(_name_phrases, "lang string, phrase string, n long"))


def collocations(docs: DataFrame, least: int = LEAST, top: int = TOP) -> DataFrame:
    """The strongest phrases of two to four words of each language (``docs``: lang, text).

    A phrase that occurs a times is cut in two parts; l and r are how often these occur at all. Its score is
    2,000,000 * a / (l + r), rounded down, at the cut where this is lowest (of equal ones the first). A phrase
    that lies inside a longer one is left out if the longer one makes up 80 % of its occurrences or more.

    Returns lang, rank (from 1), phrase, a, l, r, n (all words of the language) and score: up to ``top`` rows a
    language, by score, then a, then phrase. A NULL language is ``und``, a NULL text is empty; repeated rows
    count each time; an empty table gives no rows. Other columns are ignored.
    """
    shared_dir(docs.sparkSession)
    counts = frequent_phrases(docs, least).checkpoint()
    totals = counts.where("phrase is null").select("lang", F.col("n").alias("total"))
    known = counts.where("phrase is not null").select("lang", "phrase", "n")
    phrases = (known.withColumn("words", F.split("phrase", " ")).withColumn("size", F.size("words")).where("size > 1"))
    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), "words", "size",
                          F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    part = {name: known.select(F.col("lang"), F.col("phrase").alias(f"{name}_part"), F.col("n").alias(name)) for name in ("l", "r")}
    joined = (cuts.withColumn("l_part", F.array_join(F.slice("words", 1, F.col("k")), " "))
              .withColumn("r_part", F.array_join(F.slice("words", F.col("k") + 1, F.col("size")), " "))
              .join(part["l"], ["lang", "l_part"]).join(part["r"], ["lang", "r_part"]))
    score = F.expr("cast(a as decimal(20, 0)) * 2000000 div (l + r)")
    weakest = (joined.groupBy("lang", "phrase").agg(F.first("a").alias("a"), F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")))
    inner = (phrases.where("size > 2")
             .select("lang", "words", "size", "n", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("long"))
             .select("lang", "words", "n", "long", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("long") + 1)).alias("at"))
             .groupBy("lang", F.array_join(F.slice("words", F.col("at"), F.col("long")), " ").alias("phrase"))
             .agg(F.max("n").alias("longer")))
    whole = (weakest.join(inner, ["lang", "phrase"], "left")
             .where(f"longer is null or cast(longer as decimal(20, 0)) * 100 < cast(a as decimal(20, 0)) * {FRAGMENT_PERCENT}"))
    best = Window.partitionBy("lang").orderBy(F.col("cut.score").desc(), F.col("a").desc(), "phrase")
    ranked = whole.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(F.broadcast(totals), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")


def document_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of every language of the documents."""
    return collocations(corpus_table(spark, base_dir, "documents"))
