"""Finding benchmark text in documents by winnowed word n-grams.

Both sides keep the smallest hash of every window of consecutive word n-grams.
Two texts that share a span as long as the window share that smallest hash, so
an equi-join of the kept hashes misses no shared span. Documents with a common
hash are then read again, and the hits are extended to whole spans, compared
word by word. Built-in functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from punctual.llm.tables import corpus_table

SPAN, GRAM = 13, 5
# Benchmark hashes up to this number travel to every task (8 bytes each); more of them are shuffled.
BROADCAST_ROWS = 1_000_000
# Windows hold their words, so fewer of them are sent to every task.
BROADCAST_WINDOWS = 500_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def text_words(text: str | Column) -> Column:
    """Runs of ASCII letters, digits and characters beyond ASCII, with A-Z lower-cased; none for NULL."""
    text = F.col(text) if isinstance(text, str) else text
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), _BETWEEN_WORDS), "")


def word_count(text: str | Column) -> Column:
    """The number of ``text_words``, without building them in lower case."""
    text = F.col(text) if isinstance(text, str) else text
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), _BETWEEN_WORDS), "")).cast("long")


def gram_hashes(words: str, span: int) -> str:
    """SQL: hashes of all word n-grams used for spans of ``span`` words, in text order; empty for shorter texts."""
    gram = min(span, GRAM)
    return (f"if(size({words}) < {span}, array(), transform(sequence(1, size({words}) - {gram - 1}), "
            f"i -> xxhash64({span}, slice({words}, i, {gram}))))")


def winnowed(hashes: str, span: int) -> str:
    """SQL: the smallest hash of every window of n-grams that a span of ``span`` words holds."""
    window = span - min(span, GRAM) + 1
    return (f"array_distinct(if(size({hashes}) < {window}, array(), transform(sequence(1, size({hashes}) - {window - 1}), "
            f"i -> array_min(slice({hashes}, i, {window})))))")


def _fingerprints(texts: DataFrame, spans: list[int], keep: list[str]) -> DataFrame:
    """One row per kept column values and winnowed hash; ``texts`` has ``words``."""
    hashed = texts.select(*keep, *(F.expr(gram_hashes("words", n)).cast("array<bigint>").alias(f"h{n}") for n in spans))
    kept = " , ".join(winnowed(f"h{n}", n) for n in spans)
    return hashed.select(*keep, F.explode(F.expr(f"cast(concat({kept}) as array<bigint>)")).alias("hash"))


def find_contamination(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                       item_key: str = "item_id", item_text: str = "text", span: int = SPAN) -> DataFrame:
    """For every row of ``docs``, which words belong to spans that also occur in a benchmark item.

    A span is ``span`` consecutive words of an item, or the whole item if it is shorter. Adds to ``key``:
    n_words, n_hit (words inside any occurrence of a span), item_ids (sorted as strings; items with an
    occurring span) and spans (the first word and the length of each occurrence). NULL and wordless texts
    have no spans, and rows that are equal in key and text get equal results.
    """
    row_key = F.xxhash64(key, text)
    item_words = items.select(F.col(item_key).cast("string").alias("item"), text_words(item_text).alias("words"))
    item_words = item_words.where("item is not null and size(words) > 0")
    short = [r[0] for r in item_words.where(F.size("words") < span).select(F.size("words")).distinct().collect()]
    lengths = sorted({span, *short})
    windows = item_words.select("item", "words", F.least(F.size("words"), F.lit(span)).alias("n")).select(
        "item", "n", F.explode(F.expr("transform(sequence(1, size(words) - n + 1), "
                                      "i -> concat_ws(' ', slice(words, i, n)))")).alias("window"))
    windows = windows.groupBy("n", "window").agg(F.collect_set("item").alias("items"))
    few_windows = windows.count() <= BROADCAST_WINDOWS
    # An item yields hashes only for the span length that applies to it.
    own = item_words.withColumn("n", F.least(F.size("words"), F.lit(span)))
    known = None
    for n in lengths:
        part = _fingerprints(own.where(F.col("n") == n), [n], [])
        known = part if known is None else known.union(part)
    known = known.distinct()
    small = known.count() <= BROADCAST_ROWS

    prints = _fingerprints(docs.select(row_key.alias("row_key"), text_words(text).alias("words")), lengths, ["row_key"])
    shared = (prints.join(F.broadcast(known) if small else known, "hash")
              .groupBy("row_key").agg(F.collect_set("hash").alias("shared")))
    again = docs.select(row_key.alias("row_key"), F.col(text).alias("text")).join(shared, "row_key")
    again = again.select("row_key", text_words("text").alias("words"), "shared")
    starts = []
    for n in lengths:
        reach = n - min(n, GRAM)
        found = (f"filter(transform({gram_hashes('words', n)}, (h, i) -> if(array_contains(shared, h), i + 1, 0)), i -> i > 0)")
        starts.append(f"transform(array_distinct(flatten(transform({found}, p -> "
                      f"sequence(greatest(1, p - {reach}), greatest(1, least(p, size(words) - {n - 1})))))), "
                      f"s -> struct(s as at, {n} as n, concat_ws(' ', slice(words, s, {n})) as window))")
    hits = (again.select("row_key", F.explode(F.expr(f"concat({', '.join(starts)})")).alias("s"))
            .select("row_key", "s.*").join(F.broadcast(windows) if few_windows else windows, ["n", "window"])
            .groupBy("row_key").agg(
                F.array_sort(F.collect_set(F.struct("at", "n"))).alias("spans"),
                F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("item_ids")))
    hits = hits.withColumn("n_hit", F.expr(
        "size(array_distinct(flatten(transform(spans, s -> sequence(s.at, s.at + s.n - 1)))))").cast("long"))
    return (docs.select(key, word_count(text).alias("n_words"), row_key.alias("row_key"))
            .join(hits, "row_key", "left")
            .select(key, "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"), "spans"))


def is_contaminated(n_hit: str = "n_hit", n_words: str = "n_words") -> Column:
    """A document counts as contaminated when benchmark spans make up at least a twentieth of its words."""
    return (F.col(n_hit) > 0) & (20 * F.col(n_hit) >= F.col(n_words))


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark overlap of every document, with a digest of the items found."""
    found = find_contamination(corpus_table(spark, base_dir, "documents"), corpus_table(spark, base_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        is_contaminated().alias("contaminated"))
