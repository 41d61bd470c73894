"""Text probabilities from prediction by partial matching over bytes.

The corpus is counted once: words, and strings of up to six bytes. The strings
form a trie of contexts. A byte is predicted in the longest context known; where
the context has not seen it, the model pays an escape and goes on with the next
shorter one, leaving out all symbols that the longer one would have coded.
Every counted string takes part: strings are dealt to tasks by the end of their
context, and the texts' windows meet them there. A table of the most frequent
windows only spares most of them the way.
Beside this model stands a plain word-frequency score as the yardstick.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctual.llm.tables import corpus_table, fold, with_columns_of
from punctual.llm.textbytes import LOWER, SpanHasher, TextBlock, byte_set, mix, runs, text_blocks
from punctual.session import shared_dir

ORDER = 6
# Contexts are dealt to tasks by this many bytes at their end; all strings up to this length are known to every task.
SHORT = 3
# Windows that make up at least this share of all are looked up where the text is read, all others where their context lies.
CACHE_SHARE = 2.0 ** -22
# Counted positions for each task that holds a part of the contexts.
TASK_POSITIONS = 4_000_000
# The most frequent words are looked up where the text is read, all others by a join.
HEAD_WORDS = 1 << 17
# Ends a text; no UTF-8 text holds this byte.
END = 255
_SPACE = byte_set((9, 13), (32, 32))
_END_HASH = np.uint64(0x5851F42D4C957F2D)


def _low(n: int) -> np.uint64:
    return np.uint64((1 << (8 * n)) - 1)


def block_words(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word (run of bytes without white space, A-Z lower-cased) and the index of its text."""
    lowered = LOWER[block.data]
    inside = ~_SPACE[lowered]
    inside[block.ends] = False
    starts, ends = runs(inside)
    return SpanHasher(lowered)(starts, ends), np.searchsorted(block.starts, starts, "right") - 1


def block_windows(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Every symbol with the ``ORDER`` bytes before it in one number each, and where each text begins.

    A text is its lower-cased words with single spaces between them, then the end symbol. Before its start
    stand end symbols.
    """
    data = LOWER[block.data]
    space = _SPACE[data]
    data[block.ends], space[block.ends] = END, False
    keep = ~space
    starts, ends = runs(space)
    between = (starts > 0) & (data[starts - 1] != END) & (data[ends] != END)
    keep[starts[between]], data[starts[between]] = True, 32
    symbols = data[keep].astype(np.uint64)
    windows = symbols.copy()
    for back in range(1, ORDER + 1):
        windows[back:] |= symbols[:-back] << np.uint64(8 * back)
    stops = np.flatnonzero(symbols == END)
    first = np.concatenate(([0], stops[:-1] + 1))
    for offset in range(ORDER):
        at = first + offset
        windows[at[at <= stops]] |= _low(ORDER + 1) ^ _low(offset + 1)
    return windows, first


class Tally:
    """Counts of 64-bit keys, merged whenever many have gathered."""

    def __init__(self, limit: int = 3_000_000):
        self._parts, self._held, self._limit = [], 0, limit

    def add(self, keys: np.ndarray) -> None:
        keys = np.sort(keys)
        cuts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, np.int64)
        self._parts.append((keys[cuts], np.diff(np.append(cuts, len(keys)))))
        self._held += len(cuts)
        if self._held > self._limit:
            self._parts = [self.merged()]
            self._limit = max(self._limit, 2 * len(self._parts[0][0]))
            self._held = len(self._parts[0][0])

    def merged(self) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = (np.concatenate([p[i] for p in self._parts]) for i in (0, 1))
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
        cuts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        return keys[cuts], np.add.reduceat(counts, cuts)


def _count(batches):
    words, windows = Tally(), Tally()
    empty = True
    for batch in batches:
        for block in text_blocks(batch.column(0)):
            hashes, _ = block_words(block)
            words.add(np.concatenate((hashes, np.full(block.last - block.first, _END_HASH))))
            windows.add(block_windows(block)[0])
            empty = False
    if empty:
        return
    for is_word, tally in ((True, words), (False, windows)):
        keys, counts = tally.merged()
        for at in range(0, len(keys), 100_000):
            part = keys[at:at + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(part), is_word)), pa.array(part.view(np.int64)),
                                              pa.array(counts[at:at + 100_000])], ["is_word", "key", "n"])


def corpus_counts(texts: DataFrame, text: str = "text") -> DataFrame:
    """How often each word and each byte window occurs in all texts: is_word, key (hash or window), n."""
    return (texts.select(text).mapInArrow(_count, "is_word boolean, key long, n long")
            .groupBy("is_word", "key").agg(F.sum("n").alias("n")))


class ContextTrie:
    """Log10 probabilities of symbols after contexts of 0 to ``ORDER`` bytes.

    ``levels[n]`` holds the sorted strings of n + 1 bytes (context, then symbol) and their counts.
    """

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray]], total: float):
        self.grams = [keys for keys, _ in levels]
        # Half a count of every seen symbol goes to the escape.
        self.counts = [np.log10(counts - 0.5) for _, counts in levels]
        self.contexts, self.first, self.later = [], [], []
        plain = []
        for n, (keys, counts) in enumerate(levels):
            context = keys >> np.uint64(8)
            cuts = np.flatnonzero(np.concatenate(([True], context[1:] != context[:-1])))
            context = context[cuts]
            seen, kinds = np.add.reduceat(counts, cuts).astype(float), np.diff(np.append(cuts, len(keys))).astype(float)
            if n == 0:
                rare = np.array([max(total - seen[0], 0.0)])
            else:
                at, known = _find(levels[n - 1][0], context)
                rare = np.where(known, np.maximum(levels[n - 1][1][at] - seen, 0.0), 0.0)
            self.contexts.append(context)
            self.first.append(_costs(seen, kinds, rare))
            if n == 0:
                self.later.append(None)
            else:
                # What the next shorter context offers once the symbols of this one are left out.
                shorter = levels[n - 1][1][_find(levels[n - 1][0], keys & _low(n))[0]]
                up = _find(self.contexts[n - 1], context & _low(n - 1))[0]
                seen_up, kinds_up, rare_up = plain[n - 1]
                self.later.append(_costs(np.maximum(seen_up[up] - np.add.reduceat(shorter, cuts), 0.0),
                                         np.maximum(kinds_up[up] - kinds, 0.0), rare_up[up]))
            plain.append((seen, kinds, rare))
        self.unseen = -np.log10(max(257.0 - len(self.grams[0]), 1.0))

    def walk(self, windows: np.ndarray) -> np.ndarray:
        """Follow every window from its longest known context down to the one that codes its symbol."""
        out = np.zeros(len(windows))
        left = np.arange(len(windows))
        above = np.full(len(windows), -1)
        for n in range(len(self.grams) - 1, -1, -1):
            gram = windows[left] & _low(n + 1)
            at, exists = _find(self.contexts[n], gram >> np.uint64(8))
            spot, coded = _find(self.grams[n], gram)
            coded &= exists
            entered = above[left] < 0
            hit, miss = self.first[n]
            cost = np.where(coded, hit[at] + self.counts[n][spot], miss[at])
            if n + 1 < len(self.grams):
                hit, miss = self.later[n + 1]
                upper = above[left]
                cost = np.where(entered, cost, np.where(coded, hit[upper] + self.counts[n][spot], miss[upper]))
            out[left] += np.where(exists, cost, 0.0)
            above[left] = np.where(exists, at, -1)
            left = left[~coded]
        out[left] += self.unseen
        return out

    def __call__(self, windows: np.ndarray) -> np.ndarray:
        distinct, which = np.unique(windows, return_inverse=True)
        return self.walk(distinct)[which]


def _costs(seen: np.ndarray, kinds: np.ndarray, rare: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log10 of what a count is divided by (negated), and of an escape's chance, in contexts with these counts."""
    whole = seen + rare
    safe = np.maximum(whole, 1.0)
    return -np.log10(safe), np.log10(np.where(whole > 0, np.maximum(kinds / 2 + rare, 1e-9) / safe, 1.0))


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of values in a sorted array (any position where absent), and which are there."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class ProbeTable:
    """A hash table of 48-bit keys in two arrays, filled and read for whole arrays of keys at once."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self._bits = max(4, int(2 * len(keys)).bit_length())
        self._keys = np.full(1 << self._bits, np.iinfo(np.uint64).max, np.uint64)
        self._values = np.zeros(1 << self._bits, np.float32)
        slot, left, self._tries = self._slots(keys), np.arange(len(keys)), 0
        while len(left):
            free = left[self._keys[slot[left]] == np.iinfo(np.uint64).max]
            _, one = np.unique(slot[free], return_index=True)
            placed = free[one]
            self._keys[slot[placed]], self._values[slot[placed]] = keys[placed], values[placed]
            left = left[self._keys[slot[left]] != keys[left]]
            slot[left] = (slot[left] + 1) & ((1 << self._bits) - 1)
            self._tries += 1

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (mix(keys) >> np.uint64(64 - self._bits)).astype(np.int64)

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Values as doubles, and the positions of keys that are not in the table."""
        slot = self._slots(keys)
        out = self._values[slot].astype(float)
        left = np.flatnonzero(self._keys[slot] != keys)
        slot = slot[left]
        absent = []
        for _ in range(self._tries):
            held = self._keys[slot]
            gone = held == np.iinfo(np.uint64).max
            absent.append(left[gone])
            found = held == keys[left]
            out[left[found]] = self._values[slot[found]]
            more = ~(gone | found)
            left, slot = left[more], (slot[more] + 1) & ((1 << self._bits) - 1)
        return out, np.concatenate([*absent, left])


class LanguageModel(NamedTuple):
    """Short strings, the most frequent windows with their scores, words counted most (sorted hashes and counts), and totals."""

    short: list[tuple[np.ndarray, np.ndarray]]
    table: ProbeTable | None
    head: np.ndarray
    head_counts: np.ndarray
    tokens: int
    kinds: int
    positions: int


def _level(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct strings in order and the sums of their counts."""
    order = np.argsort(grams, kind="stable")
    grams, counts = grams[order], counts[order]
    cuts = np.flatnonzero(np.concatenate(([True], grams[1:] != grams[:-1])))
    return grams[cuts], np.add.reduceat(counts, cuts)


def fit_language_model(counts: DataFrame, cache_share: float = CACHE_SHARE, head_words: int = HEAD_WORDS) -> LanguageModel:
    """Take from ``corpus_counts`` what every task needs: short strings, frequent windows and head words."""
    sums = {r["is_word"]: r for r in counts.groupBy("is_word").agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).collect()}
    if not sums:
        none = np.zeros(0, np.uint64)
        return LanguageModel([], None, none, none.astype(float), 0, 0, 0)
    total = sums[False]["n"]
    windows = counts.where("not is_word").select("key", "n")
    strings = windows.groupBy(F.col("key").bitwiseAND(F.lit(int(_low(SHORT)))).alias("gram")).agg(F.sum("n").alias("n")).toArrow()
    gram, n = strings.column("gram").to_numpy().astype(np.uint64), strings.column("n").to_numpy().astype(float)
    short = [_level(gram & _low(k + 1), n) for k in range(SHORT)]
    context = F.shiftright("key", 8).alias("context")
    seen = windows.groupBy(context).agg(F.sum("n").alias("seen"))
    often = (windows.where(F.col("n") >= total * cache_share).select("key", "n", context).join(seen, "context")
             .select("key", (F.log10(F.col("n") - 0.5) - F.log10("seen")).cast("float").alias("score"))).toArrow()
    table = ProbeTable(often.column("key").to_numpy().astype(np.uint64), often.column("score").to_numpy())
    head = (counts.where("is_word").orderBy(F.desc("n"), "key").limit(head_words).select("key", "n")).toArrow()
    keys = head.column("key").to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return LanguageModel(short, table, keys[order], head.column("n").to_numpy()[order].astype(float),
                         sums[True]["n"], sums[True]["kinds"], total)


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _packed(keys: np.ndarray, owner: np.ndarray, is_word: bool, tasks: int):
    """Keys with the rows they belong to, as one (task, is_word, rows, keys) for each task that holds their counts."""
    signed = keys.view(np.int64)
    task = np.mod(signed if is_word else (((signed >> 8) & int(_low(SHORT))) * 2654435761) >> 16, tasks)
    order = np.argsort(task, kind="stable")
    task, owner, keys = task[order], owner[order].astype(np.int32), keys[order]
    cuts = np.flatnonzero(np.concatenate(([True], task[1:] != task[:-1], [True]))) if len(task) else np.zeros(1, np.int64)
    return [(int(task[a]), is_word, owner[a:b].tobytes(), keys[a:b].tobytes()) for a, b in zip(cuts[:-1], cuts[1:])]


def _meet(short: list[tuple[np.ndarray, np.ndarray]], total: int, keep: tuple[str, ...]):
    """Replace the keys sent to a task by their sums for each row; rows of texts pass unchanged."""
    def run(sent: pa.Table, counted: pa.Table) -> pa.Table:
        is_text = pc.is_null(sent.column("__keys"))
        out = [sent.filter(is_text).select([*keep, *_PARTS])]
        for is_word in (True, False):
            part = sent.filter(pc.and_(pc.invert(is_text), pc.equal(sent.column("__is_word"), is_word)))
            if not part.num_rows:
                continue
            held = counted.filter(pc.equal(counted.column("is_word"), is_word))
            known, n = held.column("key").to_numpy().view(np.uint64), held.column("n").to_numpy().astype(float)
            keys, owner = _joined(part.column("__keys"), np.uint64), _joined(part.column("__rows"), np.int32)
            sizes = pc.binary_length(part.column("__rows")).to_numpy() // 4
            if is_word:
                order = np.argsort(known)
                at, found = _find(known[order], keys) if len(known) else (None, np.zeros(len(keys), bool))
                scores = np.log10((np.where(found, n[order][at], 0.0) if len(known) else np.zeros(len(keys))) + 0.5)
            else:
                longer = [_level(known & _low(k + 1), n) for k in range(SHORT, ORDER + 1)] if len(known) else []
                scores, found = ContextTrie([*short, *longer], float(total))(keys), np.zeros(len(keys), bool)
            source = np.repeat(np.arange(len(sizes)), sizes)
            cuts = np.flatnonzero(np.concatenate(([True], (owner[1:] != owner[:-1]) | (source[1:] != source[:-1]))))
            owner, scores, found = owner[cuts], np.add.reduceat(scores, cuts), np.add.reduceat(found.astype(np.int32), cuts)
            ends = np.searchsorted(source[cuts], np.arange(len(sizes) + 1))
            spans = list(zip(ends[:-1], ends[1:]))
            new = {"__rows": [owner[a:b].tobytes() for a, b in spans], "__sums": [scores[a:b].tobytes() for a, b in spans],
                   "__found": [found[a:b].astype(np.int32).tobytes() for a, b in spans]}
            part = part.select([*keep, *_PARTS])
            for name, values in new.items():
                part = part.set_column(part.column_names.index(name), name, pa.array(values, pa.binary()))
            out.append(part)
        return pa.concat_tables(out)
    return run


_PARTS = ("__batch", "__at", "__is_word", "__tokens", "__known", "__base", "__score", "__rows", "__sums", "__found")
_PART_TYPES = ("__batch long, __at int, __is_word boolean, __tokens long, __known long, __base double, __score double, "
               "__rows binary, __sums binary, __found binary")


def _add_up(keep: tuple[str, ...], unit: float):
    """Add the sums that came back for a batch of texts to the texts."""
    def run(table: pa.Table) -> pa.Table:
        is_text = pc.is_valid(table.column("__at"))
        texts = table.filter(is_text).sort_by("__at")
        tokens, known, base, score = (texts.column(c).to_numpy().copy() for c in ("__tokens", "__known", "__base", "__score"))
        for is_word in (True, False):
            part = table.filter(pc.and_(pc.invert(is_text), pc.equal(table.column("__is_word"), is_word)))
            rows, sums = _joined(part.column("__rows"), np.int32), _joined(part.column("__sums"), np.float64)
            (base if is_word else score)[:] += np.bincount(rows, sums, len(tokens))
            known += np.bincount(rows, _joined(part.column("__found"), np.int32), len(tokens)).astype(np.int64)
        return pa.table([*(texts.column(c) for c in keep), pa.array(tokens), pa.array(known), pa.array(base - tokens * unit),
                         pa.array(score)], [*keep, "n_tokens", "n_known", "base_score", "score"])
    return run


def score_texts(docs: DataFrame, counts: DataFrame, model: LanguageModel, text: str = "text",
                keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Adds n_tokens, n_known, base_score and score (log10 probabilities) to ``keep`` for every row.

    Tokens are words and one end per text; a NULL text is empty. The base score takes each token's frequency
    in the counted texts, the score is that of the context trie over all counted strings.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    tasks = max(1, math.ceil(model.positions / TASK_POSITIONS))

    def score(batches):
        model = shared.value
        for batch in batches:
            rows = batch.num_rows
            if not rows:
                continue
            tokens, known, base, total = np.zeros(rows, np.int64), np.zeros(rows, np.int64), np.zeros(rows), np.zeros(rows)
            sent = {True: [], False: []}
            for block in text_blocks(batch.column("__text")):
                part, n = slice(block.first, block.last), block.last - block.first
                words, owner = block_words(block)
                words = np.concatenate((words, np.full(n, _END_HASH)))
                owner = np.concatenate((owner, np.arange(n)))
                tokens[part] = np.bincount(owner, minlength=n)
                windows, first = block_windows(block)
                sizes = np.diff(np.append(first, len(windows)))
                if model.table is None:
                    total[part] = -np.log10(257.0) * sizes
                    base[part] = np.log10(0.5) * tokens[part]
                    continue
                at, is_head = _find(model.head, words)
                known[part] = np.bincount(owner, is_head, n)
                base[part] = np.bincount(owner, np.where(is_head, np.log10(model.head_counts[at] + 0.5), 0.0), n)
                order = np.argsort(owner[~is_head], kind="stable")
                sent[True].append((words[~is_head][order], owner[~is_head][order] + block.first))
                scores, missing = model.table.look_up(windows)
                scores[missing] = 0.0
                total[part] = np.add.reduceat(scores, first)
                missing = np.sort(missing)
                sent[False].append((windows[missing], np.repeat(np.arange(n), sizes)[missing] + block.first))
            number = batch.column("__row")[0].as_py()
            packed = [p for is_word, parts in sent.items() if parts
                      for p in _packed(*(np.concatenate(x) for x in zip(*parts)), is_word, tasks)]
            more = len(packed)
            task, is_word, owners, keys = zip(*packed) if packed else ((),) * 4

            def column(values, kind, of_texts=True):
                return pa.concat_arrays([pa.array(values, kind), pa.nulls(more, kind)] if of_texts
                                        else [pa.nulls(rows, kind), pa.array(values, kind)])

            yield pa.RecordBatch.from_arrays(
                [*(pa.concat_arrays([batch.column(c), pa.nulls(more, batch.column(c).type)]) for c in keep),
                 pa.array(np.full(rows + more, number)), column(np.arange(rows), pa.int32()), column(is_word, pa.bool_(), False),
                 column(tokens, pa.int64()), column(known, pa.int64()), column(base, pa.float64()), column(total, pa.float64()),
                 column(owners, pa.binary(), False), pa.nulls(rows + more, pa.binary()), pa.nulls(rows + more, pa.binary()),
                 pa.array([*([number % tasks] * rows), *task], pa.int64()), column(keys, pa.binary(), False)],
                [*keep, *_PARTS, "__task", "__keys"])

    source = docs.select(*keep, F.monotonically_increasing_id().alias("__row"), F.col(text).alias("__text"))
    scored = source.mapInArrow(score, with_columns_of(source, keep, f"{_PART_TYPES}, __task long, __keys binary"))
    end = F.shiftright("key", 8).bitwiseAND(F.lit(int(_low(SHORT))))
    dealt = counts.select("is_word", "key", "n", F.pmod(
        F.when(F.col("is_word"), F.col("key")).otherwise(F.shiftright(end * F.lit(2654435761), 16)), F.lit(tasks)).alias("__task"))
    met = scored.groupBy("__task").cogroup(dealt.groupBy("__task")).applyInArrow(
        _meet(model.short, model.positions, keep), with_columns_of(source, keep, _PART_TYPES))
    unit = float(np.log10(model.tokens + 0.5 * (model.kinds + 1)))
    return met.groupBy("__batch").applyInArrow(_add_up(keep, unit), with_columns_of(
        source, keep, "n_tokens long, n_known long, base_score double, score double"))


def document_probabilities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log10 probability of every document, learnt from all documents outside fold 1."""
    shared_dir(spark)
    docs = corpus_table(spark, base_dir, "documents")
    counts = corpus_counts(docs.where(fold("doc_id") != 1)).checkpoint()
    model = fit_language_model(counts)
    return (score_texts(docs, counts, model)
            .select("doc_id", (fold("doc_id") == 1).alias("held_out"), "n_tokens", "n_known",
                    F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"))
