"""SentencePiece encoding and decoding of whole texts.

Equal words of a block of texts are encoded once. Their lattice is relational:
the spans of a word are joined to the piece table by hash, and the edges are
grouped by word. For a unigram model, the best path is folded over the end
positions of all words at once. A merge model (BPE) ranks its pieces by the order
in which they were learnt, not by likelihood, so its words are folded by merging
the best-ranked pair of neighbours until none is left.
"""

from __future__ import annotations

import heapq
import os
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctual.llm.tables import corpus_table, with_columns_of
from punctual.llm.textbytes import SpanHasher, owners, text_blocks

BLOCK_BYTES = 4 << 20
MODEL_FILE = "piece_bpe_32k.model"
# Words of more characters are merged one by one through a heap, as rounds over whole words would take quadratic time.
LONG_WORD = 256
_SPACE = ord(" ")


class PieceTable(NamedTuple):
    """Pieces that text can match, sorted by hash, and the bytes that every id stands for."""

    merges: bool
    hashes: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    byte_ids: np.ndarray
    data: np.ndarray
    offsets: np.ndarray
    longest: int


def piece_table(pieces: list[str], scores: list[float], byte_ids: list[int], hidden: set[int], merges: bool) -> PieceTable:
    """Build the table; ``byte_ids`` are the ids of the 256 single bytes, ``hidden`` ids never match or yield text."""
    spelled = [b"" if i in hidden else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
    for value, i in enumerate(byte_ids):
        spelled[i] = bytes([value])
    offsets = np.concatenate(([0], np.cumsum([len(s) for s in spelled])))
    data = np.frombuffer(b"".join(spelled), np.uint8)
    usable = np.setdiff1d(np.flatnonzero(np.diff(offsets)), np.array(byte_ids))
    hashes = SpanHasher(data)(offsets[usable], offsets[usable + 1])
    order = np.argsort(hashes)
    longest = max((len(pieces[i]) for i in usable), default=1)
    return PieceTable(merges, hashes[order], usable[order], np.array(scores)[usable[order]], np.array(byte_ids), data, offsets,
                      longest)


def load_pieces(path: str) -> PieceTable:
    """Read a model file with the sentencepiece library; it needs byte pieces for characters without a piece."""
    from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

    model = SentencePieceProcessor(model_file=path)
    proto = sentencepiece_model_pb2.ModelProto()
    proto.ParseFromString(model.serialized_model_proto())
    ids = range(model.get_piece_size())
    return piece_table([model.id_to_piece(i) for i in ids], [model.get_score(i) for i in ids],
                       [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)],
                       {i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)},
                       proto.trainer_spec.model_type == proto.trainer_spec.BPE)


def _match(table: PieceTable, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Id and score of the piece with each hash; -1 and minus infinity where there is none."""
    at = np.minimum(np.searchsorted(table.hashes, hashes), len(table.hashes) - 1)
    found = table.hashes[at] == hashes
    return np.where(found, table.ids[at], -1), np.where(found, table.scores[at], -np.inf)


def piece_scores(table: PieceTable) -> dict[bytes, float]:
    """The score of every piece that text can match, by its bytes."""
    data, cuts = table.data.tobytes(), table.offsets.tolist()
    return {data[cuts[i]:cuts[i + 1]]: score for i, score in zip(table.ids.tolist(), table.scores.tolist())}


def merge_long_word(scores: dict[bytes, float], data: bytes, edges: list[int]) -> list[int]:
    """Merge the characters between ``edges`` of one word, best piece first and leftmost among equals: the edges left.

    A heap holds the pairs of neighbours, so the time grows with n log n for n characters.
    """
    last = len(edges) - 1
    before, after = list(range(-1, last)), list(range(1, last + 2))
    heap = []

    def offer(left: int) -> None:
        right = after[left]
        if right < last:
            score = scores.get(data[edges[left]:edges[after[right]]])
            if score is not None:
                heapq.heappush(heap, (-score, left, after[right]))

    for left in range(last - 1):
        offer(left)
    gone = bytearray(last + 1)
    while heap:
        _, left, stop = heapq.heappop(heap)
        right = after[left]
        # The entry is out of date if its first part was merged away, or either part has grown.
        if gone[left] or right >= last or after[right] != stop:
            continue
        gone[right] = 1
        after[left], before[stop] = stop, left
        offer(left)
        if left:
            offer(before[left])
    return [edge for edge, merged in zip(edges, gone) if not merged]


def _merge_long_words(scores: dict[bytes, float], data: np.ndarray, start: np.ndarray, end: np.ndarray, word: np.ndarray):
    """Merge each word through a heap: its start, end and word, one word after the other."""
    cuts = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1], [True])))
    for a, b in zip(cuts[:-1], cuts[1:]):
        low = int(start[a])
        text = data[low:int(end[b - 1])].tobytes()
        edges = np.array(merge_long_word(scores, text, [*(start[a:b] - low).tolist(), len(text)])) + low
        yield edges[:-1], edges[1:], np.full(len(edges) - 1, word[a])


def fold_merges(table: PieceTable, hashes: SpanHasher, start: np.ndarray, end: np.ndarray, word: np.ndarray):
    """Merge neighbours, best piece first and leftmost among equals, in all words at once: start, end, word."""
    done = []

    def rank(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        score = _match(table, hashes(start[left], end[right]))[1]
        return np.where(word[left] == word[right], score, -np.inf)

    score = np.append(rank(np.arange(len(start) - 1), np.arange(1, len(start))), -np.inf) if len(start) else np.zeros(0)
    while len(start):
        cuts = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
        sizes = np.diff(np.append(cuts, len(word)))
        best = np.maximum.reduceat(score, cuts)
        active = np.repeat(best > -np.inf, sizes)
        done.append((start[~active], end[~active], word[~active]))
        top = np.flatnonzero(active & (score == np.repeat(best, sizes)))
        if not len(top):
            break
        top = top[np.concatenate(([True], word[top[1:]] != word[top[:-1]]))]
        end[top] = end[top + 1]
        active[top + 1] = False
        at = (np.cumsum(active) - 1)[top]
        start, end, word, score = start[active], end[active], word[active], score[active]
        right = np.minimum(at + 1, len(start) - 1)
        score[at] = np.where(at + 1 < len(start), rank(at, right), -np.inf)
        inner = at[at > 0]
        score[inner - 1] = rank(inner - 1, inner)
    start, end, word = (np.concatenate(x) for x in zip(*done)) if done else (start, end, word)
    order = np.lexsort((start, word))
    return start[order], end[order], word[order]


def fold_best_path(table: PieceTable, hashes: SpanHasher, start: np.ndarray, end: np.ndarray, word: np.ndarray):
    """The path of pieces with the highest summed score through every word: start, end, word.

    A character without a piece costs 10 more than the worst piece. Among equal sums the longer last piece wins.
    """
    first = np.searchsorted(word, np.arange(word.max(initial=-1) + 1))
    place = np.arange(len(word)) - first[word]
    unknown = table.scores.min(initial=0.0) - 10
    total, back = np.full(len(word), -np.inf), np.zeros(len(word), np.int64)
    for position in range(int(place.max(initial=-1)) + 1):
        here = np.flatnonzero(place == position)
        for length in range(min(position + 1, table.longest), 0, -1):
            left = here - length + 1
            score = _match(table, hashes(start[left], end[here]))[1]
            if length == 1:
                score = np.where(score == -np.inf, unknown, score)
            score = score + (total[left - 1] if length <= position else 0.0)
            better = score > total[here]
            total[here[better]], back[here[better]] = score[better], left[better]
    at, spans = np.append(first[1:], len(word))[np.unique(word)] - 1 if len(word) else first, []
    while len(at):
        spans.append((start[back[at]], end[at], word[at]))
        at = back[at] - 1
        at = at[(at >= 0)]
        at = at[word[at] == word[np.minimum(at + 1, len(word) - 1)]]
    start, end, word = (np.concatenate(x) for x in zip(*spans)) if spans else (start, end, word)
    order = np.lexsort((start, word))
    return start[order], end[order], word[order]


def _ragged(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Positions begin, begin + 1, ... of every run, one run after the other."""
    return np.arange(int(sizes.sum())) + np.repeat(begins - (np.cumsum(sizes) - sizes), sizes)


def encode_texts(column: pa.Array, table: PieceTable) -> pa.ListArray:
    """Piece ids of every text; each text has the leading space that the model expects."""
    out, counts, scores = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)], None
    for block in text_blocks(column, BLOCK_BYTES):
        data, hashes = block.data, SpanHasher(block.data)
        # A word is a run of spaces with the characters up to the next space; no piece goes on past one.
        space = data == _SPACE
        begin = space.copy()
        begin[1:] &= ~space[:-1]
        begin[block.starts[block.ends > block.starts]] = True
        begin[block.ends] = True
        edges = np.flatnonzero(begin)
        word_start, word_end = edges[:-1], edges[1:]
        owner = owners(block, edges)
        real = ~np.isin(word_start, block.ends)
        word_start, word_end, owner = word_start[real], word_end[real], owner[:-1][real]
        _, one, which = np.unique(hashes(word_start, word_end), return_index=True, return_inverse=True)
        sizes = word_end[one] - word_start[one]
        at, word = _ragged(word_start[one], sizes), np.repeat(np.arange(len(one)), sizes)
        lead = (data[at] & 0xC0) != 0x80
        start, word = at[lead], word[lead]
        last = np.append(word[1:] != word[:-1], True) if len(word) else np.zeros(0, bool)
        end = np.append(start[1:], 0) if len(start) else start.copy()
        end[last] = word_end[one]
        if table.merges:
            long = np.bincount(word)[word] > LONG_WORD if len(word) else np.zeros(0, bool)
            parts = [fold_merges(table, hashes, start[~long], end[~long], word[~long])]
            if long.any():
                scores = scores or piece_scores(table)
                parts += _merge_long_words(scores, data, start[long], end[long], word[long])
            start, end, word = (np.concatenate(x) for x in zip(*parts))
            order = np.argsort(word, kind="stable")
            start, end, word = start[order], end[order], word[order]
        else:
            start, end, word = fold_best_path(table, hashes, start, end, word)
        ids = _match(table, hashes(start, end))[0]
        spelled = np.where(ids < 0, end - start, 1)
        place = _ragged(start, spelled)
        ids = np.where(np.repeat(ids < 0, spelled), table.byte_ids[data[place]], np.repeat(ids, spelled))
        pieces = np.bincount(np.repeat(word, spelled), minlength=len(one))
        firsts = np.cumsum(pieces) - pieces
        out.append(ids[_ragged(firsts[which], pieces[which])].astype(np.int32))
        counts.append(np.bincount(owner, pieces[which], block.last - block.first).astype(np.int64))
    cuts = np.concatenate(([0], np.cumsum(np.concatenate(counts))))
    return pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(np.concatenate(out)))


def decode_ids(lists: pa.ListArray, table: PieceTable) -> pa.Array:
    """The text of every list of ids, without the leading space; bytes that form no character are replaced."""
    offsets = lists.offsets.to_numpy()
    ids = lists.values.to_numpy()[offsets[0]:offsets[-1]]
    sizes = np.diff(table.offsets)[ids]
    data = table.data[_ragged(table.offsets[ids], sizes)].tobytes()
    cuts = np.concatenate(([0], np.cumsum(sizes)))[offsets - offsets[0]]
    return pa.array([data[a + (data[a:a + 1] == b" "):b].decode("utf-8", "replace") for a, b in zip(cuts[:-1], cuts[1:])],
                    pa.string())


def encode_documents(docs: DataFrame, table: PieceTable, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Adds ``ids`` (array of int), ``n_ids`` and ``restored`` (decoding gives the text back) to ``keep``.

    A NULL or empty text has no ids. The character U+2581 stands for a space in the model and comes back as one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def run(batches):
        for batch in batches:
            ids = encode_texts(batch.column("__text"), shared.value)
            plain = batch.column("__plain").to_pylist()
            same = [a == b for a, b in zip(decode_ids(ids, shared.value).to_pylist(), plain)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), ids, pa.array(np.diff(ids.offsets.to_numpy())),
                                              pa.array(same, pa.bool_())], [*keep, "ids", "n_ids", "restored"])

    plain = F.coalesce(F.col(text), F.lit(""))
    source = docs.select(*keep, plain.alias("__plain"),
                         F.when(plain != "", F.concat(F.lit(" "), F.replace(plain, F.lit("▁"), F.lit(" ")))).alias("__text"))
    return source.mapInArrow(run, with_columns_of(docs, keep, "ids array<int>, n_ids int, restored boolean"))


def document_pieces(spark: SparkSession, base_dir: str, model: str | None = None) -> DataFrame:
    """Piece ids of every document. ``model`` is a model file, by default the one in the folder TOKENIZER_DIR."""
    table = load_pieces(model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    return encode_documents(corpus_table(spark, base_dir, "documents"), table)
