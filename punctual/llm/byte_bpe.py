"""Byte-level BPE: texts to token ids and back, by a file of ranked byte strings.

A text is split by a pattern. Each task encodes every distinct match once, by a fold that merges the neighbours
with the lowest rank until no pair has one, and keeps the ids for its other places. Decoding joins the byte
strings of the ids.
"""

from __future__ import annotations

import base64
import hashlib
import os
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from punctual.llm.tables import corpus_table, with_columns_of

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# Contractions, letters, digits, other signs, white space.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
# A task forgets its words beyond this number, and finds those of longer texts one by one.
KNOWN_WORDS, LISTED_CHARS = 1_000_000, 1_000_000


def load_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file: a byte string in base64 and its rank, which is also its id, on every line."""
    with open(path, "rb") as file:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, file)}


def fold_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one word: merge the pair of the lowest rank, the leftmost of equal ones, as long as there is one.

    The time grows with the length of the word but for a logarithm, so texts without spaces do no harm.
    """
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    # For the byte at which a piece starts: its end, or 0 once it is part of another; and the start of the one before.
    ends, before = list(range(1, size + 1)), list(range(-1, size))
    pairs = [(ranks[word[i:i + 2]], i, i + 2) for i in range(size - 1) if word[i:i + 2] in ranks]
    heapify(pairs)
    while pairs:
        _, start, end = heappop(pairs)
        middle = ends[start]
        if not 0 < middle < end or ends[middle] != end:
            continue
        ends[start], ends[middle], before[end] = end, 0, start
        for a, b in ((before[start], end), (start, ends[end] if end < size else 0)):
            if a >= 0 and b and word[a:b] in ranks:
                heappush(pairs, (ranks[word[a:b]], a, b))
    out, at = [], 0
    while at < size:
        out.append(ranks[word[at:ends[at]]])
        at = ends[at]
    return out


class Encoder(dict):
    """The ids of every word met so far, as little-endian 32-bit numbers."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self._ranks = ranks
        self._split = regex.compile(SPLIT)
        self._pieces = [b""] * (max(ranks.values(), default=-1) + 1)
        for piece, rank in ranks.items():
            self._pieces[rank] = piece

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = np.array(fold_word(word.encode(), self._ranks), "<u4").tobytes()
        return ids

    def encode(self, text: str | None) -> bytes:
        """The ids of a text; none for NULL or an empty one."""
        text = text or ""
        if len(self) > KNOWN_WORDS:
            self.clear()
        words = self._split.findall(text) if len(text) <= LISTED_CHARS else (m.group() for m in self._split.finditer(text))
        return b"".join(map(self.__getitem__, words))

    def decode(self, ids: bytes) -> bytes:
        """The bytes that ids stand for."""
        return b"".join(map(self._pieces.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def _by_text(table: DataFrame, ranks: dict[bytes, int], column: str, keep: tuple[str, ...], added: str, work) -> DataFrame:
    """``keep`` and the ``added`` columns, which ``work`` makes from an encoder and the Arrow values of ``column``."""
    shared = table.sparkSession.sparkContext.broadcast(ranks)
    schema = with_columns_of(table, keep, added)

    def run(batches):
        encoder = Encoder(shared.value)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*map(batch.column, keep), *work(encoder, batch.column(column))], schema.names)

    return table.select(*keep, column).mapInArrow(run, schema)


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` and ``ids`` (array of int) of every text. A NULL or empty text has no ids; repeated rows stay."""
    def work(encoder, texts):
        ids = [encoder.encode(t) for t in texts.to_pylist()]
        cuts = np.cumsum([0, *(len(i) // 4 for i in ids)]).astype(np.int32)
        return [pa.ListArray.from_arrays(pa.array(cuts), pa.array(np.frombuffer(b"".join(ids), "<i4")))]

    return _by_text(docs, ranks, text, keep, "ids array<int>", work)


def decode_documents(encoded: DataFrame, ranks: dict[bytes, int], ids: str = "ids", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` and ``text``, the string of every list of ids; empty for NULL. Bytes that form no character are replaced."""
    def work(encoder, lists):
        return [pa.array([encoder.decode(np.array(i or [], "<u4").tobytes()).decode("utf-8", "replace") for i in lists.to_pylist()],
                         pa.string())]

    return _by_text(encoded, ranks, ids, keep, "text string", work)


def token_checksums(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep``, n_tokens, and the SHA-256 of each text's ids (as little-endian 32-bit numbers) and of what they decode to.

    For comparing corpora and tokenizers without storing the ids.
    """
    def work(encoder, texts):
        ids = [encoder.encode(t) for t in texts.to_pylist()]
        return [pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array([hashlib.sha256(i).hexdigest() for i in ids], pa.string()),
                pa.array([hashlib.sha256(encoder.decode(i)).hexdigest() for i in ids], pa.string())]

    return _by_text(docs, ranks, text, keep, "n_tokens long, ids_sha256 string, decoded_sha256 string", work)


def document_tokens(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Number and checksums of the tokens of every document. ``folder`` holds the rank file, by default TOKENIZER_DIR."""
    ranks = load_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE))
    return token_checksums(corpus_table(spark, base_dir, "documents"), ranks)
