"""Vectorised work on the UTF-8 bytes of Arrow string columns.

Python tasks see texts as Arrow batches. These helpers lay the texts of a batch
into byte blocks of bounded size, find words and hash any span of bytes with
numpy alone, so that no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15 | 5
_MASK = (1 << 64) - 1


class TextBlock(NamedTuple):
    """Rows ``first`` to ``last`` of a batch: their bytes, each text followed by one zero byte."""

    first: int
    last: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Split a string column into blocks of whole texts; a NULL text counts as empty.

    A block holds at least one text, and further ones up to ``block_bytes``.
    """
    column = column.cast(pa.large_binary()).fill_null(b"")
    n = len(column)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + n + 1] if n else np.zeros(1, np.int64)
    raw = column.buffers()[2] if n else None
    data = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1
        last = min(n, max(first + 1, last))
        sizes = np.diff(offsets[first:last + 1])
        starts = np.concatenate(([0], np.cumsum(sizes + 1)[:-1]))
        out = np.zeros(int(sizes.sum()) + last - first, np.uint8)
        for k in range(last - first):
            out[starts[k]:starts[k] + sizes[k]] = data[offsets[first + k]:offsets[first + k + 1]]
        yield TextBlock(first, last, out, starts, starts + sizes)
        first = last


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A lookup table that is true for the bytes in the given inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Letters and digits of ASCII, and every byte of a longer UTF-8 character.
ALNUM = byte_set((48, 57), (65, 90), (97, 122), (128, 255))
# Everything but white space, and the zero byte that ends a text.
NOT_SPACE = ~byte_set((9, 13), (32, 32), (0, 0))


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends (exclusive) of the runs of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], mask.view(np.int8), [0]))))
    return edges[0::2], edges[1::2]


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 1 << 64)
    out = []
    for base in (_BASE, inverse):
        table = np.full(n, base, np.uint64)
        table[0] = 1
        out.append(np.multiply.accumulate(table))
    return out[0], out[1]


_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any of them can serve as a bucket."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return values ^ (values >> np.uint64(33))


class SpanHasher:
    """Hashes of arbitrary byte spans of one block, equal for equal bytes at any place."""

    def __init__(self, data: np.ndarray):
        size = 1 << max(21, int(len(data)).bit_length())
        powers, self._inverse = _powers(size)
        self._prefix = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data] * powers[:len(data)], out=self._prefix[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._prefix[ends] - self._prefix[starts]) * self._inverse[starts])


def owners(block: TextBlock, positions: np.ndarray) -> np.ndarray:
    """For each position of a block, the index of its text within the block."""
    return np.searchsorted(block.starts, positions, "right") - 1


def squeeze(column: pa.Array) -> pa.Array:
    """Compress every text or byte string on its own, for a shuffle; NULL counts as empty."""
    codec = pa.Codec("zstd", compression_level=3)
    return pa.array([len(v).to_bytes(4, "little") + codec.compress(v, asbytes=True) if v else b""
                     for v in column.cast(pa.binary()).fill_null(b"").to_pylist()], pa.binary())


def expand(value: bytes) -> bytes:
    """Undo ``squeeze`` for one value."""
    return pa.Codec("zstd").decompress(value[4:], int.from_bytes(value[:4], "little"), asbytes=True) if value else b""
