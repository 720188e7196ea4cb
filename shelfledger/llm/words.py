"""Vectorised word and phrase hashes over Arrow text columns.

Words are maximal runs of bytes other than the six ASCII white-space characters, so a word
boundary never falls inside a UTF-8 character. Hashes are 64 bits, the same on every machine
and in every run. All functions work on blocks of a few megabytes, so a task's memory does not
follow the size of its Arrow batches; one document longer than a block is a block of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once.
BLOCK_BYTES = 2 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_BYTE_BASE = np.uint64(0x9E3779B97F4A7C15)
_WORD_BASE = np.uint64(0xD6E8FEB86659FD93)
_RANDOM = np.random.RandomState(20240229)
_BYTE_CODES = _RANDOM.randint(1, 2**63 - 1, 256, dtype=np.int64).astype(np.uint64)
_FOLDED_CODES = _BYTE_CODES.copy()
_FOLDED_CODES[65:91] = _BYTE_CODES[97:123]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(29))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    return h ^ (h >> np.uint64(32))


@lru_cache(maxsize=8)
def _powers(base: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first 2**bits powers of an odd base and of its inverse, modulo 2**64."""
    n = 1 << bits
    inverse = pow(base, -1, 1 << 64)
    tables = []
    for b in (base, inverse):
        p = np.full(n, b, dtype=np.uint64)
        p[0] = 1
        tables.append(np.multiply.accumulate(p))
    return tables[0], tables[1]


def _spans_hash(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: np.uint64) -> np.ndarray:
    """Hash of codes[start:end] for every span; equal content gives equal hashes."""
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    power, inverse = _powers(int(base), max(12, int(len(codes)).bit_length()))
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * power[:len(codes)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


class Block:
    """Consecutive rows of a text column with their words.

    ``first`` holds the index of each row's first word, with the total at the end; ``starts``
    and ``ends`` are byte positions in ``data``; ``hashes`` has one value per word. ``cut`` finds
    positions at which a word ends and the next one begins without a space.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, fold_case: bool,
                 cut: Callable[[np.ndarray], np.ndarray] | None = None):
        self.data = data
        self.offsets = offsets
        space = np.ones(len(data) + 1, dtype=bool)
        np.take(_SPACE, data, out=space[:-1])
        opens = ~space[:-1]
        closes = opens.copy()
        opens[1:] &= space[:-2]
        closes &= space[1:]
        inner = offsets[1:-1]
        inner = inner[(inner > 0) & (inner < len(data))]
        opens[inner] = ~space[inner]
        closes[inner - 1] = ~space[inner - 1]
        if cut:
            between = cut(data)
            opens[between] = closes[between - 1] = True
        self.starts = np.flatnonzero(opens)
        self.ends = np.flatnonzero(closes) + 1
        self.first = np.searchsorted(self.starts, offsets)
        codes = (_FOLDED_CODES if fold_case else _BYTE_CODES)[data]
        self.hashes = _spans_hash(codes, self.starts, self.ends, _BYTE_BASE)

    @property
    def counts(self) -> np.ndarray:
        """Words of each row."""
        return np.diff(self.first)

    def phrase_hashes(self, size: int) -> np.ndarray:
        """Hash of the ``size`` words from each word on; phrases may run into the next row."""
        n = len(self.hashes) - size + 1
        if n <= 0:
            return np.empty(0, dtype=np.uint64)
        at = np.arange(n)
        return _spans_hash(self.hashes, at, at + size, _WORD_BASE)

    def whole_hashes(self) -> np.ndarray:
        """Hash of each row's whole word sequence."""
        return _spans_hash(self.hashes, self.first[:-1], self.first[1:], _WORD_BASE)

    def phrase_starts(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and word positions at which ``size`` words of the same row begin."""
        counts = np.maximum(self.counts - size + 1, 0)
        rows = np.repeat(np.arange(len(counts)), counts)
        skipped = np.cumsum(counts) - counts
        return rows, np.arange(len(rows)) - skipped[rows] + self.first[:-1][rows]


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its rows; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)
    offsets = offsets[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.empty(0, dtype=np.uint8)
    return data, offsets


def block_ranges(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``block_bytes`` of text each."""
    _, offsets = text_buffers(column)
    start = 0
    while start < len(column):
        end = int(np.searchsorted(offsets, offsets[start] + block_bytes, side="right")) - 1
        end = min(max(end, start + 1), len(column))
        yield start, end
        start = end


def blocks(column: pa.Array, fold_case: bool = False, block_bytes: int = BLOCK_BYTES,
           cut: Callable[[np.ndarray], np.ndarray] | None = None) -> Iterator[tuple[int, int, Block]]:
    """Row ranges of a text column with their words."""
    data, offsets = text_buffers(column)
    for start, end in block_ranges(column, block_bytes):
        part = offsets[start:end + 1]
        yield start, end, Block(data[part[0]:part[-1]], part - part[0], fold_case, cut)


def sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """Minimum of every ``size`` consecutive values."""
    width = 1
    while width * 2 <= size:
        values = np.minimum(values[:-width], values[width:]) if len(values) > width else values[:0]
        width *= 2
    rest = size - width
    return np.minimum(values[:-rest], values[rest:]) if rest and len(values) > rest else (
        values[:0] if rest else values)


def list_column(values: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.Array:
    """An Arrow list column from flat values and the number of values of each row."""
    offsets = np.zeros(len(counts) + 1, dtype=np.int32)
    np.cumsum(counts, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, type=kind))
