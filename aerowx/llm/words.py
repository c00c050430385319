"""Words of Arrow text columns as numpy arrays: byte spans and rolling hashes.

A word is a run of bytes other than space, tab, newline, vertical tab, form
feed and carriage return. Whole batches are split and hashed at once, so a
task's cost per word is a few array operations and its memory is bounded by
``max_bytes`` of text (or one document, if that is longer).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2_000_000
_SEGMENT = 1 << 20

_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True

_RANDOM = np.random.default_rng(20240229)
_BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
# Multipliers are 3 modulo 8: odd, hence invertible modulo 2**64.
_BASE = 0x9E3779B97F4A7C13
_GRAM_BASE = 0xD1B54A32D192ED03


def text_slices(batches: Iterator[pa.RecordBatch], column: str,
                max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in pieces of at most ``max_bytes`` of text, null texts made empty."""
    for batch in batches:
        if not batch.num_rows:
            continue
        text = pc.fill_null(batch.column(column), "").cast(pa.large_string())
        index = batch.schema.get_field_index(column)
        batch = batch.set_column(index, pa.field(column, pa.large_string()), text)
        ends = np.cumsum(pc.binary_length(text).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(text: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a null-free column and the offset of each row in them."""
    _, offsets, data = text.buffers()
    offsets = np.frombuffer(offsets, np.int64)[text.offset:text.offset + len(text) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[offsets[0]:offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """Words of several documents: word ``i`` is ``data[starts[i]:ends[i]]``.

    The words of document ``d`` are those from ``first[d]`` up to ``first[d + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def split_words(text: pa.LargeStringArray, table: np.ndarray | None = None) -> Words:
    """The words of each text, with every byte first replaced by its entry in ``table``, if given."""
    data, offsets = text_bytes(text)
    data = data if table is None else table[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    inside = ~_SEPARATOR[data]
    after_gap = np.ones(len(data), bool)
    after_gap[1:] = ~inside[:-1]
    before_gap = np.ones(len(data), bool)
    before_gap[:-1] = ~inside[1:]
    starts = np.flatnonzero(inside & (after_gap | edge[:-1]))
    ends = np.flatnonzero(inside & (before_gap | edge[1:])) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_TABLES: dict[int, np.ndarray] = {}


def _table(base: int, n: int) -> np.ndarray:
    if len(_TABLES.get(base, ())) < n:
        _TABLES[base] = _powers(base, max(n, _SEGMENT + 4096))
    return _TABLES[base]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    n = len(words)
    out = np.empty(n, np.uint64)
    inverse = pow(_BASE, -1, 1 << 64)
    i = 0
    while i < n:
        begin = int(words.starts[i])
        j = max(i + 1, int(np.searchsorted(words.ends, begin + _SEGMENT, side="right")))
        end = int(words.ends[j - 1])
        bytes_ = words.data[begin:end]
        values = _BYTE_VALUES[bytes_] * _table(_BASE, end - begin)[:end - begin]
        values[_SEPARATOR[bytes_]] = 0
        local = words.starts[i:j] - begin
        out[i:j] = np.add.reduceat(values, local) * _table(inverse, end - begin)[local]
        i = j
    return mix(out)


def hash_grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of each run of ``n`` consecutive word hashes, by its first word."""
    size = max(0, len(hashes) - n + 1)
    out = np.zeros(size, np.uint64)
    for j in range(n):
        out *= np.uint64(_GRAM_BASE)
        out += hashes[j:j + size]
    return mix(out)


def gram_starts(first: np.ndarray, n: int) -> np.ndarray:
    """Positions at which ``n`` consecutive words lie within one document."""
    total = int(first[-1])
    inside = np.zeros(total + 1, np.int32)
    last = np.maximum(first[1:] - n + 1, first[:-1])
    np.add.at(inside, first[:-1], 1)
    np.add.at(inside, last, -1)
    return np.flatnonzero(np.cumsum(inside[:-1]) > 0)


def owners(first: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """The document that holds each word position."""
    return np.searchsorted(first, positions, side="right") - 1
