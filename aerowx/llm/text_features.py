"""Numeric features of whole texts, computed for batches of documents at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from aerowx.llm.words import hash_grams, hash_words, owners, split_words

_CLASSES = {
    "upper": range(65, 91),
    "digit": range(48, 58),
    "symbol": b"#*$%&|<>@^_~\\{}[]=+",
    "exclamation": b"!?",
    "punctuation": b".,;:'\"()-",
    "newline": b"\n",
    "wide": range(128, 256),
}
_MASKS = {name: np.isin(np.arange(256), list(members)).astype(np.uint8) for name, members in _CLASSES.items()}

FEATURES = ["log_words", "word_length", *(f"{name}_share" for name in _CLASSES),
            "distinct_words", "distinct_triples", "long_words", "short_words"]


def _per_document(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive offsets; 0 for an empty stretch."""
    out = np.zeros(len(first) - 1)
    full = np.flatnonzero(np.diff(first))
    if len(full):
        out[full] = np.add.reduceat(values, first[full], dtype=np.int64)
    return out


def _distinct(hashes: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Distinct hashes of each document."""
    bits = np.uint64(max(1, int(n).bit_length()))
    keys = np.sort((owner.astype(np.uint64) << (np.uint64(64) - bits)) | (hashes >> bits))
    new = keys[np.flatnonzero(np.diff(keys, prepend=~keys[:1]))]
    return np.bincount((new >> (np.uint64(64) - bits)).astype(np.int64), minlength=n)[:n]


def text_features(text: pa.LargeStringArray) -> np.ndarray:
    """One row of ``FEATURES`` for each text; an empty text has zeros."""
    words = split_words(text)
    n_words, n_docs = words.counts, len(text)
    offsets = np.frombuffer(text.buffers()[1], np.int64)[text.offset:text.offset + n_docs + 1]
    offsets = offsets - offsets[0]
    lengths = words.ends - words.starts
    chars = np.maximum(_per_document(lengths, words.first), 1)
    hashes, owner = hash_words(words), np.repeat(np.arange(n_docs), n_words)
    some = np.maximum(n_words, 1)
    triples = hash_grams(hashes, 3)
    inside = np.flatnonzero(owner[:len(triples)] == owner[2:]) if len(triples) else np.zeros(0, np.int64)
    columns = [np.log1p(n_words), np.where(n_words, chars / some, 0)]
    columns += [_per_document(mask[words.data], offsets) / chars for mask in _MASKS.values()]
    columns += [
        _distinct(hashes, owner, n_docs) / some,
        _distinct(triples[inside], owner[inside], n_docs) / np.maximum(n_words - 2, 1),
        _per_document(lengths > 12, words.first) / some,
        _per_document(lengths < 4, words.first) / some,
    ]
    return np.column_stack(columns)
