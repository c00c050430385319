"""Pack tokenized documents into training sequences along a space-filling curve.

Each document's words are hashed into a vector of few dimensions, and its place
on a Hilbert curve through that space becomes its sort key. Documents with
similar words lie near each other on the curve, so a range sort puts them into
the same sequences. Every task then fills sequences from its stretch of the
curve and cuts documents where a sequence is full.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerowx.llm.tokens import read_tokenizer, word_tokenizer
from aerowx.llm.words import hash_words, split_words, text_slices
from aerowx.sources.tables import read_table

SEQUENCE_TOKENS = 4096
END_ID = 2
DIMENSIONS = 4
BITS = 12
TOKENIZER_FILE = "word_bpe_49k.json"
PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long, ids array<int>")


def hilbert_key(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """The place on the Hilbert curve of each row of integer coordinates below ``2 ** bits``."""
    axes = [c.astype(np.int64) for c in points.T]
    # From the coarsest halving to the finest, turn each cell back to the curve's basic shape.
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i, axis in enumerate(axes):
            upper = (axis >> level & 1).astype(bool)
            swap = np.where(upper, 0, (axes[0] ^ axis) & low)
            axes[0] = np.where(upper, axes[0] ^ low, axes[0] ^ swap)
            if i:
                axes[i] = axis ^ swap
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    flips = np.zeros(len(points), np.int64)
    for level in range(bits - 1, 0, -1):
        flips ^= np.where(axes[-1] >> level & 1, (1 << level) - 1, 0)
    key = np.zeros(len(points), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            key = key << 1 | ((axis ^ flips) >> level & 1)
    return key


def curve_keys(text: pa.LargeStringArray) -> np.ndarray:
    """Hilbert keys of the texts' hashed word vectors; texts without words lie at the centre."""
    words = split_words(text)
    # Each 16-bit part of a word's hash is its weight in one dimension.
    weights = hash_words(words).view(np.uint16).reshape(-1, DIMENSIONS) - 32767.5
    sums = np.zeros((len(text), DIMENSIONS))
    full = np.flatnonzero(words.counts)
    if len(full):
        sums[full] = np.add.reduceat(weights, words.first[full], axis=0)
    length = np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return hilbert_key(((sums / length + 1) / 2 * ((1 << BITS) - 1)).astype(np.int64))


def along_curve(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` range-partitioned and sorted by Hilbert key.

    The id and the row's number in its input task break ties, so copies of one
    text spread over as many partitions as their number needs.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = 0
        for part in text_slices(batches, "text"):
            n = part.num_rows
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array(curve_keys(part.column("text"))), pa.array(np.arange(row, row + n))],
                ["doc_id", "text", "key", "row"])
            row += n

    keyed = (docs.select(F.col("doc_id").cast("long"), "text")
             .mapInArrow(run, "doc_id long, text string, key long, row long"))
    order = ["key", "doc_id", "row"]
    return keyed.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text")


def _cut(pieces: list[tuple], size: int) -> tuple[list[tuple], list[tuple]]:
    """Split a run of ``(doc_id, start, ids, doc_tokens)`` after ``size`` tokens."""
    head = []
    for i, (doc_id, start, ids, doc_tokens) in enumerate(pieces):
        if len(ids) > size:
            if size:
                head.append((doc_id, start, ids[:size], doc_tokens))
            return head, [(doc_id, start + size, ids[size:], doc_tokens), *pieces[i + 1:]]
        head.append(pieces[i])
        size -= len(ids)
    return head, []


def fill_sequences(documents: Iterator[tuple], size: int) -> Iterator[list[tuple]]:
    """Full sequences of ``size`` tokens from ``(doc_id, ids)``, in order.

    What is left at the end is dealt over sequences of descending powers of
    two, which need no padding.
    """
    run, total = [], 0
    for doc_id, ids in documents:
        run.append((doc_id, 0, ids, len(ids)))
        total += len(ids)
        while total >= size:
            full, run = _cut(run, size)
            total -= size
            yield full
    for power in range(total.bit_length() - 1, -1, -1):
        if total >> power & 1:
            full, run = _cut(run, 1 << power)
            yield full


def pack_documents(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Pieces of documents, placed in sequences of ``size`` tokens.

    ``tokenizer`` is the definition of a word-wise tokenizer. Each document is
    its ids and ``end_id``; a null text counts as empty. A piece says where it
    starts in its document and at which ``offset`` it lies in its sequence, and
    carries its ``ids`` and their checksum (unsigned little-endian 32-bit).
    Every input row is packed, also those with null or repeated ids.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokenizer(shipped.value)
        first_id = TaskContext.get().partitionId() << 32

        def documents() -> Iterator[tuple]:
            for part in text_slices(batches, "text"):
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), encoder.encode(part.column("text").to_pylist())):
                    yield doc_id, np.append(ids, np.uint32(end_id))

        rows: list[tuple] = []
        for number, pieces in enumerate(fill_sequences(documents(), size)):
            offset = 0
            for doc_id, start, ids, doc_tokens in pieces:
                rows.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()), doc_tokens,
                             first_id + number, offset, ids))
                offset += len(ids)
            if len(rows) >= 1000:
                yield _piece_batch(rows)
                rows = []
        if rows:
            yield _piece_batch(rows)

    return along_curve(docs).mapInArrow(run, PIECES)


def _piece_batch(rows: list[tuple]) -> pa.RecordBatch:
    *columns, ids = zip(*rows)
    bounds = np.concatenate([[0], np.cumsum(columns[2])]).astype(np.int32)
    lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(ids).astype(np.int32)))
    return pa.RecordBatch.from_arrays(
        [*(pa.array(c, pa.int64()) for c in columns), lists], [c.split()[0] for c in PIECES.split(", ")])


def packed_documents(spark: SparkSession, data_dir: str, docs: DataFrame | None = None,
                     tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of every document lies in the packed sequences."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, data_dir, "documents") if docs is None else docs
    return pack_documents(docs, read_tokenizer(os.path.join(folder, TOKENIZER_FILE))).drop("ids")
