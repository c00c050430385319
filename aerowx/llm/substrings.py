"""Remove passages that an earlier document already has, by seed and extend.

Seeds: each window of ``length`` words has an anchor, its ``gram`` consecutive
words with the least hash, so equal windows always have equal anchors. Only
anchors that occur in several documents are extended. Extension: all windows
around one anchor form a stretch of words. A stretch that an earlier document
has as a whole is dropped at once; the first holder of each stretch has its
windows compared one by one. Overlapping matches merge into maximal repeats.

No pair of documents is ever built: every step keeps the least ``doc_id`` of a
hash, combined before the shuffle, so a passage that a third of all documents
share costs one row for each document at most. Between steps, fixed-size bit
filters tell the tasks which anchors and stretches matter; they only ever let
too many through, and the comparison of windows is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerowx.llm.bitmap import build_filter, passes
from aerowx.llm.words import (
    Words, gram_starts, hash_grams, hash_words, mix, owners, split_words, text_slices,
)
from aerowx.session import checkpoint_root
from aerowx.sources.tables import read_table

GRAM = 5
FILTER_BITS = 28


def window_anchors(hashes: np.ndarray, starts: np.ndarray, length: int,
                   gram: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window, the least hash of its grams and where that gram starts."""
    grams = hash_grams(hashes, gram)
    best, place = grams[starts], starts.copy()
    for step in range(1, length - gram + 1):
        other = grams[starts + step]
        less = other < best
        best[less] = other[less]
        place[less] = starts[less] + step
    return best, place


def _anchor_rows(docs: DataFrame, length: int, gram: int) -> DataFrame:
    """``anchor``, ``doc_id`` of every anchor occurrence."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            words = split_words(part.column("text"))
            starts = gram_starts(words.first, length)
            anchor, place = window_anchors(hash_words(words), starts, length, gram)
            new = np.flatnonzero(np.diff(place, prepend=-1))
            owner = owners(words.first, place[new])
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor[new].view(np.int64)), part.column("doc_id").take(pa.array(owner))],
                ["anchor", "doc_id"])

    return docs.select("doc_id", "text").mapInArrow(run, "anchor long, doc_id long")


@dataclass
class Stretches:
    """Repeated-anchor stretches of a text slice.

    Stretch ``i`` covers windows ``bounds[i]:bounds[i + 1]``, whose first words
    are at ``starts``; ``owner`` is its document's row in the slice.
    """

    hashes: np.ndarray
    owner: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    windows: np.ndarray


def find_stretches(words: Words, repeated: np.ndarray, length: int, gram: int) -> Stretches:
    hashes = hash_words(words)
    starts = gram_starts(words.first, length)
    anchor, place = window_anchors(hashes, starts, length, gram)
    keep = passes(repeated, anchor)
    starts, place = starts[keep], place[keep]
    windows = hash_grams(hashes, length)[starts] if len(starts) else np.zeros(0, np.uint64)
    new = np.flatnonzero(np.diff(place, prepend=-1))
    bounds = np.append(new, len(place))
    # A stretch is as good as its list of windows; the added turn makes their order count.
    turn = np.arange(len(windows)) - np.repeat(new, np.diff(bounds))
    joined = np.add.reduceat(mix(windows + turn.astype(np.uint64)), new) if len(new) else windows
    return Stretches(mix(joined), owners(words.first, starts[new]), bounds, starts, windows)


def _holder_keys(stretches: np.ndarray, doc_ids: np.ndarray, bits: int) -> np.ndarray:
    """One filter value for a stretch and its document."""
    return stretches ^ (doc_ids.view(np.uint64) << np.uint64(64 - bits))


def _stretch_rows(docs: DataFrame, repeated: Broadcast, length: int, gram: int) -> DataFrame:
    """``stretch``, ``doc_id`` of every stretch around a repeated anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            found = find_stretches(split_words(part.column("text")), repeated.value, length, gram)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.hashes.view(np.int64)), part.column("doc_id").take(pa.array(found.owner))],
                ["stretch", "doc_id"])

    return docs.select("doc_id", "text").mapInArrow(run, "stretch long, doc_id long")


def _window_rows(docs: DataFrame, repeated: Broadcast, holders: Broadcast, length: int, gram: int,
                 bits: int) -> DataFrame:
    """The windows of stretches in the first document that has them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            words = split_words(part.column("text"))
            found = find_stretches(words, repeated.value, length, gram)
            ids = part.column("doc_id").to_numpy()[found.owner]
            first = passes(holders.value, _holder_keys(found.hashes, ids, bits))
            sizes = np.diff(found.bounds)
            keep, owner = np.repeat(first, sizes), np.repeat(found.owner, sizes)
            owner, starts = owner[keep], found.starts[keep]
            yield pa.RecordBatch.from_arrays([
                pa.array(found.windows[keep].view(np.int64)), part.column("doc_id").take(pa.array(owner)),
                part.column("version").take(pa.array(owner)),
                pa.array((starts - words.first[owner]).astype(np.int32)),
            ], ["window", "doc_id", "version", "start"])

    return docs.mapInArrow(run, "window long, doc_id long, version int, start int")


def drop_repeats(docs: DataFrame, length: int = 13, gram: int = GRAM,
                 filter_bits: int = FILTER_BITS) -> DataFrame:
    """Each document without the passages of ``length`` or more words that an earlier one has.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the kept words
    joined by spaces. "Earlier" means a smaller ``doc_id``: rows that share an
    id do not remove each other's words, and rows without an id neither lose
    nor cause removals. A null text counts as empty. Other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("version", F.hash("text"))  # tells apart several texts of one id
    known = docs.where("doc_id is not null")

    anchors = (_anchor_rows(known, length, gram).groupBy("anchor")
               .agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
               .where("first_id < last_id"))
    repeated = build_filter(anchors, "anchor", filter_bits)
    first_holders = (_stretch_rows(known, repeated, length, gram).groupBy("stretch")
                     .agg(F.min("doc_id").alias("doc_id"))
                     .select(F.col("stretch").bitwiseXOR(F.shiftleft("doc_id", 64 - filter_bits)).alias("holder")))
    holders = build_filter(first_holders, "holder", filter_bits)

    windows = _window_rows(known, repeated, holders, length, gram, filter_bits)
    shared = (windows.groupBy("window").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
              .where("first_id < last_id").select("window", "first_id"))
    copied = (windows.join(shared, "window").where("first_id < doc_id")
              .groupBy("doc_id", "version").agg(F.collect_list("start").alias("starts")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            words = split_words(part.column("text"))
            ids = part.column("doc_id")
            found = find_stretches(words, repeated.value, length, gram)
            keys = _holder_keys(found.hashes, ids.fill_null(0).to_numpy()[found.owner], filter_bits)
            whole = ~passes(holders.value, keys) & ids.is_valid().to_numpy(zero_copy_only=False)[found.owner]
            starts = part.column("starts")
            owner = np.repeat(np.arange(len(starts)), starts.value_lengths().fill_null(0).to_numpy())
            first = np.concatenate([found.starts[np.repeat(whole, np.diff(found.bounds))],
                                    words.first[owner] + starts.flatten().to_numpy()])
            depth = np.zeros(len(words) + 1, np.int64)
            np.add.at(depth, first, 1)
            np.add.at(depth, first + length, -1)
            keep = np.cumsum(depth[:-1]) == 0
            kept = np.diff(np.concatenate([[0], np.cumsum(keep)])[words.first])
            texts = (_join_words(words, keep, i) for i in range(len(ids)))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(words.counts), pa.array(words.counts - kept), pa.array(texts, pa.string())],
                ["doc_id", "n_words", "n_removed", "text"])

    return (docs.join(copied, ["doc_id", "version"], "left").select("doc_id", "text", "starts")
            .mapInArrow(run, "doc_id long, n_words long, n_removed long, text string"))


def _join_words(words: Words, keep: np.ndarray, doc: int) -> str:
    i, j = words.first[doc], words.first[doc + 1]
    if i == j:
        return ""
    own = words.data[words.starts[i]:words.ends[j - 1]].tobytes().split()
    return b" ".join(compress(own, keep[i:j])).decode()


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document once 13-word passages of earlier ones are cut."""
    kept = drop_repeats(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
