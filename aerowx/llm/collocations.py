"""Word phrases that occur together more often than apart, mined length by length.

Set-oriented mining: occurrences of frequent phrases are kept as a sorted
relation. Two occurrences of length k at adjacent positions of one piece of text
join to one of length k + 1; the joined occurrences are counted by phrase; and
only those of frequent phrases go into the relation for the next length.

The relation is stored as runs: words at whose every position a frequent phrase
begins, in order of document, piece and position. Adjacent occurrences are then
neighbours, so the join is a pass over each run, and what no frequent phrase
covers is gone from later rounds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerowx.llm.bitmap import build_filter, passes
from aerowx.llm.words import Words, hash_grams, hash_words, mix, split_words, text_slices
from aerowx.operators.joins import broadcast_if_small
from aerowx.session import job_folder
from aerowx.sources.tables import read_table

MIN_COUNT = 30
LONGEST = 4
COVERED_PERCENT = 80
SCALE = 2_000_000
TOP = 2_000
FILTER_BITS = 28
_SLICE_BYTES = 2_000_000
_RANK_PARTS = 64

# Letters A-Z in lower case; every mark or line end that parts a text is one newline.
_PIECES = np.arange(256, dtype=np.uint8)
_PIECES[65:91] += 32
_PIECES[[*b".,;:!?", *range(0x0A, 0x0E)]] = 0x0A

_COUNTS = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("n", pa.int64())])
_RUNS = pa.schema([("lang", pa.string()), ("text", pa.string())])


@dataclass
class Grams:
    """The runs of ``length`` consecutive words within one piece, by their first word, with their codes."""

    words: Words
    row: np.ndarray
    piece: np.ndarray
    starts: np.ndarray
    codes: np.ndarray


def _grams(part: pa.RecordBatch, length: int) -> Grams:
    words = split_words(part.column("text"), _PIECES)
    row = np.repeat(np.arange(part.num_rows), words.counts)
    # A piece ends at a newline, and at the end of its document.
    breaks = np.concatenate([[0], np.cumsum(words.data == 0x0A)])
    piece = breaks[words.starts] + row
    ends = piece[length - 1:]
    starts = np.flatnonzero(piece[:len(ends)] == ends)
    langs = part.column("lang").dictionary_encode()
    seeds = np.array([xxhash.xxh64_intdigest(v) for v in langs.dictionary.to_pylist()], np.uint64)
    codes = mix(hash_grams(hash_words(words), length)[starts] + seeds[langs.indices.to_numpy()][row[starts]])
    return Grams(words, row, piece, starts, codes)


def _copy_spans(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all spans in a row, and the offsets at which each begins."""
    offsets = np.concatenate([[0], np.cumsum(ends - begins)])
    index = np.int32 if max(len(data), offsets[-1]) < 2**31 else np.int64
    source = np.repeat((begins - offsets[:-1]).astype(index), ends - begins)
    source += np.arange(len(source), dtype=index)
    return data[source], offsets


def _strings(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data))


def _count_phrases(relation: DataFrame, length: int) -> DataFrame:
    """Occurrences of each phrase of ``length`` words; those of single words also in total (a null phrase)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", _SLICE_BYTES):
            found = _grams(part, length)
            _, index, counts = np.unique(found.codes, return_index=True, return_counts=True)
            first = found.starts[index]
            spans = _copy_spans(found.words.data, found.words.starts[first], found.words.ends[first + length - 1])
            yield pa.RecordBatch.from_arrays(
                [part.column("lang").take(pa.array(found.row[first])), _strings(*spans), pa.array(counts)],
                schema=_COUNTS)
            if length == 1:
                yield pa.RecordBatch.from_arrays(
                    [part.column("lang"), pa.nulls(part.num_rows, pa.string()), pa.array(found.words.counts)],
                    schema=_COUNTS)

    return relation.mapInArrow(run, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _codes(phrases: DataFrame, length: int) -> DataFrame:
    """The code under which ``_grams`` finds each phrase of ``length`` words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", _SLICE_BYTES):
            yield pa.RecordBatch.from_arrays([pa.array(_grams(part, length).codes.view(np.int64))], ["code"])

    return phrases.select("lang", F.col("phrase").alias("text")).mapInArrow(run, "code long")


def _extendable(relation: DataFrame, frequent: Broadcast, length: int) -> DataFrame:
    """The runs of two or more adjacent occurrences of frequent phrases of ``length`` words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", _SLICE_BYTES):
            found = _grams(part, length)
            starts = found.starts[passes(frequent.value, found.codes)]
            joined = (np.diff(starts) == 1) & (found.piece[starts[:-1]] == found.piece[starts[1:]])
            begins = np.flatnonzero(joined & ~np.concatenate([[False], joined[:-1]]))
            ends = np.flatnonzero(joined & ~np.concatenate([joined[1:], [False]])) + 1
            first, last = starts[begins], starts[ends] + length
            word = np.repeat(first - np.concatenate([[0], np.cumsum(last - first)[:-1]]), last - first)
            word += np.arange(len(word))
            # Each word is copied with the byte behind it, which becomes a space, or a newline after a run.
            data, offsets = _copy_spans(np.append(found.words.data, np.uint8(0)), found.words.starts[word],
                                        found.words.ends[word] + 1)
            data[offsets[1:] - 1] = 0x20
            data[offsets[np.cumsum(last - first)] - 1] = 0x0A
            rows = np.searchsorted(found.row[word], np.arange(part.num_rows + 1))
            texts = pa.RecordBatch.from_arrays([part.column("lang"), _strings(data, offsets[rows])], schema=_RUNS)
            yield texts.filter(pa.array(np.diff(rows) > 0))

    return relation.mapInArrow(run, "lang string, text string")


def _stored(df: DataFrame, name: str) -> DataFrame:
    folder = job_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.parquet(folder)


def frequent_phrases(docs: DataFrame, min_count: int = MIN_COUNT, longest: int = LONGEST,
                     filter_bits: int = FILTER_BITS) -> DataFrame:
    """Phrases of 1 to ``longest`` words that occur at least ``min_count`` times in a language.

    Returns ``lang``, ``phrase``, ``length`` and ``n``. A null phrase of length 0
    has the number of all words of its language.
    """
    relation = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    found = []
    for length in range(1, longest + 1):
        counts = _count_phrases(relation, length).where((F.col("n") >= min_count) | F.col("phrase").isNull())
        counts = _stored(counts, "phrase-counts")
        found.append(counts.select("lang", "phrase", F.when(F.col("phrase").isNull(), 0).otherwise(length).alias("length"), "n"))
        if length < longest:
            frequent = build_filter(_codes(counts.where("phrase is not null"), length), "code", filter_bits)
            relation = _stored(_extendable(relation, frequent, length), "phrase-runs")
    return reduce(DataFrame.union, found)


def _part(first: Column, count: Column) -> Column:
    return F.array_join(F.slice("words", first, count), " ")


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, longest: int = LONGEST, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together most.

    A phrase's score compares its occurrences ``a`` with those of its two parts
    (``l`` and ``r``) at the cut where that comparison is worst:
    ``floor(2000000 * a / (l + r))``. Phrases that mostly occur inside one longer
    frequent phrase are left out. ``n`` is the number of words in the language.

    Letters A-Z count as lower case; the marks ``. , ; : ! ?`` and line ends part
    phrases. A null text is empty, a null ``lang`` counts as ``und``; repeated rows
    count again, and other columns are ignored.
    """
    phrases = _stored(frequent_phrases(docs, min_count, longest), "phrases")
    known = phrases.where("length > 0")
    lookup = broadcast_if_small(known.select("lang", F.col("phrase").alias("part"), F.col("n").alias("part_n")))
    candidates = known.where("length > 1").select("lang", "phrase", F.col("n").alias("a"), "length",
                                                  F.split("phrase", " ").alias("words"))

    cut, rest = F.col("cut"), F.col("length") - F.col("cut")
    sides = (candidates.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("length") - 1)))
             .select("lang", "phrase", "a", "cut", F.posexplode(F.array(_part(F.lit(1), cut), _part(cut + 1, rest)))
                     .alias("side", "part"))
             .join(lookup, ["lang", "part"]))
    cuts = sides.groupBy("lang", "phrase", "a", "cut").agg(
        F.max(F.when(F.col("side") == 0, F.col("part_n"))).alias("l"),
        F.max(F.when(F.col("side") == 1, F.col("part_n"))).alias("r"))
    # Decimals, as the product can pass 64 bits.
    score = F.expr(f"cast(a as decimal(20, 0)) * {SCALE} div (cast(l as decimal(20, 0)) + r)")
    scored = (cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))

    inner = (candidates.where("length > 2").withColumn("size", F.explode(F.sequence(F.lit(2), F.col("length") - 1)))
             .withColumn("first", F.explode(F.sequence(F.lit(1), F.col("length") - F.col("size") + 1)))
             .groupBy("lang", _part(F.col("first"), F.col("size")).alias("phrase")).agg(F.max("a").alias("around")))
    kept = (scored.join(inner, ["lang", "phrase"], "left")
            .where(F.col("around").isNull() | (F.col("around") * 100 < F.col("a") * COVERED_PERCENT)).drop("around"))

    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    spread = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(_RANK_PARTS))).orderBy(*best)
    leading = kept.withColumn("rank", F.row_number().over(spread)).where(F.col("rank") <= top)
    ranked = leading.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long"))
    totals = phrases.where("length = 0").select("lang", "n")
    return (ranked.where(F.col("rank") <= top).join(broadcast_if_small(totals), "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest collocations of each language in the documents."""
    return collocations(read_table(spark, data_dir, "documents"))
