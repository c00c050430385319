"""Near-duplicate documents by SimHash, compared exactly in tiles.

Every document gets a 64-bit majority fingerprint of its word shingles. Equal
fingerprints are grouped first, so a text copied a million times is compared
once. The distinct fingerprints are then cut into tiles of equal population
counts (one count for each 16-bit part): the counts of two fingerprints differ by
at most as many bits as the fingerprints do, so only tile pairs whose counts lie
within the radius are compared, by exclusive-or and bit counts. Large tables count
the bits of smaller parts, which makes more and finer tiles: what a fingerprint is
compared with then grows much slower than the table. Any parts give the same links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerowx.llm.components import connected_components
from aerowx.llm.words import text_slices
from aerowx.operators.joins import broadcast_if_small
from aerowx.session import checkpoint_root
from aerowx.sources.tables import read_table

HASH_SEED = 42
TILE_ROWS = 4096
# Distinct fingerprints above which bits are counted in this many parts.
PARTS = ((0, 4), (16_000_000, 8))
_SHINGLES_AT_ONCE = 100_000
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
# One byte lane for each bit of a byte: lane i holds bit i, so lanes add up to bit counts.
_LANES = np.array([sum((b >> i & 1) << 8 * i for i in range(8)) for b in range(256)], np.uint64)


def _bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of the hashes have each of the 64 bits set."""
    blocks = np.arange(0, len(hashes), 255)
    lanes = _LANES[hashes.view(np.uint8).reshape(-1, 8)]
    sums = np.add.reduceat(lanes, blocks, axis=0)
    return sums.view(np.uint8).reshape(len(blocks), 64).sum(axis=0, dtype=np.int64)


def simhash(text: str, shingle: int = 3) -> int:
    """The majority fingerprint of a text's word shingles, repeats included.

    Letters A-Z count as lower case. A text with fewer words than a shingle has
    one shingle of all its words; a text without words has fingerprint 0.
    """
    words = text.encode("utf-8", "replace").translate(_LOWER).split()
    if not words:
        return 0
    ends = np.cumsum([len(w) + 1 for w in words]).tolist()
    starts = [0, *ends[:-1]]
    joined = b" ".join(words)
    shingle = min(shingle, len(words))
    n, digest = len(words) - shingle + 1, xxhash.xxh64_intdigest
    counts = np.zeros(64, np.int64)
    for i in range(0, n, _SHINGLES_AT_ONCE):
        j = min(n, i + _SHINGLES_AT_ONCE)
        spans = zip(starts[i:j], ends[i + shingle - 1:j + shingle - 1])
        counts += _bit_counts(np.fromiter(
            (digest(joined[a:b - 1], HASH_SEED) for a, b in spans), np.uint64, j - i))
    return int(np.packbits(2 * counts > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and its text's ``fingerprint`` (signed long); a null text counts as empty.

    ``version``, a hash of the text, tells apart several texts of one id.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            bits = np.array([simhash(t, shingle) for t in part.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("version"), pa.array(bits.view(np.int64))],
                ["doc_id", "version", "fingerprint"])

    return (docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("version"))
            .mapInArrow(run, "doc_id long, version long, fingerprint long"))


def _part_counts(column: str, parts: int) -> Column:
    """The population counts of a fingerprint's equal parts as one number, base 32."""
    bits = 64 // parts
    counts = [F.bit_count(F.shiftrightunsigned(column, bits * i).bitwiseAND(F.lit((1 << bits) - 1))) for i in range(parts)]
    return sum((c.cast("long") * 32 ** i for i, c in enumerate(counts)), F.lit(0).cast("long"))


def _offsets(radius: int, parts: int) -> list[int]:
    """Differences between the keys of tiles to compare, one of each opposite pair."""
    steps = [(radius, 0)]  # what is left of the radius, and the key's difference so far
    for i in range(parts):
        steps = [(left - abs(d), key + d * 32 ** i) for left, key in steps for d in range(-left, left + 1)]
    return sorted({key for _, key in steps if key >= 0})


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same nodes as the given ones, one for each node but the least."""
    nodes, index = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = index[:len(a)], index[len(a):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        for side in (left, right):
            np.minimum.at(new, side, low)
            np.minimum.at(new, root[side], low)
        new = new[new]
        if (new == root).all():
            break
        root = new
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def _close_pairs(a: np.ndarray, b: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of ``a`` and ``b`` that differ in at most ``radius`` bits."""
    left, right = [], []
    # Of a signed number, numpy counts the bits of the absolute value.
    p, q = a.view(np.uint64), b.view(np.uint64)
    for i in range(0, len(a), rows := max(1, 1_000_000 // len(b))):
        x, y = np.nonzero(np.bitwise_count(p[i:i + rows, None] ^ q[None, :]) <= radius)
        left.append(a[i + x])
        right.append(b[y])
    return np.concatenate(left), np.concatenate(right)


def fingerprint_links(prints: DataFrame, radius: int, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints at ``radius`` or fewer differing bits.

    ``prints`` holds distinct, non-null fingerprints. Each compared tile pair
    returns a spanning forest of its close pairs, so a dense cluster gives as
    many links as it has members, not as many as it has pairs.
    """
    n = prints.count()
    parts = next(parts for least, parts in reversed(PARTS) if n >= least)
    keyed = prints.select("fingerprint", _part_counts("fingerprint", parts).alias("key"))
    # A crowded key is dealt over several tiles; the others need no entry.
    sizes = (keyed.groupBy("key").agg(F.ceil(F.count("*") / tile_rows).cast("int").alias("parts")).where("parts > 1"))
    tiles = (keyed.join(broadcast_if_small(sizes), "key", "left").fillna(1, "parts")
             .groupBy("key", F.pmod(F.xxhash64("fingerprint"), "parts").cast("int").alias("part"))
             .agg(F.collect_list("fingerprint").alias("members"))
             .select(F.struct("key", "part").alias("tile"), "members").checkpoint())
    names = tiles.select("tile")
    near = (names.select(F.col("tile").alias("left"), F.explode(F.array(*[F.lit(o).cast('long') for o in _offsets(radius, parts)])).alias("step"))
            .withColumn("key", F.col("left.key") + F.col("step"))
            .join(names.select(F.col("tile").alias("right"), F.col("tile.key").alias("key")), "key")
            .where("step > 0 or left.part <= right.part"))
    pairs = (near.select("left", "right")
             .join(tiles.select(F.col("tile").alias("left"), F.col("members").alias("a")), "left")
             .join(tiles.select(F.col("tile").alias("right"), F.col("members").alias("b")), "right"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(np.zeros(0, np.int64),) * 2]
            for a, b in zip(batch.column("a"), batch.column("b")):
                x, y = _close_pairs(a.values.to_numpy(), b.values.to_numpy(), radius)
                apart = x != y
                if apart.any():
                    found.append(_forest(x[apart], y[apart]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["a", "b"])

    return pairs.select("a", "b").mapInArrow(run, "a long, b long")


def _grouped(docs: DataFrame, shingle: int, radius: int) -> DataFrame:
    """The fingerprints of ``docs`` with ``root``, the least fingerprint of their group."""
    checkpoint_root(docs.sparkSession)
    prints = fingerprints(docs, shingle).checkpoint()
    distinct = prints.select("fingerprint").distinct().checkpoint()
    roots = connected_components(fingerprint_links(distinct, radius)).withColumnRenamed("node", "fingerprint")
    return prints.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """Each document's ``fingerprint`` and ``component_id``, the least ``doc_id`` of its group.

    Documents belong together if a chain of fingerprints, each at most
    ``radius`` bits from the next, joins them. Texts without words share
    fingerprint 0. One row comes back for each input row, repeated and null ids
    included; a group in which every id is null has a null ``component_id``.
    Only ``doc_id`` and ``text`` are read.
    """
    grouped = _grouped(docs, shingle, radius)
    least = grouped.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(least, "root").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, all columns unchanged.

    The row with the least ``doc_id`` stays; rows without an id give way to rows
    with one.
    """
    first = (_grouped(docs, shingle, radius).groupBy("root")
             .agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "version")).alias("first"))
             .select(F.col("first.doc_id").alias("first_id"), F.col("first.version").alias("first_version")))
    stays = (F.xxhash64(docs["text"]) == first["first_version"]) & docs["doc_id"].eqNullSafe(first["first_id"])
    return docs.join(first, stays, "left_semi").dropDuplicates(["doc_id", "text"])


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint (hexadecimal) and near-duplicate group of every document."""
    groups = near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         "component_id")
