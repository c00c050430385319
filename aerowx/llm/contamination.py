"""Find benchmark items inside documents, also slightly changed ones.

Each document is searched with windows as long as an item. A window's SimHash is
looked up among those of the items of that length: fingerprints are cut into
four blocks, and two that differ in few bits must nearly agree in some block, so
a look-up by block value misses none within the radius. Candidates are verified
by the exact weighted similarity of their shingles.

An item is similar enough only if the window has most of its shingles, so
fingerprints are computed only where shingles of the benchmark lie that densely,
and once for windows with the same shingles. Windows are taken in slices, which
bounds the memory of a task whatever a text repeats.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerowx.llm.words import hash_grams, hash_words, mix, split_words, text_slices
from aerowx.sources.tables import read_table

SHINGLE = 5
SIMILARITY = 0.8
RADIUS = 19
ITEMS_AT_ONCE = 10_000
ITEM_BYTES_AT_ONCE = 32_000_000

_BLOCKS = 4
_BLOCK_RADIUS = RADIUS // _BLOCKS
_STARTS_AT_ONCE = 1 << 15
_LOOKUPS_AT_ONCE = 1 << 22

# Letters in lower case; ASCII marks part words.
_PLAIN = np.array([b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)], np.uint8)


def _fingerprints(shingles: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """SimHashes of the runs of ``size`` shingles at ``starts``."""
    bits = np.unpackbits(shingles.view(np.uint8).reshape(-1, 8), axis=1)
    sums = np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(bits, axis=0, dtype=np.int32)])
    return np.packbits(2 * (sums[starts + size] - sums[starts]) > size, axis=1).view(np.uint64)[:, 0]


def weighted_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of two bags of shingles, each weighted by how often it occurs."""
    values, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    left = np.bincount(place[:len(a)], minlength=len(values))
    right = np.bincount(place[len(a):], minlength=len(values))
    return float(np.minimum(left, right).sum() / max(1, np.maximum(left, right).sum()))


class FingerprintIndex:
    """Fingerprints of equally long items, to be looked up by any block of their bits."""

    def __init__(self, prints: np.ndarray):
        self.prints = prints
        self.blocks = []
        for values in prints.view(np.uint16).reshape(-1, _BLOCKS).T:
            distinct, counts = np.unique(values, return_counts=True)
            self.blocks.append((distinct, np.argsort(values, kind="stable"), np.cumsum(counts) - counts, counts))

    def near(self, prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of the given fingerprints and items that differ in at most ``RADIUS`` bits, in slices.

        At most ``RADIUS`` differing bits leave a block with a quarter of them or fewer.
        """
        rows = max(1, _LOOKUPS_AT_ONCE // len(self.prints))
        for begin in range(0, len(prints), rows):
            part = prints[begin:begin + rows]
            pairs = []
            for values, (distinct, order, first, counts) in zip(part.view(np.uint16).reshape(-1, _BLOCKS).T, self.blocks):
                window, place = np.nonzero(np.bitwise_count(values[:, None] ^ distinct) <= _BLOCK_RADIUS)
                sizes = counts[place]
                within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                window, item = np.repeat(window, sizes), order[np.repeat(first[place], sizes) + within]
                close = np.bitwise_count(part[window] ^ self.prints[item]) <= RADIUS
                pairs.append(window[close] * len(self.prints) + item[close])
            found = np.unique(np.concatenate(pairs))
            yield begin + found // len(self.prints), found % len(self.prints)


class ItemIndex:
    """Benchmark items as bags of shingles of one length."""

    def __init__(self, shingle: int, items: list[tuple[int, np.ndarray]]):
        self.shingle = shingle
        self.items: dict[int, list[tuple]] = defaultdict(list)
        for item_id, own in items:
            self.items[len(own)].append((item_id, own))
        self.prints = {size: FingerprintIndex(np.concatenate([_fingerprints(s, np.zeros(1, int), size) for _, s in own]))
                       for size, own in self.items.items()}
        self.shingles = np.unique(np.concatenate([own for _, own in items]))

    def _windows(self, shingles: np.ndarray, starts: np.ndarray, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Starts and fingerprints of the runs of ``size`` shingles at ``starts``, the first of each bag, in slices."""
        sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(shingles), dtype=np.uint64)])
        _, first = np.unique(sums[starts + size] - sums[starts], return_index=True)
        starts = starts[np.sort(first)]
        for begin in range(0, len(shingles), _STARTS_AT_ONCE):
            own = starts[slice(*np.searchsorted(starts, [begin, begin + _STARTS_AT_ONCE]))]
            if len(own):
                yield own, _fingerprints(shingles[own[0]:own[-1] + size], own - own[0], size)

    def search(self, shingles: np.ndarray, known: np.ndarray) -> dict:
        """The best match of each item: ``{item_id: (similarity, first word, words)}``.

        ``known`` marks the shingles that the benchmark has.
        """
        found: dict = {}
        counts = np.concatenate([[0], np.cumsum(known)])
        for size, items in self.items.items():
            own = min(size, len(shingles))
            dense = np.flatnonzero(counts[own:] - counts[:len(counts) - own] >= SIMILARITY * size)
            if not len(dense):
                continue
            for starts, prints in self._windows(shingles, dense, own):
                for windows, matches in self.prints[size].near(prints):
                    for begin, match in zip(starts[windows], matches):
                        item_id, wanted = items[match]
                        similarity = weighted_similarity(shingles[begin:begin + own], wanted)
                        if similarity >= SIMILARITY and similarity > found.get(item_id, (0,))[0]:
                            found[item_id] = similarity, int(begin), own + self.shingle - 1
        return found

    def search_words(self, hashes: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, dict]]:
        """Row and matches of each text that has any; ``bounds`` are the texts' first words."""
        if len(hashes) < self.shingle:
            return
        shingles = hash_grams(hashes, self.shingle)
        place = np.searchsorted(self.shingles, shingles)
        known = self.shingles[np.minimum(place, len(self.shingles) - 1)] == shingles
        totals = np.concatenate([[0], np.cumsum(known)])
        last = np.minimum(np.maximum(bounds[1:] - self.shingle + 1, bounds[:-1]), len(shingles))
        first = np.minimum(bounds[:-1], last)
        for row in np.flatnonzero(totals[last] - totals[first] >= SIMILARITY * min(self.items)):
            own = slice(first[row], last[row])
            if found := self.search(shingles[own], known[own]):
                yield int(row), found


class BenchmarkIndex:
    """Benchmark items, apart by shingle length: an item of fewer than five words is one shingle."""

    def __init__(self, item_ids: list, texts: pa.LargeStringArray):
        words = split_words(texts, _PLAIN)
        hashes = hash_words(words)
        items = defaultdict(list)
        for item_id, begin, end in zip(item_ids, words.first, words.first[1:]):
            if begin < end:
                shingle = min(SHINGLE, int(end - begin))
                items[shingle].append((item_id, hash_grams(hashes[begin:end], shingle)))
        self.parts = [ItemIndex(shingle, own) for shingle, own in items.items()]

    def search_texts(self, part: pa.RecordBatch) -> Iterator[tuple[int, dict]]:
        """Row and matches of each text that has any; a row comes once for each shingle length."""
        words = split_words(part.column("text"), _PLAIN)
        hashes = hash_words(words)
        for index in self.parts:
            yield from index.search_words(hashes, words.first)


def benchmark_indexes(items: DataFrame, at_once: int = ITEMS_AT_ONCE) -> Iterator[BenchmarkIndex]:
    """Indexes over all items of ``items(item_id, text)``, about ``at_once`` in each.

    That bounds what the driver and a broadcast hold, as does a bound on the bytes
    of their texts; a larger benchmark takes more passes over the documents. Texts
    without words are left out.
    """
    size = items.agg(F.count("*").alias("rows"), F.sum(F.octet_length("text")).alias("bytes")).first()
    parts = max(1, -(-size["rows"] // at_once), -(-(size["bytes"] or 0) // ITEM_BYTES_AT_ONCE))
    for part in range(parts):
        rows = (items.where("text is not null").where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
                .select("item_id", "text").toArrow())
        texts = rows.column("text").cast(pa.large_string()).combine_chunks()
        yield BenchmarkIndex(rows.column("item_id").to_pylist(), texts)


def find_contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Benchmark items that documents contain, with the most similar place of each.

    Returns ``doc_id``, ``item_id``, ``similarity``, ``start`` and ``n_words``
    (counted in words without marks). Case and marks do not matter. Null texts
    contain nothing; repeated rows each give their matches.
    """
    spark, found = docs.sparkSession, None
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    for index in benchmark_indexes(items.select(F.col("item_id").cast("long"), "text")):
        shipped = spark.sparkContext.broadcast(index)

        def run(batches: Iterator[pa.RecordBatch], shipped=shipped) -> Iterator[pa.RecordBatch]:
            for part in text_slices(batches, "text"):
                doc_ids = part.column("doc_id")
                rows = [{"doc_id": doc_ids[row].as_py(), "item_id": item, "similarity": s, "start": b, "n_words": n}
                        for row, matches in shipped.value.search_texts(part) for item, (s, b, n) in matches.items()]
                yield pa.RecordBatch.from_pylist(rows, schema=_MATCHES)

        matches = docs.mapInArrow(run, "doc_id long, item_id long, similarity double, start long, n_words long")
        found = matches if found is None else found.union(matches)
    return found


_MATCHES = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("similarity", pa.float64()),
                      ("start", pa.int64()), ("n_words", pa.int64())])


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs``, unchanged, whose text contains no benchmark item."""
    for index in benchmark_indexes(items):
        shipped = docs.sparkSession.sparkContext.broadcast(index)

        def run(batches: Iterator[pa.RecordBatch], shipped=shipped) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean, before = np.ones(batch.num_rows, bool), 0
                for part in text_slices(iter([batch]), "text"):
                    clean[[before + row for row, _ in shipped.value.search_texts(part)]] = False
                    before += part.num_rows
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document contains."""
    return find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
