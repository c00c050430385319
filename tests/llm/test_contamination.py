"""Benchmark items in documents: recall against all windows, short items, long repetitive texts."""

from __future__ import annotations

import random
import resource
from collections import Counter

import numpy as np
import pyarrow as pa

from aerowx.llm import contamination
from aerowx.llm.contamination import BenchmarkIndex, FingerprintIndex, drop_contaminated, find_contamination

WORDS = [f"{a}{b}" for a in "river stone mill hill sea green old past".split() for b in ["", "s", "ed", "ing", "er"]]


def bag(words: list[str]) -> Counter:
    size = min(5, len(words))
    return Counter(tuple(words[i:i + size]) for i in range(len(words) - size + 1))


def similarity(a: Counter, b: Counter) -> float:
    return sum((a & b).values()) / max(1, sum((a | b).values()))


def changed(rng: random.Random, words: list[str], edits: int) -> list[str]:
    words = list(words)
    for _ in range(edits):
        place = rng.randrange(len(words))
        words[place:place + rng.choice([0, 1, 1])] = rng.choice([[], ["other"], ["quite", "other"]])
    return words


def test_all_windows_that_are_similar_enough_are_found():
    rng = random.Random(11)
    items = [[rng.choice(WORDS) for _ in range(rng.choice([12, 30, 30, 80, 200]))] for _ in range(60)]
    texts = [[*(rng.choice(WORDS) for _ in range(20)), *changed(rng, rng.choice(items), rng.randrange(6)),
              *(rng.choice(WORDS) for _ in range(20))] for _ in range(500)]
    index = BenchmarkIndex(list(range(len(items))), pa.array([" ".join(i) for i in items], pa.large_string()))
    part = pa.RecordBatch.from_arrays([pa.array([" ".join(t) for t in texts], pa.large_string())], ["text"])
    found = {(row, item) for row, matches in index.search_texts(part) for item in matches}
    # Without a common shingle, no window is similar.
    wanted = {(row, i) for row, text in enumerate(texts) for i, item in enumerate(items)
              if bag(text) & bag(item) and any(similarity(bag(text[b:b + len(item)]), bag(item)) >= 0.8
                     for b in range(max(1, len(text) - len(item) + 1)))}
    assert len(wanted) > 120 and found <= wanted
    assert len(found) >= 0.99 * len(wanted)


def test_blocks_miss_no_fingerprint_within_the_radius():
    rng = np.random.default_rng(3)
    items = rng.integers(0, 2**64, 500, dtype=np.uint64)
    flips = np.array([sum(1 << int(b) for b in rng.choice(64, n % 25, replace=False)) for n in range(500)], np.uint64)
    prints = items ^ flips
    found = {pair for w, i in FingerprintIndex(items).near(prints) for pair in zip(w.tolist(), i.tolist())}
    near = np.bitwise_count(prints[:, None] ^ items[None, :]) <= contamination.RADIUS
    assert found == set(zip(*(x.tolist() for x in np.nonzero(near))))


def test_items_of_a_few_words_are_found(spark):
    items = spark.createDataFrame([(1, "Forty-two!"), (2, "the old mill"), (3, "--"), (4, ""), (5, None), (6, "No")],
                                  "item_id long, text string")
    docs = spark.createDataFrame([(1, "The old mill."), (2, "to the OLD mill, then"), (3, "the old green mill"), (4, "forty two"),
                                  (5, None), (6, ""), (7, "no")], "doc_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in find_contamination(docs, items).collect()}
    assert found == {(1, 2), (2, 2), (4, 1), (7, 6)}
    assert {r["doc_id"] for r in drop_contaminated(docs, items).collect()} == {3, 5, 6}


def test_a_long_text_that_repeats_an_item_needs_little_memory():
    rng = random.Random(7)
    items = [" ".join(rng.choice(WORDS) for _ in range(40)) for _ in range(2000)]
    index = BenchmarkIndex(list(range(len(items))), pa.array(items, pa.large_string()))
    texts = [" ".join([items[5]] * 4000), " ".join(rng.choices(items, k=400))]
    part = pa.RecordBatch.from_arrays([pa.array(texts, pa.large_string())], ["text"])
    before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
    found = dict(index.search_texts(part))
    assert set(found[0]) == {5} and len(found[1]) > 300
    assert resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before < 500_000
