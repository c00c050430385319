"""Collocations against a count of every phrase in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

from aerowx.llm.collocations import collocations, frequent_phrases

SCHEMA = "doc_id long, text string, lang string, phrase string, n int"


def expected(rows: list[tuple], min_count: int, top: int) -> list[tuple]:
    counts, totals, out = {}, Counter(), []
    for _, text, lang, *_ in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            own = counts.setdefault(lang or "und", Counter())
            own.update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    for lang, own in counts.items():
        frequent = {p: a for p, a in own.items() if len(p) > 1 and a >= min_count}
        inside = {p[i:i + k] for p, b in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                  if 100 * b >= 80 * own[p[i:i + k]]}
        scored = []
        for phrase, a in frequent.items():
            if phrase not in inside:
                score, k = min((2_000_000 * a // (own[phrase[:k]] + own[phrase[k:]]), k) for k in range(1, len(phrase)))
                scored.append((-score, -a, " ".join(phrase).encode(), own[phrase[:k]], own[phrase[k:]]))
        out += [(lang, rank, p.decode(), -a, left, right, totals[lang], -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def documents() -> list[tuple]:
    rng = random.Random(5)
    words = ["the", "old", "mill", "The", "River", "É", "ß", "mill-race", "a b", "no", "no", "\U0001f30a"]
    gaps = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n", " ! "]
    texts = ["".join(w for _ in range(n) for w in (rng.choice(words), rng.choice(gaps))) for n in [200] * 30 + [9000]]
    texts += ["north by north west"] * 25 + ["by north west"] * 3 + ["no no no no no no"] * 9 + ["", None, " \t", "..!", "one"]
    return [(i % 40, t, ["en", "fr", None, "und"][i % 4], "x", 1) for i, t in enumerate(texts)]


def test_phrases_scores_and_ranks(spark):
    rows = documents()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    for min_count, top in [(6, 2000), (3, 10)]:
        got = sorted(map(tuple, collocations(docs, min_count=min_count, top=top).collect()))
        assert got and got == expected(rows, min_count, top)


def test_a_crowded_filter_changes_nothing(spark):
    rows = documents()
    docs = spark.createDataFrame(rows, SCHEMA)
    few_bits = frequent_phrases(docs, 5, filter_bits=8).exceptAll(frequent_phrases(docs, 5))
    assert few_bits.count() == 0


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).collect() == []
