"""The conversation trie against one built in plain Python."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from aerowx.llm import prefix_trie
from aerowx.llm.prefix_trie import conversation_trie, trie_table

SCHEMA = "conv_id long, turn long, role string, text string, node string, depth int"

# Chat turns made up for the tests: shared openings, copies, a proper prefix, null values and a repeated row.
TURNS = {
    1: [("user", "good day to you"), ("assistant", "hello there"), ("user", "what is rain")],
    2: [("user", "good day to you"), ("assistant", "hello there")],
    3: [("user", "good day to you"), ("assistant", "hello there"), ("user", "what is rain")],
    4: [("user", "good day to you"), ("assistant", None), ("user", "what is rain")],
    5: [(None, None), ("user", "a"), ("user", "a")],
    6: [("", "")],
    9: [("u", "ser:x")], 10: [("user", ":x")],
    -2: [("user", "good day to you"), ("assistant", "hello there"), ("user", "snow"), ("user", "a  b\tc d")],
}


def expected(turns: dict[int, list[tuple]]) -> set[tuple]:
    said = {c: tuple((r or "", t or "") for r, t in own) for c, own in turns.items()}
    members = defaultdict(list)
    for conv_id, own in said.items():
        for depth in range(len(own) + 1):
            members[own[:depth]].append(conv_id)
    children = defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    rows = set()
    for node, convs in members.items():
        below = [other for other in members if other[:len(node)] == node]
        words = {o: len(o[-1][1].replace("\t", " ").split(" ")) - o[-1][1].count("  ") if o and o[-1][1] else 0 for o in below}
        ends = ",".join(str(c) for c in sorted(convs) if said[c] == node)
        rows.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), children[node],
                  sum(children[o] == 0 for o in below), sum((len(members[o]) - 1) * words[o] for o in below),
                  hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def table(trie) -> set[tuple]:
    rows = trie_table(trie).select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                                   "saved_tokens", "ends_sha256").collect()
    assert len(rows) == len(set(rows))
    return set(map(tuple, rows))


def frame(spark, turns: dict[int, list[tuple]]):
    rows = [(c, i if i else None, r, t, "x", 1) for c, own in turns.items() for i, (r, t) in enumerate(own)]
    rows.append((None, 1, "user", "belongs to no conversation", "x", 1))
    return spark.createDataFrame(rows, SCHEMA)


def test_nodes_equal_those_of_a_plain_trie(spark):
    assert table(conversation_trie(frame(spark, TURNS))) == expected(TURNS)


def test_conversations_without_turns_are_members_of_the_root(spark):
    ids = spark.createDataFrame([(7,), (8,), (1,), (-3,), (None,)], "conv_id long")
    assert table(conversation_trie(frame(spark, TURNS), ids)) == expected(TURNS | {7: [], 8: [], -3: []})
    none = frame(spark, {}).where("conv_id is not null")
    assert table(conversation_trie(none, ids)) == expected({7: [], 8: [], 1: [], -3: []})
    assert table(conversation_trie(none)) == set()


def test_many_copies_are_listed_in_parts(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "_IDS_AT_ONCE", 7)
    copies = {i: [("user", "one"), ("assistant", "two")] for i in range(95, 130)}
    assert table(conversation_trie(frame(spark, copies))) == expected(copies)


def test_one_long_conversation(spark):
    long = {1: [("user", f"turn {i}") for i in range(3000)], 2: [("user", "turn 0")]}
    trie = conversation_trie(frame(spark, long)).nodes
    assert trie.count() == 3001
    assert trie.where("depth = 0").select("n_convs", "n_leaves", "saved_tokens").first() == (2, 1, 2)
