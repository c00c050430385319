"""A prefix trie of conversations: which openings they share, and what sharing saves.

Equal conversations are collapsed into one weighted sequence with the list of
conversations that end there. Sequences that are a proper prefix of another one
are dropped by an anti-join; the rest are the leaves. All figures of the trie's
nodes are then sums over the weighted prefixes of the sequences.

A turn takes part as a digest of its role and text, so texts are read once and
never shuffled. A conversation's turns pass through one task in order, which
keeps nothing but the digest of the turns so far.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerowx.session import job_folder

_ROOT = b""
_ROWS_AT_ONCE = 20_000
_IDS_AT_ONCE = 50_000

_PREFIXES = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("node", pa.binary()),
                       ("parent", pa.binary()), ("words", pa.int64())])
_ID_LISTS = pa.schema([("node", pa.binary()), ("first_id", pa.int64()), ("ids", pa.string())])
_DIGESTS = pa.schema([("node", pa.binary()), ("ends_sha256", pa.string())])


@dataclass
class Trie:
    """``nodes``, one row each, and ``ends``: the ``node`` at which each ``conv_id`` ends."""

    nodes: DataFrame
    ends: DataFrame


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))


def _batches(rows: Iterable[tuple], schema: pa.Schema, size: int = _ROWS_AT_ONCE) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while part := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)


def _stored(df: DataFrame, name: str) -> DataFrame:
    folder = job_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def _prefixes(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """The first 0, 1, 2, ... turns of every conversation, by digest (``node``; ``parent`` has one turn fewer)."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", role.alias("role"),
        # The length of the role tells where the text begins.
        F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))).alias("said"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    if conversations is not None:
        rows = rows.unionByName(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")),
                                allowMissingColumns=True)

    def chain(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, own in groupby(rows, key=lambda row: row[0]):
            depth, node = 0, _ROOT
            yield conv_id, depth, node, None, 0
            for _, said, words in own:
                if said is not None:
                    parent, depth = node, depth + 1
                    node = hashlib.blake2b(parent + said, digest_size=16).digest()
                    yield conv_id, depth, node, parent, words

    # By a hash of the id: above a union, Spark 4.1 can take an exchange by the id itself for done and skip it.
    return (rows.repartition(F.xxhash64("conv_id")).sortWithinPartitions("conv_id", "turn", "role", "said")
            .select("conv_id", "said", "words")
            .mapInArrow(lambda batches: _batches(chain(_rows(batches)), _PREFIXES),
                        "conv_id long, depth long, node binary, parent binary, words long"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie of all conversations in ``turns(conv_id, turn, role, text)``.

    A node stands for a distinct sequence of first turns; its members are the
    conversations that start with it. ``nodes`` has ``node`` (a digest), ``depth``
    (turns; the root has 0), ``conv_id`` (the least member), ``parent_conv_id``
    (null for the root), ``n_convs`` (members), ``n_children``, ``n_leaves``
    (childless nodes below it or itself) and ``saved_tokens``: the words that need
    not be processed again if each node below it, itself included, is processed
    once instead of once for each member.

    Turns count in the order of ``turn``, nulls first, then of role; a null role
    or text is empty. Repeated rows are repeated turns. Rows without ``conv_id``
    are left out. ``conversations(conv_id)`` may name further conversations, which
    have no turns and are members of the root. Without any conversation there are
    no nodes. Other columns are ignored.
    """
    prefixes = _stored(_prefixes(turns, conversations), "trie-prefixes")
    ends = prefixes.groupBy("conv_id").agg(F.max(F.struct("depth", "node")).alias("end")).select("conv_id", "end.*")
    sequences = _stored(ends.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("weight"),
                                                 F.first("depth").alias("length")), "trie-sequences")
    steps = prefixes.join(sequences.select("conv_id", "weight", "length"), "conv_id")
    inner = steps.where("depth < length").select("node").distinct()
    leaves = sequences.join(inner, "node", "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    steps = _stored(steps.join(leaves, "conv_id", "left"), "trie-steps")
    nodes = _stored(steps.groupBy("node").agg(
        F.first("depth").alias("depth"), F.first("parent").alias("parent"), F.first("words").alias("words"),
        F.min("conv_id").alias("conv_id"), F.sum("weight").alias("n_convs"),
        F.coalesce(F.sum("leaf"), F.lit(0)).alias("n_leaves")), "trie-nodes")

    # Words of all members' turns from a node on, less each node's words once, on the path of its least member.
    terms = (steps.select("conv_id", "depth", "node", (F.col("weight") * F.col("words")).alias("saved"))
             .union(nodes.select("conv_id", "depth", F.lit(None).cast("binary"), -F.col("words"))))
    onwards = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    saved = (terms.withColumn("saved", F.sum("saved").over(onwards)).where("node is not null")
             .groupBy("node").agg(F.sum("saved").alias("saved_tokens")))

    children = nodes.where("parent is not null").groupBy("parent").agg(F.count("*").alias("n_children"))
    children = _stored(nodes.join(children.withColumnRenamed("parent", "node"), "node")
                       .select("node", "conv_id", "n_children"), "trie-parents")
    # Stored parents let adaptive execution split the many children of one node over tasks.
    parents = children.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    table = (nodes.join(parents, "parent", "left").join(saved, "node")
             .join(children.select("node", "n_children"), "node", "left")
             .select("node", "conv_id", "depth", "parent_conv_id", "n_convs",
                     F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", "saved_tokens"))
    return Trie(table, ends.select("node", "conv_id"))


def end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 (``ends_sha256``) of the comma-joined ``conv_id`` values of each ``node``, in ascending order.

    Ids are first joined to long strings wherever they lie in order, so a node
    at which a third of all conversations end is not sorted by one task.
    """

    def join_ids(rows: Iterator[tuple]) -> Iterator[tuple]:
        for node, own in groupby(rows, key=lambda row: row[0]):
            while ids := [row[1] for row in islice(own, _IDS_AT_ONCE)]:
                yield node, ids[0], ",".join(map(str, ids))

    def digest(rows: Iterator[tuple]) -> Iterator[tuple]:
        for node, lists in groupby(rows, key=lambda row: row[0]):
            total, comma = hashlib.sha256(), b""
            for _, _, ids in lists:
                total.update(comma + ids.encode())
                comma = b","
            yield node, total.hexdigest()

    lists = (ends.select("node", "conv_id").repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
             .mapInArrow(lambda batches: _batches(join_ids(_rows(batches)), _ID_LISTS, 1),
                         "node binary, first_id long, ids string"))
    return (lists.repartition("node").sortWithinPartitions("node", "first_id")
            .mapInArrow(lambda batches: _batches(digest(_rows(batches)), _DIGESTS), "node binary, ends_sha256 string"))


def trie_table(trie: Trie) -> DataFrame:
    """The nodes of a trie with a digest of the conversations that end at each of them."""
    digests = trie.nodes.join(end_digests(trie.ends), "node", "left")
    nothing = hashlib.sha256().hexdigest()
    return digests.withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(nothing))).drop("node")
