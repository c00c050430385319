"""Format conversations for training, with the spans a model should learn.

A template puts control strings around each turn. Texts may hold the same
strings, so the ``escape`` filter breaks them up with a backslash, and
``unescape`` restores every text exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerowx.llm.templates import compile_template

CONTROL = ("<s>", "</s>", "[INST]", "[TEXT]", "[/INST]")
TEMPLATE = (
    "{% for turn in turns %}"
    "{% if turn.role == 'assistant' %}<s>{% generation %}{{ turn.text | escape }}{% endgeneration %}</s>"
    "{% else %}[INST]{{ turn.role | escape }}[TEXT]{{ turn.text | escape }}[/INST]{% endif %}"
    "{% endfor %}")
PART_CHARS = 1_000_000

# A control string whose first character may be followed by backslashes.
_MAYBE_ESCAPED = re.compile("|".join(rf"{re.escape(c[0])}\\*{re.escape(c[1:])}" for c in CONTROL))
_TURN = re.compile(r"<s>(?P<said>.*?)</s>|\[INST\](?P<role>.*?)\[TEXT\](?P<text>.*?)\[/INST\]", re.S)


def escape(text: str | None) -> str:
    """Put one more backslash after the first character of each control string."""
    return _MAYBE_ESCAPED.sub(lambda m: f"{m[0][0]}\\{m[0][1:]}", text or "")


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return _MAYBE_ESCAPED.sub(lambda m: m[0][0] + m[0][1:].removeprefix("\\"), text)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(0, batch.num_rows, 1000):
            yield from batch.slice(i, 1000).to_pylist()


def format_conversations(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """Render each conversation of ``turns(conv_id, turn, role, text)``.

    Returns ``conv_id``, ``part``, ``text`` and ``learned``, the spans of the
    text (code points, end exclusive) inside generation marks. A conversation of
    more than ``PART_CHARS`` characters continues in further parts, cut between
    turns, so a task never holds more than a part. Turns come in order of
    ``turn``, then role and text; null roles and texts count as empty, repeated
    rows stay, and rows with a null ``conv_id`` form one conversation.
    """
    compile_template(template, {"escape": escape})  # a faulty template fails here, not in the tasks

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template, {"escape": escape})
        for conv_id, rows in groupby(_rows(batches), key=lambda r: r["conv_id"]):
            part, size, texts, spans = 0, 0, [], []
            for segment in render({"turns": rows}):
                if segment is None:
                    if size >= PART_CHARS:
                        yield _part(conv_id, part, texts, spans)
                        part, size, texts, spans = part + 1, 0, [], []
                    continue
                text, learned = segment
                if learned and text:
                    spans.append({"start": size, "end": size + len(text)})
                texts.append(text)
                size += len(text)
            yield _part(conv_id, part, texts, spans)

    order = ["conv_id", "turn", "role", "text"]
    return (turns.select(F.col("conv_id").cast("long"), "turn", "role", "text")
            .repartition("conv_id").sortWithinPartitions(*order)
            .mapInArrow(run, "conv_id long, part int, text string, learned array<struct<start:long,end:long>>"))


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def _part(conv_id: int | None, part: int, texts: list[str], spans: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([conv_id], pa.int64()), pa.array([part], pa.int32()), pa.array(["".join(texts)], pa.string()),
         pa.array([spans], _SPANS)], ["conv_id", "part", "text", "learned"])


def read_turns(text: str) -> Iterator[tuple[str, str]]:
    """Role and text of each turn in a text made with ``TEMPLATE``."""
    for match in _TURN.finditer(text):
        if match["said"] is not None:
            yield "assistant", unescape(match["said"])
        else:
            yield unescape(match["role"]), unescape(match["text"])


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What can be read back from each conversation that ``format_conversations`` returned.

    ``turns_sha256`` covers role, newline, text and newline of every turn, and
    ``loss_sha256`` the learned texts, both unescaped. The input must come
    straight from ``format_conversations``, whose tasks hold a conversation's
    parts in order.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for conv_id, parts in groupby(rows, key=lambda r: r["conv_id"]):
            n_turns = loss_chars = chars = 0
            turns, loss = hashlib.sha256(), hashlib.sha256()
            for part in parts:
                chars += len(part["text"])
                for role, text in read_turns(part["text"]):
                    n_turns += 1
                    turns.update(f"{role}\n{text}\n".encode())
                for span in part["learned"]:
                    text = unescape(part["text"][span["start"]:span["end"]])
                    loss_chars += len(text)
                    loss.update(text.encode())
            yield pa.RecordBatch.from_pylist([{
                "conv_id": conv_id, "n_turns": n_turns, "turns_sha256": turns.hexdigest(), "loss_chars": loss_chars,
                "loss_sha256": loss.hexdigest(), "formatted_chars": chars}], schema=_DIGESTS)

    return formatted.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                     "loss_sha256 string, formatted_chars long")


_DIGESTS = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                      ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
