"""Find secrets in texts by patterns and by a linear-chain conditional random field.

Patterns find assignments to telling names, access keys and long hexadecimal
runs. The random field learns from what they find how secrets look and where
they stand, tags every word as begin, inside or outside of a secret, and so adds
secrets that no pattern describes. So that it doesn't just repeat the patterns, it
also sees each match without the names nearby, and without the length and
alphabet that the patterns ask for.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerowx.llm.words import Words, owners, split_words, text_slices
from aerowx.session import checkpoint_root
from aerowx.sources.tables import read_table

KINDS = ("assign", "access", "hex", "tagged")
MASK = "[SECRET]"
SAMPLE_DOCUMENTS = 4000
SAMPLE_WINDOWS = 8_000
REACH = 5

_NAMES = "password|passwd|secret|token|api_?key"
_ASSIGN = re.compile(rf"""({_NAMES})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_NAME = re.compile(_NAMES.encode(), re.I)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_HEX_RUN = 16

FEATURES = ["any", "chars_4", "chars_8", "chars_12", "chars_16", "chars_24", "chars_40", "hexadecimal", "digit",
            "digits_6", "letters_and_digits", "mixed_case", "sign_only", "name", "name_1_before", "name_2_before",
            "code_before", "code_after", "name_in_text", "many_signs_in_text", "turns_4", "turns_7", "joined_parts"]
OUTSIDE, BEGIN, INSIDE = range(3)


def _bits(*names: str) -> np.uint32:
    return np.uint32(sum(1 << FEATURES.index(name) for name in names))


# What the patterns ask for: telling names, and long words of few kinds of characters.
_NAMED = _bits("name", "name_1_before", "name_2_before", "name_in_text")
_SHAPED = _bits("hexadecimal", "digits_6", "chars_12", "chars_16", "chars_24", "chars_40")


def _mask(chars: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(chars)).astype(np.uint8)


_DIGIT, _LOWER, _UPPER = _mask(b"0123456789"), _mask(bytes(range(97, 123))), _mask(bytes(range(65, 91)))
_HEXADECIMAL = _mask(b"0123456789abcdef")
_JOINT = _mask(b".:/@-")
_SIGN = _mask(bytes(set(range(33, 127)) - set(b"0123456789.,;'") - set(range(65, 91)) - set(range(97, 123))))


def pattern_spans(text: str, hexadecimal: bool = True) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of each pattern match, in order of start, then kind.

    ``hexadecimal`` may be false for a text known to hold no long enough run.
    """
    spans = []
    lower = text.lower()
    if any(name in lower for name in ("passw", "secret", "token", "api")):
        spans += [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        spans += [(*m.span(), "access") for m in _ACCESS.finditer(text)]
    if hexadecimal:
        spans += [(*m.span(), "hex") for m in _HEX.finditer(text)]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def _with_hex_runs(words: Words, offsets: np.ndarray) -> np.ndarray:
    """Which texts hold enough hexadecimal digits in a row (runs across two texts count for both)."""
    other = np.concatenate([[-1], np.flatnonzero(_HEXADECIMAL[words.data] == 0), [len(words.data)]])
    long = np.flatnonzero(np.diff(other) > _HEX_RUN)
    found = np.zeros(len(offsets) - 1, bool)
    for start, end in zip(other[long] + 1, other[long + 1] - 1):
        found[owners(offsets, start):owners(offsets, end) + 1] = True
    return found


def word_features(words: Words) -> np.ndarray:
    """The features of each word as bits, in the order of ``FEATURES``."""
    n = len(words)
    if not n:
        return np.zeros(0, np.uint32)
    size = words.ends - words.starts
    count = {k: np.add.reduceat(m[words.data], words.starts, dtype=np.int32) for k, m in
             (("digit", _DIGIT), ("lower", _LOWER), ("upper", _UPPER), ("hex", _HEXADECIMAL), ("sign", _SIGN), ("joint", _JOINT))}
    # Places where a digit follows a letter or a letter a digit: many in random strings, few in names and addresses.
    digit, letter = _DIGIT[words.data], (_LOWER | _UPPER)[words.data]
    turns = np.zeros(len(words.data), np.uint8)
    turns[1:] = digit[1:] & letter[:-1] | letter[1:] & digit[:-1]
    turns = np.add.reduceat(turns, words.starts, dtype=np.int32)
    letters = count["lower"] + count["upper"]
    name = np.zeros(n, bool)
    name[[np.searchsorted(words.starts, m.start(), side="right") - 1 for m in _NAME.finditer(words.data)]] = True
    owner = np.repeat(np.arange(len(words.counts)), words.counts)

    def neighbour(flags: np.ndarray, step: int) -> np.ndarray:
        """The flag of the word ``step`` places before (or after, if negative) in the same text."""
        out = np.roll(flags, step) & (np.roll(owner, step) == owner)
        out[:step if step > 0 else 0] = False
        out[n + step if step < 0 else n:] = False
        return out

    code = (size >= 12) & (count["digit"] > 0) & (letters > 0)
    named_texts = np.bincount(owner[name], minlength=len(words.counts)) > 0
    many_signs = np.bincount(owner, count["sign"], len(words.counts)) > words.counts
    columns = [
        np.ones(n, bool), *(size >= k for k in (4, 8, 12, 16, 24, 40)),
        (count["hex"] >= 8) & (count["hex"] == letters + count["digit"]), count["digit"] > 0, count["digit"] >= 6,
        (letters > 0) & (count["digit"] > 0), (count["lower"] > 1) & (count["upper"] > 1), letters + count["digit"] == 0,
        name, neighbour(name, 1), neighbour(name, 2), neighbour(code, 1), neighbour(code, -1),
        named_texts[owner], many_signs[owner], turns >= 4, turns >= 7, count["joint"] >= 3]
    bits = np.zeros(n, np.uint32)
    for i, column in enumerate(columns):
        bits |= column.astype(np.uint32) << np.uint32(i)
    return bits


def _unpack(bits: np.ndarray) -> np.ndarray:
    return (bits[..., None] >> np.arange(len(FEATURES), dtype=np.uint32) & 1).astype(np.float32)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


@dataclass
class SecretTagger:
    """Weights of each feature for each label, and of each label after another."""

    weights: np.ndarray
    steps: np.ndarray

    def emissions(self, bits: np.ndarray) -> np.ndarray:
        """Label scores of each word, from tables over half of the features each."""
        half = len(FEATURES) // 2
        low = _unpack(np.arange(1 << half, dtype=np.uint32)) @ self.weights
        high = _unpack(np.arange(1 << len(FEATURES) - half, dtype=np.uint32) << np.uint32(half)) @ self.weights
        return low[bits & np.uint32((1 << half) - 1)] + high[bits >> np.uint32(half)]

    def best_path(self, scores: np.ndarray) -> np.ndarray:
        """The best labels of a run of words (Viterbi) with words outside secrets on either side."""
        total, back = self.steps[OUTSIDE] + scores[0], []
        for row in scores[1:]:
            options = total[:, None] + self.steps
            back.append(options.argmax(axis=0))
            total = options.max(axis=0) + row
        path = [int((total + self.steps[:, OUTSIDE]).argmax())]
        for choice in reversed(back):
            path.append(int(choice[path[-1]]))
        return np.array(path[::-1])

    def tag(self, words: Words) -> np.ndarray:
        """The best label of every word.

        A word whose score as outside beats both other labels by more than any
        neighbours could make up is outside in every best path, so only the
        runs between such words need to be decoded.
        """
        scores = self.emissions(word_features(words))
        labels = np.zeros(len(words), np.int64)
        s = self.steps
        open_ = np.zeros(len(words), bool)
        for label in (BEGIN, INSIDE):
            most = (s[:, [label]] + s[[label], :] - s[:, [OUTSIDE]] - s[[OUTSIDE], :]).max()
            open_ |= scores[:, label] + most >= scores[:, OUTSIDE]
        places = np.flatnonzero(open_)
        texts = owners(words.first, places)
        cuts = np.flatnonzero((np.diff(places) > 1) | (np.diff(texts) > 0)) + 1
        for run in np.split(places, cuts) if len(places) else ():
            labels[run] = self.best_path(scores[run])
        return labels


def fit_tagger(bits: np.ndarray, labels: np.ndarray, rounds: int = 150, rate: float = 0.1) -> SecretTagger:
    """Maximise the likelihood of windows of equal length, ``[window, word]``, by gradient ascent.

    Without a window that holds a secret, every word counts as outside.
    """
    tagger = SecretTagger(np.zeros((len(FEATURES), 3), np.float32), np.zeros((3, 3), np.float32))
    if not labels.any():
        tagger.weights[0, OUTSIDE] = 1.0
        return tagger
    features, onehot = _unpack(bits), np.eye(3, dtype=np.float32)[labels]
    n, length = labels.shape
    pairs = np.einsum("nti,ntj->ij", onehot[:, :-1], onehot[:, 1:])
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in (tagger.weights, tagger.steps)]
    for turn in range(1, rounds + 1):
        scores = features @ tagger.weights
        ahead, behind = [scores[:, 0]], [np.zeros((n, 3), np.float32)]
        for t in range(1, length):
            ahead.append(_log_sum(ahead[-1][:, :, None] + tagger.steps, 1) + scores[:, t])
            behind.append(_log_sum(tagger.steps + (scores[:, -t] + behind[-1])[:, None, :], 2))
        alpha, beta = np.stack(ahead, 1), np.stack(behind[::-1], 1)
        norm = _log_sum(alpha[:, -1], 1)[:, None, None]
        likely = np.exp(alpha + beta - norm)
        moves = np.exp(alpha[:, :-1, :, None] + tagger.steps + (scores + beta)[:, 1:, None, :] - norm[..., None])
        slopes = (np.einsum("ntf,ntl->fl", features, onehot - likely) / n - 1e-4 * tagger.weights,
                  (pairs - moves.sum(axis=(0, 1))) / n - 1e-2 * tagger.steps)
        for weight, slope, moment in zip((tagger.weights, tagger.steps), slopes, moments):
            moment[0] += 0.1 * (slope - moment[0])
            moment[1] += 0.001 * (slope ** 2 - moment[1])
            weight += rate * (moment[0] / (1 - 0.9 ** turn)) / (np.sqrt(moment[1] / (1 - 0.999 ** turn)) + 1e-8)
    return tagger


def _word_bounds(words: Words, doc: int, text: str) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of a text's words in code points."""
    own = slice(words.first[doc], words.first[doc + 1])
    starts, ends = words.starts[own], words.ends[own]
    if not len(starts):
        return starts, ends
    shift = starts[0] - (len(text.encode("utf-8", "replace")) - len(text.encode("utf-8", "replace").lstrip()))
    continuing = np.concatenate([[0], np.cumsum(words.data[shift:ends[-1]] & 0xC0 == 0x80)])
    starts, ends = starts - shift, ends - shift
    return starts - continuing[starts], ends - continuing[ends]


def _training_windows(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels around each word that looks like code or a name, and around some others.

    Windows with a secret come three times: as they are, without names, and
    without what the patterns ask of a secret's own shape.
    """
    words = split_words(part.column("text"))
    bits = word_features(words)
    labels = np.zeros(len(words), np.int8)
    for doc, text in enumerate(part.column("text").to_pylist()):
        spans = pattern_spans(text)
        if spans:
            starts, ends = _word_bounds(words, doc, text)
            for start, end, kind in spans:
                if kind == "assign":
                    start = _ASSIGN.match(text, start).start(2)
                first, last = np.searchsorted(ends, start, side="right"), np.searchsorted(starts, end)
                own = labels[words.first[doc] + first:words.first[doc] + last]
                if not own.any():
                    own[:] = INSIDE
                    own[:1] = BEGIN
    telling = bits & _bits("letters_and_digits", "digits_6", "name") > 0
    telling[::97] = True
    centres = np.flatnonzero(telling)
    texts = owners(words.first, centres)
    centres = centres[(centres - REACH >= words.first[texts]) & (centres + REACH < words.first[texts + 1])]
    around = centres[:, None] + np.arange(-REACH, REACH + 1)
    bits, labels = bits[around], labels[around]
    own = labels.any(axis=1)
    mixed = (labels[own] > 0) & (bits[own] & _bits("letters_and_digits") > 0)
    shapeless = np.where(mixed, bits[own] & ~_SHAPED, bits[own])
    return np.concatenate([bits, bits[own] & ~_NAMED, shapeless]), np.concatenate([labels, labels[own], labels[own]])


def fit_secrets(docs: DataFrame, max_documents: int = SAMPLE_DOCUMENTS, max_windows: int = SAMPLE_WINDOWS) -> SecretTagger:
    """Fit the random field to pattern matches in a sample of the documents.

    Half of the sample is drawn from the documents with matches, however rare,
    and half of its windows from those that hold a secret. It is bounded by both
    parameters and drawn by hashes, so it does not depend on how the table is stored.
    """
    checkpoint_root(docs.sparkSession)

    def matching(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            found = [bool(pattern_spans(text)) for text in part.column("text").to_pylist()]
            yield part.select(["doc_id"]).filter(pa.array(found, pa.bool_()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            bits, labels = _training_windows(part)
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(bits.astype(np.int64)), pa.list_(pa.int64())),
                 pa.array(list(labels.astype(np.int64)), pa.list_(pa.int64()))], ["bits", "labels"])

    ids = docs.select("doc_id")
    matched = docs.select("doc_id", "text").mapInArrow(matching, ids.schema)
    chosen = [part.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents // 2) for part in (matched, ids)]
    sample = (docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1]).distinct()), "doc_id")
              .select("text").mapInArrow(run, "bits array<long>, labels array<long>").checkpoint())
    secret = F.exists("labels", lambda label: label != OUTSIDE)
    parts = [sample.where(own).orderBy(F.xxhash64("bits", "labels")).limit(max_windows // 2) for own in (secret, ~secret)]
    rows = parts[0].union(parts[1]).toArrow()
    shape = (rows.num_rows, 2 * REACH + 1)
    bits, labels = (rows.column(c).combine_chunks().flatten().to_numpy().reshape(shape) for c in ("bits", "labels"))
    return fit_tagger(bits.astype(np.uint32), labels)


def find_secrets(part: pa.RecordBatch, tagger: SecretTagger) -> list[list[tuple[int, int, str]]]:
    """Spans ``(start, end, kind)`` in code points of each text; tagged ones touch no pattern match."""
    texts = part.column("text")
    words = split_words(texts)
    labels = tagger.tag(words)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    runs = _with_hex_runs(words, offsets - offsets[0])
    tagged = np.unique(owners(words.first, np.flatnonzero(labels)))
    out = [pattern_spans(text, run) for text, run in zip(texts.to_pylist(), runs)]
    for doc in tagged:
        starts, ends = _word_bounds(words, doc, texts[int(doc)].as_py())
        own = labels[words.first[doc]:words.first[doc + 1]]
        begins = np.flatnonzero((own == BEGIN) | (own == INSIDE) & (np.concatenate([[OUTSIDE], own[:-1]]) == OUTSIDE))
        for begin in begins:
            end = begin + 1
            while end < len(own) and own[end] == INSIDE:
                end += 1
            span = int(starts[begin]), int(ends[end - 1])
            if all(span[1] <= s or span[0] >= e for s, e, _ in out[doc]):
                out[doc].append((*span, "tagged"))
        out[doc].sort(key=lambda s: (s[0], KINDS.index(s[2])))
    return out


def scan_secrets(docs: DataFrame, tagger: SecretTagger) -> DataFrame:
    """``doc_id`` and ``secrets``, the spans found in each text; a null text has none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            spans = [[{"start": s, "end": e, "kind": k} for s, e, k in own] for own in find_secrets(part, tagger)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(spans, _SPANS)], ["doc_id", "secrets"])

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(run, "doc_id long, secrets array<struct<start:long,end:long,kind:string>>"))


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))


def mask_secrets(docs: DataFrame, tagger: SecretTagger) -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by ``MASK``; other columns stay as they are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            found = [spans for part in text_slices(iter([batch]), "text") for spans in find_secrets(part, tagger)]
            for i, spans in enumerate(found):
                kept, place = [], 0
                for start, end, _ in spans:
                    if start >= place:
                        kept += [texts[i][place:start], MASK]
                    place = max(place, end)
                if spans:
                    texts[i] = "".join([*kept, texts[i][place:]])
            index = batch.schema.get_field_index("text")
            yield batch.set_column(index, batch.schema.field(index), pa.array(texts, batch.schema.field(index).type))

    return docs.mapInArrow(run, docs.schema)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, positions and a digest of the secrets in every document."""
    docs = read_table(spark, data_dir, "documents")
    found = scan_secrets(docs, fit_secrets(docs))

    def listed(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    matches = F.filter("secrets", lambda s: s["kind"] != "tagged")
    return found.select("doc_id", *map(count, KINDS[:3]), F.sha2(listed(matches), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))
