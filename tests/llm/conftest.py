"""Small documents, made up for the tests, with odd rows among them."""

from __future__ import annotations

import os
import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, fingerprint string, score string, row int"


def sentence(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice("the river of stones ran past old mills and over green hills to a quiet sea".split())
                    + rng.choice(["", "", str(rng.randrange(50))]) for _ in range(n))


def document_texts() -> list[tuple[int | None, str | None]]:
    passage = sentence(1, 40)
    return [
        (1, passage), (2, passage), (3, passage + " end"), (4, f"{sentence(2, 60)} {passage} {sentence(3, 30)}"),
        (5, f"{sentence(4, 20)}\n{passage[:120]} {sentence(5, 20)}"), (6, ""), (7, None), (8, " \n\t "), (9, "one"),
        (9, "one"), (9, sentence(6, 30)), (None, passage), (None, None), (10, sentence(7, 20_000)),
        (11, "É" * 40 + " ÀB c\u00a0d e"), (12, "word " * 30), (13, sentence(2, 60)), (14, sentence(8, 50)),
    ]


@pytest.fixture(scope="session")
def docs(spark):
    """Null, repeated and empty values, one long text, and extra columns with likely names."""
    rows = [(i, t, "en", None, None, "x", "y", 1) for i, t in document_texts()]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
