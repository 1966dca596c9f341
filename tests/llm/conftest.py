"""Small corpora that the tests build themselves."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int, stock: int = 400) -> str:
    """Made-up sentences from a fixed stock of made-up words."""
    draw = random.Random(seed)
    stock_words = ["".join(random.Random(i).choices("abdegiklmnorstu", k=3 + i % 6)) for i in range(stock)]
    found = [draw.choice(stock_words) for _ in range(words)]
    return " ".join(w + ("." if i % 9 == 8 else "") for i, w in enumerate(found)) + "."


@pytest.fixture()
def table(spark):
    """Build a documents table from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows."""

    def build(rows, partitions: int = 3):
        full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "a", len(r[1] or "")) for r in rows]
        return spark.createDataFrame(full, SCHEMA).repartition(partitions)

    return build


ODD_TEXTS = [None, "", " \n\t ", "one", "one", "é ü 漢字", "x" * 5000, "a " * 3000, "\u0000zero\u0000", "last. Word"]


@pytest.fixture()
def odd(table):
    """Nulls, blanks, ties, a very long word, repeated rows and a missing id."""
    rows = [(i, t) for i, t in enumerate(ODD_TEXTS)] + [(3, "one"), (3, "one"), (None, "one"), (None, None)]
    return table(rows)
