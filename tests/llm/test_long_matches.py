"""Removal of long passages against a search for every passage."""

from __future__ import annotations

import random

import pytest

from crosswalk.llm.long_matches import LongMatchIndex, remove_repeats
from tests.llm.conftest import prose


def brute_force(rows, length=100):
    """The remaining bytes per document, with passages judged on the input."""
    seen, left = {}, {}
    texts = {i: (t or "").encode() for i, t in rows}
    for i in sorted(texts):
        for start in range(len(texts[i]) - length + 1):
            seen.setdefault(texts[i][start : start + length], (i, start))
    for i, text in texts.items():
        gone = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if seen[text[start : start + length]] != (i, start):
                gone[start : start + length] = b"\x01" * length
        left[i] = (bytes(c for c, g in zip(text, gone) if not g), sum(gone), sum(g and (k == 0 or not gone[k - 1]) for k, g in enumerate(gone)))
    return left


def corpus():
    draw = random.Random(3)
    shared = [prose(900 + i, 40) for i in range(4)]
    rows = []
    for i in range(40):
        parts = [prose(i, draw.randrange(5, 60))]
        for _ in range(draw.randrange(3)):
            passage = draw.choice(shared)
            cut = draw.randrange(len(passage) // 2)
            parts.insert(draw.randrange(len(parts) + 1), passage[cut : cut + draw.randrange(80, 220)])
        rows.append((i, " ".join(parts)))
    return rows + [(50, "z" * 700), (51, "z" * 99), (52, "ab" * 400), (53, None), (54, ""), (55, rows[3][1])]


def result(frame):
    return {r.doc_id: (bytes(r.text), r.n_removed, r.n_spans) for r in frame.collect()}


def test_matches_search_for_every_passage(table):
    rows = corpus()
    assert result(remove_repeats(table(rows))) == brute_force(rows)


@pytest.mark.parametrize("batches", [2, 5])
def test_batches_give_the_same_as_one_table(spark, table, batches):
    rows = corpus()
    index, found = LongMatchIndex(spark, buckets=4), {}
    step = -(-len(rows) // batches)
    for i in range(0, len(rows), step):
        found |= result(remove_repeats(table(rows[i : i + step]), index))
    assert found == brute_force(rows)
    assert [n for n, _ in index.levels] == {2: [2], 5: [4, 1]}[batches]


def test_odd_rows(odd):
    found = remove_repeats(odd).collect()
    assert len(found) == odd.count()
    assert all(r.n_bytes == len(r.text) + r.n_removed for r in found)


def test_rows_of_one_document_are_not_earlier_than_each_other(table):
    text = prose(1, 80)
    found = remove_repeats(table([(7, text), (7, text), (8, text)])).collect()
    assert sorted((r.doc_id, r.n_removed) for r in found) == [(7, 0), (7, 0), (8, len(text))]


def test_empty_table(odd):
    assert remove_repeats(odd.where("false")).collect() == []
