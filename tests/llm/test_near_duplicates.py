"""Near-duplicates against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from crosswalk.operators.components import connected_components
from crosswalk.llm.groups import roots
from crosswalk.llm.near_duplicates import linked_sets, near_duplicates
from tests.llm.conftest import prose


def shingle_set(text, size):
    words = (text or "").lower().split()
    if not words:
        return frozenset()
    size = min(size, len(words))
    return frozenset(tuple(words[i : i + size]) for i in range(len(words) - size + 1))


def brute_force(rows, size, percent=80):
    ids = sorted({i for i, _ in rows if i is not None})
    group = {i: i for i in ids}
    sets = [(i, shingle_set(t, size)) for i, t in rows if i is not None]
    for i, a in sets:
        for j, b in sets:
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return group


def corpus():
    """Originals, copies and copies with edits, so that many pairs lie near the threshold."""
    draw, rows = random.Random(5), []
    for base in range(30):
        words = prose(base, draw.choice([6, 20, 60, 200])).split()
        rows.append((len(rows) * 7 % 997, " ".join(words)))
        for _ in range(draw.randrange(6)):
            edited = list(words)
            for _ in range(draw.randrange(1 + len(words) // 12)):
                edited[draw.randrange(len(edited))] = "changed"
            rows.append((len(rows) * 7 % 997, " ".join(edited)))
    return rows


@pytest.mark.parametrize(("size", "common", "cell_rows"), [(2, 500, 8000), (5, 500, 8000), (2, 1, 8000), (2, 500, 4)])
def test_groups_match_all_pairs(table, size, common, cell_rows):
    rows = corpus()
    found = near_duplicates(table(rows), shingle_words=size, common=common, cell_rows=cell_rows).collect()
    expected = brute_force(rows, size)
    assert {r.doc_id: r.component_id for r in found} == expected
    texts = dict(rows)
    assert all(r.n_shingles == len(shingle_set(texts[r.doc_id], size)) for r in found)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_odd_rows(odd):
    found = near_duplicates(odd).collect()
    assert len(found) == odd.count()
    groups = {r.doc_id: r.component_id for r in found}
    assert groups[4] == 3  # equal texts
    assert groups[0] == 0 and groups[1] == 1 and groups[2] == 2  # nothing to compare
    assert all(r.kept and r.component_id is None for r in found if r.doc_id is None)


def test_empty_table(odd):
    assert near_duplicates(odd.where("false")).collect() == []


def test_chain_of_links(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(10, 300)] + [(5, 5), (None, 3)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {5: 5} | {i: 10 for i in range(10, 301)}


def test_roots():
    assert roots(6, np.array([4, 2, 5]), np.array([2, 1, 5])).tolist() == [0, 1, 1, 3, 1, 5]


def test_linked_sets_follow_chains():
    sets = [np.arange(i, i + 20, dtype=np.uint64) for i in range(0, 12, 2)]
    assert linked_sets(sets, 80).tolist() == [0] * 6
    assert linked_sets(sets, 90).tolist() == list(range(6))
