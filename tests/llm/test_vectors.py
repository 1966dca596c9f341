"""Links between embeddings against all cosines."""

from __future__ import annotations

import numpy as np
import pytest

from crosswalk.llm.groups import roots
from crosswalk.llm.vectors import STEPS, near_vectors, nearest_point

SCHEMA = "vec_id long, embedding array<float>, label int"


def clusters(seed=2):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(60, 64))
    noise = rng.normal(size=(400, 64)) * rng.choice([0.0, 0.05, 0.15, 0.3], size=(400, 1))
    return (centres[rng.integers(0, 60, 400)] + noise).astype(np.float32)


@pytest.mark.parametrize("cell_rows", [4000, 10])
def test_links_match_all_cosines(spark, cell_rows):
    vectors = clusters()
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    close = unit @ unit.T >= 0.9
    a, b = np.nonzero(close)
    rows = [(i, [float(x) for x in v], i % 3) for i, v in enumerate(vectors)]
    found = near_vectors(spark.createDataFrame(rows, SCHEMA), cell_rows=cell_rows, tables=10).orderBy("vec_id").collect()
    assert [r.n_links for r in found] == (close.sum(1) - 1).tolist()
    assert [r.component_id for r in found] == roots(len(vectors), a, b).tolist()


def test_vectors_without_direction_link_with_nothing(spark):
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0, 0.0], [nan, 1.0], [inf, 1.0], [None, 1.0], [1.0, 1.0], [2.0, 2.0], [1.0, 1.0], [1.0], [1.0, -0.0], [1.0, 0.0]]
    rows = [(i, v, 0) for i, v in enumerate(odd)] + [(None, [1.0, 1.0], 0)]
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[None] == (0, None, True)
    assert all(found[i] == (0, i, True) for i in (0, 1, 2, 3, 4, 5, 9))
    assert found[6] == (2, 6, True) and found[7] == (2, 6, False) and found[8] == (2, 6, False)
    assert found[10] == (1, 10, True) and found[11] == (1, 10, False)


def test_empty_table(spark):
    assert near_vectors(spark.createDataFrame([], SCHEMA)).collect() == []


def test_nearest_point_beats_its_neighbours():
    at = np.random.default_rng(1).normal(size=(500, 8)) * 3
    point = nearest_point(at)
    own = ((at - point) ** 2).sum(1)
    assert len(np.unique(STEPS, axis=0)) == 240
    assert (own[:, None] <= ((at[:, None] - point[:, None] - STEPS) ** 2).sum(2) + 1e-9).all()
