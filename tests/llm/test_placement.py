"""Sharding, source mixing and the whole pipeline."""

from __future__ import annotations

import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from crosswalk.llm import sharding
from crosswalk.llm.mixing import mix_sources
from crosswalk.llm.sharding import communication_matrix, shard_rows
from tests.conftest import data_folder
from tests.llm.conftest import prose


@pytest.mark.parametrize("rows", [0, 3, 1003])
def test_shards_are_even_and_slots_gapless(spark, rows):
    docs = spark.range(rows).select(F.when(F.col("id") % 3 > 0, F.col("id")).alias("doc_id"), F.lit("x").alias("shard"))
    found = shard_rows(docs.repartition(5), 7).collect()
    sizes = Counter(r.shard for r in found)
    assert len(found) == rows and (not rows or max(sizes.values()) - min(sizes.get(s, 0) for s in range(7)) <= 1)
    assert all(sorted(r.slot for r in found if r.shard == s) == list(range(n)) for s, n in sizes.items())


@pytest.mark.parametrize("good, bad, taken", [(7, 9, 6), (3, 40, 30), (20, 2, 15), (5, 5, 10), (0, 4, 2), (4, 4, 0)])
def test_draws_for_large_tables_follow_the_distribution(monkeypatch, good, bad, taken):
    monkeypatch.setattr(sharding, "NUMPY_BELOW", 0)
    rng, draws = np.random.default_rng(5), 20_000
    found = Counter(sharding._draw(rng, good, bad, taken) for _ in range(draws))
    ways = {k: math.comb(good, k) * math.comb(bad, taken - k) for k in range(max(0, taken - bad), min(good, taken) + 1)}
    assert found.keys() <= ways.keys()
    for k, n in ways.items():
        assert abs(found[k] / draws - n / math.comb(good + bad, taken)) < 0.015


def test_matrix_of_a_very_large_table_sums_up():
    rows = [3_000_000_000, 1, 0, 2_500_000_007]
    matrix = communication_matrix(rows, 7, seed=3)
    assert matrix.sum(1).tolist() == rows
    assert np.ptp(matrix.sum(0)) <= 1 and (matrix >= 0).all()


def test_communication_matrix_sums_up_and_is_uniform():
    rows = [5, 0, 40, 13]
    total = np.zeros((4, 3))
    for seed in range(300):
        matrix = communication_matrix(rows, 3, seed)
        assert matrix.sum(1).tolist() == rows and matrix.sum(0).tolist() == [20, 19, 19]
        total += matrix
    assert np.abs(total / 300 - np.outer(rows, [20, 19, 19]) / 58).max() < 0.5


def water_filled(sizes, weights=(5, 2, 1), most=3):
    """Targets by sharing the excess again and again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    full, total = {}, sum(sizes.values())
    while True:
        left = [s for s in names if s not in full]
        rest = total - sum(full.values())
        share = {s: rest * weight[s] / sum(weight[x] for x in left) for s in left}
        above = [s for s in left if share[s] > most * sizes[s]]
        if not above:
            return full | share
        full |= {s: most * sizes[s] for s in above}


@pytest.mark.parametrize("block", [1000, 7])
def test_mix_meets_its_targets(table, block):
    draw = np.random.default_rng(4)
    rows = [(i, prose(i, int(draw.integers(1, 120))), [None, "a", "b", "b", "b", "Z", "é"][i % 7]) for i in range(700)]
    rows += [(900, "two words", "b")] * 9 + [(None, "one", None)] * 3 + [(800, None, "a"), (801, " ", "only blank"), (802, "one", "tiny")]
    mixed = mix_sources(table(rows), block=block).collect()
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    targets = water_filled(sizes)
    taken = Counter()
    for r in mixed:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source]) and 0 <= r.copies <= 3
        taken[r.source] += r.copies * r.size
    assert len(mixed) == len(rows) and all(abs(taken[s] - targets[s]) < 120 for s in sizes)
    again = mix_sources(table(rows, partitions=11), block=block)
    assert Counter((r.doc_id, r.copies) for r in again.collect()) == Counter((r.doc_id, r.copies) for r in mixed)


def test_mixing_an_empty_table(odd):
    assert mix_sources(odd.where("false")).collect() == []


def test_pipeline_stages_keep_the_columns_and_clean_documents(spark, scratch):
    folder = data_folder("sf0.001")
    docs = before = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        path = os.path.join(scratch, name)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
        assert docs.count() > 0
        if name != "packing":
            assert docs.columns == before.columns
        if name in ("toxicity", "near_duplicates"):
            assert docs.join(before, before.columns, "left_anti").count() == 0
    assert docs.select(F.sum("length")).first()[0] > 0


def test_near_duplicate_stage_loses_no_text(spark, table):
    texts = [prose(1, 40), prose(2, 40), prose(1, 40), prose(3, 40), None, "", "one"]
    rows = [(5, texts[0]), (5, texts[1]), (6, texts[2]), (None, texts[3]), (None, None), (7, ""), (7, "one")]
    left = corpus_pipeline.drop_near_duplicates(spark, table(rows), "").collect()
    assert sorted(str(r.text) for r in left) == sorted({str(t) for t in texts})
    assert corpus_pipeline.drop_near_duplicates(spark, table(rows).where("false"), "").count() == 0
