"""Incremental and streaming jobs: batching, stops, restarts and arrival order
must not change the final result."""

from __future__ import annotations

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from crosswalk.operators.curate import curate
from crosswalk.plans import incremental, jobs
from crosswalk.plans.latest import read_latest
from crosswalk.sql import reference_sql as sql
from tests.compare import diff, duck, rows_of_spark, rows_of_sql
from tests.conftest import data_folder

FOLDER = data_folder("sf0.001")


@pytest.fixture(scope="module")
def inputs(spark):
    return jobs.Inputs(spark, FOLDER)


@pytest.fixture(scope="module")
def con():
    return duck(FOLDER)


def split_records(out_dir: str, parts: int, newest_first: bool) -> list[str]:
    """Write the records as ``parts`` files ordered by load time, returning
    their paths in arrival order."""
    table = pq.read_table(os.path.join(FOLDER, "urgencias.parquet"))
    order = pc.sort_indices(table, sort_keys=[("FechaCarga", "descending" if newest_first else "ascending")])
    table = table.take(order)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def test_incremental_runs_survive_a_stop(spark, inputs, con, scratch):
    root = os.path.join(scratch, "state")
    files = sorted(r[0] for r in inputs.records.select("Archivo").distinct().collect())
    first, second = set(files[: len(files) // 3]), set(files[: 2 * len(files) // 3])
    records = inputs.records

    assert incremental.run_once(spark, records.where(records.Archivo.isin(first)), inputs.dictionary, root)
    # A run stopped after writing its rows and before its ledger entry.
    stopped = incremental.pending_records(spark, records.where(records.Archivo.isin(second)), root)
    curate(stopped, inputs.dictionary, checked=True).write.parquet(f"{root}/rows/run=stopped")
    assert incremental.run_once(spark, records, inputs.dictionary, root)
    assert incremental.run_once(spark, records, inputs.dictionary, root) is None

    got = rows_of_spark(incremental.committed_rows(spark, root, inputs.curated.columns))
    want = rows_of_sql(con, sql.CURATE_RECORDS)
    assert got == want, diff(got, want)


def test_weekly_series_keeps_every_latest_load_without_columns_it_never_reads(spark, inputs, con, scratch, monkeypatch):
    monkeypatch.setattr(jobs, "scratch_path", lambda spark, name: os.path.join(scratch, name))
    got = rows_of_spark(jobs.stream_weekly_cases_by_code(spark, FOLDER))
    want = rows_of_sql(con, sql.WEEKLY_CASES_BY_CODE)
    assert got == want, diff(got, want)
    kept = read_latest(spark, os.path.join(scratch, "stream-latest"))
    columns = ["IdEstablecimiento", "IdCausa", "Fecha", "FechaCarga", "GlosaCausa", "Total"]
    assert set(kept.columns) & set(inputs.records.columns) == set(columns)
    assert rows_of_spark(kept.select(columns)) == rows_of_spark(inputs.latest.select(columns))


def test_merging_the_same_deliveries_again_changes_nothing(spark, inputs, scratch):
    from crosswalk.plans.latest import upsert_latest

    table = os.path.join(scratch, "latest")
    curated = curate(inputs.records, inputs.dictionary, checked=True)
    once = rows_of_spark(upsert_latest(spark, table, curated))
    twice = rows_of_spark(upsert_latest(spark, table, curated))
    assert once == twice
    assert sum(once.values()) == inputs.latest.count()


def test_rows_without_week_or_file_are_kept_once(spark, inputs, scratch):
    from pyspark.sql import functions as F

    from crosswalk.plans.latest import upsert_latest

    records = inputs.records.withColumn("Archivo", F.when(F.col("IdCausa") > 2, F.col("Archivo")))
    records = records.withColumn("Fecha", F.when(F.col("Semana") > 9, F.col("Fecha")))
    root, table = os.path.join(scratch, "state"), os.path.join(scratch, "latest")
    assert incremental.run_once(spark, records.where("FechaCarga < '2022-01-01'"), inputs.dictionary, root)
    incremental.run_once(spark, records, inputs.dictionary, root)
    assert incremental.run_once(spark, records, inputs.dictionary, root) is None
    got = incremental.committed_rows(spark, root, records.columns)
    assert rows_of_spark(got) == rows_of_spark(records)

    curated = curate(records, inputs.dictionary, checked=True)
    want = records.select("IdEstablecimiento", "IdCausa", "Fecha").distinct().count()
    for _ in range(2):
        stored = upsert_latest(spark, table, curated)
        assert stored.count() == want and stored.where("Fecha is null").count() > 0


def _forget_last_commit(checkpoint: str) -> None:
    """Make the next start replay the last micro-batch, as after a crash
    between writing its output and committing it."""
    commits = os.path.join(checkpoint, "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


def test_merge_order_and_batching_do_not_matter(spark):
    import datetime as dt
    import random

    from crosswalk.operators.curate import latest_loads, merge_latest
    from crosswalk.schemas import RECORD_SCHEMA

    def row(est, line, week, load_day, total, label="Asma"):
        # A made-up delivery row: establishment, line, week, load day, total.
        fecha = dt.date(2024, 1, 1) + dt.timedelta(weeks=week)
        loaded = dt.datetime(2024, 2, 1) + dt.timedelta(days=load_day)
        return (est, "Posta", "Posta de Salud", 1, line, label, total, 0, 0, 0, total, 0,
                fecha, 2024, week + 1, loaded, f"carga_{load_day}.csv")

    rows = []
    for est in (1, 2):
        for line in (1, 7):
            for week in range(3):
                rows.append(row(est, line, week, 0, 10))
                rows.append(row(est, line, week, 0, 10))  # exact copy
                if (est + line + week) % 2:
                    rows.append(row(est, line, week, 30, 12, None))  # later correction, null label
    want = rows_of_spark(latest_loads(spark.createDataFrame(rows, RECORD_SCHEMA)))
    rng = random.Random(3)
    for _ in range(4):
        shuffled = rows[:]
        rng.shuffle(shuffled)
        cuts = sorted(rng.sample(range(1, len(shuffled)), 3))
        batches = [shuffled[a:b] for a, b in zip([0, *cuts], [*cuts, len(shuffled)])]
        stored = spark.createDataFrame(batches[0], RECORD_SCHEMA)
        for batch in batches[1:]:
            stored = merge_latest(stored, spark.createDataFrame(batch, RECORD_SCHEMA))
        assert rows_of_spark(stored) == want
