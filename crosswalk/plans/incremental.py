"""Batch-incremental curation: each run curates only delivery files not yet done.

State lives in two tables under one root folder:

* ``rows/run=<id>``: the curated rows a run appended;
* ``ledger/run=<id>``: the delivery files (``Archivo``) that run completed; rows
  without a file name are told apart by their load time.

A run writes its rows first and its ledger entry last.  Readers only see
runs that reached the ledger, so a run stopped midway leaves rows that no
reader sees, and the next run processes those files again under a new id:
no row is lost and none is counted twice, whatever the batching.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crosswalk.operators.curate import curate
from crosswalk.plans.versions import new_run_id
from crosswalk.schemas import DELIVERY_FILE, LOAD_TIME
from crosswalk.session import path_exists

RUN = "run"


def _delivery() -> Column:
    """What a row was delivered with: its file or, without a name, its load time."""
    unnamed = F.concat(F.lit("?"), F.coalesce(F.unix_micros(LOAD_TIME).cast("string"), F.lit("")))
    return F.coalesce(F.col(DELIVERY_FILE), unnamed)


def _ledger(spark: SparkSession, root: str) -> DataFrame | None:
    path = f"{root}/ledger"
    if not path_exists(spark, path):
        return None
    return spark.read.option("basePath", path).parquet(path)


def pending_records(spark: SparkSession, records: DataFrame, root: str) -> DataFrame:
    """Records whose delivery file is not in the ledger yet.

    The ledger has one row per file, so the join ships it to every task unless
    it has outgrown the broadcast threshold.
    """
    ledger = _ledger(spark, root)
    if ledger is None:
        return records
    done = ledger.select(F.col(DELIVERY_FILE).alias("_done")).distinct()
    return records.join(done, _delivery() == F.col("_done"), "left_anti")


def run_once(
    spark: SparkSession, records: DataFrame, dictionary: DataFrame, root: str, run_id: str | None = None
) -> str | None:
    """Curate and append the rows of every file not yet done; record those files.

    ``dictionary`` must have passed :func:`crosswalk.operators.curate.prepared_dictionary`.
    Returns the run id, or ``None`` when nothing was pending.
    """
    run_id = run_id or new_run_id()
    rows_path = f"{root}/rows/{RUN}={run_id}"
    pending = pending_records(spark, records, root)
    curate(pending, dictionary, checked=True).write.mode("overwrite").option("compression", "zstd").parquet(
        rows_path
    )
    written = spark.read.parquet(rows_path)
    files = written.select(_delivery().alias(DELIVERY_FILE)).distinct()
    if files.isEmpty():
        return None
    files.coalesce(1).write.mode("overwrite").parquet(f"{root}/ledger/{RUN}={run_id}")
    spark.catalog.refreshByPath(f"{root}/ledger")
    spark.catalog.refreshByPath(f"{root}/rows")
    return run_id


def committed_rows(spark: SparkSession, root: str, columns: list[str]) -> DataFrame | None:
    """The curated rows of every run that completed its ledger entry."""
    ledger = _ledger(spark, root)
    if ledger is None:
        return None
    runs = ledger.select(F.col(RUN).cast("string")).distinct()
    rows = spark.read.option("basePath", f"{root}/rows").parquet(f"{root}/rows")
    return rows.withColumn(RUN, F.col(RUN).cast("string")).join(runs, RUN, "left_semi").select(*columns)
