"""The weekly series per code, kept current by signed changes instead of recounting weeks.

A delivery changes a total only where one of its rows is a later load than the
one that counted so far: the new load is added under its code, the old one taken
back under the code that it had.  Both tables under the root folder only grow:

* ``loads/run=<id>``: the load that counts from that run on, per natural key;
* ``changes/run=<id>``: what the run added to and took from each code and week.

A run counts once it is in ``done``, which is written last.  So a run stopped
midway changes nothing, and deliveries may come in any order and repeatedly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosswalk.operators.common import stored
from crosswalk.operators.curate import latest_loads
from crosswalk.operators.reports import CODE, is_clinical
from crosswalk.plans.versions import new_run_id
from crosswalk.schemas import LOAD_TIME, NATURAL_KEY
from crosswalk.session import path_exists

RUN = "run"


def _of_finished_runs(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    if not path_exists(spark, f"{root}/done"):
        return None
    done = spark.read.parquet(f"{root}/done")
    rows = spark.read.option("basePath", f"{root}/{table}").parquet(f"{root}/{table}")
    return rows.withColumn(RUN, F.col(RUN).cast("string")).join(F.broadcast(done), RUN, "left_semi").drop(RUN)


def apply_deliveries(spark: SparkSession, root: str, curated: DataFrame) -> DataFrame:
    """Apply curated deliveries to the series at ``root``; returns the changes they made.

    Columns: the code, ``Fecha`` and the changes in ``registros``, ``casos`` and
    ``con_casos`` (records whose ``Total`` isn't null).
    """
    counted = F.when(is_clinical(drop_totals=True), F.col(CODE)).alias(CODE)
    keys = [F.col(k) for k in NATURAL_KEY]
    incoming = latest_loads(curated.select(*keys, LOAD_TIME, counted, "Total"))
    incoming = stored(incoming.repartitionByRange("Fecha").sortWithinPartitions("Fecha"), "incoming-loads")

    load = F.struct(LOAD_TIME, CODE, "Total")
    known = _of_finished_runs(spark, root, "loads")
    if known is None:
        newer = incoming.withColumn("_before", F.lit(None).cast(incoming.select(load.alias("x")).schema["x"].dataType))
    else:
        # Loads are stored by week, and the calendar bounds the list of weeks.
        weeks = [r["Fecha"] for r in incoming.select("Fecha").distinct().collect()]
        before = known.where(F.col("Fecha").isin(weeks)).groupBy(*NATURAL_KEY).agg(F.max_by(load, LOAD_TIME).alias("_before"))
        newer = incoming.join(before, NATURAL_KEY, "left")
        newer = newer.where(F.col("_before").isNull() | (F.col(LOAD_TIME) > F.col(f"_before.{LOAD_TIME}")))

    run = new_run_id()
    path = f"{root}/loads/{RUN}={run}"
    newer.write.option("compression", "zstd").parquet(path)
    sides = F.array(F.struct(F.lit(1).alias("sign"), load.alias("load")), F.struct(F.lit(-1).alias("sign"), F.col("_before").alias("load")))
    changes = (
        spark.read.parquet(path)
        .select("Fecha", F.inline(sides))
        .where(F.col(f"load.{CODE}").isNotNull())
        .groupBy(f"load.{CODE}", "Fecha")
        .agg(
            F.sum("sign").alias("registros"),
            F.coalesce(F.sum(F.col("sign") * F.col("load.Total")), F.lit(0)).alias("casos"),
            F.sum(F.when(F.col("load.Total").isNotNull(), F.col("sign")).otherwise(0)).alias("con_casos"),
        )
    )
    changes.write.parquet(f"{root}/changes/{RUN}={run}")
    spark.createDataFrame([(run,)], f"{RUN} string").coalesce(1).write.mode("append").parquet(f"{root}/done")
    for table in ("loads", "changes", "done"):
        spark.catalog.refreshByPath(f"{root}/{table}")
    return spark.read.parquet(f"{root}/changes/{RUN}={run}")


def read_series(spark: SparkSession, root: str) -> DataFrame:
    """The series as :func:`crosswalk.operators.reports.weekly_cases_by_code` gives it over all deliveries."""
    sums = _of_finished_runs(spark, root, "changes").groupBy(CODE, "Fecha")
    sums = sums.agg(*(F.sum(c).alias(c) for c in ("registros", "casos", "con_casos")))
    cases = F.when(F.col("con_casos") > 0, F.col("casos")).alias("casos")
    return sums.where("registros > 0").select(CODE, "Fecha", "registros", cases)
