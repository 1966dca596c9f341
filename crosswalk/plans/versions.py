"""A table in parts, such as weeks, which are replaced all at once or not at all.

Rows are only ever added, under ``rows/version=<id>/<part>=<value>``.  A manifest,
written last as a single file, says which version of each part counts.  Readers
follow the newest manifest, so a run stopped at any point changes nothing that
they see, and a part that has no rows any more simply drops out.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from crosswalk.session import path_exists

WEEK = "Fecha"
BY_WEEK = StructField(WEEK, DateType())
VERSION = "version"


def of_parts(rows: DataFrame, parts: DataFrame, part: StructField = BY_WEEK, how: str = "left_semi") -> DataFrame:
    """``rows`` that lie in ``parts`` (or, with ``left_anti``, don't); a null part is one too."""
    named = parts.select(F.col(part.name).alias("_part"))
    return rows.join(named, F.col(part.name).eqNullSafe(F.col("_part")), how)


def new_run_id() -> str:
    """Sortable, unique run id: UTC time then a random suffix."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def _versions_schema(part: StructField) -> StructType:
    return StructType([part, StructField(VERSION, StringType())])


def current_versions(spark: SparkSession, table: str, part: StructField = BY_WEEK) -> DataFrame:
    """The parts of the newest manifest with their version; no rows for a new table."""
    path = f"{table}/manifest"
    if not path_exists(spark, path):
        return spark.createDataFrame([], _versions_schema(part))
    runs = spark.read.schema(_versions_schema(part).add("run", StringType())).parquet(path)
    newest = runs.agg(F.max("run")).first()[0]
    # A manifest without parts holds one row without a version, so that it is seen.
    return runs.where((F.col("run") == newest) & F.col(VERSION).isNotNull()).select(part.name, VERSION)


def read_parts(
    spark: SparkSession, table: str, schema: StructType | None = None, part: StructField = BY_WEEK
) -> DataFrame:
    """The rows that count, with their part as the last column."""
    path = f"{table}/rows"
    if not path_exists(spark, path):
        if schema is None:
            raise FileNotFoundError(f"no table at {table}")
        return spark.createDataFrame([], schema)
    reader = spark.read.option("basePath", path)
    if schema is not None:
        reader = reader.schema(StructType([*schema.fields, StructField(VERSION, StringType())]))
    versions = current_versions(spark, table, part).toDF("_part", "_version")
    counts = F.col(part.name).eqNullSafe(F.col("_part")) & (F.col(VERSION) == F.col("_version"))
    return reader.parquet(path).join(versions, counts, "left_semi").drop(VERSION)


def replace_parts(
    spark: SparkSession,
    table: str,
    rows: DataFrame,
    parts: DataFrame | None,
    part: StructField = BY_WEEK,
    grouped: bool = False,
) -> None:
    """Make ``rows`` all that the table holds of ``parts`` (one column, distinct), or of any part.

    ``grouped`` says that the rows of a part lie together already, so that they needn't move.
    """
    run = new_run_id()
    path = f"{table}/rows/{VERSION}={run}"
    rows = rows if grouped else rows.hint("rebalance", part.name)
    rows.write.option("compression", "zstd").partitionBy(part.name).parquet(path)
    spark.catalog.refreshByPath(f"{table}/rows")
    written = spark.read.schema(StructType([part])).parquet(path)
    manifest = written.select(part.name).distinct().withColumn(VERSION, F.lit(run))
    if parts is not None:
        manifest = manifest.unionAll(of_parts(current_versions(spark, table, part), parts, part, "left_anti"))
    manifest = manifest.unionAll(spark.createDataFrame([(None, None)], _versions_schema(part)))
    manifest.withColumn("run", F.lit(run)).coalesce(1).write.mode("append").parquet(f"{table}/manifest")
    spark.catalog.refreshByPath(f"{table}/manifest")
