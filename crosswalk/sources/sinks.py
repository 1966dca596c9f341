"""Parquet output: zstd-compressed, replacing earlier content."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_zstd(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write ``df`` as zstd Parquet at ``path``, replacing what was there.

    Spark's default codec is snappy; zstd gives smaller files for the long,
    repetitive text columns of these tables at similar decode speed.
    """
    writer = df.write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    # Cached plans over this path (from an earlier run) must not serve old rows.
    df.sparkSession.catalog.refreshByPath(path)


def write_and_reread(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write as zstd Parquet and return the table read back from ``path``.

    Reading back cuts the lineage: later steps start from the stored files,
    not from a recomputation of everything before.
    """
    write_zstd(df, path)
    return spark.read.schema(df.schema).parquet(path)
