"""Helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crosswalk.session import checkpoint_root, scratch_path
from crosswalk.sources.sinks import write_and_reread

# Column of pre-aggregated records that says how many records a row stands for.
ROWS = "_rows"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a derived lookup table to the shared checkpoint folder and read it back.

    Spark then knows the table's size in bytes, so a join ships it to every
    task only below ``spark.sql.autoBroadcastJoinThreshold`` and shuffles
    otherwise.  Unlike a cache, the files belong to one run: a later run over
    inputs that have changed derives its own.
    """
    return write_and_reread(df.sparkSession, df, scratch_path(df.sparkSession, name))


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, null when the denominator is 0 or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def count_where(cond: Column) -> Column:
    """Rows for which ``cond`` is true; 0 (not null) on empty input."""
    return F.count(F.when(cond, F.lit(1)))


def records_in(df: DataFrame, cond: Column | None = None) -> Column:
    """Records (for which ``cond`` is true) behind the rows of a group.

    Rows of a pre-aggregated table count for as many records as ``ROWS`` says.
    """
    rows = F.col(ROWS) if ROWS in df.columns else F.lit(1).cast("bigint")
    return F.coalesce(F.sum(rows if cond is None else F.when(cond, rows)), F.lit(0).cast("bigint"))


def global_row_number(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Number rows 1..n in a total order without funnelling them into one task.

    A window with no partition would sort every row in a single task.
    Instead the rows are range-partitioned and sorted by Spark, each row's
    position in its partition is its local number, and the counts of the
    partitions before (one row each) are added.  The numbered rows are
    checkpointed to the shared checkpoint folder first, so both passes see the
    same partitioning even if tasks are retried.
    """
    checkpoint_root(df.sparkSession)
    position = F.monotonically_increasing_id()
    numbered = df.orderBy(*order).select(
        "*",
        F.spark_partition_id().alias("_part"),
        (position.bitwiseAND((1 << 33) - 1) + 1).alias("_local"),
    ).checkpoint(eager=True)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        numbered.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    )
    return (
        numbered.join(offsets, "_part")
        .withColumn(name, F.col("_offset") + F.col("_local"))
        .drop("_part", "_local", "_offset")
    )
