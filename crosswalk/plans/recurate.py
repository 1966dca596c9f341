"""Curated records that follow the rules: stored once, updated where a rule change shows.

The records are stored in blocks by a hash of their raw label.  A revised
dictionary touches only the blocks with a spelling whose dictionary entry has
changed; these are curated again and published together, the others stay as
they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField

from crosswalk.functions.text import with_label_key
from crosswalk.operators.common import ROWS, stored
from crosswalk.operators.curate import curate
from crosswalk.operators.reports import CODE
from crosswalk.plans.versions import read_parts, replace_parts
from crosswalk.schemas import ATTACHED_COLUMNS, LABEL_COLUMN

BLOCKS = 256
BY_BLOCK = StructField("_block", IntegerType())


def _block() -> Column:
    return F.pmod(F.xxhash64(LABEL_COLUMN), F.lit(BLOCKS)).cast("int")


def store_curated(spark: SparkSession, table: str, records: DataFrame, dictionary: DataFrame) -> None:
    """Curate ``records`` and store them as the new contents of ``table``.

    ``dictionary`` must have passed :func:`crosswalk.operators.curate.prepared_dictionary`.
    """
    curated = curate(records, dictionary, checked=True).withColumn(BY_BLOCK.name, _block())
    blocks = spark.range(BLOCKS).select(F.col("id").cast("int").alias(BY_BLOCK.name))
    replace_parts(spark, table, curated, blocks, BY_BLOCK)


def read_curated(spark: SparkSession, table: str) -> DataFrame:
    """The stored records with their dictionary columns."""
    return read_parts(spark, table, part=BY_BLOCK).drop(BY_BLOCK.name)


def changed_entries(former: DataFrame, revised: DataFrame) -> DataFrame:
    """Keys whose entry differs in any column, with the code in each dictionary.

    Columns: ``glosa_norm``, ``codigo_anterior``, ``codigo_nuevo``; a code is
    null where that dictionary lacks the key.
    """
    entry = F.struct(*ATTACHED_COLUMNS)
    before = former.select("glosa_norm", entry.alias("_before"))
    after = revised.select("glosa_norm", entry.alias("_after"))
    both = before.join(after, "glosa_norm", "full").where(~F.col("_before").eqNullSafe(F.col("_after")))
    return both.select(
        "glosa_norm", F.col(f"_before.{CODE}").alias("codigo_anterior"), F.col(f"_after.{CODE}").alias("codigo_nuevo")
    )


def update_curated(
    spark: SparkSession, table: str, former: DataFrame, revised: DataFrame, record_columns: list[str]
) -> DataFrame:
    """Bring the stored records from the ``former`` dictionary to the ``revised`` one.

    Both dictionaries must have passed
    :func:`crosswalk.operators.curate.prepared_dictionary`.  Returns one row per
    key whose code changed, came or went: ``glosa_norm``, ``codigo_anterior``,
    ``codigo_nuevo`` and ``registros``, the stored records with that key.
    """
    changed = stored(changed_entries(former, revised), "changed-entries")
    held = read_parts(spark, table, part=BY_BLOCK)
    labels = held.groupBy(LABEL_COLUMN, BY_BLOCK.name).agg(F.count(F.lit(1)).alias(ROWS))
    # Stored before it is keyed, so that each spelling is keyed once.
    keyed = with_label_key(stored(labels, "label-counts"), LABEL_COLUMN, "glosa_norm")
    touched = stored(keyed.join(changed, "glosa_norm").select("glosa_norm", BY_BLOCK.name, ROWS), "touched-labels")

    blocks = touched.select(BY_BLOCK.name).distinct()
    rows = held.join(blocks, BY_BLOCK.name, "left_semi").select(*record_columns, BY_BLOCK.name)
    replace_parts(spark, table, curate(rows, revised, checked=True).select(held.columns), blocks, BY_BLOCK)

    counts = touched.groupBy("glosa_norm").agg(F.sum(ROWS).alias("registros"))
    return (
        changed.where(~F.col("codigo_anterior").eqNullSafe(F.col("codigo_nuevo")))
        .join(counts, "glosa_norm", "left")
        .select("glosa_norm", "codigo_anterior", "codigo_nuevo", F.coalesce("registros", F.lit(0)).alias("registros"))
    )
