"""Moving the harmonised tables to a new release of the classification."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosswalk.operators.common import stored
from crosswalk.operators.curate import prepared_dictionary
from crosswalk.operators.reports import CODE
from crosswalk.plans import pipeline, recurate
from crosswalk.schemas import SERIES_BREAK_CODES

GONE, NEW, MOVED = "retirado", "nuevo", "capitulo"


def release_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Codes that only one of two catalogs has, or whose chapters differ.

    ``cambio`` is ``retirado``, ``nuevo`` or ``capitulo``; ``capitulos_antes``
    and ``capitulos_ahora`` are the chapters of the code in either catalog, sorted.
    """

    def chapters(catalog: DataFrame, name: str) -> DataFrame:
        return catalog.groupBy("codigo_tallo").agg(F.sort_array(F.collect_set("capitulo")).alias(name))

    both = chapters(before, "_before").join(chapters(after, "_after"), "codigo_tallo", "full")
    change = F.when(F.col("_after").isNull(), GONE).when(F.col("_before").isNull(), NEW).otherwise(MOVED)
    none = F.array().cast("array<string>")
    return both.where(~F.col("_before").eqNullSafe(F.col("_after"))).select(
        "codigo_tallo",
        change.alias("cambio"),
        F.coalesce("_before", none).alias("capitulos_antes"),
        F.coalesce("_after", none).alias("capitulos_ahora"),
    )


def upgrade_release(
    spark: SparkSession,
    table: str,
    out_dir: str,
    export: DataFrame,
    rules: DataFrame,
    catalog: DataFrame,
    dictionary: DataFrame,
    record_columns: list[str],
) -> DataFrame:
    """Bring stored records from the release of ``catalog`` to that of ``export``.

    ``table`` holds records stored by :func:`crosswalk.plans.recurate.store_curated`
    with ``dictionary``.  Writes catalog and dictionary of the new release under
    ``out_dir``; there, a code that changed chapter has a high series-break risk.
    Only stored records whose dictionary entry changed are curated again.
    Returns the changed codes (see :func:`release_changes`) with ``llaves``, the
    dictionary keys, and ``registros``, the stored records that have them.
    """
    revised = pipeline.run_catalog_stage(spark, export, out_dir).catalog
    changes = stored(release_changes(catalog, revised), "release-changes")
    # At most one code per rule.
    moved = changes.where(F.col("cambio") == MOVED).select(F.col("codigo_tallo").alias("codigo"))
    moved = [r["codigo"] for r in rules.select("codigo").distinct().join(moved, "codigo").collect()]
    stage = pipeline.run_dictionary_stage(spark, rules, revised, out_dir, (*SERIES_BREAK_CODES, *moved))
    recurate.update_curated(spark, table, dictionary, prepared_dictionary(stage.dictionary), record_columns)

    keys = stage.dictionary.groupBy(F.col(CODE).alias("codigo_tallo")).agg(F.count_distinct("glosa_norm").alias("llaves"))
    records = recurate.read_curated(spark, table).groupBy(F.col(CODE).alias("codigo_tallo")).agg(F.count(F.lit(1)).alias("registros"))
    return changes.join(keys, "codigo_tallo", "left").join(records, "codigo_tallo", "left").select(
        *changes.columns, *(F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("llaves", "registros"))
    )
