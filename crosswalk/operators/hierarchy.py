"""Ancestor paths of catalog codes, for roll-ups at every level.

The export lists the classification in pre-order (a chapter, then its blocks
and categories), without parent pointers.  Two facts rebuild the tree:

* Sub-codes name their parents: ``BA41.23`` sits under ``BA41.2``, which
  sits under the stem ``BA41``.
* A stem code sits under the nearest block listed before it, and a block at
  depth ``d`` under the nearest block at depth ``d - 1`` before it.

Sheet order comes from each row's position in its Parquet file
(``_metadata.row_index``), after the files before it by name, and "nearest
before" is a ``last(..., ignorenulls)`` window partitioned by chapter, so each
window task holds one chapter of a fixed-size classification.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crosswalk.functions.text import is_blank, strip_depth_markers, strip_ws
from crosswalk.operators.catalog import chapter_lookup


def with_sheet_order(export_scan: DataFrame) -> DataFrame:
    """Export rows with their file and row position (the sheet order)."""
    return export_scan.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_pos"),
    )


def code_ancestors(code) -> F.Column:
    """Codes above a sub-code, outermost first: ``BA41.23`` gives ``[BA41, BA41.2]``."""
    stem = F.substring_index(code, ".", 1)
    ext = F.when(F.instr(code, ".") > 0, F.substring_index(code, ".", -1)).otherwise(F.lit(""))
    return F.when(F.length(ext) == 0, F.array().cast("array<string>")).otherwise(
        F.transform(
            F.sequence(F.lit(0), F.length(ext) - 1),
            lambda k: F.when(k == 0, stem).otherwise(F.concat(stem, F.lit("."), F.substring(ext, 1, k))),
        )
    )


def code_hierarchy_paths(export_scan: DataFrame) -> DataFrame:
    """One row per coded export row: its chapter, block path and code ancestors.

    ``export_scan`` must be a Parquet scan of the export, so that row
    positions are available.  Columns: ``codigo_tallo`` (as stored),
    ``codigo`` (trimmed), ``descripcion``, ``capitulo``, ``nombre_capitulo``,
    ``bloques`` (block titles, outermost first), ``ancestros`` (parent codes,
    outermost first), ``codigo_padre`` and ``nivel`` (0 for the chapter).
    """
    rows = with_sheet_order(export_scan)
    order = Window.partitionBy("ChapterNo").orderBy("_file", "_pos").rowsBetween(Window.unboundedPreceding, 0)
    is_block = F.col("ClassKind") == "block"
    block_depth = F.coalesce(F.col("DepthInKind"), F.lit(1))
    title = strip_depth_markers("Title")
    depths = export_scan.where(is_block).agg(F.max(block_depth)).first()[0] or 1
    nearest = {
        d: F.last(F.when(is_block & (block_depth == d), title), ignorenulls=True).over(order)
        for d in range(1, depths + 1)
    }
    nearest_depth = F.last(F.when(is_block, block_depth), ignorenulls=True).over(order)
    placed = rows.select(
        "*",
        nearest_depth.alias("_block_depth"),
        F.array(*[nearest[d] for d in range(1, depths + 1)]).alias("_blocks_by_depth"),
    )
    coded = placed.where(~is_blank("Code")).withColumn("codigo", strip_ws("Code"))
    # A stem's block path comes from sheet order; a sub-code inherits its stem's.
    stems = coded.where(F.instr("codigo", ".") == 0).select(
        F.col("codigo").alias("_stem"),
        F.slice("_blocks_by_depth", 1, F.coalesce(F.col("_block_depth"), F.lit(0))).alias("_stem_blocks"),
    ).dropDuplicates(["_stem"])
    ancestors = code_ancestors(F.col("codigo"))
    with_paths = coded.withColumn("ancestros", ancestors).join(
        stems, F.substring_index(F.col("codigo"), ".", 1) == F.col("_stem"), "left"
    )
    chapters = chapter_lookup(export_scan).groupBy("capitulo").agg(F.min("nombre_capitulo").alias("nombre_capitulo"))
    return with_paths.join(chapters, with_paths["ChapterNo"] == chapters["capitulo"], "left").select(
        F.col("Code").alias("codigo_tallo"),
        "codigo",
        title.alias("descripcion"),
        F.col("ChapterNo").alias("capitulo"),
        "nombre_capitulo",
        F.filter(F.coalesce("_stem_blocks", F.array().cast("array<string>")), lambda t: t.isNotNull()).alias(
            "bloques"
        ),
        "ancestros",
        F.try_element_at("ancestros", F.lit(-1)).alias("codigo_padre"),
        (F.size(F.filter(F.coalesce("_stem_blocks", F.array().cast("array<string>")), lambda t: t.isNotNull()))
         + F.size("ancestros") + 1).alias("nivel"),
    )
