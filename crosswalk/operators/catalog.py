"""Flatten a classification export into a code catalog, and profile it.

The export has one row per entity of the classification: chapters, blocks
and coded categories.  The catalog keeps the coded rows and attaches the title
of their chapter, so that dictionary rules can be enriched by code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosswalk.functions.text import checked_depth, is_blank, strip_depth_markers, text_flag
from crosswalk.operators.common import count_where
from crosswalk.schemas import CATALOG_COLUMNS

CHAPTER_KIND = "chapter"


def chapters(export: DataFrame) -> DataFrame:
    """Chapter rows: kind equal to ``chapter`` exactly (case-sensitive)."""
    return export.where(F.col("ClassKind") == CHAPTER_KIND)


def coded_rows(export: DataFrame) -> DataFrame:
    """Rows whose code has a non-white-space character; the code is not trimmed."""
    return export.where(~is_blank("Code"))


def uncoded_chapterless(export: DataFrame, kinds: tuple[str, ...] = ("chapter", "block")) -> DataFrame:
    """Rows without a chapter number whose kind is not one of ``kinds``.

    A null kind is not returned: null fails the membership test.
    """
    return export.where(F.col("ChapterNo").isNull() & ~F.col("ClassKind").isin(*kinds))


def chapter_lookup(export: DataFrame) -> DataFrame:
    """Distinct (chapter number, title) pairs of the chapter rows."""
    return chapters(export).select(
        F.col("ChapterNo").alias("capitulo"), F.col("Title").alias("nombre_capitulo")
    ).distinct()


def project_rename(export: DataFrame) -> DataFrame:
    """Export columns renamed and reordered into catalog names, values untouched."""
    return export.select(
        F.col("Code").alias("codigo_tallo"),
        F.col("Title").alias("descripcion"),
        F.col("ChapterNo").alias("capitulo"),
        F.col("DepthInKind").alias("profundidad"),
        F.col("isLeaf").alias("es_hoja"),
        F.col("IsResidual").alias("es_residual"),
        F.col("LinearizationURI").alias("uri_mms"),
        F.col("FoundationURI").alias("uri_foundation"),
    )


def join_chapter_name(coded: DataFrame, lookup: DataFrame) -> DataFrame:
    """Attach the chapter title to each coded row (left join on chapter number).

    Two titles for one chapter number would repeat the coded row (see
    :func:`chapter_title_conflicts`).
    """
    return coded.join(lookup, coded["ChapterNo"] == lookup["capitulo"], "left").drop(lookup["capitulo"])


def build_catalog(export: DataFrame) -> DataFrame:
    """The nine-column catalog: one row per coded export row.

    Fails when a kept depth lies outside 0-255.  Repeated export rows give
    repeated catalog rows.
    """
    coded = join_chapter_name(coded_rows(export), chapter_lookup(export))
    return coded.select(
        F.col("Code").alias("codigo_tallo"),
        strip_depth_markers("Title").alias("descripcion"),
        F.col("ChapterNo").alias("capitulo"),
        F.col("nombre_capitulo"),
        checked_depth("DepthInKind", "DepthInKind").alias("profundidad"),
        text_flag("isLeaf").alias("es_hoja"),
        text_flag("IsResidual").alias("es_residual"),
        F.col("LinearizationURI").alias("uri_mms"),
        F.col("FoundationURI").alias("uri_foundation"),
    ).select(*CATALOG_COLUMNS)


def catalog_profile(catalog: DataFrame) -> DataFrame:
    """One row: codes, chapters (null counts as one), leaves and residuals."""
    return catalog.agg(
        F.count(F.lit(1)).alias("codigos"),
        F.count_distinct(F.struct("capitulo")).alias("capitulos"),
        count_where(F.col("es_hoja")).alias("hojas"),
        count_where(F.col("es_residual")).alias("residuales"),
    )


def catalog_chapter_profile(catalog: DataFrame) -> DataFrame:
    """Per chapter (null included): codes, leaves, residuals and deepest level."""
    return catalog.groupBy("capitulo").agg(
        F.count(F.lit(1)).alias("codigos"),
        count_where(F.col("es_hoja")).alias("hojas"),
        count_where(F.col("es_residual")).alias("residuales"),
        F.max("profundidad").alias("max_profundidad"),
    )


def catalog_code_collisions(catalog: DataFrame) -> DataFrame:
    """Codes held by two or more catalog rows, and how many distinct rows they are.

    A repeated code would multiply dictionary rows and then record rows.
    """
    return (
        catalog.groupBy("codigo_tallo")
        .agg(
            F.count(F.lit(1)).alias("filas"),
            F.count_distinct(F.struct(*CATALOG_COLUMNS)).alias("distintas"),
        )
        .where(F.col("filas") >= 2)
    )


def chapter_title_conflicts(export: DataFrame) -> DataFrame:
    """Chapter numbers (null included) carrying two or more distinct titles.

    Titles are listed in code-point order; a conflict would multiply catalog rows.
    """
    return (
        chapters(export)
        .groupBy(F.col("ChapterNo").alias("capitulo"))
        .agg(F.sort_array(F.collect_set("Title")).alias("titulos"))
        .where(F.size("titulos") >= 2)
    )
