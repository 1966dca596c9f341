"""Reports over curated records: coverage, roll-ups and clinical case series.

Every report is a grouped aggregation.  Spark computes partial aggregates in
each task before the shuffle, so a hot group (the total line, or the
unmapped null group) reaches the exchange as one row per task, not as its
raw rows.  Reports that count records also accept records grouped by label
beforehand, with the column ``ROWS`` saying how many each row stands for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crosswalk.operators.common import ratio, records_in
from crosswalk.operators.dictionary import RISK_HIGH
from crosswalk.schemas import AGE_BANDS, OPERATIONAL_CODE

CODE = "codigo_tallo_cie11"


def is_mapped() -> Column:
    """A record is mapped when it has a code; the operational sentinel counts."""
    return F.col(CODE).isNotNull()


def is_clinical(drop_totals: bool = False) -> Column:
    """Mapped, not operational, and (optionally) not a total line."""
    cond = is_mapped() & (F.col(CODE) != OPERATIONAL_CODE)
    if drop_totals:
        cond = cond & ~F.coalesce(F.col("es_total"), F.lit(False))
    return cond


def clinical_records(curated: DataFrame, drop_totals: bool = False) -> DataFrame:
    """Clinical rows, unchanged; operational and unmapped rows are left out.

    Totals share a column with their details, so summing all clinical rows
    double-counts; pass ``drop_totals=True`` before adding cases up.
    """
    return curated.where(is_clinical(drop_totals))


def mapping_coverage(curated: DataFrame) -> DataFrame:
    """One row: total, mapped and unmapped records and the mapped share."""
    counts = curated.agg(records_in(curated).alias("total"), records_in(curated, is_mapped()).alias("mapped"))
    return counts.select(
        "total",
        "mapped",
        (F.col("total") - F.col("mapped")).alias("unmapped"),
        ratio(F.col("mapped"), F.col("total")).alias("ratio"),
    )


def coverage_by(curated: DataFrame, *by: str) -> DataFrame:
    """Total rows, mapped rows and their ratio per group."""
    return (
        curated.groupBy(*by)
        .agg(records_in(curated).alias("total"), records_in(curated, is_mapped()).alias("mapped"))
        .withColumn("ratio", ratio(F.col("mapped"), F.col("total")))
    )


def coverage_cube(curated: DataFrame, *by: str) -> DataFrame:
    """Coverage for every combination of ``by``, from single groups up to all records.

    ``nivel`` says which columns a row is a total over: one bit per column, the
    last one lowest, set where it is summed up.  A null group of a column has its bit unset.
    """
    return (
        curated.cube(*by)
        .agg(F.grouping_id().cast("int").alias("nivel"), records_in(curated).alias("total"), records_in(curated, is_mapped()).alias("mapped"))
        .withColumn("ratio", ratio(F.col("mapped"), F.col("total")))
    )


def _with_share(df: DataFrame, value: str) -> DataFrame:
    """Add ``share`` = value / sum of values.  The input has one row per
    precision tier (at most four), so the unpartitioned window is bounded."""
    total = F.sum(value).over(Window.partitionBy())
    return df.withColumn("share", ratio(F.col(value), total))


def coverage_by_precision(curated: DataFrame) -> DataFrame:
    """Rows and share of rows per precision tier; unmapped rows form a null tier."""
    counts = curated.groupBy("precision_semantica").agg(records_in(curated).alias("registros"))
    return _with_share(counts, "registros")


def coverage_by_precision_cases(latest: DataFrame) -> DataFrame:
    """Attentions (sum of ``Total``) and their share per precision tier."""
    sums = latest.groupBy("precision_semantica").agg(F.sum("Total").alias("casos"))
    return _with_share(sums, "casos")


def rollup_by_code(curated: DataFrame, by: tuple[str, ...] = (), weight: str = "Total") -> DataFrame:
    """Rows and summed attentions per target code: spellings sharing a code merge."""
    return curated.groupBy(CODE, *by).agg(
        records_in(curated).alias("registros"), F.sum(weight).alias("casos")
    )


def series_break_split(curated: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Rows and high series-break-risk rows per epidemiological group."""
    return curated.groupBy("grupo_epidemiologico", *by).agg(
        records_in(curated).alias("registros"),
        records_in(curated, F.col("riesgo_quiebre_serie") == RISK_HIGH).alias("registros_alto"),
    )


def weekly_cases_by_code(latest: DataFrame) -> DataFrame:
    """Weekly clinical series per code, over latest loads, total lines excluded."""
    return (
        clinical_records(latest, drop_totals=True)
        .groupBy(CODE, "Fecha")
        .agg(F.count(F.lit(1)).alias("registros"), F.sum("Total").alias("casos"))
    )


def weekly_cases_by_group(latest: DataFrame) -> DataFrame:
    """Weekly clinical cases and age bands per epidemiological group."""
    return (
        clinical_records(latest, drop_totals=True)
        .groupBy("grupo_epidemiologico", "Fecha")
        .agg(F.sum("Total").alias("casos"), *[F.sum(b).alias(b.lower()) for b in AGE_BANDS])
    )


def series_break_by_year(latest: DataFrame) -> DataFrame:
    """Yearly clinical rows and cases split by series-break risk."""
    return (
        clinical_records(latest, drop_totals=True)
        .groupBy("Anio", "riesgo_quiebre_serie")
        .agg(F.count(F.lit(1)).alias("registros"), F.sum("Total").alias("casos"))
    )


def unmapped_by_line(curated: DataFrame) -> DataFrame:
    """Per form line: rows, unmapped rows (null labels included) and their ratio."""
    return (
        curated.groupBy("IdCausa")
        .agg(records_in(curated).alias("registros"), records_in(curated, ~is_mapped()).alias("sin_mapear"))
        .withColumn("ratio_sin_mapear", ratio(F.col("sin_mapear"), F.col("registros")))
    )
