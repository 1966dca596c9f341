"""Delivery quality checks on raw records: repeats and inconsistent counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crosswalk.operators.common import count_where
from crosswalk.operators.reports import CODE, is_clinical
from crosswalk.schemas import AGE_BANDS, DELIVERY_FILE, LOAD_TIME, NATURAL_KEY

REASON_TOTAL_NULL = "total_nulo"
REASON_BAND_NULL = "banda_nula"
REASON_SUM_DIFFERS = "suma_distinta"


def count_problem() -> Column:
    """The first failed count check of a row, or null when all pass."""
    any_band_null = F.lit(False)
    for band in AGE_BANDS:
        any_band_null = any_band_null | F.col(band).isNull()
    band_sum = sum((F.col(b) for b in AGE_BANDS[1:]), F.col(AGE_BANDS[0]))
    return (
        F.when(F.col("Total").isNull(), REASON_TOTAL_NULL)
        .when(any_band_null, REASON_BAND_NULL)
        .when(F.col("Total") != band_sum, REASON_SUM_DIFFERS)
    )


def split_inconsistent(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(passing, quarantined)``: rows passing every check, unchanged, and
    failing rows with their first failed check in ``motivo``."""
    tagged = records.withColumn("motivo", count_problem())
    passing = tagged.where(F.col("motivo").isNull()).drop("motivo")
    return passing, tagged.where(F.col("motivo").isNotNull())


def duplicate_deliveries(records: DataFrame) -> DataFrame:
    """Rows delivered more than once (all columns equal, nulls equal), with
    their number of copies.  Corrections differ in load time and are not repeats."""
    return (
        records.groupBy(*records.columns)
        .agg(F.count(F.lit(1)).alias("copias"))
        .where(F.col("copias") >= 2)
    )


def superseded_loads(records: DataFrame) -> DataFrame:
    """Per delivery file: rows that a later load of the same establishment,
    form line and week replaced, and the change in attentions it brought.

    ``reemplazadas`` counts the file's superseded rows (exact repeats of the
    latest load are not superseded); ``diferencia_total`` sums, over those
    rows, the latest load's ``Total`` minus the replaced ``Total`` (null
    Totals ignored).

    The rows of a natural key meet in one sort, the only step that holds many
    rows in memory at once.  Copies stay rows of their own: they have the same
    load time, so each counts as replaced or none does.
    """
    by_key = Window.partitionBy(*NATURAL_KEY)
    replaced = records.select(
        DELIVERY_FILE,
        LOAD_TIME,
        "Total",
        F.max(LOAD_TIME).over(by_key).alias("_latest"),
        F.max_by("Total", LOAD_TIME).over(by_key).alias("_total"),
    ).where(F.col(LOAD_TIME) < F.col("_latest"))
    return replaced.groupBy(DELIVERY_FILE).agg(
        F.count(F.lit(1)).alias("reemplazadas"),
        F.sum(F.col("_total") - F.col("Total")).alias("diferencia_total"),
    )


def reporting_gaps(records: DataFrame) -> DataFrame:
    """Establishments with weeks missing inside their reporting span.

    Per establishment: first and last reported week, weeks with at least one
    row, and the missing Mondays in between (sorted).  The reported weeks are
    a partial distinct over two columns; each establishment's calendar is
    generated from its own span (at most one row per week), and anti-joined
    with the weeks it reported.
    """
    est = "IdEstablecimiento"
    weeks = records.select(est, "Fecha").distinct()
    span = weeks.groupBy(est).agg(
        F.min("Fecha").alias("primera_semana"),
        F.max("Fecha").alias("ultima_semana"),
        F.count(F.lit(1)).alias("semanas_con_datos"),
    )
    calendar = span.select(
        est, F.explode(F.sequence("primera_semana", "ultima_semana", F.expr("INTERVAL 7 DAYS"))).alias("Fecha")
    )
    missing = (
        calendar.join(weeks, [est, "Fecha"], "left_anti")
        .groupBy(est)
        .agg(F.sort_array(F.collect_list("Fecha")).alias("semanas_faltantes"))
    )
    return span.join(missing, est).select(
        est,
        "primera_semana",
        "ultima_semana",
        "semanas_con_datos",
        F.size("semanas_faltantes").cast("bigint").alias("n_faltantes"),
        "semanas_faltantes",
    )


def reconcile_subtotals(latest: DataFrame) -> DataFrame:
    """Weekly subtotals of an establishment against the detail lines they cover.

    ``latest`` holds curated latest loads.  One row per establishment, week and
    ``grupo_gestion_red`` with a subtotal line: ``subtotal`` and ``detalle`` sum
    the attentions of either kind (null when none is known), ``diferencia`` is
    what the details leave open, and ``lineas_sin_codigo`` counts the unmapped
    lines of that establishment and week, which may explain it.  Establishment
    and week have few lines, and one shuffle on them serves window and groups.
    """
    delivery = Window.partitionBy("IdEstablecimiento", "Fecha")
    rows = latest.select("IdEstablecimiento", "Fecha", "grupo_gestion_red", "Total", CODE, F.coalesce("es_total", F.lit(False)).alias("es_total"))
    rows = rows.withColumn("lineas_sin_codigo", count_where(F.col(CODE).isNull()).over(delivery)).where(is_clinical())
    total, detail = F.col("es_total"), ~F.col("es_total")
    sums = rows.groupBy("IdEstablecimiento", "Fecha", "grupo_gestion_red", "lineas_sin_codigo").agg(
        count_where(total).alias("_subtotals"),
        F.sum(F.when(total, F.col("Total"))).alias("subtotal"),
        F.sum(F.when(detail, F.col("Total"))).alias("detalle"),
        count_where(detail).alias("lineas_detalle"),
    )
    return sums.where("_subtotals > 0").select(
        "IdEstablecimiento",
        "Fecha",
        "grupo_gestion_red",
        "subtotal",
        "detalle",
        (F.col("subtotal") - F.col("detalle")).alias("diferencia"),
        "lineas_detalle",
        "lineas_sin_codigo",
    )
