"""Turn ordered mapping rules into a deduplicated, graded label dictionary.

Rules map a cause label, as some year's form wrote it, to a target code.
Labels are keyed with :func:`crosswalk.functions.text.label_key`; when several
rules share a key the earliest one (lowest ``rule_order``) wins.  Each kept
rule is graded by semantic precision and series-break risk and enriched with
the catalog's description and chapter name.

The rule list is hand-written and small, so the window below shuffles a few
hundred rows; everything per rule is computed here, once, rather than per
record at curation time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crosswalk.functions.text import label_key
from crosswalk.operators.common import count_where
from crosswalk.schemas import DICTIONARY_COLUMNS, SERIES_BREAK_CODES, UNRESOLVED_EXEMPT

TIER_AGGREGATED = "Agregada"
TIER_PROXY = "Proxy"
TIER_EXACT = "Exacta"
RISK_HIGH = "Alto"
RISK_LOW = "Bajo"


def precision_tier(is_total: Column | str, is_residual: Column | str) -> Column:
    """``Agregada`` for totals, else ``Proxy`` for residual lines, else ``Exacta``."""
    t = F.col(is_total) if isinstance(is_total, str) else is_total
    r = F.col(is_residual) if isinstance(is_residual, str) else is_residual
    return F.when(t, TIER_AGGREGATED).when(r, TIER_PROXY).otherwise(TIER_EXACT)


def series_break_risk(code: Column | str, break_codes: tuple[str, ...] = SERIES_BREAK_CODES) -> Column:
    """``Alto`` when the target code changed chapter between revisions, else ``Bajo``."""
    c = F.col(code) if isinstance(code, str) else code
    return F.when(c.isin(*break_codes), RISK_HIGH).otherwise(RISK_LOW)


def keyed_rules(rules: DataFrame) -> DataFrame:
    """Rules with their label key in ``glosa_norm``."""
    return rules.withColumn("glosa_norm", label_key("glosa_original"))


def usable_key() -> Column:
    """A key that can match: neither null nor empty."""
    return F.col("glosa_norm").isNotNull() & (F.col("glosa_norm") != "")


def rejected_rules(rules: DataFrame) -> DataFrame:
    """Rules whose label keys to the empty string: they could only match junk."""
    return keyed_rules(rules).where(~usable_key()).select("rule_order", "glosa_original", "codigo")


def ranked_rules(rules: DataFrame) -> DataFrame:
    """Usable rules with their rank within the key and the key's winning order."""
    by_key = Window.partitionBy("glosa_norm")
    keyed = keyed_rules(rules)
    return (
        keyed.where(usable_key())
        .withColumn("_rank", F.row_number().over(by_key.orderBy("rule_order")))
        .withColumn("kept_rule_order", F.min("rule_order").over(by_key))
    )


def first_rule_per_key(rules: DataFrame) -> DataFrame:
    """The earliest rule of each non-empty key, all rule fields kept."""
    return ranked_rules(rules).where(F.col("_rank") == 1).drop("_rank", "kept_rule_order")


def shadowed_rules(rules: DataFrame) -> DataFrame:
    """Rules discarded because an earlier rule has the same key."""
    return (
        ranked_rules(rules)
        .where(F.col("_rank") > 1)
        .select("rule_order", "glosa_original", "codigo", "glosa_norm", "kept_rule_order")
    )


def conflicting_rules(rules: DataFrame) -> DataFrame:
    """Keys whose rules point at two or more distinct codes."""
    keyed = keyed_rules(rules)
    return (
        keyed.where(usable_key())
        .groupBy("glosa_norm")
        .agg(
            F.sort_array(F.collect_set("codigo")).alias("codigos"),
            F.count(F.lit(1)).alias("n_reglas"),
            F.min_by("codigo", "rule_order").alias("kept_codigo"),
        )
        .where(F.size("codigos") >= 2)
    )


def _catalog_lookup(catalog: DataFrame) -> DataFrame:
    return catalog.select(
        F.col("codigo_tallo").alias("_code"),
        F.col("descripcion").alias("_descripcion"),
        F.col("nombre_capitulo").alias("_nombre_capitulo"),
    )


def attach_catalog(rules: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rules with ``_descripcion`` and ``_nombre_capitulo`` of their exact code.

    Codes are compared exactly (case and spaces count).  A rule with no
    catalog row gets nulls; a code held by several catalog rows repeats the rule.
    """
    lookup = _catalog_lookup(catalog)
    return rules.join(lookup, rules["codigo"] == lookup["_code"], "left").drop("_code")


def join_catalog(rules: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every rule with the description and chapter name of its exact code."""
    return attach_catalog(rules, catalog).select(
        "rule_order",
        "codigo",
        F.col("_descripcion").alias("descripcion"),
        F.col("_nombre_capitulo").alias("nombre_capitulo"),
    )


def null_fallback(rules: DataFrame, catalog: DataFrame) -> DataFrame:
    """As :func:`join_catalog`, a missing description filled with the rule's
    group and a missing chapter name with ``-``."""
    return attach_catalog(rules, catalog).select(
        "rule_order",
        "codigo",
        F.coalesce("_descripcion", "grupo_epi").alias("descripcion_cie11"),
        F.coalesce("_nombre_capitulo", F.lit("-")).alias("nombre_capitulo"),
    )


def build_dictionary(
    rules: DataFrame, catalog: DataFrame, break_codes: tuple[str, ...] = SERIES_BREAK_CODES
) -> DataFrame:
    """The eleven-column dictionary: one row per non-empty label key.

    Rules with an empty key are rejected, the earliest rule wins per key, and
    the winner is graded and enriched from the catalog.
    """
    enriched = attach_catalog(first_rule_per_key(rules), catalog)
    return enriched.select(
        "glosa_norm",
        "glosa_original",
        F.col("codigo").alias("codigo_tallo_cie11"),
        F.col("grupo_epi").alias("grupo_epidemiologico"),
        F.col("grupo_gest").alias("grupo_gestion_red"),
        "es_total",
        "es_residual",
        precision_tier("es_total", "es_residual").alias("precision_semantica"),
        series_break_risk("codigo", break_codes).alias("riesgo_quiebre_serie"),
        F.coalesce("_nombre_capitulo", F.lit("-")).alias("nombre_capitulo"),
        F.coalesce("_descripcion", "grupo_epi").alias("descripcion_cie11"),
    ).select(*DICTIONARY_COLUMNS)


def unresolved_codes(
    dictionary: DataFrame, catalog: DataFrame, exempt: tuple[str, ...] = UNRESOLVED_EXEMPT
) -> DataFrame:
    """Dictionary keys whose code is in no catalog row, exempt targets aside.

    A report, not a gate: the sentinel and chapter-level targets are not
    catalog codes by design.
    """
    codes = catalog.select(F.col("codigo_tallo").alias("_code")).distinct()
    candidates = dictionary.where(~F.col("codigo_tallo_cie11").isin(*exempt))
    return candidates.join(codes, candidates["codigo_tallo_cie11"] == codes["_code"], "left_anti").select(
        "glosa_norm", "glosa_original", "codigo_tallo_cie11"
    )


def dictionary_profile(dictionary: DataFrame) -> DataFrame:
    """One row: keys, keys per precision tier and high-risk keys."""
    tier = F.col("precision_semantica")
    return dictionary.agg(
        F.count(F.lit(1)).alias("llaves"),
        count_where(tier == TIER_EXACT).alias("exactas"),
        count_where(tier == TIER_AGGREGATED).alias("agregadas"),
        count_where(tier == TIER_PROXY).alias("proxy"),
        count_where(F.col("riesgo_quiebre_serie") == RISK_HIGH).alias("quiebre_alto"),
    )


def dictionary_key_collisions(dictionary: DataFrame) -> DataFrame:
    """Keys held by more than one dictionary row (only possible when catalog
    rows share a code).  Curation must not proceed while any is returned."""
    return (
        dictionary.groupBy("glosa_norm")
        .agg(F.count(F.lit(1)).alias("filas"))
        .where(F.col("filas") > 1)
    )
