"""Suggest target codes for frequent unmapped label keys, for rule review.

A form line (``IdCausa``) keeps its meaning across years, so the codes that
mapped records of a line carry are evidence for the unmapped spellings of
that line.  Each unmapped key collects votes from the lines it appears on:
a line that holds ``n`` of the key's unmapped rows gives each code ``n``
times that code's share of the line's mapped rows.  The code with the most
votes is suggested, with its share of the key's votes as confidence.

Both sides are aggregated before they meet (per key and line, per line and
code), so the hot total line contributes a handful of rows, not its records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crosswalk.operators.common import records_in, stored
from crosswalk.operators.curate import prepared_dictionary
from crosswalk.schemas import LABEL_COLUMN

# A key is "frequent" from this many unmapped rows on.
MIN_RECORDS = 10
# A word of a key: letters, their combining marks, and digits.
WORD_PATTERN = r"[\p{L}\p{M}\p{Nd}]+"


def suggest_codes_for_unmapped(
    keyed: DataFrame, dictionary: DataFrame, min_records: int = MIN_RECORDS, label_col: str = LABEL_COLUMN
) -> DataFrame:
    """Per frequent unmapped key: rows, suggested code, confidence and evidence.

    Columns: ``glosa_norm``, ``registros`` (unmapped rows), ``codigo_sugerido``,
    ``confianza`` (share of the key's votes, 0-1), ``lineas`` (form lines the
    key appears on), ``lineas_con_evidencia`` (those with mapped rows) and
    ``grupo_epidemiologico`` of the suggested code.  Keys whose lines carry no
    mapped rows get a null suggestion.
    """
    lookup = prepared_dictionary(dictionary)
    codes = lookup.select(F.col("glosa_norm").alias("_k"), "codigo_tallo_cie11", "grupo_epidemiologico")
    labelled = keyed.where(F.col(label_col).isNotNull())
    matched = labelled.join(codes, labelled["glosa_norm"] == codes["_k"], "left")

    unmapped = (
        matched.where(F.col("codigo_tallo_cie11").isNull() & (F.col("glosa_norm") != ""))
        .groupBy("glosa_norm", "IdCausa")
        .agg(records_in(keyed).alias("n"))
    )
    per_key = unmapped.groupBy("glosa_norm").agg(
        F.sum("n").alias("registros"), F.count(F.lit(1)).alias("lineas")
    ).where(F.col("registros") >= min_records)

    line_codes = (
        matched.where(F.col("codigo_tallo_cie11").isNotNull())
        .groupBy("IdCausa", "codigo_tallo_cie11")
        .agg(records_in(keyed).alias("c"))
        .withColumn("share", F.col("c") / F.sum("c").over(Window.partitionBy("IdCausa")))
    )
    votes = (
        unmapped.join(per_key.select("glosa_norm"), "glosa_norm", "left_semi")
        .join(line_codes, "IdCausa")
        .groupBy("glosa_norm", "codigo_tallo_cie11")
        .agg(F.sum(F.col("n") * F.col("share")).alias("votos"))
    )
    evidence = (
        unmapped.join(line_codes.select("IdCausa").distinct(), "IdCausa", "left_semi")
        .groupBy("glosa_norm")
        .agg(F.count(F.lit(1)).alias("lineas_voto"))
    )
    by_key = Window.partitionBy("glosa_norm")
    best = (
        votes.withColumn("confianza", F.col("votos") / F.sum("votos").over(by_key))
        .withColumn(
            "_rank",
            F.row_number().over(by_key.orderBy(F.col("votos").desc(), F.col("codigo_tallo_cie11").asc())),
        )
        .where(F.col("_rank") == 1)
    )
    groups = lookup.groupBy("codigo_tallo_cie11").agg(F.min("grupo_epidemiologico").alias("grupo_epidemiologico"))
    return (
        per_key.join(best, "glosa_norm", "left")
        .join(evidence, "glosa_norm", "left")
        .join(groups, "codigo_tallo_cie11", "left")
        .select(
            "glosa_norm",
            "registros",
            F.col("codigo_tallo_cie11").alias("codigo_sugerido"),
            "confianza",
            "lineas",
            F.coalesce("lineas_voto", F.lit(0)).alias("lineas_con_evidencia"),
            "grupo_epidemiologico",
        )
    )


def _words(keys: DataFrame, key: str) -> DataFrame:
    """One row per distinct word of each key."""
    words = F.array_distinct(F.regexp_extract_all(key, F.lit(WORD_PATTERN), F.lit(0)))
    return keys.select(key, F.explode(words).alias("_word"))


def rule_candidates_review(keyed: DataFrame, dictionary: DataFrame, label_col: str = LABEL_COLUMN) -> DataFrame:
    """Every unmapped key with its suggested code and the dictionary keys most like it.

    Columns: ``glosa_norm``, ``registros`` (unmapped rows), ``codigo_sugerido``
    (see :func:`suggest_codes_for_unmapped`; null for rare keys),
    ``palabras_comunes`` (most words that a dictionary key shares with this one)
    and ``llaves_parecidas`` (all dictionary keys that share so many, sorted;
    empty when none shares a word).  Each key meets dictionary keys only, a short
    list, so a frequent word adds no more pairs than there are rules.
    """
    lookup = prepared_dictionary(dictionary)
    unmapped = stored(
        keyed.where(F.col(label_col).isNotNull())
        .join(lookup, "glosa_norm", "left_anti")
        .groupBy("glosa_norm")
        .agg(records_in(keyed).alias("registros")),
        "unmapped-keys",
    )
    known = _words(lookup.select(F.col("glosa_norm").alias("_llave")), "_llave")
    alike = (
        _words(unmapped, "glosa_norm")
        .join(known, "_word")
        .groupBy("glosa_norm", "_llave")
        .agg(F.count(F.lit(1)).cast("int").alias("_n"))
        .groupBy("glosa_norm", "_n")
        .agg(F.sort_array(F.collect_list("_llave")).alias("_llaves"))
        .groupBy("glosa_norm")
        .agg(F.max("_n").alias("_n"), F.max_by("_llaves", "_n").alias("_llaves"))
    )
    suggested = suggest_codes_for_unmapped(keyed, dictionary, label_col=label_col).select("glosa_norm", "codigo_sugerido")
    return (
        unmapped.join(suggested, "glosa_norm", "left")
        .join(alike, "glosa_norm", "left")
        .select(
            "glosa_norm",
            "registros",
            "codigo_sugerido",
            F.coalesce("_n", F.lit(0)).alias("palabras_comunes"),
            F.coalesce("_llaves", F.array().cast("array<string>")).alias("llaves_parecidas"),
        )
    )
