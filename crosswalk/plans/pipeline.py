"""The three harmonisation stages as Spark jobs, and the end-to-end run.

Stage 1 flattens the classification export into the catalog, stage 2 turns
the rules into the dictionary, stage 3 curates the records.  Each stage
writes zstd Parquet and the next stage reads the written table back, so a
failure late in the run never recomputes earlier stages and lineage stays
short.  Each stage
also writes its reports, small tables next to the outputs.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from crosswalk.operators.catalog import build_catalog, catalog_profile
from crosswalk.operators.curate import attached_names, curate, prepared_dictionary
from crosswalk.operators.dictionary import build_dictionary, dictionary_profile, shadowed_rules, unresolved_codes
from crosswalk.operators.quality import split_inconsistent
from crosswalk.operators.reports import CODE
from crosswalk.schemas import LABEL_COLUMN, SERIES_BREAK_CODES, UNRESOLVED_EXEMPT
from crosswalk.sources.sinks import write_and_reread, write_zstd
from crosswalk.sources.tables import read_export, read_rules, require, rule_table
from crosswalk.sources.workbook import read_workbook

log = logging.getLogger("crosswalk")


@dataclass
class CatalogStage:
    catalog: DataFrame
    profile: DataFrame


@dataclass
class CountCheckStage:
    passing: DataFrame
    quarantined: DataFrame


@dataclass
class DictionaryStage:
    dictionary: DataFrame
    shadowed: DataFrame
    unresolved: DataFrame
    profile: DataFrame


@dataclass
class CurationStage:
    curated: DataFrame
    coverage: DataFrame


def _report(spark: SparkSession, report: DataFrame, out_dir: str, name: str) -> DataFrame:
    """Write a report as one file under ``reports`` and return it as written."""
    return write_and_reread(spark, report.coalesce(1), f"{out_dir}/reports/{name}")


def run_count_check(spark: SparkSession, records: DataFrame, out_dir: str) -> CountCheckStage:
    """Write records that pass the count checks, unchanged, and set the others aside."""
    passing, quarantined = split_inconsistent(records)
    return CountCheckStage(
        write_and_reread(spark, passing, f"{out_dir}/passing"),
        write_and_reread(spark, quarantined, f"{out_dir}/quarantine"),
    )


def run_catalog_stage(spark: SparkSession, export: DataFrame, out_dir: str) -> CatalogStage:
    """Build and write the catalog; fails on a depth outside 0-255."""
    catalog = write_and_reread(spark, build_catalog(export), f"{out_dir}/catalog")
    profile = _report(spark, catalog_profile(catalog), out_dir, "catalog_profile")
    log.info("catalog profile: %s", profile.first().asDict())
    return CatalogStage(catalog, profile)


def catalog_from_workbook(spark: SparkSession, path: str, out_dir: str) -> CatalogStage:
    """The catalog of a classification workbook, as its publisher delivers it.

    Fails when the workbook is missing; otherwise as :func:`run_catalog_stage`.
    """
    return run_catalog_stage(spark, read_workbook(spark, path), out_dir)


def run_dictionary_stage(
    spark: SparkSession,
    rules: DataFrame,
    catalog: DataFrame,
    out_dir: str,
    break_codes: tuple[str, ...] = SERIES_BREAK_CODES,
    exempt: tuple[str, ...] = UNRESOLVED_EXEMPT,
) -> DictionaryStage:
    """Validate the rules, build and write the dictionary, and report on it."""
    rules = rule_table(rules)
    dictionary = write_and_reread(spark, build_dictionary(rules, catalog, break_codes), f"{out_dir}/dictionary")
    stage = DictionaryStage(
        dictionary=dictionary,
        shadowed=_report(spark, shadowed_rules(rules), out_dir, "shadowed_rules"),
        unresolved=_report(spark, unresolved_codes(dictionary, catalog, exempt), out_dir, "unresolved_codes"),
        profile=_report(spark, dictionary_profile(dictionary), out_dir, "dictionary_profile"),
    )
    log.info("dictionary profile: %s", stage.profile.first().asDict())
    return stage


def run_curation_stage(spark: SparkSession, records: DataFrame, dictionary: DataFrame, out_dir: str) -> CurationStage:
    """Curate and write the records, measuring coverage during the write.

    The dictionary is checked for repeated keys before anything is written.
    Coverage counts are collected with an observation on the write itself,
    so the curated table is not scanned a second time.
    """
    if LABEL_COLUMN not in records.columns:
        raise ValueError(f"the records have no column {LABEL_COLUMN}")
    lookup = prepared_dictionary(dictionary)
    code = F.col(attached_names(records)[CODE])
    observation = Observation("coverage")
    curated = curate(records, lookup, checked=True).observe(
        observation, F.count(F.lit(1)).alias("total"), F.count(code).alias("mapped")
    )
    path = f"{out_dir}/curated"
    write_zstd(curated, path)
    counts = observation.get
    total, mapped = int(counts["total"]), int(counts["mapped"])
    coverage = spark.createDataFrame(
        [(total, mapped, total - mapped, mapped / total if total else None)],
        "total bigint, mapped bigint, unmapped bigint, ratio double",
    )
    coverage = _report(spark, coverage, out_dir, "mapping_coverage")
    log.info("mapping coverage: total=%d mapped=%d", total, mapped)
    return CurationStage(spark.read.schema(curated.schema).parquet(path), coverage)


def harmonise(
    spark: SparkSession,
    export_path: str,
    rules_path: str,
    records_path: str,
    out_dir: str,
    break_codes: tuple[str, ...] = SERIES_BREAK_CODES,
    exempt: tuple[str, ...] = UNRESOLVED_EXEMPT,
) -> DataFrame:
    """Catalog, dictionary and curated records, with their five reports.

    The export is a Parquet table or, when its path ends in ``.xlsx``, a
    workbook.  The records may have any columns besides the label: all are
    carried into the result.

    Raises before any work when an input is missing, and before the records
    are written when a dictionary key repeats.  Outputs are replaced on rerun:
    ``catalog``, ``dictionary``, ``curated`` and ``reports/<name>`` under
    ``out_dir``.  Returns the curated records as written.
    """
    require(spark, export_path, rules_path, records_path)
    export = read_workbook(spark, export_path) if export_path.endswith(".xlsx") else read_export(spark, export_path)
    cat = run_catalog_stage(spark, export, out_dir)
    dic = run_dictionary_stage(spark, read_rules(spark, rules_path), cat.catalog, out_dir, break_codes, exempt)
    cur = run_curation_stage(spark, spark.read.parquet(records_path), dic.dictionary, out_dir)
    return cur.curated
