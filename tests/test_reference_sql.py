"""Each job equals its reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from crosswalk.operators.curate import DuplicateKeyError
from crosswalk.plans import jobs
from crosswalk.sql import reference_sql as sql
from tests.compare import diff, duck, rows_of_spark, rows_of_sql
from tests.conftest import data_folder

CASES = {
    "build_catalog": (jobs.build_catalog, sql.BUILD_CATALOG),
    "catalog_profile": (jobs.catalog_profile, sql.CATALOG_PROFILE),
    "catalog_chapter_profile": (jobs.catalog_chapter_profile, sql.CATALOG_CHAPTER_PROFILE),
    "catalog_code_collisions": (jobs.catalog_code_collisions, sql.CATALOG_CODE_COLLISIONS),
    "chapter_lookup": (jobs.chapter_lookup, sql.CHAPTER_LOOKUP),
    "chapter_title_conflicts": (jobs.chapter_title_conflicts, sql.CHAPTER_TITLE_CONFLICTS),
    "join_chapter_name": (jobs.join_chapter_name, sql.JOIN_CHAPTER_NAME),
    "project_rename": (jobs.project_rename, sql.PROJECT_RENAME),
    "filter_equals": (jobs.filter_equals, sql.FILTER_EQUALS),
    "filter_non_blank": (jobs.filter_non_blank, sql.FILTER_NON_BLANK),
    "filter_null_not_in": (jobs.filter_null_not_in, sql.FILTER_NULL_NOT_IN),
    "strip_depth_markers": (jobs.strip_depth_markers, sql.STRIP_DEPTH_MARKERS),
    "text_flag": (jobs.text_flag, sql.TEXT_FLAG),
    "checked_depth": (jobs.checked_depth, sql.CHECKED_DEPTH),
    "rule_table": (jobs.rule_table, sql.RULE_TABLE),
    "precision_tier": (jobs.precision_tier, sql.PRECISION_TIER),
    "series_break_risk": (jobs.series_break_risk, sql.SERIES_BREAK_RISK),
    "first_rule_per_key": (jobs.first_rule_per_key, sql.FIRST_RULE_PER_KEY),
    "shadowed_rules": (jobs.shadowed_rules, sql.SHADOWED_RULES),
    "rejected_rules": (jobs.rejected_rules, sql.REJECTED_RULES),
    "conflicting_rules": (jobs.conflicting_rules, sql.CONFLICTING_RULES),
    "join_catalog": (jobs.join_catalog, sql.JOIN_CATALOG),
    "null_fallback": (jobs.null_fallback, sql.NULL_FALLBACK),
    "build_dictionary": (jobs.build_dictionary, sql.BUILD_DICTIONARY),
    "unresolved_codes": (jobs.unresolved_codes, sql.UNRESOLVED_CODES),
    "dictionary_profile": (jobs.dictionary_profile, sql.DICTIONARY_PROFILE),
    "dictionary_key_collisions": (jobs.dictionary_key_collisions, sql.DICTIONARY_KEY_COLLISIONS),
    "parquet_scan": (jobs.parquet_scan, sql.PARQUET_SCAN),
    "parquet_zstd_sink": (jobs.parquet_zstd_sink, sql.PARQUET_SCAN),
    "replace_nbsp": (jobs.replace_nbsp, sql.REPLACE_NBSP),
    "strip_label_prefix": (jobs.strip_label_prefix, sql.STRIP_LABEL_PREFIX),
    "strip_parentheticals": (jobs.strip_parentheticals, sql.STRIP_PARENTHETICALS),
    "strip_code_suffix": (jobs.strip_code_suffix, sql.STRIP_CODE_SUFFIX),
    "trim_upper": (jobs.trim_upper, sql.TRIM_UPPER),
    "label_key": (jobs.label_key, sql.LABEL_KEY),
    "derive_and_drop": (jobs.derive_and_drop, sql.DERIVE_AND_DROP),
    "quarantine_inconsistent_counts": (jobs.quarantine_inconsistent_counts, sql.QUARANTINE_INCONSISTENT_COUNTS),
    "duplicate_deliveries": (jobs.duplicate_deliveries, sql.DUPLICATE_DELIVERIES),
    "line_label_drift": (jobs.line_label_drift, sql.LINE_LABEL_DRIFT),
    "curate_records": (jobs.curate_records, sql.CURATE_RECORDS),
    "harmonise_end_to_end": (jobs.harmonise_end_to_end, sql.CURATE_RECORDS),
    "join_label_lookup": (jobs.join_label_lookup, sql.JOIN_LABEL_LOOKUP),
    "mapping_coverage": (jobs.mapping_coverage, sql.MAPPING_COVERAGE),
    "coverage_by_precision": (jobs.coverage_by_precision, sql.COVERAGE_BY_PRECISION),
    "clinical_records": (jobs.clinical_records, sql.CLINICAL_RECORDS),
    "rollup_by_code": (jobs.rollup_by_code, sql.ROLLUP_BY_CODE),
    "series_break_split": (jobs.series_break_split, sql.SERIES_BREAK_SPLIT),
    "coverage_by_year": (jobs.coverage_by_year, sql.COVERAGE_BY_YEAR),
    "coverage_by_facility_type": (jobs.coverage_by_facility_type, sql.COVERAGE_BY_FACILITY_TYPE),
    "unmapped_by_line": (jobs.unmapped_by_line, sql.UNMAPPED_BY_LINE),
    "label_variants_per_key": (jobs.label_variants_per_key, sql.LABEL_VARIANTS_PER_KEY),
    "rule_usage_by_year": (jobs.rule_usage_by_year, sql.RULE_USAGE_BY_YEAR),
    "unused_rules": (jobs.unused_rules, sql.UNUSED_RULES),
    "unmapped_labels_ranked": (jobs.unmapped_labels_ranked, sql.UNMAPPED_LABELS_RANKED),
    "curate_latest_records": (jobs.curate_latest_records, sql.CURATE_LATEST_RECORDS),
    "weekly_cases_by_code": (jobs.weekly_cases_by_code, sql.WEEKLY_CASES_BY_CODE),
    "weekly_cases_by_group": (jobs.weekly_cases_by_group, sql.WEEKLY_CASES_BY_GROUP),
    "series_break_by_year": (jobs.series_break_by_year, sql.SERIES_BREAK_BY_YEAR),
    "coverage_by_precision_cases": (jobs.coverage_by_precision_cases, sql.COVERAGE_BY_PRECISION_CASES),
    "curate_new_deliveries": (jobs.curate_new_deliveries, sql.CURATE_RECORDS),
    "superseded_loads": (jobs.superseded_loads, sql.SUPERSEDED_LOADS),
    "reporting_gaps": (jobs.reporting_gaps, sql.REPORTING_GAPS),
    "approx_top_unmapped_labels": (jobs.approx_top_unmapped_labels, sql.APPROX_TOP_UNMAPPED_LABELS),
    "label_line_components": (jobs.label_line_components, sql.LABEL_LINE_COMPONENTS),
    "coverage_by_region": (jobs.coverage_by_region, sql.COVERAGE_BY_REGION),
    "reporting_triangle": (jobs.reporting_triangle, sql.REPORTING_TRIANGLE),
    "endemic_channel": (jobs.endemic_channel, sql.ENDEMIC_CHANNEL),
    "nowcast_weekly_cases": (jobs.nowcast_weekly_cases, sql.NOWCAST_WEEKLY_CASES),
    "outbreak_episodes": (jobs.outbreak_episodes, sql.OUTBREAK_EPISODES),
    "coverage_cube": (jobs.coverage_cube, sql.COVERAGE_CUBE),
    "records_as_known_on": (jobs.records_as_known_on, sql.RECORDS_AS_KNOWN_ON),
    "update_series_by_changes": (jobs.update_series_by_changes, sql.UPDATE_SERIES_BY_CHANGES),
    "reconcile_subtotals": (jobs.reconcile_subtotals, sql.RECONCILE_SUBTOTALS),
    "rule_candidates_review": (
        lambda spark, folder: jobs.rule_candidates_review(spark, folder).drop("codigo_sugerido"),
        sql.RULE_CANDIDATES_REVIEW,
    ),
    "stream_curate_records": (jobs.stream_curate_records, sql.CURATE_RECORDS),
    "stream_latest_records": (jobs.stream_latest_records, sql.CURATE_LATEST_RECORDS),
    "stream_weekly_cases_by_code": (jobs.stream_weekly_cases_by_code, sql.WEEKLY_CASES_BY_CODE),
    "stream_silent_establishments": (jobs.stream_silent_establishments, sql.STREAM_SILENT_ESTABLISHMENTS),
    "stream_mapping_coverage": (jobs.stream_mapping_coverage, sql.MAPPING_COVERAGE),
}


# Jobs whose input is the curated records: they refuse to run when the
# dictionary holds a key twice, since every matching record would repeat.
NEEDS_UNIQUE_KEYS = {
    "clinical_records", "coverage_by_facility_type", "coverage_by_precision", "coverage_by_precision_cases",
    "coverage_by_year", "curate_latest_records", "curate_records", "harmonise_end_to_end", "join_label_lookup",
    "label_variants_per_key", "mapping_coverage", "rollup_by_code", "rule_usage_by_year", "series_break_by_year",
    "series_break_split", "unmapped_by_line", "unmapped_labels_ranked", "unused_rules", "weekly_cases_by_code",
    "weekly_cases_by_group", "curate_new_deliveries", "stream_curate_records", "stream_latest_records",
    "stream_weekly_cases_by_code", "stream_mapping_coverage", "approx_top_unmapped_labels",
    "coverage_by_region", "reporting_triangle", "endemic_channel", "rule_candidates_review",
    "nowcast_weekly_cases", "outbreak_episodes", "reconcile_subtotals",
    "coverage_cube", "update_series_by_changes",
}


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def folder(request):
    return data_folder(request.param)


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, folder, con, name):
    job, query = CASES[name]
    if name in NEEDS_UNIQUE_KEYS and con.sql(sql.DICTIONARY_KEY_COLLISIONS).fetchall():
        with pytest.raises(DuplicateKeyError):
            job(spark, folder).collect()
        return
    got = rows_of_spark(job(spark, folder))
    want = rows_of_sql(con, query)
    assert got == want, diff(got, want)
