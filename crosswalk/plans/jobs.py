"""Runnable jobs over a folder holding the three raw tables.

Each job takes a ``SparkSession`` and the folder that holds
``mms_export.parquet``, ``cause_rules.parquet`` and ``urgencias.parquet``, and
returns a DataFrame.  Jobs whose work includes writing tables write them
under the session's shared checkpoint folder (``spark.checkpoint.dir``) and
return what they wrote.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosswalk.functions import text
from crosswalk.operators import approx, catalog, curate, dictionary, graph, hierarchy, history, labels, misspellings, quality, reports, suggest, surveillance
from crosswalk.operators.common import ROWS, stored
from crosswalk.plans import changes, incremental, latest, pipeline
from crosswalk.schemas import ATTACHED_COLUMNS, LABEL_COLUMN, LOAD_TIME, NATURAL_KEY, RECORD_COLUMNS
from crosswalk.session import scratch_path
from crosswalk.sources import sinks, tables
from crosswalk.streaming import records as streams


class Inputs:
    """The raw tables of a folder and the tables derived from them.

    Derived tables are built lazily, once per instance.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, name: str) -> str:
        return tables.table_path(self.folder, name)

    @cached_property
    def export(self) -> DataFrame:
        return tables.read_export(self.spark, self.path(tables.EXPORT_TABLE))

    @cached_property
    def rules(self) -> DataFrame:
        return tables.read_rules(self.spark, self.path(tables.RULE_TABLE))

    @cached_property
    def records(self) -> DataFrame:
        return tables.read_records(self.spark, self.path(tables.RECORD_TABLE))

    @cached_property
    def catalog(self) -> DataFrame:
        return catalog.build_catalog(self.export)

    @cached_property
    def dictionary(self) -> DataFrame:
        return curate.prepared_dictionary(dictionary.build_dictionary(self.rules, self.catalog))

    @cached_property
    def curated(self) -> DataFrame:
        return curate.curate(self.records, self.dictionary, checked=True)

    @cached_property
    def keyed(self) -> DataFrame:
        return curate.derive_key(self.records)

    @cached_property
    def latest(self) -> DataFrame:
        return curate.curate(
            curate.latest_loads(self.records), self.dictionary, checked=True, spellings_from=self.records
        )

    def by_label(self, *by: str) -> DataFrame:
        """Records counted per label and ``by``, with their attentions: one scan, few rows."""
        counts = self.records.groupBy(LABEL_COLUMN, *by).agg(
            F.count(F.lit(1)).alias(ROWS), F.sum("Total").alias("Total")
        )
        return stored(counts, "label-counts")

    def curated_by_label(self, *by: str) -> DataFrame:
        return curate.curate(self.by_label(*by), self.dictionary, checked=True, per_record=True)

    def keyed_by_label(self, *by: str) -> DataFrame:
        return text.with_label_key(self.by_label(*by), LABEL_COLUMN, "glosa_norm")


# ---- classification export -------------------------------------------------


def project_rename(spark: SparkSession, folder: str) -> DataFrame:
    """Export columns renamed and reordered into catalog names, values untouched."""
    return catalog.project_rename(Inputs(spark, folder).export)


def filter_equals(spark: SparkSession, folder: str) -> DataFrame:
    """Export rows whose kind is exactly 'chapter'."""
    return catalog.chapters(Inputs(spark, folder).export)


def filter_non_blank(spark: SparkSession, folder: str) -> DataFrame:
    """Export rows whose code holds a non-white-space character, code kept as stored."""
    return catalog.coded_rows(Inputs(spark, folder).export)


def filter_null_not_in(spark: SparkSession, folder: str) -> DataFrame:
    """Coded-kind export rows without a chapter number (kind not chapter or block)."""
    return catalog.uncoded_chapterless(Inputs(spark, folder).export)


def strip_depth_markers(spark: SparkSession, folder: str) -> DataFrame:
    """Each export title with and without its leading depth markers."""
    return Inputs(spark, folder).export.select(
        F.col("LinearizationURI").alias("uri_mms"),
        F.col("Title").alias("title"),
        text.strip_depth_markers("Title").alias("descripcion"),
    )


def text_flag(spark: SparkSession, folder: str) -> DataFrame:
    """The leaf and residual text flags of each export row as booleans."""
    return Inputs(spark, folder).export.select(
        F.col("LinearizationURI").alias("uri_mms"),
        "isLeaf",
        "IsResidual",
        text.text_flag("isLeaf").alias("es_hoja"),
        text.text_flag("IsResidual").alias("es_residual"),
    )


def checked_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Each export row's depth as smallint; fails on a depth outside 0-255."""
    return Inputs(spark, folder).export.select(
        F.col("LinearizationURI").alias("uri_mms"),
        text.checked_depth("DepthInKind", "DepthInKind").alias("profundidad"),
    )


def chapter_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (chapter number, chapter title) pairs of the export."""
    return catalog.chapter_lookup(Inputs(spark, folder).export)


def join_chapter_name(spark: SparkSession, folder: str) -> DataFrame:
    """Each coded export row with the title of its chapter."""
    export = Inputs(spark, folder).export
    joined = catalog.join_chapter_name(catalog.coded_rows(export), catalog.chapter_lookup(export))
    return joined.select(
        F.col("Code").alias("codigo_tallo"), F.col("ChapterNo").alias("capitulo"), "nombre_capitulo"
    )


def build_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Stage 1: writes the catalog as zstd Parquet and returns it as written."""
    inputs = Inputs(spark, folder)
    return pipeline.run_catalog_stage(spark, inputs.export, scratch_path(spark, "catalog")).catalog


def catalog_profile(spark: SparkSession, folder: str) -> DataFrame:
    """One row: catalog codes, chapters, leaves and residual categories."""
    return catalog.catalog_profile(Inputs(spark, folder).catalog)


def catalog_chapter_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per chapter: codes, leaves, residual categories and deepest level."""
    return catalog.catalog_chapter_profile(Inputs(spark, folder).catalog)


def catalog_code_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Codes held by two or more catalog rows (they would multiply rows downstream)."""
    return catalog.catalog_code_collisions(Inputs(spark, folder).catalog)


def chapter_title_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Chapter numbers carrying two or more distinct titles."""
    return catalog.chapter_title_conflicts(Inputs(spark, folder).export)


# ---- rules and dictionary --------------------------------------------------


def rule_table(spark: SparkSession, folder: str) -> DataFrame:
    """The rule list, validated: no null field, no repeated rule_order."""
    return tables.rule_table(Inputs(spark, folder).rules)


def precision_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Each rule's semantic precision from its total and residual flags."""
    return Inputs(spark, folder).rules.select(
        "rule_order",
        "es_total",
        "es_residual",
        dictionary.precision_tier("es_total", "es_residual").alias("precision_semantica"),
    )


def series_break_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Each rule's series-break risk from its target code."""
    return Inputs(spark, folder).rules.select(
        "rule_order", "codigo", dictionary.series_break_risk("codigo").alias("riesgo_quiebre_serie")
    )


def first_rule_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """The earliest rule of each normalised label key."""
    kept = dictionary.first_rule_per_key(Inputs(spark, folder).rules)
    return kept.select("glosa_norm", "rule_order", "glosa_original", "codigo")


def shadowed_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rules discarded because an earlier rule has the same key."""
    return dictionary.shadowed_rules(Inputs(spark, folder).rules)


def rejected_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rules whose label normalises to the empty key."""
    return dictionary.rejected_rules(Inputs(spark, folder).rules)


def conflicting_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Keys whose rules point at more than one code."""
    return dictionary.conflicting_rules(Inputs(spark, folder).rules)


def join_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Every rule with the catalog description and chapter name of its code."""
    inputs = Inputs(spark, folder)
    return dictionary.join_catalog(inputs.rules, inputs.catalog)


def null_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Every rule's description and chapter name, missing ones filled with its group and '-'."""
    inputs = Inputs(spark, folder)
    return dictionary.null_fallback(inputs.rules, inputs.catalog)


def build_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Stage 2: writes the dictionary as zstd Parquet and returns it as written."""
    inputs = Inputs(spark, folder)
    return pipeline.run_dictionary_stage(
        spark, inputs.rules, inputs.catalog, scratch_path(spark, "dictionary")
    ).dictionary


def unresolved_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Dictionary codes found in no catalog row, exempt targets aside."""
    inputs = Inputs(spark, folder)
    return dictionary.unresolved_codes(dictionary.build_dictionary(inputs.rules, inputs.catalog), inputs.catalog)


def dictionary_profile(spark: SparkSession, folder: str) -> DataFrame:
    """One row: dictionary keys, keys per precision tier and high-risk keys."""
    inputs = Inputs(spark, folder)
    return dictionary.dictionary_profile(dictionary.build_dictionary(inputs.rules, inputs.catalog))


def dictionary_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Keys held by more than one dictionary row; curation stops when any exists."""
    inputs = Inputs(spark, folder)
    return dictionary.dictionary_key_collisions(dictionary.build_dictionary(inputs.rules, inputs.catalog))


# ---- records: scan, sink, label steps --------------------------------------


def parquet_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The raw records, read with their declared schema."""
    return Inputs(spark, folder).records


def parquet_zstd_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the records as zstd Parquet and returns them read back."""
    records = Inputs(spark, folder).records
    return sinks.write_and_reread(spark, records, scratch_path(spark, "records-zstd"))


def replace_nbsp(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct cause label with its no-break spaces made ordinary spaces."""
    return labels.distinct_label_step(Inputs(spark, folder).records, "replace_nbsp")


def strip_label_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct cause label without its leading spaces, hyphens and dots."""
    return labels.distinct_label_step(Inputs(spark, folder).records, "strip_label_prefix")


def strip_parentheticals(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct cause label with parenthesised spans replaced by one space."""
    return labels.distinct_label_step(Inputs(spark, folder).records, "strip_parentheticals")


def strip_code_suffix(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct cause label cut at its embedded classification code."""
    return labels.distinct_label_step(Inputs(spark, folder).records, "strip_code_suffix")


def trim_upper(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct cause label trimmed of Unicode white space and upper-cased."""
    return labels.distinct_label_step(Inputs(spark, folder).records, "trim_upper")


def label_key(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct cause label with its normalised join key."""
    return labels.distinct_label_step(Inputs(spark, folder).records, "label_key")


def derive_and_drop(spark: SparkSession, folder: str) -> DataFrame:
    """Every record followed by the label key of its cause label."""
    return Inputs(spark, folder).keyed


def quarantine_inconsistent_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Writes rows that pass the count checks and, apart from them, those that fail; returns the latter."""
    return pipeline.run_count_check(spark, Inputs(spark, folder).records, scratch_path(spark, "count-check")).quarantined


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Record rows delivered more than once, with their number of copies."""
    return quality.duplicate_deliveries(Inputs(spark, folder).records)


def superseded_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery file: rows replaced by a later load and the change in attentions."""
    return quality.superseded_loads(Inputs(spark, folder).records)


def records_as_known_on(spark: SparkSession, folder: str) -> DataFrame:
    """What each line of each week said two weeks after the week's end, before later corrections."""
    records = Inputs(spark, folder).records
    then = F.timestamp_seconds((F.unix_date("Fecha") + 21).cast("long") * 24 * 3600).alias("consulta")
    asked = records.select(*NATURAL_KEY, then).distinct()
    return history.records_as_known_on(records, asked, ["GlosaCausa", "Total"])


def reporting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Establishments with weeks missing inside their reporting span, and which."""
    return quality.reporting_gaps(Inputs(spark, folder).records)


def reconcile_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Each establishment's weekly subtotals against the detail lines they cover."""
    return quality.reconcile_subtotals(Inputs(spark, folder).latest)


def line_label_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per form line and year: rows, distinct keys and spellings, null labels."""
    return labels.line_label_drift(Inputs(spark, folder).keyed_by_label("IdCausa", "Anio"))


def approx_distinct_labels_by_establishment(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct cause spellings per establishment."""
    return approx.approx_distinct_labels_by_establishment(Inputs(spark, folder).records)


# ---- curation ---------------------------------------------------------------


def curate_records(spark: SparkSession, folder: str) -> DataFrame:
    """Stage 3 from the raw tables: writes curated records as zstd Parquet."""
    inputs = Inputs(spark, folder)
    return pipeline.run_curation_stage(
        spark, inputs.records, inputs.dictionary, scratch_path(spark, "curated")
    ).curated


def join_label_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Every record's identifiers and label with its key, code and precision tier."""
    inputs = Inputs(spark, folder)
    return curate.join_label_lookup(inputs.records, inputs.dictionary)


def harmonise_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """All three stages and their reports, written under a fresh output folder."""
    return pipeline.harmonise(
        spark,
        tables.table_path(folder, tables.EXPORT_TABLE),
        tables.table_path(folder, tables.RULE_TABLE),
        tables.table_path(folder, tables.RECORD_TABLE),
        scratch_path(spark, "harmonised"),
    )


def mapping_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """One row: total, mapped and unmapped records and the mapped share."""
    return reports.mapping_coverage(Inputs(spark, folder).curated_by_label())


def coverage_by_precision(spark: SparkSession, folder: str) -> DataFrame:
    """Records and share of records per precision tier (unmapped as a null tier)."""
    return reports.coverage_by_precision(Inputs(spark, folder).curated_by_label())


def clinical_records(spark: SparkSession, folder: str) -> DataFrame:
    """Curated records that are mapped and not operational."""
    return reports.clinical_records(Inputs(spark, folder).curated)


def rollup_by_code(spark: SparkSession, folder: str) -> DataFrame:
    """Records and summed attentions per target code."""
    return reports.rollup_by_code(Inputs(spark, folder).curated_by_label())


def series_break_split(spark: SparkSession, folder: str) -> DataFrame:
    """Records and high series-break-risk records per epidemiological group."""
    return reports.series_break_split(Inputs(spark, folder).curated_by_label())


def coverage_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Mapping coverage per reporting year."""
    return reports.coverage_by(Inputs(spark, folder).curated_by_label("Anio"), "Anio")


def coverage_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Mapping coverage per region and year, to see where new wording goes unmapped first."""
    return reports.coverage_by(Inputs(spark, folder).curated_by_label("CodigoRegion", "Anio"), "CodigoRegion", "Anio")


def coverage_by_facility_type(spark: SparkSession, folder: str) -> DataFrame:
    """Mapping coverage per establishment type."""
    return reports.coverage_by(Inputs(spark, folder).curated_by_label("TipoEstablecimiento"), "TipoEstablecimiento")


def coverage_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Mapping coverage for every combination of region, facility type and year, with all totals."""
    by = ("CodigoRegion", "TipoEstablecimiento", "Anio")
    return reports.coverage_cube(Inputs(spark, folder).curated_by_label(*by), *by)


def unmapped_by_line(spark: SparkSession, folder: str) -> DataFrame:
    """Per form line: records, unmapped records and their share."""
    return reports.unmapped_by_line(Inputs(spark, folder).curated_by_label("IdCausa"))


def approx_total_quantiles_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of attentions per group."""
    return approx.approx_total_quantiles_by_group(Inputs(spark, folder).curated)


def label_variants_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Per matched dictionary key: distinct raw spellings and matching records."""
    inputs = Inputs(spark, folder)
    return labels.label_variants_per_key(inputs.keyed_by_label(), inputs.dictionary)


def rule_usage_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Records matched by each dictionary key per year."""
    inputs = Inputs(spark, folder)
    return labels.rule_usage_by_year(inputs.keyed_by_label("Anio"), inputs.dictionary)


def unused_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Dictionary keys that no record matches."""
    inputs = Inputs(spark, folder)
    return labels.unused_rules(inputs.keyed_by_label(), inputs.dictionary)


def unmapped_labels_ranked(spark: SparkSession, folder: str) -> DataFrame:
    """Keys of unmapped records ranked by how many records they hold."""
    inputs = Inputs(spark, folder)
    return labels.unmapped_labels_ranked(inputs.keyed_by_label(), inputs.dictionary)


def approx_top_unmapped_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 keys holding the most unmapped records."""
    inputs = Inputs(spark, folder)
    return labels.approx_top_unmapped_labels(inputs.keyed_by_label(), inputs.dictionary)


def label_line_components(spark: SparkSession, folder: str) -> DataFrame:
    """Label keys grouped by the form lines that connect them across years."""
    return graph.label_line_components(Inputs(spark, folder).keyed_by_label("IdCausa"))


def suggest_codes_for_unmapped(spark: SparkSession, folder: str) -> DataFrame:
    """A suggested code for each frequent unmapped key, voted by its form lines."""
    inputs = Inputs(spark, folder)
    return suggest.suggest_codes_for_unmapped(inputs.keyed_by_label("IdCausa"), inputs.dictionary)


def rule_candidates_review(spark: SparkSession, folder: str) -> DataFrame:
    """Every unmapped key with a suggested code and the dictionary keys most like it."""
    inputs = Inputs(spark, folder)
    return suggest.rule_candidates_review(inputs.keyed_by_label("IdCausa"), inputs.dictionary)


def match_misspelt_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Unmapped keys with the dictionary keys at most two edits away, to recover their records."""
    inputs = Inputs(spark, folder)
    unmapped = labels.unmapped_label_counts(inputs.keyed_by_label(), inputs.dictionary)
    return misspellings.match_misspelt_labels(unmapped, inputs.dictionary)


def code_hierarchy_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Each catalog code's chapter, block path and parent codes."""
    return hierarchy.code_hierarchy_paths(Inputs(spark, folder).export)


# ---- latest loads ----------------------------------------------------------


def curate_latest_records(spark: SparkSession, folder: str) -> DataFrame:
    """Merges every delivery into a fresh latest-load table and returns it."""
    inputs = Inputs(spark, folder)
    loads = curate.latest_by_week(inputs.records)
    curated = curate.curate(loads, inputs.dictionary, checked=True, spellings_from=inputs.records, grouped_by="Fecha")
    return latest.upsert_latest(spark, scratch_path(spark, "latest"), curated, by_week=True)


def update_series_by_changes(spark: SparkSession, folder: str, lots: int = 3) -> DataFrame:
    """Applies the delivery files in several lots to a fresh weekly series per code and returns it."""
    curated, root = Inputs(spark, folder).curated, scratch_path(spark, "series-by-changes")
    for lot in range(lots):
        changes.apply_deliveries(spark, root, curated.where(F.pmod(F.xxhash64("Archivo"), F.lit(lots)) == lot))
    return changes.read_series(spark, root)


def curate_new_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """One incremental run over a fresh state folder; returns the committed rows."""
    inputs = Inputs(spark, folder)
    root = scratch_path(spark, "incremental")
    incremental.run_once(spark, inputs.records, inputs.dictionary, root)
    return incremental.committed_rows(spark, root, RECORD_COLUMNS + ATTACHED_COLUMNS)


# ---- streaming --------------------------------------------------------------


def _record_stream(spark: SparkSession, folder: str) -> DataFrame:
    return streams.record_stream(spark, tables.table_path(folder, tables.RECORD_TABLE))


def stream_curate_records(spark: SparkSession, folder: str) -> DataFrame:
    """Streams the records through curation until all have arrived; returns the sink."""
    inputs = Inputs(spark, folder)
    out, ckpt = scratch_path(spark, "stream-curated"), scratch_path(spark, "stream-curated-ckpt")
    streams.start_curation(_record_stream(spark, folder), inputs.dictionary, out, ckpt).awaitTermination()
    return streams.read_curation(spark, out, RECORD_COLUMNS + ATTACHED_COLUMNS)


def stream_latest_records(spark: SparkSession, folder: str) -> DataFrame:
    """Streams the records into the latest-load table; returns the table."""
    inputs = Inputs(spark, folder)
    table, ckpt = scratch_path(spark, "stream-latest"), scratch_path(spark, "stream-latest-ckpt")
    streams.start_latest(_record_stream(spark, folder), inputs.dictionary, table, ckpt).awaitTermination()
    return latest.read_latest(spark, table).select(*RECORD_COLUMNS + ATTACHED_COLUMNS)


def stream_weekly_cases_by_code(spark: SparkSession, folder: str) -> DataFrame:
    """Streams the records, keeping the weekly series per code current; returns it.

    The latest loads are kept with the columns that the series is made from, so
    that no others are read, moved and stored.
    """
    inputs = Inputs(spark, folder)
    table, series = scratch_path(spark, "stream-latest"), scratch_path(spark, "stream-weekly")
    ckpt = scratch_path(spark, "stream-weekly-ckpt")
    stream = _record_stream(spark, folder).select(*NATURAL_KEY, LOAD_TIME, LABEL_COLUMN, "Total")
    streams.start_latest(stream, inputs.dictionary, table, ckpt, series_table=series).awaitTermination()
    return latest.read_latest(spark, series).select(reports.CODE, "Fecha", "registros", "casos")


def stream_mapping_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Streams the records through the coverage counters; returns the final row."""
    inputs = Inputs(spark, folder)
    out, ckpt = scratch_path(spark, "stream-coverage"), scratch_path(spark, "stream-coverage-ckpt")
    streams.start_coverage(_record_stream(spark, folder), inputs.dictionary, out, ckpt).awaitTermination()
    return streams.read_coverage(spark, out)


def stream_silent_establishments(spark: SparkSession, folder: str) -> DataFrame:
    """Streams the records past a timer per establishment; returns the alerts."""
    out, ckpt = scratch_path(spark, "stream-silence"), scratch_path(spark, "stream-silence-ckpt")
    streams.start_silence_alerts(_record_stream(spark, folder), out, ckpt).awaitTermination()
    return streams.read_silence_alerts(spark, out)


def weekly_cases_by_code(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly clinical records and attentions per code, over latest loads."""
    return reports.weekly_cases_by_code(Inputs(spark, folder).latest)


def weekly_cases_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly clinical attentions and age bands per epidemiological group."""
    return reports.weekly_cases_by_group(Inputs(spark, folder).latest)


def series_break_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly clinical records and attentions split by series-break risk."""
    return reports.series_break_by_year(Inputs(spark, folder).latest)


def coverage_by_precision_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Attentions and their share per precision tier, over latest loads."""
    return reports.coverage_by_precision_cases(Inputs(spark, folder).latest)


# ---- surveillance -----------------------------------------------------------


def reporting_triangle(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly clinical cases per group by how late they were reported or corrected."""
    inputs = Inputs(spark, folder)
    return surveillance.reporting_triangle(inputs.records, inputs.dictionary)


def endemic_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly clinical cases per group against the quartiles of earlier years."""
    return surveillance.endemic_channel(Inputs(spark, folder).latest)


def nowcast_weekly_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Final weekly cases per group, estimated from early reports, next to what became of them."""
    inputs = Inputs(spark, folder)
    triangle = stored(surveillance.reporting_triangle(inputs.records, inputs.dictionary), "reporting-triangle")
    last_load = inputs.records.agg(F.max(F.unix_seconds(LOAD_TIME))).first()[0]
    return surveillance.nowcast_weekly_cases(triangle, last_load or 0)


def outbreak_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Each outbreak per epidemiological group: its weeks, peak and excess cases."""
    return surveillance.outbreak_episodes(endemic_channel(spark, folder))


def series_change_points(spark: SparkSession, folder: str) -> DataFrame:
    """The lasting levels of every code's weekly cases."""
    inputs = Inputs(spark, folder)
    return surveillance.series_change_points(reports.weekly_cases_by_code(inputs.latest), inputs.records)
