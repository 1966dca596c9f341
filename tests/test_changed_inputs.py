"""Jobs see what lies in their folder now, and stored tables what was published last."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from crosswalk.operators.graph import line_components
from crosswalk.operators.hierarchy import code_hierarchy_paths
from crosswalk.operators.quality import reporting_gaps, superseded_loads
from crosswalk.operators.suggest import suggest_codes_for_unmapped
from crosswalk.plans import jobs, pipeline
from crosswalk.plans.versions import read_parts, replace_parts
from crosswalk.schemas import DICTIONARY_COLUMNS, EXPORT_SCHEMA, RECORD_SCHEMA
from crosswalk.sql import reference_sql as sql
from tests.compare import diff, duck, rows_of_spark, rows_of_sql
from tests.conftest import data_folder

MONDAY = dt.date(2024, 1, 1)


def record(est=1, line=1, week=0, day=0, total=10, label="Asma", file="a.csv"):
    """A made-up delivery row."""
    fecha = MONDAY + dt.timedelta(weeks=week)
    loaded = dt.datetime(2024, 6, 1) + dt.timedelta(days=day)
    return (est, "Posta", "Posta", 1, line, label, total, 0, 0, 0, total, 0, fecha, 2024, week + 1, loaded, file)


def copy_tables(source: str, target: str, records: slice, rules: int | None = None) -> None:
    """The tables of ``source`` with some of their rows, over whatever ``target`` holds."""
    for name in ("mms_export", "cause_rules", "urgencias"):
        table = pq.read_table(os.path.join(source, f"{name}.parquet"))
        if name == "urgencias":
            table = table.take(list(range(*records.indices(table.num_rows))))
        if name == "cause_rules" and rules:
            table = table.sort_by("rule_order").slice(0, rules)
        pq.write_table(table, os.path.join(target, f"{name}.parquet"))


@pytest.mark.parametrize("change", [{"records": slice(None)}, {"records": slice(0, 2000), "rules": 10}])
def test_replaced_inputs_are_seen_in_the_same_session(spark, scratch, change):
    source = data_folder("sf0.001")
    cases = {
        jobs.mapping_coverage: sql.MAPPING_COVERAGE,
        jobs.derive_and_drop: sql.DERIVE_AND_DROP,
        jobs.clinical_records: sql.CLINICAL_RECORDS,
        jobs.null_fallback: sql.NULL_FALLBACK,
    }
    copy_tables(source, scratch, slice(0, 2000))
    for job in cases:
        job(spark, scratch).collect()
    copy_tables(source, scratch, **change)
    for job, query in cases.items():
        got, want = rows_of_spark(job(spark, scratch)), rows_of_sql(duck(scratch), query)
        assert got == want, (job.__name__, diff(got, want))


def test_streams_read_a_table_stored_as_a_folder(spark, scratch):
    copy_tables(data_folder("sf0.001"), scratch, slice(0, 1500))
    file = os.path.join(scratch, "urgencias.parquet")
    want = rows_of_spark(jobs.stream_mapping_coverage(spark, scratch))
    table = pq.read_table(file)
    folder = os.path.join(scratch, "parts")
    os.makedirs(os.path.join(folder, "urgencias.parquet"))
    for name in ("mms_export", "cause_rules"):
        os.link(os.path.join(scratch, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    for i in range(3):
        pq.write_table(table.slice(500 * i, 500), os.path.join(folder, "urgencias.parquet", f"part-{i}.parquet"))
    assert rows_of_spark(jobs.stream_mapping_coverage(spark, folder)) == want


def test_emptied_weeks_leave_and_unpublished_rows_stay_hidden(spark, scratch):
    root = os.path.join(scratch, "table")
    rows = lambda *weeks: spark.createDataFrame([(w, w * 10) for w in weeks], "n long, v long").select(
        "n", "v", F.date_add(F.lit(MONDAY), (F.col("n") * 7).cast("int")).alias("Fecha")
    )
    weeks = lambda *n: rows(*n).select("Fecha")
    replace_parts(spark, root, rows(1, 2, 3), weeks(1, 2, 3))
    replace_parts(spark, root, rows(3), weeks(2, 3))  # week 2 has become empty
    # A run that stopped before its manifest.
    rows(4).write.partitionBy("Fecha").parquet(f"{root}/rows/version=stopped")
    assert sorted(r.n for r in read_parts(spark, root).collect()) == [1, 3]
    replace_parts(spark, root, rows().where("false"), weeks(1, 3))
    assert read_parts(spark, root).count() == 0


def test_long_chains_of_lines_are_one_component(spark):
    edges = [(f"K{i}", line) for i in range(1, 180) for line in (i, i + 1)]
    found = line_components(spark.createDataFrame(edges, "glosa_norm string, IdCausa long")).collect()
    assert len(found) == 180 and {r.componente for r in found} == {1}


def test_deeply_nested_blocks_all_appear(spark, scratch):
    # Made-up sheet: ten nested blocks above one category.
    row = lambda code, title, kind, depth: ("f", title, code, title, kind, depth, "False", "01", None, "False", *[None] * 5)
    sheet = [row(None, "Chapter", "chapter", 1)] + [row(None, f"Block {d}", "block", d) for d in range(1, 11)]
    path = os.path.join(scratch, "export")
    spark.createDataFrame(sheet + [row("BA41", "Asthma", "category", 1)], EXPORT_SCHEMA).coalesce(1).write.parquet(path)
    found = code_hierarchy_paths(spark.read.schema(EXPORT_SCHEMA).parquet(path)).first()
    assert found.bloques == [f"Block {d}" for d in range(1, 11)] and found.nivel == 11


def test_superseded_loads_by_hand(spark):
    rows = [record(total=10), record(total=10), record(day=5, total=7, file="b.csv"), record(day=9, total=12, file="c.csv")]
    rows += [record(est=2, total=4), record(est=3, total=None), record(est=3, day=1, total=6, file="b.csv")]
    found = {r.Archivo: (r.reemplazadas, r.diferencia_total) for r in superseded_loads(spark.createDataFrame(rows, RECORD_SCHEMA)).collect()}
    assert found == {"a.csv": (3, 4), "b.csv": (1, 5)}


def test_reporting_gaps_by_hand(spark):
    rows = [record(week=w) for w in (0, 1, 4)] + [record(est=2, week=w) for w in (2, 3)] + [record(est=3)]
    found = reporting_gaps(spark.createDataFrame(rows, RECORD_SCHEMA)).collect()
    assert [(r.IdEstablecimiento, r.semanas_con_datos, r.semanas_faltantes) for r in found] == [
        (1, 3, [MONDAY + dt.timedelta(weeks=2), MONDAY + dt.timedelta(weeks=3)])
    ]


def test_small_establishments_have_exact_distinct_labels(spark):
    rows = spark.range(36_000).selectExpr("id % 3000 AS IdEstablecimiento", "concat('x', id) AS GlosaCausa")
    rows = rows.unionAll(spark.sql("SELECT 9999L, CAST(null AS string)"))
    found = {r.etiquetas for r in jobs.approx.approx_distinct_labels_by_establishment(rows).where("IdEstablecimiento <> 9999").collect()}
    assert found == {12.0}
    assert jobs.approx.approx_distinct_labels_by_establishment(rows).where("IdEstablecimiento = 9999").first().etiquetas == 0


def test_evidence_counts_every_line_with_mapped_rows(spark):
    # Made-up: the unmapped key appears on three lines, each mapped to another code.
    entry = lambda key, code: (key, key, code, "RESP", "RESP", False, False, "Exacta", "Bajo", "-", key)
    dictionary = spark.createDataFrame([entry("A", "C1"), entry("B", "C2"), entry("C", "C3")], ", ".join(
        f"{c} {'boolean' if c.startswith('es_') else 'string'}" for c in DICTIONARY_COLUMNS))
    rows = [(k, line, k) for line, k in enumerate("ABC")] + [("NEW", line, "NEW") for line in (0, 1, 2, 7) for _ in range(5)]
    keyed = spark.createDataFrame(rows, "glosa_norm string, IdCausa long, GlosaCausa string")
    found = suggest_codes_for_unmapped(keyed, dictionary).first()
    assert (found.lineas, found.lineas_con_evidencia) == (4, 3)


def test_count_check_passes_the_other_rows_on(spark, scratch):
    rows = spark.createDataFrame([record(total=5), record(total=5), record(total=None)], RECORD_SCHEMA)
    stage = pipeline.run_count_check(spark, rows, os.path.join(scratch, "out"))
    assert rows_of_spark(stage.passing) == rows_of_spark(rows.where("Total = 5"))
    assert [r.motivo for r in stage.quarantined.collect()] == ["total_nulo"]


def test_reports_of_a_run_hold_what_the_jobs_return(spark, scratch):
    folder, out = data_folder("sf0.001"), os.path.join(scratch, "out")
    records = spark.read.parquet(f"{folder}/urgencias.parquet").select("GlosaCausa", F.lit(7).alias("extra"), F.lit("x").alias("ES_TOTAL"))
    records.write.parquet(os.path.join(scratch, "records"))
    curated = pipeline.harmonise(spark, f"{folder}/mms_export.parquet", f"{folder}/cause_rules.parquet", os.path.join(scratch, "records"), out)
    assert curated.columns[:3] == ["GlosaCausa", "extra", "ES_TOTAL"] and "es_total_right" in curated.columns
    assert curated.where("extra = 7 AND ES_TOTAL = 'x'").count() == records.count()
    con = duck(folder)
    for name, query in {
        "catalog_profile": sql.CATALOG_PROFILE,
        "dictionary_profile": sql.DICTIONARY_PROFILE,
        "shadowed_rules": sql.SHADOWED_RULES,
        "unresolved_codes": sql.UNRESOLVED_CODES,
        "mapping_coverage": sql.MAPPING_COVERAGE,
    }.items():
        assert rows_of_spark(spark.read.parquet(f"{out}/reports/{name}")) == rows_of_sql(con, query), name
