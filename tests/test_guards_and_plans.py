"""Jobs fail where they must, keep every record, and plan as intended."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from crosswalk.operators.catalog import build_catalog
from crosswalk.operators.curate import curate, latest_by_week
from crosswalk.plans import jobs, pipeline
from crosswalk.schemas import EXPORT_SCHEMA, RULE_SCHEMA
from crosswalk.sources.tables import rule_table
from tests.compare import rows_of_spark
from tests.conftest import data_folder

FOLDER = data_folder("sf0.001")


def _rules(spark, rows):
    return spark.createDataFrame(rows, RULE_SCHEMA)


def test_rule_table_rejects_repeated_order_and_null_fields(spark):
    # Made-up rules for the test.
    good = [(10, "Influenza", "1E32", "RESP", "RESP", False, False), (20, "Asma", "CA23", "RESP", "RESP", False, False)]
    assert rule_table(_rules(spark, good)).count() == 2
    with pytest.raises(ValueError, match="repeats"):
        rule_table(_rules(spark, good + [(10, "Gripe", "1E32", "RESP", "RESP", False, False)]))
    with pytest.raises(ValueError, match="null field: codigo"):
        rule_table(_rules(spark, good + [(30, "Gripe", None, "RESP", "RESP", False, False)]))


def test_catalog_fails_on_a_kept_depth_outside_range(spark):
    # Made-up export rows: the uncoded row's bad depth is not kept, the coded one's is.
    row = ("f", "m", "BA41", "- x", "category", 300, "False", "11", None, "False", None, None, None, None, None)
    uncoded = ("f", "m", None, "- x", "block", 999, "False", "11", None, "False", None, None, None, None, None)
    assert build_catalog(spark.createDataFrame([uncoded], EXPORT_SCHEMA)).count() == 0
    with pytest.raises(Exception, match="outside 0-255"):
        build_catalog(spark.createDataFrame([row], EXPORT_SCHEMA)).collect()


def test_harmonise_raises_on_a_missing_input_and_writes_nothing(spark, scratch):
    out = os.path.join(scratch, "out")
    with pytest.raises(FileNotFoundError, match="missing input"):
        pipeline.harmonise(
            spark,
            os.path.join(FOLDER, "mms_export.parquet"),
            os.path.join(scratch, "no_rules.parquet"),
            os.path.join(FOLDER, "urgencias.parquet"),
            out,
        )
    assert not os.path.exists(out)


def test_harmonise_writes_all_tables_and_reports(spark, scratch):
    out = os.path.join(scratch, "out")
    curated = pipeline.harmonise(
        spark,
        os.path.join(FOLDER, "mms_export.parquet"),
        os.path.join(FOLDER, "cause_rules.parquet"),
        os.path.join(FOLDER, "urgencias.parquet"),
        out,
    )
    assert curated.count() == jobs.Inputs(spark, FOLDER).records.count()
    for name in ("catalog", "dictionary", "curated"):
        assert os.path.exists(os.path.join(out, name, "_SUCCESS"))
    for name in ("catalog_profile", "dictionary_profile", "shadowed_rules", "unresolved_codes", "mapping_coverage"):
        assert os.path.exists(os.path.join(out, "reports", name, "_SUCCESS"))
    coverage = spark.read.parquet(os.path.join(out, "reports", "mapping_coverage")).first()
    assert coverage.total == curated.count() and coverage.mapped == curated.where("codigo_tallo_cie11 IS NOT NULL").count()


def test_curation_keeps_every_record_whatever_the_partitioning(spark):
    inputs = jobs.Inputs(spark, FOLDER)
    base = rows_of_spark(inputs.curated)
    raw = rows_of_spark(inputs.records)
    assert sum(base.values()) == sum(raw.values())
    width = len(inputs.records.columns)
    assert rows_of_spark(inputs.curated.select(*inputs.records.columns)) == raw
    for parts in (1, 3, 17):
        again = curate(inputs.records.repartition(parts), inputs.dictionary, checked=True)
        assert rows_of_spark(again) == base
    direct = curate(inputs.records, inputs.dictionary, checked=True, per_record=True)
    assert rows_of_spark(direct) == base
    assert width == 17


def _children(node):
    seq = node.children()
    return [seq.apply(i) for i in range(seq.size())]


def _nodes(node):
    yield node
    for child in _children(node):
        yield from _nodes(child)


def test_curation_plan_broadcasts_and_stays_in_the_jvm(spark):
    df = jobs.Inputs(spark, FOLDER).curated
    df.write.format("noop").mode("overwrite").save()
    executed = df._jdf.queryExecution().executedPlan()
    plan = executed.toString()
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "Python" not in plan
    final = executed.executedPlan() if executed.nodeName() == "AdaptiveSparkPlan" else executed
    join = next(n for n in _nodes(final) if n.nodeName() == "BroadcastHashJoin")
    streamed = {n.nodeName() for n in _nodes(join.streamedPlan())}
    # The records flow from their scan into the join without any shuffle.
    assert not {name for name in streamed if "Shuffle" in name or "Exchange" in name}, streamed
    assert any("Scan" in name for name in streamed)


def test_dictionary_keys_are_unique_and_first_rule_wins(spark):
    inputs = jobs.Inputs(spark, FOLDER)
    d = inputs.dictionary
    assert d.count() == d.select("glosa_norm").distinct().count()
    shadowed = jobs.shadowed_rules(spark, FOLDER)
    kept = jobs.first_rule_per_key(spark, FOLDER)
    rejected = jobs.rejected_rules(spark, FOLDER)
    assert shadowed.count() + kept.count() + rejected.count() == inputs.rules.count()
    bad = shadowed.join(kept, "glosa_norm").where(F.col("kept_rule_order") != kept["rule_order"])
    assert bad.count() == 0


def test_rerun_into_the_same_folder_sees_new_inputs(spark, scratch):
    import pyarrow.parquet as pq

    out = os.path.join(scratch, "out")
    rules_dir = os.path.join(scratch, "rules")
    os.makedirs(rules_dir)
    rules = pq.read_table(os.path.join(FOLDER, "cause_rules.parquet"))
    args = (os.path.join(FOLDER, "mms_export.parquet"), None, os.path.join(FOLDER, "urgencias.parquet"), out)
    first_path = os.path.join(rules_dir, "all.parquet")
    pq.write_table(rules, first_path)
    first = pipeline.harmonise(spark, args[0], first_path, args[2], out)
    mapped_first = first.where("codigo_tallo_cie11 IS NOT NULL").count()
    # Same output folder, a rule list cut to its first ten rules.
    fewer_path = os.path.join(rules_dir, "fewer.parquet")
    pq.write_table(rules.sort_by("rule_order").slice(0, 10), fewer_path)
    second = pipeline.harmonise(spark, args[0], fewer_path, args[2], out)
    dictionary = spark.read.parquet(os.path.join(out, "dictionary"))
    assert dictionary.count() <= 10
    assert second.where("codigo_tallo_cie11 IS NOT NULL").count() < mapped_first
    assert second.select("codigo_tallo_cie11").distinct().join(
        dictionary.select(F.col("codigo_tallo_cie11")), "codigo_tallo_cie11", "left_anti"
    ).where("codigo_tallo_cie11 IS NOT NULL").count() == 0


def test_written_tables_are_zstd(spark, scratch):
    import glob

    import pyarrow.parquet as pq

    out = os.path.join(scratch, "sink")
    jobs.sinks.write_zstd(jobs.Inputs(spark, FOLDER).records, out)
    files = glob.glob(os.path.join(out, "*.parquet"))
    assert files
    assert {pq.ParquetFile(f).metadata.row_group(0).column(0).compression for f in files} == {"ZSTD"}
    jobs.sinks.write_zstd(jobs.Inputs(spark, FOLDER).records.limit(3), out)
    assert spark.read.parquet(out).count() == 3


def test_rules_from_a_list_and_from_csv(spark, scratch):
    from crosswalk.sources.tables import read_rules_csv, rules_from_list

    # Made-up rules for the test.
    listed = [
        ("Influenza (J09-J11)", "1E32", "RESPIRATORIO", "RESPIRATORIO", False, False),
        ("- INFLUENZA", "XXXX", "RESPIRATORIO", "RESPIRATORIO", False, False),
    ]
    rules = rules_from_list(spark, listed)
    assert [r.rule_order for r in rules.orderBy("rule_order").collect()] == [10, 20]
    kept = jobs.dictionary.first_rule_per_key(rules).collect()
    assert [(r.glosa_norm, r.codigo) for r in kept] == [("INFLUENZA", "1E32")]
    path = os.path.join(scratch, "rules.csv")
    rules.toPandas().to_csv(path, index=False)
    assert rows_of_spark(read_rules_csv(spark, path)) == rows_of_spark(rules)


def test_large_lookups_take_the_shuffle_path_with_the_same_result(spark):
    inputs = jobs.Inputs(spark, FOLDER)
    base, keyed = rows_of_spark(inputs.curated), rows_of_spark(inputs.keyed)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        large = jobs.Inputs(spark, FOLDER)
        for frame, want in ((large.curated, base), (large.keyed, keyed)):
            assert "BroadcastHashJoin" not in frame._jdf.queryExecution().executedPlan().toString()
            assert rows_of_spark(frame) == want
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_label_reports_broadcast_the_dictionary_keys(spark):
    df = jobs.approx_top_unmapped_labels(spark, FOLDER)
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan
    assert "SortMergeJoin" not in plan


def test_superseded_loads_hold_the_rows_of_a_key_once(spark):
    plan = jobs.superseded_loads(spark, FOLDER)._jdf.queryExecution().sparkPlan()
    window = next(n for n in _nodes(plan) if n.nodeName() == "Window")
    # No hash table of all rows besides the sort.
    assert not [n.nodeName() for n in _nodes(window) if "Aggregate" in n.nodeName()]


@pytest.mark.parametrize("per_record", [True, False])
def test_latest_loads_move_once_and_unsorted_to_their_week(spark, per_record):
    inputs = jobs.Inputs(spark, FOLDER)
    loads = latest_by_week(inputs.records)
    df = curate(loads, inputs.dictionary, checked=True, per_record=per_record, spellings_from=inputs.records, grouped_by="Fecha")
    moves = [n for n in _nodes(df._jdf.queryExecution().executedPlan().executedPlan()) if n.nodeName() == "Exchange"]
    assert len(moves) == 1
    assert not [n.nodeName() for n in _nodes(moves[0]) if n.nodeName() in ("Sort", "Window", "WindowGroupLimit")]


@pytest.mark.parametrize("name", ["curate_latest_records", "stream_latest_records", "stream_weekly_cases_by_code"])
def test_latest_loads_stay_right_with_a_lookup_too_large_to_send(spark, monkeypatch, name):
    want = rows_of_spark(getattr(jobs, name)(spark, FOLDER))
    monkeypatch.setattr("crosswalk.operators.curate.SENT_ROWS", 0)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert rows_of_spark(getattr(jobs, name)(spark, FOLDER)) == want
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
