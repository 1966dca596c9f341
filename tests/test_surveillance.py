"""Reporting delays, outbreak bands and re-curation on small hand-made rows."""

from __future__ import annotations

import datetime as dt
import os

from crosswalk.operators.curate import curate
from crosswalk.operators.suggest import rule_candidates_review
from crosswalk.operators.surveillance import endemic_channel, reporting_triangle
from crosswalk.plans import recurate
from crosswalk.schemas import DICTIONARY_COLUMNS, RECORD_COLUMNS, RECORD_SCHEMA
from tests.compare import diff, rows_of_spark

MONDAY = dt.date(2024, 1, 1)


def record(est=1, line=1, day=0, total=10, label="Asma"):
    """A made-up load, ``day`` days after the end of its week."""
    loaded = dt.datetime(2024, 1, 8) + dt.timedelta(days=day)
    return (est, "Posta", "Posta", 1, line, label, total, 0, 0, 0, total, 0, MONDAY, 2024, 1, loaded, "a.csv")


def dictionary(spark, *entries):
    """Made-up entries ``(key, code, group, is total)``."""
    rows = [(k, k, code, group, "R", total, False, "Exacta", "Bajo", "-", k) for k, code, group, total in entries]
    return spark.createDataFrame(rows, ", ".join(f"{c} {'boolean' if c.startswith('es_') else 'string'}" for c in DICTIONARY_COLUMNS))


def test_reporting_triangle_by_hand(spark):
    entries = dictionary(spark, ("ASMA", "C1", "RESP", False), ("GRIPE", "C2", "INF", False), ("TODO", "C3", "RESP", True))
    rows = [
        record(total=10), record(total=10), record(day=15, total=7),  # a copy, then a correction
        record(est=2, day=-1, total=4), record(est=2, day=7, total=5, label="Gripe"),  # moves to another group
        record(est=3, total=6), record(est=3, day=1, total=9, label=None),  # taken back by an unmapped load
        record(est=4, total=None), record(est=5, label="Todo"),
    ]
    found = reporting_triangle(spark.createDataFrame(rows, RECORD_SCHEMA), entries).collect()
    assert {(r.grupo_epidemiologico, r.semanas_retraso): r.casos_netos for r in found} == {
        ("RESP", 0): 10 + 6 - 6 + 0, ("RESP", 2): -3, ("RESP", -1): 4, ("RESP", 1): -4, ("INF", 1): 5,
    }


def test_endemic_channel_by_hand(spark):
    cases = {2019: 10, 2020: None, 2021: 20, 2022: 40, 2023: 31, 2024: 5}
    rows = [("C1", False, "RESP", year, 7, total) for year, total in cases.items()]
    latest = spark.createDataFrame(
        rows, "codigo_tallo_cie11 string, es_total boolean, grupo_epidemiologico string, Anio int, Semana int, Total long"
    )
    found = {r.Anio: (r.anios_previos, r.q1, r.q2, r.q3, r.zona) for r in endemic_channel(latest).collect()}
    assert found == {
        2019: (0, None, None, None, None),
        2020: (1, 10.0, 10.0, 10.0, None),
        2021: (1, 10.0, 10.0, 10.0, "epidemia"),
        2022: (2, 12.5, 15.0, 17.5, "epidemia"),
        2023: (3, 15.0, 20.0, 30.0, "epidemia"),
        2024: (4, 17.5, 25.5, 33.25, "exito"),
    }


def test_review_sheet_lists_all_keys_that_share_most_words(spark):
    entries = dictionary(spark, *[(k, "C1", "RESP", False) for k in ("ASMA AGUDA", "CRISIS DE ASMA", "GRIPE")])
    labels = [("DE ASMA, AGUDA", 1), ("DE ASMA, AGUDA", 1), ("", 1), ("OTRA", 1), ("GRIPE", 1)]
    keyed = spark.createDataFrame([(k, line, k) for k, line in labels], "glosa_norm string, IdCausa long, GlosaCausa string")
    found = {r.glosa_norm: (r.registros, r.palabras_comunes, r.llaves_parecidas) for r in rule_candidates_review(keyed, entries).collect()}
    assert found == {"DE ASMA, AGUDA": (2, 2, ["ASMA AGUDA", "CRISIS DE ASMA"]), "": (1, 0, []), "OTRA": (1, 0, [])}


def test_stored_records_follow_the_rules(spark, scratch):
    former = dictionary(spark, ("ASMA", "C1", "RESP", False), ("GRIPE", "C2", "INF", False), ("TOS", "C4", "RESP", False))
    revised = dictionary(spark, ("ASMA", "C9", "RESP", False), ("GRIPE", "C2", "OTRO", False), ("NADA", "C5", "RESP", False))
    labels = ["Asma", " asma", "Gripe", "Tos", None, "Otra", "Asma"]
    records = spark.createDataFrame([record(est=i, label=label) for i, label in enumerate(labels)], RECORD_SCHEMA)
    table = os.path.join(scratch, "table")
    recurate.store_curated(spark, table, records, former)
    report = recurate.update_curated(spark, table, former, revised, RECORD_COLUMNS)
    assert {tuple(r) for r in report.collect()} == {("ASMA", "C1", "C9", 3), ("TOS", "C4", None, 1), ("NADA", None, "C5", 0)}
    want = curate(records, revised, checked=True)
    got, want = rows_of_spark(recurate.read_curated(spark, table).select(want.columns)), rows_of_spark(want)
    assert got == want, diff(got, want)
    # The same rules again change nothing.
    assert recurate.update_curated(spark, table, revised, revised, RECORD_COLUMNS).collect() == []
    assert recurate.read_curated(spark, table).count() == len(labels)
