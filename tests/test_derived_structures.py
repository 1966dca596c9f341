"""Components, hierarchy paths and code suggestions against brute-force answers
on small rows the tests build (plus the shipped tables for components)."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from crosswalk.operators.curate import derive_key
from crosswalk.operators.graph import label_line_components
from crosswalk.operators.hierarchy import code_hierarchy_paths
from crosswalk.operators.suggest import suggest_codes_for_unmapped
from crosswalk.plans import jobs
from crosswalk.schemas import EXPORT_SCHEMA, RECORD_SCHEMA
from tests.conftest import data_folder


def brute_force_components(edges):
    """Union-find over (key, line) edges; returns key -> (min line, lines, keys)."""
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for key, line in edges:
        a, b = find(("k", key)), find(("l", line))
        if a != b:
            parent[a] = b
    members = {}
    for node in list(parent):
        members.setdefault(find(node), []).append(node)
    out = {}
    for nodes in members.values():
        lines = [n[1] for n in nodes if n[0] == "l"]
        keys = [n[1] for n in nodes if n[0] == "k"]
        for k in keys:
            out[k] = (min(lines), len(lines), len(keys))
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_components_match_union_find(spark, scale):
    keyed = jobs.Inputs(spark, data_folder(scale)).keyed
    edges = {
        (r.glosa_norm, r.IdCausa)
        for r in keyed.where("GlosaCausa IS NOT NULL AND glosa_norm <> ''").select("glosa_norm", "IdCausa").collect()
    }
    want = brute_force_components(edges)
    got = {r.glosa_norm: (r.componente, r.n_lineas, r.n_llaves) for r in label_line_components(keyed).collect()}
    assert got == want


def _record(line, label, total=1):
    """A made-up weekly record for the tests."""
    return (1, "Posta", "Posta de Salud", 1, line, label, total, 0, 0, 0, total, 0,
            dt.date(2024, 1, 1), 2024, 1, dt.datetime(2024, 1, 10), "carga_1.csv")


def test_components_join_spellings_through_shared_lines(spark):
    records = spark.createDataFrame(
        [_record(1, "Influenza"), _record(1, "INFLUENZA (J09-J11)"), _record(2, "Influenza"),
         _record(2, "Gripe"), _record(3, "Asma"), _record(3, None), _record(4, "J09")],
        RECORD_SCHEMA,
    )
    got = {r.glosa_norm: tuple(r[1:]) for r in label_line_components(derive_key(records)).collect()}
    # INFLUENZA links lines 1 and 2, so GRIPE joins them; ASMA is alone; the
    # label that keys to '' and the null label add no edge.
    assert got == {"INFLUENZA": (1, 2, 2), "GRIPE": (1, 2, 2), "ASMA": (3, 1, 1)}


def test_hierarchy_paths_follow_sheet_order(spark, scratch):
    names = [f.name for f in EXPORT_SCHEMA.fields]
    rows = [
        # Made-up classification rows, in sheet (pre-)order.
        ("f1", "m1", None, "Circulatory", "chapter", 1, "False", "11", None, "False"),
        ("f2", "m2", " ", "- Heart block", "block", 1, "False", "11", None, "False"),
        ("f3", "m3", "BA41", "- - Infarction", "category", 2, "False", "11", None, "False"),
        ("f4", "m4", "BA41.2", "- - - Old infarction", "category", 3, "False", "11", None, "False"),
        ("f5", "m5", "BA41.23", "- - - - Very old", "category", 4, "True", "11", None, "True"),
        ("f6", "m6", "", "- Vessel block", "block", 1, "False", "11", None, "False"),
        ("f7", "m7", " BD10 ", "- - Aneurysm", "category", 2, "True", "11", None, "True"),
        ("f8", "m8", None, "Nervous", "chapter", 1, "False", "08", None, "False"),
        ("f9", "m9", "8B20", "- - Stroke", "category", 2, "True", "08", None, "True"),
    ]
    table = pa.table({n: [r[i] if i < len(r) else None for r in rows] for i, n in enumerate(names)})
    table = table.set_column(5, "DepthInKind", table.column("DepthInKind").cast(pa.int64()))
    path = os.path.join(scratch, "export.parquet")
    pq.write_table(table, path)
    export = spark.read.schema(EXPORT_SCHEMA).parquet(path)
    got = {
        r.codigo: (r.capitulo, r.nombre_capitulo, tuple(r.bloques), tuple(r.ancestros), r.codigo_padre, r.nivel)
        for r in code_hierarchy_paths(export).collect()
    }
    assert got == {
        "BA41": ("11", "Circulatory", ("Heart block",), (), None, 2),
        "BA41.2": ("11", "Circulatory", ("Heart block",), ("BA41",), "BA41", 3),
        "BA41.23": ("11", "Circulatory", ("Heart block",), ("BA41", "BA41.2"), "BA41.2", 4),
        "BD10": ("11", "Circulatory", ("Vessel block",), (), None, 2),
        "8B20": ("08", "Nervous", (), (), None, 1),
    }


def test_suggestions_vote_through_shared_lines(spark):
    inputs = jobs.Inputs(spark, data_folder("sf0.001"))
    dictionary = inputs.dictionary
    mapped = dictionary.where("codigo_tallo_cie11 <> 'OP00'").orderBy("glosa_norm").first()
    other = dictionary.where(f"codigo_tallo_cie11 NOT IN ('OP00', '{mapped.codigo_tallo_cie11}')").orderBy(
        "glosa_norm"
    ).first()
    rows = (
        [_record(7, mapped.glosa_original)] * 6
        + [_record(7, other.glosa_original)] * 2
        + [_record(7, "Cuadro sin regla")] * 12
        + [_record(8, "Otro sin regla")] * 12
        + [_record(9, "Poco frecuente")] * 3
    )
    records = spark.createDataFrame(rows, RECORD_SCHEMA)
    got = {r.glosa_norm: r for r in suggest_codes_for_unmapped(derive_key(records), dictionary).collect()}
    assert set(got) == {"CUADRO SIN REGLA", "OTRO SIN REGLA"}
    hit = got["CUADRO SIN REGLA"]
    assert (hit.registros, hit.codigo_sugerido, hit.lineas, hit.lineas_con_evidencia) == (
        12, mapped.codigo_tallo_cie11, 1, 1)
    assert hit.confianza == pytest.approx(0.75)
    miss = got["OTRO SIN REGLA"]
    assert miss.codigo_sugerido is None and miss.lineas_con_evidencia == 0


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_suggestions_recover_held_out_rules(spark, scale):
    """Hide the last-spelled key of every form line that has two spellings of
    one code, then check the suggestions give back the hidden codes."""
    from pyspark.sql import functions as F

    from crosswalk.operators import curate as C
    from crosswalk.operators import dictionary as D

    inputs = jobs.Inputs(spark, data_folder(scale))
    full = inputs.dictionary.select("glosa_norm", "codigo_tallo_cie11")
    pairs = inputs.keyed.join(full, "glosa_norm").select("IdCausa", "glosa_norm", "codigo_tallo_cie11").distinct()
    by_line = {}
    for r in pairs.collect():
        by_line.setdefault(r.IdCausa, []).append(r)
    held = {}
    for rows in by_line.values():
        codes = {r.codigo_tallo_cie11 for r in rows}
        keys = sorted({r.glosa_norm for r in rows})
        if len(keys) >= 2 and len(codes) == 1 and "OP00" not in codes:
            held[keys[-1]] = rows[0].codigo_tallo_cie11
    assert held
    kept_rules = D.keyed_rules(inputs.rules).where(~F.col("glosa_norm").isin(list(held))).drop("glosa_norm")
    dictionary = C.prepared_dictionary(D.build_dictionary(kept_rules, inputs.catalog))
    got = {r.glosa_norm: r.codigo_sugerido for r in suggest_codes_for_unmapped(inputs.keyed, dictionary, 1).collect()}
    correct = sum(1 for k, code in held.items() if got.get(k) == code)
    assert correct / len(held) >= 0.9, (correct, len(held))
