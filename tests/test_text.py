"""Label-key steps: fixed vectors and random strings against a plain-Python
implementation of the same five steps."""

from __future__ import annotations

import random
import re

import pytest

from crosswalk.functions import text

# Worked examples, made up for the test: (label, key).
VECTORS = [
    ("- Causas sistema circulatorio (I00-I99)", "CAUSAS SISTEMA CIRCULATORIO"),
    ("Trastornos del Humor (Afectivos) (F30-F39)", "TRASTORNOS DEL HUMOR"),
    ("SECCIÓN 1. TOTAL ATENCIONES DE URGENCIA", "SECCIÓN 1. TOTAL ATENCIONES DE URGENCIA"),
    ("COVID-19, Virus identificado U07.1", "COVID-19, VIRUS IDENTIFICADO"),
    ("COVID 19 Confirmado", "COVID 19 CONFIRMADO"),
    ("  .- Neumonía (J12-J18)", "NEUMONÍA"),
    ("IRA Alta", "IRA ALTA"),
    ("IRA  Alta", "IRA  ALTA"),
    ("Neumonía", "NEUMONÍA"),
    ("a (x) b (y) c", "A B C"),
    ("a (x) (y) c", "A  C"),
    ("a (b (c) d) e", "A D) E"),
    ("Influenza (J09-J11", "INFLUENZA ("),
    ("COVID19 Confirmado", "COVI"),
    ("Vitamina B12 baja", "VITAMINA"),
    ("J09 Influenza", ""),
    ("Influenza j09", "INFLUENZA J09"),
    ("\t- Influenza", "- INFLUENZA"),
    ("\u2013 Influenza", "\u2013 INFLUENZA"),
    ("Influenza \t", "INFLUENZA"),
    ("a (x) b", "A B"),
    ("Influenza J09\n", "INFLUENZA J09"),
    ("Influenza J09\r", "INFLUENZA"),
    ("- . -", ""),
    ("", ""),
    (None, None),
]

_WS = "[" + re.escape(text.WHITE_SPACE) + "]"


def python_key(s: str | None) -> str | None:
    if s is None:
        return None
    s = s.replace("\xa0", " ")
    s = re.sub(r"\A[ .\-]+", "", s)
    s = re.sub(_WS + r"*\([^)\n]*\)" + _WS + "*", " ", s)
    s = re.sub(_WS + r"*[A-Z][0-9]{2}[^\n]*\Z", "", s)
    s = re.sub(r"\A" + _WS + "+|" + _WS + r"+\Z", "", s)
    return s.upper()


def random_labels(n: int, seed: int = 7) -> list[str]:
    alphabet = list("aBcJ09 .-()\n\r\t\xa0 　́éÑ,") + ["(J00-J06)", "U07.1", "- ", "B12"]
    rng = random.Random(seed)
    return ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 14))) for _ in range(n)]


def test_vectors(spark):
    df = spark.createDataFrame(VECTORS, "label string, want string")
    got = df.select("want", text.label_key("label").alias("got")).collect()
    assert [(r.want, r.got) for r in got if r.want != r.got] == []


def test_random_labels_match_plain_python(spark):
    labels = random_labels(4000)
    df = spark.createDataFrame([(s,) for s in labels], "label string")
    got = {r.label: r.key for r in df.select("label", text.label_key("label").alias("key")).collect()}
    bad = [(s, got[s], python_key(s)) for s in labels if got[s] != python_key(s)]
    assert bad[:5] == []


@pytest.mark.parametrize(
    ("fn", "cases"),
    [
        (text.strip_depth_markers, [("- - Cholera", "Cholera"), ("Non-viral", "Non-viral"), (". x", ". x"),
                                    ("\xa0-\t- x - y", "x - y"), ("- -", ""), (None, None)]),
        (text.text_flag, [("True", True), ("TRUE", True), ("untrue", True), ("False", False), ("1", False),
                          ("", False), (None, None)]),
        (text.strip_ws, [(" \t a b 　", "a b"), (" x ", "x"), ("x", "x"), ("", ""), (None, None)]),
        (text.strip_label_prefix, [("- . -", ""), ("\t- x", "\t- x"), ("\xa0.- x", "x"), ("– x", "– x")]),
    ],
)
def test_scalar_cases(spark, fn, cases):
    df = spark.createDataFrame([(i, a) for i, (a, _) in enumerate(cases)], "i int, a string")
    got = {r.i: r.out for r in df.select("i", fn("a").alias("out")).collect()}
    assert [got[i] for i in range(len(cases))] == [b for _, b in cases]


def test_checked_depth_fails_outside_range(spark):
    ok = spark.createDataFrame([(0,), (200,), (255,), (None,)], "d long")
    assert [r.p for r in ok.select(text.checked_depth("d").alias("p")).collect()] == [0, 200, 255, None]
    for bad in (-1, 256):
        with pytest.raises(Exception, match="outside 0-255"):
            spark.createDataFrame([(bad,)], "d long").select(text.checked_depth("d")).collect()
