"""Benchmark passages and periodic runs against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from crosswalk.llm.decontamination import find_benchmark
from crosswalk.llm.periodic_runs import collapse_runs, find_runs
from crosswalk.llm.queries import periodic_run_report
from tests.llm.conftest import ODD_TEXTS, prose

PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ITEM = "item_id long, text string"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def benchmark_by_hand(text, items, size):
    """Hit words, spans in characters and items, comparing every window with every other."""
    words = list(PLAIN.finditer(lower(text)))
    hit, found = set(), set()
    for item, body in items:
        asked = PLAIN.findall(lower(body))
        for i in range(max(1, len(asked) - size + 1) if asked else 0):
            part = asked[i : i + size]
            for j in range(len(words) - len(part) + 1):
                if [w[0] for w in words[j : j + len(part)]] == part:
                    hit |= set(range(j, j + len(part)))
                    found |= {str(item)} - {"None"}
    spans = []
    for i in sorted(hit):
        if i - 1 in hit:
            spans[-1][1] = words[i].end()
        else:
            spans.append([words[i].start(), words[i].end()])
    return len(words), len(hit), [tuple(s) for s in spans], sorted(found)


@pytest.mark.parametrize("part_bytes", [500_000, 150])
def test_benchmark_passages_match_brute_force(spark, table, part_bytes):
    # Made-up test items, one repeated, one without an id and two shorter than a window.
    items = [(i, prose(i, 25)) for i in range(4)] + [(2, prose(9, 12)), (None, prose(20, 14))]
    items += [(30, "Größe, x1!"), (10, "漢字"), (40, None), (41, " .,"), (11, prose(3, 25))]
    cut = lambda i, a, b: " ".join(prose(i, 25).split()[a:b])
    texts = ODD_TEXTS + [prose(50, 40), prose(0, 25), f"éé 😀 {cut(1, 3, 16).upper()} -- ({cut(2, 0, 10)})x"]
    texts += [cut(1, 3, 12), cut(3, 5, 25).replace(" ", "\n--\t"), prose(9, 12), prose(20, 14), "die GRÖßE x1", "GRößE X1 größe x1 x", "漢字漢"]
    docs = table(list(enumerate(texts))).withColumnRenamed("source", "items")
    found = find_benchmark(docs, spark.createDataFrame(items, ITEM), window=6, part_bytes=part_bytes)
    assert found.columns == ["doc_id", "text", "lang", "n_chars", "n_words", "n_hit", "spans", "items"]
    rows = {r.doc_id: r for r in found.collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        r = rows[i]
        assert (r.n_words, r.n_hit, [(s.start, s.end) for s in r.spans], r.items) == benchmark_by_hand(text, items, 6), i


def test_benchmark_edges(spark, odd):
    none = spark.createDataFrame([], ITEM)
    assert {(r.n_hit, tuple(r.items)) for r in find_benchmark(odd, none).collect()} == {(0, ())}
    one = spark.createDataFrame([(5, "One!"), (7, "a " * 10)], ITEM)
    found = find_benchmark(odd, one).collect()
    assert len(found) == odd.count() and sum(r.items == ["5"] for r in found) == 5
    assert [r.n_hit for r in found if r.items == ["7"]] == [3000]
    assert find_benchmark(odd.where("false"), one).collect() == []


def runs_by_hand(words):
    """All runs of at least six words and four periods, by trying every period."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(6, 4 * q):
                found.setdefault((i, j - i + q), q)
            i = max(j, i + 1)
    return sorted(((s, length, q) for (s, length), q in found.items()), key=lambda r: (r[0], r[2]))


def periodic_words(draw):
    words = [draw.randrange(draw.choice([1, 2, 3, 5])) for _ in range(draw.randrange(70))]
    if len(words) > 3 and draw.random() < 0.5:
        start, period = draw.randrange(len(words)), draw.randrange(1, 8)
        for i in range(start + period, len(words)):
            words[i] = words[i - period]
    return words


def test_runs_match_brute_force():
    draw = random.Random(2)
    for _ in range(2000):
        words = periodic_words(draw)
        assert [tuple(r) for r in find_runs(np.array(words, np.int64)).tolist()] == runs_by_hand(words), words


def test_collapsed_texts(table, odd):
    draw = random.Random(3)
    texts = ODD_TEXTS + [" \n".join(f"w{w}é" for w in periodic_words(draw)) for _ in range(300)]
    docs = table(list(enumerate(texts))).withColumnRenamed("source", "runs")
    for r in collapse_runs(docs).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id] or "")
        runs = runs_by_hand(words)
        again = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [(x.start, x.length, x.period) for x in r.runs] == runs and r.n_words == len(words)
        assert r.collapsed_text == " ".join(w for i, w in enumerate(words) if i not in again)
    assert collapse_runs(odd).count() == odd.count() and collapse_runs(odd.where("false")).collect() == []


def test_run_report_names_the_longest_run(table):
    rows = {r.doc_id: r for r in periodic_run_report(table([(1, "a b a b a b a b c c c c c c c c"), (2, "x y"), (3, None)])).collect()}
    assert rows[1][1:6] == (2, 0, 8, 2, 4000) and rows[2][1:6] == (0, None, None, None, None)
    assert rows[3].collapsed_sha256 == rows[2].runs_sha256  # both of an empty string
