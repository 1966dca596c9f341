"""Misspelt keys, outbreak weeks, estimates and levels against brute force and by hand."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from crosswalk.operators.misspellings import match_misspelt_labels
from crosswalk.operators.surveillance import level_starts, nowcast_weekly_cases, outbreak_episodes, series_change_points


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_every_misspelling_is_found(spark):
    # Made-up keys: short ones, accents (composed and not), emoji and edited copies.
    draw = random.Random(1)
    known = ["A", "AB", "ABC", "GRIPE", "ASMA AGUDA", "NIÑO", "NIÑO", "😀ÉÉ", "AAAAAA", "X" * 300, "OTRAS CAUSAS (DIGESTIVAS)"]
    unmapped = {"", "B", "ABCD", "É", "X" * 303, "X" * 302, "X" * 298 + "YY"}
    for key in known * 12:
        text = list(key)
        for _ in range(draw.randrange(4)):
            at = draw.randrange(len(text) + 1)
            text[at : at + draw.choice([0, 1])] = draw.choice(["", "A", "É", "😀", " "])
        unmapped.add("".join(text))
    found = match_misspelt_labels(
        spark.createDataFrame([(key, 3) for key in unmapped], "glosa_norm string, registros long"),
        spark.createDataFrame([(key, f"C{i}") for i, key in enumerate(known)], "glosa_norm string, codigo_tallo_cie11 string"),
    )
    want = {(a, b, f"C{i}", edits(a, b), 3) for a in unmapped for i, b in enumerate(known) if edits(a, b) <= 2}
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(want) and set(rows) == want


CHANNEL = "grupo_epidemiologico string, Anio int, Semana int, casos long, q3 double, zona string"


def test_episodes_end_with_gaps_and_cross_years(spark):
    weeks = [(2020, 51, 5), (2020, 52, 9), (2020, 53, 9), (2021, 1, 7), (2021, 3, 8), (2021, 53, 6), (2022, 1, 4), (2021, 52, 1)]
    rows = [("RESP", y, w, n, 1.5, "epidemia") for y, w, n in weeks]
    rows += [("RESP", 2021, 2, 9, 1.5, "alarma"), ("RESP", 2021, 4, 9, None, None), ("INF", 2021, 2, 3, 1.0, "epidemia")]
    found = {tuple(r) for r in outbreak_episodes(spark.createDataFrame(rows, CHANNEL)).collect()}
    assert found == {
        ("RESP", 2020, 51, 2021, 1, 4, 30, 24.0, 2020, 52),
        ("RESP", 2021, 3, 2021, 3, 1, 8, 6.5, 2021, 3),
        ("RESP", 2021, 52, 2022, 1, 2, 5, 2.0, 2022, 1),
        ("RESP", 2021, 53, 2021, 53, 1, 6, 4.5, 2021, 53),  # 2021 has 52 weeks
        ("INF", 2021, 2, 2021, 2, 1, 3, 2.0, 2021, 2),
    }


def test_estimates_use_only_what_was_known(spark):
    week = lambda i: dt.date(2024, 1, 1) + dt.timedelta(7 * i)
    rows = [("RESP", week(0), 0, 10), ("RESP", week(0), 1, 10), ("RESP", week(0), 2, 5), ("RESP", week(1), 0, 30), ("RESP", week(1), 1, 10), ("RESP", week(3), 0, 8)]
    schema = "grupo_epidemiologico string, Fecha date, semanas_retraso int, casos_netos long"
    day = lambda d: (d - dt.date(1970, 1, 1)).days * 86400
    find = lambda rows, last: {(r.Fecha, r.semanas_retraso): r[3:] for r in nowcast_weekly_cases(spark.createDataFrame(rows, schema), day(last)).collect()}
    found = find(rows, week(6))
    # Due on week(5): weeks 0 and 1 grew from 40 to 60 in a week; week 0 from 20 to 25 in the next.
    assert found[week(3), 0] == (8, pytest.approx(8 * 60 / 40 * (25 + 40) / (20 + 40)), 8)
    assert found[week(0), 0] == (10, 10.0, 25) and found[week(1), 0] == (30, 60.0, 40)
    assert (week(3), 1) in found and (week(3), 2) not in found
    later = find(rows + [("RESP", week(3), 2, 90), ("RESP", week(1), 9, 90)], week(20))
    assert all(later[key][:2] == found[key][:2] for key in found if key[0] == week(3) and key[1] < 2)


def divisions(n, shortest, start=0):
    """Every way to cut ``start..n`` into stretches of at least ``shortest``."""
    yield [start]
    for cut in range(start + shortest, n - shortest + 1):
        for rest in divisions(n, shortest, cut):
            yield [start, *rest]


def test_levels_match_an_exhaustive_search():
    draw = np.random.default_rng(3)
    for case in range(120):
        n = int(draw.integers(1, 17))
        x = draw.integers(0, 4, n) + 6 * (np.arange(n) > n * draw.random()) * draw.integers(0, 2)
        x = np.tile([5, 5, 1, 1], 4)[:n] if case % 10 == 0 else np.full(n, 3) if case % 10 == 1 else x
        price = np.mean(np.diff(x) ** 2) * np.log(n) if n > 1 else 0

        def cost(starts):
            return sum(((x[a:b] - x[a:b].mean()) ** 2).sum() + price for a, b in zip(starts, starts[1:] + [n]))

        ways = list(divisions(n, 3)) if n >= 6 else [[0]]
        least = min(map(cost, ways))
        tied = [w for w in ways if cost(w) <= least * (1 + 1e-9) + 1e-12]
        assert level_starts(x.astype(float), 3) == min(tied, key=lambda w: (len(w), w)), x


def test_levels_of_a_code_cover_all_weeks(spark):
    weeks = [dt.date(2024, 1, 1) + dt.timedelta(7 * i) for i in range(20)]
    records = spark.createDataFrame([(w,) for w in weeks] * 2, "Fecha date")
    rows = [("C1", w, 50 + i % 2) for i, w in enumerate(weeks[10:])] + [("C2", weeks[3], None)]
    found = series_change_points(spark.createDataFrame(rows, "codigo_tallo_cie11 string, Fecha date, casos long"), records)
    assert sorted(map(tuple, found.collect())) == [
        ("C1", weeks[0], weeks[9], 10, 0.0), ("C1", weeks[10], weeks[19], 10, 50.5), ("C2", weeks[0], weeks[19], 20, 0.0),
    ]
