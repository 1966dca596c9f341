"""Approximate queries stay within their stated error against exact answers."""

from __future__ import annotations

import pytest

from crosswalk.plans import jobs
from crosswalk.sql import reference_sql as sql
from tests.compare import duck
from tests.conftest import data_folder

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_labels_within_five_percent(spark, scale):
    folder = data_folder(scale)
    exact = dict(
        duck(folder).sql(
            "SELECT IdEstablecimiento, count(DISTINCT GlosaCausa) FROM urgencias GROUP BY 1"
        ).fetchall()
    )
    got = {r[0]: r[1] for r in jobs.approx_distinct_labels_by_establishment(spark, folder).collect()}
    assert set(got) == set(exact)
    for est, n in exact.items():
        assert (got[est] == 0) if n == 0 else abs(got[est] - n) <= 0.05 * n, (est, got[est], n)


def test_quantiles_within_one_percent_of_rank(spark):
    folder = data_folder("sf0.01")
    con = duck(folder)
    values = {}
    for group, total in con.sql(f"WITH {sql.CURATED_CTE} SELECT grupo_epidemiologico, Total FROM curated "
                                "WHERE Total IS NOT NULL").fetchall():
        values.setdefault(group, []).append(total)
    got = {r.grupo_epidemiologico: r for r in jobs.approx_total_quantiles_by_group(spark, folder).collect()}
    assert set(got) == set(values)
    for group, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[group].n == n
        for q, est in ((0.5, got[group].p50), (0.9, got[group].p90), (0.99, got[group].p99)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert ranks, (group, q, est)
            target = q * n
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1, (group, q, est)


def test_top_unmapped_labels_hold_every_clear_leader(spark):
    folder = data_folder("sf0.01")
    exact = duck(folder).sql(
        f"WITH {sql.CURATED_CTE} SELECT _key, count(*) AS n FROM curated "
        "WHERE codigo_tallo_cie11 IS NULL AND GlosaCausa IS NOT NULL GROUP BY _key ORDER BY n DESC"
    ).fetchall()
    u = sum(n for _, n in exact)
    got = {r.glosa_norm: r.registros for r in jobs.approx_top_unmapped_labels(spark, folder).collect()}
    assert len(got) == min(100, len(exact))
    counts = dict(exact)
    for key, est in got.items():
        assert abs(est - counts[key]) <= 0.001 * u
    if len(exact) >= 100:
        hundredth = exact[99][1]
        for key, n in exact:
            if n > hundredth + 0.002 * u:
                assert key in got
