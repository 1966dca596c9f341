"""Series kept by signed changes, and records as they were known, on small made-up loads."""

from __future__ import annotations

import datetime as dt
import os
import random

from crosswalk.operators.history import records_as_known_on
from crosswalk.operators.reports import weekly_cases_by_code
from crosswalk.operators.curate import latest_loads
from crosswalk.plans.changes import apply_deliveries, read_series
from tests.compare import diff, rows_of_spark

LOADS = "IdEstablecimiento long, IdCausa long, Fecha date, FechaCarga timestamp, codigo_tallo_cie11 string, es_total boolean, Total long"


def loads(draw: random.Random) -> list[tuple]:
    rows = []
    for est, line, week in {(draw.randrange(3), draw.randrange(3), draw.randrange(3)) for _ in range(20)}:
        for day in draw.sample(range(30), draw.randrange(1, 4)):
            code = draw.choice(["C1", "C1", "C2", "OP00", None])
            row = (est, line, dt.date(2024, 1, 1 + 7 * week), dt.datetime(2024, 2, 1 + day % 28), code, draw.random() < 0.1, draw.choice([None, 0, 5, 9]))
            rows.append(row)
    return list({row[:4]: row for row in rows}.values())


def test_any_order_of_deliveries_gives_the_series_of_a_full_run(spark, scratch):
    rows = loads(random.Random(4))
    want = rows_of_spark(weekly_cases_by_code(latest_loads(spark.createDataFrame(rows, LOADS))))
    for seed in range(2):
        root = os.path.join(scratch, str(seed))
        random.Random(seed).shuffle(rows)
        third = len(rows) // 3
        # The second delivery comes twice.
        for part in (rows[:third], rows[third:], rows[third:], []):
            made = apply_deliveries(spark, root, spark.createDataFrame(part, LOADS))
        assert made.count() == 0
        # A run stopped before it was done doesn't count.
        spark.createDataFrame([("C1", dt.date(2024, 1, 1), 7, 7, 7)], made.schema).write.parquet(f"{root}/changes/run=stopped")
        got = rows_of_spark(read_series(spark, root))
        assert got == want, diff(got, want)


def test_each_date_gets_the_load_valid_then(spark):
    rows = loads(random.Random(5))
    keys = sorted({r[:3] for r in rows}) + [(9, 9, dt.date(2024, 1, 1))]
    asked = [(*key, dt.datetime(2024, 2, day)) for key in keys for day in (1, 7, 7, 15, 29)]
    schema = "IdEstablecimiento long, IdCausa long, Fecha date, consulta timestamp"
    found = records_as_known_on(spark.createDataFrame(rows, LOADS), spark.createDataFrame(asked, schema), ["codigo_tallo_cie11", "Total"])
    want = []
    for question in asked:
        before = [r for r in rows if r[:3] == question[:3] and r[3] <= question[3]]
        best = max(before, key=lambda r: r[3], default=(None,) * 7)
        want.append((*question, best[3], best[4], best[6]))
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, want))
