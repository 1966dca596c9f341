"""Reports for epidemiological surveillance: reporting delays, outbreaks and lasting shifts."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crosswalk.operators.curate import curate
from crosswalk.operators.reports import CODE, clinical_records
from crosswalk.schemas import LABEL_COLUMN, LOAD_TIME, NATURAL_KEY

GROUP = "grupo_epidemiologico"
WEEK_SECONDS = 7 * 24 * 3600
# Estimates are made this many full weeks after the first one possible, at most.
NOWCAST_DELAYS = 3
# A level of a series lasts at least so many weeks.
MIN_LEVEL_WEEKS = 8


def load_changes(records: DataFrame) -> DataFrame:
    """Attentions that loads added or took back, per label, week and delay.

    Each load of an establishment, form line and week adds its ``Total`` and
    takes back that of the load before it, both under the label that the load
    in question carries.  ``semanas_retraso`` counts full weeks from the end of
    the reported week to the load that caused the change.  Copies of a load
    (equal key and load time) count once; a null ``Total`` counts as 0.
    One shuffle on the key, then a grouping that leaves few rows.
    """
    by_load = Window.partitionBy(*NATURAL_KEY).orderBy(LOAD_TIME)
    load = F.struct(F.col(LABEL_COLUMN), F.coalesce("Total", F.lit(0)).alias("cambio"))
    loads = (
        records.select(*NATURAL_KEY, LOAD_TIME, load.alias("_load"))
        .withColumn("_before", F.lag(F.struct(LOAD_TIME, "_load")).over(by_load))
        # A copy follows its original directly.
        .where(~F.col(f"_before.{LOAD_TIME}").eqNullSafe(F.col(LOAD_TIME)))
    )
    replaced = F.col("_before._load")
    taken_back = F.struct(replaced[LABEL_COLUMN].alias(LABEL_COLUMN), (-replaced["cambio"]).alias("cambio"))
    changes = F.when(F.col("_before").isNull(), F.array("_load")).otherwise(F.array("_load", taken_back))
    week_end = (F.unix_date("Fecha") + 7).cast("long") * 24 * 3600
    delay = F.floor((F.unix_seconds(LOAD_TIME) - week_end) / WEEK_SECONDS).cast("int")
    return (
        loads.select("Fecha", delay.alias("semanas_retraso"), F.inline(changes))
        .groupBy(LABEL_COLUMN, "Fecha", "semanas_retraso")
        .agg(F.sum("cambio").alias("cambio"))
    )


def reporting_triangle(records: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Net weekly clinical cases per group, by how late they were reported or corrected.

    Summed over the delays, they are the cases of the latest loads.  Total lines
    are left out.  ``dictionary`` must have passed
    :func:`crosswalk.operators.curate.prepared_dictionary`.
    """
    curated = curate(load_changes(records), dictionary, checked=True, per_record=True)
    return (
        clinical_records(curated, drop_totals=True)
        .groupBy(GROUP, "Fecha", "semanas_retraso")
        .agg(F.sum("cambio").alias("casos_netos"))
    )


def endemic_channel(latest: DataFrame) -> DataFrame:
    """Each week's clinical cases per group against the same week of earlier years.

    ``q1``, ``q2`` and ``q3`` are the quartiles of the earlier years that have
    cases for the week (``anios_previos`` of them), interpolated linearly.
    ``zona`` names the band the week falls in: ``exito`` up to the first quartile,
    ``seguridad`` up to the median, ``alarma`` up to the third and ``epidemia``
    above; it is null without cases or earlier years.
    """
    weekly = clinical_records(latest, drop_totals=True).groupBy(GROUP, "Anio", "Semana").agg(F.sum("Total").alias("casos"))
    earlier = Window.partitionBy(GROUP, "Semana").orderBy("Anio").rowsBetween(Window.unboundedPreceding, -1)
    quartiles = [F.percentile("casos", F.lit(p)).over(earlier).alias(q) for q, p in (("q1", 0.25), ("q2", 0.5), ("q3", 0.75))]
    banded = weekly.select("*", F.count("casos").over(earlier).cast("int").alias("anios_previos"), *quartiles)
    zone = (
        F.when(F.col("casos").isNull() | F.col("q1").isNull(), F.lit(None).cast("string"))
        .when(F.col("casos") > F.col("q3"), "epidemia")
        .when(F.col("casos") > F.col("q2"), "alarma")
        .when(F.col("casos") > F.col("q1"), "seguridad")
        .otherwise("exito")
    )
    return banded.select(GROUP, "Anio", "Semana", "casos", "anios_previos", "q1", "q2", "q3", zone.alias("zona"))


def nowcast_weekly_cases(triangle: DataFrame, last_load: int) -> DataFrame:
    """What the final cases of a week looked like from its early reports.

    ``triangle`` comes from :func:`reporting_triangle`; ``last_load`` is the
    latest load time of the records in seconds since 1970.  For each group, week and delay ``d`` from
    0 to 3, ``casos_conocidos`` are the cases reported with a delay of at most
    ``d`` weeks, and ``casos_estimados`` scales them by the growth that earlier
    weeks showed from each delay to the next.  Only weeks whose reports were in
    when the estimate was due count, so later loads never change it.  Estimates
    not due by ``last_load`` are left out.  ``casos_finales`` is what became of it.
    """
    # Cases known after each delay, for every week of the group.
    most = max(triangle.agg(F.max("semanas_retraso")).first()[0] or 0, NOWCAST_DELAYS) + 1
    by_delay = triangle.where("Fecha is not null").groupBy(GROUP, "Fecha", F.greatest("semanas_retraso", F.lit(0)).alias("j"))
    by_delay = by_delay.agg(F.sum("casos_netos").alias("n"))
    delays = F.explode(F.sequence(F.lit(0), F.lit(most))).alias("j")
    so_far = Window.partitionBy(GROUP, "Fecha").orderBy("j")
    known = by_delay.select(GROUP, "Fecha").distinct().select("*", delays).join(by_delay, [GROUP, "Fecha", "j"], "left")
    known = known.select(
        GROUP,
        F.unix_date("Fecha").alias("day"),
        "j",
        F.sum(F.coalesce("n", F.lit(0))).over(so_far).alias("cases"),
        (F.count("n").over(so_far) > 0).alias("reported"),
    )
    week = Window.partitionBy(GROUP, "day").orderBy("j")
    known = known.select(
        "*",
        F.lead("cases").over(week).alias("next"),
        F.last("cases").over(week.rowsBetween(0, Window.unboundedFollowing)).alias("final"),
    )

    # The growth from delay j to j + 1, as known when an estimate is due.
    due = F.col("day") + 7 * (F.col("d") + 2)
    wanted = known.where((F.col("j") <= NOWCAST_DELAYS) & F.col("reported")).withColumnRenamed("j", "d").where(due <= last_load // (24 * 3600))
    wanted = wanted.select(GROUP, "day", "d", "cases", "final", due.alias("at"))
    asked = wanted.select("*", F.explode(F.sequence("d", F.lit(most - 1))).alias("j"))
    given = known.where("next is not null").select(GROUP, "j", (F.col("day") + 7 * (F.col("j") + 3)).alias("at"), F.col("cases").alias("before"), F.col("next").alias("after"))
    until = Window.partitionBy(GROUP, "j").orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    sums = asked.unionByName(given, allowMissingColumns=True).select(
        "*", F.sum("before").over(until).alias("total_before"), F.sum("after").over(until).alias("total_after")
    )
    growth = F.when(F.col("total_before") > 0, F.col("total_after") / F.col("total_before")).otherwise(F.lit(1.0))
    factors = sums.where("d is not null").groupBy(GROUP, "day", "d", "cases", "final").agg(
        F.sort_array(F.collect_list(F.struct("j", growth.alias("factor")))).alias("factors")
    )
    estimate = F.aggregate("factors", F.col("cases").cast("double"), lambda total, step: total * step["factor"])
    return factors.select(
        GROUP,
        F.date_from_unix_date("day").alias("Fecha"),
        F.col("d").alias("semanas_retraso"),
        F.col("cases").alias("casos_conocidos"),
        estimate.alias("casos_estimados"),
        F.col("final").alias("casos_finales"),
    )


def outbreak_episodes(channel: DataFrame) -> DataFrame:
    """Runs of consecutive weeks in the band ``epidemia``, from :func:`endemic_channel`.

    Weeks follow each other as in the ISO calendar, across years too; a year and
    week that it lacks are an episode of their own.  ``exceso`` sums the cases
    above the third quartile, and the peak is the week with most cases, the
    earliest one on ties.
    """
    # 4 January always lies in week 1.
    monday = F.date_add(F.trunc(F.make_date("Anio", F.lit(1), F.lit(4)), "week"), 7 * (F.col("Semana") - 1))
    real = (F.extract(F.lit("YEAROFWEEK"), monday) == F.col("Anio")) & (F.weekofyear(monday) == F.col("Semana"))
    weeks = channel.where("zona = 'epidemia'").select("*", monday.alias("_monday"), F.coalesce(real, F.lit(False)).alias("_real"))
    # Within a run, week and place grow together.
    place = F.row_number().over(Window.partitionBy(GROUP, "_real").orderBy("_monday", "Anio", "Semana"))
    run = F.when(F.col("_real"), F.unix_date("_monday") / 7 - place).otherwise(place)
    week = F.struct("Anio", "Semana")
    return (
        weeks.withColumn("_run", run)
        .groupBy(GROUP, "_real", "_run")
        .agg(
            F.min(week).alias("first"),
            F.max(week).alias("last"),
            F.count(F.lit(1)).cast("int").alias("semanas"),
            F.sum("casos").alias("casos"),
            F.sum(F.col("casos") - F.col("q3")).alias("exceso"),
            F.min_by(week, F.struct(-F.col("casos"), week)).alias("peak"),
        )
        .select(
            GROUP,
            F.col("first.Anio").alias("anio_inicio"),
            F.col("first.Semana").alias("semana_inicio"),
            F.col("last.Anio").alias("anio_fin"),
            F.col("last.Semana").alias("semana_fin"),
            "semanas",
            "casos",
            "exceso",
            F.col("peak.Anio").alias("anio_pico"),
            F.col("peak.Semana").alias("semana_pico"),
        )
    )


def level_starts(series: np.ndarray, shortest: int = MIN_LEVEL_WEEKS) -> list[int]:
    """Where the levels of a series begin, so that it is described best by their means.

    Minimises the squared deviations from the means plus a price per level: the
    noise, estimated from successive differences, times twice the logarithm of
    the length.  Of divisions that cost the same (to one part in 1e9) the one
    with the fewest levels wins, then the one with the earliest first
    different start.
    """
    n = len(series)
    if n < 2 * shortest:
        return [0]
    x = series - np.round(series.mean())
    sums, squares = np.r_[0, np.cumsum(x)], np.r_[0, np.cumsum(x * x)]
    price = np.mean(np.diff(x) ** 2) * np.log(n)

    def cost(start: int, ends: np.ndarray) -> np.ndarray:
        spread = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)
        return np.maximum(spread, 0) + price

    # best[k][t]: the least cost of the series from t on in k levels; any number of them in `least`.
    least = np.full(n + 1, np.inf)
    least[n] = 0
    for start in range(n - shortest, -1, -1):
        ends = np.arange(start + shortest, n + 1)
        least[start] = (cost(start, ends) + least[ends]).min()
    bound = least[0] * (1 + 1e-9)
    best = [np.r_[np.full(n, np.inf), 0.0]]
    while best[-1][0] > bound:
        row = np.full(n + 1, np.inf)
        for start in range(n - shortest, -1, -1):
            ends = np.arange(start + shortest, n + 1)
            row[start] = (cost(start, ends) + best[-1][ends]).min()
        best.append(row)
    starts, spent = [0], 0.0
    for rest in reversed(best[1:-1]):
        ends = np.arange(starts[-1] + shortest, n + 1)
        steps = cost(starts[-1], ends)
        pick = np.flatnonzero(spent + steps + rest[ends] <= bound)[0]
        spent += steps[pick]
        starts.append(int(ends[pick]))
    return starts


def series_change_points(weekly: DataFrame, records: DataFrame) -> DataFrame:
    """The lasting levels of each code's weekly cases, one row per level.

    ``weekly`` comes from :func:`crosswalk.operators.reports.weekly_cases_by_code`.
    A series covers every week that ``records`` has for any code, with 0 where
    its code has no cases.  Each code is one group of at most one row per week,
    so groups grow with the calendar, not with the records.
    """
    weeks = sorted(r["Fecha"] for r in records.select("Fecha").where("Fecha is not null").distinct().collect())
    place = {week: i for i, week in enumerate(weeks)}

    def levels(rows: pd.DataFrame) -> pd.DataFrame:
        series = np.zeros(len(weeks))
        series[[place[week] for week in rows["Fecha"]]] = rows["casos"].fillna(0)
        starts = level_starts(series)
        ends = starts[1:] + [len(weeks)]
        return pd.DataFrame(
            {
                CODE: rows[CODE].iloc[0],
                "inicio": [weeks[a] for a in starts],
                "fin": [weeks[b - 1] for b in ends],
                "semanas": np.array(ends) - starts,
                "media": [series[a:b].mean() for a, b in zip(starts, ends)],
            }
        )

    found = weekly.where("Fecha is not null").select(CODE, "Fecha", F.col("casos").cast("double").alias("casos"))
    return found.groupBy(CODE).applyInPandas(levels, f"{CODE} string, inicio date, fin date, semanas int, media double")
