"""A uniform shuffle of a table into shards whose row counts differ by at most one.

Which rows go where is settled by counts first.  For every input partition the
number of rows it sends to every shard is drawn from the multivariate
hypergeometric distribution, which is what a uniform random permutation of all
rows would send.  Each partition then permutes its own rows and deals them out
by these counts, and each shard permutes what it received.  The result is a
uniform shuffle, yet no task ever orders more than its own share.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crosswalk.session import scratch_path

# Input partitions are dealt out in this many groups at most, so the matrix on
# the driver has a fixed bound.
MAX_GROUPS = 4096
# Rows that one task orders within a shard, on average.
BLOCK_ROWS = 250_000
# NumPy draws hypergeometric counts for populations below this only.
NUMPY_BELOW = 1_000_000_000
# Counts further from the mean, in standard deviations, are less likely than a
# double-precision draw can tell.
REACH = 12


def _draw(rng: np.random.Generator, good: int, bad: int, taken: int) -> int:
    """How many of ``taken`` rows drawn from ``good + bad`` are good."""
    if good + bad < NUMPY_BELOW:
        return int(rng.hypergeometric(good, bad, taken)) if taken else 0
    total = good + bad
    mean = taken * good / total
    reach = REACH * (1 + np.sqrt(mean * (bad / total) * ((total - taken) / (total - 1))))
    counts = np.arange(max(0, taken - bad, int(mean - reach)), min(good, taken, int(mean + reach) + 1) + 1)
    # How much likelier each count is than the one before it follows from the distribution directly.
    before, after = counts[:-1], counts[1:]
    ratios = np.log(good - before) + np.log(taken - before) - np.log(after) - np.log(bad - taken + after)
    logs = np.r_[0.0, np.cumsum(ratios)]
    shares = np.cumsum(np.exp(logs - logs.max()))
    return int(counts[min(np.searchsorted(shares, rng.random() * shares[-1], side="right"), len(counts) - 1)])


def communication_matrix(rows: list[int], shards: int, seed: int) -> np.ndarray:
    """``matrix[p, s]``: rows that partition ``p`` sends to shard ``s``.

    Every row of the matrix sums to the partition's rows and every column to
    its shard's size; sizes differ by at most one.
    """
    rng = np.random.default_rng(seed)
    total = sum(rows)
    free = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = np.zeros((len(rows), shards), np.int64)
    for p, left in enumerate(rows):
        others = sum(free)
        for s in range(shards):
            others -= free[s]
            sent = left if s == shards - 1 else _draw(rng, free[s], others, left)
            matrix[p, s] = sent
            free[s] -= sent
            left -= sent
    return matrix


def shard_rows(rows: DataFrame, shards: int, seed: int = 17) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot`` (gapless from 0 in its shard).

    The rows are written once to the shared checkpoint folder with their
    partition and position, because the counts and the exchange must see the
    same partitions even when tasks run again.  All columns are kept; columns
    already named ``shard`` or ``slot`` are replaced.  Values play no part in
    the placement, so nulls, ties and repeated rows are spread like others.
    With fewer rows than shards, some shards stay empty.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "shard-input")
    rows.drop("shard", "slot").withColumn("_id", F.monotonically_increasing_id()).write.parquet(path)
    staged = spark.read.parquet(path)

    group = F.pmod(F.shiftright("_id", 33), F.lit(MAX_GROUPS))
    ids = staged.select("_id", group.alias("_group"))
    counts = sorted((r["_group"], r["count"]) for r in ids.groupBy("_group").count().collect())
    matrix = communication_matrix([n for _, n in counts], shards, seed)
    bounds = spark.createDataFrame(
        [(g, [int(x) for x in np.cumsum(row)]) for (g, _), row in zip(counts, matrix)],
        "_group long, _bounds array<long>",
    )

    local = Window.partitionBy("_group").orderBy(F.xxhash64(F.lit(seed), "_id"), "_id")
    # Between 0 and 1, unrelated to the order that chose the shard.
    draw = F.pmod(F.xxhash64(F.lit(seed + 1), "_id"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    blocks = max(1, sum(n for _, n in counts) // (shards * BLOCK_ROWS))
    sent = (
        ids.withColumn("_rank", F.row_number().over(local))
        .join(bounds, "_group")
        .select(
            "_id",
            F.size(F.filter("_bounds", lambda bound: bound < F.col("_rank"))).alias("shard"),
            draw.alias("_draw"),
            F.floor(draw * blocks).alias("_block"),
        )
    )
    before = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        sent.groupBy("shard", "_block")
        .count()
        .select("shard", "_block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    )
    again = Window.partitionBy("shard", "_block").orderBy("_draw", "_id")
    placed = (
        sent.withColumn("_row", F.row_number().over(again))
        .join(offsets, ["shard", "_block"])
        .select("_id", "shard", (F.col("_before") + F.col("_row") - 1).alias("slot"))
    )
    return staged.join(placed, "_id").drop("_id")
