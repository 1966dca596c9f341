"""Work on whole groups of rows inside Arrow tasks, however large a group is."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_cells(rows: DataFrame, key: str, item: str, most: int) -> DataFrame:
    """``rows`` with ``cell``, ``block`` and ``blocks``, sorted so that cells lie together.

    Groups of up to ``most`` rows are one cell.  A larger group is dealt into
    blocks of half that size, and every two blocks meet in a cell of their own:
    any two rows of a group share a cell, and no task holds more than a cell.
    ``blocks`` is how many blocks the group has (0: it is one cell).
    """
    large = rows.groupBy(key).count().where(F.col("count") > most)
    large = large.select(key, F.ceil(F.col("count") * 2 / most).alias("_blocks"))
    block = F.pmod(F.xxhash64(item), "_blocks")
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1), lambda other: other != F.col("_block"))
    cells = F.transform(others, lambda o: F.least(o, "_block") * F.col("_blocks") + F.greatest(o, "_block"))
    return (
        rows.join(large, key, "left")
        .withColumn("_block", block)
        .withColumn("cell", F.explode(F.when(F.col("_blocks").isNull(), F.array(F.lit(0).cast("long"))).otherwise(cells)))
        .withColumn("block", F.coalesce("_block", F.lit(0)))
        .withColumn("blocks", F.coalesce("_blocks", F.lit(0)))
        .drop("_blocks", "_block")
        .repartition(key, "cell")
        .sortWithinPartitions(key, "cell")
    )


def whole_cells(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables that end where a cell ends, with the row at which each cell begins."""
    held: list[pa.RecordBatch] = []
    last = None

    def begins(table: pa.Table) -> np.ndarray:
        a, b = (table.column(c).to_numpy() for c in (key, "cell"))
        return np.flatnonzero(np.r_[True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])])

    for batch in batches:
        if not batch.num_rows:
            continue
        ends = (batch.column(key)[-1].as_py(), batch.column("cell")[-1].as_py())
        held.append(batch)
        if ends == last:
            continue  # still within, or at least ending in, the cell that was open
        table = pa.Table.from_batches(held)
        starts = begins(table)
        cut = int(starts[-1])
        if cut:
            yield table.slice(0, cut), starts[:-1]
        held = table.slice(cut).combine_chunks().to_batches()
        last = ends
    if held:
        table = pa.Table.from_batches(held)
        yield table, begins(table)


def roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For ``size`` items linked by ``a[i]``-``b[i]``: the smallest item of each one's component."""
    label = np.arange(size)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new[label]]
        if (new == label).all():
            return label
        label = new
