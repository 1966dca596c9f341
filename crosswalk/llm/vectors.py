"""Near-duplicate embeddings by hashing to the E8 lattice.

Random projections take a vector to eight dimensions, where it falls into the
cell of its nearest point of E8, the densest lattice there.  Close vectors fall
into the same cell or a neighbouring one, so each vector is compared with those
at home in its own cell and in the neighbouring cells nearest to it.  Several
tables with projections of their own catch what one of them splits, and the
exact cosine decides.

A pair may meet in several tables.  It counts in the first one only, which any
task can tell from the two vectors, so links are counted where they are found
and never listed.
"""

from __future__ import annotations

from itertools import combinations, product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from crosswalk.llm.groups import in_cells, roots, whole_cells
from crosswalk.llm.words import batch_of, mix
from crosswalk.operators.components import connected_components
from crosswalk.session import scratch_path

TABLES = 5
NEIGHBOURS = 3
# Smaller values make larger cells: fewer missed pairs, more comparisons.
SCALE = 0.5
CELL_ROWS = 4000


def _neighbours() -> np.ndarray:
    """The 240 shortest vectors of E8, which lead to the neighbouring cells."""
    pairs = [(i, a, j, b) for i, j in combinations(range(8), 2) for a, b in product((1, -1), repeat=2)]
    whole = np.zeros((len(pairs), 8))
    for row, (i, a, j, b) in zip(whole, pairs):
        row[i], row[j] = a, b
    half = np.array([s for s in product((0.5, -0.5), repeat=8) if np.prod(s) > 0])
    return np.concatenate([whole, half])


STEPS = _neighbours()


def nearest_point(at: np.ndarray) -> np.ndarray:
    """The nearest point of E8: all whole or all half numbers, with an even sum."""

    def even(x: np.ndarray) -> np.ndarray:
        near = np.rint(x)
        gap = x - near
        rows, worst = np.arange(len(x)), np.abs(gap).argmax(1)
        near[rows, worst] += np.where(near.sum(1) % 2 != 0, np.where(gap[rows, worst] >= 0, 1, -1), 0)
        return near

    whole, half = even(at), even(at - 0.5) + 0.5
    closer = ((at - whole) ** 2).sum(1) <= ((at - half) ** 2).sum(1)
    return np.where(closer[:, None], whole, half)


def cells(unit: np.ndarray, tables: int, neighbours: int, scale: float) -> np.ndarray:
    """``[row, table, 1 + neighbours]``: the key of the home cell, then of the nearest others."""
    size = unit.shape[1]
    out = np.empty((len(unit), tables, 1 + neighbours), np.uint64)
    for table in range(tables):
        draws = np.random.default_rng((size, table)).normal(size=(size, 8))
        at = scale * np.sqrt(size) * unit @ np.linalg.qr(draws)[0] if size >= 8 else scale * unit @ draws
        home = nearest_point(at)
        gaps = ((at - home)[:, None] - STEPS) ** 2
        order = np.argsort(gaps.sum(2), axis=1, kind="stable")[:, :neighbours]
        points = np.concatenate([home[:, None], home[:, None] + STEPS[order]], axis=1)
        key = np.full(points.shape[:2], table * 1000 + size, np.uint64)
        for axis in range(8):
            key = mix(key * np.uint64(31) + (2 * points[:, :, axis]).astype(np.int64).view(np.uint64))
        out[:, table] = key
    return out


def _units(stored: list[bytes], dtype: str) -> np.ndarray:
    vectors = np.frombuffer(b"".join(stored), dtype).reshape(len(stored), -1).astype(np.float64)
    # Scaling by the largest part first keeps the squares of extreme values finite.
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _read(dtype: str):
    """Vectors as bytes with a digest that equal ones share; null for those without a direction."""

    def read(batches):
        schema = pa.schema([("vec_id", pa.int64()), ("class", pa.binary()), ("vec", pa.binary())])
        for batch in batches:
            stored = []
            for values in batch.column(1).to_pylist():
                vector = None
                if values and None not in values:
                    vector = np.array(values, dtype) + 0.0
                    vector = vector.tobytes() if np.isfinite(vector).all() and vector.any() else None
                stored.append(vector)
            yield batch_of(schema, (batch.column(0), [v and xxhash.xxh3_128_digest(v) for v in stored], stored))

    return read


def _post(dtype: str, tables: int, neighbours: int, scale: float):
    """Each vector once for its home cell and once for every neighbouring cell, per table."""

    def post(batches):
        schema = pa.schema([("cell_key", pa.int64()), ("table", pa.int32()), ("home", pa.bool_()), ("id", pa.int64()), ("n", pa.int64()), ("vec", pa.binary())])
        each = tables * (1 + neighbours)
        for batch in batches:
            stored = np.array(batch.column("vec").to_pylist(), object)
            sizes = np.array([len(v) for v in stored])
            for size in np.unique(sizes):
                for rows in np.array_split(np.flatnonzero(sizes == size), 1 + (sizes == size).sum() // 2000):
                    if not len(rows):
                        continue
                    keys = cells(_units(list(stored[rows]), dtype), tables, neighbours, scale)
                    ids, n = (np.repeat(batch.column(c).to_numpy()[rows], each) for c in ("id", "n"))
                    table = np.tile(np.repeat(np.arange(tables), 1 + neighbours), len(rows))
                    home = np.tile(np.arange(each) % (1 + neighbours) == 0, len(rows))
                    yield batch_of(schema, (keys.reshape(-1).view(np.int64), table, home, ids, n, np.repeat(stored[rows], each)))

    return post


def _link(dtype: str, tables: int, neighbours: int, scale: float, cosine: float):
    """Per cell: the new links of each vector, and a vector that connects it."""

    def link(batches):
        schema = pa.schema([("id", pa.int64()), ("links", pa.int64()), ("root", pa.int64())])
        for whole, starts in whole_cells(batches, "cell_key"):
            for start, end in zip(starts, np.r_[starts[1:], whole.num_rows]):
                if end - start < 2:
                    continue
                part = whole.slice(start, end - start)
                ids, n, home, block = (part.column(c).to_numpy() for c in ("id", "n", "home", "block"))
                unit, table = _units(part.column("vec").to_pylist(), dtype), part.column("table")[0].as_py()
                blocks, cell = part.column("blocks")[0].as_py(), part.column("cell")[0].as_py()
                at_home = np.flatnonzero(home)
                links, a, b = np.zeros(len(ids), np.int64), [], []
                before = None
                for i in range(0, len(at_home), 256):
                    own = at_home[i : i + 256]
                    row, col = np.nonzero((unit[own] @ unit.T >= cosine) & (ids[own, None] < ids))
                    row = own[row]
                    if blocks:
                        # Two rows of one block meet in every cell of it and count in one.
                        other = np.where(block[row] == cell // blocks, cell % blocks, cell // blocks)
                        once = (block[row] != block[col]) | (other == (block[row] + 1) % blocks)
                        row, col = row[once], col[once]
                    if table and len(row):
                        before = cells(unit, table, neighbours, scale) if before is None else before
                        for j in range(0, len(row), 100_000):
                            r, c = row[j : j + 100_000], col[j : j + 100_000]
                            new = ~(before[r, :, :1] == before[c]).any((1, 2))
                            links += _counted(r[new], c[new], n)
                    else:
                        links += _counted(row, col, n)
                    a.append(row)
                    b.append(col)
                if not sum(map(len, a)):
                    continue
                label = roots(len(ids), np.concatenate(a), np.concatenate(b))
                told = np.flatnonzero((links > 0) | (label != np.arange(len(ids))))
                yield batch_of(schema, (ids[told], links[told], ids[label[told]]))

    return link


def _counted(a: np.ndarray, b: np.ndarray, n: np.ndarray) -> np.ndarray:
    """For pairs ``a``-``b``: how many vectors each item gained, copies included."""
    return (np.bincount(a, n[b], len(n)) + np.bincount(b, n[a], len(n))).astype(np.int64)


def near_vectors(
    vectors: DataFrame,
    cosine: float = 0.9,
    tables: int = TABLES,
    neighbours: int = NEIGHBOURS,
    scale: float = SCALE,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors``.

    ``vectors`` needs ``vec_id`` and ``embedding``; other columns are ignored.
    Vectors are linked when their cosine, in double precision, is at least
    ``cosine``; ``n_links`` counts the other vectors linked directly, and
    ``component_id`` is the smallest ``vec_id`` reachable over links.  Equal
    vectors are linked and handled as one.  Vectors that are null, empty, zero
    or hold a null or non-finite part link with nothing, nor do vectors of
    different lengths.  Rows without a ``vec_id`` are kept, count for no other
    and get no component.  An empty table gives no rows.

    With the default settings 98 % of the pairs at cosine 0.9 are found, and
    over 99.9 % from 0.96 on.
    """
    spark = vectors.sparkSession
    element = vectors.schema["embedding"].dataType.elementType
    dtype = "<f8" if isinstance(element, DoubleType) else "<f4"

    def kept(frame: DataFrame, name: str) -> DataFrame:
        path = scratch_path(spark, name)
        frame.write.parquet(path)
        return spark.read.parquet(path)

    rows = vectors.select(F.col("vec_id").cast("long"), "embedding")
    stored = kept(rows.mapInArrow(_read(dtype), "vec_id long, class binary, vec binary"), "vectors")
    known = stored.where("vec_id is not null and class is not null")
    classes = known.groupBy("class").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("n"), F.first("vec").alias("vec"))
    classes = kept(classes, "vector-classes")

    settings = (dtype, tables, neighbours, scale)
    posts = classes.select("id", "n", "vec").mapInArrow(
        _post(*settings), "cell_key long, table int, home boolean, id long, n long, vec binary"
    )
    links = in_cells(posts, "cell_key", "id", cell_rows).mapInArrow(_link(*settings, cosine), "id long, links long, root long")
    links = kept(links, "vector-links")

    of_class = known.select("vec_id", "class").join(classes.select("class", F.col("id").alias("first"), "n"), "class")
    edges = links.select(F.col("id").alias("a"), F.col("root").alias("b"))
    edges = edges.unionAll(of_class.where("vec_id <> first").select("vec_id", "first"))
    components = connected_components(edges).withColumnRenamed("node", "vec_id")
    counts = links.groupBy(F.col("id").alias("first")).agg(F.sum("links").alias("links"))
    sizes = classes.select("class", F.col("id").alias("first"), "n").join(counts, "first", "left")
    component = F.coalesce("component", "vec_id")
    return (
        stored.drop("vec")
        .join(sizes, "class", "left")
        .join(components, "vec_id", "left")
        .select(
            "vec_id",
            F.when(F.col("vec_id").isNull(), 0)
            .otherwise(F.coalesce(F.col("n") - 1, F.lit(0)) + F.coalesce("links", F.lit(0)))
            .cast("long")
            .alias("n_links"),
            component.alias("component_id"),
            F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
        )
    )
