"""Mix sources to target weights by pivotal dependent rounding.

Every source has a target number of words.  A document of a source is wanted
``target / size`` times, a number with a fraction: the whole part are certain
copies, the fraction is a probability.  Drawing each document by itself would
let the total drift, so fractions are paired instead.  Of a pair, words move
from one document to the other, in a random direction that keeps each
document's expectation, until one of the two is taken or left for good; the
other goes on to the next pair.  The words of a source stay equal to its
target until one last document is left, so the mix misses the target by less
than a document.

Pairs are worked off inside blocks of rows, and the one undecided document of
each block goes on to the next, much smaller level: a reduction tree.  All of
it is built-in functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crosswalk.llm.words import word_count
from crosswalk.session import scratch_path

WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
# Documents that one block works off in a row.
BLOCK = 1000


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MAX_COPIES) -> DataFrame:
    """``source, source_size, target`` from rows of ``source`` and ``size``.

    Weights repeat over the sources in code-point order, null last.  Together
    the targets equal all words; a target above ``most`` times its source's
    size stops there, and the excess is shared by weight among the others.
    That is one common level per unit of weight, found where the sources sorted
    by the level at which they fill up leave just enough for the rest.
    """
    totals = sizes.groupBy("source").agg(F.coalesce(F.sum("size"), F.lit(0)).cast("long").alias("source_size"))
    order = Window.orderBy(F.col("source").isNull(), F.col("source"))
    fills = Window.orderBy("_fills_at", F.col("source").isNull(), F.col("source"))
    before, rest = fills.rowsBetween(Window.unboundedPreceding, -1), fills.rowsBetween(0, Window.unboundedFollowing)
    level = (F.col("_total") - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))) / F.sum("_weight").over(rest)
    everything = Window.partitionBy()
    return (
        totals.withColumn(
            "_weight",
            F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(order) - 1) % len(weights) + 1).cast("double"),
        )
        .withColumn("_limit", F.col("source_size") * F.lit(float(most)))
        .withColumn("_fills_at", F.col("_limit") / F.col("_weight"))
        .withColumn("_total", F.sum("source_size").over(everything).cast("double"))
        .withColumn("_level", level)
        .withColumn("_level", F.max(F.when(F.col("_level") <= F.col("_fills_at"), F.col("_level"))).over(everything))
        .select("source", "source_size", F.least(F.col("_limit"), F.col("_level") * F.col("_weight")).alias("target"))
    )


DOC = "struct<size:double,key:bigint,id:bigint,part:double,draw:double>"


def _pair(state: Column, doc: Column) -> Column:
    """Work off one document against the one still open."""
    held = state["held"]
    a, b, x, y = held["size"], doc["size"], held["part"], doc["part"]
    up = F.least(a * (1 - x), b * y)  # words that can move from the new document to the held one
    down = F.least(a * x, b * (1 - y))  # and back
    rises = doc["draw"] * (up + down) < down
    held_ends = F.when(rises, a * (1 - x) <= b * y).otherwise(a * x <= b * (1 - y))
    moved = F.when(rises, up).otherwise(-down)

    def of(row: Column, part: Column) -> Column:
        part = F.greatest(F.lit(0.0), F.least(F.lit(1.0), part))
        return F.struct(row["size"], row["key"], row["id"], part, row["draw"]).cast(DOC)

    settled = F.when(held_ends, of(held, rises.cast("double"))).otherwise(of(doc, (~rises).cast("double")))
    still_open = F.when(held_ends, of(doc, y - moved / b)).otherwise(of(held, x + moved / a))
    return F.when(held.isNull(), F.struct(doc.alias("held"), state["done"].alias("done"))).otherwise(
        F.struct(still_open.alias("held"), F.concat(state["done"], F.array(settled)).alias("done"))
    )


def _uniform(seed: int, *columns: str) -> Column:
    """A repeatable draw between 0 and 1 per row."""
    return F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(1 << 48)) / F.lit(float(1 << 48))


def _settle(rows: DataFrame, seed: int, block: int) -> DataFrame:
    """``id, taken`` (0 or 1) for rows of ``source, key, id, size, part``.

    Draws, order and blocks follow from ``key``; ``id`` only names the row.
    Of a pair, the smaller document is the one that settles.  Documents are
    therefore paired in descending order with others of about their size, so
    that the one left open at the end is small.
    """
    spark = rows.sparkSession
    start = F.struct(F.lit(None).cast(DOC).alias("held"), F.array().cast(f"array<{DOC}>").alias("done"))
    settled = []
    while True:
        size_band = _band(len(settled))
        per_band = rows.groupBy("source", size_band.alias("band")).count()
        most = per_band.groupBy("source").agg(F.sum("count").alias("n")).agg(F.max("n")).first()[0] or 0
        rows = rows.withColumn("draw", _uniform(seed + len(settled), "key"))
        if most > block:
            blocks = per_band.select(F.col("source").alias("_source"), "band", F.ceil(F.col("count") / block).alias("blocks"))
            same = F.col("source").eqNullSafe(F.col("_source")) & (size_band == F.col("band"))
            rows = rows.join(blocks, same).withColumn("block", F.pmod(F.xxhash64("key"), "blocks"))
        else:
            rows = rows.withColumn("band", F.lit(0)).withColumn("block", F.lit(0))
        path = scratch_path(spark, "mix-level")
        (
            rows.groupBy("source", "band", "block")
            .agg(F.sort_array(F.collect_list(F.struct("size", "key", "id", "part", "draw")), asc=False).alias("docs"))
            .select("source", F.aggregate(F.col("docs").cast(f"array<{DOC}>"), start, _pair).alias("state"))
            .write.parquet(path)
        )
        level = spark.read.parquet(path)
        settled.append(level.select(F.inline("state.done")).select("id", F.col("part").alias("taken")))
        rows = level.select("source", "state.held.key", "state.held.id", "state.held.size", "state.held.part")
        if most <= block:
            # One open document per source: its own draw decides.
            last = (_uniform(seed - 1, "key") < F.col("part")).cast("double")
            return reduce(DataFrame.unionAll, [*settled, rows.select("id", last.alias("taken"))])


def _band(level: int) -> Column:
    """Documents of a band differ in size by a fifth at most on the first level.

    Bands double in width from level to level, so that fewer and fewer rows stay
    open even where a block holds less than there are bands.
    """
    return F.floor(F.log2("size") * 4 / (1 << level))


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = WEIGHTS,
    most: int = MAX_COPIES,
    seed: int = 23,
    block: int = BLOCK,
    size: Column | None = None,
) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies``.

    ``docs`` needs ``source`` and, unless ``size`` gives the words of a row,
    ``text``.  ``copies`` says how often the mix takes a document; 0 leaves it
    out.  A null source is a source of its own, the last in order.  Texts that
    are null or blank have size 0 and are taken like the rest of their source,
    which changes no total.  Repeated rows are drawn each for itself.  An empty
    table gives no rows.  Columns of ``docs`` that carry one of the four new
    names are replaced.  The rows are written once to the shared checkpoint
    folder, so that every step sees the same numbering.  Draws depend on
    ``doc_id``, ``source``, text and size alone, so the same rows give the same
    mix however they are partitioned.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "mix-input")
    size = word_count(F.col("text")) if size is None else size
    numbered = docs.withColumn("_size", size.cast("long")).drop("size", "source_size", "target", "copies")
    # What a row is decides its draws, not where it lies.
    told = [name for name in ("doc_id", "source", "text") if name in docs.columns]
    numbered = numbered.withColumn("_key", F.xxhash64(*told, "_size"))
    numbered.withColumn("_id", F.monotonically_increasing_id()).write.parquet(path)
    staged = spark.read.parquet(path).withColumnRenamed("_size", "size")

    sizes = staged.select(F.col("_id").alias("id"), "_key", "source", "size")
    ratio = F.coalesce(F.try_divide(F.col("target"), F.col("source_size").cast("double")), F.lit(1.0))
    plan = (
        source_targets(sizes, weights, most)
        .withColumn("whole", F.floor(ratio))
        .select(F.col("source").alias("_source"), "source_size", "target", "whole", (ratio - F.col("whole")).alias("part"))
    )
    plan_path = scratch_path(spark, "mix-plan")
    plan.write.parquet(plan_path)
    plan = spark.read.parquet(plan_path)

    same = F.col("source").eqNullSafe(F.col("_source"))
    open_docs = sizes.join(plan, same).where((F.col("size") > 0) & (F.col("part") > 0))
    again = F.row_number().over(Window.partitionBy("_key").orderBy("id"))
    open_docs = open_docs.withColumn("key", F.xxhash64("_key", again))
    taken = _settle(open_docs.select("source", "key", "id", F.col("size").cast("double"), "part"), seed, block)
    unsized = (_uniform(seed - 2, "_key") < F.col("part")).cast("double")
    extra = F.coalesce("taken", F.when(F.col("size") == 0, unsized), F.lit(0.0))
    return (
        staged.join(taken.withColumnRenamed("id", "_id"), "_id", "left")
        .join(plan, same)
        .withColumn("copies", (F.col("whole") + extra).cast("int"))
        .drop("_id", "_key", "taken", "_source", "whole", "part")
    )
