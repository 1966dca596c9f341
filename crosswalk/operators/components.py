"""Connected components of an undirected link table.

Every node takes the smallest id among its neighbours, and then the smallest id
that this one has taken itself, so labels jump along chains instead of walking
them: the number of passes grows with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosswalk.session import scratch_path


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node in ``links`` (``a``, ``b``, both long).

    ``component`` is the smallest node id reachable.  Links may repeat, point
    either way or to themselves; null ends are ignored.  Each pass contracts
    the links to their components and drops those that have become loops, so
    hot nodes shrink quickly.  Passes are written to the shared checkpoint
    folder, which cuts the lineage.
    """
    spark = links.sparkSession

    def kept(frame: DataFrame) -> DataFrame:
        path = scratch_path(spark, "components")
        frame.write.parquet(path)
        return spark.read.parquet(path)

    def both(frame: DataFrame) -> DataFrame:
        return frame.unionAll(frame.select(F.col("b").alias("a"), F.col("a").alias("b")))

    links = links.where("a is not null and b is not null").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    links = kept(links.distinct())
    labels = None
    while True:
        # Every node of what is left points to its smallest neighbour or itself;
        # following the pointer of the pointer halves chains.
        near = both(links).groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("to"))
        near = kept(near)
        further = near.select(F.col("node").alias("to"), F.col("to").alias("next"))
        step = kept(near.join(further, "to").select("node", F.col("next").alias("to")))
        if labels is None:
            labels = step.select("node", F.col("to").alias("component"))
        else:
            jump = step.select(F.col("node").alias("component"), "to")
            labels = labels.join(jump, "component", "left").select("node", F.coalesce("to", "component").alias("component"))
        labels = kept(labels)
        ends = step.select(F.col("node").alias("a"), F.col("to").alias("new_a"))
        links = links.join(ends, "a").join(ends.toDF("b", "new_b"), "b").where("new_a <> new_b")
        links = kept(links.select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")).distinct())
        if links.isEmpty():
            return labels
