"""The prefix trie of conversations, some of which begin like another one.

Training on chats costs less when shared beginnings are computed once, and the
trie tells how much is shared.  A conversation may take its head from a base
conversation and go on with turns of its own.  Such texts are never put
together: a stretch of turns has a fingerprint, the sum of its turns' numbers
times rising powers of a base modulo a prime, and fingerprints of neighbouring
stretches combine.  So the prefixes of a rebuilt conversation follow from those
of its base and its own turns.

Equal fingerprints make one node.  Each prefix also carries a reference to its
last turn in the table and an independent check number of it; if these differ
within a node, or its prefixes go back to different parents, two texts share a
fingerprint by chance, and the trie is built again with other bases.
"""

from __future__ import annotations

import hashlib
import random
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crosswalk.operators.common import global_row_number, stored

PRIME = (1 << 31) - 1
LANES = 3
# Conversations listed in one row of the ends of a node.
ENDS_PER_ROW = 10_000
NO_HEADS = "conv_id long, base_id long, head_turns long"


@dataclass
class PrefixTrie:
    """``nodes`` has a row per distinct prefix, ``ends`` the conversations that are no longer than it.

    Nodes: ``node`` (key), ``conv_id`` (smallest member), ``depth``,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (childless
    nodes of the subtree), ``saved_chars`` (characters of the subtree's turns
    that are repeats) and where the last turn is found: ``turn_conv_id`` and
    ``turn_number`` (from 1, in order).  Ends: ``node``, ``part`` and
    ``conv_ids``, ascending within and across parts.
    """

    nodes: DataFrame
    ends: DataFrame


def _power(base: int, exponent: Column, prime: int) -> Column:
    """``base ** exponent`` modulo ``prime``, for exponents below 2**32."""
    result = F.lit(1).cast("long")
    for shift in range(0, 32, 4):
        powers = F.array(*(F.lit(pow(base, digit << shift, prime)).cast("long") for digit in range(16)))
        digit = F.shiftright(exponent.cast("long"), shift).bitwiseAND(15).cast("int")
        result = result * F.get(powers, digit) % prime
    return result


def _fingerprint(values) -> Column:
    return F.struct(*(value.alias(f"f{k}") for k, value in enumerate(values)))


def _own_prefixes(turns: DataFrame, bases: list[int], prime: int) -> DataFrame:
    """Every turn of every conversation, with the fingerprint and the length of the prefix it ends."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    by_turn = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), role, text)
    so_far = Window.partitionBy("conv_id").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    digest = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    at = F.row_number().over(by_turn).cast("long")
    rows = turns.where("conv_id is not null").select("conv_id", at.alias("at"), digest.alias("digest"), F.length(text).alias("chars"))
    terms = [F.pmod(F.xxhash64("digest", F.lit(k)), F.lit(prime)) * _power(b, F.col("at"), prime) % prime for k, b in enumerate(bases)]
    return rows.select(
        "conv_id",
        "at",
        "chars",
        F.xxhash64("digest", F.lit(-1)).alias("check"),
        F.sum("chars").over(so_far).alias("chars_so_far"),
        _fingerprint(F.sum(term).over(so_far) % prime for term in terms).alias("print"),
    )


def _paths(turns: DataFrame, heads: DataFrame, seed: int, prime: int) -> DataFrame:
    """One row per rebuilt conversation and depth, from the root at depth 0 on."""
    draw = random.Random(seed)
    bases = [draw.randrange(2, prime) for _ in range(LANES)]
    own = stored(_own_prefixes(turns, bases, prime), "own-prefixes")
    empty = _fingerprint(F.lit(0).cast("long") for _ in bases)
    sizes = own.groupBy("conv_id").agg(F.count(F.lit(1)).alias("own_turns"))
    heads = heads.where("head_turns > 0").select("conv_id", "base_id", F.col("head_turns").cast("long").alias("head_turns"))

    # The turns of the head are the base's, with their fingerprints.
    head = heads.join(own.withColumnRenamed("conv_id", "base_id"), "base_id").where(F.col("at") <= F.col("head_turns"))
    head = head.join(sizes.select("conv_id"), "conv_id", "left_semi")
    head = head.select("conv_id", F.col("at").alias("depth"), "chars", "check", "print", F.col("base_id").alias("turn_conv_id"), F.col("at").alias("turn_number"))
    joint = head.groupBy("conv_id").agg(F.max("depth").alias("joint"), F.max_by("print", "depth").alias("head_print"))

    # Own turns after the head: what they add to the prefix before them is moved to the joint.
    convs = sizes.join(heads.select("conv_id", "head_turns"), "conv_id", "left").join(joint, "conv_id", "left")
    convs = convs.select(
        "conv_id",
        F.coalesce("head_turns", F.lit(0)).alias("head_turns"),
        F.coalesce("joint", F.lit(0)).alias("joint"),
        F.coalesce("head_print", empty).alias("head_print"),
        (F.coalesce("joint", F.lit(0)) + F.greatest(F.lit(0), F.col("own_turns") - F.coalesce("head_turns", F.lit(0)))).alias("length"),
    )
    whole = Window.partitionBy("conv_id")
    rest = own.join(convs, "conv_id")
    rest = rest.withColumn("cut", F.coalesce(F.max(F.when(F.col("at") == F.col("head_turns"), F.col("print"))).over(whole), empty))
    moved = [
        (F.col(f"head_print.f{k}") + F.pmod(F.col(f"print.f{k}") - F.col(f"cut.f{k}"), F.lit(prime)) * _power(pow(b, -1, prime), F.col("head_turns") - F.col("joint"), prime)) % prime
        for k, b in enumerate(bases)
    ]
    rest = rest.where(F.col("at") > F.col("head_turns")).select(
        "conv_id",
        (F.col("at") - F.col("head_turns") + F.col("joint")).alias("depth"),
        "chars",
        "check",
        _fingerprint(moved).alias("print"),
        F.col("conv_id").alias("turn_conv_id"),
        F.col("at").alias("turn_number"),
    )
    nothing = F.lit(None).cast("long")
    root = convs.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(0).alias("chars"), F.lit(0).cast("long").alias("check"), empty.alias("print"), nothing.alias("turn_conv_id"), nothing.alias("turn_number"))
    rows = root.unionByName(head).unionByName(rest).join(convs.select("conv_id", "length"), "conv_id")
    rows = rows.withColumn("node", F.struct("depth", "print"))
    return rows.withColumn("parent", F.lag("node").over(whole.orderBy("depth"))).drop("print")


def prefix_trie(turns: DataFrame, heads: DataFrame | None = None, prime: int = PRIME) -> PrefixTrie:
    """The trie of all conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``heads`` (``conv_id``, ``base_id``, ``head_turns``, one row per
    conversation) names those that begin with the first turns of another one,
    as many as that has, in place of as many turns of their own.  Turns are
    ordered by ``turn``, null first, then by role and text; repeated turns all count.  A null role or
    text is an empty one; rows without ``conv_id`` are left out, and other
    columns are ignored.  Every conversation starts at the root (depth 0); an
    empty table has no nodes.
    """
    spark = turns.sparkSession
    heads = spark.createDataFrame([], NO_HEADS) if heads is None else heads
    for seed in count():
        paths = stored(_paths(turns, heads, seed, prime), "prefixes")
        nodes = paths.groupBy("node").agg(
            F.min("conv_id").alias("conv_id"),
            F.max("length").alias("longest"),
            F.min("parent").alias("parent"),
            (F.min("check") != F.max("check")).alias("mixed"),
            (F.min("parent") != F.max("parent")).alias("torn"),
        )
        nodes = stored(nodes, "prefix-nodes")
        if nodes.where("mixed or torn").isEmpty():
            break

    # A node belongs to its smallest member.  What a conversation owns is the
    # end of its path, so sums over subtrees are sums over their members.
    owned = nodes.groupBy("conv_id").agg(
        F.min("node.depth").alias("first_owned"), F.max((F.col("longest") == F.col("node.depth")).cast("long")).alias("leaf")
    )
    onward = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(0, Window.unboundedFollowing)
    repeated = F.when(F.col("depth") >= F.col("first_owned"), 0).otherwise(F.col("chars"))
    paths_owned = paths.join(owned, "conv_id", "left").withColumn("saved", F.sum(repeated).over(onward))
    sums = paths_owned.groupBy("node").agg(
        F.count(F.lit(1)).alias("n_convs"),
        F.coalesce(F.sum("leaf"), F.lit(0)).alias("n_leaves"),
        F.sum("saved").alias("saved_chars"),
        F.min(F.struct("conv_id", "turn_conv_id", "turn_number")).alias("turn"),
    )
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    full = nodes.join(sums, "node").join(children, "node", "left").join(parents, "parent", "left")
    full = full.select(
        "node",
        "conv_id",
        F.col("node.depth").alias("depth"),
        "parent_conv_id",
        "n_convs",
        F.coalesce("n_children", F.lit(0).cast("long")).alias("n_children"),
        "n_leaves",
        "saved_chars",
        "turn.turn_conv_id",
        "turn.turn_number",
    )
    ended = paths.where("depth = length").select("node", "conv_id")
    ended = global_row_number(ended, [F.col("node"), F.col("conv_id")], "number")
    part = F.floor(F.col("number") / ENDS_PER_ROW).alias("part")
    ends = ended.groupBy("node", part).agg(F.sort_array(F.collect_list("conv_id")).alias("conv_ids"))
    return PrefixTrie(full, ends)


def ends_digests(ends: DataFrame) -> DataFrame:
    """``node`` and ``sha256`` of its conversations' ids, joined by commas, hashed part by part."""
    node = ends.schema["node"].dataType.simpleString()
    rows = ends.select("node", "part", F.to_json("node").alias("name"), F.array_join("conv_ids", ",").alias("ids"))
    rows = rows.repartition("name").sortWithinPartitions("name", "part").select("name", "ids")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, digest = None, None
        for batch in batches:
            names, done = [], []
            for name, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if name != last:
                    if last is not None:
                        names.append(last)
                        done.append(digest.hexdigest())
                    last, digest = name, hashlib.sha256(ids.encode())
                else:
                    digest.update(b"," + ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(done, pa.string())], ["name", "sha256"])
        if last is not None:
            yield pa.RecordBatch.from_pydict({"name": [last], "sha256": [digest.hexdigest()]})

    return rows.mapInArrow(hashed, "name string, sha256 string").select(F.from_json("name", node).alias("node"), "sha256")
