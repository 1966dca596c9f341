"""Near-duplicate documents by an inverted join on MinHash signature coordinates.

A document is the set of its word shingles, and its signature holds, for each of
64 hash functions, the smallest hash in the set.  Two documents agree on a
coordinate with a probability equal to their Jaccard similarity.

1. Documents with equal sets form classes; one document stands for each.
2. Every class is posted under each of its first coordinates and the value
   there.  Very common values come from everyday phrases and bring together
   unrelated documents, so they are skipped, except for classes that would keep
   too few postings.  Inside a posting list, agreeing coordinates are counted,
   and pairs above a match threshold are candidates.  A list reports only as
   many pairs as connect its candidates.
3. Candidates are confirmed on their full sets, again reporting only as many
   links as connect what is linked.

A pair at the similarity asked for is missed with a probability below one in a
hundred thousand, unless most of what the two share are everyday phrases: their
common values are skipped, and about one such pair in 700 is never compared.
Others of their group often connect them still.  No unconfirmed pair is linked.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosswalk.llm.groups import in_cells, roots, whole_cells
from crosswalk.llm.words import WordHashes, as_bytes, batch_of, window_hashes
from crosswalk.operators.components import connected_components
from crosswalk.session import scratch_path

COORDINATES = 64
# At similarity 0.8, 51 coordinates agree on average, and fewer than 34 about
# once in a million pairs.
MATCHES = 34
POSTED = 16
# A class keeps its common values as well when fewer others than this are left.
ENOUGH = 9
COMMON = 500
# Rows that one task compares with each other at most.
CELL_ROWS = 8000
CELL_TEXTS = 4000

_rng = np.random.default_rng(20_240)
FACTORS = _rng.integers(0, 2**63, COORDINATES, np.uint64) * np.uint64(2) + np.uint64(1)
TERMS = _rng.integers(0, 2**64, COORDINATES, np.uint64)


def shingles(text: bytes | None, size: int, hashes: WordHashes) -> np.ndarray:
    """Sorted hashes of the distinct shingles; fewer words than ``size`` are one shingle."""
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    return np.unique(window_hashes(hashes.of(words), min(size, len(words))))


def signature(found: np.ndarray) -> np.ndarray:
    """The smallest hash of a non-empty set under every hash function."""
    low = np.full(COORDINATES, np.iinfo(np.uint64).max, np.uint64)
    with np.errstate(over="ignore"):
        for i in range(0, len(found), 2048):
            part = found[i : i + 2048]
            low = np.minimum(low, (part * FACTORS[:, None] + TERMS[:, None]).min(axis=1))
    return low


def _sign(size: int):
    schema = pa.schema(
        [("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("class", pa.binary()), ("marks", pa.binary()), ("posts", pa.list_(pa.int64()))]
    )

    def sign(batches):
        hashes = WordHashes()
        order = np.arange(POSTED, dtype=np.uint64) << np.uint64(58)
        for batch in batches:
            columns = [batch.column(0), [], [], [], []]
            for text in as_bytes(batch.column(1)):
                found = shingles(text, size, hashes)
                columns[1].append(len(found))
                columns[2].append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
                low = signature(found) if len(found) else None
                columns[3].append(None if low is None else (low >> np.uint64(40)).astype(np.uint8).tobytes())
                columns[4].append(None if low is None else ((low[:POSTED] >> np.uint64(6)) ^ order).view(np.int64))
            yield batch_of(schema, columns)

    return sign, "doc_id long, n_shingles long, class binary, marks binary, posts array<long>"


def _candidates(batches):
    """Pairs that connect the classes of a posting list whose signatures agree often enough."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])
    for table, starts in whole_cells(batches, "post"):
        ids = table.column("doc_id").to_numpy()
        marks = np.frombuffer(b"".join(table.column("marks").to_pylist()), np.uint8).reshape(-1, COORDINATES)
        ends = np.r_[starts[1:], len(ids)]
        found = [np.empty((0, 2), np.int64)]
        pairs = starts[ends - starts == 2]
        agree = (marks[pairs] == marks[pairs + 1]).sum(1) >= MATCHES
        found.append(np.stack([ids[pairs[agree]], ids[pairs[agree] + 1]], 1))
        for start, end in zip(starts[ends - starts > 2], ends[ends - starts > 2]):
            own = marks[start:end]
            label = np.arange(len(own))
            step = max(1, 200_000 // len(own))
            for i in range(0, len(own) - 1, step):
                rest = own[i:]
                a, b = np.nonzero((own[i : i + step, None] == rest[None]).sum(2, dtype=np.uint8) >= MATCHES)
                if (a != b).any():
                    label = roots(len(own), np.r_[np.arange(len(own)), a + i], np.r_[label, b + i])
            linked = np.flatnonzero(label != np.arange(len(own)))
            found.append(np.stack([ids[start + linked], ids[start + label[linked]]], 1))
        out = np.concatenate(found)
        yield batch_of(schema, (out[:, 0], out[:, 1]))


def linked_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """The component of every set when sets at or above the similarity are linked.

    A set is compared with all others at once, through the postings of its
    members.  Sets outside the largest component go first: when all that are
    left lie in one component, further comparisons could not change anything.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    values, member = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(n), sizes)
    order = np.argsort(member, kind="stable")
    posting, begin = owner[order], np.searchsorted(member[order], np.arange(len(values) + 1))
    offsets = np.r_[0, np.cumsum(sizes)]
    label, left = np.arange(n), np.ones(n, bool)
    left[sizes == 0] = False
    while left.any():
        in_left, count = np.unique(label[left], return_counts=True)
        if len(in_left) == 1:
            break
        # The first comparison takes any set, later ones a set of the smallest component.
        item = np.flatnonzero(left & (label == in_left[count.argmin()]))[0]
        own = member[offsets[item] : offsets[item + 1]]
        lengths = begin[own + 1] - begin[own]
        at = np.arange(lengths.sum()) + np.repeat(begin[own] - np.r_[0, np.cumsum(lengths)[:-1]], lengths)
        both = np.bincount(posting[at], minlength=n)
        close = np.flatnonzero((100 * both >= percent * (sizes + sizes[item] - both)) & (both > 0))
        joined = np.isin(label, label[close])
        label[joined] = label[joined].min()
        left[item] = False
    return label


def _confirm(size: int, percent: int):
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def confirm(batches):
        hashes = WordHashes()
        for table, starts in whole_cells(batches, "component"):
            ids, texts = table.column("doc_id").to_numpy(), table.column("text")
            for start, end in zip(starts, np.r_[starts[1:], len(ids)]):
                if end - start < 2:
                    continue
                part = texts.slice(start, end - start).combine_chunks()
                part = part if isinstance(part, pa.Array) else pa.concat_arrays(part.chunks)
                label = linked_sets([shingles(t, size, hashes) for t in as_bytes(part)], percent)
                linked = np.flatnonzero(label != np.arange(len(label)))
                yield batch_of(schema, (ids[start + linked], ids[start + label[linked]]))

    return confirm


def near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, common: int = COMMON, cell_rows: int = CELL_ROWS
) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Words
    are compared with A-Z in lower case.  Documents are linked when their sets
    share at least ``percent`` of their union; ``component_id`` is the smallest
    ``doc_id`` reachable over links, and ``kept`` marks that document.  Texts
    that are null or blank have an empty set and link with nothing.  Rows that
    repeat a ``doc_id`` are one document with the links of each.  Rows without
    a ``doc_id`` are kept and get no component.  An empty table gives no rows.
    """
    spark = docs.sparkSession

    def kept(frame: DataFrame, name: str) -> DataFrame:
        path = scratch_path(spark, name)
        frame.write.parquet(path)
        return spark.read.parquet(path)

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    signed = kept(docs.mapInArrow(*_sign(shingle_words)), "signatures")
    known = signed.where("doc_id is not null and n_shingles > 0")
    classes = known.groupBy("class").agg(
        F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("n"), F.first("marks").alias("marks"), F.first("posts").alias("posts")
    )
    classes = kept(classes, "classes")

    posts = classes.select("class", F.explode("posts").alias("post"))
    counts = posts.groupBy("post").count().where("count > 1")
    rare = F.collect_list(F.when(F.col("count") <= common, F.col("post")))
    often = F.collect_list(F.when(F.col("count") > common, F.col("post")))
    # A value of one class only meets nothing, but counts as one that isn't common.
    own = posts.join(counts, "post").groupBy("class").agg(rare.alias("rare"), often.alias("often"))
    chosen = F.when(POSTED - F.size("often") >= ENOUGH, F.col("rare")).otherwise(F.concat("rare", "often"))
    lists = classes.join(own.select("class", F.explode(chosen).alias("post")), "class").select("post", "doc_id", "marks")
    near = in_cells(lists, "post", "doc_id", cell_rows).mapInArrow(_candidates, "a long, b long")
    clusters = connected_components(near)

    texts = docs.join(clusters.withColumnRenamed("node", "doc_id"), "doc_id").select("component", "doc_id", "text")
    links = in_cells(texts, "component", "doc_id", min(CELL_TEXTS, cell_rows)).mapInArrow(
        _confirm(shingle_words, percent), "a long, b long"
    )
    copies = known.join(classes.where("n > 1").select("class", F.col("doc_id").alias("first")), "class")
    copies = copies.where("doc_id <> first").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    found = connected_components(links.unionAll(copies)).withColumnRenamed("node", "doc_id")
    return signed.join(found, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce(F.coalesce("component", "doc_id") == F.col("doc_id"), F.lit(True)).alias("kept"),
    )
