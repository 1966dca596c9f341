"""Remove long passages that occur earlier in the corpus, to the byte.

The index is a family of suffix arrays of growing size.  A new batch of documents
gets a suffix array of its own, which is merge-scanned against the existing levels
for passages of a given length that they already hold; then it becomes a level,
and levels of equal size merge, so that a corpus of ``n`` batches has about
``log2(n)`` of them.

Only equality over the passage length matters, so suffixes are ordered by a
fingerprint of so many bytes.  What makes the arrays distributable is how they are
cut: a passage belongs to the bucket of the smallest hash among its short
substrings.  Equal passages meet in one bucket wherever they start, and since
neighbouring passages mostly share that substring, they travel as one stretch of
text.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosswalk.llm.words import as_bytes, batch_of, mix
from crosswalk.session import scratch_path

MARK = 16  # bytes of the substrings whose smallest hash names the bucket
# Stretches that a task holds before it passes them on.
HELD_BYTES = 100_000_000
# Stands for a missing id and sorts before all others.
NO_ID = -(2**63)

_rng = np.random.default_rng(77)
BYTES = _rng.integers(0, 2**64, 256, np.uint64)
FACTORS = _rng.integers(0, 2**63, 64, np.uint64) * np.uint64(2) + np.uint64(1)

STRETCH = "bucket int, ids binary, texts binary"
# Document, variant of its text, first passage, number of passages.
ENTRY = np.dtype([("doc", "<i8"), ("start", "<u4"), ("passages", "<u4"), ("variant", "<u2")])


def fingerprints(text: np.ndarray, length: int) -> np.ndarray:
    """One hash for every ``length`` bytes of ``text``, put together from halves."""
    out, size, step = None, 0, 0
    power, width = BYTES[text], 1
    with np.errstate(over="ignore"):
        while length:
            if length & 1:
                if out is None:
                    out = power.copy()
                else:
                    n = len(text) - size - width + 1
                    out = out[:n] * FACTORS[32 + step] + power[size : size + n]
                size += width
            length >>= 1
            if length:
                n = len(power) - width
                power = power[:n] * FACTORS[step] + power[width:]
                width, step = 2 * width, step + 1
    return out


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size :]) if size < width else values


def stretches(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of passages with a common bucket: first passage, how many, bucket hash, own hash."""
    data = np.frombuffer(text, np.uint8)
    low = _smallest(mix(fingerprints(data, MARK)), length - MARK + 1)
    change = np.flatnonzero(low[1:] != low[:-1]) + 1
    # A run of up to ``length`` passages is known by its first and last one.
    start = np.r_[0, change]
    parts = (np.diff(np.r_[start, len(low)]) - 1) // length + 1
    start = np.repeat(start - length * (np.cumsum(parts) - parts), parts) + length * np.arange(parts.sum())
    count = np.diff(np.r_[start, len(low)])
    whole = fingerprints(data, length)
    with np.errstate(over="ignore"):
        own = mix(whole[start] + mix(whole[start + count - 1] + count.astype(np.uint64)))
    return start, count, low[start], own


def _cut(length: int, buckets: int):
    """Stretches of all texts by bucket; of equal ones in a task, all but the first are repeats."""

    def cut(batches):
        schema = pa.schema([("bucket", pa.int32()), ("ids", pa.binary()), ("texts", pa.binary())])
        pack = zstandard.ZstdCompressor(level=3)
        found, texts, held = [], [], 0

        def told():
            start, count, low, own, text = (np.concatenate(c) for c in zip(*found))
            entry = np.zeros(len(start), ENTRY)
            entry["doc"], entry["variant"] = np.array([t[0] for t in texts])[text], np.array([t[1] for t in texts])[text]
            entry["start"], entry["passages"] = start, count
            order = np.lexsort((entry["start"], entry["doc"], own))
            same = np.r_[False, own[order][1:] == own[order][:-1]]
            first = np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))
            place = entry[order]
            later = same & ((place["doc"] != place["doc"][first]) | (place["start"] != place["start"][first]))
            if later.any():
                # Bucket -1: known to be repeats, no text needed.
                yield batch_of(schema, ([-1], [place[later].tobytes()], [b""]))
            kept = order[~later]
            bucket = (low[kept] % np.uint64(buckets)).astype(np.int64)
            kept = kept[np.lexsort((entry["start"][kept], entry["doc"][kept], bucket))]
            bucket = (low[kept] % np.uint64(buckets)).astype(np.int64)
            ends = np.searchsorted(bucket, np.arange(buckets + 1))
            for b in np.flatnonzero(np.diff(ends)):
                rows = kept[ends[b] : ends[b + 1]]
                text_of = b"".join(
                    texts[t][2][s : s + n + length - 1] for t, s, n in zip(text[rows].tolist(), start[rows].tolist(), count[rows].tolist())
                )
                yield batch_of(schema, ([b], [pack.compress(entry[rows].tobytes())], [pack.compress(text_of)]))
            found.clear(), texts.clear()

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), as_bytes(batch.column(1))):
                if text is None or len(text) < length:
                    continue
                parts = stretches(text, length)
                found.append((*parts, np.full(len(parts[0]), len(texts))))
                texts.append((NO_ID if doc is None else doc, zlib.crc32(text) & 0xFFFF, text))
                held += len(text)
                if held >= HELD_BYTES:
                    yield from told()
                    held = 0
        if found:
            yield from told()

    return cut


def repeated_passages(entry: np.ndarray, text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Scan a bucket's suffixes in order: per passage its stretch, its place there, and whether it came before.

    ``entry`` is ordered by document and start, so of equal passages the first
    in order is the earliest.
    """
    count = entry["passages"].astype(np.int64)
    stretch = np.repeat(np.arange(len(entry)), count)
    inside = np.arange(len(stretch)) - np.repeat(np.cumsum(count) - count, count)
    begins = np.cumsum(count + length - 1) - (count + length - 1)
    value = fingerprints(text, length)[begins[stretch] + inside]
    order = np.argsort(value, kind="stable")
    new = np.r_[True, value[order][1:] != value[order][:-1]]
    first = np.empty(len(order), np.int64)
    first[order] = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    doc, start = entry["doc"][stretch], entry["start"][stretch] + inside
    return stretch, inside, (doc != doc[first]) | (start != start[first])


def _scan(length: int):
    """Merge the suffixes of a bucket and report spans of repeated passages."""
    schema = pa.schema([("doc", pa.int64()), ("variant", pa.int32()), ("start", pa.int64()), ("end", pa.int64())])

    def scan(table: pa.Table) -> pa.Table:
        unpack = zstandard.ZstdDecompressor()
        if table.column("bucket")[0].as_py() < 0:
            entry = np.frombuffer(b"".join(table.column("ids").to_pylist()), ENTRY)
            start = entry["start"].astype(np.int64)
            spans = (entry["doc"], entry["variant"], start, start + entry["passages"] + length - 1)
            return pa.Table.from_batches([batch_of(schema, spans)])
        entry = np.concatenate([np.frombuffer(unpack.decompress(b), ENTRY) for b in table.column("ids").to_pylist()])
        text = np.frombuffer(b"".join(unpack.decompress(b) for b in table.column("texts").to_pylist()), np.uint8)
        order = np.lexsort((entry["start"], entry["doc"]))
        size = entry["passages"].astype(np.int64) + length - 1
        begins = (np.cumsum(size) - size)[order]
        entry, size = entry[order], size[order]
        text = text[np.repeat(begins - (np.cumsum(size) - size), size) + np.arange(size.sum())]
        stretch, inside, repeat = repeated_passages(entry, text, length)
        hit = np.flatnonzero(repeat)
        new = np.r_[True, (np.diff(hit) != 1) | (np.diff(stretch[hit]) != 0)] if len(hit) else np.empty(0, bool)
        first, last = hit[new], hit[np.r_[new[1:], True]] if len(hit) else hit
        of = entry[stretch[first]]
        start = of["start"].astype(np.int64)
        spans = (of["doc"], of["variant"], start + inside[first], start + inside[last] + length)
        return pa.Table.from_batches([batch_of(schema, spans)])

    return scan


def _remove(batches):
    """Join the spans of each text and take them out."""
    schema = pa.schema(
        [("doc_id", pa.int64()), ("text", pa.binary()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64())]
    )
    for batch in batches:
        spans, columns = batch.column(2), ([], [], [], [])
        bounds = spans.offsets.to_numpy()
        starts, ends = (spans.values.field(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        for row, text in enumerate(as_bytes(batch.column(1))):
            text = text or b""
            kept, at, removed, runs = [], 0, 0, 0
            a, b = starts[bounds[row] : bounds[row + 1]], ends[bounds[row] : bounds[row + 1]]
            if len(a):
                order = np.argsort(a, kind="stable")
                a, b = a[order], np.maximum.accumulate(b[order])
                new = np.r_[True, a[1:] > b[:-1]]
                for s, e in zip(a[new].tolist(), b[np.r_[new[1:], True]].tolist()):
                    kept.append(text[at:s])
                    at, removed, runs = e, removed + e - s, runs + 1
            kept.append(text[at:])
            for column, value in zip(columns, (b"".join(kept), len(text), removed, runs)):
                column.append(value)
        yield batch_of(schema, (batch.column(0), *columns))


class LongMatchIndex:
    """The levels that hold the passages of earlier batches.

    Batches must come in the order in which documents count as earlier.  Levels
    are Parquet tables in the shared checkpoint folder, ``(batches, path)``.
    """

    def __init__(self, spark: SparkSession, length: int = 100, buckets: int | None = None):
        self.spark, self.length = spark, length
        self.buckets = buckets or 16 * int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[tuple[int, str]] = []

    def scan(self, docs: DataFrame, add: bool = True) -> DataFrame:
        """Spans (``doc``, ``variant``, ``start``, ``end``) of a batch that repeat earlier text.

        With ``add``, the batch becomes a level for later ones.
        """
        batch = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_cut(self.length, self.buckets), STRETCH)
        levels = [self.spark.read.parquet(path) for _, path in self.levels]
        if add:
            path = scratch_path(self.spark, "suffix-level")
            batch.write.parquet(path)
            batch = self.spark.read.parquet(path)
            self.levels.append((1, path))
        merged = batch
        for level in levels:
            merged = merged.unionAll(level.where("bucket >= 0"))
        # Known repeats are dealt out; they need no common task.
        part = F.when(F.col("bucket") < 0, F.xxhash64("ids")).otherwise(F.col("bucket").cast("long"))
        spans = merged.groupBy(part.alias("part")).applyInArrow(_scan(self.length), "doc long, variant int, start long, end long")
        self._merge()
        return spans

    def _merge(self) -> None:
        """While the two newest levels are of one size, make them one."""
        while len(self.levels) > 1 and self.levels[-1][0] == self.levels[-2][0]:
            (n, a), (_, b) = self.levels[-2:]
            path = scratch_path(self.spark, "suffix-level")
            both = self.spark.read.parquet(a).unionAll(self.spark.read.parquet(b)).where("bucket >= 0")
            both.repartition("bucket").sortWithinPartitions("bucket").write.parquet(path)
            self.levels[-2:] = [(2 * n, path)]


def remove_repeats(docs: DataFrame, index: LongMatchIndex | None = None, length: int = 100) -> DataFrame:
    """``doc_id``, the remaining ``text`` as bytes, ``n_bytes``, ``n_removed`` and ``n_spans``.

    Removed is every byte covered by ``length`` bytes that also start earlier:
    in a document with a smaller ``doc_id``, or further left in the same one.
    Passages are judged on the input, not on what is left, and never cross
    documents.  ``docs`` needs ``doc_id`` and ``text``; other columns are
    ignored.  A null text counts as empty.  Rows without a ``doc_id`` come
    before all others and count as one document, as do rows that repeat a
    ``doc_id``: at equal starts neither is earlier.  With an ``index``, earlier
    batches count as well, and ``docs`` joins them; without one, ``docs`` is
    the first and only batch.
    """
    spans = (index or LongMatchIndex(docs.sparkSession, length)).scan(docs, add=index is not None)
    spans = spans.groupBy("doc", "variant").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), text.alias("text"))
    rows = rows.withColumn("doc", F.coalesce("doc_id", F.lit(NO_ID)))
    rows = rows.withColumn("variant", (F.crc32(F.col("text").cast("binary")) % 65536).cast("int"))
    none = F.array().cast("array<struct<start:bigint,end:bigint>>")
    joined = rows.join(spans, ["doc", "variant"], "left").select("doc_id", "text", F.coalesce("spans", none).alias("spans"))
    return joined.mapInArrow(_remove, "doc_id long, text binary, n_bytes long, n_removed long, n_spans long")
