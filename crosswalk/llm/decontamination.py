"""Finding benchmark questions and answers in training documents.

Every window of consecutive words of every benchmark item goes into one
Aho-Corasick automaton.  A document's normalised text runs through it once;
matches are mapped back to words and to positions in the original text.
Nothing is shuffled.  The automaton holds a bounded amount of benchmark text:
a larger benchmark is dealt into parts, each with a pass of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosswalk.llm.words import as_bytes
from crosswalk.session import scratch_path

WINDOW = 10
# Benchmark text per automaton; one takes about 300 times that much memory.
PART_BYTES = 500_000

# Lower-cases A-Z and turns every ASCII character but letters and digits into a space.
NORMALISED = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)
SPAN = pa.struct([("first_word", pa.int64()), ("n_words", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])
FOUND = pa.struct(
    [("n_words", pa.int64()), ("n_hit", pa.int64()), ("spans", pa.list_(SPAN)), ("items", pa.list_(pa.string()))]
)
RESULTS = FOUND.names
FOUND_TYPE = (
    "struct<n_words: long, n_hit: long, "
    "spans: array<struct<first_word: long, n_words: long, start: long, end: long>>, items: array<string>>"
)


def build_automaton(items: list[tuple[str | None, bytes]], window: int) -> ahocorasick.Automaton | None:
    """The automaton of all windows; each knows its number of words and its items."""
    holders: dict[bytes, tuple[int, set]] = {}
    for item, text in items:
        words = text.translate(NORMALISED).split()
        for i in range(max(1, len(words) - window + 1) if words else 0):
            part = words[i : i + window]
            holders.setdefault(b" ".join(part), (len(part), set()))[1].add(item)
    if not holders:
        return None
    automaton = ahocorasick.Automaton()
    for text, value in holders.items():
        # One character per byte; the blanks keep matches to whole words.
        automaton.add_word(f" {text.decode('latin-1')} ", value)
    automaton.make_automaton()
    return automaton


def _spans(plain: bytes, text: bytes, hit: np.ndarray) -> list[dict]:
    """The runs of hit words, with their places in the original text in characters."""
    blank = np.frombuffer(b" " + plain + b" ", np.uint8) == 32
    begins, ends = np.flatnonzero(blank[:-1] & ~blank[1:]), np.flatnonzero(~blank[:-1] & blank[1:])
    # UTF-8 continuation bytes begin no character.
    character = np.r_[0, np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)]
    edges = np.flatnonzero(np.diff(np.r_[0, hit, 0]))
    return [
        {"first_word": a, "n_words": b - a, "start": character[begins[a]], "end": character[ends[b - 1]]}
        for a, b in edges.reshape(-1, 2)
    ]


def find_in_text(text: bytes, automaton: ahocorasick.Automaton | None, before: dict | None = None) -> dict:
    """The hit words and items of one text, joined with what earlier parts found."""
    plain = text.translate(NORMALISED)
    words = plain.split()
    earlier = before["spans"] if before else []
    line = f" {b' '.join(words).decode('latin-1')} "
    matches = list(automaton.iter(line)) if automaton else []
    if not matches and not earlier:
        return {"n_words": len(words), "n_hit": 0, "spans": [], "items": []}
    turns = np.zeros(len(words) + 1, np.int64)
    blanks = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 32)
    items = set(before["items"] if before else [])
    for end, (size, holders) in matches:
        last = int(np.searchsorted(blanks, end))
        turns[last - size] += 1
        turns[last] -= 1
        items |= holders
    for span in earlier:
        turns[span["first_word"]] += 1
        turns[span["first_word"] + span["n_words"]] -= 1
    hit = (np.cumsum(turns[:-1]) > 0).astype(np.int8)
    spans = _spans(plain, text, hit)
    return {"n_words": len(words), "n_hit": int(hit.sum()), "spans": spans, "items": sorted(items - {None})}


def _scanner(held: Broadcast, window: int):
    """The function of ``text`` and what earlier parts found in it, with an automaton per task."""

    def scan(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        automaton = build_automaton(held.value, window)
        for texts, found in batches:
            before = found.to_pylist() if found.null_count < len(found) else [None] * len(found)
            yield pa.array([find_in_text(t or b"", automaton, b) for t, b in zip(as_bytes(texts), before)], FOUND)

    return F.arrow_udf(scan, FOUND_TYPE)


def find_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, part_bytes: int = PART_BYTES) -> DataFrame:
    """``docs`` with the words that lie inside passages of ``benchmark`` (``item_id``, ``text``).

    A passage is ``window`` consecutive words of an item, or all words of a
    shorter one; case and punctuation don't matter.  Adds ``n_words``,
    ``n_hit``, ``spans`` (runs of hit words, with ``start`` and ``end`` in
    characters of the text) and ``items`` (ids of the items found, as sorted
    strings).  A null text has no words.  Items without an id mark words but
    aren't listed; rows that repeat an id are one item.  Every row of ``docs``
    stays, repeated ones too; columns named like a new one are replaced.
    """
    spark = docs.sparkSession
    items = benchmark.where("text is not null").select(F.col("item_id").cast("string").alias("item_id"), "text")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = size // part_bytes + 1
    items = items.withColumn("part", F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)))

    docs = docs.drop(*RESULTS).withColumn("_found", F.lit(None).cast(FOUND_TYPE))
    for part in range(parts):
        chosen = items if parts == 1 else items.where(F.col("part") == part)
        held = spark.sparkContext.broadcast([(r["item_id"], r["text"].encode()) for r in chosen.collect()])
        docs = docs.withColumn("_found", _scanner(held, window)("text", "_found"))
        if part < parts - 1:
            path = scratch_path(spark, "benchmark-part")
            docs.write.parquet(path)
            docs = spark.read.parquet(path)
    return docs.select("*", *(F.col(f"_found.{name}") for name in RESULTS)).drop("_found")
