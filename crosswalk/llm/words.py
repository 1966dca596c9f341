"""Whole texts as bytes, and their words, inside Arrow tasks.

A word is a run of bytes other than space, tab, newline, vertical tab, form
feed and carriage return.  ``bytes.split()`` splits on exactly these, and
``bytes.lower()`` lower-cases exactly A-Z, so no text is decoded.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

# The same word pattern for Column expressions.
WORD = r"[^\x20\x09-\x0D]+"
BLANK = r"[\x20\x09-\x0D]+"

# Distinct words a task remembers before it starts afresh; bounds its memory.
REMEMBERED_WORDS = 400_000


def as_bytes(column: pa.Array) -> list[bytes | None]:
    """The UTF-8 bytes of a string column; nulls stay ``None``."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return column.cast(kind).to_pylist()


class WordHashes(dict):
    """64-bit hash per word, computed once per distinct word."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    with np.errstate(over="ignore"):
        values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash per window of ``size`` consecutive words; empty with fewer words."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    with np.errstate(over="ignore"):
        out = hashes[:n].copy()
        for k in range(1, size):
            out = mix(out + np.uint64(0x9E3779B97F4A7C15)) ^ hashes[k : k + n]
    return mix(out)


def batch_of(schema: pa.Schema, columns: Iterable) -> pa.RecordBatch:
    """A record batch from columns in the order of ``schema``."""
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    trimmed = F.regexp_replace(text, rf"^{BLANK}|{BLANK}$", "")
    return F.when(F.coalesce(F.length(trimmed), F.lit(0)) == 0, F.lit(0)).otherwise(F.size(F.split(trimmed, BLANK))).cast("long")
