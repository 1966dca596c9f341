"""Score texts with a word-pair language model kept in a log-frequency Bloom filter.

Counts of word pairs of a large corpus fit no worker's memory exactly, but a
score hardly depends on whether a pair was seen 1000 or 1100 times.  Counts are
therefore quantised to powers of two, from level 1 for a pair seen once, and a
pair at level ``n`` is entered into a Bloom filter ``n`` times, once with each
level.  Asking for level after level until one is missing gives the count back.

Texts are split and hashed once, and stored in groups as numbers of words; the
model is trained on these groups and scores them.  The filter is built in slices
by as many tasks.  There is a slice for every few million words, and each is as
large as its entries need for a fixed share of invented answers.  A small filter
is broadcast; a large one stays in its slices, and every group sends each slice
what it asks of it.  Both ways give the same scores.

A word's probability after the one before it is its pair's share, smoothed with
the word's own share.  A Bloom filter never forgets but sometimes invents; the
share of invented answers is known from how full it is, and every probability
pays for it, so that the probabilities of all words add up to one at most.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crosswalk.llm.words import WordHashes, as_bytes, batch_of, mix
from crosswalk.session import scratch_path

# The largest filter that every worker gets whole.  It holds under 5 million
# pairs, so the exact counts of words that come with it, each part of a pair,
# take less than 80 MB.
FILTER_BYTES = 1 << 24
PROBES = 10
# With so many bits an entry, 3 in 10 are set and 1 answer in 150,000 is invented.
ENTRY_BITS = 28
# How many observations the word's own share counts for.
SMOOTHING = 100.0
# Words of all texts for each slice of the counts; bounds what one task merges.
SLICE_WORDS = 2_000_000
# Distinct words and pairs a task gathers before it passes them on.
GATHERED = 3_000_000
# More than any count has; ends the search for levels.
MOST_LEVELS = 64
# Text that is worked on together; more means that fewer pairs are asked for twice.
GROUP_BYTES = 6_000_000

# Ends every text, and so comes before the first word of each.
END = np.uint64(0x454E44)
WORDS, PAIRS = 0, 1


def pair_hashes(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    """48-bit hashes, in the high bits: as exact as the filter is, and shorter to send."""
    with np.errstate(over="ignore"):
        return mix(mix(before + np.uint64(0x9E3779B97F4A7C15)) ^ words) & ~np.uint64(0xFFFF)


def _sent(values: np.ndarray) -> bytes:
    """Numbers of 64 bits, first the highest byte of all of them and so on, as most of those compress well."""
    return values.astype(">u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _received(sent: bytes) -> np.ndarray:
    return np.frombuffer(sent, np.uint8).reshape(8, -1).T.copy().view(">u8").ravel().astype(np.uint64)


def _sent_hashes(hashes: np.ndarray) -> bytes:
    """Hashes in order, as the steps between them: the more there are, the fewer bytes each takes."""
    return zstandard.compress(_sent(np.diff(hashes, prepend=np.uint64(0))), 1) if len(hashes) else b""


def _received_hashes(sent: bytes) -> np.ndarray:
    return np.cumsum(_received(zstandard.decompress(sent) if sent else b""), dtype=np.uint64)


def _by_frequency(counts: np.ndarray) -> np.ndarray:
    """Positions from the greatest count to the smallest; equal counts keep their order."""
    return np.argsort(-counts, kind="stable")


@dataclass
class Group:
    """Texts worked on together: their distinct words in order, and which one stands at each place.

    Every text ends with ``END``.
    """

    lengths: np.ndarray
    words: np.ndarray
    at: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes | None], hashes: WordHashes) -> Group:
        found = [np.r_[hashes.of((text or b"").lower().split()), END] for text in texts]
        words, at = np.unique(np.concatenate(found), return_inverse=True)
        return cls(np.array([len(f) for f in found]), words, at)

    def stored(self) -> bytes:
        """Packed, with the most frequent words numbered first: most places then hold small numbers."""
        counts = np.bincount(self.at)
        steps = np.diff(self.words, prepend=np.uint64(0))
        parts = [len(self.lengths), len(self.words)], self.lengths, steps, counts, np.argsort(_by_frequency(counts))[self.at]
        return zstandard.compress(_sent(np.concatenate([np.asarray(part, np.uint64) for part in parts])), 1)

    @classmethod
    def read(cls, stored: bytes) -> Group:
        values = _received(zstandard.decompress(stored))
        texts, words = (int(n) for n in values[:2])
        lengths, steps, counts, at = np.split(values[2:], np.cumsum([texts, words, words]))
        return cls(lengths.astype(np.int64), np.cumsum(steps, dtype=np.uint64), _by_frequency(counts.astype(np.int64))[at.astype(np.int64)])

    def before(self) -> np.ndarray:
        """Which word comes before each place."""
        return np.r_[np.searchsorted(self.words, END), self.at[:-1]]

    def pairs(self) -> np.ndarray:
        return pair_hashes(self.words[self.before()], self.words[self.at])


@dataclass
class StoredTexts:
    """Rows in groups: ``_words`` packs a ``Group``, ``_learn`` a flag per text, ``_rows`` the other columns."""

    groups: DataFrame
    n_words: int
    schema: StructType


def _in_groups(batches):
    """Rows whose texts, in the first column, have ``GROUP_BYTES`` together, as parts of batches."""
    held, size = [], 0
    for batch in batches:
        start = 0
        for end, more in enumerate(pc.binary_length(batch.column(0)).to_pylist(), 1):
            size += more or 0
            if size >= GROUP_BYTES:
                yield [*held, batch.slice(start, end - start)]
                held, size, start = [], 0, end
        if start < batch.num_rows:
            held.append(batch.slice(start))
    if held:
        yield held


def store_texts(docs: DataFrame, learn: Column | None = None) -> StoredTexts:
    """Split the texts of ``docs`` into words, once, and write them to the shared checkpoint folder.

    A model trained on the result learns from the rows where ``learn`` holds; all by default.
    """
    others = [name for name in docs.columns if name != "text"]
    flag = F.coalesce(learn, F.lit(False)) if learn is not None else F.lit(True)
    rows = docs.select(F.col("text").cast("string"), flag.alias("_flag"), F.struct(*others or [F.lit(0)]).alias("_others"))
    out = pa.schema([("_group", pa.int64()), ("_n", pa.int64()), ("_words", pa.binary()), ("_learn", pa.binary()), ("_rows", pa.binary())])

    def packed(batches):
        hashes, group = WordHashes(), TaskContext.get().partitionId() << 33
        for held in _in_groups(batches):
            found = Group.of([text for part in held for text in as_bytes(part.column(0))], hashes)
            flags = b"".join(part.column(1).to_numpy(zero_copy_only=False).tobytes() for part in held)
            sink, kept = pa.BufferOutputStream(), [pa.RecordBatch.from_struct_array(part.column(2)) for part in held]
            with pa.ipc.new_stream(sink, kept[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                for part in kept:
                    stream.write_batch(part)
            yield batch_of(out, ([group], [len(found.at)], [found.stored()], [flags], [sink.getvalue().to_pybytes()]))
            group += 1

    path = scratch_path(docs.sparkSession, "split-texts")
    rows.mapInArrow(packed, "_group long, _n long, _words binary, _learn binary, _rows binary").write.parquet(path)
    groups = docs.sparkSession.read.parquet(path)
    return StoredTexts(groups, groups.agg(F.sum("_n")).first()[0] or 0, StructType([f for f in docs.schema.fields if f.name != "text"]))


def _merged(values: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in order with the sum of their counts."""
    value = np.concatenate([np.empty(0, np.uint64), *values])
    count = np.concatenate([np.empty(0, np.int64), *counts]).astype(np.int64)
    order = np.argsort(value)
    value = value[order]
    first = np.flatnonzero(np.r_[True, value[1:] != value[:-1]]) if len(value) else np.empty(0, np.int64)
    return value[first], np.add.reduceat(count[order], first) if len(first) else count


def _slices(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Hashes in order are dealt into slices by their highest bits: where each begins, and the last one ends."""
    return np.searchsorted(hashes >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64))


def _count(bits: int):
    """Counts of the words and pairs to learn from, packed by slice."""
    schema = pa.schema([("slice", pa.int64()), ("kind", pa.int32()), ("hashes", pa.binary()), ("counts", pa.binary())])

    def told(gathered):
        for kind, found in gathered.items():
            value, count = _merged(*zip(*found)) if found else _merged([], [])
            ends = _slices(value, bits)
            for s in np.flatnonzero(np.diff(ends)):
                part = slice(ends[s], ends[s + 1])
                yield batch_of(schema, ([s], [kind], [_sent_hashes(value[part])], [_sent(count[part])]))

    def count(batches):
        gathered, held = {WORDS: [], PAIRS: []}, 0
        for batch in batches:
            for stored, learn in zip(batch.column(0), batch.column(1)):
                group = Group.read(stored.as_py())
                taught = np.repeat(np.frombuffer(learn.as_py(), bool), group.lengths)
                times = np.bincount(group.at[taught], minlength=len(group.words))
                gathered[WORDS].append((group.words[times > 0], times[times > 0]))
                gathered[PAIRS].append(np.unique(group.pairs()[taught], return_counts=True))
                held += sum(len(found[-1][0]) for found in gathered.values())
                if held > GATHERED:
                    yield from told(gathered)
                    gathered, held = {WORDS: [], PAIRS: []}, 0
        yield from told(gathered)

    return count


def _places(hashes: np.ndarray, level: int, size: np.ndarray):
    """For each probe, the bit it looks at for a level, below the ``size`` of each hash's slice."""
    with np.errstate(over="ignore"):
        at = mix(hashes + np.uint64(level) * np.uint64(0xD6E8FEB86659FD93))
    step, low = (at >> np.uint64(32)) | np.uint64(1), np.uint64(0xFFFFFFFF)

    def place(probe: int, rows=slice(None)) -> np.ndarray:
        with np.errstate(over="ignore"):
            return ((at[rows] + np.uint64(probe) * step[rows]) & low) * size[rows] >> np.uint64(32)

    return place


def _levels(hashes: np.ndarray, bits: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The level of each hash in the slice of ``size`` bits that begins at bit ``first``."""
    level, left, step = np.zeros(len(hashes), np.int64), np.flatnonzero(size), 1
    while len(left) and step <= MOST_LEVELS:
        place, begin, rows = _places(hashes[left], step, size[left]), first[left], np.arange(len(left))
        for probe in range(PROBES):
            at = begin[rows] + place(probe, rows)
            rows = rows[bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1 == 1]
        left = left[rows]
        level[left] = step
        step += 1
    return level


def _distinct(hashes: np.ndarray) -> np.ndarray:
    """Distinct hashes in order; sorting is many times faster here than the hash table of ``np.unique``."""
    hashes = np.sort(hashes)
    return hashes[np.r_[True, hashes[1:] != hashes[:-1]]]


def _counts_of(hashes: np.ndarray, words: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The counts of ``hashes`` among ``words`` in order; 0 for others."""
    if not len(words):
        return np.zeros(len(hashes), np.int64)
    at = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
    return np.where(words[at] == hashes, counts[at], 0).astype(np.int64)


def _merge(table: pa.Table) -> pa.Table:
    """Sum up a slice: exact word counts, and its part of the filter."""
    merged = []
    for kind in (WORDS, PAIRS):
        rows = table.filter(pc.equal(table.column("kind"), kind))
        hashes, counts = rows.column("hashes").to_pylist(), rows.column("counts").to_pylist()
        merged.append(_merged([_received_hashes(b) for b in hashes], [_received(b) for b in counts]))
    (words, counts), (pairs, times) = merged
    level = 1 + np.floor(np.log2(np.maximum(times, 1))).astype(np.int64)
    part = np.zeros(-(-int(level.sum()) * ENTRY_BITS // 8) * 8, np.uint8)
    for step in range(1, int(level.max(initial=0)) + 1):
        some = pairs[level >= step]
        at = _places(some, step, np.full(len(some), len(part), np.uint64))
        for probe in range(PROBES):
            part[at(probe)] = 1
    return pa.table(
        {
            "slice": table.column("slice").slice(0, 1),
            "words": pa.array([_sent_hashes(words)], pa.binary()),
            "counts": pa.array([_sent(counts)], pa.binary()),
            "part": pa.array([np.packbits(part, bitorder="little").tobytes()], pa.binary()),
            "distinct": pa.array([len(words)], pa.int64()),
            "total": pa.array([int(counts.sum())], pa.int64()),
            "invented": pa.array([float(part.mean()) ** PROBES if len(part) else 0.0], pa.float64()),
        }
    )


@dataclass
class Held:
    """A small model as every worker holds it: exact word counts, and the filter with its slices end to end."""

    words: np.ndarray
    counts: np.ndarray
    bits: np.ndarray
    # The n-th slice of the filter begins at byte ``begins[n]``.
    begins: np.ndarray

    def count(self, words: np.ndarray) -> np.ndarray:
        return _counts_of(words, self.words, self.counts)

    def level(self, pairs: np.ndarray) -> np.ndarray:
        """The quantised count of each pair: 0 for none, ``n`` for a count from ``2**(n - 1)`` to below ``2**n``."""
        place = pairs >> np.uint64(65 - len(self.begins).bit_length())
        first = self.begins.astype(np.uint64) * np.uint64(8)
        return _levels(pairs, self.bits, first[place], np.diff(first)[place])


@dataclass
class LanguageModel:
    """Totals of a model whose slices lie in the table ``path``; ``held`` is the model itself if it is small."""

    path: str
    slice_bits: int
    filter_bytes: int
    total: int
    distinct: int
    invented: float
    held: Held | None = None
    smoothing: float = SMOOTHING

    def figures(self, group: Group, counts: np.ndarray, levels: np.ndarray, pair_at: np.ndarray) -> list[np.ndarray]:
        """Per text, the columns that ``score_texts`` adds.

        ``counts`` belong to the group's words and ``levels`` to its distinct
        pairs, of which ``pair_at`` names the one at each place.
        """
        size = self.total + self.distinct + 1
        seen = np.where(levels > 0, 2.0 ** (levels - 1), 0)[pair_at]
        room = counts + self.smoothing + self.invented * self.distinct
        logs = np.log10(seen + (self.smoothing * (counts + 1) / size)[group.at]) - np.log10(room)[group.before()]
        starts = np.r_[0, np.cumsum(group.lengths)[:-1]]
        summed = lambda values: np.add.reduceat(values, starts)
        base = summed(np.log10(counts + 1.0)[group.at]) - group.lengths * np.log10(size)
        known = summed((counts > 0).astype(np.int64)[group.at])
        return [group.lengths, known, np.full(len(starts), self.total), base, summed(logs)]


def train(texts: StoredTexts, filter_bytes: int = FILTER_BYTES) -> LanguageModel:
    """The model of the texts to learn from.  A filter of more than ``filter_bytes`` is left in its slices."""
    spark = texts.groups.sparkSession
    path = scratch_path(spark, "word-counts")
    bits = max(1, (texts.n_words // SLICE_WORDS).bit_length())
    packed = texts.groups.select("_words", "_learn").mapInArrow(_count(bits), "slice long, kind int, hashes binary, counts binary")
    packed.groupBy("slice").applyInArrow(
        _merge, "slice long, words binary, counts binary, part binary, distinct long, total long, invented double"
    ).write.parquet(path)
    slices = spark.read.parquet(path)
    whole = slices.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in (F.octet_length("part"), "total", "distinct", "invented"))).first()
    model = LanguageModel(path, bits, int(whole[0]), int(whole[1]), int(whole[2]), float(whole[3]) / (1 << bits))
    if model.filter_bytes <= filter_bytes:
        found = {s["slice"]: s for s in slices.select("slice", "words", "counts", "part").collect()}
        joined = lambda name, read: np.concatenate([np.empty(0, np.uint64), *(read(found[s][name]) for s in sorted(found))])
        sizes = [len(found[s]["part"]) if s in found else 0 for s in range(1 << bits)]
        parts = np.frombuffer(b"".join(found[s]["part"] for s in sorted(found)), np.uint8)
        model.held = Held(joined("words", _received_hashes), joined("counts", _received).astype(np.int64), parts, np.r_[0, np.cumsum(sizes)])
    return model


def _ask(bits: int):
    """What each group asks of each slice."""
    schema = pa.schema([("_group", pa.int64()), ("_slice", pa.int64()), ("_words", pa.binary()), ("_pairs", pa.binary())])

    def ask(batches):
        for batch in batches:
            for number, stored in zip(batch.column(0).to_pylist(), batch.column(1)):
                group = Group.read(stored.as_py())
                asked = [(found, _slices(found, bits)) for found in (group.words, _distinct(group.pairs()))]
                some = np.flatnonzero(sum(np.diff(ends) for _, ends in asked))
                cut = [[_sent_hashes(found[ends[s] : ends[s + 1]]) for s in some] for found, ends in asked]
                yield batch_of(schema, (np.full(len(some), number), some, *cut))

    return ask


def _answer(asked: pa.Table, held: pa.Table) -> pa.Table:
    """The word counts and pair levels that are asked of one slice."""
    words, counts, part = (held.column(c)[0].as_py() if held.num_rows else b"" for c in ("words", "counts", "part"))
    words, counts, part = _received_hashes(words), _received(counts), np.frombuffer(part, np.uint8)
    told_counts, told_levels = [], []
    for own, pairs in zip(asked.column("_words"), asked.column("_pairs")):
        told_counts.append(_sent(_counts_of(_received_hashes(own.as_py()), words, counts)))
        pairs = _received_hashes(pairs.as_py())
        size = np.full(len(pairs), 8 * len(part), np.uint64)
        told_levels.append(_levels(pairs, part, np.zeros(len(pairs), np.uint64), size).astype(np.uint8).tobytes())
    told = {"_counts": pa.array(told_counts, pa.binary()), "_levels": pa.array(told_levels, pa.binary())}
    return pa.table({"_group": asked.column("_group"), "_slice": asked.column("_slice"), **told})


def score_texts(texts: StoredTexts, model: LanguageModel) -> DataFrame:
    """``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` per stored row.

    The other columns are kept, without the text; ones named like a new one are
    replaced.  Tokens are the words with A-Z in lower case and one end per text,
    so a null or blank text has one.  ``base_score`` is the log10 probability
    under single words with one added to every exact count, ``score`` the
    model's.  Repeated rows are scored, and learnt from, each on its own.  An
    empty table gives no rows, and a model of no texts knows no word.
    """
    new = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    schema = StructType([f for f in texts.schema.fields if f.name not in new])
    names = list(schema.names)
    for name in new:
        schema = schema.add(name, "double" if name.endswith("score") else "long")
    spark = texts.groups.sparkSession

    def table(totals: LanguageModel, stored: bytes, rows: bytes, answer) -> pa.Table:
        group, kept = Group.read(stored), pa.ipc.open_stream(rows).read_all()
        pairs, pair_at = np.unique(group.pairs(), return_inverse=True)
        found = totals.figures(group, *answer(group.words, pairs), pair_at)
        return pa.table([*(kept.column(name) for name in names), *map(pa.array, found)], names=[*names, *new])

    if model.held is not None:
        shared = spark.sparkContext.broadcast(model)

        def score(batches):
            known = shared.value
            for batch in batches:
                for stored, rows in zip(batch.column(0), batch.column(1)):
                    answer = lambda words, pairs: (known.held.count(words), known.held.level(pairs))
                    yield from table(known, stored.as_py(), rows.as_py(), answer).combine_chunks().to_batches()

        return texts.groups.select("_words", "_rows").mapInArrow(score, schema)

    def score_group(group: pa.Table, answers: pa.Table) -> pa.Table:
        # Slices are in the order of the hashes.
        answers = answers.sort_by("_slice")
        counts = np.concatenate([_received(b) for b in answers.column("_counts").to_pylist()]).astype(np.int64)
        levels = np.frombuffer(b"".join(answers.column("_levels").to_pylist()), np.uint8).astype(np.int64)
        return table(model, group.column("_words")[0].as_py(), group.column("_rows")[0].as_py(), lambda *_: (counts, levels))

    asked = texts.groups.select("_group", "_words").mapInArrow(_ask(model.slice_bits), "_group long, _slice long, _words binary, _pairs binary")
    slices = spark.read.parquet(model.path).select("slice", "words", "counts", "part").groupBy("slice")
    answers = asked.groupBy("_slice").cogroup(slices).applyInArrow(_answer, "_group long, _slice long, _counts binary, _levels binary")
    groups = texts.groups.select("_group", "_words", "_rows").groupBy("_group")
    return groups.cogroup(answers.groupBy("_group")).applyInArrow(score_group, schema)
