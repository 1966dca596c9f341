"""Toxicity scores from weak supervision.

Many small voters look at a text, each for one word or one word beginning that
labelled texts suggest is abusive, or for a pattern such as shouting.  No voter
is reliable, and some say the same thing twice.  A generative model estimates
from the votes, and from the given labels as one more voter that is mostly right,
how often each voter speaks up in toxic and in clean texts and which voters go
together, and gives every text a probability.  A linear classifier trained on
these probabilities scores all documents: it sees far more of a text than the
voters do.

Training uses a sample of labelled rows with a fixed bound; scoring reads every
document whole, one row at a time, without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosswalk.llm.words import REMEMBERED_WORDS, WordHashes, mix, window_hashes
from crosswalk.session import scratch_path

# Labelled rows that training uses at most, taken evenly by a hash of their id.
LABELLED_ROWS = 20_000
VOTERS = 300
FEATURES = 3000
# A word or beginning must occur in so many labelled texts to be used.
MIN_TEXTS = 5
BEGINNINGS = (4, 5, 6, 7, 8)
# Copies of one text would bear witness many times, so one of them is used.
SKETCH = ("sketch_a", "sketch_b", "sketch_c")
PATTERNS = ("shouting", "insistence")


def signs(word: str) -> list[str]:
    """The word without punctuation, and its beginnings, marked with a star."""
    word = word.strip(".,;:!?\"'()[]{}«»“”…-_*#$%&")
    return [word, *(word[:n] + "*" for n in BEGINNINGS if len(word) > n)] if word else []


def patterns(text: str, n_words: int) -> list[str]:
    found = []
    if n_words > 3 and text.isupper():
        found.append(PATTERNS[0])
    if text.count("!") * 5 > n_words:
        found.append(PATTERNS[1])
    return found


def features(text: str, look=signs) -> set[str]:
    """The patterns and signs of a text, and with a plus those that several words share.

    ``look`` gives the signs of a word.
    """
    found = set(patterns(text, len(text.split())))
    for word in set(text.lower().split()):
        for sign in look(word):
            found.add(sign + "+" if sign in found else sign)
    return found


def lookup(wanted):
    """``signs``, but only those in ``wanted`` by themselves or with a plus, and cached per word."""
    known: dict[str, tuple[str, ...]] = {}

    def look(word: str) -> tuple[str, ...]:
        found = known.get(word)
        if found is None:
            if len(known) >= REMEMBERED_WORDS:
                known.clear()
            found = known[word] = tuple(s for s in signs(word) if s in wanted or s + "+" in wanted)
        return found

    return look


@dataclass
class ToxicityModel:
    """A linear classifier: one weight per sign, one for the logarithm of the length, and a constant."""

    weights: dict[str, float]
    length_weight: float
    constant: float

    def scorer(self):
        look = lookup(self.weights)

        def score(text: str | None) -> float:
            text = text or ""
            found = features(text, look)
            total = self.constant + self.length_weight * np.log1p(len(text))
            total += sum(self.weights.get(sign, 0.0) for sign in sorted(found))
            return float(1 / (1 + np.exp(-np.clip(total, -500, 500))))

        return score


def label_model(votes: np.ndarray, labels: np.ndarray, trust: float = 0.95, passes: int = 25) -> np.ndarray:
    """The probability of each text being toxic, from a 0/1 matrix of votes.

    Expectation maximisation over the rate at which each voter speaks up in
    toxic and in clean texts.  Voters that go together beyond what the class
    explains share one vote: each counts by the inverse of its correlated
    company.  A voter that keeps silent says nothing: there are many ways to be
    toxic, and a text needs only one.  One more voter speaks for clean texts,
    where all others are silent.  The given ``labels`` are a voter as well, one
    that is right with probability ``trust``: many votes against it can
    overrule it.
    """
    votes = np.column_stack([votes, votes.sum(1) == 0]).astype(np.float32)
    given = np.where(labels == 1, 1, -1) * np.log(trust / (1 - trust))
    share = np.clip(labels.mean(), 0.001, 0.999)
    toxic = np.where(labels == 1, trust, 1 - trust)
    for _ in range(passes):
        rate = [(votes.T @ p + 0.1) / (p.sum() + 1) for p in (1 - toxic, toxic)]
        rest = votes - np.outer(1 - toxic, rate[0]) - np.outer(toxic, rate[1])
        spread = np.sqrt((rest**2).sum(0) + 1e-9)
        together = np.clip(rest.T @ rest / np.outer(spread, spread), 0, 1)
        company = np.where(together > 0.2, together, 0).sum(0)
        odds = np.log(share / (1 - share)) + given + votes @ (np.log(rate[1] / rate[0]) / np.maximum(company, 1))
        toxic = 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
    return toxic


def fit_linear(rows: np.ndarray, columns: np.ndarray, length: np.ndarray, wanted: np.ndarray, size: int) -> np.ndarray:
    """Logistic regression on present features (``rows``, ``columns``) by gradient steps.

    Returns the weights of ``size`` features, of the length and the constant.
    """
    n = len(wanted)
    w, moved, pace = np.zeros(size + 2), np.zeros(size + 2), np.full(size + 2, 1e-8)
    balance = np.where(wanted > 0.5, 0.5 / max(wanted.mean(), 1e-6), 0.5 / max(1 - wanted.mean(), 1e-6))
    balance = np.sqrt(balance)
    for _ in range(400):
        total = np.bincount(rows, w[columns], n) + w[size] * length + w[size + 1]
        error = balance * (1 / (1 + np.exp(-np.clip(total, -50, 50))) - wanted)
        slope = np.r_[np.bincount(columns, error[rows], size), error @ length, error.sum()] / n
        slope[:-1] += 1e-4 * w[:-1]
        moved = 0.9 * moved + 0.1 * slope
        pace = 0.99 * pace + 0.01 * slope**2
        w -= 0.05 * moved / np.sqrt(pace)
    return w


def _sketch(texts: pd.Series) -> pd.DataFrame:
    """Smallest hashes of the three-word windows; copies of a text mostly share one."""
    hashes, low = WordHashes(), []
    for text in texts:
        words = hashes.of(text.encode().lower().split())
        found = window_hashes(words, min(3, len(words))) if len(words) else np.zeros(1, np.uint64)
        low.append([mix(found ^ np.uint64(k)).min().astype(np.int64) for k in range(len(SKETCH))])
    return pd.DataFrame(low, columns=list(SKETCH))


def _count_signs(batches):
    """Per task: in how many toxic and clean texts each sign occurs."""
    counts: dict[str, list[int]] = {}

    def told():
        return pa.RecordBatch.from_pydict(
            {"sign": pa.array(list(counts), pa.string()), "clean": [c[0] for c in counts.values()], "toxic": [c[1] for c in counts.values()]}
        )

    for batch in batches:
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            for sign in features(text):
                counts.setdefault(sign, [0, 0])[toxic] += 1
            if len(counts) > REMEMBERED_WORDS:
                yield told()
                counts = {}
    yield told()


def train(docs: DataFrame, labels: DataFrame, max_rows: int = LABELLED_ROWS) -> ToxicityModel:
    """Train on up to ``max_rows`` rows of ``labels`` (``doc_id``, ``toxic``) and their texts.

    Null ids, labels and texts are left out; a document labelled twice is toxic
    if one label says so.  Without labelled texts of both kinds, every score is
    the share of toxic texts seen (0.0 where there is none).
    """
    spark = docs.sparkSession
    chosen = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    path = scratch_path(spark, "labelled-texts")
    texts = docs.select("doc_id", "text").where("text is not null")
    sketch = F.pandas_udf(_sketch, ", ".join(f"{name} long" for name in SKETCH))
    texts = texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic", F.inline(F.array(sketch("text"))))
    for coordinate in SKETCH:
        # Of copies, the one with the smallest id stays, in any run.
        texts = texts.groupBy(coordinate).agg(F.min(F.struct("doc_id", "text", "toxic", *SKETCH)).alias("row")).select("row.*")
    texts.select("text", "toxic").write.parquet(path)
    texts = spark.read.parquet(path)

    total = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    clean, toxic = total.get(0, 0), total.get(1, 0)
    if not clean or not toxic:
        share = toxic / max(1, clean + toxic)
        return ToxicityModel({}, 0.0, float(np.log((share + 1e-9) / (1 - share + 1e-9))))

    signs_seen = texts.mapInArrow(_count_signs, "sign string, clean long, toxic long")
    signs_seen = signs_seen.groupBy("sign").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    p, q = (F.col("toxic") + 0.5) / (toxic + 1), (F.col("clean") + 0.5) / (clean + 1)
    strength = F.abs(p - q) / F.sqrt(p * (1 - p) / toxic + q * (1 - q) / clean)
    # How much likelier or unlikelier a toxic text holds the sign must exceed what
    # the counts leave open: among a million signs, chance alone favours some.
    doubt = 3.5 * F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    frequent = signs_seen.where(F.col("clean") + F.col("toxic") >= MIN_TEXTS).withColumn("gain", F.log(p / q))
    frequent = frequent.where(F.abs("gain") > doubt).withColumn("gain", F.col("gain") - doubt)
    best = frequent.orderBy(strength.desc(), "sign").limit(FEATURES).collect()
    names = [r["sign"] for r in best]
    at = {name: i for i, name in enumerate(names)}
    voters = sorted((i for i, r in enumerate(best) if r["gain"] > 0), key=lambda i: -best[i]["gain"])[:VOTERS]
    voters += [at[name] for name in PATTERNS if name in at and at[name] not in voters]

    def present(batches):
        look = lookup(at)
        for batch in batches:
            found = [np.array(sorted(at[s] for s in features(t, look) if s in at), np.int32) for t in batch.column("text").to_pylist()]
            size = [float(np.log1p(len(t))) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int32())), pa.array(size), batch.column("toxic")], ["found", "size", "toxic"])

    sample = texts.mapInArrow(present, "found array<int>, size double, toxic int").toArrow()
    lists = sample.column("found").combine_chunks()
    lists = lists if isinstance(lists, pa.Array) else pa.concat_arrays(lists.chunks)
    rows = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    columns, length = lists.flatten().to_numpy(), sample.column("size").to_numpy()

    place = np.full(len(names), -1)
    place[voters] = np.arange(len(voters))
    votes = np.zeros((len(lists), len(voters)), np.float32)
    spoken = place[columns] >= 0
    votes[rows[spoken], place[columns[spoken]]] = 1
    posterior = label_model(votes, sample.column("toxic").to_numpy())
    w = fit_linear(rows, columns, length, posterior, len(names))
    return ToxicityModel({n: float(x) for n, x in zip(names, w)}, float(w[-2]), float(w[-1]))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on).

    Only ``text`` is looked at; a null text scores like an empty one.  All
    columns are kept; ones already named like a new one are replaced.
    """
    docs = docs.drop("score", "predicted")

    @F.pandas_udf("double")
    def scored(texts):
        return texts.map(model.scorer())

    return docs.withColumn("score", scored("text")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
