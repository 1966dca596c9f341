"""Line cleaning, pseudonyms, packing and scores on small texts."""

from __future__ import annotations

import math
import os
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from crosswalk.llm import language_model, toxicity
from crosswalk.llm.packing import pack_documents
from crosswalk.llm.pseudonyms import DAY_RADIX, check_digit, permuted_pair, permuted_string, pseudonymise
from crosswalk.llm.quality import clean_lines
from tests.llm.conftest import ODD_TEXTS, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def text_figures(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    symbols = sum(text.count(c) for c in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_cleaning_figures_and_verdicts(table):
    good = prose(1, 60)
    texts = {
        **dict(enumerate(ODD_TEXTS)),
        20: good,
        21: good + "\nHome | News | Sport | Login",
        22: "Home | News | Sport | Login\n" * 3 + "\n".join(f"{w} | {w}x | more" for w in good.split()),
        23: "a b c d e f a b c d e f " * 4,
        24: good + "\nAll rights reserved.\n" + good,
    }
    found = {r.doc_id: r for r in clean_lines(table(list(texts.items())).withColumn("kept", F.lit("clash"))).collect()}
    for i, text in texts.items():
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == text_figures(text), i
    assert [i for i in texts if found[i].kept] == [20, 21]
    assert found[21].clean_text == good and found[0].clean_text is None


def test_pseudonyms_keep_format_and_link_equal_values(table):
    # Made-up personal data.
    values = {
        "mail": "jo.doe7@mail.example.com",
        "address": "10.20.30.240",
        "date": "1987-02-28",
        "card": "4111 1111 1111 1111",
        "phone": "+1 (212) 555-0147",
        "secret": "0123456789abcdef0123",
    }
    kept = ["4111 1111 1111 1112", "1987-02-30", "version 3.11.4", "in 1987"]
    text = "; ".join([*values.values(), *kept])
    rows = pseudonymise(table([(1, text), (2, text[::1] + "."), (3, None), (4, "")]), "secret key").orderBy("doc_id").collect()
    parts = rows[0].text.split("; ")
    assert rows[1].text == rows[0].text + "." and rows[0].n_pseudonyms == len(values)
    assert parts[len(values) :] == kept and rows[2].text is None and rows[3].text == ""
    for old, new in zip(values.values(), parts):
        assert old != new
        assert [c for c in old if not c.isalnum()] == [c for c in new if not c.isalnum()]
    assert all(int(p) < 256 for p in parts[1].split("."))
    digits = [int(d) for d in parts[3].replace(" ", "")][::-1]
    assert sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2]) in range(0, 200, 10)


def test_pseudonyms_in_other_spellings(table):
    # Made-up personal data: what must change, and what must stay around it.
    card = "4111 1111 1111 1111"
    texts = {
        "0123456789ABCDEF0123456789ABCDEF01234567": "",
        "aB3dE5gH7jK9mN1pQ": "",
        "25/12/1985": "",
        f"{card} 123": " 123",
        f"123 {card}": "123 ",
        f"12345 {card} 77": "12345 ",
        f"{card} 5500 0000 0000 0004": "",
        f"{card} 1987-02-28": "",
        f"{card} 12ab": " 12ab",
    }
    stay = ["4111 1111 1111 1112 123", "4111 1111 1111 12ab", "25/13/1985", "1 2 3 " * 2000 + "x"]
    rows = pseudonymise(table(list(enumerate([*texts, *stay]))), "secret key").orderBy("doc_id").collect()
    for (old, kept), row in zip(texts.items(), rows):
        assert row.n_pseudonyms > 0 and kept in row.text and len(row.text) == len(old), old
        assert card not in row.text and "5500 0000 0000 0004" not in row.text and "1987-02-28" not in row.text
    assert re.fullmatch("[0-9A-F]{40}", rows[0].text)
    assert [r.text for r in rows[len(texts) : -1]] == stay[:-1] and len(rows[-1].text) == len(stay[-1])


def test_pseudonyms_in_very_long_values(table):
    # Made-up values: long domains and tokens must neither crash nor stall, short and accented names must change.
    mails = ["a@b" + ".c" * 50_000, "j@smith.org", "josé@smith.org", "é@smith.org", "a-" * 50_000 + "@x.org", "j@mail.example.com_x"]
    texts = [*mails, "a1" * 50_000, "Ab9" * 30_000, "7 " * 50_000, "1.2." * 30_000, "x" * 100_000, "+1 " * 30_000]
    began = time.monotonic()
    rows = pseudonymise(table(list(enumerate(texts))), "secret key").orderBy("doc_id").collect()
    assert time.monotonic() - began < 60
    assert all(len(r.text) == len(t) for r, t in zip(rows, texts))
    assert all(r.text != t and r.text.partition("@")[2] == t.partition("@")[2] for r, t in zip(rows, mails))
    assert all(r.n_pseudonyms == 1 for r in rows[6:8])


def test_permutations_are_one_to_one(spark):
    numbers = spark.range(1000).select(F.lpad(F.col("id").cast("string"), 3, "0").alias("n"))
    assert numbers.select(permuted_string(F.col("n"), "k")).distinct().count() == 1000
    pairs = spark.range(DAY_RADIX[0] * DAY_RADIX[1]).select((F.col("id") / DAY_RADIX[1]).cast("int").alias("a"), (F.col("id") % DAY_RADIX[1]).alias("b"))
    done = pairs.select(permuted_pair(F.col("a"), F.col("b"), DAY_RADIX, "k").alias("p")).select("p.*").distinct()
    assert done.where(f"x < {DAY_RADIX[0]} and y < {DAY_RADIX[1]}").count() == DAY_RADIX[0] * DAY_RADIX[1]
    assert spark.range(1).select(check_digit(F.lit("7992739871"))).first()[0] == "3"


@pytest.mark.parametrize("capacity", [64, 4096])
def test_packing_holds_every_id_once(table, capacity):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [*ODD_TEXTS, *(prose(i, 5 + 40 * i) for i in range(20)), "<|endoftext|> it's don't 12 ５  x y ́e", "ΑΣ ΑΣ. İ"]
    pieces = pack_documents(table(list(enumerate(texts)), 2), file, 2, capacity=capacity).collect()
    encode = Tokenizer.from_file(file).encode
    for i, text in enumerate(texts):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == [*encode(text or "", add_special_tokens=False).ids, 2], i
        assert [p.start for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist()
    fill = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == fill.get(p.sequence_id, 0)
        fill[p.sequence_id] = p.offset + p.length
    assert max(fill.values()) <= capacity and len(fill) <= sum(fill.values()) / capacity + 2


def test_packing_an_empty_table(odd):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert pack_documents(odd.where("false"), file, 2).collect() == []
    assert pack_documents(odd, file, 2).count() == odd.count()


def smoothed(texts, taught, invented, smoothing=language_model.SMOOTHING):
    """The log10 probability of every text, from exact counts rounded down to powers of two."""
    split = [[*(t or "").encode().lower().split(), None] for t in texts]
    words = Counter(w for i in taught for w in split[i])
    pairs = Counter(p for i in taught for p in zip([None, *split[i]], split[i]))
    size, scores = sum(words.values()) + len(words) + 1, []
    for text in split:
        logs = 0.0
        for before, word in zip([None, *text], text):
            seen = 2 ** (pairs[before, word].bit_length() - 1) if pairs[before, word] else 0
            room = words[before] + smoothing + invented * len(words)
            logs += math.log10((seen + smoothing * (words[word] + 1) / size) / room)
        scores.append(logs)
    return scores


@pytest.mark.parametrize("filter_bytes", [1 << 20, 0])
def test_language_model_scores(table, monkeypatch, filter_bytes):
    monkeypatch.setattr(language_model, "SLICE_WORDS", 500)
    texts = [*ODD_TEXTS, *(prose(i, 80, stock=60) for i in range(40))]
    docs = table(list(enumerate(texts))).withColumn("_flag", F.lit("kept")).withColumn("score", F.lit("replaced"))
    stored = language_model.store_texts(docs, learn=F.col("doc_id") < 40)
    model = language_model.train(stored, filter_bytes)
    assert (model.held is None) == (filter_bytes == 0)
    found = {r.doc_id: r for r in language_model.score_texts(stored, model).collect()}
    tokens = {i: [*(t or "").encode().lower().split(), None] for i, t in enumerate(texts)}
    seen = Counter(w for i in range(40) for w in tokens[i])
    size = sum(seen.values()) + len(seen) + 1
    scores = smoothed(texts, range(40), model.invented)
    assert found.keys() == tokens.keys()
    for i, words in tokens.items():
        r = found[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in seen for w in words), sum(seen.values()))
        assert math.isclose(r.base_score, sum(math.log10((seen[w] + 1) / size) for w in words), rel_tol=1e-9)
        assert math.isclose(r.score, scores[i], rel_tol=1e-9)
        assert r._flag == "kept"


@pytest.mark.parametrize("filter_bytes", [1 << 20, 0])
def test_language_model_of_nothing(odd, filter_bytes):
    nothing = language_model.store_texts(odd.where("false"))
    stored = language_model.store_texts(odd)
    assert language_model.score_texts(nothing, language_model.train(stored, filter_bytes)).collect() == []
    for model in (language_model.train(nothing, filter_bytes), language_model.train(language_model.store_texts(odd, F.lit(None).cast("boolean")))):
        rows = language_model.score_texts(stored, model).collect()
        assert len(rows) == odd.count() and {r.n_known for r in rows} == {0}


def test_filter_grows_with_the_corpus(table):
    texts = [*ODD_TEXTS, *(prose(i, 300, stock=300) for i in range(60))]
    docs = table(list(enumerate(texts)))
    small = language_model.train(language_model.store_texts(docs, F.col("doc_id") < 20))
    model = language_model.train(language_model.store_texts(docs))
    assert model.filter_bytes > 2 * small.filter_bytes
    assert 0 < model.invented < 1e-4 and 0 < small.invented < 1e-4


def test_pairs_seen_once_count(table):
    stored = language_model.store_texts(table([(1, "red fox"), (2, "old owl"), (3, "red owl"), (4, "red red red red")]))
    held = language_model.train(stored).held
    red, fox, owl, bee = words = language_model.WordHashes().of([b"red", b"fox", b"owl", b"bee"])
    assert held.count(words).tolist() == [6, 1, 2, 0]
    pairs = language_model.pair_hashes(np.array([red, fox, red]), np.array([fox, red, red]))
    assert held.level(pairs).tolist() == [1, 0, 2]


def test_toxicity_is_learnt_and_held_out_accuracy_is_high(spark, table):
    # Made-up insults mark the toxic texts.
    texts = [prose(i, 30) + (f" zorgling {'vexo' + str(i)} vexoty." if i % 4 == 0 else "") for i in range(400)]
    docs = table([*enumerate(texts), (900, None), (901, "")])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(None, 1), (5, None), (0, 1)], "doc_id long, toxic long")
    scored = {r.doc_id: r for r in toxicity.score(docs, toxicity.train(docs, labels)).collect()}
    right = [scored[i].predicted == (i % 4 == 0) for i in range(300, 400)]
    assert sum(right) >= 97 and scored[900].predicted == scored[901].predicted == 0
    assert all(0 <= r.score <= 1 for r in scored.values())
    untrained = toxicity.train(docs, labels.where("toxic = 0"))
    assert {r.predicted for r in toxicity.score(docs, untrained).collect()} == {0}
