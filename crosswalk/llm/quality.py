"""Line-first cleaning of documents.

Web text goes wrong line by line: a menu above an article, a licence line below
it.  So the rules judge lines, failing lines are removed, and a document is
rejected only when too much of it went, or when its text as a whole is too
short or repeats itself.  Everything is built-in functions over one row at a
time: nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosswalk.llm.words import BLANK

SYMBOLS = "#*$%&|<>"
# What separates the entries of a menu or a breadcrumb trail.
SEPARATORS = "|•·›»→"
# Marks that end a sentence, with a closing quote or bracket after them.
SENTENCE_END = r"[.!?:;…。！？]['\"”’»)\]]*\s*$"
# Phrases of site furniture and licence notes.
BOILERPLATE = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under the",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
)
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
# A line of so many words is running text even if it is cut off at its end.
LONG_LINE = 20


def _count(text: Column, characters: str) -> Column:
    """How many of ``characters`` a text holds."""
    return F.length(text) - F.length(F.regexp_replace(text, f"[{characters}]+", ""))


def good_line(line: Column) -> Column:
    """Whether a line reads like prose; blank lines do no harm."""
    words = F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1
    sentence = line.rlike(SENTENCE_END) | (words >= LONG_LINE)
    menu = _count(line, SEPARATORS) * 5 > words
    symbols = _count(line, SYMBOLS) * 20 > F.length(line)
    shouting = (words >= 4) & (line == F.upper(line)) & (line != F.lower(line))
    boilerplate = F.lower(line).rlike("|".join(BOILERPLATE))
    return (F.trim(line) == "") | (sentence & ~menu & ~symbols & ~shouting & ~boilerplate)


def _repeated_words(rows: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words inside any window that the text has twice or more.

    Each window becomes one number, its hash above and its position below.
    Sorted, equal windows lie side by side.
    """
    at = lambda i: F.get("_hashes", i)
    window = lambda i: F.xxhash64(*(at(i + k) for k in range(WINDOW)))
    key = lambda i: F.call_function("shiftleft", window(i), F.col("_bits")).bitwiseOR(i.cast("long"))
    value = lambda x: F.call_function("shiftright", x, F.col("_bits"))
    twice = lambda x, i: (value(x) == value(F.get("_keys", i - 1))) | (value(x) == value(F.get("_keys", i + 1)))
    position = lambda x: x.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("_bits")) - 1)
    covered = lambda x, i: F.least(F.lit(WINDOW).cast("long"), F.coalesce(F.get("_twice", i + 1) - x, F.lit(WINDOW).cast("long")))
    total = lambda xs: F.aggregate(xs, F.lit(0).cast("long"), lambda a, b: a + b)
    starts = F.when(F.size("_words") >= WINDOW, F.sequence(F.lit(0), F.size("_words") - WINDOW))
    return (
        rows.withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
        .withColumn("_bits", F.ceil(F.log2(F.size("_words") + 2)).cast("int"))
        .withColumn("_keys", F.sort_array(F.transform(starts, key)))
        .withColumn("_twice", F.filter("_keys", lambda x, i: F.coalesce(twice(x, i), F.lit(False))))
        .withColumn("_twice", F.sort_array(F.transform("_twice", position)))
        .withColumn("n_repeat_words", F.coalesce(total(F.transform("_twice", covered)), F.lit(0).cast("long")))
    )


def clean_lines(docs: DataFrame, max_lost_percent: int = 50) -> DataFrame:
    """``docs`` with ``clean_text``, the verdict ``kept`` and the figures behind it.

    ``docs`` needs ``text``; its other columns are kept, except that columns
    named like a new one are replaced.  Figures: ``n_words``, ``word_chars``
    (code points in words), ``n_symbols``, ``n_dup_lines`` (lines with a word
    that equal an earlier line), ``n_repeat_words``, ``n_bad_lines`` and
    ``base_failed`` (fewer than ten words, or over a fifth of them repeated).
    A document is kept unless that failed or its lines lost more than
    ``max_lost_percent`` of its characters.  A null or blank text has no words
    and is rejected; ``clean_text`` is then null or blank as well.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.split(text, "\n")
    with_word = F.filter(lines, lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    new = ["clean_text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_bad_lines", "base_failed", "kept"]
    rows = docs.drop(*new).withColumns(
        {
            "_words": F.array_remove(F.split(text, BLANK), ""),
            "word_chars": F.length(F.regexp_replace(text, BLANK, "")).cast("long"),
            "n_symbols": _count(text, SYMBOLS).cast("long"),
            "_lines": with_word,
            "_good": F.filter(lines, good_line),
            "_all": F.size(lines),
        }
    )
    rows = _repeated_words(rows).withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_bad_lines": (F.col("_all") - F.size("_good")).cast("long"),
            "clean_text": F.when(F.col("text").isNotNull(), F.array_join("_good", "\n")),
        }
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    lost = 100 * (F.length("text") - F.length("clean_text")) > max_lost_percent * F.length("text")
    rows = rows.withColumn("base_failed", failed)
    rows = rows.withColumn("kept", ~F.col("base_failed") & ~F.coalesce(lost, F.lit(True)))
    return rows.select(*(c for c in rows.columns if c not in ("_words", "_lines", "_good", "_all", "_hashes", "_bits", "_keys", "_twice")))
