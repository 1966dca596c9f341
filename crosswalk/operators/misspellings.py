"""Dictionary keys that an unmapped label key is a misspelling of.

A key within ``MAX_EDITS`` edits of a dictionary key still holds part of it
unchanged: of that many parts plus one, the edits can't touch them all.  So each
dictionary key is cut into parts of near-equal length, and an unmapped key looks
up every piece of itself that could be such a part, which is a fixed number of
pieces however long the keys are.  Only pairs that share a part are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosswalk.operators.common import stored
from crosswalk.operators.reports import CODE

MAX_EDITS = 2


def _part(length: Column, number: Column, parts: int) -> tuple[Column, Column]:
    """Start (from 0) and length of a part; the last parts take the characters left over."""
    short, left_over = F.floor(length / parts), length % parts
    extra = F.greatest(F.lit(0), number - (parts - left_over))
    return number * short + extra, short + (number >= parts - left_over).cast("int")


def _cut(text: str, start: Column, length: Column) -> Column:
    return F.substring(F.col(text), (start + 1).cast("int"), length.cast("int"))


def match_misspelt_labels(unmapped: DataFrame, dictionary: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """Each unmapped key (``glosa_norm``, ``registros``) with the dictionary keys at most ``max_edits`` edits away.

    An edit inserts, deletes or replaces one code point; ``distancia`` is the
    fewest that turn one key into the other.  Keys are compared exactly as they
    are.  A key without such a dictionary key gives no row, one with several
    gives them all.
    """
    parts = max_edits + 1
    known = dictionary.select(F.col("glosa_norm").alias("llave_parecida"), CODE)
    numbers = F.explode(F.sequence(F.lit(0), F.lit(max_edits))).alias("part")
    known = known.select("*", F.length("llave_parecida").alias("length"), numbers)
    index = known.select("*", _cut("llave_parecida", *_part(F.col("length"), F.col("part"), parts)).alias("piece"))

    keys = stored(unmapped.select("glosa_norm", "registros"), "unmapped-keys")
    own = F.length("glosa_norm")
    lengths = F.explode(F.sequence(F.greatest(F.lit(0), own - max_edits), own + max_edits)).alias("length")
    tried = keys.select("glosa_norm", "registros", lengths).select("*", numbers)
    start, length = _part(F.col("length"), F.col("part"), parts)
    shifts = F.explode(F.sequence(F.lit(-max_edits), F.lit(max_edits))).alias("shift")
    tried = tried.select("*", start.alias("start"), length.alias("size"), shifts).withColumn("start", F.col("start") + F.col("shift"))
    tried = tried.where((F.col("start") >= 0) & (F.col("start") + F.col("size") <= own))
    tried = tried.select("glosa_norm", "registros", "length", "part", _cut("glosa_norm", F.col("start"), F.col("size")).alias("piece"))

    pairs = tried.join(index, ["length", "part", "piece"]).select("glosa_norm", "llave_parecida", CODE, "registros").distinct()
    edits = F.levenshtein("glosa_norm", "llave_parecida", max_edits).alias("distancia")
    return pairs.select("glosa_norm", "llave_parecida", CODE, edits, "registros").where("distancia >= 0")
