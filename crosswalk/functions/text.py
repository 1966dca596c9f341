"""Column expressions that clean free-text labels and titles.

Every function here maps a ``Column`` to a ``Column`` built only from Spark's
built-in string functions, so the work stays inside the JVM and whole-stage
code generation: no Python runs per row.

Java regular expressions differ from other dialects in ways that matter here:
``\\s`` is ASCII-only, ``.`` stops at ``\\r`` and ``$`` also matches before a
final newline.  The patterns therefore spell out the Unicode White_Space class
and use ``\\A`` / ``\\z`` anchors.  The same patterns run unchanged in RE2-based
engines such as DuckDB.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Unicode White_Space: U+0009-U+000D, U+0085 and the separator categories
# (Zs, Zl, Zp), which include U+0020, U+00A0, U+2000-U+200A and U+3000.
WS = r"[\t-\r\x{85}\p{Z}]"

# The five steps of the label key, in the order they must be applied.
NBSP_PATTERN = r"\x{A0}"
LABEL_PREFIX_PATTERN = r"\A[ \x{A0}.-]+"
PARENTHETICAL_PATTERN = WS + r"*\([^)\n]*\)" + WS + r"*"
CODE_SUFFIX_PATTERN = WS + r"*[A-Z][0-9]{2}[^\n]*\z"
EDGE_WHITESPACE_PATTERN = r"\A" + WS + r"+|" + WS + r"+\z"

# Leading depth markers of classification titles: hyphens and white space.
DEPTH_MARKER_PATTERN = r"\A[\t-\r\x{85}\p{Z}-]+"

# The 25 code points of Unicode White_Space, the same set as WS above.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# Characters that can start the label prefix removed by step 2.
LABEL_PREFIX_CHARS = " \xa0.-"

# Each step below first makes a cheap check (a substring search or a look at
# one character, no regex) and only runs its regex when the check says the
# regex could change the text.  Most labels need few steps, and the results
# are the same as running every regex.  A guarded step refers to its input
# three times, so steps are chained through separate projections
# (:func:`with_label_key`), never nested inside one expression.


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def replace_nbsp(c: Column | str) -> Column:
    """Turn every no-break space (U+00A0) into an ordinary space."""
    c = _col(c)
    return F.when(F.instr(c, "\xa0") > 0, F.regexp_replace(c, NBSP_PATTERN, " ")).otherwise(c)


def strip_label_prefix(c: Column | str) -> Column:
    """Drop the leading run of spaces, no-break spaces, hyphens and dots.

    Tabs and en dashes are not part of the run and stay.
    """
    c = _col(c)
    starts = F.substring(c, 1, 1).isin(*LABEL_PREFIX_CHARS)
    return F.when(starts, F.regexp_replace(c, LABEL_PREFIX_PATTERN, "")).otherwise(c)


def strip_parentheticals(c: Column | str) -> Column:
    """Replace each ``(...)`` span and the white space around it by one space.

    A span ends at the first ``)`` and may not cross a newline; spans are
    taken left to right without overlap, and an unclosed ``(`` stays.
    """
    c = _col(c)
    return F.when(F.instr(c, "(") > 0, F.regexp_replace(c, PARENTHETICAL_PATTERN, " ")).otherwise(c)


def strip_code_suffix(c: Column | str) -> Column:
    """Cut an embedded classification code and the rest of the text.

    The cut starts at the first capital A-Z followed by two digits after which
    no newline occurs, and also removes the white space just before it.
    """
    return F.regexp_replace(_col(c), CODE_SUFFIX_PATTERN, "")


def strip_ws(c: Column | str) -> Column:
    """Trim Unicode White_Space at both ends (``F.trim`` only trims U+0020)."""
    c = _col(c)
    edge = F.substring(c, 1, 1).isin(*WHITE_SPACE) | F.substring(c, -1, 1).isin(*WHITE_SPACE)
    return F.when(edge, F.regexp_replace(c, EDGE_WHITESPACE_PATTERN, "")).otherwise(c)


def trim_upper(c: Column | str) -> Column:
    """Trim Unicode White_Space at both ends, then upper-case."""
    return F.upper(strip_ws(c))


def label_key(c: Column | str) -> Column:
    """Deterministic join key of a cause label.

    Applies, in order: no-break spaces to spaces, leading prefix removal,
    parenthetical removal, code-suffix removal, then trim and upper-case.
    Accents are not folded and inner double spaces survive.  The key is not
    idempotent (``Influenza j09`` keys to ``INFLUENZA J09``, which keys to
    ``INFLUENZA``), so apply it exactly once.  Null stays null.

    This is the plain chain of the five regexes, one expression; use it on
    distinct labels.  For every row of a large table prefer
    :func:`with_label_key`, which skips the regexes a label does not need.
    """
    c = F.regexp_replace(_col(c), NBSP_PATTERN, " ")
    c = F.regexp_replace(c, LABEL_PREFIX_PATTERN, "")
    c = F.regexp_replace(c, PARENTHETICAL_PATTERN, " ")
    c = F.regexp_replace(c, CODE_SUFFIX_PATTERN, "")
    return F.upper(F.regexp_replace(c, EDGE_WHITESPACE_PATTERN, ""))


LABEL_KEY_STEPS = (replace_nbsp, strip_label_prefix, strip_parentheticals, strip_code_suffix, trim_upper)


def with_label_key(df: DataFrame, label_col: str, name: str) -> DataFrame:
    """``df`` with the label key of ``label_col`` added as ``name``.

    Same result as :func:`label_key`, computed step by step in successive
    projections so each guarded step evaluates its input once.
    """
    out = df.withColumn(name, F.col(label_col))
    for step in LABEL_KEY_STEPS:
        out = out.withColumn(name, step(name))
    return out


def strip_depth_markers(c: Column | str) -> Column:
    """Remove the leading run of hyphens and white space from a title."""
    return F.regexp_replace(_col(c), DEPTH_MARKER_PATTERN, "")


def is_blank(c: Column | str) -> Column:
    """True when the text is null or holds only Unicode White_Space."""
    c = _col(c)
    return c.isNull() | (strip_ws(c) == "")


def text_flag(c: Column | str) -> Column:
    """True when the lower-cased text contains ``true``; null stays null.

    ``'1'`` and ``'0'`` are both false: this is a substring test, not a cast.
    """
    return F.lower(_col(c)).contains("true")


def checked_depth(c: Column | str, name: str = "depth") -> Column:
    """Narrow a depth to ``smallint`` and fail on values outside 0-255."""
    c = _col(c)
    return F.when(c.isNull() | c.between(0, 255), c.cast("smallint")).otherwise(
        F.raise_error(F.concat(F.lit(f"{name} outside 0-255: "), c.cast("string")))
    )
