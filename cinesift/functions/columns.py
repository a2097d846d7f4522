"""Column-level helpers. All of them are built-in Spark expressions, so they stay inside
whole-stage code generation; none of them is a Python UDF."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# The actions the action log accepts, exactly as written (case and spaces matter).
ACTIONS = ("CLICK", "LIKE", "RATING")

# Score of one accepted action for each genre it carries; RATING scores by its change.
LIKE_SCORE = 5.0
CLICK_SCORE = 1.0
RATING_FACTOR = 3.0

# Longest genre token the weights table holds.
MAX_GENRE_LEN = 50

# Token pattern of the full-text index: maximal runs of Unicode letters and numbers.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"

# One Unicode white-space character (the White_Space property).
WHITE_SPACE = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

# A text made only of Unicode white space, or empty.
BLANK_PATTERN = "^" + WHITE_SPACE + "*$"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def genre_tokens(genres: str | Column) -> Column:
    """Split a pipe-separated genre string into its tokens, exactly as written.

    No trimming, case kept, repeats kept; ``''`` gives one empty token and ``'a||b'`` gives
    ``['a', '', 'b']``.
    """
    return F.split(col_(genres), r"\|", -1)


def text_tokens(text: str | Column) -> Column:
    """Lower-cased tokens of a text: maximal runs of letters and numbers; a null text has none.

    The text is split first, as lower-casing can add marks that would split a token.
    """
    return F.transform(F.regexp_extract_all(F.coalesce(col_(text), F.lit("")), F.lit(TOKEN_PATTERN), 0), F.lower)


def ntz_micros(ts: str | Column) -> Column:
    """Microseconds since the epoch of a ``TIMESTAMP_NTZ`` value, independent of the session zone."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), col_(ts))


def vector_norm(v: str | Column) -> Column:
    """Euclidean length of a float array, computed in double."""
    return F.sqrt(F.aggregate(col_(v), F.lit(0.0).cast("double"),
                              lambda acc, x: acc + x.cast("double") * x.cast("double")))


def dot(a: str | Column, b: str | Column) -> Column:
    """Dot product of two equal-length float arrays, computed in double."""
    return F.aggregate(F.zip_with(col_(a), col_(b), lambda x, y: x.cast("double") * y.cast("double")),
                       F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def normalize(v: str | Column) -> Column:
    """Scale a float array to unit length (callers drop zero vectors first)."""
    n = vector_norm(v)
    return F.transform(col_(v), lambda x: (x.cast("double") / n).cast("float"))


def usable_vector(v: str | Column) -> Column:
    """True for a non-null vector with at least one non-zero value."""
    c = col_(v)
    return c.isNotNull() & F.exists(c, lambda x: x != 0)


def parse_vector_text(text: str | Column, dim: int) -> Column:
    """Parse ``'[x, y, ...]'`` into ``array<float>`` of exactly ``dim`` numbers, else null.

    White space around each number is allowed. Null, ``'nan'``, ``'[]'``, another count, or any
    element that is not a number gives null.
    """
    space = F.lit(" \t\n\r\f\v")
    t = F.trim(col_(text), space)
    body = F.regexp_extract(t, r"(?s)^\[(.*)\]\z", 1)
    parts = F.split(body, ",", -1)
    nums = F.transform(parts, lambda p: F.trim(p, space).try_cast("double"))
    ok = (t.rlike(r"(?s)^\[.*\]\z") & (F.size(parts) == dim)
          & F.forall(F.transform(parts, lambda p: F.trim(p, space)),
                     lambda p: p.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z")))
    return F.when(ok, F.transform(nums, lambda x: x.cast("float")))


def vector_text(v: str | Column) -> Column:
    """Format a float array as ``'[x,y,...]'`` text, the form the catalog file carries."""
    return F.when(col_(v).isNotNull(), F.concat(F.lit("["), F.array_join(F.transform(
        col_(v), lambda x: x.cast("string")), ","), F.lit("]")))


def round9(x: Column) -> Column:
    """Round a score to 9 decimals, so that summation order never decides a tie."""
    return F.round(x, 9)


def half_up9(x: np.ndarray) -> np.ndarray:
    """:func:`round9` of an array inside a task."""
    return np.copysign(np.floor(np.abs(x) * 1e9 + 0.5) / 1e9, x)
