"""Secret scans: key patterns, and guess costs for values that stand in a credential context.

Assignments to credential names, cloud access keys and long hexadecimal strings are always
reported. If an assigned value goes on after the characters that keys are made of, all of it is
reported as well. A value that merely follows a credential word ("the password is ...") is reported if it
would take many guesses: a shortest-path search splits it into words, dates, repeats, keyboard
walks and brute-force spans, and the cheapest split is its cost.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "credential")
MIN_GUESSES_LOG10 = 8.0

#: Words that people choose for passwords and that fill documentation, most frequent first.
WORDS = """password the and for secret token admin login welcome letmein qwerty monkey dragon master sunshine princess
football baseball shadow michael jennifer jordan hunter killer soccer batman superman trustno iloveyou changeme change
default example sample test testing guest user root demo temp temporary your this that here none null true false value
string required optional hidden private public key api pass word access account server database mysql postgres oracle
summer winter spring autumn monday friday january december love hello world computer internet service company house
flower orange purple yellow silver golden black white green blue red cat dog bird fish horse correct battery staple
not set yet same with from must have will been reset expired invalid wrong incorrect""".split()
_RANK = {w: i + 1 for i, w in enumerate(WORDS)}
_LONGEST = max(map(len, WORDS))
_ROWS = ("`1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./", "abcdefghijklmnopqrstuvwxyz")
_STEPS = {pair for row in _ROWS for line in (row, row[::-1]) for pair in zip(line, line[1:])}
_PLAIN = str.maketrans("@4301$5!7", "aaeoissit")
_DATE = re.compile(r"(?:19|20)[0-9]{2}(?:[-/.]?(?:0[1-9]|1[0-2])(?:[-/.]?(?:0[1-9]|[12][0-9]|3[01]))?)?"
                   r"|(?:0[1-9]|[12][0-9]|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)?[0-9]{2}")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
# A credential word that signs join to further words ("password-protected") is prose, not followed by a value.
# The value is only looked at, as it may be the credential word of the next one ("secret password is ...").
_CONTEXT = re.compile(r"""(?<![A-Za-z0-9])(?:password|passwd|passphrase|pwd|secret|token|credentials?|api[ _-]?key)\b"""
                      r"""(?!(?:[-/.,;()]++[a-z]++){1,8}[-/.,:;()!?]*+(?:[\s"'`]|$))(?=["']?"""
                      r"""(?: (?:is|was)\b)?[ \t]{0,8}[:=]?[ \t]{0,8}["'`]?([^\s"'`]{6}))""", re.IGNORECASE | re.ASCII)
_VALUE = re.compile(r"""[^\s"'`]*""")
#: Ordinary words, alone or joined by hyphens ("user-defined"): prose after a credential word.
_PROSE = re.compile(r"[^\W\d_]+(?:-[a-z]+)*")


def _brute(char: str) -> float:
    return 1.0 if char.isdigit() else 1.415 if char.isalpha() else 1.52


def guess_cost(value: str) -> float:
    """Decimal logarithm of the guesses that the cheapest split of a value takes; 0 for an empty one.

    Segments cost: a listed word its rank (twice as many guesses with capitals, again with
    substituted letters), a date 36,500, a repeat or a keyboard walk its start times its length,
    anything else ten or more guesses a character. Each further segment doubles the guesses.
    """
    lower = value.lower()
    plain = lower.translate(_PLAIN) if len(lower) == len(value) else value
    size = len(value)
    best = [0.0] + [math.inf] * size
    # Where the repeat and the keyboard walk that pass through each position end.
    ends = [[i + 1 for i in range(size)] for _ in range(2)]
    for i in range(size - 2, -1, -1):
        a, b = plain[i], plain[i + 1]
        for end, steady in zip(ends, (a == b, (a, b) in _STEPS)):
            if steady:
                end[i] = end[i + 1]

    def relax(start: int, end: int, cost: float) -> None:
        best[end] = min(best[end], best[start] + cost + (0.3 if start else 0.0))

    for i in range(size):
        best[i + 1] = min(best[i + 1], best[i] + _brute(value[i]))
        for j in range(i + 3, min(size, i + _LONGEST) + 1):
            rank = _RANK.get(plain[i:j])
            if rank:
                capitals, swaps = value[i:j] != lower[i:j], plain[i:j] != lower[i:j]
                relax(i, j, math.log10(rank + 1) + 0.3 * (capitals + swaps))
        if date := _DATE.match(value, i):
            relax(i, date.end(), math.log10(36500))
        for end in ends:
            if end[i] - i >= 3:
                relax(i, end[i], _brute(value[i]) + math.log10(end[i] - i))
    return best[-1]


def _values(text: str, starts: Iterable[int]) -> Iterator[tuple[int, int]]:
    """Start and end of values that run to the next blank or quote; one that starts inside another is part of it."""
    done = 0
    for start in starts:
        if start >= done:
            done = _VALUE.match(text, start).end()
            yield start, start + len(text[start:done].rstrip(".,;:!?)"))


def _uncovered(values: Iterable[tuple[int, int]], found: list[tuple[str, int, int, float]]) -> Iterator[tuple[int, int]]:
    """The values, in order of their start, that no single find covers from start to end."""
    spans, at, reach = sorted(x[1:3] for x in found), 0, 0
    for start, end in values:
        while at < len(spans) and spans[at][0] <= start:
            reach = max(reach, spans[at][1])
            at += 1
        if end > reach:
            yield start, end


def find_secrets(text: str) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, guess cost) of each find by start, then kind; positions in code points."""
    assigned = list(_ASSIGN.finditer(text))
    found = [("assign", *m.span(), m[2]) for m in assigned if len(m[2]) >= 6]
    found += [("access", *m.span(), m[0]) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [("hex", *m.span(), m[0]) for m in _HEX.finditer(text)]
    out = [(kind, a, b, guess_cost(value)) for kind, a, b, value in found]
    for start, end in _uncovered(_values(text, (m.start(2) for m in assigned)), out):
        # What is assigned is a secret whatever it costs.
        if end - start >= 6:
            out.append(("credential", start, end, guess_cost(text[start:end])))
    for start, end in _uncovered(_values(text, (m.start(1) for m in _CONTEXT.finditer(text))), out):
        value = text[start:end]
        if not _PROSE.fullmatch(value) and (cost := guess_cost(value)) >= MIN_GUESSES_LOG10:
            out.append(("credential", start, end, cost))
    return sorted(out, key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


@F.pandas_udf(ArrayType(StructType().add("kind", "string").add("start", "integer").add("end", "integer")
                        .add("guesses_log10", "double")))
def _secrets(texts: pd.Series) -> pd.Series:
    keys = ("kind", "start", "end", "guesses_log10")
    return pd.Series([[dict(zip(keys, x)) for x in find_secrets(t)] for t in texts], dtype=object)


@F.pandas_udf(StringType())
def _redacted(texts: pd.Series) -> pd.Series:
    def clean(text: str) -> str:
        out, done = [], 0
        for _, start, end, _ in find_secrets(text):
            if end > done:
                out += [text[done:start], "[secret]"] if start >= done else []
                done = end
        return "".join([*out, text[done:]])

    return texts.map(clean, na_action="ignore")


def secrets(text: Column | str) -> Column:
    """Spans of secrets in a text, each with kind, start, end (exclusive) and guess cost.

    Null and empty texts give an empty list. A place that matches several patterns is reported for
    each. Texts are searched whole.
    """
    return _secrets(F.coalesce(text if isinstance(text, Column) else F.col(text), F.lit("")))


def redact_secrets(text: Column | str) -> Column:
    """The text with each secret (overlapping ones as one) replaced by ``[secret]``; null stays null."""
    return _redacted(text if isinstance(text, Column) else F.col(text))
