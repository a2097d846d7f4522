"""Personal data in texts: patterns propose spans, checksums confirm them, context words adjust the score.

E-mail addresses, IP addresses, payment cards and phone numbers are always reported once their
pattern and check hold. Account numbers (IBAN), 13 to 15 digit cards and identity numbers are also
reported, if their checksum holds or enough context speaks for them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "short_card", "identity_number")
#: Lower-case words that raise a span's score when they stand close before or after it.
CONTEXT = {
    "email": ("mail", "contact", "write"),
    "ip": ("ip", "address", "host", "server"),
    "card": ("card", "visa", "credit", "payment"),
    "phone": ("phone", "call", "tel", "mobile"),
    "iban": ("iban", "account", "bank", "konto"),
    "short_card": ("card", "amex", "credit", "payment"),
    "identity_number": ("ssn", "social security", "identity number"),
}
#: Score of a span before context, and what context adds.
SCORES = {"email": 0.9, "ip": 0.7, "card": 0.9, "phone": 0.7, "iban": 0.9, "short_card": 0.4, "identity_number": 0.4}
CONTEXT_GAIN = 0.3
CONTEXT_CHARS = 40
MIN_SCORE = 0.6
#: Countries by the characters of their account numbers, spaces not counted.
IBAN_SIZES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DIGIT = re.compile(r"[0-9]")
# A digit run is tried from its start only: if that fails, so does every later digit of the run.
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Each country's length, so that a word after the number is not taken in; looked at only, so that a wrong start hides none.
_IBAN = re.compile(r"(?<![A-Za-z0-9])(?=[A-Z]{2}[0-9]{2})(?=((?:" + "|".join(
    rf"(?:{'|'.join(countries.split())})[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{{size // 4 - 1}}}"
    + (rf" ?[A-Z0-9]{{{size % 4}}}" if size % 4 else "")
    for size, countries in IBAN_SIZES.items()) + r")(?![A-Za-z0-9])))")
_IDENTITY = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")


def luhn(digits: str) -> bool:
    """Whether the digits' Luhn sum is a multiple of ten."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(int(d) * 2 - 9 * (d > "4") for d in even)) % 10 == 0


def mod97(account: str) -> bool:
    """Whether an IBAN without spaces leaves 1 when its rearranged number is divided by 97."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    # Looking back from each "@" visits a character once; a pattern for the local part would start anew at each.
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        done = domain.end() if domain else at + 1
        if domain:
            yield start, done
        at = text.find("@", done)


def _digits(value: str) -> str:
    return "".join(filter(str.isdigit, value))


def find_spans(text: str) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) of each find by kind, then start; positions in code points."""
    found = [("email", a, b) for a, b in _emails(text)]
    if _DIGIT.search(text):
        found += [("ip", *m.span()) for m in _IP.finditer(text)
                  if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in m[0].split("."))]
        runs = [(*m.span(), d) for m in _CARD.finditer(text) if 13 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
        found += [("card", a, b) for a, b, d in runs if len(d) >= 16]
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
        taken = [(a, b) for _, a, b in found]
        more = [("iban", *m.span(1)) for m in _IBAN.finditer(text) if mod97(m[1].replace(" ", ""))]
        more += [("short_card", a, b) for a, b, d in runs if len(d) < 16]
        more += [("identity_number", *m.span()) for m in _IDENTITY.finditer(text)]
        found += [x for x in more if not any(a < x[2] and x[1] < b for a, b in taken)] if more else []
    out = []
    for kind, start, end in found:
        score = SCORES[kind]
        near = f"{text[max(0, start - CONTEXT_CHARS):start]} {text[end:end + CONTEXT_CHARS]}".lower()
        if any(word in near for word in CONTEXT[kind]):
            score = min(1.0, score + CONTEXT_GAIN)
        if kind in BASE_KINDS or score >= MIN_SCORE:
            out.append((kind, start, end, score))
    return out


@F.pandas_udf(ArrayType(StructType().add("kind", "string").add("start", "integer").add("end", "integer").add("score", "double")))
def _spans(texts: pd.Series) -> pd.Series:
    keys = ("kind", "start", "end", "score")
    return pd.Series([[dict(zip(keys, x)) for x in find_spans(t)] for t in texts], dtype=object)


def personal_data(text: Column | str) -> Column:
    """Spans of personal data in a text, each with kind, start, end (exclusive) and score.

    Null and empty texts give an empty list. Texts are searched whole, in time that grows in
    proportion to their length. Equal spans of different kinds are all reported.
    """
    return _spans(F.coalesce(text if isinstance(text, Column) else F.col(text), F.lit("")))
