"""Personal data in texts: regular expressions propose, validators confirm.

Every pattern finds its candidates left to right without overlap.  Checksums
(Luhn for cards, mod-97 for bank accounts) or number ranges confirm or drop them.
Kinds whose pattern alone says little start with a low score, which words
nearby raise; a span counts from a score of MIN_SCORE.  Offsets are code points,
ends exclusive.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskatlas.llm.batches import in_small_batches

KINDS = ("email", "ip", "card", "phone", "iban", "ssn")
MIN_SCORE = 0.5
CONTEXT_CHARS = 40
CONTEXT_GAIN = 0.35

# Scores before context, and the words that raise them.
BASE_SCORES = {"email": 0.95, "ip": 0.8, "card": 0.8, "phone": 0.75, "iban": 0.9, "ssn": 0.3}
CONTEXT_WORDS = {
    "email": ("mail", "contact"), "ip": ("ip", "address", "host", "server"),
    "card": ("card", "visa", "credit", "payment"), "phone": ("phone", "tel", "call", "mobile", "fax"),
    "iban": ("iban", "account", "bank", "konto"), "ssn": ("ssn", "social security"),
}

# The domain of an address; the name before it is read backwards from the "@",
# so that long runs of letters without one cost nothing.
EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
EMAIL_NAME_CHARS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN_START = re.compile(r"\b[A-Z]{2}[0-9]{2}(?= ?[A-Z0-9]{4})")
SSN = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
NOT_DIGITS = re.compile(r"[^0-9]+")

# Characters of an account number, without spaces, by country.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FO GL NL SD FK", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC",
    33: "RU"}
IBAN_LENGTHS = {country: n for n, countries in IBAN_COUNTRIES.items() for country in countries.split()}
# In fours with or without spaces, the longest first.
IBANS = {n: re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){%d}(?: ?[A-Z0-9]{%d})\b" % divmod(n - 4, 4)
                       if n % 4 else r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){%d}\b" % (n // 4 - 1))
         for n in range(34, 14, -1)}


def luhn_valid(digits: str) -> bool:
    """Luhn checksum of a digit string."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + doubled) % 10 == 0


def iban_valid(text: str) -> bool:
    """Mod-97 checksum of an international bank account number."""
    code = text.replace(" ", "")
    return 15 <= len(code) <= 34 and int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    floor = 0
    for match in EMAIL_DOMAIN.finditer(text):
        at = match.start()
        floor = max(floor, text.rfind("@", floor, at) + 1)
        start = floor + len(text[floor:at].rstrip(EMAIL_NAME_CHARS))
        if start < at:
            yield start, match.end()
            floor = match.end()


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers, each as long as its country's are: capitals or digits that
    follow are not part of it.  Other countries' may end after any word."""
    end = 0
    for start in (m.start() for m in IBAN_START.finditer(text)):
        if start < end:
            continue
        length = IBAN_LENGTHS.get(text[start:start + 2])
        for n in [length] if length else IBANS:
            match = IBANS[n].match(text, start)
            if match and iban_valid(match[0]):
                end = match.end()
                yield start, end
                break


def _candidates(text: str) -> Iterator[tuple[str, int, int]]:
    """Confirmed spans of every kind, before scoring."""
    if "@" in text:
        for start, end in _emails(text):
            yield "email", start, end
    for match in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in match[0].split(".")):
            yield "ip", *match.span()
    for match in CARD.finditer(text):
        digits = NOT_DIGITS.sub("", match[0])
        if 16 <= len(digits) <= 19 and luhn_valid(digits):
            yield "card", *match.span()
    if "+" in text:
        for match in PHONE.finditer(text):
            if 8 <= len(NOT_DIGITS.sub("", match[0])) <= 15:
                yield "phone", *match.span()
    for start, end in _ibans(text):
        yield "iban", start, end
    for match in SSN.finditer(text):
        yield "ssn", *match.span()


def find_spans(text: str | None) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) of the personal data in one whole text, by kind
    in the order of KINDS, then start.  IBAN and SSN spans that touch one of
    another kind give way to it."""
    text = text or ""
    found: list[tuple[str, int, int, float]] = []
    # Spans of one kind come in order and apart, so the last one before an end tells.
    starts, ends = ({kind: [] for kind in KINDS} for _ in range(2))

    def touched(start: int, end: int) -> bool:
        last = ((k, bisect_left(starts[k], end) - 1) for k in KINDS)
        return any(i >= 0 and ends[k][i] > start for k, i in last)

    for kind, start, end in _candidates(text):
        near = text[max(0, start - CONTEXT_CHARS):end + CONTEXT_CHARS].lower()
        hit = any(re.search(rf"\b{word}", near) for word in CONTEXT_WORDS[kind])
        score = min(1.0, BASE_SCORES[kind] + CONTEXT_GAIN * hit)
        if score >= MIN_SCORE and not (kind in ("iban", "ssn") and touched(start, end)):
            found.append((kind, start, end, round(score, 2)))
            starts[kind].append(start)
            ends[kind].append(end)
    return found


def redact(text: str | None, spans: list[tuple[str, int, int, float]]) -> str | None:
    """``text`` with each span replaced by its kind in angle brackets; of
    overlapping spans the first names the whole stretch."""
    if not spans:
        return text
    pieces, done = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            pieces += [text[done:start], f"<{kind.upper()}>"]
        done = max(done, end)
    return "".join([*pieces, text[done:]])


def with_private_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``private_spans``, the array of find_spans for column ``text``."""
    @F.pandas_udf("array<struct<kind:string,start:int,end:int,score:double>>")
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("kind", "start", "end", "score"), s)) for s in find_spans(t)]
                          for t in texts], dtype=object)

    return in_small_batches(docs).withColumn("private_spans", spans(F.col(text)))


def redact_private_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace the personal data in column ``text``; null texts stay null."""
    @F.pandas_udf("string")
    def redacted(texts: pd.Series) -> pd.Series:
        return pd.Series([redact(t, find_spans(t)) for t in texts], dtype=object)

    return in_small_batches(docs).withColumn(text, redacted(F.col(text)))
