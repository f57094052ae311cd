"""Secrets in whole texts.

One Aho-Corasick pass finds where a secret could begin: a telling keyword, or
four hexadecimal digits in a row. Only there is a pattern tried, anchored at
the hit. Tokens that embed a checksum count only if it holds.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from itertools import product

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "github", "npm")
BASE_KINDS = KINDS[:3]
KEYWORDS = {
    "password": "assign",
    "passwd": "assign",
    "secret": "assign",
    "token": "assign",
    "apikey": "assign",
    "api_key": "assign",
    "akia": "access",
    "ghp_": "github",
    "gho_": "github",
    "ghu_": "github",
    "ghs_": "github",
    "ghr_": "github",
    "npm_": "npm",
}
_PATTERNS = {
    "assign": re.compile(
        r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
    ),
    "access": re.compile(r"(AKIA[A-Z0-9]+)"),
    "hex": re.compile(r"([0-9a-f]+)"),
    "github": re.compile(r"gh[pousr]_([A-Za-z0-9]{36})(?![A-Za-z0-9])"),
    "npm": re.compile(r"npm_([A-Za-z0-9]{36})(?![A-Za-z0-9])"),
}
_LEAST = {"assign": 6, "access": 20, "hex": 24, "github": 36, "npm": 36}
_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
_LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}


def checksum_holds(body: str) -> bool:
    """Are the last six characters the base-62 CRC-32 of the others?"""
    value, digits = zlib.crc32(body[:-6].encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = _DIGITS[digit] + digits
    return digits == body[-6:]


def build_finder() -> ahocorasick.Automaton:
    """The automaton over all keywords and all runs of four hexadecimal digits."""
    finder = ahocorasick.Automaton()
    for digits in product("0123456789abcdef", repeat=4):
        finder.add_word("".join(digits), ("hex", 3))
    for word, kind in KEYWORDS.items():
        finder.add_word(word, (kind, len(word) - 1))
    finder.make_automaton()
    return finder


def secret_spans(text: str, finder: ahocorasick.Automaton) -> list[tuple[int, str, int]]:
    """(start, kind, stop) in code points; leftmost and without overlap within a kind."""
    lower = text.lower()
    if len(lower) != len(text):
        lower = text.translate(_LOWER)
    found, over = [], dict.fromkeys(KINDS, 0)
    for end, (kind, back) in finder.iter(lower):
        start = end - back
        if start < over[kind]:
            continue
        match = _PATTERNS[kind].match(text, start)
        if match:
            over[kind] = match.end()
            if match.end(1) - match.start(1) >= _LEAST[kind] and (kind in BASE_KINDS or checksum_holds(match[1])):
                found.append((start, kind, match.end()))
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[1])))


def find_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``secrets``, an array of (kind, start, stop) by start, to every row.

    Null and empty texts have none. Repeated rows stay, an empty table stays
    empty, and an input column of that name is replaced.
    """

    @F.pandas_udf("array<struct<kind: string, start: int, stop: int>>")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        finder = build_finder()
        for batch in batches:
            yield pd.Series(
                [[{"kind": k, "start": a, "stop": b} for a, k, b in secret_spans(text, finder)] for text in batch], dtype=object
            )

    return docs.withColumn("secrets", find(F.coalesce(F.col(text_col), F.lit(""))))


def redact_secrets(docs: DataFrame, text_col: str = "text", mark: str = "[secret]") -> DataFrame:
    """Replace every secret in the text by ``mark``; overlapping secrets become one mark. Null texts stay null."""

    @F.pandas_udf("string")
    def redact(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        finder = build_finder()
        for batch in batches:
            yield pd.Series([_redacted(text, secret_spans(text, finder), mark) for text in batch], dtype=object)

    clean = redact(F.coalesce(F.col(text_col), F.lit("")))
    return docs.withColumn(text_col, F.when(F.col(text_col).isNotNull(), clean))


def _redacted(text: str, spans: list[tuple[int, str, int]], mark: str) -> str:
    parts, over = [], 0
    for start, _, stop in spans:
        if start >= over:
            parts += [text[over:start], mark]
        over = max(over, stop)
    return "".join([*parts, text[over:]])
