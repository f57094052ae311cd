"""Secret spans against plain regular expressions. Every credential here is made up for the tests."""

import random
import re
import zlib

from mixtape.llm.secret_scan import checksum_holds, find_secrets, redact_secrets
from tests.llm.support import documents, odd_texts

LEAST = {"assign": 6, "access": 20, "hex": 24}
PLAIN = {
    "assign": re.compile(
        "(?:%s)[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
        % "|".join("".join(f"[{c}{c.upper()}]" for c in word) for word in ("password", "passwd", "secret", "token", "apikey"))
        .replace("[iI][kK]", "[iI]_?[kK]")
    ),
    "access": re.compile(r"(AKIA[A-Z0-9]+)"),
    "hex": re.compile(r"([0-9a-f]+)"),
}


def plain_spans(text: str | None) -> list[tuple]:
    kinds = list(PLAIN)
    spans = [(m.start(), kinds.index(k), m.end()) for k in kinds for m in PLAIN[k].finditer(text or "") if len(m[1]) >= LEAST[k]]
    return [(kinds[kind], start, stop) for start, kind, stop in sorted(spans)]


def signed(prefix: str, body: str) -> str:
    """A made-up token of 30 characters and its checksum."""
    digits = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
    value, end = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        end = digits[digit] + end
    return prefix + body + end


def test_base_spans_equal_plain_search(spark):
    random.seed(2)
    parts = ["password", "PassWd", "secret", "token", "api_key", "APIKEY", "=", ": ", "'", '"', " ", "AKIA", "akia", "ABCDEFGH12345678", "0123abcd", "deadbeef00", "xyz", "ABc", "\u0130", "\u212a", "\n"]
    texts = ["".join(random.choices(parts, k=40)) for _ in range(400)] + odd_texts()
    found = find_secrets(documents(spark, [(i, text, "a") for i, text in enumerate(texts)])).collect()
    assert sum(len(row.secrets) for row in found) > 300
    for row in found:
        assert [tuple(s) for s in row.secrets if s.kind in PLAIN] == plain_spans(texts[row.doc_id])


def test_checksum_decides(spark):
    good = signed("ghp_", "abcdefghijklmnopqrstuvwxyz0123")
    bad = good[:-1] + ("A" if good[-1] != "A" else "B")
    assert checksum_holds(good[4:]) and not checksum_holds(bad[4:])
    rows = [(1, f"use {good} here", "a"), (2, f"use {bad} here", "a"), (3, signed("npm_", "Z" * 30), "a")]
    found = {row.doc_id: [tuple(s) for s in row.secrets] for row in find_secrets(documents(spark, rows)).collect()}
    assert found == {1: [("github", 4, 44)], 2: [], 3: [("npm", 0, 40)]}


def test_redaction(spark):
    rows = [(1, "a password = hunter22 b", "a"), (2, None, "a"), (3, "clean text", "a"), (4, "token=" + "ab12" * 8, "a")]
    clean = redact_secrets(documents(spark, rows))
    assert {row.doc_id: row.text for row in clean.collect()} == {1: "a [secret] b", 2: None, 3: "clean text", 4: "[secret]"}
    assert clean.columns == documents(spark, rows).columns
    assert find_secrets(documents(spark, [])).count() == 0
