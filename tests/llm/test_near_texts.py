"""SimHash groups against a comparison of all pairs."""

import random

import numpy as np
import xxhash

from mixtape.llm.simhash import covering_masks, drop_near_copies, simhash_groups
from tests.llm.support import documents, odd_texts


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + size]), 42) for i in range(len(words) - size + 1)]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(rows: list[tuple]) -> dict[int, int]:
    """Smallest id reachable over links of two bits, per fingerprint."""
    prints: dict[int, int] = {}
    for doc_id, text, _ in rows:
        own = plain_fingerprint(text)
        prints[own] = min(prints.get(own, doc_id), doc_id)
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (a ^ b).bit_count() <= 2 and prints[b] < prints[a]:
                    prints[a], changed = prints[b], True
    return prints


def near_copies() -> list[tuple]:
    """Long texts, each with copies that differ in a few words, so that many fingerprints differ in a few bits."""
    random.seed(3)
    rows = []
    for _ in range(8):
        words = [f"w{random.randrange(5000)}" for _ in range(400)]
        for _ in range(12):
            copy = list(words)
            copy[random.randrange(400)] = "changed"
            rows.append((len(rows) + 10, " ".join(copy), "a"))
    return rows


def test_groups_equal_all_pairs(spark):
    rows = near_copies() + [(1000 + i, text, None) for i, text in enumerate(odd_texts())] + [(5, "Some  WORDS", "b"), (6, "some words", "b")]
    expected = plain_groups(rows)
    found = simhash_groups(documents(spark, rows)).collect()
    assert sorted(map(tuple, found)) == sorted(
        (doc_id, int(np.uint64(own).astype(np.int64)), expected[own]) for doc_id, own in ((r[0], plain_fingerprint(r[1])) for r in rows)
    )
    assert len({row.component_id for row in found}) < len({row.fingerprint for row in found})


def test_masks_hide_every_pair_of_bits():
    hidden = [~mask for mask in covering_masks(2)]
    assert all(any(mask >> a & mask >> b & 1 for mask in hidden) for a in range(64) for b in range(64))


def test_one_row_of_each_group_stays(spark):
    rows = [(3, "a b c d", "x"), (2, "a b c d", "x"), (2, "a b c d", "x"), (None, "a b c d", "x"), (None, "alone in here", "x"), (2, "another text", "x")]
    docs = documents(spark, rows)
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((row.doc_id or 0, row.text, row.score) for row in kept.collect()) == [
        (0, "alone in here", "kept"),
        (2, "a b c d", "kept"),
        (2, "another text", "kept"),
    ]


def test_empty_table(spark):
    assert simhash_groups(documents(spark, [])).count() == 0
    assert drop_near_copies(documents(spark, [])).count() == 0
