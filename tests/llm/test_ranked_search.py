"""Ranked search against scoring every document for every query; all texts are made up."""

import random
import re
from collections import Counter
from math import floor, log

import pytest

from mixtape.llm import ranked_search
from mixtape.llm.ranked_search import rank_documents
from tests.llm.support import documents, odd_texts

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), term) for term in TERM.findall(text or "")]


def plain_ranking(docs, queries, k=10):
    held = [(number, Counter(plain_terms(text))) for number, text in docs]
    held = [(number, own) for number, own in held if own]
    total = sum(own.total() for _, own in held)
    df = Counter(term for _, own in held for term in own)
    rows = []
    for name, text in queries:
        scores = []
        for number, own in held:
            mark = 100 - 75 + 75 * own.total() * len(held) // total
            score = 0
            for term in plain_terms(text):
                if own[term]:
                    weight = floor(1000 * log((2 * len(held) + 2) / (2 * df[term] + 1)))
                    score += weight * (10**9 * own[term] // (1000 * own[term] + 8 * mark))
            if score:
                scores.append((-score, number))
        rows += [(name, rank, number, -score) for rank, (score, number) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows)


@pytest.mark.parametrize("coordinates", [2048, 8])
def test_equals_scoring_everything(spark, monkeypatch, coordinates):
    monkeypatch.setattr(ranked_search, "COORDINATES", coordinates)
    monkeypatch.setattr(ranked_search, "QUERIES_PER_PASS", 15)
    monkeypatch.setattr(ranked_search, "BLOCK_CHARS", 5000)
    random.seed(4)
    words = [random.choice(["Über", "x", "Naïve", "A1", "don", "t"]) + str(int(random.paretovariate(0.6))) for _ in range(3000)]
    texts = [random.choice([" ", ", ", "\n", "-"]).join(random.choices(words, k=random.choice([1, 5, 40, 400]))) for _ in range(400)]
    texts += odd_texts() + texts[:60] + [texts[0]] * 30
    docs = [(i * 7 % len(texts), text) for i, text in enumerate(texts)]
    queries = [(i, " ".join(random.choices(words, k=12))) for i in range(30)] + [(30, texts[0]), (31, "x"), (32, ""), (33, None), (34, "absent")]
    asked = spark.createDataFrame([*queries, queries[0]], "item_id long, text string")
    found = rank_documents(documents(spark, [(*row, "a") for row in docs]), asked, query_id_col="item_id")
    assert sorted(map(tuple, found.collect())) == plain_ranking(docs, queries)


def test_repeated_rows_and_empty_tables(spark):
    docs = documents(spark, [(None, "blue moon", "a"), (1 << 60, "blue moon", "a"), (1 << 60, "blue moon", "a"), (6, "red sun", "b")])
    asked = spark.createDataFrame([("q", "moon")], "query_id string, text string")
    found = rank_documents(docs, asked, k=2).orderBy("rank").collect()
    assert [(row.query_id, row.rank, row.doc_id) for row in found] == [("q", 1, None), ("q", 2, 1 << 60)]
    assert rank_documents(docs.limit(0), asked).count() == 0
    assert rank_documents(docs, asked.limit(0)).count() == 0
