"""Highest inner products against a full search."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from mixtape.llm.pivot_search import top_products

SCHEMA = "vec_id long, embedding array<double>, id string, asks string, pivot string"


def plain_top(rows: np.ndarray, ids: np.ndarray, asked: np.ndarray, k: int) -> list[tuple]:
    whole = np.floor(256 * rows).astype(np.int64)
    found = []
    for query in np.flatnonzero(asked):
        scores = whole @ whole[query]
        order = [i for i in np.lexsort((ids, -scores)) if i != query][:k]
        found += [(int(ids[query]), rank, int(ids[i]), int(scores[i])) for rank, i in enumerate(order, 1)]
    return sorted(found)


@pytest.mark.parametrize("block_rows", [4096, 50])
def test_equals_full_search(spark, monkeypatch, block_rows):
    monkeypatch.setattr("mixtape.llm.pivot_search.BLOCK_ROWS", block_rows)
    random = np.random.default_rng(6)
    rows = random.standard_normal((700, 12)) * random.uniform(0.1, 2, (700, 1))
    rows[300:400] = rows[300]
    ids = random.permutation(700)
    table = spark.createDataFrame([(int(i), row.tolist(), "", "", "") for i, row in zip(ids, rows, strict=True)], SCHEMA)
    found = top_products(table, F.col("vec_id") % 10 == 0, sample_rows=100)
    assert sorted(map(tuple, found.collect())) == plain_top(rows, ids, ids % 10 == 0, 5)


def test_odd_vectors(spark):
    odd = [None, [None, 1.0], [float("nan")], [float("-inf")]]
    rows = [(i, v, "", "", "") for i, v in enumerate([*odd, [], [0.0, 0.0], [1.0], [1.0, 5.0], [1.0, 5.0]])] + [(8, [1.0, 5.0], "", "", "")]
    found = sorted(map(tuple, top_products(spark.createDataFrame(rows, SCHEMA), F.col("vec_id").isin(0, 4, 6), k=3).collect()))
    one = 256 * 256
    assert found == [(4, 1, 5, 0), (4, 2, 6, 0), (4, 3, 7, 0), (6, 1, 7, one), (6, 2, 8, one), (6, 3, 4, 0)]
    assert top_products(spark.createDataFrame([], SCHEMA), F.col("vec_id") == 0).count() == 0
