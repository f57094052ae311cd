"""Manifests against a plain recomputation of every tree; all rows are made up."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from mixtape.llm.merkle import folded, merkle_manifest, row_digest


def joint(digests):
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def plain_levels(nodes):
    """All levels of a tree, leaves first."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([joint(below[i : i + 8]) for i in range(0, len(below), 8)])
    return levels


def plain_siblings(levels, place):
    found = []
    for level in levels[:-1]:
        run = place // 8 * 8
        found += level[run:place] + level[place + 1 : run + 8]
        place //= 8
    return found


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 9, "": 1, "b": 8, "é": 600}, {"x": 4700, "y": 513, **{f"g{i:02}": 1 + i % 3 for i in range(70)}}])
def test_equals_plain_trees(spark, sizes):
    random.seed(2)
    rows = [(group, i, f"text {random.random()}", "extra") for group, size in sizes.items() for i in range(size)]
    random.shuffle(rows)
    table = spark.createDataFrame(rows, "lang string, doc_id long, text string, root string")
    found = merkle_manifest(table, row_digest("doc_id", "lang", "text"), "lang", "doc_id")
    folds = found.withColumn("again", folded(F.col("leaf"), F.col("proof"))).withColumn("other", folded(F.sha2("text", 256), F.col("proof"))).collect()

    def leaf(group, i, text):
        return hashlib.sha256("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, group, text)).encode()).hexdigest()

    order = sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))
    own = {g: plain_levels([leaf(*row[:3]) for row in sorted((r for r in rows if r[0] == g), key=lambda r: r[1])]) for g in order}
    top = plain_levels([own[g][-1][0] for g in order])
    assert len(folds) == len(rows)
    for row in folds:
        levels = own[row.lang]
        siblings = plain_siblings(levels, row.doc_id) + plain_siblings(top, order.index(row.lang))
        assert row.leaf == levels[0][row.doc_id] and row.subroot == levels[-1][0]
        assert "".join(step.before + step.after for step in row.proof) == "".join(siblings)
        assert row.root == row.again == top[-1][0] != row.other


def test_odd_rows(spark):
    rows = [(None, None, None), (None, None, None), ("a", 1, ""), ("a", 1, "x" * 100_000), ("a", None, "y")]
    table = spark.createDataFrame(rows, "lang string, doc_id long, text string")
    found = merkle_manifest(table, row_digest("doc_id", "text"), "lang", "doc_id")
    rows = found.withColumn("again", folded(F.col("leaf"), F.col("proof"))).collect()
    assert len(rows) == 5 and {row.root for row in rows} == {row.again for row in rows} and len({row.root for row in rows}) == 1
    assert merkle_manifest(table.limit(0), row_digest("text"), "lang", "doc_id").count() == 0
