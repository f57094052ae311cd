"""Source mixing: targets against a plain fill, and words taken against targets."""

import random

import pytest

from pyspark.sql import functions as F

from mixtape.llm.mixing import mix_sources, word_count
from tests.llm.support import documents, odd_texts


def plain_targets(sizes: dict, weights=(1, 2, 3), most=3) -> dict:
    """Share by weight, cap, and share the excess again until no source is above its cap."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, open_ = dict.fromkeys(order, 0.0), set(order)
    while open_:
        rest = sum(sizes.values()) - sum(target[s] for s in order if s not in open_)
        total = sum(weight[s] for s in open_)
        over = {s for s in open_ if rest * weight[s] / total > most * sizes[s]}
        for s in over or open_:
            target[s] = most * sizes[s] if over else rest * weight[s] / total
        open_ = open_ - over if over else set()
    return target


def mixed(docs):
    return mix_sources(docs, word_count()).collect()


def test_sources_meet_their_targets(spark):
    random.seed(1)
    shares = {"Zoo": 900, "abc": 300, "tiny": 12, "é": 60, None: 150, "": 40}
    rows = [(i, "w " * random.randrange(1, 60), s) for s, n in shares.items() for i in range(n * 1000, n * 1001)]
    docs = documents(spark, rows)
    found = mixed(docs)
    assert len(found) == len(rows)
    sizes: dict = {}
    taken: dict = {}
    for row in found:
        sizes[row.source] = sizes.get(row.source, 0) + row.size
        taken[row.source] = taken.get(row.source, 0) + row.size * row.copies
        assert 0 <= row.copies <= 3
    targets = plain_targets(sizes)
    for row in found:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
    assert all(abs(taken[s] - targets[s]) <= 60 for s in sizes)
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    assert sorted(map(str, mixed(docs))) == sorted(map(str, found))


def test_a_long_document_on_the_cut_leaves_no_gap(spark):
    random.seed(2)
    rows = [(i, "w " * (500 if i % 200 == 0 else random.randrange(1, 20)), f"s{i // 200:02}") for i in range(6000)]
    taken: dict = {}
    for row in mix_sources(documents(spark, rows), word_count(), weights=(1, 3)).collect():
        taken[row.source] = taken.get(row.source, -row.target) + row.size * row.copies
    assert max(map(abs, taken.values())) <= 20


def test_certain_copies_come_before_the_draw(spark):
    rows = [(i, "one two three", "b") for i in range(50)] + [(100 + i, "one two three four five six", "a") for i in range(50)]
    copies = {"a": set(), "b": set()}
    for row in mixed(documents(spark, rows)):
        copies[row.source].add(row.copies)
    assert copies == {"a": {0, 1}, "b": {2}}


def plain_chances(rows: list[tuple[int, float]], wanted: float) -> list[float]:
    """Chances proportional to merit whose weighed sum is ``wanted``; those above 1 become certain one round at a time."""
    certain: set = set()
    while True:
        rest = wanted - sum(rows[i][0] for i in certain)
        level = rest / sum(size * merit for i, (size, merit) in enumerate(rows) if i not in certain)
        over = {i for i, (_, merit) in enumerate(rows) if i not in certain and merit * level > 1}
        if not over:
            return [1.0 if i in certain else merit * level for i, (_, merit) in enumerate(rows)]
        certain |= over


def test_chances_follow_the_merit(spark):
    random.seed(3)
    rows = [(i, "w " * random.randrange(1, 9), "a") for i in range(9000)]
    rows += [(i, "w " * 45, "b") for i in range(9000, 10000)]
    merit = F.pow(F.lit(2.0), F.col("doc_id") % 6)
    found = sorted(mix_sources(documents(spark, rows), word_count(), weights=(1, 2), merit=merit).collect(), key=lambda r: r.doc_id)
    first = [row for row in found if row.source == "a"]
    whole = int(first[0].target // first[0].source_size)
    wanted = first[0].target - whole * first[0].source_size
    chances = plain_chances([(row.size, 2.0 ** (row.doc_id % 6)) for row in first], wanted)
    assert sum(row.size * row.copies for row in first) == pytest.approx(first[0].target, abs=1)
    for group in range(6):
        at = [i for i, row in enumerate(first) if row.doc_id % 6 == group]
        drawn = sum(first[i].copies - whole for i in at) / len(at)
        chance = sum(chances[i] for i in at) / len(at)
        assert drawn == (1 if chance == 1 else pytest.approx(chance, abs=0.05))
    assert len({round(chance, 6) for chance in chances}) > 3


def test_merits_that_say_nothing_count_as_one(spark):
    docs = documents(spark, [(i, "one two", "a" if i % 2 else "b") for i in range(400)])
    odd = F.element_at(F.array(*map(F.lit, (None, 0.0, -3.0, float("nan"), float("inf")))), (F.col("doc_id") % 5 + 1).cast("int"))
    assert sorted(map(str, mix_sources(docs, word_count(), merit=odd).collect())) == sorted(map(str, mixed(docs)))


def test_odd_rows(spark):
    rows = [(i, text, source) for i, text in enumerate(odd_texts()) for source in ("a", None)] + [(None, "a b", "a"), (3, "a b", "a"), (3, "a b", "a")]
    found = mixed(documents(spark, rows))
    assert len(found) == len(rows)
    assert {row.size for row in found if row.text is None or not row.text.strip()} == {0}
    assert len({row.copies for row in found if row.doc_id == 3 and row.text == "a b"}) == 1
    assert all(row._size == "kept" and row._source == "kept" for row in found)
    assert mixed(documents(spark, [])) == []
    assert [row.copies for row in mixed(documents(spark, [(1, "", "a")]))] == [0]
