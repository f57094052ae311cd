"""The corpus pipeline over a small made-up collection, stage by stage."""

import random

import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Clean, toxic and copied documents, and one with a made-up credential."""
    random.seed(5)
    words = ["".join(random.choices(["ba", "ke", "li", "mo", "nu"], k=3)) for _ in range(500)]
    docs = [(i, " ".join(random.choices(words, k=80)), "en", f"s{i % 3}") for i in range(240)]
    toxic = {i for i in range(240) if i % 5 == 0}
    docs = [(i, text + " you nitwit and dimwit" * (i in toxic), lang, source) for i, text, lang, source in docs]
    docs += [(300 + i, docs[1][1], "en", "s1") for i in range(20)]
    docs += [(400, "my password = hunter2222 today", None, None), (401, None, None, "s0"), (402, "", "en", "s0")]
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(*doc, len(doc[1]) if doc[1] is not None else None, "more", "own") for doc in docs]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, size string, toxicity string").write.parquet(f"{path}/documents.parquet")
    labels = [(i, 1, int(i in toxic)) for i in range(240)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_stages(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    clean = stages["toxicity"](spark, docs, folder)
    assert {row.doc_id for row in clean.collect()} == {row.doc_id for row in docs.collect()} - set(range(0, 240, 5))
    single = stages["near_copies"](spark, clean, folder)
    assert {row.doc_id for row in single.collect()} == {row.doc_id for row in clean.collect()} - set(range(300, 320)) - {402}
    hidden = stages["secrets"](spark, single, folder)
    before, after = ({row.doc_id: row for row in table.collect()} for table in (single, hidden))
    assert after.pop(400).text == "my [secret] today" and before.pop(400)
    assert before == after
    mixed = stages["mixing"](spark, hidden, folder)
    assert clean.columns == single.columns == hidden.columns == mixed.columns == docs.columns
    assert set(mixed.collect()) <= set(hidden.collect())
    assert {(row.size, row.toxicity) for row in mixed.collect()} == {("more", "own")}


def test_whole_run(spark, folder):
    tokens = corpus_pipeline.run(spark, folder).collect()
    assert len(tokens) > 100
    assert all(row.n_tokens == len(row.token_ids) for row in tokens)
