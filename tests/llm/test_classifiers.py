"""Toxicity, quality and language on made-up texts: held-out accuracy and odd rows."""

import random

import pytest

from mixtape.llm.language import fit_languages, identify_languages
from mixtape.llm.quality import fit_quality, score_quality
from mixtape.llm.samples import labelled_texts
from mixtape.llm.toxicity import fit_toxicity, tag_toxicity
from tests.llm.support import documents, odd_texts

SYLLABLES = ["ba", "ke", "li", "mo", "nu", "ra", "si", "to", "ve", "zu", "an", "er"]
INSULTS = ["blockhead", "nitwit", "dimwit", "scoundrel"]


def prose(n: int, syllables=SYLLABLES) -> list[str]:
    return ["".join(random.choices(syllables, k=random.randint(1, 4))) for _ in range(n)]


def insulted(words: list[str]) -> str:
    words = list(words)
    for _ in range(3):
        words.insert(random.randrange(len(words)), random.choice(INSULTS) + random.choice(["", "s", "ish"]))
    return " ".join(words)


def test_toxic_documents_and_spans(spark):
    random.seed(1)
    toxic = [i % 4 == 0 for i in range(400)]
    texts = [insulted(prose(60)) if bad else " ".join(prose(60)) for bad in toxic]
    model = fit_toxicity(texts[:300], toxic[:300])
    rows = [(i, text, "a") for i, text in enumerate(texts) if i >= 300] + [(1000 + i, text, "a") for i, text in enumerate(odd_texts())]
    rows += [(2000, "word " * 100_000 + "you nitwit", "a"), (300, texts[300], "a")]
    found = tag_toxicity(documents(spark, rows), model)
    assert found.where("score <> 'kept' or found <> 'kept'").count() == 0
    spans = 0
    for row in found.collect():
        bad = toxic[row.doc_id] if row.doc_id < 400 else row.doc_id == 2000
        assert (row.toxicity >= 0.3) == bad
        for span in row.toxic_spans:
            assert any(word in row.text[span.start : span.stop] for word in INSULTS)
            spans += 1
    assert spans >= 60
    assert tag_toxicity(documents(spark, []), model).count() == 0


@pytest.mark.parametrize("texts, labels", [([], []), (["a b"], [1]), (["a b", None, ""], [0, 1, 1])])
def test_toxicity_without_two_classes_is_low(spark, texts, labels):
    found = tag_toxicity(documents(spark, [(1, "a b c", "a"), (2, None, "a")]), fit_toxicity(texts, labels))
    assert all(row.toxicity < 0.3 and row.toxic_spans == [] for row in found.collect())


def test_quality(spark):
    random.seed(2)
    good = [i % 3 > 0 for i in range(450)]
    texts = [" ".join(prose(50)) if ok else " ".join(w + "!!" for w in prose(10) for _ in range(5)) for ok in good]
    model = fit_quality(texts[:300], good[:300])
    rows = [(i, text, "a") for i, text in enumerate(texts) if i >= 300]
    found = {row.doc_id: row.quality_score for row in score_quality(documents(spark, rows), model).collect()}
    assert sum((found[i] >= 0.5) == good[i] for i in found) >= 147
    odd = score_quality(documents(spark, [(i, text, "a") for i, text in enumerate(odd_texts())]), model).collect()
    assert len(odd) == len(odd_texts()) and all(0 <= row.quality_score <= 1 for row in odd)
    assert len({row.quality_score for row in odd if not (row.text or "").strip()}) == 1
    assert score_quality(documents(spark, []), model).count() == 0
    alone = score_quality(documents(spark, [(1, "a", "a")]), fit_quality(["a b", "c"], [1, 1])).first()
    assert alone.quality_score > 0.5


def test_languages(spark):
    random.seed(3)
    sounds = {"aa": ["ba", "ke", "li", "mo"], "bb": ["sch", "ung", "ein", "tz"], "cc": ["\u0436\u0430", "\u043b\u0438", "\u043d\u043e"]}
    names = random.choices(list(sounds), k=300)
    texts = [" ".join(prose(12, sounds[name])) for name in names]
    model = fit_languages(texts[:200], names[:200], {name: 1 for name in sounds})
    rows = [(i, text, "a") for i, text in enumerate(texts) if i >= 200]
    for row in identify_languages(documents(spark, rows), model).collect():
        assert row.lang_pred == names[row.doc_id] and row.lang_score > 0.9
    odd = [*odd_texts(), "123 ?!"]
    for row in identify_languages(documents(spark, [(i, text, "a") for i, text in enumerate(odd)]), model).collect():
        lettered = any(c.isalpha() for c in row.text or "")
        assert (row.lang_pred in sounds) == lettered and 0 <= row.lang_score <= 1
        assert lettered or (row.lang_pred, row.lang_score) == ("und", 0)
    assert identify_languages(documents(spark, []), model).count() == 0
    unknown = identify_languages(documents(spark, [(1, "ba ke", "a")]), fit_languages([], [], {})).first()
    assert (unknown.lang_pred, unknown.lang_score) == ("und", 0)


def test_samples_are_bounded_and_agree(spark):
    docs = documents(spark, [(i, f"text {i}", "a") for i in range(300)] + [(None, "x", "a"), (7, None, "a")])
    labels = spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(300)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    texts, marks = labelled_texts(docs, labels, "toxic", per_label=80)
    assert (texts, marks) == labelled_texts(docs, labels, "toxic", per_label=80)
    assert marks.count(1) == 30 and 60 <= marks.count(0) <= 80
    assert labelled_texts(docs, labels.limit(0), "toxic") == ([], [])
