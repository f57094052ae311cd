"""Training samples: how much is learned from."""

from pyspark.sql import functions as F

from mixtape.llm.samples import labelled_texts


def test_thousands_of_texts_a_label_are_learned_from(spark):
    docs = spark.range(10_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"))
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("kind"))
    _, found = labelled_texts(docs, labels, "kind")
    assert (found.count(0), found.count(1)) == (4000, 4000)


def test_a_label_of_long_texts_only_is_learned_from_pieces(spark):
    texts = {1: "short", 2: "0123456789" * 5, 3: "", 4: "abcdefghij"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    labels = spark.createDataFrame([(1, "a"), (2, "b"), (3, "b"), (4, "a")], "doc_id long, kind string")
    found, kinds = labelled_texts(docs, labels, "kind", max_chars=10)
    assert kinds == ["a", "b", "a"]
    assert (found[0], found[2]) == ("short", "abcdefghij")
    assert len(found[1]) == 10 and found[1] in texts[2]
