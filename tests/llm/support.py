"""Small tables for the tests of corpus operations. All texts, secrets and addresses are made up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Names that operators use for results or inside their plans.
CLASHING = ("score", "size", "copies", "row", "found", "fingerprint", "component", "host", "verdict", "_size", "_source", "_grams", "secrets")


def documents(spark: SparkSession, rows: list[tuple], clashing: bool = True) -> DataFrame:
    """(doc_id, text, source) rows, with extra columns whose names clash with those of results."""
    extra = CLASHING if clashing else ()
    schema = "doc_id long, text string, source string" + "".join(f", {name} string" for name in extra)
    return spark.createDataFrame([(*row, *("kept" for _ in extra)) for row in rows], schema)


def odd_texts() -> list[str | None]:
    """Nothing, blanks, symbols, one word, a very long text, a very long word, and characters beyond the basic plane."""
    return [None, "", " \t\n", "?!", "word", "some words and more " * 20_000, "x" * 300_000, "\U0001f600 \u0130stanbul \u212a \x00 e\u0301"]
