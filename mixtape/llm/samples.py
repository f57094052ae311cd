"""Bounded training samples of labelled texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A label's rows are ranked in so many parts, which keeps the ranks low enough to be cut before the shuffle.
_PARTS = 8


def held_in(id_col: str, parts: int, held_out: int) -> Column:
    """True for rows whose id may be learned from: crc32 of the id modulo ``parts`` is not ``held_out``."""
    return F.crc32(F.col(id_col).cast("string")) % parts != held_out


def labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    per_label: int = 4000,
    max_rows: int = 8000,
    max_chars: int = 10000,
) -> tuple[list[str], list]:
    """Texts and labels to fit a classifier on, collected to the driver.

    At most ``per_label`` rows of each label and ``max_rows`` in all are taken,
    spread by a hash of the id, and of these the non-empty texts. A text of more
    than ``max_chars`` characters gives a piece of that length, from a place that
    the hash picks. The sample is the same on every run. Rows without a label or
    an id are left out.
    """
    key = F.xxhash64(F.col("id"))
    by_label = Window.partitionBy("label", F.pmod(key, F.lit(_PARTS))).orderBy(key, "id")
    ids = (
        labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
        .where(F.col("id").isNotNull() & F.col("label").isNotNull())
        .withColumn("rank", F.row_number().over(by_label))
        .where(F.col("rank") <= -(-per_label // _PARTS))
        .orderBy("rank", "label")
        .limit(max_rows)
        .drop("rank")
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    start = F.pmod(key, F.greatest(F.length("text") - max_chars, F.lit(0)) + 1) + 1
    rows = (
        texts.where(F.length("text") > 0)
        .join(F.broadcast(ids), "id")
        .select("id", F.col("text").substr(start.cast("int"), F.lit(max_chars)).alias("text"), "label")
        .collect()
    )
    rows.sort(key=lambda row: (row.id, row.text, row.label))
    return [row.text for row in rows], [row.label for row in rows]
