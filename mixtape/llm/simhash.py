"""Near-duplicate texts by SimHash fingerprints and covering locality-sensitive hashing.

A fingerprint bit is set if it is set in more than half of the hashes of a
text's word shingles. Texts link if their fingerprints differ in few bits.
Covering hashing finds the fingerprints that have company: for radius r, every
bit position gets a non-zero (r+1)-bit code, and each of the 2^(r+1)-1 masks
keeps the positions whose code has odd overlap with the mask's number. Up to r
differing positions never span all codes, so some mask hides them all, and
every pair within the radius collides in that table. No pair is missed.

Fingerprints that share a table's key are then compared without forming pairs:
they can differ only in the positions which that table hides, and two of them
are within two bits if, and only if, changing at most one such bit of each can
make them equal. At most 65 fingerprints share such a midpoint, so a large
group of near copies costs as much a row as a small one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixtape.llm.components import connected_components
from mixtape.session import ensure_checkpoint_dir

BITS = 64
_SEED = 42


def fingerprint(text: str, shingle: int = 3) -> int:
    """The fingerprint of one text as a signed 64-bit number; 0 without words."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    joined = b" ".join(words)
    begins = [0, *accumulate(len(word) + 1 for word in words)]
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(joined[a : b - 1], _SEED) for a, b in zip(begins, begins[size:], strict=False)),
        np.uint64,
        len(words) - size + 1,
    )
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 14):
        part = hashes[at : at + (1 << 14)].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprint(docs: DataFrame, text_col: str = "text", shingle: int = 3) -> DataFrame:
    """Add ``fingerprint`` (long) to every row, replacing a column of that name.

    Words are split at ASCII white space and compared in ASCII lower case. A
    text with fewer words than ``shingle`` is hashed as one shingle; null and
    wordless texts have fingerprint 0.
    """

    @F.pandas_udf("long")
    def fingerprints(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint(text, shingle) for text in batch], dtype="int64")

    return docs.withColumn("fingerprint", fingerprints(F.coalesce(F.col(text_col), F.lit(""))))


def covering_masks(radius: int) -> list[int]:
    """Masks of which at least one hides any ``radius`` bit positions."""
    codes = (2 << radius) - 1
    return [
        sum(1 << bit for bit in range(BITS) if (1 + bit % codes & number).bit_count() % 2) for number in range(1, codes + 1)
    ]


def _signed(number: int) -> int:
    return number - (1 << BITS) if number >> (BITS - 1) else number


def similar_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Links that join every set of distinct fingerprints reachable over steps of at most two bits."""
    own = F.col("fingerprint")
    tables = F.array(
        *(
            F.struct(F.lit(i).alias("table"), own.bitwiseAND(F.lit(_signed(mask))).alias("key"), F.lit(~_signed(mask)).alias("hidden"))
            for i, mask in enumerate(covering_masks(2))
        )
    )
    placed = fingerprints.select(own, F.explode(tables).alias("at")).select(own, "at.*")
    shared = placed.groupBy("table", "key").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    company = placed.join(shared, ["table", "key"]).groupBy("fingerprint").agg(F.bit_or("hidden").alias("hidden"))
    changed = [
        F.when(F.getbit("hidden", F.lit(bit)) == 1, own.bitwiseXOR(F.lit(_signed(1 << bit)))) for bit in range(BITS)
    ]
    met = (
        company.select(own, F.explode(F.array_compact(F.array(own, *changed))).alias("midpoint"))
        .groupBy("midpoint")
        .agg(F.collect_list("fingerprint").alias("members"))
        .where(F.size("members") > 1)
    )
    links = met.select(F.array_min("members").alias("to"), F.explode("members").alias("fingerprint"))
    return links.where("fingerprint <> to").select("fingerprint", "to").distinct()


def _grouped(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """``id``, ``digest`` of the text, ``fingerprint``, ``root`` (one a group) and ``component_id`` of every row."""
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), _digest(text_col).alias("digest"))
    printed = with_fingerprint(texts, "text", shingle).select("id", "digest", "fingerprint").checkpoint()
    classes = printed.groupBy("fingerprint").agg(F.min("id").alias("least"))
    parts = connected_components(similar_fingerprints(classes.select("fingerprint")))
    rooted = classes.join(parts.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    return printed.join(rooted.join(smallest, "root").select("fingerprint", "root", "component_id"), "fingerprint")


def _digest(text_col: str) -> Column:
    return F.xxhash64(F.col(text_col))


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``id_col``, ``fingerprint`` and ``component_id`` (the smallest id reachable over links) for every row.

    Fingerprints link at two or fewer differing bits. Equal fingerprints are
    compared once, however many texts share them. Texts without words link with
    each other and with any text whose fingerprint is that close to 0. Repeated
    rows stay, null ids are never the smallest of a group with others, and an
    empty table gives no rows.
    """
    return _grouped(docs, id_col, text_col, shingle).select(F.col("id").alias(id_col), "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """Keep one row of each group of near copies, with all its columns.

    The row with the smallest id stays; a row without an id only if none in its
    group has one. Of rows repeated with their id and text, one stays.
    """
    groups = _grouped(docs, id_col, text_col, shingle)
    first = groups.groupBy("root").agg(F.min(F.struct(F.col("id").isNull(), "id", "digest")).alias("first"))
    row = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), _digest(text_col).alias("digest"))
    kept = first.select(F.col("first.id").alias("kept_id"), F.col("first.digest").alias("kept_digest"))
    same = F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("digest") == F.col("kept_digest"))
    return row.join(kept, same, "left_semi").dropDuplicates(["id", "digest"]).select("row.*")
