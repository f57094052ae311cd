"""Total orders and bounded top-k helpers.

Ties are common in popularity data, so every ranked list here carries a total
order: the measure first, then the natural keys. Global cuts keep k rows per
task before they meet; cuts per group use
``row_number`` with a literal bound, which Spark turns into a partial
per-partition limit before any shuffle, so a group never holds more than k
rows past the map side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def track_count_order() -> list[Column]:
    """Ranking of the (track_uri, track_name, artist_name) count table."""
    return [F.col("count").desc(), F.col("track_uri"), F.col("track_name"), F.col("artist_name")]


def artist_count_order() -> list[Column]:
    """Ranking of the artist-name count table."""
    return [F.col("count").desc(), F.col("artist_name")]


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order``, numbered 1..k in ``rank_col``."""
    if k < 1:
        raise ValueError("k must be at least 1")
    return df.orderBy(*order).limit(k).withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("long"))


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
    limit_col: str | None = None,
) -> DataFrame:
    """The first ``k`` rows of each group, numbered from 1.

    ``k`` is a literal upper bound, which lets Spark cut each group to ``k``
    rows on the map side. With ``limit_col`` each group is further cut to its
    own limit (which must not exceed ``k``).
    """
    w = Window.partitionBy(*group).orderBy(*order)
    out = df.withColumn(rank_col, F.row_number().over(w).cast("long")).where(F.col(rank_col) <= k)
    if limit_col is not None:
        out = out.where(F.col(rank_col) <= F.col(limit_col))
    return out


def renumber(df: DataFrame, group: Sequence[str], order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Re-number rows 1.. within each (already small) group after rows were removed."""
    w = Window.partitionBy(*group).orderBy(*order) if group else Window.orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("long"))
