"""Approximate statistics with stated error bounds.

* Distinct counts use HyperLogLog++ (``approx_count_distinct``).
* Heavy hitters use Misra-Gries summaries, one per partition, merged as
  mergeable summaries: each estimate undercounts by at most ``N / (k + 1)``
  for ``k`` counters, whatever the number of partitions.
* Quantiles use Spark's ``percentile_approx`` (Greenwald-Khanna style), whose
  rank error is at most ``n / accuracy``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixtape.functions.ranking import top_k
from mixtape.session import ship_by_value

ship_by_value(__name__)


def approx_distinct_totals(entries: DataFrame, tracks: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Estimated distinct tracks, albums, artist names and playlists (non-null pid)."""
    spark = tracks.sparkSession
    t = tracks.agg(
        F.approx_count_distinct("track_uri", rsd).cast("double").alias("tracks"),
        F.approx_count_distinct("album_uri", rsd).cast("double").alias("albums"),
        F.approx_count_distinct("artist_name", rsd).cast("double").alias("artist_names"),
    )
    p = entries.where(F.col("pid").isNotNull()).agg(
        F.approx_count_distinct(F.struct("slice_id", "pid"), rsd).cast("double").alias("playlists")
    )
    return spark.range(1).select(
        t.select("tracks").scalar().alias("tracks"),
        t.select("albums").scalar().alias("albums"),
        t.select("artist_names").scalar().alias("artist_names"),
        p.select("playlists").scalar().alias("playlists"),
    )


def _misra_gries(k: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: pd.Series | None = None
        n = 0
        for batch in batches:
            vc = batch["item"].value_counts()
            n += int(len(batch))
            counts = vc if counts is None else counts.add(vc, fill_value=0)
            if len(counts) > 4 * k:
                counts = _shrink(counts, k)
        if counts is None:
            return
        counts = _shrink(counts, k)
        yield pd.DataFrame({"item": counts.index.astype(str), "count": counts.values.astype("int64"), "n": n})

    return summarise


def _shrink(counts: pd.Series, k: int) -> pd.Series:
    """Keep a Misra-Gries summary of ``k`` counters: subtract the (k+1)-th largest count."""
    if len(counts) <= k:
        return counts
    top = counts.nlargest(k + 1)
    cut = top.iloc[-1]
    kept = top.iloc[:-1] - cut
    return kept[kept > 0]


def heavy_hitters(items: DataFrame, col: str, k: int = 2000) -> DataFrame:
    """``(item, est_count)`` with ``c - N/(k+1) <= est_count <= c`` for every kept item.

    Each partition is summarised to at most ``k`` counters inside its task;
    the summaries are summed per item by Spark and cut once more to ``k``
    counters, which keeps the same bound over the whole input.
    """
    partial = items.select(F.col(col).alias("item")).where(F.col("item").isNotNull()).mapInPandas(
        _misra_gries(k), "item string, count long, n long"
    )
    merged = partial.groupBy("item").agg(F.sum("count").alias("count"))
    ranked = top_k(merged, [F.col("count").desc(), F.col("item")], k + 1, "_r")
    cut = ranked.where(F.col("_r") == k + 1).select("count").scalar()
    return ranked.where(F.col("_r") <= k).select(
        "item", (F.col("count") - F.coalesce(cut, F.lit(0))).alias("est_count")
    ).where(F.col("est_count") > 0)


def approx_top_tracks(tracks: DataFrame, n: int = 20, k: int = 2000) -> DataFrame:
    """The ``n`` most frequent track URIs by a heavy-hitter sketch: ``(rank, track_uri, est_count)``."""
    hh = heavy_hitters(tracks, "track_uri", k)
    return top_k(hh, [F.col("est_count").desc(), F.col("item")], n).select(
        "rank", F.col("item").alias("track_uri"), F.col("est_count").cast("double").alias("est_count")
    )


def approx_size_quantiles(sizes: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """``(quantile, track_count)`` for each requested quantile of playlist sizes; no rows when empty."""
    q = sizes.agg(F.percentile_approx("track_count", list(quantiles), accuracy).alias("v"))
    return (
        q.select(F.posexplode("v").alias("i", "track_count"))
        .select(F.element_at(F.array(*[F.lit(float(x)) for x in quantiles]), F.col("i") + 1).alias("quantile"), F.col("track_count").cast("long"))
        .where(F.col("track_count").isNotNull())
    )
