"""Connected components of a large sparse graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixtape.session import ensure_checkpoint_dir


def connected_components(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node with a link to another.

    ``links`` has two columns of node numbers; direction, repeats and links of
    a node to itself don't matter. Each round hangs the larger neighbours of
    every node on its smallest one, then the smaller ones (alternating stars),
    so the number of rounds grows with the logarithm of the longest chain. A
    node's neighbours are only aggregated and joined, never gathered. Every
    round is checkpointed in the shared folder.
    """
    ensure_checkpoint_dir(links.sparkSession)
    a, b = links.columns
    high, low = F.greatest(a, b).alias("high"), F.least(a, b).alias("low")
    edges = links.select(high, low).where("high > low").distinct().checkpoint()
    before = None
    for _ in range(max_rounds):
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
            )
        before = state
        both = edges.union(edges.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least(F.min("other"), "node").alias("least"))
        larger = both.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()
        least = larger.groupBy("high").agg(F.min("low").alias("least"))
        smaller = larger.join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
        edges = smaller.union(least).where("high > low").distinct().checkpoint()
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
