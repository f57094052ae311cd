"""The binary playlist-by-track interaction table (a bipartite edge list)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixtape.functions.joins import key_list


def interaction_edges(tracks: DataFrame, track_dict: DataFrame) -> DataFrame:
    """One row ``(playlist_id, track_id, value=1.0f)`` per distinct playlist and track.

    URIs become ids before repeats are removed, so that shuffle carries two
    numbers a row. Occurrences with a null URI have no edge. The ids are
    broadcast as long as they are a short list; a longer one is left to Spark's
    adaptive planner, which splits skewed URI partitions.
    """
    held = tracks.where(F.col("track_uri").isNotNull()).select("playlist_id", "track_uri")
    pairs = held.join(key_list(track_dict.select("track_uri", "track_id")), "track_uri").select("playlist_id", "track_id").distinct()
    return pairs.select("playlist_id", "track_id", F.lit(1.0).cast("float").alias("value"))


INTERACTION_EDGES_SQL = """
SELECT DISTINCT t.playlist_id, d.track_id, CAST(1.0 AS FLOAT) AS value
FROM tracks t JOIN track_dictionary d ON t.track_uri = d.track_uri
"""
