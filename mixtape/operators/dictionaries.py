"""Id dictionaries derived from the tracks fact table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixtape.functions.indexing import dense_ids


def track_dictionary(tracks: DataFrame, first_by: Sequence[str] = ("playlist_id", "pos")) -> DataFrame:
    """One row per distinct non-null ``track_uri`` with a contiguous ``track_id``.

    ``track_id`` is the zero-based rank of the URI in binary order, so ids
    never depend on file or row order. Names come from the occurrence with the
    lowest ``first_by``, remaining ties from the lowest names (nulls first).
    ``("slice_id", "pid", "pos")`` has the same order as ``("playlist_id",
    "pos")`` and needs no playlist ids. The ``min`` of a struct is a partial aggregate, so a track present
    in a large share of playlists is combined on the map side.
    """
    ids = dense_ids(first_names(tracks, first_by), [F.col("track_uri")], "track_id")
    return ids.select("track_uri", "track_name", "artist_name", "album_name", "track_id")


def first_names(tracks: DataFrame, first_by: Sequence[str] = ("playlist_id", "pos")) -> DataFrame:
    """The names of each non-null ``track_uri`` at its first occurrence, as in :func:`track_dictionary`, without an id."""
    first = F.min(F.struct(*first_by, "track_name", "artist_name", "album_name")).alias("first")
    found = tracks.where(F.col("track_uri").isNotNull()).groupBy("track_uri").agg(first)
    return found.select("track_uri", "first.track_name", "first.artist_name", "first.album_name")


def playlist_dictionary(tracks: DataFrame) -> DataFrame:
    """Every non-empty playlist with its slice, pid and id."""
    return tracks.select("slice_id", "pid", "playlist_id").distinct()


TRACK_DICTIONARY_SQL = """
SELECT track_uri, track_name, artist_name, album_name,
       CAST(dense_rank() OVER (ORDER BY track_uri) - 1 AS BIGINT) AS track_id
FROM (SELECT *, row_number() OVER (
             PARTITION BY track_uri
             ORDER BY playlist_id, pos, track_name NULLS FIRST, artist_name NULLS FIRST,
                      album_name NULLS FIRST) AS k
      FROM tracks WHERE track_uri IS NOT NULL)
WHERE k = 1
"""

PLAYLIST_DICTIONARY_SQL = "SELECT DISTINCT slice_id, pid, playlist_id FROM tracks"
