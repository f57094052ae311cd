"""Popularity counts, headline totals and the summary document.

All counts are map-side combined aggregates, so a track or artist that holds
a large share of the occurrences costs no more than any other key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixtape.functions.ranking import artist_count_order, track_count_order, top_k


def track_counts(tracks: DataFrame) -> DataFrame:
    """Occurrences per exact ``(track_uri, track_name, artist_name)``; any null key is left out."""
    keys = ["track_uri", "track_name", "artist_name"]
    return tracks.dropna(subset=keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def artist_counts(tracks: DataFrame) -> DataFrame:
    """Occurrences per artist name; namesakes with different URIs merge."""
    return (
        tracks.where(F.col("artist_name").isNotNull())
        .groupBy("artist_name")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def playlist_sizes(tracks: DataFrame) -> DataFrame:
    """Occurrences per non-empty playlist, repeats and null-named tracks included."""
    return tracks.groupBy("playlist_id").agg(F.count(F.lit(1)).alias("track_count"))


def _one_row(spark: SparkSession) -> DataFrame:
    return spark.range(1).select()


def mean_one_decimal(total: str, n: str) -> F.Column:
    """``total / n`` to one decimal with exact halves rounded up, in integer arithmetic; null when n is 0."""
    return F.when(
        F.col(n) > 0, F.expr(f"(20 * {total} + {n}) div (2 * {n})").cast("double") / 10.0
    )


def summary_totals(track_counts_df: DataFrame, artist_counts_df: DataFrame, sizes: DataFrame) -> DataFrame:
    """One row: rows of the three count tables and the mean playlist size to one decimal."""
    spark = track_counts_df.sparkSession
    size_agg = sizes.agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("track_count"), F.lit(0)).alias("total")
    )
    return (
        _one_row(spark)
        .select(
            track_counts_df.select(F.count(F.lit(1))).scalar().alias("total_tracks"),
            artist_counts_df.select(F.count(F.lit(1))).scalar().alias("total_artists"),
            size_agg.select("n").scalar().alias("total_playlists"),
            size_agg.select("total").scalar().alias("_total"),
        )
        .select(
            "total_tracks",
            "total_artists",
            "total_playlists",
            mean_one_decimal("_total", "total_playlists").alias("avg_playlist_size"),
        )
    )


def ranked_top_tracks(track_counts_df: DataFrame, n: int) -> DataFrame:
    """``rank, track_uri, track_name, artist_name, count`` for the first n tracks."""
    return top_k(track_counts_df, track_count_order(), n).select(
        "rank", "track_uri", "track_name", "artist_name", "count"
    )


def ranked_top_artists(artist_counts_df: DataFrame, n: int) -> DataFrame:
    """``rank, artist_name, count`` for the first n artist names."""
    return top_k(artist_counts_df, artist_count_order(), n).select("rank", "artist_name", "count")


def top_tracks_array(ranked: DataFrame) -> F.Column:
    """Scalar subquery: the ranked track rows as an array of structs ordered by rank."""
    return ranked.select(
        F.coalesce(
            F.array_sort(F.collect_list(F.struct("rank", "track_name", "artist_name", "count"))),
            F.array().cast("array<struct<rank:bigint,track_name:string,artist_name:string,count:bigint>>"),
        )
    ).scalar()


def top_artists_array(ranked: DataFrame) -> F.Column:
    """Scalar subquery: the ranked artist rows as an array of structs ordered by rank."""
    return ranked.select(
        F.coalesce(
            F.array_sort(F.collect_list(F.struct("rank", "artist_name", "count"))),
            F.array().cast("array<struct<rank:bigint,artist_name:string,count:bigint>>"),
        )
    ).scalar()


def dataset_summary(
    track_counts_df: DataFrame, artist_counts_df: DataFrame, sizes: DataFrame, top_n: int = 10
) -> DataFrame:
    """The summary document: headline totals plus the top-N tracks and artists."""
    if top_n < 1:
        raise ValueError("top_n must be at least 1")
    totals = summary_totals(track_counts_df, artist_counts_df, sizes)
    return totals.select(
        "*",
        top_tracks_array(ranked_top_tracks(track_counts_df, top_n)).alias("top_tracks"),
        top_artists_array(ranked_top_artists(artist_counts_df, top_n)).alias("top_artists"),
    )


def catalog_totals(entries: DataFrame, tracks: DataFrame, sizes: DataFrame) -> DataFrame:
    """Exact size and distinct-value totals of the collection, in one row.

    ``tracks`` needs the URI columns and ``artist_name`` of every occurrence,
    ``sizes`` one ``track_count`` for every playlist with occurrences.
    """
    spark = tracks.sparkSession
    entry_agg = entries.agg(
        F.count(F.lit(1)).alias("entries"), F.count_distinct("slice_id").alias("slice_files")
    )
    track_agg = tracks.agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count_distinct("track_uri").alias("tracks"),
        F.count_distinct("album_uri").alias("albums"),
        F.count_distinct("artist_uri").alias("artist_uris"),
        F.count_distinct("artist_name").alias("artist_names"),
    )
    playlists = sizes.select(F.count(F.lit(1))).scalar()
    return _one_row(spark).select(
        entry_agg.select("entries").scalar().alias("entries"),
        entry_agg.select("slice_files").scalar().alias("slice_files"),
        playlists.alias("playlists"),
        track_agg.select("occurrences").scalar().alias("occurrences"),
        track_agg.select("tracks").scalar().alias("tracks"),
        track_agg.select("albums").scalar().alias("albums"),
        track_agg.select("artist_uris").scalar().alias("artist_uris"),
        track_agg.select("artist_names").scalar().alias("artist_names"),
        sizes.select(F.coalesce(F.max("track_count"), F.lit(0)).cast("long")).scalar().alias("max_playlist_size"),
    )


def interaction_shape(playlist_dict: DataFrame, track_dict: DataFrame, edges: DataFrame) -> DataFrame:
    """Matrix shape ``(max playlist_id + 1, max track_id + 1)`` and non-zero count; all 0 when empty."""
    spark = edges.sparkSession
    return _one_row(spark).select(
        playlist_dict.select(F.coalesce(F.max("playlist_id") + 1, F.lit(0)).cast("long")).scalar().alias("n_playlists"),
        track_dict.select(F.coalesce(F.max("track_id") + 1, F.lit(0)).cast("long")).scalar().alias("n_tracks"),
        edges.select(F.count(F.lit(1))).scalar().alias("nonzeros"),
    )


# Reference SQL over the fact table ``tracks`` (see ingest.with_tracks).
TRACK_COUNTS_SQL = """
SELECT track_uri, track_name, artist_name, count(*) AS count FROM tracks
WHERE track_uri IS NOT NULL AND track_name IS NOT NULL AND artist_name IS NOT NULL
GROUP BY ALL
"""

ARTIST_COUNTS_SQL = """
SELECT artist_name, count(*) AS count FROM tracks WHERE artist_name IS NOT NULL GROUP BY ALL
"""

PLAYLIST_SIZES_SQL = "SELECT playlist_id, count(*) AS track_count FROM tracks GROUP BY ALL"

SUMMARY_TOTALS_SQL = f"""
WITH tc AS ({TRACK_COUNTS_SQL}), ac AS ({ARTIST_COUNTS_SQL}), ps AS ({PLAYLIST_SIZES_SQL}),
agg AS (SELECT count(*) AS n, coalesce(sum(track_count), 0) AS total FROM ps)
SELECT (SELECT count(*) FROM tc) AS total_tracks, (SELECT count(*) FROM ac) AS total_artists,
       n AS total_playlists,
       CASE WHEN n > 0 THEN CAST((20 * total + n) // (2 * n) AS DOUBLE) / 10 END AS avg_playlist_size
FROM agg
"""

DATASET_SUMMARY_SQL = f"""
WITH tc AS ({TRACK_COUNTS_SQL}), ac AS ({ARTIST_COUNTS_SQL}),
tt AS (SELECT row_number() OVER (ORDER BY count DESC, track_uri, track_name, artist_name) AS rank, * FROM tc),
ta AS (SELECT row_number() OVER (ORDER BY count DESC, artist_name) AS rank, * FROM ac),
totals AS ({SUMMARY_TOTALS_SQL})
SELECT totals.*,
  coalesce((SELECT list({{'rank': rank, 'track_name': track_name, 'artist_name': artist_name, 'count': count}} ORDER BY rank)
            FROM tt WHERE rank <= 10), []) AS top_tracks,
  coalesce((SELECT list({{'rank': rank, 'artist_name': artist_name, 'count': count}} ORDER BY rank)
            FROM ta WHERE rank <= 10), []) AS top_artists
FROM totals
"""

CATALOG_TOTALS_SQL = f"""
WITH ps AS ({PLAYLIST_SIZES_SQL})
SELECT (SELECT count(*) FROM slice_playlists) AS entries,
       (SELECT count(DISTINCT slice_file) FROM slice_playlists) AS slice_files,
       (SELECT count(DISTINCT playlist_id) FROM tracks) AS playlists,
       count(*) AS occurrences, count(DISTINCT track_uri) AS tracks, count(DISTINCT album_uri) AS albums,
       count(DISTINCT artist_uri) AS artist_uris, count(DISTINCT artist_name) AS artist_names,
       (SELECT coalesce(max(track_count), 0) FROM ps) AS max_playlist_size
FROM tracks
"""
