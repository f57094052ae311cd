"""The collection's statistics report: totals and the most frequent values, from one scan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixtape.functions.ranking import top_k_per_group
from mixtape.functions.titles import normalized_title
from mixtape.functions.uris import NAMESPACE, strip_prefix
from mixtape.session import ensure_checkpoint_dir

TOTALS = (
    "playlists",
    "tracks",
    "unique_tracks",
    "unique_albums",
    "unique_artists",
    "unique_titles",
    "with_descriptions",
    "unique_normalized_titles",
    "avg_length",
)
RANKED = ("titles", "tracks", "artists", "num_edits", "last_modified", "length", "num_followers")


def _value_counts(playlists: DataFrame, namespace: str) -> DataFrame:
    """``kind, value, number``: how often each value of every kind occurs, nulls left out.

    Every playlist gives its own values and those of all its tracks as one
    array, so a single scan and one aggregation, combined before its shuffle,
    serve all totals and lists.
    """

    def values(**columns: Column) -> Column:
        return F.array(*(F.struct(F.lit(kind).alias("kind"), value.cast("string").alias("value")) for kind, value in columns.items()))

    own = values(
        playlist=F.lit(""),
        description=F.when(F.col("description").isNotNull(), F.lit("")),
        name=F.col("name"),
        titles=normalized_title("name"),
        num_edits=F.col("num_edits"),
        last_modified=F.date_from_unix_date(F.floor(F.col("modified_at") / 86400).cast("int")),
        length=F.array_size("tracks"),
        num_followers=F.col("num_followers"),
    )
    of_track = lambda t: values(
        element=F.lit(""),
        track_uri=strip_prefix(t["track_uri"], "track", namespace),
        album_uri=strip_prefix(t["album_uri"], "album", namespace),
        artist_uri=strip_prefix(t["artist_uri"], "artist", namespace),
        tracks=F.concat(t["track_name"], F.lit(" by "), t["artist_name"]),
        artists=t["artist_name"],
    )
    found = F.concat(own, F.coalesce(F.flatten(F.transform("tracks", of_track)), F.array().cast("array<struct<kind:string,value:string>>")))
    rows = playlists.select(F.inline(found)).where(F.col("value").isNotNull())
    return rows.groupBy("kind", "value").agg(F.count("*").alias("number"))


def collection_report(playlists: DataFrame, k: int = 20, namespace: str = NAMESPACE) -> DataFrame:
    """``section, rank, value, number``: the totals in fixed order, and the ``k`` most frequent values of seven kinds.

    Every entry counts, repeats included. Equal numbers are ranked by value.
    The counts are written once to the shared checkpoint folder; totals and
    lists are read from there.
    """
    ensure_checkpoint_dir(playlists.sparkSession)
    counts = _value_counts(playlists, namespace).checkpoint()
    lists = top_k_per_group(counts.where(F.col("kind").isin(*RANKED)), ["kind"], [F.col("number").desc(), F.col("value")], k)

    def total(kind: str, of: Column) -> Column:
        return F.coalesce(F.max(F.when(F.col("kind") == kind, of)), F.lit(0)).cast("double")

    per_kind = counts.groupBy("kind").agg(F.sum("number").alias("rows"), F.count("*").alias("distinct"))
    rows, distinct = F.col("rows"), F.col("distinct")
    sums = per_kind.agg(
        total("playlist", rows).alias("playlists"),
        total("element", rows).alias("tracks"),
        total("track_uri", distinct).alias("unique_tracks"),
        total("album_uri", distinct).alias("unique_albums"),
        total("artist_uri", distinct).alias("unique_artists"),
        total("name", distinct).alias("unique_titles"),
        total("description", rows).alias("with_descriptions"),
        total("titles", distinct).alias("unique_normalized_titles"),
    ).withColumn("avg_length", F.coalesce(F.try_divide("tracks", "playlists"), F.lit(0.0)))
    totals = sums.select(
        F.inline(
            F.array(
                *(
                    F.struct(F.lit("totals").alias("section"), F.lit(i).cast("long").alias("rank"), F.lit(name).alias("value"), F.col(name).alias("number"))
                    for i, name in enumerate(TOTALS, 1)
                )
            )
        )
    )
    return totals.unionByName(lists.select(F.col("kind").alias("section"), "rank", "value", F.col("number").cast("double").alias("number")))


# Reference SQL for DuckDB over a table ``slice_playlists``.
COLLECTION_REPORT_SQL = r"""
WITH p AS (SELECT *, trim(regexp_replace(lower(name), ' +', ' ', 'g'), ' ') AS title FROM slice_playlists),
t AS (SELECT unnest(tracks) AS t FROM slice_playlists),
v AS (
  SELECT 'titles' AS section, title AS value FROM p
  UNION ALL SELECT 'num_edits', CAST(num_edits AS VARCHAR) FROM p
  UNION ALL SELECT 'last_modified', strftime(DATE '1970-01-01' + CAST(modified_at // 86400 AS INTEGER), '%Y-%m-%d') FROM p
  UNION ALL SELECT 'length', CAST(len(tracks) AS VARCHAR) FROM p
  UNION ALL SELECT 'num_followers', CAST(num_followers AS VARCHAR) FROM p
  UNION ALL SELECT 'tracks', t.track_name || ' by ' || t.artist_name FROM t
  UNION ALL SELECT 'artists', t.artist_name FROM t),
c AS (SELECT section, value, count(*) AS number FROM v WHERE value IS NOT NULL GROUP BY ALL),
r AS (SELECT section, row_number() OVER (PARTITION BY section ORDER BY number DESC, value) AS rank, value, number FROM c),
e AS (SELECT count(*) AS tracks, count(DISTINCT replace(t.track_uri, 'spotify:track:', '')) AS unique_tracks,
             count(DISTINCT replace(t.album_uri, 'spotify:album:', '')) AS unique_albums,
             count(DISTINCT replace(t.artist_uri, 'spotify:artist:', '')) AS unique_artists FROM t),
s AS (SELECT count(*) AS playlists, count(DISTINCT name) AS unique_titles, count(description) AS with_descriptions,
             count(DISTINCT title) AS unique_normalized_titles FROM p)
SELECT section, rank, value, CAST(number AS DOUBLE) AS number FROM r WHERE rank <= 20
UNION ALL
SELECT 'totals', rank, value, number FROM (
  SELECT unnest([1, 2, 3, 4, 5, 6, 7, 8, 9]) AS rank,
         unnest(['playlists', 'tracks', 'unique_tracks', 'unique_albums', 'unique_artists', 'unique_titles',
                 'with_descriptions', 'unique_normalized_titles', 'avg_length']) AS value,
         CAST(unnest([playlists, tracks, unique_tracks, unique_albums, unique_artists, unique_titles,
                      with_descriptions, unique_normalized_titles,
                      CASE WHEN playlists > 0 THEN tracks / playlists ELSE 0 END]) AS DOUBLE) AS number
  FROM e, s)
"""
