"""Ranked lists, name search and paging over the stored tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mixtape.functions.indexing import with_row_index, with_running_total
from mixtape.functions.ranking import artist_count_order, top_k, track_count_order
from mixtape.operators.ingest import flatten_tracks


def top_tracks(track_counts_df: DataFrame, limit: int = 20) -> DataFrame:
    """The ``limit`` most frequent track spellings; tied counts get distinct ranks."""
    return top_k(track_counts_df, track_count_order(), limit).select(
        "rank", "track_uri", "track_name", "artist_name", "count"
    )


def top_artists(artist_counts_df: DataFrame, limit: int = 20) -> DataFrame:
    """The ``limit`` most frequent artist names."""
    return top_k(artist_counts_df, artist_count_order(), limit).select("rank", "artist_name", "count")


def default_seeds(track_counts_df: DataFrame, n: int = 3) -> DataFrame:
    """The URIs of the ``n`` most frequent track rows, used when a user picks no seeds."""
    return top_k(track_counts_df, track_count_order(), n).select("rank", "track_uri")


def name_matches(name: Column, q: Column) -> Column:
    """Literal substring match after full Unicode upper-casing of both sides."""
    return F.upper(name).contains(F.upper(q))


def search_tracks(track_counts_df: DataFrame, q: str, limit: int = 8) -> DataFrame:
    """Counted tracks whose name contains ``q`` (ignoring case), most frequent first.

    ``%``, ``_`` and ``.`` are ordinary characters; null names never match;
    ``STRASSE`` finds ``Straße``.
    """
    if q is None or q == "":
        raise ValueError("q must be a non-empty string")
    hits = track_counts_df.where(name_matches(F.col("track_name"), F.lit(q)))
    return top_k(hits, track_count_order(), limit).select("rank", "track_uri", "track_name", "artist_name", "count")


def share_of_leader(ranked: DataFrame, group: list[str] | None = None) -> Column:
    """``count`` divided by the count at rank 1 of the same list; 0 when that count is 0."""
    w = Window.partitionBy(*group) if group else Window.partitionBy()
    leader = F.max(F.when(F.col("rank") == 1, F.col("count"))).over(w)
    return F.coalesce(F.try_divide(F.col("count").cast("double"), leader.cast("double")), F.lit(0.0))


def top_lists_with_share(track_counts_df: DataFrame, artist_counts_df: DataFrame, limit: int = 20) -> DataFrame:
    """Both top lists in one frame with each entry's share of its list leader."""
    tracks = top_tracks(track_counts_df, limit).select(
        F.lit("tracks").alias("list"), "rank", F.col("track_name").alias("name"), "count"
    )
    artists = top_artists(artist_counts_df, limit).select(
        F.lit("artists").alias("list"), "rank", F.col("artist_name").alias("name"), "count"
    )
    both = tracks.unionByName(artists)
    return both.select("list", "rank", "name", "count", share_of_leader(both, ["list"]).alias("share"))


# Stable order of the tracks table for paging.
PAGE_ORDER = ("playlist_id", "pos", "track_uri", "track_name", "artist_name", "album_name")
PAGE_COLUMNS = ("playlist_id", "pos", "track_uri", "track_name", "artist_name", "album_name")


def index_tracks(tracks: DataFrame) -> DataFrame:
    """The tracks table with ``row_index`` 0..n-1 in page order, computed without a single-task sort."""
    return with_row_index(
        tracks.select(*PAGE_COLUMNS), [F.col(c).asc_nulls_first() for c in PAGE_ORDER], "row_index"
    )


def page_tracks(tracks: DataFrame, page: int = 0, size: int = 50, indexed: DataFrame | None = None) -> DataFrame:
    """One zero-based page of the tracks table in a stable order, with the total row count.

    A page past the end has no rows. Rows are numbered once over the whole
    table, so a deep page is a range filter, not an offset scan.
    """
    if page < 0:
        raise ValueError("page must be at least 0")
    if size < 1:
        raise ValueError("size must be at least 1")
    idx = indexed if indexed is not None else index_tracks(tracks)
    return _page_of(idx, page, size, tracks.select(F.count(F.lit(1))).scalar())


def page_of_entries(entries: DataFrame, playlists: DataFrame, page: int = 0, size: int = 50) -> DataFrame:
    """The same page as :func:`page_tracks`, without building the tracks table; see :func:`page_rows`."""
    if page < 0 or size < 1:
        raise ValueError("page must be at least 0 and size at least 1")
    ranges = entries.sparkSession.createDataFrame([(page * size, (page + 1) * size)], "start long, stop long")
    total = playlists.select(F.coalesce(F.sum("track_entries"), F.lit(0))).scalar()
    return _page_of(page_rows(entries, playlists, ranges), page, size, total)


def _page_of(indexed: DataFrame, page: int, size: int, total: Column) -> DataFrame:
    start = page * size
    return indexed.where((F.col("row_index") >= start) & (F.col("row_index") < start + size)).select(
        (F.col("row_index") - start + 1).alias("row"),
        *PAGE_COLUMNS,
        total.alias("total"),
        F.lit(page).alias("page"),
        F.lit(size).alias("size"),
    )


# Rows of one bucket when wanted ranges are matched with playlists.
BUCKET_ROWS = 256


def page_rows(entries: DataFrame, playlists: DataFrame, ranges: DataFrame) -> DataFrame:
    """Rows of the tracks table, in page order with ``row_index``, of all playlists that reach into the wanted ranges.

    ``playlists`` has the ``track_entries`` of every playlist, and ``ranges`` the
    ``start`` and ``stop`` (exclusive) of each range. Running totals of the
    playlists' sizes say where each begins, so only the tracks of playlists on a
    wanted page are read apart, sorted and numbered, however deep it lies.
    """
    placed = with_running_total(playlists, ["playlist_id"], "track_entries", "first_row")
    buckets = lambda first, last: F.explode(F.sequence(F.floor(first / BUCKET_ROWS), F.floor(last / BUCKET_ROWS))).alias("bucket")
    wanted = ranges.where("stop > start").select(buckets(F.col("start"), F.col("stop") - 1)).distinct()
    reach = placed.select("slice_id", "pid", "playlist_id", "first_row", buckets(F.col("first_row"), F.col("first_row") + F.col("track_entries") - 1))
    chosen = reach.join(wanted, "bucket", "left_semi").drop("bucket").distinct()
    rows = flatten_tracks(entries, with_hashes=False, ids=chosen).join(chosen.select("playlist_id", "first_row"), "playlist_id")
    within = Window.partitionBy("playlist_id").orderBy(*(F.col(c).asc_nulls_first() for c in PAGE_ORDER[1:]))
    return rows.select(*PAGE_COLUMNS, (F.col("first_row") + F.row_number().over(within) - 1).alias("row_index"))


def page_tracks_after(tracks: DataFrame, after: tuple[int, int] | None = None, size: int = 50) -> DataFrame:
    """The first ``size`` rows (page order) whose ``(playlist_id, pos)`` is after ``after``.

    Keyset paging: the filter is pushed into the scan and each task keeps at
    most ``size`` rows, however deep the position.
    """
    if size < 1:
        raise ValueError("size must be at least 1")
    rows = tracks.select(*PAGE_COLUMNS)
    if after is not None:
        a_pl, a_pos = after
        rows = rows.where(
            (F.col("playlist_id") > a_pl) | ((F.col("playlist_id") == a_pl) & (F.col("pos") > a_pos))
        )
    order = [F.col(c).asc_nulls_first() for c in PAGE_ORDER]
    return top_k(rows, order, size, "row").select("row", *PAGE_COLUMNS)


TOP_TRACKS_SQL = """
SELECT * FROM (SELECT row_number() OVER (ORDER BY count DESC, track_uri, track_name, artist_name) AS rank,
                      track_uri, track_name, artist_name, count FROM track_counts) WHERE rank <= {limit}
"""

TOP_ARTISTS_SQL = """
SELECT * FROM (SELECT row_number() OVER (ORDER BY count DESC, artist_name) AS rank, artist_name, count
               FROM artist_counts) WHERE rank <= {limit}
"""

DEFAULT_SEEDS_SQL = """
SELECT rank, track_uri FROM (SELECT row_number() OVER (ORDER BY count DESC, track_uri, track_name, artist_name) AS rank,
                                    track_uri FROM track_counts) WHERE rank <= 3
"""

# DuckDB upper-cases ß to ẞ where Java gives SS; the replace aligns the two.
SEARCH_TRACKS_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY count DESC, track_uri, track_name, artist_name) AS rank,
         track_uri, track_name, artist_name, count
  FROM track_counts
  WHERE contains(replace(upper(track_name), 'ẞ', 'SS'), replace(upper({q}), 'ẞ', 'SS')))
WHERE rank <= {limit}
"""

SHARE_OF_LEADER_SQL = f"""
WITH l AS (
  SELECT 'tracks' AS list, rank, track_name AS name, count FROM ({TOP_TRACKS_SQL.format(limit=20)})
  UNION ALL
  SELECT 'artists' AS list, rank, artist_name AS name, count FROM ({TOP_ARTISTS_SQL.format(limit=20)}))
SELECT list, rank, name, count,
       coalesce(CAST(count AS DOUBLE) / nullif(max(CASE WHEN rank = 1 THEN count END) OVER (PARTITION BY list), 0), 0.0) AS share
FROM l
"""

PAGE_TRACKS_SQL = """
SELECT row, playlist_id, pos, track_uri, track_name, artist_name, album_name, total,
       CAST({page} AS INTEGER) AS page, CAST({size} AS INTEGER) AS size
FROM (SELECT row_number() OVER (ORDER BY playlist_id NULLS FIRST, pos NULLS FIRST, track_uri NULLS FIRST,
                                track_name NULLS FIRST, artist_name NULLS FIRST, album_name NULLS FIRST)
             - {page} * {size} AS row, *, count(*) OVER () AS total FROM tracks)
WHERE row BETWEEN 1 AND {size}
"""

PAGE_TRACKS_AFTER_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY playlist_id NULLS FIRST, pos NULLS FIRST, track_uri NULLS FIRST,
                            track_name NULLS FIRST, artist_name NULLS FIRST, album_name NULLS FIRST) AS row,
         playlist_id, pos, track_uri, track_name, artist_name, album_name
  FROM tracks WHERE playlist_id > {pl} OR (playlist_id = {pl} AND pos > {pos}))
WHERE row <= {size}
"""
