"""Ingest: playlist entries to the tracks fact table.

One row per track element of every entry, with lineage (``slice_id``,
``pid``), a dense ``playlist_id``, the element's position, stripped URIs and
hash ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixtape.functions.indexing import dense_ids
from mixtape.functions.joins import LIST_BYTES
from mixtape.functions.uris import NAMESPACE, hash_id, strip_prefix
from mixtape.sources.slices import with_fixed_fields, zipped_fields


#: Playlists whose ids are packed into one row differ by less than this in their ``pid``.
PIDS_PER_ROW = 1024


def playlist_identities(entries: DataFrame) -> DataFrame:
    """Distinct ``(slice_id, pid)`` over all entries, empty and null-pid ones included.

    ``track_entries`` is the number of track elements over the identity's
    entries (repeated entries add again; a null array adds 0).
    """
    return entries.groupBy("slice_id", "pid").agg(
        F.sum(F.coalesce(F.array_size(F.col("tracks")["track_uri"]), F.lit(0)).cast("long")).alias("track_entries")
    )


def with_occurrences(playlists: DataFrame) -> DataFrame:
    """The playlists (from :func:`playlist_identities` or with ids) that have occurrences in the fact table."""
    return playlists.where(F.col("pid").isNotNull() & (F.col("track_entries") > 0))


def occurrences(entries: DataFrame, columns: Sequence[str], namespace: str = NAMESPACE) -> DataFrame:
    """The given columns of the fact table, straight from a scan that reads no other track field.

    Serves every count that needs no playlist id; nothing is numbered, joined
    or written.
    """
    found = entries.where(F.col("pid").isNotNull()).select(F.explode(zipped_fields(columns)).alias("t"))
    kinds = {"track_uri": "track", "album_uri": "album", "artist_uri": "artist"}
    return found.select(
        *((strip_prefix(F.col("t")[c], kinds[c], namespace) if c in kinds else F.col("t")[c]).alias(c) for c in columns)
    )


def placed_occurrences(entries: DataFrame, columns: Sequence[str], namespace: str = NAMESPACE) -> DataFrame:
    """``slice_id, pid, pos`` and ``track_uri`` with the given names of every occurrence, straight from the scan."""
    found = entries.where(F.col("pid").isNotNull()).select(
        "slice_id", "pid", F.posexplode(zipped_fields(["track_uri", *columns])).alias("pos", "t")
    )
    uri = strip_prefix(F.col("t")["track_uri"], "track", namespace).alias("track_uri")
    return found.select("slice_id", "pid", "pos", uri, *(F.col("t")[c].alias(c) for c in columns))


def playlist_tracks(entries: DataFrame, playlists: DataFrame, namespace: str = NAMESPACE) -> DataFrame:
    """``playlist_id`` and ``track_uri`` of every occurrence; only the URIs are read.

    ``playlists`` gives the id of each ``(slice_id, pid)``, and is brought to the entries.
    """
    uris = entries.where(F.col("pid").isNotNull()).select("slice_id", "pid", F.col("tracks")["track_uri"].alias("uris"))
    return with_playlist_ids(uris, playlists).select("playlist_id", F.explode("uris").alias("uri")).select(
        "playlist_id", strip_prefix("uri", "track", namespace).alias("track_uri")
    )


def assign_playlist_ids(entries: DataFrame) -> DataFrame:
    """Dense zero-based ``playlist_id`` by ``slice_id`` (binary order), then pid, nulls first.

    Every identity gets an id, including empty playlists and the null-pid
    entries of a file, so ids used by them leave gaps in the fact table.
    Returns ``slice_id, pid, playlist_id, track_entries``.
    """
    ids = dense_ids(
        playlist_identities(entries),
        [F.col("slice_id").asc(), F.col("pid").asc_nulls_first()],
        "playlist_id",
    )
    return ids.select("slice_id", "pid", "playlist_id", "track_entries")


def explode_tracks(playlists: DataFrame, namespace: str = NAMESPACE) -> DataFrame:
    """One row per track element with its index ``pos``; null or empty arrays give none.

    Each URI loses every occurrence of its kind's prefix; names are unchanged.
    """
    t = F.col("t")
    return playlists.select(
        "slice_id", "pid", "playlist_id", F.posexplode("tracks").alias("pos", "t")
    ).select(
        "slice_id",
        "pid",
        "playlist_id",
        F.col("pos").cast("int").alias("pos"),
        strip_prefix(t["track_uri"], "track", namespace).alias("track_uri"),
        t["artist_name"].alias("artist_name"),
        t["track_name"].alias("track_name"),
        t["album_name"].alias("album_name"),
        strip_prefix(t["album_uri"], "album", namespace).alias("album_uri"),
        strip_prefix(t["artist_uri"], "artist", namespace).alias("artist_uri"),
    )


def add_hash_ids(tracks: DataFrame) -> DataFrame:
    """Append ``track_id_int``, ``album_id_int`` and ``artist_id_int``."""
    return tracks.select(
        "*",
        hash_id("track_uri").alias("track_id_int"),
        hash_id("album_uri").alias("album_id_int"),
        hash_id("artist_uri").alias("artist_id_int"),
    )


def with_playlist_ids(entries: DataFrame, ids: DataFrame) -> DataFrame:
    """Entries of the playlists in ``ids`` (``slice_id, pid, playlist_id``, each pair once) with their ``playlist_id``.

    An entry is hundreds of times as large as its id, so the ids travel to the
    entries: packed by slice and range of pids they take 12 bytes each, and are
    broadcast as long as they fit in ``LIST_BYTES``. More ids than that are
    joined by a shuffle of the entries.
    """
    ids = ids.where(F.col("pid").isNotNull()).select("slice_id", "pid", "playlist_id")
    row = F.floor(F.col("pid") / PIDS_PER_ROW).alias("pid_row")
    rows, playlists = ids.groupBy("slice_id", row).agg(F.count("*").alias("n")).agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    if 200 * rows + 12 * playlists > LIST_BYTES:
        return entries.join(ids, ["slice_id", "pid"])
    packed = ids.groupBy("slice_id", row).agg(F.collect_list(F.struct("pid", "playlist_id")).alias("p"))
    packed = packed.select("slice_id", "pid_row", F.col("p")["pid"].alias("pids"), F.col("p")["playlist_id"].alias("playlist_ids"))
    met = entries.select("*", row).join(F.broadcast(packed), ["slice_id", "pid_row"]).where(F.array_contains("pids", F.col("pid")))
    found = F.get("playlist_ids", (F.array_position("pids", F.col("pid")) - 1).cast("int"))
    return met.select(*entries.columns, found.alias("playlist_id"))


def flatten_tracks(
    entries: DataFrame, with_hashes: bool = True, namespace: str = NAMESPACE, ids: DataFrame | None = None
) -> DataFrame:
    """Entries ``(slice_id, pid, tracks)`` to the tracks fact table.

    Ids are assigned over the distinct identities only (a two-column scan),
    then brought to the entries before the explode. Null-pid entries are
    dropped, and entries sharing ``(slice_id, pid)`` become one playlist.
    ``ids`` gives ids that were assigned before.
    """
    ids = assign_playlist_ids(entries) if ids is None else ids
    joined = with_playlist_ids(with_fixed_fields(entries).where(F.col("pid").isNotNull()), ids)
    flat = explode_tracks(joined, namespace)
    return add_hash_ids(flat) if with_hashes else flat


# Reference SQL for DuckDB over a table ``slice_playlists``: the tracks fact
# table without hash columns, with playlist ids as a global dense rank.
TRACKS_SQL = """
SELECT slice_id, pid, playlist_id, CAST(pos - 1 AS INTEGER) AS pos,
       replace(t.track_uri, 'spotify:track:', '') AS track_uri,
       t.artist_name AS artist_name, t.track_name AS track_name, t.album_name AS album_name,
       replace(t.album_uri, 'spotify:album:', '') AS album_uri,
       replace(t.artist_uri, 'spotify:artist:', '') AS artist_uri
FROM (
  SELECT e.slice_file AS slice_id, e.pid, i.playlist_id,
         unnest(e.tracks) AS t, generate_subscripts(e.tracks, 1) AS pos
  FROM slice_playlists e
  JOIN (SELECT slice_file, pid,
               CAST(dense_rank() OVER (ORDER BY slice_file, pid ASC NULLS FIRST) - 1 AS BIGINT) AS playlist_id
        FROM (SELECT DISTINCT slice_file, pid FROM slice_playlists)) i
    ON e.slice_file = i.slice_file AND e.pid = i.pid
)
"""

ASSIGN_PLAYLIST_IDS_SQL = """
SELECT slice_file AS slice_id, pid,
       CAST(dense_rank() OVER (ORDER BY slice_file, pid ASC NULLS FIRST) - 1 AS BIGINT) AS playlist_id,
       CAST(sum(coalesce(len(tracks), 0)) AS BIGINT) AS track_entries
FROM slice_playlists GROUP BY slice_file, pid
"""


def with_tracks(sql: str) -> str:
    """Prefix a query over ``tracks`` with the fact table as a common table expression."""
    return f"WITH tracks AS ({TRACKS_SQL})\n{sql}"
