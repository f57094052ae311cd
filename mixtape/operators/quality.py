"""Data-quality reports over landed slices, run before or beside ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mixtape.functions.uris import NAMESPACE, uri_prefix

# Failed keys up to which their pids are sent to every task, at four bytes each.
FEW_FAILED = 2_000_000

ENTRY_CHECKS = ("null_pid", "null_tracks", "empty_tracks", "count_mismatch", "exact_repeat", "pid_conflict")


def _entry_flags(playlists: DataFrame) -> DataFrame:
    n = F.size("tracks")
    return playlists.select(
        "slice_file",
        "pid",
        F.col("pid").isNull().alias("null_pid"),
        F.col("tracks").isNull().alias("null_tracks"),
        (F.col("tracks").isNotNull() & (n == 0)).alias("empty_tracks"),
        (F.col("tracks").isNotNull() & (F.col("num_tracks").isNull() | (F.col("num_tracks") != n))).alias(
            "count_mismatch"
        ),
    )


def slice_entry_checks(playlists: DataFrame) -> DataFrame:
    """``(slice_file, pid, check, entries)`` for every check failed by some entry of that file and pid.

    ``exact_repeat`` counts every copy of an entry that appears more than once;
    ``pid_conflict`` counts the entries of a (file, pid) that holds more than
    one distinct entry. Entries are compared by a digest of all their columns, so
    the long track lists are never shuffled.
    """
    flags = _entry_flags(playlists)
    simple = flags.groupBy("slice_file", "pid").agg(
        *[F.count(F.when(F.col(c), 1)).alias(c) for c in ENTRY_CHECKS[:4]]
    )
    entry = F.sha2(F.to_json(F.struct(*playlists.columns), {"ignoreNullFields": "false"}), 256)
    variants = playlists.select("slice_file", "pid", entry.alias("entry")).groupBy("slice_file", "pid", "entry").agg(F.count(F.lit(1)).alias("copies"))
    per_key = variants.groupBy("slice_file", "pid").agg(
        F.sum(F.when(F.col("copies") >= 2, F.col("copies")).otherwise(0)).alias("exact_repeat"),
        F.when(F.col("pid").isNotNull() & (F.count(F.lit(1)) >= 2), F.sum("copies")).otherwise(0).alias("pid_conflict"),
    )
    # Both sides have exactly the (slice_file, pid) keys of the input; the
    # null-safe join keeps the null-pid key as one row.
    both = simple.join(
        per_key.withColumnsRenamed({"slice_file": "_f", "pid": "_p"}),
        (F.col("slice_file") == F.col("_f")) & F.col("pid").eqNullSafe(F.col("_p")),
    )
    stacked = both.select(
        "slice_file",
        "pid",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("check"), F.coalesce(F.col(c), F.lit(0)).cast("long").alias("entries")) for c in ENTRY_CHECKS])
        ).alias("c"),
    ).select("slice_file", "pid", "c.check", "c.entries")
    return stacked.where(F.col("entries") > 0)


def quarantine_entries(playlists: DataFrame, checks: DataFrame) -> DataFrame:
    """The entries of every (slice_file, pid) with a failed check, with the list of checks.

    Unless very many failed, sound entries are left out where they are read, and
    only the others are shuffled. ``checks`` is read more than once.
    """
    failed = checks.groupBy("slice_file", "pid").agg(F.sort_array(F.collect_set("check")).alias("checks"))
    suspects = playlists
    if checks.count() <= FEW_FAILED:
        pids = checks.groupBy(F.col("slice_file").alias("_file")).agg(F.collect_set("pid").alias("_pids"), F.bool_or(F.col("pid").isNull()).alias("_null"))
        listed = F.when(F.col("pid").isNull(), F.col("_null")).otherwise(F.array_contains("_pids", F.col("pid")))
        suspects = playlists.join(F.broadcast(pids), F.col("slice_file").eqNullSafe(F.col("_file"))).where(listed).select(*playlists.columns)
    suspects, failed = suspects.alias("s"), failed.hint("shuffle_hash").alias("f")
    same = [F.col(f"s.{key}").eqNullSafe(F.col(f"f.{key}")) for key in ("slice_file", "pid")]
    return suspects.join(failed, same).select("s.*", "f.checks")


def slice_landing_audit(playlists: DataFrame, headers: DataFrame) -> DataFrame:
    """Per slice file: entries, header landing time and a status (ok, no_header, empty)."""
    counts = playlists.groupBy("slice_file").agg(F.count(F.lit(1)).alias("entries"))
    h = headers.select("slice_file", "landed_at", F.lit(True).alias("_has_header"))
    joined = counts.join(h, "slice_file", "full")
    entries = F.coalesce(F.col("entries"), F.lit(0)).cast("long")
    status = (
        F.when((entries > 0) & F.col("_has_header").isNull(), F.lit("no_header"))
        .when(F.col("_has_header") & (entries == 0), F.lit("empty"))
        .otherwise(F.lit("ok"))
    )
    return joined.select("slice_file", status.alias("status"), entries.alias("entries"), "landed_at")


def uri_anomalies(playlists: DataFrame, namespace: str = NAMESPACE) -> DataFrame:
    """Per slice file and kind, the number of raw track elements with that URI or name anomaly."""
    prefix = uri_prefix("track", namespace)
    t = F.col("t")
    uri = t["track_uri"]
    prefix_count = (F.length(uri) - F.length(F.replace(uri, F.lit(prefix), F.lit("")))) / len(prefix)
    kinds = {
        "null_uri": uri.isNull(),
        "bare": uri.isNotNull() & ~uri.contains(prefix),
        "repeated_prefix": uri.isNotNull() & (prefix_count >= 2),
        "null_artist": t["artist_name"].isNull(),
        "null_name": t["track_name"].isNull(),
    }
    elements = playlists.select("slice_file", F.explode("tracks").alias("t"))
    per_file = elements.groupBy("slice_file").agg(
        *[F.count(F.when(cond, 1)).alias(k) for k, cond in kinds.items()]
    )
    return (
        per_file.select(
            "slice_file",
            F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).cast("long").alias("elements")) for k in kinds])).alias("k"),
        )
        .select("slice_file", "k.kind", "k.elements")
        .where(F.col("elements") > 0)
    )


def uri_spelling_conflicts(track_counts_df: DataFrame) -> DataFrame:
    """Track URIs counted under more than one (name, artist) spelling, with the main spelling flagged."""
    per_uri = Window.partitionBy("track_uri")
    ordered = per_uri.orderBy(F.col("count").desc(), "track_name", "artist_name")
    return (
        track_counts_df.select(
            "*",
            F.count(F.lit(1)).over(per_uri).alias("spellings"),
            (F.row_number().over(ordered) == 1).alias("is_main"),
        )
        .where(F.col("spellings") >= 2)
        .select("track_uri", "track_name", "artist_name", "count", "spellings", "is_main")
    )


def artist_namesakes(tracks: DataFrame) -> DataFrame:
    """Artist names shared by several artist URIs, with each URI's occurrences."""
    pairs = (
        tracks.where(F.col("artist_name").isNotNull() & F.col("artist_uri").isNotNull())
        .groupBy("artist_name", "artist_uri")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )
    uris = F.count(F.lit(1)).over(Window.partitionBy("artist_name"))
    return (
        pairs.select("artist_name", "artist_uri", uris.alias("uris"), "occurrences")
        .where(F.col("uris") >= 2)
    )


SLICE_ENTRY_CHECKS_SQL = """
WITH f AS (
  SELECT slice_file, pid,
         count(*) FILTER (WHERE pid IS NULL) AS null_pid,
         count(*) FILTER (WHERE tracks IS NULL) AS null_tracks,
         count(*) FILTER (WHERE tracks IS NOT NULL AND len(tracks) = 0) AS empty_tracks,
         count(*) FILTER (WHERE tracks IS NOT NULL AND (num_tracks IS NULL OR num_tracks <> len(tracks))) AS count_mismatch
  FROM slice_playlists GROUP BY slice_file, pid),
v AS (SELECT slice_file, pid, count(*) AS copies FROM slice_playlists
      GROUP BY slice_file, pid, name, description, modified_at, num_artists, num_albums, num_tracks,
               num_followers, num_edits, duration_ms, collaborative, tracks),
k AS (SELECT slice_file, pid,
             sum(CASE WHEN copies >= 2 THEN copies ELSE 0 END) AS exact_repeat,
             CASE WHEN pid IS NOT NULL AND count(*) >= 2 THEN sum(copies) ELSE 0 END AS pid_conflict
      FROM v GROUP BY slice_file, pid),
b AS (SELECT f.*, k.exact_repeat, k.pid_conflict FROM f
      JOIN k ON f.slice_file = k.slice_file AND f.pid IS NOT DISTINCT FROM k.pid)
SELECT slice_file, pid, "check", entries FROM (
  UNPIVOT b ON null_pid, null_tracks, empty_tracks, count_mismatch, exact_repeat, pid_conflict
  INTO NAME "check" VALUE entries)
WHERE entries > 0
"""

SLICE_LANDING_AUDIT_SQL = """
SELECT coalesce(c.slice_file, h.slice_file) AS slice_file,
       CASE WHEN coalesce(c.entries, 0) > 0 AND h.slice_file IS NULL THEN 'no_header'
            WHEN h.slice_file IS NOT NULL AND coalesce(c.entries, 0) = 0 THEN 'empty' ELSE 'ok' END AS status,
       coalesce(c.entries, 0) AS entries, h.landed_at
FROM (SELECT slice_file, count(*) AS entries FROM slice_playlists GROUP BY ALL) c
FULL JOIN slice_headers h ON c.slice_file = h.slice_file
"""

URI_ANOMALIES_SQL = """
WITH e AS (SELECT slice_file, unnest(tracks) AS t FROM slice_playlists),
k AS (
  SELECT slice_file,
    count(*) FILTER (WHERE t.track_uri IS NULL) AS null_uri,
    count(*) FILTER (WHERE t.track_uri IS NOT NULL AND NOT contains(t.track_uri, 'spotify:track:')) AS bare,
    count(*) FILTER (WHERE (length(t.track_uri) - length(replace(t.track_uri, 'spotify:track:', ''))) / 14 >= 2) AS repeated_prefix,
    count(*) FILTER (WHERE t.artist_name IS NULL) AS null_artist,
    count(*) FILTER (WHERE t.track_name IS NULL) AS null_name
  FROM e GROUP BY slice_file)
SELECT slice_file, kind, elements FROM (
  UNPIVOT k ON null_uri, bare, repeated_prefix, null_artist, null_name INTO NAME kind VALUE elements)
WHERE elements > 0
"""

URI_SPELLING_CONFLICTS_SQL = """
SELECT track_uri, track_name, artist_name, count, spellings, is_main FROM (
  SELECT *, count(*) OVER (PARTITION BY track_uri) AS spellings,
         row_number() OVER (PARTITION BY track_uri ORDER BY count DESC, track_name, artist_name) = 1 AS is_main
  FROM track_counts)
WHERE spellings >= 2
"""

ARTIST_NAMESAKES_SQL = """
SELECT artist_name, artist_uri, uris, occurrences FROM (
  SELECT artist_name, artist_uri, count(*) OVER (PARTITION BY artist_name) AS uris, occurrences
  FROM (SELECT artist_name, artist_uri, count(*) AS occurrences FROM tracks
        WHERE artist_name IS NOT NULL AND artist_uri IS NOT NULL GROUP BY ALL))
WHERE uris >= 2
"""
