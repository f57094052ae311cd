"""Work that must not grow out of proportion: what is shuffled and sorted, and how popular seeds are counted."""

import itertools

from pyspark.sql import functions as F

from mixtape.operators import  ingest, interactions, quality, recommend
from mixtape.plans import etl
from mixtape.schemas import PLAYLIST_STRUCT


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _entries(spark):
    """Two entries with one track each, made up for the test."""
    track = ("spotify:track:a", "artist", "name", "album", "spotify:album:b", "spotify:artist:c")
    rows = [("s.json", 1, [track]), ("s.json", 2, [track])]
    return spark.createDataFrame(rows, f"slice_id string, pid int, tracks {PLAYLIST_STRUCT['tracks'].dataType.simpleString()}")


def test_entry_checks_never_shuffle_track_lists(spark):
    playlists = _entries(spark).withColumnRenamed("slice_id", "slice_file").withColumn("num_tracks", F.lit(1))
    playlists = playlists.unionByName(playlists.where("pid = 1"))
    checks = quality.slice_entry_checks(playlists)
    assert not [line for line in _plan(checks).splitlines() if "Exchange" in line and "tracks#" in line]
    assert [tuple(row) for row in checks.collect()] == [("s.json", 1, "exact_repeat", 2)]
    held = quality.quarantine_entries(playlists, checks).collect()
    assert [(row.pid, row.checks) for row in held] == [(1, ["exact_repeat"])] * 2


def _joins_of_entries(spark, build):
    """The join that each explode of track lists reads from, where Spark broadcasts nothing of its own accord."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        below = _plan(build()).split("Generate posexplode")[1:]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    return [next(line for line in part.splitlines() if "Join" in line or "Exchange" in line).split("- ")[1].split()[0] for part in below]


def test_ingest_brings_ids_to_the_entries_and_never_shuffles_them(spark, monkeypatch):
    entries = _entries(spark)
    far = entries.withColumn("pid", F.lit(2_000_000_000) + F.col("pid")).unionByName(entries.withColumn("pid", -F.col("pid")))
    entries = entries.unionByName(far).unionByName(entries.limit(1)).unionByName(entries.limit(1).withColumn("pid", F.lit(None).cast("int")))
    entries = entries.unionByName(entries.withColumn("slice_id", F.lit("r.json"))).localCheckpoint()
    assert _joins_of_entries(spark, lambda: ingest.flatten_tracks(entries)) == ["BroadcastHashJoin"]
    rows = sorted(tuple(row)[:3] for row in ingest.flatten_tracks(entries).collect())
    pids = [-2, -1, 1, 1, 2, 2_000_000_001, 2_000_000_002]
    ranks = [1, 2, 3, 3, 4, 5, 6]
    assert rows == [(name, pid, first + rank) for name, first in (("r.json", 0), ("s.json", 7)) for pid, rank in zip(pids, ranks, strict=True)]
    # More ids than may be broadcast give the same table.
    monkeypatch.setattr(ingest, "LIST_BYTES", 0)
    assert sorted(tuple(row)[:3] for row in ingest.flatten_tracks(entries).collect()) == rows


def test_merge_never_shuffles_track_lists(spark):
    entries = _entries(spark)
    headers = spark.createDataFrame([], "slice_file string, landed_at timestamp")
    # A document made up for the test.
    document = '{"playlists": [{"pid": 5, "tracks": [{"track_uri": "spotify:track:z"}]}]}'
    documents = spark.sql("SELECT 't.json' AS doc_file, timestamp'2020-01-01' AS landed_at").withColumn("body", F.lit(document))
    assert _joins_of_entries(spark, lambda: etl.merge_new_slices(entries, headers, documents)) == ["BroadcastHashJoin"] * 2
    assert sorted(tuple(row)[:5] for row in etl.merge_new_slices(entries, headers, documents).collect()) == [("s.json", 1, 0, 0, "a"), ("s.json", 2, 1, 0, "a"), ("t.json", 5, 2, 0, "z")]


def test_batch_run_never_shuffles_whole_tracks_rows(spark, tmp_path, monkeypatch):
    dealt = []
    monkeypatch.setattr(etl.catalog, "write_asset", lambda df, root, asset, _write=etl.catalog.write_asset, **options: (dealt.append(options.get("partitions")), _write(df, root, asset, **options))[1])
    rows = {row.asset: row.rows for row in etl.run_etl(spark, _entries(spark), str(tmp_path / "run")).collect()}
    assert (rows["tracks"], rows["interactions"], rows["id_mappings"]) == (2, 2, 1)
    assert not any(dealt)


def test_fanout_of_a_seed_that_very_many_requests_and_playlists_hold(spark):
    # Listed one by one, the playlists of all requests would be 900 million rows.
    n = 30_000
    tracks = spark.createDataFrame([("popular", 0), ("rare", 1), ("other", 2)], "track_uri string, track_id long")
    playlists = spark.range(n).withColumnRenamed("id", "playlist_id")
    edges = playlists.withColumn("track_id", F.lit(0).cast("long"))
    edges = edges.unionByName(spark.createDataFrame([(0, 1), (n, 1), (n, 2)], "playlist_id long, track_id long"))
    requests = spark.range(n + 2).withColumnRenamed("id", "request_id")
    seeds = requests.where(F.col("request_id") < n).withColumn("seed_uri", F.lit("popular"))
    seeds = seeds.unionByName(spark.createDataFrame([(0, "rare"), (n, "unknown")], "request_id long, seed_uri string"))
    got = recommend.seed_fanout(seeds, requests, edges, tracks)
    counts = {tuple(row)[:4]: row.requests for row in got.groupBy(*got.columns[1:]).agg(F.count("*").alias("requests")).collect()}
    assert counts == {(2, n + 1, n + 2, n + 3): 1, (1, n, n, n + 1): n - 1, (0, 0, 0, 0): 2}


def test_edges_never_shuffle_uris(spark):
    names = spark.createDataFrame([("a", 0), ("b", 1)], "track_uri string, track_id long")
    held = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (2, "b"), (2, None)], "playlist_id long, track_uri string")
    edges = interactions.interaction_edges(held, names)
    assert sorted(tuple(row) for row in edges.collect()) == [(1, 0, 1.0), (1, 1, 1.0), (2, 1, 1.0)]
    assert not [line for line in _plan(edges).splitlines() if "Exchange hashpartitioning" in line and "track_uri#" in line]
    entries = ingest.playlist_tracks(_entries(spark), ingest.assign_playlist_ids(_entries(spark)))
    assert sorted(tuple(row) for row in entries.collect()) == [(0, "a"), (1, "a")]
