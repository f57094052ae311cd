"""The batch ETL run and the merge of newly landed slice documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixtape.functions.indexing import dense_ids
from mixtape.operators import ingest, stats
from mixtape.plans.assets import PlaylistAssets, written
from mixtape.sources import catalog
from mixtape.sources.slices import is_json, limit_slices, parse_slice_documents


def run_etl(
    spark: SparkSession,
    entries: DataFrame,
    output: str,
    n_slices: int | None = None,
    publish_to: str | None = None,
    partitions: int | None = None,
    block_size: int = 32 * 1024 * 1024,
) -> DataFrame:
    """Ingest, store every derived asset, optionally publish copies; return ``(asset, rows)``.

    The tracks table is written first and every other asset is built from the
    written copy, so the fact table is computed once and all assets agree. Its
    files follow those of the entries; only with ``partitions`` are the rows
    dealt anew, by playlist.
    Each asset is overwritten at a fixed relative path, so a rerun replaces
    the outputs with identical contents. Any failure raises. Registers of all
    ids given are stored beside the assets, for :func:`mixtape.plans.update.update_run`.
    """
    kept = limit_slices(entries, n_slices)
    ids = ingest.assign_playlist_ids(kept).select("slice_id", "pid", "playlist_id")
    ids.write.mode("overwrite").parquet(register_uri(output, "playlists"))
    spark.createDataFrame([], "slice_id string, landed_at timestamp").write.mode("overwrite").parquet(register_uri(output, "deliveries"))
    tracks = ingest.flatten_tracks(kept, ids=spark.read.parquet(register_uri(output, "playlists")))
    catalog.write_asset(tracks, output, "tracks", partitions=partitions, block_size=block_size)

    a = PlaylistAssets(tracks=catalog.read_asset(spark, output, "tracks"))
    catalog.write_asset(a.track_dictionary, output, "id_mappings")
    catalog.write_asset(a.playlist_dictionary, output, "playlist_mappings")
    catalog.write_asset(a.track_counts, output, "track_counts")
    catalog.write_asset(a.artist_counts, output, "artist_counts")
    catalog.write_asset(a.playlist_sizes, output, "playlist_sizes")

    stored = stored_assets(spark, output, interactions=False)
    stored.track_dictionary.select("track_uri", "track_id").write.mode("overwrite").parquet(register_uri(output, "tracks"))
    summary = stats.dataset_summary(stored.track_counts, stored.artist_counts, stored.playlist_sizes, top_n=10)
    catalog.write_asset(summary.coalesce(1), output, "stats")
    write_interactions(stored.edges, stored.playlist_dictionary, stored.track_dictionary, output)

    if publish_to:
        catalog.publish_outputs(spark, output, publish_to).collect()

    return row_counts_of(spark, output)


def row_counts_of(spark: SparkSession, output: str) -> DataFrame:
    """``(asset, rows)`` of a stored run."""
    return catalog.row_counts({asset: catalog.read_asset(spark, output, asset) for asset in catalog.ASSET_PATHS})


def register_uri(output: str, name: str) -> str:
    """Where a run keeps a register: ``playlists`` and ``tracks`` with all ids ever given, ``deliveries`` with merged documents."""
    return f"{output.rstrip('/')}/registers/{name}"


def stored_assets(spark: SparkSession, output: str, interactions: bool = True) -> PlaylistAssets:
    """The assets of a finished run, read from their stored copies.

    Without ``interactions`` the run may be unfinished, and edges are built anew.
    """
    given = {
        "tracks": "tracks",
        "track_dictionary": "id_mappings",
        "playlist_dictionary": "playlist_mappings",
        "track_counts": "track_counts",
        "artist_counts": "artist_counts",
        "playlist_sizes": "playlist_sizes",
    } | ({"edges": "interactions"} if interactions else {})
    tables = {name: catalog.read_asset(spark, output, asset) for name, asset in given.items()}
    return PlaylistAssets(**tables)


def write_interactions(edges: DataFrame, playlist_dict: DataFrame, track_dict: DataFrame, output: str) -> None:
    """Store the edges and, beside them, the one-row matrix shape; earlier ones are replaced."""
    catalog.write_asset(edges, output, "interactions")
    written_edges = catalog.read_asset(edges.sparkSession, output, "interactions")
    shape = stats.interaction_shape(playlist_dict, track_dict, written_edges)
    shape.write.mode("overwrite").parquet(f"{output.rstrip('/')}/{catalog.SHAPE_PATH}")


def read_interactions(spark: SparkSession, output: str) -> tuple[DataFrame, DataFrame]:
    """The stored edges and the one-row matrix shape."""
    edges = catalog.read_asset(spark, output, "interactions")
    shape = spark.read.parquet(f"{output.rstrip('/')}/{catalog.SHAPE_PATH}")
    return edges, shape


def merge_new_slices(
    table_entries: DataFrame,
    headers: DataFrame,
    documents: DataFrame,
) -> DataFrame:
    """Merge re-delivered slices: per file name the latest landed delivery wins, as a whole.

    ``table_entries`` are the entries already landed as a table (``slice_id``
    is the file name), landed at their header's ``landed_at`` or, without a
    header, at the earliest possible time. ``documents`` are newly landed
    JSON documents ``(doc_file, landed_at, body)``; unreadable ones are not
    deliveries. On equal landing times the document wins. Returns the tracks
    table over the kept entries, ids dense over the merged set, no hash ids.
    Merging the same documents again gives the same table.
    """
    doc_entries = written(parse_slice_documents(documents)[0])
    readable = documents.where(is_json(F.col("body"))).select(
        F.col("doc_file").alias("slice_id"), "landed_at", F.lit(1).alias("source")
    )
    landed = headers.select(F.col("slice_file").alias("slice_id"), "landed_at")
    table_files = table_entries.select("slice_id").distinct().join(landed, "slice_id", "left").select(
        "slice_id",
        F.coalesce("landed_at", F.lit("0001-01-01 00:00:00").cast("timestamp")).alias("landed_at"),
        F.lit(0).alias("source"),
    )
    deliveries = table_files.unionByName(readable)
    winner = deliveries.groupBy("slice_id").agg(F.max(F.struct("landed_at", "source")).alias("w")).select(
        "slice_id", F.col("w.source").alias("source")
    )
    # Only slice names and pids are compared; the entries themselves then meet the ids of their own source.
    kept = [
        ingest.playlist_identities(entries).join(winner.where(F.col("source") == source).select("slice_id"), "slice_id", "left_semi")
        for source, entries in enumerate((table_entries, doc_entries))
    ]
    identities = kept[0].withColumn("source", F.lit(0)).unionByName(kept[1].withColumn("source", F.lit(1)))
    ids = dense_ids(identities, [F.col("slice_id"), F.col("pid").asc_nulls_first()], "playlist_id")
    parts = [
        ingest.flatten_tracks(entries, with_hashes=False, ids=ids.where(F.col("source") == source))
        for source, entries in enumerate((table_entries, doc_entries))
    ]
    return parts[0].unionByName(parts[1])


def ingest_documents(documents: DataFrame, quarantine_to: str | None = None, mode: str = "PERMISSIVE") -> DataFrame:
    """Flatten readable slice documents; write unreadable ones (name, landing time) to a quarantine.

    ``mode="FAILFAST"`` fails on the first unreadable document instead.
    """
    entries, quarantine = parse_slice_documents(documents, mode=mode)
    if quarantine_to:
        quarantine.write.mode("overwrite").parquet(quarantine_to)
    return ingest.flatten_tracks(written(entries), with_hashes=False)
