"""Named jobs over a data folder of landed tables.

Each job takes ``(spark, data_dir)``, where ``data_dir`` holds
``slice_playlists.parquet``, ``slice_headers.parquet``,
``slice_documents.parquet`` and ``api_calls.parquet``, and returns a lazy
DataFrame. They are thin: the work lives in :mod:`mixtape.operators`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixtape.operators import calls as calls_ops
from mixtape.operators import evaluation, graph, ingest, lookups, quality, recommend, report, similar, sketches, stats
from mixtape.plans import etl, update
from mixtape.plans.assets import PlaylistAssets, written
from mixtape.session import scratch_location
from mixtape.sources import catalog
from mixtape.sources.slices import limit_slices as keep_first_slices
from mixtape.sources.tables import read_entries, read_table

FLAGSHIP_LIMIT = 10


def assets_of(spark: SparkSession, data_dir: str) -> PlaylistAssets:
    return PlaylistAssets(read_entries(spark, data_dir))


def validated_calls_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return calls_ops.validated_calls(read_table(spark, data_dir, "api_calls"))


# ---------------------------------------------------------------- ingest and ids


def ingest_slices(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the tracks fact table with hash ids, from every slice, and return what was written.

    ``output`` defaults to a fresh folder under the shared checkpoint root; a
    rerun into the same folder replaces the table.
    """
    out = output or scratch_location(spark, "tracks")
    catalog.write_asset(ingest.flatten_tracks(read_entries(spark, data_dir)), out, "tracks")
    return catalog.read_asset(spark, out, "tracks")


def limit_slices(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The fact table (no hash ids) of the first ``n`` slices by name, ids dense over them."""
    entries = keep_first_slices(read_entries(spark, data_dir), n)
    return ingest.flatten_tracks(entries, with_hashes=False)


def assign_playlist_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.assign_playlist_ids(read_entries(spark, data_dir))


def hash_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ``(kind, uri, hash_id)`` of the stripped URIs on the fact table."""
    uris = ingest.add_hash_ids(assets_of(spark, data_dir).occurrences("track_uri", "album_uri", "artist_uri"))
    kinds = F.array(
        *(
            F.struct(F.lit(kind).alias("kind"), F.col(f"{kind}_uri").alias("uri"), F.col(f"{kind}_id_int").alias("hash_id"))
            for kind in ("track", "album", "artist")
        )
    )
    return uris.select(F.inline(kinds)).distinct()


def track_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return assets_of(spark, data_dir).track_dictionary


def playlist_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return assets_of(spark, data_dir).playlist_dictionary


# ---------------------------------------------------------------- statistics


def track_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return assets_of(spark, data_dir).track_counts


def artist_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return assets_of(spark, data_dir).artist_counts


def playlist_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return assets_of(spark, data_dir).playlist_sizes


def interaction_edges(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Store the edges together with the matrix shape and return the stored edges."""
    a = assets_of(spark, data_dir)
    out = output or scratch_location(spark, "interactions")
    etl.write_interactions(a.edges, a.playlist_dictionary, a.track_dictionary, out)
    return etl.read_interactions(spark, out)[0]


def interaction_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    a = assets_of(spark, data_dir)
    return stats.interaction_shape(a.playlist_dictionary, a.track_dictionary, a.edges)


def summary_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    a = assets_of(spark, data_dir)
    return stats.summary_totals(a.track_counts, a.artist_counts, a.sizes)


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary document, also written as one JSON document under the scratch root."""
    a = assets_of(spark, data_dir)
    summary = stats.dataset_summary(a.track_counts, a.artist_counts, a.sizes, top_n=10)
    catalog.write_summary_json(summary, scratch_location(spark, "summary") + "/stats.json")
    return summary


def catalog_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    a = assets_of(spark, data_dir)
    return stats.catalog_totals(a.entries, a.occurrences("track_uri", "album_uri", "artist_uri", "artist_name"), a.sizes)


def collection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals and most frequent values of the collection, to verify a download against the published report."""
    return report.collection_report(read_table(spark, data_dir, "slice_playlists"))


# ---------------------------------------------------------------- lookups


def top_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.top_tracks(assets_of(spark, data_dir).track_counts, 20)


def top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.top_artists(assets_of(spark, data_dir).artist_counts, 20)


def default_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.default_seeds(assets_of(spark, data_dir).track_counts)


def first_valid_call(validated: DataFrame, route: str) -> DataFrame:
    """The valid call of ``route`` with the smallest call id, as a one-row frame."""
    return calls_ops.valid_calls(validated, route).orderBy("call_id").limit(1)


def search_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search with the text of the first valid logged search call, default limit 8."""
    a = assets_of(spark, data_dir)
    q = first_valid_call(validated_calls_of(spark, data_dir), "search").select("q").scalar()
    hits = a.track_counts.where(lookups.name_matches(F.col("track_name"), q))
    from mixtape.functions.ranking import track_count_order, top_k

    return top_k(hits, track_count_order(), 8).select("rank", "track_uri", "track_name", "artist_name", "count")


def page_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    a = assets_of(spark, data_dir)
    return lookups.page_of_entries(a.entries, a.playlists, page=0, size=50)


def page_tracks_after(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.page_tracks_after(assets_of(spark, data_dir).tracks, after=(10, 3), size=50)


def share_of_leader(spark: SparkSession, data_dir: str) -> DataFrame:
    a = assets_of(spark, data_dir)
    return lookups.top_lists_with_share(a.track_counts, a.artist_counts, 20)


# ---------------------------------------------------------------- recommenders


def _default_seed_frame(a: PlaylistAssets) -> DataFrame:
    return lookups.default_seeds(a.track_counts).select(F.lit(0).cast("long").alias("request_id"), F.col("track_uri").alias("seed_uri")).distinct()


def recommend_popular(spark: SparkSession, data_dir: str) -> DataFrame:
    """Popularity recommendations for the default seeds, limit 20."""
    a = assets_of(spark, data_dir)
    return recommend.recommend_popular(_default_seed_frame(a), a.track_counts, limit=20)


def recommend_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Co-occurrence recommendations for the seeds of the first valid logged call, limit 20."""
    a = assets_of(spark, data_dir)
    call = first_valid_call(validated_calls_of(spark, data_dir), "recommend_cooccurrence")
    seeds = recommend.seeds_from_lists(call)
    return recommend.recommend_cooccurrence(seeds, a.edges, a.track_dictionary, a.track_counts, limit=20)


def flagship_default_seed_recs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which ten tracks most often share a playlist with the three most popular tracks?"""
    return flagship(PlaylistAssets(read_entries(spark, data_dir)))


def flagship(a: PlaylistAssets) -> DataFrame:
    return recommend.recommend_cooccurrence(
        _default_seed_frame(a), a.edges, a.track_dictionary, a.track_counts, limit=FLAGSHIP_LIMIT
    )


def recommendation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    a = assets_of(spark, data_dir)
    return recommend.recommendation_report(_default_seed_frame(a), a.edges, a.track_dictionary, a.track_counts, 10)


def playlist_similarity_recs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty tracks for every playlist, from the hundred playlists most similar to it."""
    a = assets_of(spark, data_dir)
    return similar.recommend_from_similar(a.edges, a.track_dictionary, a.track_counts)


def title_track_recs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty tracks for every title, for new playlists of which only the title is known."""
    a = assets_of(spark, data_dir)
    names = read_table(spark, data_dir, "slice_playlists").select(F.col("slice_file").alias("slice_id"), "pid", "name")
    return similar.recommend_for_titles(names, a.playlists, a.edges, a.track_dictionary, a.track_counts)


def evaluate_recommenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often does each recommender find a track withheld from a curated playlist?"""
    return evaluation.evaluate_recommenders(read_table(spark, data_dir, "curated_playlists"))


# ---------------------------------------------------------------- call log


def validate_api_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated calls; rejected ones are also written to a quarantine with their reason."""
    log = read_table(spark, data_dir, "api_calls")
    catalog.write_quarantine(calls_ops.rejected_calls(log), scratch_location(spark, "call-quarantine"))
    return calls_ops.validate_api_calls(log)


def normalize_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    v = validated_calls_of(spark, data_dir)
    calls = calls_ops.valid_calls(v, *calls_ops.RECOMMEND_ROUTES)
    return recommend.seeds_from_lists(calls).select(F.col("request_id").alias("call_id"), "seed_uri")


def resolve_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    a = assets_of(spark, data_dir)
    v = validated_calls_of(spark, data_dir)
    seeds = recommend.seeds_from_lists(calls_ops.valid_calls(v, *calls_ops.RECOMMEND_ROUTES))
    return recommend.resolve_seeds(seeds, a.track_dictionary).withColumnRenamed("request_id", "call_id")


def seed_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    a = assets_of(spark, data_dir)
    calls = calls_ops.valid_calls(validated_calls_of(spark, data_dir), "recommend_cooccurrence")
    seeds = recommend.seeds_from_lists(calls)
    out = recommend.seed_fanout(seeds, calls.select(F.col("call_id").alias("request_id")), a.edges, a.track_dictionary)
    return out.withColumnRenamed("request_id", "call_id")


def batch_stats_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return calls_ops.answer_stats_calls(validated_calls_of(spark, data_dir), assets_of(spark, data_dir))


def batch_top_list_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return calls_ops.answer_top_list_calls(validated_calls_of(spark, data_dir), assets_of(spark, data_dir))


def batch_search_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return calls_ops.answer_search_calls(validated_calls_of(spark, data_dir), assets_of(spark, data_dir))


def batch_page_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return calls_ops.answer_page_calls(validated_calls_of(spark, data_dir), assets_of(spark, data_dir))


def batch_recommend_popular(spark: SparkSession, data_dir: str) -> DataFrame:
    return calls_ops.answer_popular_calls(validated_calls_of(spark, data_dir), assets_of(spark, data_dir))


def batch_recommend_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return calls_ops.answer_cooccurrence_calls(validated_calls_of(spark, data_dir), assets_of(spark, data_dir))


def call_outcome_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return calls_ops.call_outcome_daily(written(validated_calls_of(spark, data_dir)), assets_of(spark, data_dir))


# ---------------------------------------------------------------- data quality


def slice_entry_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed entry checks; the failing entries are also written to a quarantine table."""
    playlists = read_table(spark, data_dir, "slice_playlists")
    checks = written(quality.slice_entry_checks(playlists))
    catalog.write_quarantine(quality.quarantine_entries(playlists, checks), scratch_location(spark, "entry-quarantine"))
    return checks


def slice_landing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.slice_landing_audit(
        read_table(spark, data_dir, "slice_playlists"), read_table(spark, data_dir, "slice_headers")
    )


def uri_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.uri_anomalies(read_table(spark, data_dir, "slice_playlists"))


def uri_spelling_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.uri_spelling_conflicts(assets_of(spark, data_dir).track_counts)


def artist_namesakes(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.artist_namesakes(assets_of(spark, data_dir).occurrences("artist_name", "artist_uri"))


# ---------------------------------------------------------------- documents, merge and the batch run


def ingest_json_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the readable landed JSON documents; unreadable ones go to a quarantine folder."""
    docs = read_table(spark, data_dir, "slice_documents")
    return etl.ingest_documents(docs, quarantine_to=scratch_location(spark, "document-quarantine"))


def merge_new_slices(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the tracks table over the latest delivery of every slice file and return what was written."""
    merged = etl.merge_new_slices(
        read_entries(spark, data_dir),
        read_table(spark, data_dir, "slice_headers"),
        read_table(spark, data_dir, "slice_documents"),
    )
    out = output or scratch_location(spark, "merged")
    catalog.write_asset(merged, out, "tracks")
    return catalog.read_asset(spark, out, "tracks")


def full_etl_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole batch job into a fresh folder under the shared checkpoint root."""
    out = scratch_location(spark, "etl-run")
    return etl.run_etl(spark, read_entries(spark, data_dir), out)


def incremental_etl_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job, merge the landed documents into its assets, and list every track with its lasting id."""
    first, second = scratch_location(spark, "etl-run"), scratch_location(spark, "etl-run")
    etl.run_etl(spark, read_entries(spark, data_dir), first)
    documents, headers = (read_table(spark, data_dir, name) for name in ("slice_documents", "slice_headers"))
    update.update_run(spark, first, second, documents, headers, scratch_location(spark, "document-quarantine"))
    return update.track_changes(spark, first, second)


def load_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job, then open its stored assets and count their rows."""
    out = scratch_location(spark, "etl-run")
    etl.run_etl(spark, read_entries(spark, data_dir), out).collect()
    return catalog.row_counts(catalog.load_catalog(spark, out))


def publish_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job, then copy its outputs to a second location and list the copies."""
    out = scratch_location(spark, "etl-run")
    etl.run_etl(spark, read_entries(spark, data_dir), out).collect()
    return catalog.publish_outputs(spark, out, scratch_location(spark, "published"))


# ---------------------------------------------------------------- graph


def all_track_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    a = assets_of(spark, data_dir)
    return graph.all_track_neighbors(a.edges, a.track_dictionary, 20)


def frequent_track_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    a = assets_of(spark, data_dir)
    return graph.frequent_track_pairs(a.edges, a.track_dictionary, graph.min_support_for(a.playlist_dictionary))


def track_components(spark: SparkSession, data_dir: str) -> DataFrame:
    a = assets_of(spark, data_dir)
    return graph.track_components(a.edges, a.track_dictionary)


def track_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    a = assets_of(spark, data_dir)
    return graph.ranked_tracks(graph.track_pagerank(a.edges), a.track_dictionary, 100)


def seed_random_walk_recs(spark: SparkSession, data_dir: str) -> DataFrame:
    a = assets_of(spark, data_dir)
    seeds = recommend.known_seed_ids(_default_seed_frame(a), a.track_dictionary).select(
        F.col("seed_id").alias("track_id")
    ).distinct()
    scores = graph.seeded_random_walk(a.edges, seeds)
    return graph.ranked_tracks(scores, a.track_dictionary, 20, exclude=seeds)


def near_duplicate_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.near_duplicate_playlists(assets_of(spark, data_dir).edges)


def playlist_continuation(spark: SparkSession, data_dir: str) -> DataFrame:
    a = assets_of(spark, data_dir)
    return graph.playlist_continuation(a.edges, a.track_dictionary, a.track_counts, 10)


# ---------------------------------------------------------------- approximate statistics


def approx_distinct_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    a = assets_of(spark, data_dir)
    return sketches.approx_distinct_totals(a.entries, a.occurrences("track_uri", "album_uri", "artist_name"))


def approx_top_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_top_tracks(assets_of(spark, data_dir).occurrences("track_uri"))


def approx_playlist_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_size_quantiles(assets_of(spark, data_dir).sizes)


# ---------------------------------------------------------------- latent factors


def als_track_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    from mixtape.operators import factors

    a = assets_of(spark, data_dir)
    return factors.factor_table(factors.train_als(a.edges), a.track_dictionary)


def als_recommend_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer valid logged co-occurrence calls by learned factors, out of all tracks."""
    from mixtape.operators import factors

    a = assets_of(spark, data_dir)
    calls = calls_ops.valid_calls(validated_calls_of(spark, data_dir), "recommend_cooccurrence")
    seeds = recommend.seeds_from_lists(calls)
    limits = calls.select(F.col("call_id").alias("request_id"), F.col("result_limit").alias("limit"))
    model = factors.train_als(a.edges)
    out = factors.recommend_by_factors(seeds, limits, a.track_dictionary, model)
    return out.withColumnRenamed("request_id", "call_id")
