"""Every job with a reference SQL statement gives the same rows as DuckDB."""

import pytest

from mixtape.plans import jobs
from mixtape.plans import reference_sql as sql
from tests.support import assert_same, data_dir, duck_connection

CASES = {
    "limit_slices": (jobs.limit_slices, sql.LIMIT_SLICES),
    "assign_playlist_ids": (jobs.assign_playlist_ids, sql.ASSIGN_PLAYLIST_IDS),
    "track_dictionary": (jobs.track_dictionary, sql.TRACK_DICTIONARY),
    "playlist_dictionary": (jobs.playlist_dictionary, sql.PLAYLIST_DICTIONARY),
    "track_counts": (jobs.track_counts, sql.TRACK_COUNTS),
    "artist_counts": (jobs.artist_counts, sql.ARTIST_COUNTS),
    "playlist_sizes": (jobs.playlist_sizes, sql.PLAYLIST_SIZES),
    "interaction_edges": (jobs.interaction_edges, sql.INTERACTION_EDGES),
    "interaction_shape": (jobs.interaction_shape, sql.INTERACTION_SHAPE),
    "summary_totals": (jobs.summary_totals, sql.SUMMARY_TOTALS),
    "dataset_summary": (jobs.dataset_summary, sql.DATASET_SUMMARY),
    "catalog_totals": (jobs.catalog_totals, sql.CATALOG_TOTALS),
    "top_tracks": (jobs.top_tracks, sql.TOP_TRACKS),
    "top_artists": (jobs.top_artists, sql.TOP_ARTISTS),
    "default_seeds": (jobs.default_seeds, sql.DEFAULT_SEEDS),
    "search_tracks": (jobs.search_tracks, sql.SEARCH_TRACKS),
    "page_tracks": (jobs.page_tracks, sql.PAGE_TRACKS),
    "page_tracks_after": (jobs.page_tracks_after, sql.PAGE_TRACKS_AFTER),
    "share_of_leader": (jobs.share_of_leader, sql.SHARE_OF_LEADER),
    "recommend_popular": (jobs.recommend_popular, sql.RECOMMEND_POPULAR),
    "recommend_cooccurrence": (jobs.recommend_cooccurrence, sql.RECOMMEND_COOCCURRENCE),
    "flagship_default_seed_recs": (jobs.flagship_default_seed_recs, sql.FLAGSHIP_DEFAULT_SEED_RECS),
    "recommendation_report": (jobs.recommendation_report, sql.RECOMMENDATION_REPORT),
    "validate_api_calls": (jobs.validate_api_calls, sql.VALIDATE_API_CALLS),
    "normalize_seeds": (jobs.normalize_seeds, sql.NORMALIZE_SEEDS),
    "resolve_seeds": (jobs.resolve_seeds, sql.RESOLVE_SEEDS),
    "seed_fanout": (jobs.seed_fanout, sql.SEED_FANOUT),
    "batch_stats_calls": (jobs.batch_stats_calls, sql.BATCH_STATS_CALLS),
    "batch_top_list_calls": (jobs.batch_top_list_calls, sql.BATCH_TOP_LIST_CALLS),
    "batch_search_calls": (jobs.batch_search_calls, sql.BATCH_SEARCH_CALLS),
    "batch_page_calls": (jobs.batch_page_calls, sql.BATCH_PAGE_CALLS),
    "batch_recommend_popular": (jobs.batch_recommend_popular, sql.BATCH_RECOMMEND_POPULAR),
    "batch_recommend_cooccurrence": (jobs.batch_recommend_cooccurrence, sql.BATCH_RECOMMEND_COOCCURRENCE),
    "slice_entry_checks": (jobs.slice_entry_checks, sql.SLICE_ENTRY_CHECKS),
    "slice_landing_audit": (jobs.slice_landing_audit, sql.SLICE_LANDING_AUDIT),
    "uri_anomalies": (jobs.uri_anomalies, sql.URI_ANOMALIES),
    "uri_spelling_conflicts": (jobs.uri_spelling_conflicts, sql.URI_SPELLING_CONFLICTS),
    "artist_namesakes": (jobs.artist_namesakes, sql.ARTIST_NAMESAKES),
    "ingest_json_documents": (jobs.ingest_json_documents, sql.INGEST_JSON_DOCUMENTS),
    "merge_new_slices": (jobs.merge_new_slices, sql.MERGE_NEW_SLICES),
    "full_etl_run": (jobs.full_etl_run, sql.FULL_ETL_RUN),
    "incremental_etl_run": (jobs.incremental_etl_run, sql.INCREMENTAL_ETL_RUN),
    "load_catalog": (jobs.load_catalog, sql.LOAD_CATALOG),
    "call_outcome_daily": (jobs.call_outcome_daily, sql.CALL_OUTCOME_DAILY),
    "all_track_neighbors": (jobs.all_track_neighbors, sql.ALL_TRACK_NEIGHBORS),
    "frequent_track_pairs": (jobs.frequent_track_pairs, sql.FREQUENT_TRACK_PAIRS),
    "playlist_continuation": (jobs.playlist_continuation, sql.PLAYLIST_CONTINUATION),
    "collection_report": (jobs.collection_report, sql.COLLECTION_REPORT),
    "playlist_similarity_recs": (jobs.playlist_similarity_recs, sql.PLAYLIST_SIMILARITY_RECS),
    "title_track_recs": (jobs.title_track_recs, sql.TITLE_TRACK_RECS),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, folder, name):
    job, statement = CASES[name]
    d = data_dir(folder)
    assert_same(job(spark, d), duck_connection(d), statement)
