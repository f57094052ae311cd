"""The lookup and recommendation call log: validation and batch answers.

Each logged call is answered by the same operators that serve one request,
run once for all calls of a route: ranked lists are cut per call from one
bounded ranked list, pages are ranges of one globally numbered tracks table,
searches are one multi-pattern scan, and recommendations run as one batch of
requests keyed by ``call_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixtape.functions.joins import key_list
from mixtape.functions.ranking import top_k_per_group, track_count_order
from mixtape.functions.textmatch import substring_matches
from mixtape.operators import lookups, recommend, stats
from mixtape.operators.cooccurrence import seed_cooccurrence
from mixtape.plans.assets import PlaylistAssets

ROUTES = (
    "stats",
    "top_tracks",
    "top_artists",
    "tracks",
    "search",
    "recommend_popular",
    "recommend_cooccurrence",
)
RECOMMEND_ROUTES = ("recommend_popular", "recommend_cooccurrence")
LATE_AFTER_SQL = "INTERVAL 1 HOUR"


def utc_day(col):
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / 86400).cast("int"))


def _between(c, lo: int, hi: int):
    return (c >= lo) & (c <= hi)


def validated_calls(calls: DataFrame) -> DataFrame:
    """One row per distinct ``call_id`` with effective parameters, ``valid``, ``reason`` and ``late``.

    Repeated log rows are copies, so any one of them stands for the call.
    Null parameters take their defaults (top_n 10, page 0, page_size 50,
    result_limit 8 for search and 20 otherwise); the first failed check
    gives the reason.
    """
    return flag_calls(calls.dropDuplicates(["call_id"]))


def flag_calls(calls: DataFrame) -> DataFrame:
    """Effective parameters, ``reason``, ``valid`` and ``late`` of each call row (no deduplication)."""
    route = F.col("route")
    c = calls.select(
        "call_id",
        "route",
        "called_at",
        "received_at",
        "seeds",
        "q",
        F.coalesce("top_n", F.lit(10)).alias("top_n"),
        F.coalesce("result_limit", F.when(route == "search", F.lit(8)).otherwise(F.lit(20))).alias("result_limit"),
        F.coalesce("page", F.lit(0)).alias("page"),
        F.coalesce("page_size", F.lit(50)).alias("page_size"),
    )
    has_seed = F.coalesce(F.exists("seeds", lambda s: s.isNotNull()), F.lit(False))
    limit = F.col("result_limit")
    reason = (
        F.when(route == "stats", F.when(~_between(F.col("top_n"), 1, 100), F.lit("bad_top_n")))
        .when(route.isin("top_tracks", "top_artists"), F.when(~_between(limit, 1, 200), F.lit("bad_limit")))
        .when(
            route == "tracks",
            F.when(F.col("page") < 0, F.lit("bad_page")).when(~_between(F.col("page_size"), 1, 200), F.lit("bad_size")),
        )
        .when(
            route == "search",
            F.when(F.col("q").isNull() | (F.col("q") == ""), F.lit("missing_q")).when(
                ~_between(limit, 1, 50), F.lit("bad_limit")
            ),
        )
        .when(
            route.isin(*RECOMMEND_ROUTES),
            F.when(~has_seed, F.lit("missing_seeds")).when(~_between(limit, 1, 200), F.lit("bad_limit")),
        )
        .otherwise(F.lit("bad_route"))
    )
    return c.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull()).withColumn(
        "late", F.col("received_at") > F.col("called_at") + F.expr(LATE_AFTER_SQL)
    )


def validate_api_calls(calls: DataFrame) -> DataFrame:
    """``call_id, route, called_at, valid, reason, late`` per distinct call."""
    return validated_calls(calls).select("call_id", "route", "called_at", "valid", "reason", "late")


def rejected_calls(calls: DataFrame) -> DataFrame:
    """The quarantine: every rejected call with its parameters and reason."""
    return validated_calls(calls).where(~F.col("valid"))


def valid_calls(validated: DataFrame, *routes: str) -> DataFrame:
    return validated.where(F.col("valid") & F.col("route").isin(*routes))


# ---------------------------------------------------------------- answers per route


def answer_stats_calls(validated: DataFrame, assets: PlaylistAssets) -> DataFrame:
    """One summary row per valid stats call, with top lists cut to the call's ``top_n``."""
    calls = valid_calls(validated, "stats").select("call_id", "top_n")
    tracks = F.broadcast(stats.ranked_top_tracks(assets.track_counts, 100))
    artists = F.broadcast(stats.ranked_top_artists(assets.artist_counts, 100))
    wanted = calls.select("call_id", F.explode(F.sequence(F.lit(1).cast("long"), F.col("top_n").cast("long"))).alias("rank"))
    t_lists = wanted.join(tracks, "rank").groupBy("call_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "track_name", "artist_name", "count"))).alias("top_tracks")
    )
    a_lists = wanted.join(artists, "rank").groupBy("call_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "artist_name", "count"))).alias("top_artists")
    )
    totals = stats.summary_totals(assets.track_counts, assets.artist_counts, assets.sizes)
    empty_t = F.array().cast("array<struct<rank:bigint,track_name:string,artist_name:string,count:bigint>>")
    empty_a = F.array().cast("array<struct<rank:bigint,artist_name:string,count:bigint>>")
    return (
        calls.join(t_lists, "call_id", "left")
        .join(a_lists, "call_id", "left")
        .select(
            "call_id",
            totals.select("total_tracks").scalar().alias("total_tracks"),
            totals.select("total_artists").scalar().alias("total_artists"),
            totals.select("total_playlists").scalar().alias("total_playlists"),
            totals.select("avg_playlist_size").scalar().alias("avg_playlist_size"),
            F.coalesce("top_tracks", empty_t).alias("top_tracks"),
            F.coalesce("top_artists", empty_a).alias("top_artists"),
        )
    )


def answer_top_list_calls(validated: DataFrame, assets: PlaylistAssets) -> DataFrame:
    """Ranked rows for every valid top_tracks and top_artists call (track_name null for artists)."""
    calls = valid_calls(validated, "top_tracks", "top_artists").select(
        "call_id", "route", F.explode(F.sequence(F.lit(1).cast("long"), F.col("result_limit").cast("long"))).alias("rank")
    )
    tracks = F.broadcast(
        lookups.top_tracks(assets.track_counts, 200).select(
            F.lit("top_tracks").alias("route"), "rank", "track_name", "artist_name", "count"
        )
    )
    artists = F.broadcast(
        lookups.top_artists(assets.artist_counts, 200).select(
            F.lit("top_artists").alias("route"), "rank", F.lit(None).cast("string").alias("track_name"), "artist_name", "count"
        )
    )
    ranked = tracks.unionByName(artists)
    return calls.join(ranked, ["route", "rank"]).select("call_id", "rank", "track_name", "artist_name", "count")


def answer_search_calls(validated: DataFrame, assets: PlaylistAssets) -> DataFrame:
    """Ranked name matches for every valid search call; calls without a match give no rows."""
    calls = valid_calls(validated, "search").select(
        "call_id", F.upper("q").alias("pattern"), F.col("result_limit").alias("limit")
    )
    counted = assets.track_counts.where(F.col("track_name").isNotNull())
    names = counted.select("track_name").distinct().withColumn("text", F.upper("track_name"))
    matched = substring_matches(calls.select("pattern").distinct(), names).join(counted, "track_name")
    # The ranking depends only on the text, so each distinct text is ranked
    # once and calls with the same text share its list.
    per_pattern = top_k_per_group(matched, ["pattern"], track_count_order(), 50, "rank")
    per_call = calls.join(per_pattern, "pattern").where(F.col("rank") <= F.col("limit"))
    return per_call.select("call_id", "rank", "track_uri", "track_name", "artist_name", "count")


def answer_page_calls(validated: DataFrame, assets: PlaylistAssets) -> DataFrame:
    """The requested page of the tracks table for every valid tracks call, deep pages included."""
    calls = valid_calls(validated, "tracks").select(
        "call_id", (F.col("page").cast("long") * F.col("page_size")).alias("start"), "page_size"
    )
    wanted = calls.select(
        "call_id",
        "start",
        F.explode(F.sequence(F.col("start"), F.col("start") + F.col("page_size") - 1)).alias("row_index"),
    )
    ranges = calls.select("start", (F.col("start") + F.col("page_size")).alias("stop"))
    indexed = lookups.page_rows(assets.entries, assets.playlists, ranges)
    total = assets.playlists.select(F.coalesce(F.sum("track_entries"), F.lit(0))).scalar()
    return wanted.join(indexed, "row_index").select(
        "call_id",
        (F.col("row_index") - F.col("start") + 1).alias("row"),
        *lookups.PAGE_COLUMNS,
        total.alias("total"),
    )


def _recommend_requests(validated: DataFrame, route: str) -> tuple[DataFrame, DataFrame]:
    calls = valid_calls(validated, route)
    seeds = recommend.seeds_from_lists(calls)
    limits = calls.select(F.col("call_id").alias("request_id"), F.col("result_limit").alias("limit"))
    return seeds, limits


def answer_popular_calls(validated: DataFrame, assets: PlaylistAssets) -> DataFrame:
    seeds, limits = _recommend_requests(validated, "recommend_popular")
    out = recommend.recommend_popular_batch(seeds, limits, assets.track_counts)
    return out.withColumnRenamed("request_id", "call_id")


def answer_cooccurrence_calls(validated: DataFrame, assets: PlaylistAssets) -> DataFrame:
    seeds, limits = _recommend_requests(validated, "recommend_cooccurrence")
    out = recommend.recommend_cooccurrence_batch(
        seeds, limits, assets.edges, assets.track_dictionary, assets.track_counts
    )
    return out.withColumnRenamed("request_id", "call_id")


def answered_cooccurrence_calls(validated: DataFrame, assets: PlaylistAssets) -> DataFrame:
    """``call_id`` of the co-occurrence calls that get rows, without ranking most of them.

    A call gets rows if its best ``limit`` candidates include a counted track.
    That is sure if some seed shares playlists with more counted tracks than
    the call has seeds, and all seeds together with fewer uncounted tracks than
    the limit. Only the other calls are answered in full.
    """
    seeds, limits = _recommend_requests(validated, "recommend_cooccurrence")
    known = recommend.known_seed_ids(seeds, assets.track_dictionary)
    never = assets.track_dictionary.join(assets.track_counts.select("track_uri"), "track_uri", "left_anti")
    # There are many pairs of tracks, so they stay where they were counted.
    uncounted = key_list(never.select("track_id", F.lit(1).alias("uncounted")))
    per_seed = (
        seed_cooccurrence(known.select("seed_id"), assets.edges)
        .join(uncounted, "track_id", "left")
        .groupBy("seed_id")
        .agg(F.count_if(F.col("uncounted").isNull()).alias("counted"), F.count("uncounted").alias("uncounted"))
    )
    per_call = known.join(per_seed, "seed_id").groupBy("request_id").agg(
        F.max("counted").alias("counted"), F.sum("uncounted").alias("uncounted"), F.count("*").alias("seeds")
    )
    judged = per_call.join(limits, "request_id").select(
        "request_id", ((F.col("counted") > F.col("seeds")) & (F.col("uncounted") < F.col("limit"))).alias("sure")
    ).checkpoint()
    open_calls = judged.where(~F.col("sure")).select("request_id")
    ranked = recommend.recommend_cooccurrence_batch(
        seeds.join(open_calls, "request_id", "left_semi"),
        limits.join(open_calls, "request_id", "left_semi"),
        assets.edges,
        assets.track_dictionary,
        assets.track_counts,
    )
    found = judged.where("sure").select("request_id").unionByName(ranked.select("request_id").distinct())
    return found.withColumnRenamed("request_id", "call_id")


def call_outcome_daily(validated: DataFrame, assets: PlaylistAssets) -> DataFrame:
    """Per UTC day and route: calls, rejected, late, and valid calls answered with no rows."""
    rows = assets.sizes.select(F.coalesce(F.sum("track_count"), F.lit(0))).scalar()
    pages = valid_calls(validated, "tracks").where(F.col("page").cast("long") * F.col("page_size") < rows)
    answered = (
        valid_calls(validated, "stats").select("call_id")
        .unionByName(answer_top_list_calls(validated, assets).select("call_id"))
        .unionByName(answer_search_calls(validated, assets).select("call_id"))
        .unionByName(pages.select("call_id"))
        .unionByName(answer_popular_calls(validated, assets).select("call_id"))
        .unionByName(answered_cooccurrence_calls(validated, assets))
        .distinct()
        .select("call_id", F.lit(True).alias("answered"))
    )
    return (
        validated.join(answered, "call_id", "left")
        .groupBy(utc_day("called_at").alias("day"), "route")
        .agg(
            F.count(F.lit(1)).alias("calls"),
            F.count(F.when(~F.col("valid"), 1)).alias("rejected"),
            F.count(F.when(F.col("late"), 1)).alias("late"),
            F.count(F.when(F.col("valid") & F.col("answered").isNull(), 1)).alias("empty"),
        )
    )
