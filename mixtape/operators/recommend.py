"""Recommenders: popularity and item-item co-occurrence, for many requests at once.

Requests are rows, not function calls: a seeds frame ``(request_id,
seed_uri)`` and a limits frame ``(request_id, limit)`` describe any number of
recommendation requests, and one Spark job answers them all. A single
request is the one-row case.

Co-occurrence score of a candidate track ``t`` for a request with known seeds
``S``::

    score(t) = sum over playlists p containing t of |S ∩ p|
             = sum over s in S of C(s, t),   C(s, t) = #playlists holding both

``C`` is counted once per *distinct* seed across all requests (the popular
seeds are shared by many requests), in :mod:`mixtape.operators.cooccurrence`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mixtape.functions.indexing import with_row_index
from mixtape.functions.ranking import renumber, top_k, top_k_per_group, track_count_order
from mixtape.functions.uris import NAMESPACE, normalize_seed
from mixtape.operators.cooccurrence import best_cooccurring

MAX_LIMIT = 200


# ---------------------------------------------------------------- seeds


def seeds_from_lists(
    calls: DataFrame, id_col: str = "call_id", seeds_col: str = "seeds", namespace: str = NAMESPACE
) -> DataFrame:
    """``(request_id, seed_uri)``: distinct normalized non-null seeds of each request row."""
    return (
        calls.select(F.col(id_col).alias("request_id"), F.explode(seeds_col).alias("_raw"))
        .where(F.col("_raw").isNotNull())
        .select("request_id", normalize_seed("_raw", namespace).alias("seed_uri"))
        .distinct()
    )


def seeds_from_list(spark: SparkSession, seeds: Sequence[str | None], request_id: int = 0) -> DataFrame:
    """The one-request seeds frame for a Python list of URIs."""
    calls = spark.createDataFrame(
        [(request_id, list(seeds))],
        T.StructType(
            [
                T.StructField("call_id", T.LongType()),
                T.StructField("seeds", T.ArrayType(T.StringType())),
            ]
        ),
    )
    return seeds_from_lists(calls)


def resolve_seeds(seeds: DataFrame, track_dict: DataFrame) -> DataFrame:
    """Each seed with its ``track_id`` (null when unknown) and a ``known`` flag."""
    return seeds.join(
        track_dict.select(F.col("track_uri").alias("seed_uri"), "track_id"), "seed_uri", "left"
    ).select("request_id", "seed_uri", "track_id", F.col("track_id").isNotNull().alias("known"))


def known_seed_ids(seeds: DataFrame, track_dict: DataFrame) -> DataFrame:
    """``(request_id, seed_id)`` for the seeds present in the dictionary."""
    return seeds.join(
        track_dict.select(F.col("track_uri").alias("seed_uri"), F.col("track_id").alias("seed_id")),
        "seed_uri",
    ).select("request_id", "seed_id")


# ---------------------------------------------------------------- co-occurrence


def main_spellings(track_counts_df: DataFrame) -> DataFrame:
    """One name per URI: its track_counts row with the highest count, then lowest names."""
    best = F.min(F.struct((-F.col("count")).alias("neg"), "track_name", "artist_name"))
    return track_counts_df.groupBy("track_uri").agg(best.alias("b")).select(
        "track_uri", "b.track_name", "b.artist_name"
    )


def recommend_cooccurrence_batch(
    seeds: DataFrame,
    limits: DataFrame,
    edges: DataFrame,
    track_dict: DataFrame,
    track_counts_df: DataFrame,
    max_limit: int = MAX_LIMIT,
) -> DataFrame:
    """Answer many co-occurrence requests in one job.

    ``seeds``: ``(request_id, seed_uri)`` normalized; ``limits``:
    ``(request_id, limit)`` with ``1 <= limit <= max_limit``. For each request
    the ``limit`` best non-seed tracks by score, then URI, are taken; tracks
    with no counted spelling are dropped after that cut, so fewer rows may
    return. Returns ``request_id, rank, track_uri, track_name, artist_name,
    count, score``.
    """
    checked = limits.select(
        "request_id",
        F.when(
            (F.col("limit") < 1) | (F.col("limit") > max_limit),
            F.raise_error(F.lit(f"limit must lie in 1..{max_limit}")),
        )
        .otherwise(F.col("limit"))
        .alias("limit"),
    )
    known = known_seed_ids(seeds, track_dict)
    return answer_known_seeds(known, checked, edges, track_dict, track_counts_df, max_limit)


def answer_known_seeds(
    known: DataFrame,
    limits: DataFrame,
    edges: DataFrame,
    track_dict: DataFrame,
    track_counts_df: DataFrame,
    max_limit: int,
) -> DataFrame:
    """Rank co-occurrence candidates for requests given as resolved ``(request_id, seed_id)``."""
    scores = best_cooccurring(known, limits, edges)
    best = top_k_per_group(
        scores, ["request_id"], [F.col("score").desc(), F.col("track_id")], max_limit, "_pos", "limit"
    )
    return named_tracks(best, "request_id", track_dict, track_counts_df)


def named_tracks(best: DataFrame, group: str, track_dict: DataFrame, track_counts_df: DataFrame) -> DataFrame:
    """Recommendation rows from ``track_id`` and ``score`` of each group's best tracks; those never counted are dropped."""
    named = best.join(track_dict.select("track_id", "track_uri"), "track_id").join(
        main_spellings(track_counts_df), "track_uri"
    )
    ranked = renumber(named, [group], [F.col("score").desc(), F.col("track_uri")])
    return ranked.select(
        group,
        "rank",
        "track_uri",
        "track_name",
        "artist_name",
        F.col("score").alias("count"),
        F.col("score").cast("double").alias("score"),
    )


def seed_overlap(seed_ids: DataFrame, edges: DataFrame) -> DataFrame:
    """``(playlist_id, held)``: the playlists that hold seeds (``track_id``), and how many each holds."""
    return edges.join(seed_ids, "track_id", "left_semi").groupBy("playlist_id").agg(F.count("*").alias("held"))


def recommend_cooccurrence(
    seeds: DataFrame, edges: DataFrame, track_dict: DataFrame, track_counts_df: DataFrame, limit: int = 20
) -> DataFrame:
    """One request, of which every row of ``seeds`` names a seed in ``seed_uri``.

    A track's score sums the seeds held by its playlists, so two joins over the
    edges answer the request.
    """
    if limit < 1:
        raise ValueError("limit must be at least 1")
    known = track_dict.join(seeds.select(F.col("seed_uri").alias("track_uri")), "track_uri", "left_semi").select("track_id")
    scores = seed_overlap(known, edges).join(edges, "playlist_id").groupBy("track_id").agg(F.sum("held").alias("score"))
    best = top_k(scores.join(known, "track_id", "left_anti"), [F.col("score").desc(), F.col("track_id")], limit, "_pos")
    one = best.select(F.lit(0).alias("request_id"), "track_id", "score")
    return named_tracks(one, "request_id", track_dict, track_counts_df).drop("request_id")


# ---------------------------------------------------------------- popularity


def recommend_popular_batch(
    seeds: DataFrame,
    limits: DataFrame,
    track_counts_df: DataFrame,
    fill: bool = False,
    max_limit: int = MAX_LIMIT,
) -> DataFrame:
    """Answer many popularity requests in one job.

    Without ``fill`` each request takes the first ``limit`` ranked tracks and
    then removes its seeds (known or not), so it may return fewer rows; the
    ranked list is at most ``max_limit`` rows and is broadcast. With ``fill``
    seeds are removed first and ``limit`` rows are returned when enough
    tracks exist; then candidates are matched on a globally numbered count
    table, which needs no bound.
    """
    checked = limits.select(
        "request_id",
        F.when(
            (F.col("limit") < 1) | (F.col("limit") > max_limit),
            F.raise_error(F.lit(f"limit must lie in 1..{max_limit}")),
        )
        .otherwise(F.col("limit"))
        .alias("limit"),
    )
    cols = ["track_uri", "track_name", "artist_name", "count"]
    if not fill:
        ranked = F.broadcast(top_k(track_counts_df, track_count_order(), max_limit, "pop_rank").select("pop_rank", *cols))
        wanted = checked.select("request_id", "limit", F.explode(F.sequence(F.lit(1).cast("long"), F.col("limit").cast("long"))).alias("pop_rank"))
    else:
        ranked = with_row_index(track_counts_df, track_count_order(), "_idx").select(
            (F.col("_idx") + 1).alias("pop_rank"), *cols
        )
        # A seed takes one place for every spelling it is counted under.
        n_seeds = (
            seeds.join(track_counts_df.select(F.col("track_uri").alias("seed_uri")), "seed_uri")
            .groupBy("request_id")
            .agg(F.count(F.lit(1)).alias("_n"))
        )
        wanted = (
            checked.join(n_seeds, "request_id", "left")
            .select(
                "request_id",
                "limit",
                F.explode(
                    F.sequence(F.lit(1).cast("long"), (F.col("limit") + F.coalesce(F.col("_n"), F.lit(0))).cast("long"))
                ).alias("pop_rank"),
            )
        )
    cand = wanted.join(ranked, "pop_rank").join(
        seeds.select("request_id", F.col("seed_uri").alias("track_uri")), ["request_id", "track_uri"], "left_anti"
    )
    ranked_out = renumber(cand, ["request_id"], [F.col("pop_rank")])
    if fill:
        ranked_out = ranked_out.where(F.col("rank") <= F.col("limit"))
    return ranked_out.select(
        "request_id", "rank", *cols, F.col("count").cast("double").alias("score")
    )


def recommend_popular(seeds: DataFrame, track_counts_df: DataFrame, limit: int = 20, fill: bool = False) -> DataFrame:
    """One popularity request; every row of ``seeds`` names one of its seeds in ``seed_uri``."""
    if limit < 1:
        raise ValueError("limit must be at least 1")
    spark = track_counts_df.sparkSession
    seeds = seeds.select(F.lit(0).cast("long").alias("request_id"), "seed_uri").distinct()
    limits = spark.createDataFrame([(0, limit)], "request_id long, limit int")
    return recommend_popular_batch(seeds, limits, track_counts_df, fill, max_limit=limit).drop("request_id")


def recommendation_report(
    seeds: DataFrame, edges: DataFrame, track_dict: DataFrame, track_counts_df: DataFrame, limit: int = 10
) -> DataFrame:
    """Both recommenders side by side for the same seeds, with each entry's share of its leader."""
    from mixtape.operators.lookups import share_of_leader

    pop = recommend_popular(seeds, track_counts_df, limit).select(F.lit("popular").alias("model"), "*")
    co = recommend_cooccurrence(seeds, edges, track_dict, track_counts_df, limit).select(
        F.lit("cooccurrence").alias("model"), "*"
    )
    both = pop.unionByName(co)
    return both.select("*", share_of_leader(both, ["model"]).alias("share"))


def seed_fanout(seeds: DataFrame, requests: DataFrame, edges: DataFrame, track_dict: DataFrame) -> DataFrame:
    """How much of the graph each request touches: seeds, playlists, seed edges, candidate edges.

    ``requests`` lists every request id, so requests without known seeds get zeros.

    Requests with the same seeds share one answer. The playlists of a request's most
    frequent seed are counted once for all requests; only those of its other seeds
    are listed, and count where the most frequent seed is missing.
    """
    sizes = edges.groupBy("playlist_id").agg(F.count(F.lit(1)).alias("size"))
    asked = known_seed_ids(seeds, track_dict).groupBy("request_id").agg(F.sort_array(F.collect_set("seed_id")).alias("seeds"))
    # A set goes by the lowest request that has it, which keeps the lists below narrow.
    sets = asked.groupBy("seeds").agg(F.min("request_id").alias("set_id"))
    named = sets.select("set_id", F.explode("seeds").alias("seed_id"))
    held = edges.select(F.col("track_id").alias("seed_id"), "playlist_id").join(named.select("seed_id").distinct(), "seed_id", "left_semi")
    held = held.join(sizes, "playlist_id")
    reach = held.groupBy("seed_id").agg(F.count(F.lit(1)).alias("playlists"), F.sum("size").alias("edges"))
    main = F.max(F.struct("playlists", "seed_id", "edges"))
    per_set = named.join(reach, "seed_id").groupBy("set_id").agg(
        main.alias("main"), F.sum("playlists").alias("seed_edges"), F.count(F.lit(1)).alias("known_seeds")
    )

    others = named.join(per_set.select("set_id", F.col("main.seed_id").alias("main_id")), "set_id").where("seed_id <> main_id")
    listed = others.join(held, "seed_id").select("set_id", "main_id", "playlist_id", "size").distinct()
    of_main = held.select(F.col("seed_id").alias("main_id"), "playlist_id")
    more = listed.join(of_main, ["main_id", "playlist_id"], "left_anti").groupBy("set_id").agg(
        F.count(F.lit(1)).alias("more_playlists"), F.sum("size").alias("more_edges")
    )
    none = F.lit(0).cast("long")
    answers = per_set.join(more, "set_id", "left").select(
        "set_id",
        "known_seeds",
        (F.col("main.playlists") + F.coalesce("more_playlists", none)).alias("touched_playlists"),
        "seed_edges",
        (F.col("main.edges") + F.coalesce("more_edges", none)).alias("candidate_edges"),
    )
    counts = ("known_seeds", "touched_playlists", "seed_edges", "candidate_edges")
    found = asked.join(sets, "seeds").join(answers, "set_id").select("request_id", *counts)
    return requests.select("request_id").join(found, "request_id", "left").select("request_id", *(F.coalesce(c, none).alias(c) for c in counts))
