"""Graph jobs against brute-force computations on the same edges."""

import itertools

import numpy as np
import pytest
from mixtape.plans import jobs
from mixtape.plans import reference_sql as sql
from tests.support import data_dir, duck_connection


def _edges(folder):
    con = duck_connection(data_dir(folder))
    e = con.sql(sql.INTERACTION_EDGES).df()
    d = con.sql(sql.TRACK_DICTIONARY).df()
    return e, d


def _walk_exact(e, restart_of, d=0.85):
    P = e.playlist_id.to_numpy(int)
    T = e.track_id.to_numpy(int)
    pu, tu = np.unique(P), np.unique(T)
    n = len(pu) + len(tu)
    rows = np.searchsorted(pu, P)
    cols = np.searchsorted(tu, T) + len(pu)
    deg = np.bincount(np.concatenate([rows, cols]), minlength=n).astype(float)
    s = restart_of(pu, tu, n)
    r = s.copy()
    for _ in range(5000):
        m = np.zeros(n)
        np.add.at(m, cols, r[rows] / deg[rows])
        np.add.at(m, rows, r[cols] / deg[cols])
        nr = d * m + (1 - d) * s
        if np.abs(nr - r).sum() < 1e-16:
            break
        r = nr
    return dict(zip(tu, r[len(pu):]))


def test_pagerank_matches_dense_iteration(spark):
    e, d = _edges("sf0.001")
    exact = _walk_exact(e, lambda pu, tu, n: np.full(n, 1.0 / n))
    got = jobs.track_centrality(spark, data_dir("sf0.001")).toPandas()
    uri_of = dict(zip(d.track_id, d.track_uri))
    want = sorted(exact.items(), key=lambda kv: (-kv[1], uri_of[kv[0]]))[:100]
    assert len(got) == 100
    for (tid, score), row in zip(want, got.sort_values("rank").itertuples()):
        assert abs(row.score - score) <= 1e-6 * score
        if row.track_uri != uri_of[tid]:
            # Only scores equal within tolerance may swap places.
            assert abs(exact[d.set_index("track_uri").track_id[row.track_uri]] - score) <= 1e-6 * score


def test_seeded_walk_matches_dense_iteration(spark):
    folder = data_dir("sf0.001")
    e, d = _edges("sf0.001")
    con = duck_connection(folder)
    seeds = con.sql(sql.DEFAULT_SEEDS).df().track_uri.tolist()
    seed_ids = set(d[d.track_uri.isin(seeds)].track_id)

    def restart(pu, tu, n):
        s = np.zeros(n)
        for i, t in enumerate(tu):
            if t in seed_ids:
                s[len(pu) + i] = 1.0 / len(seed_ids)
        return s

    exact = _walk_exact(e, restart)
    uri_of = dict(zip(d.track_id, d.track_uri))
    want = sorted(((t, s) for t, s in exact.items() if t not in seed_ids and s > 0), key=lambda kv: (-kv[1], uri_of[kv[0]]))[:20]
    got = jobs.seed_random_walk_recs(spark, folder).toPandas().sort_values("rank")
    assert len(got) == len(want)
    for (tid, score), row in zip(want, got.itertuples()):
        assert abs(row.score - score) <= 1e-6 * score


def _made_up_edges(spark):
    """Edges of 60 playlists and about 90 tracks, made up for the test."""
    rng = np.random.default_rng(5)
    rows = [(p, int(t)) for p in range(60) for t in np.unique(rng.integers(0, 90, 8))]
    return spark.createDataFrame(rows, "playlist_id long, track_id long")


def _assert_scores(got, exact):
    assert {row.track_id for row in got} == set(exact)
    for row in got:
        assert abs(row.score - exact[row.track_id]) <= 1e-9


def test_components_match_union_find(spark):
    e, d = _edges("sf0.01")
    parent = {t: t for t in d.track_id}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for _, grp in e.groupby("playlist_id"):
        ts = grp.track_id.tolist()
        for t in ts[1:]:
            ra, rb = find(ts[0]), find(t)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    uri_of = dict(zip(d.track_id, d.track_uri))
    roots = {t: find(t) for t in d.track_id}
    sizes = {}
    for r in roots.values():
        sizes[r] = sizes.get(r, 0) + 1
    want = {(uri_of[t], uri_of[r], sizes[r]) for t, r in roots.items()}
    got = {tuple(r) for r in jobs.track_components(spark, data_dir("sf0.01")).collect()}
    assert got == want


def _jaccard_pairs(sets, threshold=0.8, min_tracks=5):
    out = {}
    items = [(p, s) for p, s in sets.items() if len(s) >= min_tracks]
    for (p, a), (q, b) in itertools.combinations(sorted(items), 2):
        j = len(a & b) / len(a | b)
        if j >= threshold:
            out[(p, q)] = j
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_near_duplicates_recall_and_exactness(spark, folder):
    e, _ = _edges(folder)
    sets = {p: set(g.track_id) for p, g in e.groupby("playlist_id")}
    want = _jaccard_pairs(sets)
    got = {(r.playlist_id_a, r.playlist_id_b): r.jaccard for r in jobs.near_duplicate_playlists(spark, data_dir(folder)).collect()}
    assert set(got) <= set(want)
    for k, j in got.items():
        assert abs(j - want[k]) < 1e-12
    assert len(got) >= 0.9 * len(want)
