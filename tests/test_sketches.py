"""Approximate statistics stay within their stated bounds of the exact values."""

import numpy as np
import pytest

from mixtape.operators import sketches
from mixtape.plans import jobs
from mixtape.plans import reference_sql as sql
from tests.support import data_dir, duck_connection


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_totals_within_two_percent(spark, folder):
    con = duck_connection(data_dir(folder))
    exact = con.sql(
        sql._q(
            """SELECT count(DISTINCT track_uri), count(DISTINCT album_uri), count(DISTINCT artist_name),
                      (SELECT count(*) FROM (SELECT DISTINCT slice_file, pid FROM slice_playlists WHERE pid IS NOT NULL))
               FROM tracks"""
        )
    ).fetchall()[0]
    got = jobs.approx_distinct_totals(spark, data_dir(folder)).first()
    for g, e in zip(got, exact):
        assert abs(g - e) <= 0.02 * e


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_top_tracks_sketch_bounds(spark, folder):
    con = duck_connection(data_dir(folder))
    counts = con.sql(sql._q("SELECT track_uri, count(*) AS c FROM tracks WHERE track_uri IS NOT NULL GROUP BY ALL")).df()
    n = counts.c.sum()
    c = dict(zip(counts.track_uri, counts.c))
    c20 = sorted(c.values(), reverse=True)[19]
    got = jobs.approx_top_tracks(spark, data_dir(folder)).toPandas()
    assert len(got) <= 20
    for row in got.itertuples():
        assert abs(row.est_count - c[row.track_uri]) <= 0.001 * n
        assert c[row.track_uri] >= c20 - 0.002 * n
    present = set(got.track_uri)
    for t, v in c.items():
        if v >= c20 + 0.002 * n:
            assert t in present


def test_heavy_hitters_on_made_up_skewed_items(spark):
    # Made-up items: one item holds a third of the rows, the rest are long-tailed.
    rng = np.random.default_rng(7)
    items = ["hot"] * 3000 + [f"i{int(x)}" for x in rng.zipf(1.5, 6000)]
    df = spark.createDataFrame([(s,) for s in items], "item string").repartition(5)
    est = {r.item: r.est_count for r in sketches.heavy_hitters(df, "item", k=50).collect()}
    truth = {}
    for s in items:
        truth[s] = truth.get(s, 0) + 1
    bound = len(items) / 51
    for item, e in est.items():
        assert truth[item] - bound <= e <= truth[item]
    for item, v in truth.items():
        if v > bound:
            assert item in est


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_size_quantiles_rank_error(spark, folder):
    con = duck_connection(data_dir(folder))
    sizes = np.sort(con.sql(sql._q("SELECT track_count FROM playlist_sizes")).df().track_count.to_numpy())
    n = len(sizes)
    got = jobs.approx_playlist_size_quantiles(spark, data_dir(folder)).collect()
    assert [r.quantile for r in got] == [0.5, 0.9, 0.99]
    for r in got:
        ranks = np.nonzero(sizes == r.track_count)[0] + 1
        lo, hi = ranks.min(), ranks.max()
        target = r.quantile * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n
