"""Exact search for the highest inner products through a pivot-distance index.

One added component gives all vectors the same length, which turns the highest
inner product into the smallest distance. Every vector is keyed by its nearest
pivot and its distance to it. Vectors of a pivot form rings (annuli) by that
distance. By the triangle inequality, a vector within distance t of a query has
a key within t of the query's own distance to the pivot, so a query visits only
rings that reach into that range. Its first t comes from a sample of the
collection; inside a ring it goes outward in sorted slices, t shrinks with every
better match, and it stops once the next slice lies beyond t.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mixtape.llm.vectors import is_finite_vector, longest, matrix, sample_vectors
from mixtape.session import ensure_checkpoint_dir

BLOCK_ROWS = 4096
MOST_PIVOTS = 128
RINGS = 16
_SLICE = 512
_EXACT = float(1 << 53)


@dataclass(frozen=True)
class PivotIndex:
    """Pivots, ring borders, the common squared length, and the sample that gives first bounds."""

    pivots: np.ndarray
    borders: np.ndarray
    length: float
    ids: np.ndarray
    sample: np.ndarray

    def distances(self, rows: np.ndarray, queries: bool = False) -> np.ndarray:
        """From each row to each pivot; the added component of a query is 0."""
        norm = (rows**2).sum(axis=1)
        own = np.zeros(len(rows)) if queries else np.sqrt(np.maximum(0, self.length - norm))
        pivot_norm = (self.pivots**2).sum(axis=1)
        added = np.sqrt(np.maximum(0, self.length - pivot_norm))
        square = norm[:, None] + own[:, None] ** 2 + self.length - 2 * (rows @ self.pivots.T + own[:, None] * added)
        return np.sqrt(np.maximum(0, square))


def _best(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k best matches of each query: highest score, then smallest id."""
    order = np.lexsort((ids, -scores, query))
    ranked = query[order]
    rank = np.arange(len(order)) - np.searchsorted(ranked, ranked)
    return order[rank < k]


def _search(k: int, width: int, length: float):
    """Answer a chunk of queries on one block of a ring."""
    kind = np.float64 if length < _EXACT else np.int64

    def search(group: pd.DataFrame) -> pd.DataFrame:
        asked = group[group["asks"]]
        held = group[~group["asks"]].sort_values(["distance", "id"])
        query_ids, ids = asked["id"].to_numpy(), held["id"].to_numpy()
        queries, rows = matrix(asked["vector"], width, kind), matrix(held["vector"], width, kind)
        norm = (queries.astype(np.float64) ** 2).sum(axis=1)
        own, reach, keys = asked["distance"].to_numpy(), asked["reach"].to_numpy(copy=True), held["distance"].to_numpy()
        found = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)]
        slices = [(at, min(at + _SLICE, len(keys))) for at in range(0, len(keys), _SLICE)]
        middle = float(np.median(own)) if len(own) else 0.0
        for a, b in sorted(slices, key=lambda s: max(keys[s[0]] - middle, middle - keys[s[1] - 1])):
            active = np.flatnonzero((keys[a] - own <= reach) & (own - keys[b - 1] <= reach))
            if not len(active):
                continue
            scores = np.asarray(queries[active] @ rows[a:b].T)
            least = np.partition(scores, max(0, b - a - k - 1), axis=1)[:, max(0, b - a - k - 1)]
            at, place = np.nonzero((scores >= least[:, None]) & (ids[a:b] != query_ids[active][:, None]))
            found = [
                np.concatenate((old, new))
                for old, new in zip(found, (active[at], ids[a:b][place], scores[at, place].astype(np.int64)), strict=True)
            ]
            best = _best(*found, k)
            found = [column[best] for column in found]
            count = np.bincount(found[0], minlength=len(own))
            last = np.cumsum(count) - 1
            full = np.flatnonzero(count == k)
            reach[full] = np.minimum(reach[full], _reach(norm[full], length, found[2][last[full]]))
        return pd.DataFrame({"query_id": query_ids[found[0]], "id": found[1], "score": found[2]})

    return search


def _reach(norm: np.ndarray, length: float, score: np.ndarray) -> np.ndarray:
    """The distance that belongs to a score, with room for rounding."""
    return np.sqrt(np.maximum(0, norm + length - 2 * score.astype(np.float64)) + 1e-9 * (norm + length)) + 1e-9


def scaled(vector: Column, scale: int) -> Column:
    """Each component times ``scale``, rounded down to a whole number."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))


def top_products(
    vectors: DataFrame,
    is_query: Column,
    k: int = 5,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    scale: int = 256,
    sample_rows: int = 4000,
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``id_col`` and ``score`` of each query's ``k`` best rows.

    Vectors count as whole numbers (components times ``scale``, rounded down),
    and the score is their inner product. Every row marked by ``is_query`` is
    compared with all rows but those of its own id. Ties go to the smaller id;
    a query gets fewer rows if there are fewer. Vectors that are null or hold
    null or non-finite components take no part; shorter ones are filled up with
    zeros. Ids are unique; a row repeated whole appears once. Scores are exact
    while they fit 64 bits. An empty table gives no rows.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    usable = vectors.where(is_finite_vector(F.col(vector_col)) & F.col(id_col).isNotNull())
    rows = usable.select(F.col(id_col).alias("id"), scaled(F.col(vector_col), scale).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    count, length = rows.agg(F.count("*"), F.max(square)).first()
    width, length = longest(rows, "vector"), float(length or 0)
    ids, sample = sample_vectors(rows, "id", "vector", sample_rows, max(1, width))
    if not len(ids):
        empty = "query_id long, rank int, %s long, score long" % id_col
        return vectors.sparkSession.createDataFrame([], empty)
    index = PivotIndex(sample[: int(min(MOST_PIVOTS, max(1, (count / BLOCK_ROWS) ** 0.5)))], np.zeros(0), length, ids, sample)
    borders = np.quantile(index.distances(sample).min(axis=1), np.arange(1, RINGS) / RINGS)
    index = PivotIndex(index.pivots, borders, length, ids, sample)

    def key(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            far = index.distances(matrix(batch["vector"], width))
            pivot = far.argmin(axis=1)
            distance = far[np.arange(len(far)), pivot]
            yield batch.assign(pivot=pivot, ring=np.searchsorted(index.borders, distance), distance=distance)[
                ["id", "vector", "pivot", "ring", "distance"]
            ]

    held = rows.select("id", "vector").mapInPandas(key, "id long, vector array<long>, pivot int, ring int, distance double")
    rings = held.groupBy("pivot", "ring").agg(F.min("distance"), F.max("distance"), F.count("*")).collect()
    table = np.array(sorted(map(tuple, rings)), float).reshape(-1, 5)

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """A row for every ring that may hold one of the query's best matches."""
        for batch in batches:
            queries = matrix(batch["vector"], width)
            scores = np.where(index.ids == batch["id"].to_numpy()[:, None], -np.inf, queries @ index.sample.T)
            reach = np.full(len(batch), np.inf)
            if len(index.ids) > k:
                reach = _reach((queries**2).sum(axis=1), length, np.partition(scores, -k, axis=1)[:, -k])
            own = index.distances(queries, queries=True)[:, table[:, 0].astype(int)]
            at, ring = np.nonzero((table[:, 2] - own <= reach[:, None] + 1e-6) & (own - table[:, 3] <= reach[:, None] + 1e-6))
            yield batch.iloc[at].assign(
                pivot=table[ring, 0].astype(int), ring=table[ring, 1].astype(int), distance=own[at, ring], reach=reach[at], rows=table[ring, 4].astype(int)
            )[["id", "vector", "pivot", "ring", "distance", "reach", "rows"]]

    queries = rows.where("asks").select("id", "vector").mapInPandas(
        ask, "id long, vector array<long>, pivot int, ring int, distance double, reach double, rows long"
    ).checkpoint()
    chunks = queries.groupBy("pivot", "ring").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("chunks"))
    sizes = vectors.sparkSession.createDataFrame([(int(r[0]), int(r[1]), int(r[4])) for r in rings], "pivot int, ring int, rows long")
    blocks = F.ceil(F.col("rows") / BLOCK_ROWS).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    spread = lambda n: F.pmod(F.xxhash64("id"), n).cast("int")
    # One row a ring, so bounded; rings that no query reaches drop out here.
    asked = F.broadcast(sizes.join(chunks, ["pivot", "ring"]))
    data = held.join(asked, ["pivot", "ring"]).withColumns(
        {"asks": F.lit(False), "reach": F.lit(0.0), "block": spread(blocks), "chunk": every(F.col("chunks"))}
    ).drop("chunks")
    asking = queries.join(F.broadcast(chunks), ["pivot", "ring"]).withColumns(
        {"asks": F.lit(True), "chunk": spread(F.col("chunks")), "block": every(blocks)}
    ).drop("chunks")
    found = data.unionByName(asking).groupBy("pivot", "ring", "block", "chunk").applyInPandas(
        _search(k, width, length), "query_id long, id long, score long"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")
