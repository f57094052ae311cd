"""Groups of near-equal embeddings through an inverted multi-index.

Vectors of length one are cut in halves, and each half has its own codebook;
pairs of codewords form a grid of cells. A vector lives in the cell of its
nearest codewords. It also visits other cells in ascending order of how far it
would have to move to live there (multi-sequence traversal) and stops where a
partner at the similarity threshold would be found with the target recall. The
stopping distance is measured on pairs made at exactly that similarity in
random directions, so closer pairs are found more surely still. Vectors that
meet in a cell are verified by their exact cosine.

Equal vectors are compared once. Cells are cut into blocks of bounded size, and
a block returns link counts and a spanning forest, never its pairs.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixtape.llm.components import connected_components
from mixtape.llm.vectors import is_finite_vector, longest, matrix, sample_vectors
from mixtape.session import ensure_checkpoint_dir

CELL_ROWS = 2000
BLOCK_ROWS = 2048
MOST_CODEWORDS = 256


@dataclass(frozen=True)
class MultiIndex:
    """The codebooks of both halves and the squared distance at which a traversal stops."""

    books: tuple[np.ndarray, np.ndarray]
    reach: float

    def detours(self, rows: np.ndarray) -> list[np.ndarray]:
        """For each half: the squared distance from each row to the region of each codeword (0 for its own)."""
        found = []
        for half, book in zip(np.array_split(rows, 2, axis=1), self.books, strict=True):
            far = (half**2).sum(axis=1)[:, None] - 2 * half @ book.T + (book**2).sum(axis=1)
            own = far.argmin(axis=1)
            apart = np.sqrt(np.maximum(((book[own][:, None, :] - book[None, :, :]) ** 2).sum(axis=2), 1e-30))
            found.append((np.maximum(0, far - far.min(axis=1, keepdims=True)) / (2 * apart)) ** 2)
        return found

    def cells(self, rows: np.ndarray) -> list[list[int]]:
        """The cells each row visits, its own first."""
        first, second = self.detours(rows)
        orders = np.argsort(first, axis=1, kind="stable"), np.argsort(second, axis=1, kind="stable")
        first, second = np.take_along_axis(first, orders[0], 1), np.take_along_axis(second, orders[1], 1)
        return [
            [int(a[i]) * len(self.books[1]) + int(b[j]) for i, j in _nearest_cells(x, y, self.reach)]
            for x, y, a, b in zip(first, second, *orders, strict=True)
        ]


def _nearest_cells(first: np.ndarray, second: np.ndarray, reach: float) -> Iterator[tuple[int, int]]:
    """Pairs of places in two ascending lists by ascending sum, up to ``reach``; the first pair in any case."""
    queue = [(float(first[0] + second[0]), 0, 0)]
    while queue:
        total, i, j = heapq.heappop(queue)
        if total > reach and i + j:
            return
        yield i, j
        if j + 1 < len(second):
            heapq.heappush(queue, (float(first[i] + second[j + 1]), i, j + 1))
        if j == 0 and i + 1 < len(first):
            heapq.heappush(queue, (float(first[i + 1] + second[0]), i + 1, 0))


def _codebook(rows: np.ndarray, size: int, random: np.random.Generator, rounds: int = 10) -> np.ndarray:
    """Lloyd's k-means from random rows."""
    book = rows[random.choice(len(rows), min(size, len(rows)), replace=False)]
    for _ in range(rounds):
        own = ((book**2).sum(axis=1) - 2 * rows @ book.T).argmin(axis=1)
        for i in range(len(book)):
            if (own == i).any():
                book[i] = rows[own == i].mean(axis=0)
    return book


def fit_multi_index(sample: np.ndarray, rows: int, threshold: float, recall: float, seed: int = 11) -> MultiIndex:
    """Codebooks for a collection of ``rows`` vectors, from a bounded sample of unit vectors.

    With ``recall`` 1 the traversal stops only where no partner can be.
    """
    random = np.random.default_rng(seed)
    size = int(min(MOST_CODEWORDS, max(1, round((rows / CELL_ROWS) ** 0.5))))
    books = tuple(_codebook(half, size, random) for half in np.array_split(sample, 2, axis=1))
    index = MultiIndex(books, 2 - 2 * threshold + 1e-9)
    if recall >= 1 or sample.shape[1] < 2:
        return index
    side = random.standard_normal(sample.shape)
    side -= (side * sample).sum(axis=1, keepdims=True) * sample
    side /= np.maximum(np.linalg.norm(side, axis=1, keepdims=True), 1e-12)
    partner = threshold * sample + (1 - threshold**2) ** 0.5 * side
    needed = sum(
        np.take_along_axis(there, home.argmin(axis=1)[:, None], 1)[:, 0]
        for there, home in zip(index.detours(sample), index.detours(partner), strict=True)
    )
    return MultiIndex(books, min(index.reach, float(np.quantile(needed, recall, method="higher")) + 1e-9))


def _placed(nodes: DataFrame, index: MultiIndex, width: int) -> DataFrame:
    """One row for every cell a vector lives in or visits."""

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = matrix(batch["vector"], width)
            batch["cells"] = index.cells(rows / np.linalg.norm(rows, axis=1, keepdims=True))
            yield batch

    placed = nodes.mapInPandas(place, "node long, copies long, vector array<double>, cells array<int>")
    return placed.select("*", F.posexplode("cells").alias("visit", "cell"))


def _met(width: int, threshold: float):
    """Compare the residents of a block with the vectors that meet them there."""

    def met(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["base", "node"])
        base, probe = group[group["base"]], group[~group["base"]]
        rows, others = matrix(base["vector"], width), matrix(probe["vector"], width)
        rows /= np.linalg.norm(rows, axis=1, keepdims=True)
        others /= np.linalg.norm(others, axis=1, keepdims=True)
        close = rows @ others.T >= threshold
        ids, other_ids = base["node"].to_numpy(), probe["node"].to_numpy()
        close &= ids[:, None] != other_ids[None, :]
        near, other_near = np.flatnonzero(close.any(axis=1)), np.flatnonzero(close.any(axis=0))
        if not len(near):
            return pd.DataFrame({"node": [], "links": [], "to": []}, dtype=np.int64)
        close = close[np.ix_(near, other_near)]
        base, probe = base.iloc[near], probe.iloc[other_near]
        ids, other_ids = ids[near], other_ids[other_near]

        # A resident counts everyone. A visitor counts a resident here only if that one doesn't visit the visitor's home.
        visits = {cell: np.array([cell in cells for cells in base["cells"]]) for cell in {cells[0] for cells in probe["cells"]}}
        alone = np.array([~visits[cells[0]] for cells in probe["cells"]]).reshape(len(probe), len(base)).T
        far = np.iinfo(np.int64).max
        counts = close @ probe["copies"].to_numpy()
        other_counts = (close & alone).T @ base["copies"].to_numpy()

        least, before = np.minimum(ids, np.where(close, other_ids, far).min(axis=1)), None
        while before is None or (least != before).any():
            before = least
            other_least = np.minimum(other_ids, np.where(close, least[:, None], far).min(axis=0))
            least = np.minimum(least, np.where(close, other_least, far).min(axis=1))
        return pd.DataFrame(
            {
                "node": np.concatenate((ids, other_ids)),
                "links": np.concatenate((counts, other_counts)),
                "to": np.concatenate((least, other_least)),
            }
        )

    return met


def near_vector_groups(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    threshold: float = 0.95,
    recall: float = 0.999,
    sample_rows: int = 5000,
) -> DataFrame:
    """``id_col``, ``n_links``, ``component_id`` and ``kept`` for every row.

    Two vectors link if their cosine, in double precision, reaches
    ``threshold``. ``n_links`` counts the other rows linked directly,
    ``component_id`` is the smallest id reachable over links, and ``kept``
    marks the row that has it. Vectors that are null, zero, or hold null or
    non-finite components link with nothing. Shorter vectors are filled up with
    zeros. Ids are unique; a row repeated whole counts as a copy of itself. An
    empty table gives no rows.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    own = vectors.select(F.col(id_col).alias("_id"), F.col(vector_col).cast("array<double>").alias("_vector"))
    usable = is_finite_vector(F.col("_vector")) & F.exists("_vector", lambda x: x != 0)
    nodes = (
        own.where(usable).groupBy(F.col("_vector").alias("vector")).agg(F.min("_id").alias("node"), F.count("*").alias("copies"))
    ).select("node", "copies", "vector").checkpoint()
    count, width = nodes.count(), longest(nodes, "vector")
    if count > 1:
        _, sample = sample_vectors(nodes, "node", "vector", sample_rows, width)
        index = fit_multi_index(sample / np.linalg.norm(sample, axis=1, keepdims=True), count, threshold, recall)
        placed = _placed(nodes, index, width)
        blocks = lambda rows: F.ceil(rows / BLOCK_ROWS).cast("int")
        crowd = placed.groupBy("cell").agg(blocks(F.count_if(F.col("visit") == 0)).alias("homes"), blocks(F.count("*")).alias("guests"))
        dealt = placed.join(F.broadcast(crowd.where("homes > 0")), "cell")
        spread = lambda n: F.pmod(F.xxhash64("node"), n).cast("int")
        every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
        base = dealt.where("visit = 0").withColumns({"base": F.lit(True), "home": spread(F.col("homes")), "guest": every("guests")})
        probe = dealt.withColumns({"base": F.lit(False), "guest": spread(F.col("guests")), "home": every("homes")})
        met = base.unionByName(probe).select("cell", "home", "guest", "base", "node", "copies", "vector", "cells")
        found = met.groupBy("cell", "home", "guest").applyInPandas(_met(width, threshold), "node long, links long, to long").checkpoint()
        links = found.groupBy("node").agg(F.sum("links").alias("links"))
        parts = connected_components(found.select("node", "to"))
        nodes = nodes.join(links, "node", "left").join(parts, "node", "left")
    else:
        nodes = nodes.withColumns({"links": F.lit(0), "component": F.col("node")})
    known = nodes.select(
        F.col("vector").alias("_vector"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"),
    )
    return own.join(known, "_vector", "left").select(
        F.col("_id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "_id").alias("component_id"),
        F.coalesce(F.col("_id") == F.col("component_id"), F.lit(True)).alias("kept"),
    )
