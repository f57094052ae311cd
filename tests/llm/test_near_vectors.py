"""Near-equal vectors against the full cosine matrix."""

import numpy as np
import pytest

from mixtape.llm.near_vectors import near_vector_groups

SCHEMA = "vec_id long, embedding array<double>, node string, vector string, links string"


def near_equal_vectors() -> np.ndarray:
    """Groups around common centres, with cosines on both sides of the threshold."""
    random = np.random.default_rng(4)
    centres = random.standard_normal((60, 16))
    rows = np.repeat(centres, 10, axis=0) + random.standard_normal((600, 16)) * random.uniform(0.02, 0.3, (600, 1))
    return np.concatenate((rows, rows[:5], 3 * rows[5:8]))


def plain_groups(rows: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.95
    np.fill_diagonal(close, True)
    least, before = ids.copy(), None
    while before is None or (least != before).any():
        before = least
        least = np.where(close, least[None, :], ids.max()).min(axis=1)
    return close.sum(axis=1) - 1, least


@pytest.mark.parametrize("cell_rows", [2000, 20])
def test_groups_equal_all_pairs(spark, monkeypatch, cell_rows):
    monkeypatch.setattr("mixtape.llm.near_vectors.CELL_ROWS", cell_rows)
    monkeypatch.setattr("mixtape.llm.near_vectors.BLOCK_ROWS", 64)
    rows = near_equal_vectors()
    ids = np.random.default_rng(5).permutation(len(rows)) + 100
    links, least = plain_groups(rows, ids)
    table = spark.createDataFrame([(int(i), row.tolist(), "", "", "") for i, row in zip(ids, rows, strict=True)], SCHEMA)
    found = {row.vec_id: row for row in near_vector_groups(table).collect()}
    assert len(found) == len(rows)
    missed = links.sum() - sum(row.n_links for row in found.values())
    assert 0 <= missed <= 0.01 * links.sum()
    same = sum(found[i].component_id == own for i, own in zip(ids.tolist(), least.tolist(), strict=True))
    assert same >= 0.99 * len(rows)
    assert all(row.kept == (row.vec_id == row.component_id) for row in found.values())


def test_odd_vectors_link_with_nothing(spark):
    odd = [None, [], [0.0, 0.0], [None, 1.0], [float("nan"), 1.0], [float("inf"), 1.0]]
    rows = [(i, vector, "", "", "") for i, vector in enumerate([*odd, [1.0, 0.0], [2.0], [1.0, 0.0]])]
    found = sorted(map(tuple, near_vector_groups(spark.createDataFrame(rows, SCHEMA)).collect()))
    assert found == [(i, 0, i, True) for i in range(6)] + [(6, 2, 6, True), (7, 2, 6, False), (8, 2, 6, False)]
    assert near_vector_groups(spark.createDataFrame([], SCHEMA)).count() == 0
