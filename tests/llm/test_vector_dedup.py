"""Groups of near vectors against all pairs. All vectors are made up for the tests."""

import numpy as np
import pytest

from tapline.llm import vector_dedup
from tapline.llm.vector_dedup import near_vectors

VECTORS = "vec_id long, embedding array<{}>, root int, n_links string"


def expected(rows):
    usable = [v is not None and any(v) and all(x is not None and np.isfinite(x) for x in v) for _, v in rows]
    width = max(len(v or []) for _, v in rows)
    units = np.array([np.pad(np.array(v, dtype=float), (0, width - len(v))) if ok else np.zeros(width) for (_, v), ok in zip(rows, usable)])
    norms = np.linalg.norm(units, axis=1, keepdims=True)
    units = np.divide(units, norms, out=np.zeros_like(units), where=norms > 0)
    linked = units @ units.T >= 0.9
    np.fill_diagonal(linked, False)
    root = np.array([i for i, _ in rows])
    for _ in rows:
        root = np.minimum(root, np.where(linked, root, root.max()).min(axis=1))
    return sorted((i, int(n), int(r), i == r) for (i, _), n, r in zip(rows, linked.sum(axis=1), root))


def made_up(rng):
    near = lambda base, n, noise: base + noise * rng.standard_normal((n, 24)) / 24**0.5
    unit = lambda: (v := rng.standard_normal(24)) / np.linalg.norm(v)
    parts = [np.array([unit() for _ in range(300)])]
    parts += [near(unit(), n, noise) for n, noise in ((2, 0.1), (3, 0.3), (40, 0.3), (400, 0.15), (300, 0.35))]
    a, b = unit(), unit()
    b -= a * (a @ b)
    b /= np.linalg.norm(b)
    # Two dense groups about 24 degrees apart: whose lists are full of their own members.
    parts += [near(a, 150, 0.05), near(a * np.cos(0.42) + b * np.sin(0.42), 150, 0.05)]
    parts += [np.repeat([unit()], 60, axis=0), np.array([a * np.cos(0.4 * i + 1.5) + b * np.sin(0.4 * i + 1.5) for i in range(6)])]
    vectors = [v.astype(np.float32).tolist() for v in rng.permutation(np.concatenate(parts))]
    odd = [None, [], [0.0] * 24, [float("nan")] + [1.0] * 23, [None] + [1.0] * 23, [float("inf")] * 24, [1.0], [2.0, 0.1], [1e-30] * 24]
    return [(3 * i, v) for i, v in enumerate(vectors + odd)]


@pytest.mark.parametrize("kind", ["float", "double"])
def test_groups_and_counts_equal_those_of_all_pairs(spark, kind, monkeypatch):
    monkeypatch.setattr(vector_dedup, "BLOCK", 64)
    rows = made_up(np.random.default_rng(13))
    found = near_vectors(spark.createDataFrame([(*row, 1, "x") for row in rows], VECTORS.format(kind)))
    assert sorted(tuple(r) for r in found.collect()) == expected(rows)


def test_rows_without_an_id_and_repeated_ids(spark):
    rows = [(None, [1.0, 0.0]), (5, [1.0, 0.0]), (5, [1.0, 0.0]), (5, [0.0, 1.0]), (4, [0.0, 2.0])]
    found = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted(map(tuple, found), key=str) == [(4, 1, 4, True), (5, 1, 4, False), (5, 1, 5, True), (5, 1, 5, True), (None, 0, None, True)]


def test_empty_tables(spark):
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
