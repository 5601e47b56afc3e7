"""Whitening against a full eigendecomposition, and near-duplicate embeddings against all pairs."""

import numpy as np
import pytest

from tern.llm import embedding_dedup, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, x string, node long, links long, n int"


def _table(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [None if e is None else float(e) for e in v], label, "x", 1, 1, 1) for i, v, label in rows], SCHEMA)


def _odd_rows(width):
    nan, infinite = [float("nan")] + [1.0] * (width - 1), [float("inf")] + [1.0] * (width - 1)
    return [(9001, None, 1), (9002, [None] + [1.0] * (width - 1), 1), (9003, nan, 1), (9004, infinite, 1)]


def test_whitening_equals_an_eigendecomposition(spark):
    random = np.random.default_rng(3)
    vectors = random.standard_normal((300, 6)) * [3, 2, 1, 1, 0.5, 0]
    rows = [(i, v, 1) for i, v in enumerate(vectors)] + [(1000 + i, vectors[0], 1) for i in range(50)]
    found = whitening.whitened_components(_table(spark, rows + _odd_rows(6)), components=4).toPandas()
    assert len(found) == 4 * 350 and set(found.n) == {300} and found.identity_error.max() < 1e-9
    x = np.floor(64 * np.array([v for _, v, _ in rows]).astype(np.float32).astype(float))
    distinct = np.unique(x, axis=0)
    away = x - distinct.mean(axis=0)
    values, parts = np.linalg.eigh(np.cov(distinct.T, bias=True))
    expected = away @ parts[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    actual = found.sort_values(["vec_id", "component"]).whitened.to_numpy().reshape(-1, 4)
    assert np.allclose(np.abs(actual), np.abs(expected), atol=1e-9)
    assert np.allclose(found.explained[:4], values[::-1][:4] / values.sum())
    deviations = found.drop_duplicates("vec_id").sort_values("vec_id").deviation
    assert np.allclose(deviations, 300.0**2 * (away**2).sum(axis=1))


def test_bidiagonalisation_finds_repeated_and_missing_directions():
    random = np.random.default_rng(5)
    left, right = np.linalg.qr(random.standard_normal((40, 8)))[0], np.linalg.qr(random.standard_normal((8, 8)))[0]
    lengths = np.array([5, 5, 5, 2, 2, 1, 0, 0.0])
    matrix = left * lengths @ right.T
    directions, values = whitening.bidiagonalise(lambda w: np.append((matrix @ w) @ (matrix @ w), matrix.T @ (matrix @ w)), 8)
    assert np.allclose(values, lengths, atol=1e-9)
    assert np.allclose(directions.T @ directions, np.eye(8))
    assert np.allclose(np.linalg.norm(matrix @ directions, axis=0), lengths, atol=1e-9)


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0], 1), (2, [1.0, 2.0], 1)], _odd_rows(2)])
def test_whitening_without_variance_gives_no_rows(spark, rows):
    assert whitening.whitened_components(_table(spark, rows)).count() == 0


def _all_pairs(rows, least):
    """Number of links and smallest connected id of every vector, by comparing each with every other."""
    usable = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows if i < 9000 and label is not None and np.any(v)}
    labels = {i: label for i, _, label in rows}
    linked = {a: [b for b in usable if a != b and labels[a] == labels[b] and usable[a] @ usable[b] >= least] for a in usable}
    roots = {i: i for i, _, _ in rows}
    while (smaller := {i: min([roots[i], *[roots[j] for j in linked.get(i, [])]]) for i in roots}) != roots:
        roots = smaller
    return {i: (len(linked.get(i, [])), roots[i], roots[i] == i) for i in roots}


@pytest.mark.parametrize("shard_size", [40, 8192])
def test_near_duplicates_equal_all_pairs(spark, shard_size):
    random = np.random.default_rng(7)
    base = random.standard_normal((250, 16)).astype(np.float32)
    # One group holds a third of the vectors, a chain links vectors that are not linked directly, and some are equal.
    group = base[0] + 0.08 * random.standard_normal((120, 16)).astype(np.float32)
    chain = [np.cos(0.15 * i) * np.eye(16)[0] + np.sin(0.15 * i) * np.eye(16)[1] for i in range(8)]
    vectors = [*base, *group, *np.array(chain, np.float32), base[5], base[5], base[6], np.zeros(16)]
    rows = [(i, v.tolist(), i % 2 if i < 250 else 0) for i, v in enumerate(vectors)] + [(800, base[0].tolist(), None)]
    settings = embedding_dedup.GraphSettings(shard_size=shard_size)
    found = embedding_dedup.near_duplicates(_table(spark, rows + _odd_rows(16)), 0.98, settings).collect()
    assert {r.vec_id: tuple(r)[1:] for r in found} == _all_pairs(rows + _odd_rows(16), 0.98)


def test_near_duplicates_of_repeated_rows_and_of_nothing(spark):
    assert embedding_dedup.near_duplicates(_table(spark, [])).count() == 0
    twice = embedding_dedup.near_duplicates(_table(spark, [(4, [1.0, 0.0], 1), (4, [1.0, 0.0], 1), (None, [1.0, 0.0], 1)]))
    assert sorted(map(tuple, twice.collect()), key=repr) == [(4, 1, 4, True), (4, 1, 4, True), (None, 0, None, True)]
