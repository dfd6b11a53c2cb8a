"""Whitening and hard negatives against plain numpy and Python versions on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pennant.llm import hard_negatives, whitening

SCHEMA = "vec_id long, embedding array<double>, label int, x string, key string"


def test_eigenvalue_counts_and_pairs():
    random = np.random.default_rng(0)
    for size in (1, 2, 5, 40):
        rows = random.normal(size=(3 * size, size))
        matrix = rows.T @ rows / len(rows)
        true = np.linalg.eigvalsh(matrix)[::-1]
        for shift in (0.05, 0.5, 1.0, 3.0):
            assert whitening.eigenvalues_above(matrix, shift) == (true > shift).sum()
        values, vectors = whitening.leading_pairs(matrix)
        assert np.allclose(values, true[:16], rtol=1e-12)
        assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12
    assert whitening.eigenvalues_above(np.array([[0.0, 1], [1, 0]]), 0) == 1
    values, vectors = whitening.leading_pairs(np.diag([2.0, 2, 1, 1, 0, 0]))     # equal and zero eigenvalues
    assert np.allclose(values, [2, 2, 1, 1]) and np.allclose(vectors.T @ vectors, np.eye(4))


def odd_vectors(count=300, size=20):
    """Random vectors with copies, nulls and numbers that no embedding holds."""
    random = np.random.default_rng(3)
    rows = [(k, (random.normal(size=size) * np.linspace(1, 3, size)).tolist()) for k in range(count)]
    rows += [(1000 + k, rows[5][1]) for k in range(200)] + [(7, rows[8][1]), (None, rows[9][1])]
    bad = rows[0][1][1:]
    return rows, [(1, None), (2, []), (3, [None, *bad]), (4, [float("nan"), *bad]), (5, [float("inf"), *bad])]


def test_whitened_vectors_equal_a_plain_version(spark):
    rows, bad = odd_vectors()
    table = spark.createDataFrame([(i, v, 1, "x", "k") for i, v in rows + bad], SCHEMA)
    found = whitening.whiten(table).toPandas()
    steps = np.array([np.floor(np.array(v) * 64) + 1_000_000 for _, v in rows]).astype(np.int64)
    fit = np.unique(steps, axis=0)
    centre, n = fit.sum(0) / len(fit), len(fit)
    covariance = np.cov((fit - centre).T, bias=True)
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:16], vectors[:, ::-1][:, :16]
    assert len(found) == 16 * len(rows) and set(found["n"]) == {n}
    assert found["identity_error"].max() < 1e-10
    deviation = ((n * steps - fit.sum(0)) ** 2).sum(1)
    assert sorted(found["deviation"]) == sorted(np.repeat(deviation, 16))
    for k in range(16):
        own = found[found["component"] == k + 1]
        assert np.allclose(own["explained"], values[k] / covariance.trace(), rtol=1e-10)
        plain = (steps - centre) @ vectors[:, k] / np.sqrt(values[k])
        assert np.allclose(sorted(abs(own["whitened"])), sorted(abs(plain)), atol=1e-9)
    # one sign for all rows: equal vectors have equal values
    equal = found[found["vec_id"].isin([5, 1000, 1199])].groupby("component")["whitened"].nunique()
    assert set(equal) == {1}


def test_whitening_of_few_and_unequal_vectors(spark):
    def table(*vectors):
        return spark.createDataFrame([(k, v, 1, "x", "k") for k, v in enumerate(vectors)], SCHEMA)

    assert whitening.whiten(table()).columns[:2] == ["vec_id", "component"]
    assert whitening.whiten(table()).count() == 0
    assert whitening.whiten(table([1.0, 2.0], [1.0, 2.0], None)).count() == 0     # no variance
    mixed = whitening.whiten(table([1.0, 2.0], [0.0, 2.0], [1.0], [3.0])).collect()
    assert sorted((r.vec_id, r.component, round(abs(r.whitened), 9)) for r in mixed) == [(k, 1, 1.0) for k in range(4)]


def test_hilbert_curve_visits_every_cell_by_single_steps():
    for dimensions, bits in ((2, 3), (3, 2), (4, 2)):
        grid = np.indices([1 << bits] * dimensions).reshape(dimensions, -1).T
        number = hard_negatives.hilbert_numbers(grid, bits)
        assert sorted(number) == list(range(len(grid)))
        path = grid[np.argsort(number)]
        assert (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def plain_negatives(rows, anchors):
    steps = {i: (np.floor(np.array(v) * 256).astype(np.int64), label) for i, v, label in rows}
    out = set()
    for a in anchors & set(steps):
        x, label = steps[a]
        ranked = sorted((-int(x @ y), i, own) for i, (y, own) in steps.items() if i != a)
        for p, positive, own in [r for r in ranked if r[2] == label][:5]:
            near = [(s, i) for s, i, other in ranked if other != label and 50 * -p <= 100 * -s <= 95 * -p][:3]
            out |= {(a, positive, k, i, -p, -s) for k, (s, i) in enumerate(near, 1)}
    return out


@pytest.mark.parametrize("block, wave", [(1024, 32 << 20), (16, 1000)])
def test_hard_negatives_equal_a_plain_search(spark, monkeypatch, block, wave):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    monkeypatch.setattr(hard_negatives, "WAVE_BYTES", wave)
    random = np.random.default_rng(6)
    centres = random.normal(size=(12, 14))
    rows = [(k, (centres[k % 12] + random.normal(size=14) * 0.3).tolist(), int(random.integers(0, 3)))
            for k in range(400)]
    rows += [(1000 + k, rows[40][1], k % 3) for k in range(150)]     # a hot group of equal vectors
    bad = [(2000, None, 1), (2001, rows[0][1], None), (2002, [float("nan")] * 14, 1), (2003, [None] * 14, 1),
           (None, rows[0][1], 1), (2040, [1.0, 2.0], 1)]
    table = spark.createDataFrame([(i, v, label, "x", "k") for i, v, label in rows + bad], SCHEMA)
    found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 20 == 0)
    expected = plain_negatives(rows, {i for i, _, _ in rows if i % 20 == 0})
    assert {tuple(r) for r in found.collect()} == expected and found.count() == len(expected) > 100


def test_blocks_out_of_reach_are_not_read():
    one = np.ones((1, 1))
    search = hard_negatives.Search(np.array([1]), np.array([0]), np.array([[2.0, -1.0]]), 10 * one, 20 * one, True, 1)
    low, high = np.array([[0.0, 0], [4, 0], [20, 0]]), np.array([[4.0, 9], [9, 3], [30, 5]])
    assert search.reachable(low, high, search.low)[0].tolist() == [False, True, False]


def test_no_vectors_give_no_negatives(spark):
    table = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.mine_hard_negatives(table, F.lit(True)).count() == 0
