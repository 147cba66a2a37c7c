"""Whitened vectors against numpy's own eigenvectors."""

import numpy as np
import pytest

from sluice.llm.spectrum import count_above, leading_eigenpairs
from sluice.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, n int, whitened string"  # the last two clash with result names


@pytest.mark.parametrize("n", [1, 2, 5, 40])
def test_counts_and_eigenpairs_with_ties_zeros_and_tiny_values(n):
    rng = np.random.default_rng(n)
    turn = np.linalg.qr(rng.normal(size=(n, n)))[0]
    for values in (rng.random(n), np.ones(n), np.r_[np.ones(n - n // 2), np.zeros(n // 2)], 10.0 ** -np.arange(n), np.zeros(n)):
        matrix = (turn * values) @ turn.T
        matrix = (matrix + matrix.T) / 2
        for shift in (0.501, 0.2503, -0.1):
            assert count_above(matrix, shift) == (values > shift).sum()
        found, vectors = leading_eigenpairs(matrix, 4)
        most = np.sort(values)[::-1][:4]
        assert len(found) >= (most > 1e-10).sum()
        assert np.allclose(found, most[: len(found)], atol=1e-13)
        assert np.abs(matrix @ vectors.T - vectors.T * found).max(initial=0) < 1e-13
        assert np.allclose(vectors @ vectors.T, np.eye(len(found)), atol=1e-9)


def test_every_usable_row_is_whitened_and_copies_count_once(spark):
    rng = np.random.default_rng(3)
    points = (rng.normal(size=(300, 6)) * [5, 4, 3, 2, 1, 0.5] + 7).astype(np.float32)
    vectors = [*points.tolist(), *[points[0].tolist()] * 500]
    nan, inf = float("nan"), float("inf")
    rows = [(i, v, 1, "x") for i, v in enumerate(vectors)] + [(9000 + i, v, None, None) for i, v in enumerate([None, [], [1.0, None, 2.0, 3.0, 4.0, 5.0], [nan] * 6, [1.0] * 5 + [inf], [1e30] * 6])]
    found = whiten(spark.createDataFrame(rows, SCHEMA).repartition(7)).collect()
    x = np.floor(256 * np.array(vectors, float)).astype(int)
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(distinct.T, bias=True))
    wanted = ((x - sums / n) @ directions / np.sqrt(values))[:, ::-1]
    assert len(found) == 4 * len(vectors)
    signs = {}
    for r in found:
        i, k = r["vec_id"], r["component"]
        want = wanted[i, k - 1]
        assert abs(abs(r["whitened"]) - abs(want)) < 1e-9
        if abs(want) > 1e-6:
            signs.setdefault(k, set()).add(np.sign(want) == np.sign(r["whitened"]))
        assert r["n"] == n and r["deviation"] == int(((n * x[i] - sums) ** 2).sum())
        assert abs(r["explained"] - values[-k] / values.sum()) < 1e-12 and r["identity_error"] < 1e-9
    assert all(len(s) == 1 for s in signs.values())


def test_short_vectors_end_in_zeros_and_flat_directions_are_left_out(spark):
    rows = [(1, [1.0], 0, ""), (2, [1.0, 0.0], 0, ""), (3, [2.0, 0.0], 0, ""), (3, [2.0, 0.0], 0, "")]
    found = whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r["vec_id"], r["component"], r["n"], round(r["whitened"], 9)) for r in found) == [(1, 1, 2, -1.0), (2, 1, 2, -1.0), (3, 1, 2, 1.0), (3, 1, 2, 1.0)]


def test_tables_without_variance_give_no_rows(spark):
    for rows in ([], [(1, None, 0, "")], [(1, [1.0, 2.0], 0, ""), (2, [1.0, 2.0], 0, "")]):
        assert whiten(spark.createDataFrame(rows, SCHEMA)).collect() == []
