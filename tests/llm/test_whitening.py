"""Embedding whitening against numpy's own eigenvectors."""

import numpy as np
import pytest

from tidemark.llm.whitening import count_above, greatest_components, tridiagonal, whiten


def covariances():
    rng = np.random.default_rng(5)
    for size in (1, 2, 7, 40, 90):
        yield np.cov(rng.normal(size=(2 * size + 3, size)).T, bias=True).reshape(size, size)
    yield np.cov(rng.normal(size=(9, 30)).T)  # variance in eight directions only
    yield np.diag([5.0] * 20 + [3.0] * 20 + list(range(9)))
    yield np.eye(50)
    yield np.zeros((3, 3))


@pytest.mark.parametrize("a", list(covariances()))
def test_components_equal_direct_solution(a):
    right = np.linalg.eigvalsh(a)[::-1]
    values, vectors = greatest_components(a, 24)
    assert len(values) == min(24, (right > 1e-12 * max(right[0], 1)).sum())
    np.testing.assert_allclose(values, right[: len(values)], rtol=1e-11)
    np.testing.assert_allclose(a @ vectors, vectors * values, atol=1e-12 * max(right[0], 1))
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)
    for shift in (right.mean() + 0.01, right[0] / 3):
        assert count_above(*tridiagonal(a), shift) == (right > shift).sum()


SCHEMA = "vec_id bigint, embedding array<float>, x string"


def test_rows_with_gaps_repeats_and_odd_lengths(spark):
    rng = np.random.default_rng(6)
    good = [(i // 2, rng.normal(size=5).tolist(), "x") for i in range(40)] * 2 + [(None, [9.0] * 5, None)]
    bad = [(90, None, "x"), (91, [], "x"), (92, [1.0, None, 1.0, 1.0, 1.0], "x"), (93, [float("nan")] * 5, "x"), (94, [float("-inf")] * 5, "x"), (95, [1.0] * 4, "x")]
    found = whiten(spark.createDataFrame(good + bad, SCHEMA).repartition(5), components=3).collect()
    x = np.floor(64 * np.array([v for _, v, _ in good], np.float32).astype(float)).astype(int) + 1_000_000
    n, sums = len(x), x.sum(0)
    assert len(found) == n and {r.vec_id for r in found} == {i for i, _, _ in good}
    assert sorted(r.deviation for r in found) == sorted(((n * x - sums) ** 2).sum(1))
    white = np.array([r.whitened for r in found])
    np.testing.assert_allclose(np.cov(white.T, bias=True), np.eye(3), atol=1e-10)
    values = np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1]
    np.testing.assert_allclose(found[0].explained, values[:3] / values.sum(), rtol=1e-9)
    assert found[0].n == n and found[0].identity_error < 1e-10


def test_no_rows_and_no_variance(spark):
    assert whiten(spark.createDataFrame([(1, None, "x")], SCHEMA)).collect() == []
    alike = whiten(spark.createDataFrame([(1, [1.0, 2.0], "x")] * 3, SCHEMA)).collect()
    assert [(r.deviation, r.whitened, r.explained, r.identity_error) for r in alike] == [(0, [], [], 0.0)] * 3
    huge = whiten(spark.createDataFrame([(1, [1e30, 2.0], "x"), (2, [-1e30, 3.0], "x")], SCHEMA)).collect()
    assert [r.deviation for r in huge] == [None, None]
