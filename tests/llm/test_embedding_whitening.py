import math

import numpy as np
import pytest

from labelwork.llm import embedding_whitening as W


def matrix_with(values, seed=1):
    q = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))[0]
    return q, (q * np.array(values)) @ q.T


@pytest.mark.parametrize("values", [
    [9, 5, 4, 3, 2, 1, 0.5], [9, 9, 9, 1, 1, 0, 0], [5, 5 - 1e-7, 5 - 2e-7, 2, 1, 1e-3], [1, 1, 1, 1], [3], [0, 0, 0],
    [1e9, 1e9 - 1e-3, 7, 3, 1e-4], list(np.geomspace(1, 1e-6, 64))])
def test_eigenvectors(values):
    q, matrix = matrix_with(values)
    matrix = (matrix + matrix.T) / 2
    found, vectors = W.eigenvectors(matrix)
    scale = max(np.abs(matrix).max(), 1e-300)
    assert np.abs(found - sorted(values, reverse=True)).max() <= 1e-14 * len(values) * scale
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 2e-15
    assert np.abs(matrix @ vectors - vectors * found).max() <= 4e-15 * scale * len(values) ** 0.5


def test_clusters_are_told_apart():
    # Single precision sees no difference between the first three eigenvalues.
    q, matrix = matrix_with([5, 5 - 1e-6, 5 - 2e-6, 1])
    vectors = W.eigenvectors((matrix + matrix.T) / 2)[1]
    assert np.abs(np.abs(q.T @ vectors) - np.eye(4)).max() < 1e-8


def test_whole_rows(spark):
    rng = np.random.default_rng(3)
    vectors = [(i, v.astype(np.float32).tolist()) for i, v in enumerate(rng.normal(size=(400, 12)) * np.linspace(0.1, 1, 12))]
    vectors += [(1000 + i, vectors[5][1]) for i in range(150)] + [(7, vectors[7][1]), (None, vectors[8][1]), (2000, [0.5])]
    odd = [(3000, None), (3001, [math.nan] * 12), (3002, [None] * 12), (3003, [math.inf] + [0.0] * 11)]
    df = spark.createDataFrame([(*r, 1) for r in vectors + odd], "vec_id long, embedding array<float>, x int").repartition(5)
    got = W.whiten(df).collect()
    whole = [(i, np.floor(256 * np.pad(np.array(v, np.float64), (0, 12 - len(v)))).astype(int)) for i, v in vectors]
    fit = np.array(sorted({tuple(x) for _, x in whole}))
    n, sums = len(fit), fit.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert sorted(str((r.vec_id, r.component, r.n, r.deviation)) for r in got) == sorted(
        str((i, c, n, int(((n * x - sums) ** 2).sum()))) for i, x in whole for c in (1, 2, 3, 4))
    by_id = {}
    for r in got:
        by_id.setdefault(r.vec_id, {})[r.component] = r
    assert max(r.identity_error for r in got) < 1e-10 and len({r.identity_error for r in got}) == 1
    for c in (1, 2, 3, 4):
        expected = {i: (x - sums / n) @ directions[:, -c] / math.sqrt(values[-c]) for i, x in whole}
        sign = np.sign(expected[0] * by_id[0][c].whitened)
        assert max(abs(sign * expected[i] - by_id[i][c].whitened) for i in expected) < 1e-9
        assert abs(by_id[0][c].explained - values[-c] / values.sum()) < 1e-9


def test_directions_without_variance(spark):
    def whiten(rows):
        return W.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()

    assert whiten([]) == whiten([(1, None)]) == whiten([(1, [])]) == whiten([(1, [1.0, 2.0])]) == whiten([(1, [3.0]), (2, [3.0])]) == []
    assert sorted((r.vec_id, r.component, abs(r.whitened), r.deviation) for r in whiten([(1, [0.0, 1.0]), (2, [1.0, 1.0])])) == [
        (1, 1, 1.0, 65536), (2, 1, 1.0, 65536)]
    assert {r.deviation for r in whiten([(1, [0.0]), (2, [1e15])])} == {None}
