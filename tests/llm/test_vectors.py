"""Whitening and clustering of vectors, compared with plain numpy over the same rows."""

import hashlib

import numpy as np
import pytest

from churnscope.llm import clustering, whitening
from churnscope.llm.vector_blocks import finite_vectors, packed, total

SCHEMA = "vec_id long, embedding array<double>, label int, cluster string"


@pytest.fixture(scope="module")
def drawn():
    """Vectors of 24 dimensions, two of them much stronger than the others, some repeated."""
    rng = np.random.default_rng(3)
    x = rng.standard_normal((700, 24)) * np.r_[3.0, 2.5, np.linspace(0.5, 0.4, 22)] @ np.linalg.qr(rng.standard_normal((24, 24)))[0]
    return np.concatenate([x, x[:50]])


def table(spark, x, *more):
    """The rows of ``x`` with null, broken and odd-sized vectors between them."""
    width = len(x[0]) if len(x) else 3
    odd = [None, [None] * width, [float("nan")] * width, [float("inf")] + [0.0] * (width - 1), [], [1.0], *more]
    rows = [(k, v, None, "own") for k, v in enumerate([*np.asarray(x).tolist(), *odd])]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def expected_spectrum(x):
    whole = np.floor(1024 * x) + 100_000
    off = whole - whole.mean(0)
    values, directions = np.linalg.eigh(off.T @ off / len(x))
    return whole.astype(np.int64), off, values[::-1], directions[:, ::-1]


@pytest.mark.parametrize("spare", [2, 24])
def test_leading_eigenvectors(drawn, spare):
    _, off, values, directions = expected_spectrum(drawn)
    covariance = off.T @ off / len(off)
    passes = []
    found, q = whitening.leading_eigenvectors(lambda b: passes.append(1) or covariance @ b, 24, 8, spare, 1e-13)
    np.testing.assert_allclose(found, values[:8], rtol=1e-12)
    np.testing.assert_allclose(np.abs((q * directions[:, :8]).sum(0)), 1, rtol=1e-12)
    assert (len(passes) == 1) == (spare == 24)  # a block as wide as the space needs no filter


def test_equal_eigenvalues_are_certified():
    covariance = np.diag([5.0] * 3 + [2.0] * 37)
    values, q = whitening.leading_eigenvectors(lambda b: covariance @ b, 40, 8, 4, 1e-13)
    np.testing.assert_allclose(values, [5.0] * 3 + [2.0] * 5, rtol=1e-12)
    np.testing.assert_allclose(q.T @ q, np.eye(8), atol=1e-12)


def test_whitened_vectors_match_numpy(spark, drawn):
    whole, off, values, directions = expected_spectrum(drawn)
    rows, spectrum = whitening.whitened(table(spark, drawn), wanted=5)
    got = {r.vec_id: r for r in rows.collect()}
    assert sorted(got) == list(range(len(drawn)))
    white = np.array([got[k].whitened for k in range(len(drawn))])
    expected = off @ directions[:, :5] / np.sqrt(values[:5])
    np.testing.assert_allclose(white * np.sign((white * expected).sum(0)), expected, atol=1e-9)
    n = len(whole)
    exact = [sum(int(y) ** 2 for y in row) for row in (n * whole - whole.sum(0)).tolist()]
    assert [int(got[k].deviation) for k in range(n)] == exact
    assert spectrum.identity_error < 1e-9
    assert spectrum.values / spectrum.variance == pytest.approx(values[:5] / values.sum(), rel=1e-9)


def test_whitening_without_spread(spark):
    rows, spectrum = whitening.whitened(table(spark, np.ones((4, 3))))
    assert [(r.whitened, int(r.deviation)) for r in rows.collect()] == [([], 0)] * 4 and spectrum.n == 4
    rows, spectrum = whitening.whitened(table(spark, np.ones((4, 3))).where("vec_id < 0"))
    assert rows.count() == 0 and spectrum is None


def expected_clusters(ids, x, k, rounds):
    """Every vector compared with every centroid in every round."""
    whole = np.floor(64 * x).astype(np.int64)
    order = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"1:{ids[i]}".encode()).hexdigest())
    centres = whole[order[:k]].copy()
    for turn in range(rounds + 1):
        squared = np.square(whole[:, None] - centres).sum(2)
        nearest = squared.argmin(1)
        if turn < rounds:
            for j in set(nearest.tolist()):
                centres[j] = whole[nearest == j].sum(0) // (nearest == j).sum()
    return nearest, squared[np.arange(len(x)), nearest], centres


@pytest.mark.parametrize("rounds", [0, 3, 9])
def test_clusters_match_brute_force(spark, drawn, rounds):
    found, centres = clustering.clusters(table(spark, drawn, [0.0] * 24), dims=24, k=7, rounds=rounds)
    x = np.vstack([drawn, np.zeros(24)])
    ids = [*range(len(drawn)), len(drawn) + 6]
    nearest, squared, expected = expected_clusters(ids, x, 7, rounds)
    got = {r.vec_id: (r.cluster, r.distance) for r in found.collect()}
    assert got == dict(zip(ids, zip(nearest.tolist(), squared.tolist())))
    assert (centres == expected).all()


def test_bounds_skip_most_distances():
    rng = np.random.default_rng(5)
    x = (rng.integers(0, 6, 3000)[:, None] * 1000 + rng.integers(0, 50, (3000, 8))).astype(np.int64)
    start = np.array([[k * 1000] * 8 for k in range(6)])
    history = np.stack([start, start + 20, start + 3])
    squared = np.square(x[:, None] - start).sum(2)
    cluster, measured = squared.argmin(1), np.zeros(squared.shape, np.int32)
    clustering.assign(x, cluster, squared, measured, history)
    assert (cluster == np.square(x[:, None] - history[-1]).sum(2).argmin(1)).all()
    assert (measured == 2).sum() == len(x)  # only the own centroid's distance was measured again


def test_ties_and_few_vectors(spark):
    found, centres = clustering.clusters(table(spark, [[1.0, 0.0]] * 3), dims=2, k=16)
    assert {(r.cluster, r.distance) for r in found.collect()} == {(0, 0)} and len(centres) == 3
    found, centres = clustering.clusters(table(spark, [[1.0, 0.0]] * 3), dims=5)
    assert found.collect() == [] and found.columns == ["vec_id", "cluster", "distance"]


def test_components_beyond_exact_sums_are_refused(spark):
    blocks = packed(finite_vectors(table(spark, [[1e30, 0.0]]).where("vec_id = 0"), "vec_id", "embedding"), 64, 1 << 24)
    with pytest.raises(Exception, match="too far for exact sums"):
        total(blocks, lambda x: x.sum(0))
