"""Tests for exact eigendecomposition and whitening, using NumPy and hand-computed edge cases."""

from fractions import Fraction

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import NAN, create_arrow_table, create_df, rows_of, get_sample_folder
from tidemark.llm import exact_spectrum, queries, whitening
from tidemark.llm.whitening import (
    fit_whitening,
    identity_error,
    quantize_vectors,
    whiten,
)

EMBEDDINGS_SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT"


def compute_characteristic_polynomial(matrix):
    primes = exact_spectrum.select_primes(matrix)
    residues = (
        exact_spectrum.characteristic_polynomial_mod(matrix, prime) for prime in primes
    )
    return exact_spectrum.chinese_remainder(zip(primes, residues))


def faddeev_leverrier_polynomial(matrix):
    """Compute the characteristic polynomial with Faddeev-LeVerrier in integer arithmetic."""
    coefficients, power = [1], np.zeros_like(matrix)
    for step in range(1, len(matrix) + 1):
        power = matrix @ (power + coefficients[-1] * np.eye(len(matrix), dtype=object))
        coefficients.append(-power.trace() // step)
    return coefficients


def compute_eigenpairs(matrix):
    roots = exact_spectrum.find_largest_roots(
        compute_characteristic_polynomial(matrix), len(matrix)
    )
    clusters = exact_spectrum.cluster_roots(roots)
    vectors = [
        exact_spectrum.compute_eigenvectors(matrix, cluster) for cluster in clusters
    ]
    return roots, np.concatenate([np.zeros((0, len(matrix))), *vectors])


@st.composite
def factors(draw):
    entries = st.one_of(st.integers(-1, 1), st.integers(-(10**12), 10**12))
    width = draw(st.integers(1, 6))
    rows = st.lists(
        st.lists(entries, min_size=width, max_size=width), min_size=1, max_size=7
    )
    return np.array(draw(rows), object)


@settings(max_examples=100, deadline=None, database=None)
@given(factors())
def test_polynomial_is_exact_and_eigenpairs_reconstruct_matrix(factor):
    matrix = factor.T @ factor
    assert compute_characteristic_polynomial(matrix) == faddeev_leverrier_polynomial(
        matrix
    )
    roots, vectors = compute_eigenpairs(matrix)
    assert roots == sorted(roots, reverse=True)
    assert abs(sum(roots) - matrix.trace()) <= Fraction(matrix.trace(), 2**120)
    assert np.allclose(vectors @ vectors.T, np.eye(len(roots)), rtol=0, atol=1e-14)
    reconstructed = vectors.T * np.array(roots, float) @ vectors
    assert abs(reconstructed - matrix).max() <= 1e-14 * matrix.trace()


def test_resolves_small_repeated_and_zero_eigenvalues_of_ill_conditioned_matrix():
    rotation = np.kron(np.kron([[1, 1], [1, -1]], [[1, 1], [1, -1]]), [[1, 1], [1, -1]])
    values = [10**40 + 1, 10**40, 7, 7, 7, 1, 0, 0]
    roots, vectors = compute_eigenpairs(
        rotation.T.astype(object) * np.array(values, object) @ rotation
    )
    assert list(map(float, roots)) == [8.0 * value for value in values[:6]]
    weights = (vectors @ rotation.T) ** 2 / 8
    subspaces = (slice(0, 2), slice(2, 5), slice(5, 6))
    assert [
        weights[subspace, subspace].sum() for subspace in subspaces
    ] == pytest.approx([2, 3, 1], abs=1e-14)


def test_well_separated_spectrum_skips_decimal_fallback_and_supports_root_ranges(
    monkeypatch,
):
    factor = np.random.default_rng(2).integers(-(10**6), 10**6, (60, 40)).astype(object)
    matrix = factor.T @ factor
    polynomial = compute_characteristic_polynomial(matrix)
    roots = exact_spectrum.find_largest_roots(polynomial, 6)
    assert [
        exact_spectrum.find_largest_roots(polynomial, i + 1, i)[0] for i in range(6)
    ] == roots
    decimal_vectors = [
        exact_spectrum._iterate_in_decimals(matrix, [root]) for root in roots
    ]
    monkeypatch.delattr(exact_spectrum, "_iterate_in_decimals")
    for root, expected in zip(roots, decimal_vectors):
        assert (
            abs(exact_spectrum.compute_eigenvectors(matrix, [root])) == abs(expected)
        ).all()


@pytest.mark.parametrize("bits", [10, 30, 39, 40, 41, 52, 63])
def test_eigenvectors_are_accurate_for_nearly_equal_eigenvalues(bits):
    rotation = np.array([[3, 4], [4, -3]], object)
    _, vectors = compute_eigenpairs(
        rotation.T * np.array([2**bits + 1, 2**bits], object) @ rotation
    )
    assert vectors.tolist() == [[0.6, 0.8], [0.8, -0.6]]


def write_embeddings(folder, vectors):
    rows = [(vec_id, vector, None) for vec_id, vector in enumerate(vectors)]
    pq.write_table(
        create_arrow_table(EMBEDDINGS_SCHEMA, rows), folder / "embeddings.parquet"
    )
    return str(folder)


@pytest.mark.parametrize("data", ["sample", "odd"])
def test_whitened_embeddings_match_numpy(spark, tmp_path, data):
    if data == "sample":
        folder = get_sample_folder("sf0.01")
        valid_vectors = pq.read_table(f"{folder}/embeddings.parquet").sort_by("vec_id")[
            "embedding"
        ]
        valid_vectors = valid_vectors.to_pylist()
    else:
        valid_vectors = (
            np.random.default_rng(1).normal(size=(40, 3)).astype(np.float32).tolist()
        )
        valid_vectors += valid_vectors[:1] * 20
        invalid_vectors = [
            None,
            [],
            [1, None, 1],
            [NAN, 1, 1],
            [1, 1, -np.inf],
            [3e38, 1, 1],
            [1, 2],
        ]
        folder = write_embeddings(tmp_path, valid_vectors + invalid_vectors)
    result = queries.whitened_embeddings(spark, folder)
    assert result.schema.simpleString() == (
        "struct<vec_id:bigint,component:int,n:bigint,deviation:bigint,whitened:double,"
        "explained:double,identity_error:double>"
    )

    points = np.floor(64 * np.array(valid_vectors)).astype(np.int64) + 1_000_000
    count = len(points)
    num_components = min(32, points.shape[1])
    variances, axes = np.linalg.eigh(np.cov(points.T, bias=True))
    expected = ((points - points.mean(axis=0)) @ axes / np.sqrt(variances))[:, ::-1][
        :, :num_components
    ]
    table = result.toArrow().sort_by(
        [("vec_id", "ascending"), ("component", "ascending")]
    )
    actual = {
        name: table[name].to_numpy().reshape(count, num_components)
        for name in table.column_names
    }
    assert (actual["component"] == np.arange(num_components) + 1).all() and (
        actual["n"] == count
    ).all()
    assert (
        actual["deviation"].T
        == ((count * points - points.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    signs = np.sign((actual["whitened"] * expected).sum(axis=0))
    assert np.allclose(actual["whitened"], expected * signs, rtol=0, atol=1e-8)
    assert np.allclose(
        actual["explained"],
        variances[::-1][:num_components] / variances.sum(),
        rtol=1e-10,
    )
    assert (
        len(np.unique(actual["identity_error"])) == 1
        and actual["identity_error"][0, 0] < 1e-12
    )


@pytest.mark.parametrize("vectors", [[], [None], [[0.5, 0.25]] * 3])
def test_zero_variance_returns_no_components(spark, tmp_path, vectors):
    result = queries.whitened_embeddings(spark, write_embeddings(tmp_path, vectors))
    assert (result.count(), len(result.columns)) == (0, 7)


def test_fit_is_exact_with_large_offset_and_independent_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(whitening, "CHUNK_BYTES", 100)
    monkeypatch.setattr(whitening, "_CHUNKS_PER_SUM", 2)
    # The third entry is the sum of the first two, so the rank is 2.
    vectors = [(n, [n % 7, n % 2, n % 7 + n % 2], None) for n in range(70)]
    points_df = quantize_vectors(
        create_df(spark, EMBEDDINGS_SCHEMA, vectors), steps=1, offset=-(2**60)
    )
    first, second = (
        fit_whitening(points_df.repartition(num_partitions))
        for num_partitions in (1, 5)
    )
    assert (first.count, first.sums) == (
        70,
        [value - 70 * 2**60 for value in (210, 35, 245)],
    )
    assert first.variances == second.variances and (first.axes == second.axes).all()
    assert len(first.variances) == 2 and sum(first.variances) == pytest.approx(
        8.5, rel=1e-15
    )
    assert identity_error(first.apply(points_df), 2) < 1e-14
    assert identity_error(first.apply(points_df.filter("vec_id % 7 = 0")), 2) > 0.9


def test_handles_equal_variances_and_column_name_collisions(spark):
    corners = [(None, [x, y], "kept", 1) for x in (-1.0, 1.0) for y in (-1.0, 1.0)]
    df = create_df(
        spark, "vec_id INT, vector ARRAY<DOUBLE>, cell STRING, whitened INT", corners
    )
    result = whiten(df, "vector")
    assert rows_of(result, "vec_id", "cell") == [(None, "kept")] * 4
    assert identity_error(result, 2) < 1e-14
