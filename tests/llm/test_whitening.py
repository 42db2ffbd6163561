"""Test whitening against NumPy's double-precision eigenvectors and exact integer arithmetic."""

import math

import numpy as np
import pyarrow as pa
import pytest

from contigrade.llm.whitening import (
    fit_whitening,
    compute_refined_eigenvectors,
    refinement_step,
    whiten,
    whitened_embeddings,
)
from tests.llm.corpus import make_dataframe

EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
)
SPECTRA = {
    "apart": np.linspace(1, 2, 40),
    "closer than single precision": 1 + 1e-9 * np.arange(40),
    "clusters within clusters": [
        5,
        5 + 1e-8,
        5 + 1e-8 + 1e-12,
        3,
        3 + 1e-6,
        *np.linspace(0, 1, 35),
    ],
    "equal": [2] * 20 + [1] * 10 + [0] * 10,
    "graded": np.geomspace(1, 1e-18, 40),
    "beyond single range": np.linspace(1e60, 2e60, 40),
    "wide": np.random.default_rng(0).chisquare(3, 300),
}


def make_matrix_with_spectrum(
    eigenvalues, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    basis = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(len(eigenvalues), len(eigenvalues)))
    ).Q
    matrix = basis * eigenvalues @ basis.T
    return (matrix + matrix.T) / 2, basis


@pytest.mark.parametrize("name", SPECTRA)
def test_refinement_reaches_double_precision(name):
    for seed in range(5):
        matrix, _ = make_matrix_with_spectrum(SPECTRA[name], seed)
        eigenvalues, eigenvectors = compute_refined_eigenvectors(matrix)
        assert eigenvalues == pytest.approx(
            sorted(SPECTRA[name], reverse=True), abs=1e-13 * eigenvalues[0]
        )
        assert (
            np.abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max()
            < 2e-13 * eigenvalues[0]
        )
        assert np.abs(eigenvectors.T @ eigenvectors - np.eye(len(matrix))).max() < 1e-13


def test_refinement_converges_quadratically_but_clustered_eigenvalues_need_subspace_solves():
    def max_error(eigenvectors: np.ndarray) -> float:
        return np.abs(np.abs(eigenvectors.T @ basis) - np.eye(4)).max()

    matrix, basis = make_matrix_with_spectrum([1, 2, 3, 4])
    perturbed_basis = basis + np.random.default_rng(1).normal(0, 1e-5, (4, 4))
    assert (
        max_error(perturbed_basis) > 1e-6
        and max_error(refinement_step(matrix, perturbed_basis)[1]) < 1e-8
    )

    matrix, basis = make_matrix_with_spectrum([1, 2, 2 + 1e-9, 4])
    eigenvectors = np.linalg.eigh(matrix.astype(np.float32)).eigenvectors.astype(float)
    for _ in range(5):
        eigenvectors = refinement_step(matrix, eigenvectors)[1]
    assert (
        max_error(eigenvectors) > 1e-2
        and max_error(compute_refined_eigenvectors(matrix)[1][:, ::-1]) < 1e-5
    )


def run_whitening_job(spark, tmp_path, rows: list[tuple]) -> list:
    make_dataframe(spark, rows, EMBEDDINGS_SCHEMA).repartition(3).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    return sorted(
        whitened_embeddings(spark, str(tmp_path)).collect(),
        key=lambda row: (row.vec_id or 0, row.component),
    )


def test_job_matches_numpy_reference(spark, tmp_path):
    vectors = (
        (np.random.default_rng(2).normal(3, 1, (60, 6)) * np.arange(1, 7))
        .astype(np.float32)
        .tolist()
    )
    valid_rows = [(None, vectors[0]), *enumerate(vectors + [vectors[1]] * 30, 1)]
    invalid_rows = [
        (-1, None),
        *[(-2, [value, *[0.0] * 5]) for value in (None, math.nan, math.inf, -math.inf)],
    ]
    rows = run_whitening_job(spark, tmp_path, valid_rows + invalid_rows)

    points = np.floor(256 * np.array([vector for _, vector in valid_rows])).astype(int)
    distinct_points = np.unique(points, axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(distinct_points.T, bias=True))
    expected = (
        (points - distinct_points.mean(axis=0)) @ eigenvectors / np.sqrt(eigenvalues)
    )[:, :-5:-1]
    deviations = ((60 * points - distinct_points.sum(axis=0)) ** 2).sum(axis=1)

    assert [row[:4] for row in rows] == [
        (row[0], component, 60, deviation)
        for row, deviation in zip(valid_rows, deviations)
        for component in (1, 2, 3, 4)
    ]
    whitened = np.reshape([row.whitened for row in rows], (-1, 4))
    assert whitened * np.sign(whitened[0] * expected[0]) == pytest.approx(
        expected, abs=1e-11
    )
    assert [row.explained for row in rows[:4]] == pytest.approx(
        eigenvalues[:-5:-1] / eigenvalues.sum(), rel=1e-12
    )
    assert (
        len({row.identity_error for row in rows}) == 1
        and rows[0].identity_error < 1e-12
    )


def test_short_vectors_are_padded_and_zero_variance_components_are_zero(
    spark, tmp_path
):
    rows = run_whitening_job(
        spark, tmp_path, [(1, []), (2, [1.0, 0.0]), (2, [1.0, 0.0])]
    )
    principal = (1, 2, 65536)
    zero_variance = (2, 2, 65536, 0.0, 0.0, 0.0)
    assert rows == [
        (1, *principal, -1.0, 1.0, 0.0),
        (1, *zero_variance),
        *[(2, *principal, 1.0, 1.0, 0.0)] * 2,
        *[(2, *zero_variance)] * 2,
    ]


def test_deviation_is_null_on_int64_overflow(spark, tmp_path):
    rows = run_whitening_job(spark, tmp_path, [(1, [1e12]), (2, [-1e12])])
    assert [(row.deviation, row.whitened) for row in rows] == [
        (None, pytest.approx(sign)) for sign in (1, -1)
    ]


def test_empty_table_returns_no_rows(spark, tmp_path):
    assert run_whitening_job(spark, tmp_path, []) == []


def test_whitens_all_components_of_high_dimensional_vectors_with_large_mean(spark):
    vectors = np.random.default_rng(3).normal(1e8, 1, (500, 200))
    schema = pa.schema({"embedding": pa.list_(pa.float64()), "whitened": pa.string()})
    df = make_dataframe(
        spark, [(vector, "mine") for vector in vectors.tolist()], schema
    ).repartition(5)
    rows = whiten(df, fit_whitening(df)).collect()
    assert np.cov(
        np.array([row.whitened for row in rows]).T, bias=True
    ) == pytest.approx(np.eye(200), abs=1e-6)
    assert rows[0].row.whitened == "mine"
