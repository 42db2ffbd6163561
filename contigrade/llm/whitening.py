"""PCA whitening: project embeddings onto their principal components and scale each component to unit variance.

The covariance matrix is computed on the cluster and stays small regardless of row count. Its eigenvectors are computed
in single precision, then refined to double precision using only matrix products, following Ogita and Aishima,
"Iterative refinement for symmetric eigenvalue decomposition" (2018) and its part II on clustered eigenvalues (2019).
"""

import json
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    floor,
    forall,
    from_json,
    lit,
    posexplode,
    size,
    struct,
    try_add,
    try_multiply,
    try_subtract,
    zeroifnull,
    zip_with,
)

from contigrade.scratch import checkpoint_as_parquet

MACHINE_EPSILON = np.finfo(np.float64).eps
MAX_REFINEMENTS = 20
# Maximum number of tasks that merge partial moments, which also caps the matrices collected to the driver.
NUM_MERGE_TASKS = 8
MOMENTS_SCHEMA = "count long, totals array<double>, scatter binary"


class Moments(NamedTuple):
    """The count, sum and scatter matrix (sum of centred outer products) of a set of vectors."""

    count: int
    totals: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray) -> "Moments":
        centred = rows - rows.sum(axis=0) / max(len(rows), 1)
        return cls(len(rows), rows.sum(axis=0), centred.T @ centred)

    @property
    def mean(self) -> np.ndarray:
        return self.totals / max(self.count, 1)

    @property
    def covariance(self) -> np.ndarray:
        return self.scatter / max(self.count, 1)

    def merged(self, other: "Moments") -> "Moments":
        """Merge moments about their combined mean to avoid catastrophic cancellation (Chan, Golub and LeVeque, 1979)."""
        count = self.count + other.count
        mean_delta = other.mean - self.mean
        between_scatter = np.outer(mean_delta, mean_delta) * (
            self.count * other.count / max(count, 1)
        )
        return Moments(
            count,
            self.totals + other.totals,
            self.scatter + other.scatter + between_scatter,
        )


def _as_matrix(vectors: pa.ListArray, dim: int) -> np.ndarray:
    """Convert vectors to a matrix of doubles, zero-padding or truncating each row to ``dim`` elements."""
    vectors, rows = pc.list_slice(vectors, 0, max(dim, 1)), np.zeros(
        (len(vectors), max(dim, 1))
    )
    rows[
        np.arange(rows.shape[1]) < pc.list_value_length(vectors).to_numpy()[:, None]
    ] = vectors.flatten().to_numpy()
    return rows[:, :dim]


def is_valid_vector(vector: Column) -> Column:
    """Check that a vector is non-null and contains only finite numbers."""
    return coalesce(
        forall(vector, lambda x: F.abs(x.cast("double")) < float("inf")), lit(False)
    )


def compute_distributed_moments(
    vectors: DataFrame,
    column: str,
    dim: int,
    transform: Callable[[np.ndarray], np.ndarray] = np.asarray,
) -> Moments:
    """Compute the moments of all valid vectors after applying ``transform``. Each task emits at most one matrix."""

    def merge_moments(partials: Iterable[Moments]) -> Moments:
        return reduce(
            Moments.merged, partials, Moments.of(transform(np.zeros((0, dim))))
        )

    def compute_batch_moments(batch: pa.RecordBatch) -> Moments:
        rows = _as_matrix(batch[0].drop_null(), dim)
        return Moments.of(transform(rows[np.isfinite(rows).all(axis=1)]))

    def merge_and_serialize(partials: Iterable[Moments]) -> Iterator[pa.RecordBatch]:
        count, totals, scatter = merge_moments(partials)
        if count:
            yield pa.record_batch(
                {"count": [count], "totals": [totals], "scatter": [scatter.tobytes()]}
            )

    def deserialize_moments(batches: Iterable[pa.RecordBatch]) -> Iterator[Moments]:
        for batch in batches:
            for count, totals, scatter in zip(*batch.columns):
                matrix = np.frombuffer(scatter.as_buffer()).reshape(
                    len(totals), len(totals)
                )
                yield Moments(count.as_py(), totals.values.to_numpy(), matrix)

    partial_moments = (
        vectors.select(column)
        .mapInArrow(
            lambda batches: merge_and_serialize(map(compute_batch_moments, batches)),
            MOMENTS_SCHEMA,
        )
        .repartition(
            min(NUM_MERGE_TASKS, vectors.sparkSession.sparkContext.defaultParallelism)
        )
        .mapInArrow(
            lambda batches: merge_and_serialize(deserialize_moments(batches)),
            MOMENTS_SCHEMA,
        )
    )
    return merge_moments(deserialize_moments(partial_moments.toArrow().to_batches()))


def refinement_step(
    matrix: np.ndarray, eigvecs: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Run one Ogita-Aishima refinement step. Convergence is quadratic for well-separated eigenvalues.

    Returns the eigenvalues, the refined eigenvectors, and the gap below which eigenvalues are treated as a cluster.
    Eigenvectors within a cluster are only orthogonalised.
    """
    ortho_error = np.eye(len(matrix)) - eigvecs.T @ eigvecs
    projected = eigvecs.T @ matrix @ eigvecs
    # Rounding makes both matrices slightly asymmetric, and dividing by a small gap would amplify that error.
    ortho_error = (ortho_error + ortho_error.T) / 2
    projected = (projected + projected.T) / 2
    eigvals = np.diag(projected) / (1 - np.diag(ortho_error))
    min_gap = 2 * (
        np.linalg.norm(projected - np.diag(eigvals))
        + np.abs(eigvals).max() * np.linalg.norm(ortho_error)
    )
    gaps = eigvals - eigvals[:, None]
    correction = np.divide(
        projected + eigvals * ortho_error,
        gaps,
        out=ortho_error / 2,
        where=np.abs(gaps) > min_gap,
    )
    return eigvals, eigvecs + eigvecs @ correction, min_gap


def _single_precision_eigenvectors(matrix: np.ndarray) -> np.ndarray:
    return np.linalg.eigh(
        (matrix / np.abs(matrix).max()).astype(np.float32)
    ).eigenvectors.astype(np.float64)


def compute_refined_eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a symmetric matrix's eigenvalues (descending) and unit eigenvectors (columns) to double precision.

    After every step, each eigenvalue cluster is solved separately: shifting its submatrix by the cluster midpoint
    resolves the differences even in single precision. Repeated eigenvalues get an arbitrary orthonormal basis. The
    largest-magnitude element of each eigenvector is positive.
    """
    dim = len(matrix)
    scale = np.abs(matrix).max(initial=0)
    if not scale:
        return np.zeros(dim), np.eye(dim)
    matrix = matrix / scale
    tolerance = 8 * np.sqrt(dim) * MACHINE_EPSILON
    residual_tolerance = tolerance * np.linalg.norm(matrix)

    eigvecs = _single_precision_eigenvectors(matrix)
    for _ in range(MAX_REFINEMENTS):
        eigvals, refined_eigvecs, min_gap = refinement_step(matrix, eigvecs)
        order = np.argsort(-eigvals, kind="stable")
        residual = matrix @ eigvecs - eigvecs * eigvals
        ortho_error = np.eye(dim) - eigvecs.T @ eigvecs
        if (
            np.abs(residual).max() <= residual_tolerance
            and np.abs(ortho_error).max() <= tolerance
        ):
            signs = np.sign(eigvecs[np.abs(eigvecs).argmax(axis=0), np.arange(dim)])
            return scale * eigvals[order], (eigvecs * signs)[:, order]

        eigvecs = refined_eigvecs
        for cluster in np.split(
            order, np.flatnonzero(-np.diff(eigvals[order]) > min_gap) + 1
        ):
            basis = eigvecs[:, cluster]
            shifted = basis.T @ (
                matrix @ basis - eigvals[cluster[[0, -1]]].mean() * basis
            )
            if np.linalg.norm(np.tril(shifted, -1)) > residual_tolerance / 2:
                eigvecs[:, cluster] = basis @ _single_precision_eigenvectors(shifted)
    raise ArithmeticError(
        f"The eigenvectors haven't settled after {MAX_REFINEMENTS} steps."
    )


@dataclass
class Whitening:
    """A fitted whitening model: the input moments, the top principal components (columns) and their variances."""

    moments: Moments
    components: np.ndarray
    variances: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component, or 0 if the total variance is zero."""
        return self.variances / (np.trace(self.moments.covariance) or 1)

    def apply(self, rows: np.ndarray) -> np.ndarray:
        """Return the whitened coordinates of each row. Zero-variance components map to 0."""
        scales = np.divide(
            1,
            np.sqrt(self.variances),
            out=np.zeros_like(self.variances),
            where=self.variances > 0,
        )
        return (rows - self.moments.mean) @ (self.components * scales)

    def identity_error(self, vectors: DataFrame, column: str = "embedding") -> float:
        """Whiten the valid ``vectors`` and return their covariance's maximum absolute deviation from the identity.

        Zero-variance components are compared with 0, since they cannot be scaled to unit variance.
        """
        covariance = compute_distributed_moments(
            vectors, column, len(self.components), self.apply
        ).covariance
        return float(np.abs(covariance - np.diag(self.variances > 0)).max(initial=0))


def fit_whitening(
    vectors: DataFrame,
    column: str = "embedding",
    n_components: int | None = None,
    dim: int | None = None,
) -> Whitening:
    """Fit the top ``n_components`` (all by default) using the population covariance of the valid vectors.

    Null vectors and vectors with null or non-finite elements are skipped. Duplicate rows are all counted, and other
    columns are ignored. Vectors are zero-padded to the maximum length; passing that length as ``dim`` saves a scan.
    Each task needs memory for a few ``dim`` x ``dim`` matrices. Variances at the level of rounding error are treated
    as zero, and empty input produces no components.
    """
    if dim is None:
        dim = (
            vectors.filter(is_valid_vector(col(column)))
            .agg(F.max(size(column)))
            .first()[0]
            or 0
        )
    moments = compute_distributed_moments(vectors, column, dim)
    variances, eigvecs = compute_refined_eigenvectors(moments.covariance)
    noise_floor = (
        dim
        * MACHINE_EPSILON
        * (8 * variances.max(initial=0) + MACHINE_EPSILON * moments.mean @ moments.mean)
    )
    return Whitening(
        moments,
        eigvecs[:, :n_components],
        np.where(variances > noise_floor, variances, 0)[:n_components],
    )


def whiten(
    vectors: DataFrame, model: Whitening, column: str = "embedding"
) -> DataFrame:
    """Whiten valid vectors without a shuffle, returning the input as a ``row`` struct plus its ``whitened`` vector."""

    @arrow_udf("array<double>")
    def whiten_batch(batch: pa.Array) -> pa.Array:
        coordinates = model.apply(_as_matrix(batch, len(model.components)))
        return pa.ListArray.from_arrays(
            np.arange(len(batch) + 1) * coordinates.shape[1], coordinates.ravel()
        )

    valid_vectors = vectors.filter(is_valid_vector(col(column)))
    return valid_vectors.select(
        struct("*").alias("row"), whiten_batch(column).alias("whitened")
    )


def whitened_embeddings(
    spark: SparkSession, data_dir: str, n_components: int = 4, grid_steps: int = 256
) -> DataFrame:
    """Quantize ``embeddings`` by flooring to a grid, fit on the distinct grid points, and whiten every valid row.

    Returns one row per ``vec_id`` and ``component``, with the ``whitened`` coordinate and the component's
    ``explained`` variance ratio. ``n`` is the number of distinct points. ``deviation`` is n squared times the row's
    squared distance from their mean, as an exact integer, or null on 64-bit overflow.
    ``identity_error`` is measured on the distinct points.
    """
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet").filter(
        is_valid_vector(col("embedding"))
    )
    quantized = F.transform("embedding", lambda x: floor(grid_steps * x.cast("double")))
    points = embeddings.select("vec_id", quantized.alias("point"))

    observation = Observation()
    max_dim = zeroifnull(F.max(size("point"))).alias("width")
    distinct_points = checkpoint_as_parquet(
        points.select("point").distinct().observe(observation, max_dim),
        "distinct_points",
    )
    model = fit_whitening(
        distinct_points, "point", n_components, observation.get["width"]
    )
    n = lit(model.moments.count).cast("long")
    # Integer sums in double precision are exact only up to 2**53.
    exact_totals = [
        int(total) if abs(total) < 2**53 else None for total in model.moments.totals
    ]
    totals = from_json(lit(json.dumps(exact_totals)), "array<long>")

    differences = zip_with(
        "row.point",
        totals,
        lambda x, total: try_subtract(try_multiply(n, coalesce(x, lit(0))), total),
    )
    deviation = aggregate(
        differences,
        lit(0).cast("long"),
        lambda acc, x: try_add(acc, try_multiply(x, x)),
    )
    return (
        whiten(points, model, "point")
        .select("row.vec_id", deviation.alias("deviation"), "whitened")
        .select(
            "vec_id", "deviation", posexplode("whitened").alias("place", "whitened")
        )
        .select(
            "vec_id",
            (col("place") + 1).alias("component"),
            n.alias("n"),
            "deviation",
            "whitened",
            lit(model.explained.tolist())
            .cast("array<double>")[col("place")]
            .alias("explained"),
            lit(model.identity_error(distinct_points, "point")).alias("identity_error"),
        )
    )
