"""PCA whitening of embeddings, using the exact characteristic polynomial of their scatter matrix.

Vectors are quantized to integers, so their moments are exact and the fit does not depend on row
order or partitioning. Each task emits only partial sums. Driver memory and broadcast size depend
only on the number of dimensions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import islice, pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    floor,
    forall,
    max_by,
    size,
    struct,
    transform,
)

from tidemark.files import literal_path
from tidemark.llm import exact_spectrum
from tidemark.llm.arrays import CHUNK_BYTES, chunks
from tidemark.llm.stages import map_records

# Limits the size of the scatter matrix, which is broadcast during the fit.
MAX_DIMENSIONS = 2048

_MAX_ENTRY = float(1 << 61)
# Entries are split into limbs for multiplication. Sums of limb products are exact as doubles within
# one chunk, and as 64-bit integers across up to _CHUNKS_PER_SUM chunks.
_PIECE_BITS, _PIECES = 16, 4
_CHUNKS_PER_SUM = 1024


def read_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The table ``embeddings.parquet`` of a folder."""
    return spark.read.parquet(
        f"{literal_path(str(folder).rstrip('/'))}/embeddings.parquet"
    )


def quantize_vectors(
    rows: DataFrame, column: str = "embedding", steps: float = 1 << 20, offset: int = 0
) -> DataFrame:
    """Add a ``point`` column with each vector quantized as ``floor(steps * entry) + offset``.

    Rows are dropped if the vector is null or empty, or has an entry that is null, not finite or too
    large for 62 bits. Other columns pass through, nulls included; an existing ``point`` is replaced.
    """

    def scale(entry: Column) -> Column:
        return entry.cast("double") * steps

    # Spark orders NaN above all numbers, so this check also rejects NaN.
    in_range = forall(
        column, lambda entry: F.abs(scale(entry)) < _MAX_ENTRY - abs(offset)
    )
    point = transform(column, lambda entry: floor(scale(entry)) + offset)
    return rows.filter(in_range & (size(column) > 0)).withColumn("point", point)


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening model: the points' ``count``, ``sums`` and top principal components.

    Each row of ``axes`` is a unit eigenvector of the covariance, in descending order of ``variances``.
    ``explained`` holds the explained variance ratios. Covariances are normalised by ``count``.
    """

    count: int
    sums: list[int]
    variances: list[float]
    explained: list[float]
    axes: np.ndarray

    def apply(self, points: DataFrame) -> DataFrame:
        """Add ``whitened``: each ``point`` centred, projected onto the axes and scaled to unit variance.

        Points whose dimension differs from the model's are dropped. Other columns pass through.
        """
        valid_points = points.filter(size("point") == len(self.sums))
        if not self.variances:
            return valid_points.withColumn("whitened", array().cast("array<double>"))
        # Subtract the mean's integer part in integer arithmetic so a large offset loses no precision.
        mean_int = np.array([value // self.count for value in self.sums])
        mean_frac = np.array([value % self.count / self.count for value in self.sums])
        weights = self.axes.T / np.sqrt(self.variances)

        @arrow_udf("array<double>")
        def project(vectors: pa.Array) -> pa.Array:
            values = (
                _to_matrix(vectors, len(mean_int)) - mean_int - mean_frac
            ) @ weights
            offsets = np.arange(len(values) + 1, dtype=np.int32) * weights.shape[1]
            return pa.ListArray.from_arrays(offsets, values.ravel())

        return valid_points.withColumn("whitened", project("point"))


def _to_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), dimensions)


def _sum_over_chunks(
    vectors: DataFrame,
    dimensions: int,
    summand: Callable[[np.ndarray], np.ndarray],
    kind: str,
) -> tuple[np.ndarray, list]:
    """Sum ``summand`` over all chunks and return flat indices and values, omitting all-zero cells.

    ``summand`` receives a chunk's vectors with a column of ones prepended, so matrix products also
    contain the count and the column sums.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrices = (
            _to_matrix(chunk[0], dimensions) for chunk in chunks(batches, CHUNK_BYTES)
        )
        summands = (summand(np.insert(matrix, 0, 1, axis=1)) for matrix in matrices)
        for first in summands:
            sums = sum(islice(summands, _CHUNKS_PER_SUM - 1), first).ravel()
            yield pa.record_batch(
                {"cell": np.flatnonzero(sums), "value": sums[sums != 0]}
            )

    value = col("value").cast("decimal(38)") if kind == "BIGINT" else col("value")
    partial_sums = vectors.mapInArrow(sum_partition, f"cell BIGINT, value {kind}")
    indices, values = partial_sums.groupBy("cell").agg(F.sum(value)).toArrow().columns
    return indices.to_numpy(), values.to_pylist()


def _gram_matrix_by_limb(matrix: np.ndarray) -> np.ndarray:
    """Return the upper triangle of the exact Gram matrix, with one layer per power of the limb base."""
    top_limb = max(int(abs(matrix).max()).bit_length() - 1, 0) // _PIECE_BITS
    low_limbs = [
        matrix >> _PIECE_BITS * power & (1 << _PIECE_BITS) - 1
        for power in range(top_limb)
    ]
    limbs = [
        limb.astype(float) for limb in (*low_limbs, matrix >> _PIECE_BITS * top_limb)
    ]
    layers = np.zeros((2 * _PIECES - 1, matrix.shape[1], matrix.shape[1]), np.int64)
    for i, j in product(range(len(limbs)), repeat=2):
        layers[i + j] += (limbs[i].T @ limbs[j]).astype(np.int64)
    return np.triu(layers)


def _compute_moments(
    points: DataFrame, dimensions: int
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the exact count, sums and scatter matrix (the covariance times the count squared)."""
    indices, values = _sum_over_chunks(
        points, dimensions, _gram_matrix_by_limb, "BIGINT"
    )
    layers = np.zeros((2 * _PIECES - 1, dimensions + 1, dimensions + 1), object)
    layers.flat[indices] = np.array([int(value) for value in values], object)
    upper = sum(layer << _PIECE_BITS * power for power, layer in enumerate(layers))
    gram = upper + np.triu(upper, 1).T
    count, sums = gram[0, 0], gram[0, 1:]
    return count, sums, count * gram[1:, 1:] - np.outer(sums, sums)


def _parallel_map(spark: SparkSession, inputs: list, work: Callable, kind: str) -> list:
    """Map ``work`` over a small list of ``inputs`` in parallel on the cluster, preserving order."""

    def process_chunk(chunk: pa.RecordBatch) -> Iterator[dict]:
        return (
            {"id": i, "result": work(inputs[i]).tolist()}
            for i in chunk["id"].to_pylist()
        )

    num_tasks = max(min(len(inputs), spark.sparkContext.defaultParallelism), 1)
    indices = spark.range(len(inputs), numPartitions=num_tasks)
    results = map_records(indices, process_chunk, f"id BIGINT, result {kind}").collect()
    return [row.result for row in sorted(results)]


def _largest_roots(
    spark: SparkSession, polynomial: list[int], count: int
) -> list[Fraction]:
    """Find the ``count`` largest roots; each task isolates and refines a contiguous range of them."""

    def isolate_roots(bounds: tuple[int, int]) -> np.ndarray:
        return np.array(
            list(
                map(
                    str,
                    exact_spectrum.find_largest_roots(polynomial, bounds[1], bounds[0]),
                )
            )
        )

    num_tasks = min(count, spark.sparkContext.defaultParallelism)
    index_ranges = list(
        pairwise(count * task // num_tasks for task in range(num_tasks + 1))
    )
    roots_by_task = _parallel_map(spark, index_ranges, isolate_roots, "ARRAY<STRING>")
    return [Fraction(root) for roots in roots_by_task for root in roots]


def _most_common_length(points: DataFrame) -> int:
    length_counts = points.groupBy(size("point").alias("length")).count()
    return (
        length_counts.agg(max_by("length", struct("count", "length"))).first()[0] or 0
    )


def fit_whitening(
    points: DataFrame, n_components: int = 32, dimensions: int | None = None
) -> Whitening:
    """Fit up to ``n_components`` to the output of :func:`quantize_vectors`, including duplicate rows.

    Only points of length ``dimensions`` are used. It defaults to the most common length, with ties
    going to the larger. Zero-variance directions cannot be whitened, so the number of components is
    capped at the exact rank; empty input or identical points give none. Repeated eigenvalues get a
    deterministic orthonormal basis of their eigenspace.
    """
    spark = points.sparkSession
    dimensions = dimensions or _most_common_length(points)
    if dimensions > MAX_DIMENSIONS:
        raise ValueError(
            f"Vectors may have {MAX_DIMENSIONS} dimensions, not {dimensions}."
        )
    valid_points = points.select("point").filter(size("point") == dimensions)
    count, sums, scatter = _compute_moments(valid_points, dimensions)
    if not scatter.any() or n_components < 1:
        return Whitening(count, sums.tolist(), [], [], np.zeros((0, dimensions)))

    broadcast_scatter = spark.sparkContext.broadcast(scatter)

    def compute_residues(prime: int) -> np.ndarray:
        return exact_spectrum.characteristic_polynomial_mod(
            broadcast_scatter.value, prime
        )

    def compute_axes(cluster: list) -> np.ndarray:
        return exact_spectrum.compute_eigenvectors(broadcast_scatter.value, cluster)

    primes = exact_spectrum.select_primes(scatter)
    residues = zip(
        primes, _parallel_map(spark, primes, compute_residues, "ARRAY<BIGINT>")
    )
    roots = _largest_roots(
        spark, exact_spectrum.chinese_remainder(residues), n_components
    )
    axes = _parallel_map(
        spark, exact_spectrum.cluster_roots(roots), compute_axes, "ARRAY<ARRAY<DOUBLE>>"
    )
    variances = [float(root / count**2) for root in roots]
    explained = [float(root / scatter.trace()) for root in roots]
    return Whitening(count, sums.tolist(), variances, explained, np.concatenate(axes))


def whiten(
    rows: DataFrame, column: str = "embedding", n_components: int = 32
) -> DataFrame:
    """Fit a whitening model to the rows with a valid vector and return them with ``whitened`` added.

    See :func:`quantize_vectors` for null handling, and :func:`fit_whitening` for ties, duplicates
    and empty input.
    """
    points = quantize_vectors(rows, column)
    return fit_whitening(points, n_components).apply(points).drop("point")


def identity_error(rows: DataFrame, n_components: int) -> float:
    """Return the maximum absolute difference between the covariance of ``whitened`` and the identity."""
    vectors = rows.select("whitened")
    indices, values = _sum_over_chunks(
        vectors, n_components, lambda chunk: chunk.T @ chunk, "DOUBLE"
    )
    moments = np.zeros((n_components + 1, n_components + 1))
    moments.flat[indices] = values
    moments /= max(moments[0, 0], 1)
    covariance = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
    return float(abs(covariance - np.eye(n_components)).max(initial=0))
