"""PCA whitening: project embeddings onto their leading principal components and scale each to unit variance.

The vectors are packed into dense blocks once. Each matrix product the eigensolver needs is then one distributed pass
that centres each block and sums ``X.T @ (X @ Q)``. Only thin matrices the size of ``Q`` reach the driver, and no task
ever materialises the full covariance matrix.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.columns import ColumnOrName, as_column, collection_literal
from forecourt.llm.subspace import leading_eigenpairs
from forecourt.llm.vectors import (
    to_list_array,
    to_matrix,
    is_valid_vector,
    sum_over_batches,
    infer_dimensions,
)
from forecourt.llm.workers import ship_package
from forecourt.sources.folders import staged

# Keep blocks small because Spark reads thousands of rows per batch.
_BLOCK_ENTRIES = 1 << 11
# Variances below this fraction of the largest are indistinguishable from rounding error.
_MIN_VARIANCE = 1e-11


@dataclass(frozen=True)
class ShiftedMean:
    """A mean stored as a sample vector plus a small offset, to preserve precision when the data is far from 0."""

    origin: np.ndarray
    offset: np.ndarray

    def deviations(self, vectors: np.ndarray) -> np.ndarray:
        return vectors - self.origin - self.offset


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted PCA whitening transform.

    Attributes:
        centre: Mean of the training vectors.
        components: Unit eigenvectors of the covariance matrix, as columns, in descending order of eigenvalue.
        variances: The corresponding eigenvalues.
        explained: Explained variance ratio of each component.
        identity_error: Maximum absolute difference between the whitened vectors' covariance and the identity matrix,
            measured in a separate pass.
        passes: Number of passes the eigensolver made over the data.
    """

    centre: ShiftedMean
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0
    passes: int = 0

    def apply(self, vector: ColumnOrName) -> Column:
        """Return the whitened vector, with one element per component, or null if fitting would exclude the vector."""
        ship_package(SparkSession.active())
        dimensions = len(self.components)
        projection = self.components / np.sqrt(self.variances)

        @F.arrow_udf("array<double>")
        def whiten_batch(vectors: pa.Array) -> pa.Array:
            return to_list_array(
                self.centre.deviations(to_matrix(vectors, dimensions)) @ projection,
                vectors,
            )

        return whiten_batch(
            F.when(
                is_valid_vector(vector, dimensions),
                as_column(vector).cast("array<double>"),
            )
        )


def fit_whitening(
    df: DataFrame,
    vector_col: str = "embedding",
    components: int = 16,
    oversampling: int = 32,
    tolerance: float = 1e-13,
) -> WhiteningModel:
    """Fit a whitening model on all rows using the population covariance. Duplicate rows each count.

    Vectors that are null or empty, contain a null or non-finite element, or differ from the most common length are
    excluded. Other columns are ignored. Zero-variance directions are dropped, so the model may have fewer components
    than requested, and has none unless there are at least two distinct vectors. Repeated eigenvalues get an arbitrary
    orthonormal basis of their eigenspace. `oversampling` and `tolerance` are passed to `leading_eigenpairs`.
    """
    dimensions = infer_dimensions(df, vector_col)
    if not dimensions:
        empty = np.empty(0)
        return WhiteningModel(ShiftedMean(empty, empty), np.empty((0, 0)), empty, empty)

    valid_df = df.filter(is_valid_vector(vector_col, dimensions)).select(
        F.col(vector_col).cast("array<double>")
    )
    blocks = _StagedBlocks(valid_df, dimensions)
    eigenpairs = leading_eigenpairs(
        blocks.covariance_times,
        dimensions,
        components,
        oversampling,
        tolerance=tolerance,
    )
    has_variance = eigenpairs.values > _MIN_VARIANCE * eigenpairs.values[0]
    variances = eigenpairs.values[has_variance]
    eigenvectors = eigenpairs.vectors[:, has_variance]
    projection = eigenvectors / np.sqrt(variances)

    def compute_moments(centred: np.ndarray) -> np.ndarray:
        whitened = centred @ projection
        return np.append(np.sum(centred * centred), whitened.T @ whitened)

    trace, *covariance = blocks.mean_of(compute_moments, 1 + len(variances) ** 2)
    error = np.abs(np.array(covariance) - np.eye(len(variances)).ravel()).max(initial=0)
    return WhiteningModel(
        blocks.centre,
        eigenvectors,
        variances,
        variances / trace,
        float(error),
        eigenpairs.passes,
    )


def scaled_deviation(training_df: DataFrame, vector_col: str) -> tuple[int, Column]:
    """Return the count ``n`` of equal-length integer vectors, and a column computing ``sum((n * x - S) ** 2)``.

    ``S`` holds the per-dimension sums of `training_df`, so the column is exactly ``n ** 2`` times a vector's squared
    distance from the mean, with no rounding. It is null if it overflows a long.
    """
    elements = training_df.select(F.posexplode(vector_col).alias("dimension", "entry"))
    totals = sorted(
        elements.groupBy("dimension").agg(F.count("*"), F.try_sum("entry")).collect()
    )
    count = totals[0][1] if totals else 0
    sums = collection_literal([total for _, _, total in totals], "array<long>")
    deviations = F.zip_with(
        vector_col,
        sums,
        lambda x, total: F.try_subtract(F.try_multiply(x, F.lit(count)), total),
    )
    zero = F.lit(0).cast("long")
    return count, F.aggregate(
        deviations, zero, lambda acc, x: F.try_add(acc, F.try_multiply(x, x))
    )


class _StagedBlocks:
    """Vectors staged as dense blocks in shared storage, so passes are cheap and the data survives executor loss."""

    def __init__(self, vectors: DataFrame, dimensions: int):
        ship_package(vectors.sparkSession)
        block_rows = max(1, _BLOCK_ENTRIES // dimensions)

        def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                matrix = to_matrix(batch[0], dimensions)
                blocks = [
                    matrix[start : start + block_rows].tobytes()
                    for start in range(0, len(matrix), block_rows)
                ]
                yield pa.record_batch({"block": pa.array(blocks, pa.binary())})

        self.blocks = staged(vectors.mapInArrow(pack_blocks, "block binary"))
        origin = np.frombuffer(self.blocks.first().block, np.float64, dimensions)

        def count_and_sum(shifted: np.ndarray) -> np.ndarray:
            return np.append(len(shifted), shifted.sum(axis=0))

        self.count, *sums = self._sum_of(
            count_and_sum, 1 + dimensions, ShiftedMean(origin, np.zeros(dimensions))
        )
        self.centre = ShiftedMean(origin, np.array(sums) / self.count)

    def covariance_times(self, matrix: np.ndarray) -> np.ndarray:
        return self.mean_of(
            lambda centred: centred.T @ (centred @ matrix), matrix.shape
        )

    def mean_of(
        self, func: Callable[[np.ndarray], np.ndarray], shape: int | tuple[int, ...]
    ) -> np.ndarray:
        """Sum `func` over all centred blocks in one pass and divide by the number of vectors."""
        return self._sum_of(func, shape, self.centre) / self.count

    def _sum_of(
        self,
        func: Callable[[np.ndarray], np.ndarray],
        shape: int | tuple[int, ...],
        centre: ShiftedMean,
    ) -> np.ndarray:
        def process_batch(batch: pa.RecordBatch) -> np.ndarray:
            vectors = np.frombuffer(b"".join(batch["block"].to_pylist())).reshape(
                -1, len(centre.origin)
            )
            return func(centre.deviations(vectors))

        return sum_over_batches(self.blocks, process_batch, np.zeros(shape))
