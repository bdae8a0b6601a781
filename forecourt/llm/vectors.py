"""Helpers for validating vector columns and processing them with NumPy on the executors."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.columns import ColumnOrName
from forecourt.llm.workers import ship_package

_INTEGER_LIMIT = float(1 << 31)


def quantise(vector: ColumnOrName, scale: int, offset: int = 0) -> Column:
    """Map each element ``x`` to the long ``floor(scale * x) + offset``, or null if ``scale * x`` overflows 32 bits."""

    def quantise_element(element: Column) -> Column:
        scaled = element.cast("double") * scale
        return F.when(F.abs(scaled) < _INTEGER_LIMIT, F.floor(scaled) + offset)

    return F.transform(vector, quantise_element)


def is_valid_vector(vector: ColumnOrName, dimensions: int) -> Column:
    """Check that a vector is non-empty and has exactly `dimensions` elements, all non-null and finite."""
    return (_is_finite(vector) & (F.size(vector) == dimensions)).eqNullSafe(True)


def infer_dimensions(df: DataFrame, vector_col: str) -> int:
    """Return the most common length of the finite vectors (the largest on a tie), or 0 if there are none."""
    length_counts = (
        df.filter(_is_finite(vector_col))
        .groupBy(F.size(vector_col).alias("dimensions"))
        .count()
    )
    return (
        length_counts.agg(F.max(F.struct("count", "dimensions"))["dimensions"]).first()[
            0
        ]
        or 0
    )


def to_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Convert an Arrow list array to a NumPy matrix with one row per non-null vector."""
    return (
        vectors.flatten()
        .to_numpy()
        .reshape(len(vectors) - vectors.null_count, dimensions)
    )


def to_list_array(matrix: np.ndarray, like: pa.Array) -> pa.Array:
    """Convert matrix rows to an Arrow list array with nulls wherever `like` has them. Inverse of `to_matrix`."""
    null_mask = like.is_null()
    end_offsets = np.cumsum(~null_mask.to_numpy(zero_copy_only=False)) * matrix.shape[1]
    return pa.ListArray.from_arrays(
        np.append(0, end_offsets).astype(np.int32), matrix.ravel(), mask=null_mask
    )


def sum_over_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], np.ndarray], zero: np.ndarray
) -> np.ndarray:
    """Apply `func` to every Arrow batch and sum the resulting arrays, which must have the shape and dtype of `zero`.

    Each task sums its own batches and a shuffle combines the partial sums element-wise, so the driver receives a
    single array regardless of the number of tasks.
    """
    ship_package(df.sparkSession)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = sum(map(func, batches), zero)
        yield pa.record_batch(
            {"cell": np.arange(zero.size), "value": partial_sum.ravel()}
        )

    partial_sums = df.mapInArrow(
        sum_partition,
        f"cell long, value {'double' if zero.dtype.kind == 'f' else 'long'}",
    )
    indices, values = partial_sums.groupBy("cell").sum("value").toArrow().columns
    total = zero.copy()
    total.flat[indices.to_numpy()] = values.to_numpy()
    return total


def _is_finite(vector: ColumnOrName) -> Column:
    return (F.size(vector) > 0) & F.forall(
        vector, lambda x: F.abs(x.cast("double")) < float("inf")
    )
