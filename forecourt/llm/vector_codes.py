"""Compress vectors to a few bytes with product quantisation (Jegou et al., 2011).

Each vector is split into subvectors, and each subvector is replaced by the index of the nearest centroid in its
subspace's codebook. Codebooks are trained on all vectors with Lloyd's algorithm (k-means), using Orchard's algorithm
for nearest-centroid search. Vectors and centroids are integers, so codebooks and codes do not depend on partitioning
or summation order.
"""

from dataclasses import dataclass
from functools import cached_property
from hashlib import sha256
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.columns import ColumnOrName, as_column, collection_literal
from forecourt.llm.orchard import NearestNeighbours, OrchardIndex
from forecourt.llm.vectors import (
    to_matrix,
    is_valid_vector,
    quantise,
    sum_over_batches,
    infer_dimensions,
)
from forecourt.llm.workers import ship_package
from forecourt.operators.joins import skew_join
from forecourt.sources.folders import staged

MAX_CODEBOOK_ENTRIES = 256


@dataclass(frozen=True)
class Codebooks:
    """One codebook per subspace, concatenated column-wise: row ``i`` of `entries` holds centroid ``i`` of each."""

    entries: np.ndarray
    parts: int

    def encode(self, vector: ColumnOrName) -> Column:
        """Encode a vector as a struct of ``code`` (one byte per subvector) and ``error`` (squared reconstruction error).

        The struct is null for vectors that training would exclude, and ``error`` is null if it overflows a long.
        """
        ship_package(SparkSession.active())

        @F.arrow_udf("code binary, error long")
        def encode_batch(vectors: pa.Array) -> pa.Array:
            null_mask = vectors.is_null().to_numpy(zero_copy_only=False)
            result_type = pa.struct({"code": pa.binary(), "error": pa.int64()})
            if null_mask.all():
                return pa.nulls(len(vectors), result_type)
            assignments = self._nearest(to_matrix(vectors, self.entries.shape[1]))
            codes = np.stack(
                [nearest.entries for nearest in assignments], axis=1
            ).astype(np.uint8)
            errors = sum(nearest.distances.astype(object) for nearest in assignments)
            rows = [
                (code.tobytes(), error if error < 1 << 63 else None)
                for code, error in zip(codes, errors)
            ]
            return pa.array(rows, result_type).take(
                pa.array(np.cumsum(~null_mask) - 1, mask=null_mask)
            )

        return encode_batch(
            F.when(
                is_valid_vector(vector, self.entries.shape[1]),
                as_column(vector).cast("array<long>"),
            )
        )

    def decode(self, code: ColumnOrName) -> Column:
        """Reconstruct the approximate vector from a code."""
        indices = (
            F.conv(F.hex(F.substring(code, part + 1, 1)), 16, 10).cast("int")
            for part in range(self.parts)
        )
        codebooks = (
            collection_literal(codebook.tolist(), "array<array<long>>")
            for codebook in self._cut(self.entries)
        )
        return F.concat(*map(F.get, codebooks, indices))

    def digest(self) -> str:
        """Return the SHA-256 of all components as comma-separated decimals, ordered by subspace, centroid and position."""
        components = (
            component
            for codebook in self._cut(self.entries)
            for component in codebook.ravel().tolist()
        )
        return sha256(",".join(map(str, components)).encode()).hexdigest()

    def refined(self, vectors: DataFrame) -> Self:
        """Run one Lloyd iteration over a single-column DataFrame of vectors and return the updated codebooks.

        Each centroid becomes the floored mean of its assigned subvectors. Centroids of empty clusters are unchanged.
        """

        def compute_cluster_stats(batch: pa.RecordBatch) -> np.ndarray:
            matrix = to_matrix(batch[0], self.entries.shape[1])
            stats = np.zeros((2, *self.entries.shape), np.int64)
            for nearest, subvectors, sums, counts in zip(
                self._nearest(matrix), *map(self._cut, (matrix, *stats))
            ):
                np.add.at(sums, nearest.entries, subvectors)
                counts += np.bincount(nearest.entries, minlength=len(self.entries))[
                    :, None
                ]
            return stats

        sums, counts = sum_over_batches(
            vectors, compute_cluster_stats, np.zeros((2, *self.entries.shape), np.int64)
        )
        return type(self)(
            np.where(counts > 0, sums // np.maximum(counts, 1), self.entries),
            self.parts,
        )

    @cached_property
    def _indexes(self) -> list[OrchardIndex]:
        return [OrchardIndex(codebook) for codebook in self._cut(self.entries)]

    def _nearest(self, matrix: np.ndarray) -> list[NearestNeighbours]:
        return [
            index.nearest(subvectors)
            for index, subvectors in zip(self._indexes, self._cut(matrix))
        ]

    def _cut(self, matrix: np.ndarray) -> list[np.ndarray]:
        return np.array_split(matrix, self.parts, axis=1)


def train_codebooks(
    rows: DataFrame,
    vector_col: str,
    parts: int = 4,
    entries: int = MAX_CODEBOOK_ENTRIES,
    iterations: int = 4,
) -> Codebooks:
    """Train codebooks on all integer vectors, initialising the centroids from those with the smallest ``vec_id``.

    Vectors that are null or empty, contain a null, or differ from the most common length are excluded. Duplicate rows
    each count. During initialisation, ties on id are broken by vector and null ids sort last. With fewer vectors than
    `entries`, each codebook has one centroid per vector. If the vector length is not divisible by `parts`, the leading
    subvectors get one extra dimension.
    """
    if not 0 < entries <= MAX_CODEBOOK_ENTRIES:
        raise ValueError(
            f"A code has one byte for each part, so a codebook has 1 to {MAX_CODEBOOK_ENTRIES} entries"
        )
    dimensions = infer_dimensions(rows, vector_col)
    valid_df = rows.filter(is_valid_vector(vector_col, dimensions)).select(
        "vec_id", F.col(vector_col).cast("array<long>")
    )
    seeds = [
        seed
        for _, seed in valid_df.orderBy(F.asc_nulls_last("vec_id"), vector_col)
        .limit(entries)
        .collect()
    ]
    codebooks = Codebooks(
        np.array(seeds, np.int64).reshape(len(seeds), dimensions), parts
    )
    for _ in range(iterations if seeds else 0):
        codebooks = codebooks.refined(valid_df.select(vector_col))
    return codebooks


def compress_vectors(
    embeddings: DataFrame, scale: int = 1024, **train_kwargs: int
) -> tuple[DataFrame, Codebooks]:
    """Return ``vec_id``, ``label``, ``code`` and ``error`` for each valid ``embedding``, plus the trained codebooks.

    Each component is first rounded down to a multiple of ``1 / scale``, and errors are in those units. Rows that are
    invalid for `quantise` or `train_codebooks` are dropped, other columns are ignored, and empty input yields no rows.
    """
    quantised_df = staged(
        embeddings.select(
            "vec_id", "label", quantise("embedding", scale).alias("vector")
        )
    )
    codebooks = train_codebooks(quantised_df, "vector", **train_kwargs)
    valid_df = quantised_df.filter(
        is_valid_vector("vector", codebooks.entries.shape[1])
    )
    encoded_df = valid_df.withColumn("coded", codebooks.encode("vector")).select(
        "vec_id", "label", "coded.*"
    )
    return staged(encoded_df), codebooks


def with_label_errors(encoded_df: DataFrame) -> DataFrame:
    """Add ``label_error``, the sum of ``error`` over the rows with the same label, or null if it overflows a long.

    Rows with a null label form their own group.
    """
    keyed_df = encoded_df.withColumn("label_key", F.to_json(F.struct("label")))
    total_error = F.when(F.count("error") == F.count("*"), F.try_sum("error"))
    label_totals = staged(
        keyed_df.groupBy("label_key").agg(total_error.alias("label_error"))
    )
    return skew_join(keyed_df, label_totals, "label_key", spread_by="vec_id").drop(
        "label_key"
    )
