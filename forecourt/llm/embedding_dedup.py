"""Detect near-duplicate embeddings with collision-counting LSH on one-dimensional projections (Huang et al., 2015).

Unit vectors are projected onto random directions and sorted along each. A vector collides with those that fall in a
window centred on its own projection. Similar vectors collide on most projections and others on few, so only pairs that
reach a minimum collision count are verified. That minimum is the highest count that still meets the target recall.

A window covers a fixed fraction of the vectors, so counting collisions across a whole label would be quadratic. Each
label is therefore hashed into buckets (``cell``) of about one block using sign random projections, with enough hash
tables (``deal``) that a similar pair is likely to share a bucket, and collisions are counted per bucket. Embeddings
often share a dominant direction, which would skew the buckets, so vectors are centred on the label's centroid first.
"""

from dataclasses import dataclass
from functools import lru_cache
from math import comb, erf, log, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm import links
from forecourt.llm.vectors import to_matrix
from forecourt.llm.window_counts import find_colliding_pairs
from forecourt.llm.workers import ColumnBatch, map_groups, ship_package
from forecourt.operators.joins import salted_join
from forecourt.sources.folders import staged

_SPACE_KEYS = ["label", "dimensions"]
_CELL_KEYS = [*_SPACE_KEYS, "deal", "cell"]
_VERIFY_BATCH_SIZE = 1 << 20
# Vectors so close to the centroid that their angle to a near-duplicate may exceed this also share a fallback bucket.
_MAX_ANGLE = pi / 3
_NO_CELL = -1


@dataclass(frozen=True)
class CollisionCountingLSH:
    """Parameters and hash functions for the near-duplicate search.

    Attributes:
        threshold: Minimum cosine similarity for two vectors to be linked.
        recall: Minimum probability of finding a pair exactly at the threshold. More similar pairs have higher recall.
        projections: Number of random projections used to count collisions, at most 255.
        window: Half-width of the collision window, as a multiple of the distance at the threshold.
        block_rows: Approximate number of vectors per block. Each task compares one pair of blocks at a time.
        seed: Random seed for the projections.
    """

    threshold: float = 0.93
    recall: float = 0.999
    projections: int = 32
    window: float = 1.5
    block_rows: int = 2048
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.threshold < 1
            and 0 < self.recall < 1
            and 0 < self.projections < 256
        ):
            raise ValueError(
                "Threshold and recall must lie between 0 and 1, and projections between 0 and 256"
            )

    @property
    def least_collisions(self) -> int:
        """The highest collision cutoff that uses at most half the false-negative budget for pairs at the threshold."""
        collision_prob = erf(self.window / sqrt(2))
        miss_prob = 0.0
        for count in range(self.projections):
            miss_prob += (
                comb(self.projections, count)
                * collision_prob**count
                * (1 - collision_prob) ** (self.projections - count)
            )
            if miss_prob > (1 - self.recall) / 2:
                return count
        return self.projections

    def deals(self, angles: np.ndarray, sign_bits: int) -> np.ndarray:
        """Return the number of hash tables needed per angle to stay within the other half of the false-negative budget."""
        same_bucket_prob = (1 - angles / pi) ** sign_bits
        return np.ceil(log((1 - self.recall) / 2) / np.log1p(-same_bucket_prob)).astype(
            int
        )

    def cells(self, centred: np.ndarray, sign_bits: int) -> np.ndarray:
        """Return the bucket of each centred unit vector in each hash table, or `_NO_CELL` for tables it does not use.

        The maximum angle between a centred vector and its near-duplicates shrinks with its distance from the centroid,
        so each vector uses only as many tables as its own angle requires. The first table is a single fallback bucket
        for vectors that are too close to the centroid to bound the angle between them.
        """
        if not sign_bits:
            return np.zeros((len(centred), 1), np.int32)
        radius = sqrt(2 - 2 * self.threshold)
        distances = np.linalg.norm(centred, axis=1)
        angles = np.arcsin(radius / np.maximum(distances, radius))
        num_tables = self.deals(np.minimum(angles, _MAX_ANGLE), sign_bits)
        max_tables = self.deals(_MAX_ANGLE, sign_bits)
        directions = _random_projections(
            self.seed + 1, centred.shape[1], int(max_tables) * sign_bits
        )[:, : num_tables.max() * sign_bits]
        hashes = (centred @ directions > 0).reshape(len(centred), -1, sign_bits) @ (
            1 << np.arange(sign_bits)
        )
        buckets = np.where(
            np.arange(num_tables.max()) < num_tables[:, None], hashes, _NO_CELL
        )
        return np.column_stack(
            [np.where(angles > _MAX_ANGLE, 0, _NO_CELL), buckets]
        ).astype(np.int32)

    def candidates(
        self, queries: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the unit vector pairs that reach the minimum collision count."""
        directions = _random_projections(self.seed, queries.shape[1], self.projections)
        half_width = self.window * sqrt(2 - 2 * self.threshold)
        return find_colliding_pairs(
            queries @ directions,
            targets @ directions,
            half_width,
            self.least_collisions,
        )


def find_near_duplicate_vectors(
    embeddings: DataFrame, lsh: CollisionCountingLSH = CollisionCountingLSH()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` (minimum id in the connected component) and ``kept`` per vector.

    Vectors are compared only if they have the same non-null ``label`` and ``embedding`` length. Every link is verified
    by cosine similarity in double precision. A vector that is null, empty or zero, or has a null or non-finite element,
    gets no links. Rows with a null ``vec_id`` are dropped, and rows that share one are deduplicated by keeping the
    maximum by label and embedding. Other columns are ignored.

    Identical vectors are deduplicated before the search. A bucket skewed by many near-duplicates is split into blocks,
    and each task returns link counts and a spanning forest instead of all pairs. Only the time to count the links is
    quadratic in the size of such a cluster.
    """
    rows_df = embeddings.select(
        F.col("vec_id").cast("long").alias("id"),
        F.struct("label", "embedding").alias("row"),
    )
    vectors_df = (
        rows_df.dropna(subset="id")
        .groupBy("id")
        .agg(F.max("row").alias("row"))
        .select("id", "row.*")
    )
    valid_df = vectors_df.filter(
        F.col("label").isNotNull() & _is_finite_nonzero(F.col("embedding"))
    )
    members_df = staged(links.with_representatives(valid_df, ["label", "embedding"]))

    distinct_df = members_df.filter(F.col("id") == F.col("representative")).drop(
        "representative"
    )
    tiles_df = _assign_tiles(
        distinct_df.withColumn("dimensions", F.size("embedding")), lsh
    )
    edges_df = staged(
        map_groups(
            tiles_df,
            [*_CELL_KEYS, "tile"],
            lambda tile: _find_tile_links(lsh, tile),
            "a long, b long, links long",
        )
    )

    degrees_df = edges_df.groupBy(F.col("a").alias("representative")).agg(
        F.sum("links").alias("links")
    )
    member_degrees_df = salted_join(
        members_df.select("id", "representative", "copies"),
        degrees_df,
        "representative",
        spread_by="id",
    )
    components_df = links.with_components(
        member_degrees_df, links.connected_components(edges_df), "representative"
    )
    component_id = F.coalesce("component", "id")
    return (
        vectors_df.select("id")
        .join(components_df, "id", "left")
        .select(
            F.col("id").alias("vec_id"),
            (F.zeroifnull("links") + F.zeroifnull(F.col("copies") - 1)).alias(
                "n_links"
            ),
            component_id.alias("component_id"),
            (component_id == F.col("id")).alias("kept"),
        )
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    return is_finite & F.exists(vector, lambda x: x != 0)


def _assign_tiles(vectors_df: DataFrame, lsh: CollisionCountingLSH) -> DataFrame:
    """Replicate each vector per hash table and, in an oversized bucket, per tile (pair of blocks) that it belongs to."""
    ship_package(vectors_df.sparkSession)

    @F.arrow_udf("array<int>")
    def assign_buckets(
        embeddings: pa.Array, centroids: pa.Array, sign_bits: pa.Array
    ) -> pa.Array:
        shapes = np.stack(
            [embeddings.value_lengths().to_numpy(), sign_bits.to_numpy()], axis=1
        )
        buckets_by_row = {}
        for dimensions, bits in np.unique(shapes, axis=0).tolist():
            row_indices = np.flatnonzero((shapes == (dimensions, bits)).all(axis=1))
            vectors = _to_scaled_matrix(embeddings.take(row_indices))
            centred = vectors / np.linalg.norm(vectors, axis=1)[:, None] - to_matrix(
                centroids.take(row_indices), dimensions
            )
            buckets_by_row.update(zip(row_indices, lsh.cells(centred, bits)))
        return pa.array(
            [buckets_by_row[row] for row in range(len(shapes))], pa.list_(pa.int32())
        )

    # Target buckets slightly smaller than a block, since exceeding one block doubles a bucket's replication factor.
    num_blocks = F.count("*") / lsh.block_rows
    sign_bits_df = vectors_df.groupBy(*_SPACE_KEYS).agg(
        F.ceil(F.log2(F.ceil(1.25 * num_blocks))).alias("sign_bits")
    )
    enriched_df = salted_join(
        vectors_df,
        staged(sign_bits_df.join(_compute_centroids(vectors_df), _SPACE_KEYS)),
        _SPACE_KEYS,
        "inner",
        spread_by="id",
    )
    hashed_df = staged(
        enriched_df.withColumn(
            "cells", assign_buckets("embedding", "centre", "sign_bits")
        ).drop("centre")
    )
    bucketed_df = (
        hashed_df.select("*", F.posexplode("cells").alias("deal", "cell"))
        .filter(F.col("cell") != _NO_CELL)
        .select(
            *vectors_df.columns,
            "deal",
            "cell",
            F.slice("cells", 1, F.col("deal")).alias("earlier"),
        )
    )

    block_counts_df = bucketed_df.groupBy(*_CELL_KEYS).agg(
        F.ceil(num_blocks).alias("blocks")
    )
    block_pairs_df = salted_join(
        bucketed_df, block_counts_df, _CELL_KEYS, "inner", spread_by="id"
    ).withColumns(
        {
            "block": F.pmod(F.xxhash64("id"), "blocks"),
            "facing": F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)),
        }
    )
    return block_pairs_df.withColumn(
        "tile",
        F.least("block", "facing") * F.col("blocks") + F.greatest("block", "facing"),
    )


def _compute_centroids(vectors_df: DataFrame) -> DataFrame:
    """Compute the mean unit vector per label and dimensionality. It only guides bucketing, so overflowing norms are ignored."""
    squared_norm = F.aggregate(
        F.col("embedding").cast("array<double>"), F.lit(0.0), lambda acc, x: acc + x * x
    )
    norms_df = vectors_df.withColumn("length", F.sqrt(squared_norm))
    elements_df = norms_df.select(
        *_SPACE_KEYS, "length", F.posexplode("embedding").alias("place", "component")
    )
    mean = F.zeroifnull(F.avg(F.try_divide("component", "length")))
    means_df = elements_df.groupBy(*_SPACE_KEYS, "place").agg(mean.alias("x"))
    return means_df.groupBy(*_SPACE_KEYS).agg(
        F.sort_array(F.collect_list(F.struct("place", "x")))["x"].alias("centre")
    )


def _find_tile_links(lsh: CollisionCountingLSH, tile: pa.Table) -> ColumnBatch:
    """Return each linked vector ``a`` in the tile, its degree (counting duplicates) and the minimum reachable id ``b``."""
    tile = tile.sort_by("id")
    ids, copies, block, paired_block = (
        tile[name].to_numpy() for name in ("id", "copies", "block", "facing")
    )
    vectors = _to_scaled_matrix(tile["embedding"].combine_chunks())
    norms = np.linalg.norm(vectors, axis=1)
    unit_vectors = vectors / norms[:, None]

    query_rows = np.flatnonzero(block <= paired_block)
    target_rows = np.flatnonzero(block >= paired_block)
    query_indices, target_indices = lsh.candidates(
        unit_vectors[query_rows], unit_vectors[target_rows]
    )
    pairs = np.stack(
        [
            query_rows.astype(np.int32)[query_indices],
            target_rows.astype(np.int32)[target_indices],
        ]
    )
    if block[0] == paired_block[0]:
        pairs = pairs[:, pairs[0] < pairs[1]]
    # Deduplicate across hash tables: keep a pair only in the first table where it shares a bucket.
    for prior_buckets in (
        tile["earlier"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1).T
    ):
        pairs = pairs[
            :,
            (prior_buckets[pairs[0]] != prior_buckets[pairs[1]])
            | (prior_buckets[pairs[0]] == _NO_CELL),
        ]

    batches = np.array_split(
        pairs, 1 + pairs.shape[1] * vectors.shape[1] // _VERIFY_BATCH_SIZE, axis=1
    )
    similarities = [
        np.einsum("ij,ij->i", vectors[src], vectors[dst]) / (norms[src] * norms[dst])
        for src, dst in batches
    ]
    src, dst = pairs[:, np.concatenate(similarities) >= lsh.threshold]
    degrees = (
        np.bincount(src, copies[dst], len(ids))
        + np.bincount(dst, copies[src], len(ids))
    ).astype(np.int64)
    linked_rows = np.flatnonzero(degrees)
    return {
        "a": ids[linked_rows],
        "b": ids[_min_reachable_ids(len(ids), src, dst)[linked_rows]],
        "links": degrees[linked_rows],
    }


def _min_reachable_ids(count: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    min_ids = np.arange(count, dtype=np.int32)
    while (is_unmerged := min_ids[src] != min_ids[dst]).any():
        src_ids = min_ids[src[is_unmerged]]
        dst_ids = min_ids[dst[is_unmerged]]
        np.minimum.at(
            min_ids, np.maximum(src_ids, dst_ids), np.minimum(src_ids, dst_ids)
        )
        min_ids = min_ids[min_ids]
    return min_ids


def _to_scaled_matrix(embeddings: pa.Array) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix, scaling each by a power of two so squaring cannot overflow."""
    vectors = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


@lru_cache(maxsize=8)
def _random_projections(seed: int, dimensions: int, count: int) -> np.ndarray:
    return np.random.default_rng(seed).standard_normal((dimensions, count))
