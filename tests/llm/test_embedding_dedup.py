"""Tests for collision-counting LSH against brute-force pairwise cosine similarity."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from forecourt.llm.embedding_dedup import (
    CollisionCountingLSH,
    find_near_duplicate_vectors,
)
from forecourt.llm.queries import embedding_duplicates
from tests.llm.support import (
    VECTORS_SCHEMA,
    assert_matches_definition,
    components,
    create_df,
    with_conflicting_columns,
)
from tests.support.compare import values


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_clustered_vectors(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Generate labelled vectors in clusters with cosine similarities near the threshold.

    One cluster of near-duplicates holds a third of the vectors, and some vectors are exact duplicates.
    """
    rng = np.random.default_rng(6)
    cluster_ids = np.where(
        np.arange(count) % 3 == 0, 0, rng.integers(1, count // 4, count)
    )
    noise = (
        rng.standard_normal((count, 32))
        * np.where(cluster_ids == 0, 0.02, 0.27)[:, None]
    )
    vectors = (
        rng.standard_normal((count, 32))[cluster_ids]
        + noise * (rng.random((count, 1)) > 0.1)
    ).astype(np.float32)
    return vectors, (rng.random(count) < 0.2).astype(int)


def make_neighbors_at_threshold(
    rng: np.random.Generator, vectors: np.ndarray
) -> np.ndarray:
    noise = rng.standard_normal(vectors.shape)
    orthogonal = unit(noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors)
    return 0.930001 * vectors + np.sqrt(1 - 0.930001**2) * orthogonal


def make_correlated_vectors(
    rng: np.random.Generator, count: int, mean_cosine: float
) -> np.ndarray:
    return unit(
        np.sqrt(mean_cosine)
        + np.sqrt(1 - mean_cosine) * rng.standard_normal((count, 64))
    )


def have_common_cell(
    lsh: CollisionCountingLSH, left: np.ndarray, right: np.ndarray, sign_bits: int
) -> np.ndarray:
    left_cells, right_cells = np.split(
        lsh.cells(np.vstack([left, right]) - left.mean(axis=0), sign_bits), 2
    )
    return ((left_cells == right_cells) & (left_cells >= 0)).any(axis=1)


@pytest.mark.parametrize("mean_cosine", [0.7, 0.85])
def test_correlated_vectors_have_balanced_cells_and_high_recall(mean_cosine):
    rng = np.random.default_rng(2)
    lsh = CollisionCountingLSH()
    vectors = make_correlated_vectors(rng, 16_000, mean_cosine)
    assert (
        have_common_cell(
            lsh, vectors, make_neighbors_at_threshold(rng, vectors), 4
        ).mean()
        >= 0.999
    )
    first_sign_cells = lsh.cells(vectors - vectors.mean(axis=0), 4)[:, 1]
    assert np.bincount(first_sign_cells).max() < 1.5 * 16_000 / 2**4


def test_pairs_at_threshold_meet_target_recall():
    rng = np.random.default_rng(1)
    lsh = CollisionCountingLSH(recall=0.98)
    vectors = unit(rng.standard_normal((3000, 256)))
    neighbors = make_neighbors_at_threshold(rng, vectors)

    query_indices, candidate_indices = lsh.candidates(vectors, neighbors)
    assert (
        have_common_cell(lsh, vectors, neighbors, 8)[
            query_indices[query_indices == candidate_indices]
        ].sum()
        >= 0.975 * 3000
    )
    assert len(candidate_indices) < 0.001 * 3000**2


@pytest.mark.parametrize("block_rows", [2048, 64])
def test_neighbor_counts_and_components_match_brute_force(spark, block_rows):
    vectors, labels = make_clustered_vectors(600)
    unit_vectors = unit(vectors.astype(float))
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(600, dtype=bool)
    )
    component_ids = components(range(600), np.argwhere(adjacency).tolist())
    assert Counter(adjacency.sum(axis=1))[1] > 20

    vectors_df = create_df(
        spark, VECTORS_SCHEMA, zip(range(600), vectors, labels)
    ).repartition(3)
    result_df = find_near_duplicate_vectors(
        vectors_df, CollisionCountingLSH(recall=0.99999, block_rows=block_rows)
    )
    assert values(result_df) == [
        (
            vec_id,
            adjacency[vec_id].sum(),
            component_ids[vec_id],
            component_ids[vec_id] == vec_id,
        )
        for vec_id in range(600)
    ]


def test_invalid_and_incomparable_vectors_have_no_neighbors(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, np.nan],
        [1, np.inf],
        [-np.inf, 1],
    ]
    rows = [
        (10 * copy + i, vector, 1)
        for copy in (1, 2)
        for i, vector in enumerate(invalid_vectors)
    ]
    rows += [
        (1, [1, 0], 1),
        (1, [1, 0], 1),
        (2, [3e38, 1], 1),
        (3, [1e-44, -0.0], 1),
        (None, [1, 0], 1),
    ]
    rows += [(4, [1, 0], 2), (5, [1, 0], None), (6, [1, 0], None), (7, [1, 0, 0], 1)]
    result = values(
        find_near_duplicate_vectors(
            with_conflicting_columns(
                create_df(spark, VECTORS_SCHEMA, rows), "id row copies cell kept links"
            )
        )
    )
    assert result[:3] == [(1, 2, 1, True), (2, 2, 1, False), (3, 2, 1, False)]
    assert len(result) == 21 and all(
        row == (row[0], 0, row[0], True) for row in result[3:]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_vectors(create_df(spark, VECTORS_SCHEMA, [])).count() == 0
    )


def test_query_matches_sql_definition(spark, sample_dir):
    assert_matches_definition(
        embedding_duplicates(spark, sample_dir),
        "embedding_duplicates",
        sample_dir,
        "embeddings",
    )


def test_query_finds_injected_near_duplicates_among_correlated_vectors(spark, tmp_path):
    rng = np.random.default_rng(3)
    vectors = make_correlated_vectors(rng, 2400, 0.7)
    vectors = np.vstack(
        [vectors, vectors[:200] + make_neighbors_at_threshold(rng, vectors[:200])]
    ).astype(np.float32)
    vectors_df = create_df(
        spark,
        VECTORS_SCHEMA,
        ((vec_id, vector, 1) for vec_id, vector in enumerate(vectors)),
    )
    pq.write_table(vectors_df.toArrow(), tmp_path / "embeddings.parquet")
    result_df = embedding_duplicates(spark, str(tmp_path))
    assert values(result_df.filter("NOT kept"), "component_id") == [
        (vec_id,) for vec_id in range(200)
    ]
