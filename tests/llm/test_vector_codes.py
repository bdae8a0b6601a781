"""Tests for Orchard's nearest-neighbour search and vector quantisation against a brute-force search."""

from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from forecourt.llm.orchard import OrchardIndex
from forecourt.llm.queries import vector_codes
from forecourt.llm.tables import read_table
from forecourt.llm.vector_codes import Codebooks, compress_vectors, with_label_errors
from tests.llm.support import (
    INVALID_VECTORS,
    VECTORS_SCHEMA,
    create_df,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, values
from tests.support.plans import LARGE_DATA_CONFIG, configured, largest_task_share


def pairwise_squared_distances(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    return ((points[:, None] - codebook) ** 2).sum(axis=2)


def expected_codes(rows: list[tuple], entries: int = 256) -> list[tuple]:
    """Compute the expected query result for valid rows sorted by id."""
    quantised = np.floor(
        1024 * np.array([vector for _, vector, _ in rows], np.float32).astype(float)
    ).astype(np.int64)
    codes, errors, components = [], 0, []
    for subvectors in np.split(quantised, 4, axis=1):
        codebook = subvectors[:entries].copy()
        for _ in range(4):
            nearest = pairwise_squared_distances(subvectors, codebook).argmin(axis=1)
            for entry in set(nearest):
                codebook[entry] = (
                    subvectors[nearest == entry].sum(axis=0) // (nearest == entry).sum()
                )
        codes.append(pairwise_squared_distances(subvectors, codebook).argmin(axis=1))
        errors += pairwise_squared_distances(subvectors, codebook).min(axis=1)
        components += codebook.ravel().tolist()
    error_by_label = Counter()
    digest = sha256(",".join(map(str, components)).encode()).hexdigest()
    for (_, _, label), error in zip(rows, errors):
        error_by_label[label] += error
    return [
        (vec_id, bytes(code.tolist()).hex(), error, error_by_label[label], digest)
        for (vec_id, _, label), code, error in zip(rows, np.transpose(codes), errors)
    ]


def small_matrices(max_rows: int) -> st.SearchStrategy:
    shapes = st.tuples(st.integers(1, max_rows), st.just(3))
    return arrays(np.int64, shapes, elements=st.integers(-3, 3), fill=st.nothing())


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(small_matrices(50), small_matrices(20), st.sampled_from([1, 10**4, 2**29]))
def test_search_is_exact_with_ties_duplicate_entries_and_large_values(
    codebook, points, scale
):
    result = OrchardIndex(codebook * scale).nearest(points * scale)
    distances = pairwise_squared_distances(points, codebook)
    assert result.entries.tolist() == distances.argmin(axis=1).tolist()
    assert result.distances.tolist() == [
        min_distance * scale**2 for min_distance in distances.min(axis=1).tolist()
    ]


def test_search_prunes_most_entries_when_points_are_near_codebook():
    rng = np.random.default_rng(2)
    codebook = rng.integers(-1000, 1000, (256, 2))
    points = rng.integers(-1000, 1000, (3000, 2))
    result = OrchardIndex(codebook).nearest(points)
    assert (
        result.entries == pairwise_squared_distances(points, codebook).argmin(axis=1)
    ).all()
    assert result.measured.mean() < 256 / 3


def test_query_matches_brute_force_search(spark, sample_dir):
    result_df = vector_codes(spark, sample_dir)
    assert result_df.columns == [
        "vec_id",
        "code",
        "error",
        "label_error",
        "codebooks_sha256",
    ]
    assert values(result_df) == expected_codes(
        values(read_table(spark, sample_dir, "embeddings"))
    )


def test_drops_invalid_vectors_and_keeps_duplicates_null_ids_and_null_labels(spark):
    vectors = np.random.default_rng(3).integers(-3, 3, (40, 4)) / 700
    valid_rows = [
        (i, vector, [None, 1, 2][i % 3]) for i, vector in enumerate(vectors.tolist())
    ]
    valid_rows = [valid_rows[0], *valid_rows, (None, [0.5, -0.5, 0, 1], None)]
    invalid_rows = [
        (-1 - i, vector, 1)
        for i, vector in enumerate([*INVALID_VECTORS, [1] * 8, [3e38, 0, 0, 0]])
    ]
    vectors_df = with_conflicting_columns(
        create_df(spark, VECTORS_SCHEMA, invalid_rows + valid_rows[::-1]),
        "vector code coded error label_error label_key",
    )
    encoded_df, codebooks = compress_vectors(vectors_df.repartition(3), entries=4)
    result_rows = values(
        with_label_errors(encoded_df), "vec_id", "code", "error", "label_error"
    )
    actual = [
        (vec_id, code.hex(), *errors, codebooks.digest())
        for vec_id, code, *errors in result_rows
    ]
    assert_same_rows(actual, expected_codes(valid_rows, entries=4))


@pytest.mark.parametrize("count", [0, 3])
def test_small_input_shrinks_codebooks_and_empty_input_returns_no_rows(
    spark, tmp_path, count
):
    rows = [(i, [i, 1, -i, 0.5], 7) for i in range(count)]
    create_df(spark, VECTORS_SCHEMA, rows).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    assert values(vector_codes(spark, str(tmp_path))) == (
        expected_codes(rows) if rows else []
    )


def test_decode_returns_codebook_entries_with_uneven_subvectors(spark):
    codebooks = Codebooks(np.array([[0, 0, 0], [10, 10, -10]]), parts=2)
    vectors_df = create_df(
        spark,
        "vec_id long, x array<long>",
        enumerate([[9, 8, 1], None, [1, 2], [-(2**31)] * 3]),
    )
    encoded_df = vectors_df.coalesce(1).select(
        "vec_id", codebooks.encode("x").alias("coded")
    )
    assert values(
        encoded_df.select("vec_id", codebooks.decode("coded.code"), "coded.error")
    ) == [
        (0, [10, 10, 0], 6),
        (1, None, None),
        (2, None, None),
        (3, [0, 0, -10], None),
    ]


def test_skewed_label_is_distributed_across_tasks(spark):
    encoded_df = spark.range(6000).selectExpr(
        "id AS vec_id", "IF(id % 3 = 0, id, NULL) AS label", "1L AS error"
    )
    with configured(spark, LARGE_DATA_CONFIG):
        result_df = with_label_errors(encoded_df)
        assert values(result_df.groupBy("label_error").count()) == [
            (1, 2000),
            (4000, 4000),
        ]
        assert largest_task_share(result_df.filter("label_error > 0")) < 0.2
