"""Tests for whitening against a dense eigendecomposition of the covariance matrix."""

import numpy as np
import pytest
from numpy.polynomial import Chebyshev

from forecourt.llm.queries import whitened_embeddings
from forecourt.llm.subspace import (
    DampingInterval,
    ConvergenceError,
    chebyshev_filter,
    leading_eigenpairs,
)
from forecourt.llm.tables import read_table
from forecourt.llm.whitening import fit_whitening, scaled_deviation
from tests.llm.support import (
    INVALID_VECTORS,
    VECTORS_SCHEMA,
    create_df,
    with_conflicting_columns,
)
from tests.support.compare import values

SPECTRA = {
    "flat": 1 + np.linspace(0.002, 0, 120),
    "steep": 0.4 ** np.arange(120),
    "slow": 1 / np.arange(1, 121),
    "tied": np.repeat([1.0, 0.0], 60),
    "low_rank": np.append([3, 2, 1], np.zeros(117)),
    "hole": np.append(np.linspace(1.1, 1, 119), 0),
}


def make_matrix_with_spectrum(spectrum: np.ndarray) -> np.ndarray:
    rotation = np.linalg.qr(
        np.random.default_rng(1).standard_normal((len(spectrum),) * 2)
    ).Q
    return rotation * spectrum @ rotation.T


def write_corpus(spark, output_dir, rows) -> str:
    vectors_df = with_conflicting_columns(
        create_df(spark, VECTORS_SCHEMA, rows),
        "x n component whitened deviation place block",
    )
    vectors_df.repartition(3).write.parquet(str(output_dir / "embeddings.parquet"))
    return str(output_dir)


def assert_whitened(result_df, rows: list[tuple], n_components: int) -> None:
    """Assert that the result matches a dense solution for the given valid (id, vector) rows, sorted by id."""
    quantised = (
        np.floor(
            64 * np.array([vector for _, vector in rows], np.float32).astype(float)
        ).astype(np.int64)
        + 10**6
    )
    distinct_vectors = np.unique(quantised, axis=0)
    count = len(distinct_vectors)
    sums = distinct_vectors.sum(axis=0)
    centred = (count * distinct_vectors - sums) / count
    variances, eigenvectors = np.linalg.eigh(centred.T @ centred / count)
    leading = slice(None, -n_components - 1, -1)
    expected = (
        (count * quantised - sums)
        / count
        @ eigenvectors[:, leading]
        / np.sqrt(variances[leading])
    )

    actual = values(
        result_df,
        "component",
        "vec_id",
        "n",
        "deviation",
        "whitened",
        "explained",
        "identity_error",
    )
    deviations = ((count * quantised - sums) ** 2).sum(axis=1)
    assert [row[:4] for row in actual] == [
        (component + 1, vec_id, count, deviation)
        for component in range(n_components)
        for (vec_id, _), deviation in zip(rows, deviations)
    ]
    whitened, explained, errors = (
        np.array([row[4:] for row in actual]).reshape(n_components, len(rows), 3).T
    )
    assert whitened == pytest.approx(
        expected * np.sign((whitened * expected).sum(axis=0)), abs=1e-8
    )
    assert explained[0] == pytest.approx(
        variances[leading] / variances.sum(), rel=1e-10
    )
    assert errors.min() == errors.max() < 1e-10


def test_filter_applies_chebyshev_polynomial():
    spectrum = np.linspace(0, 2, 9)
    filtered = chebyshev_filter(
        np.diag(spectrum).dot,
        np.eye(9),
        np.diag(spectrum),
        DampingInterval(1, 0.5),
        degree=6,
    )
    assert np.diag(filtered) == pytest.approx(
        Chebyshev.basis(6, domain=[0.5, 1.5])(spectrum)
    )


@pytest.mark.parametrize("name", SPECTRA)
def test_leading_eigenpairs_converge_in_few_passes(name):
    matrix = make_matrix_with_spectrum(SPECTRA[name])
    eigenpairs = leading_eigenpairs(matrix.dot, 120, wanted=8, spare=24)
    assert eigenpairs.values == pytest.approx(SPECTRA[name][:8], abs=1e-13)
    assert matrix @ eigenpairs.vectors == pytest.approx(
        eigenpairs.vectors * eigenpairs.values, abs=1e-12
    )
    assert eigenpairs.vectors.T @ eigenpairs.vectors == pytest.approx(
        np.eye(8), abs=1e-13
    )
    assert 1 < eigenpairs.passes < (150 if name == "hole" else 50)


def test_leading_eigenpairs_raises_when_not_converged():
    with pytest.raises(ConvergenceError, match="residual"):
        leading_eigenpairs(
            make_matrix_with_spectrum(SPECTRA["flat"]).dot,
            120,
            wanted=8,
            spare=2,
            most_passes=6,
        )


def test_query_matches_dense_solution(spark, sample_dir):
    result_df = whitened_embeddings(spark, sample_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "double",
        "double",
        "double",
    ]
    assert_whitened(
        result_df,
        values(read_table(spark, sample_dir, "embeddings"), "vec_id", "embedding"),
        16,
    )


def test_fit_ignores_duplicates_invalid_vectors_and_zero_variance_directions(
    spark, tmp_path
):
    coplanar = [[0.5, 0, 0, 1], [0, 0.25, 0, 1], [-0.5, -1, 0, 1], [0.501, 0, 0, 1]]
    valid_rows = [
        (None, coplanar[1]),
        (0, coplanar[0]),
        *enumerate(coplanar + [coplanar[0]] * 20),
    ]
    invalid_rows = [
        (100 + i, vector)
        for i, vector in enumerate([*INVALID_VECTORS, [1, 2], [3e38, 0, 0, 0]])
    ]
    result_df = whitened_embeddings(
        spark,
        write_corpus(
            spark, tmp_path, [(*row, None) for row in valid_rows + invalid_rows]
        ),
    )
    assert_whitened(result_df, valid_rows, 2)


@pytest.mark.parametrize(
    "vectors", [[], INVALID_VECTORS, [[1, 2]] * 3], ids=["empty", "unusable", "equal"]
)
def test_fewer_than_two_distinct_vectors_returns_no_components(
    spark, tmp_path, vectors
):
    rows = [(i, vector, 1) for i, vector in enumerate(vectors)]
    assert (
        whitened_embeddings(spark, write_corpus(spark, tmp_path, rows)).collect() == []
    )


def test_whitens_tied_variances_and_returns_null_for_invalid_vectors(spark):
    vectors = [[1, 0], [-1, 0], [0, 1], [0, -1], None, [1, np.nan], [1, 2, 3]]
    vectors_df = create_df(
        spark, VECTORS_SCHEMA, [(i, vector, 1) for i, vector in enumerate(vectors)]
    ).coalesce(1)
    whitened = [
        vector
        for _, vector in values(
            vectors_df.select("vec_id", fit_whitening(vectors_df).apply("embedding"))
        )
    ]
    assert whitened[4:] == [None] * 3
    assert np.cov(np.array(whitened[:4]).T, bias=True) == pytest.approx(np.eye(2))


def test_deviation_is_null_on_long_overflow(spark):
    vectors_df = create_df(spark, "x array<long>", [([-(2**31)],), ([0],), ([2**31],)])
    count, deviation = scaled_deviation(vectors_df, "x")
    assert (count, values(vectors_df.select(deviation))) == (
        3,
        [(None,), (None,), (0,)],
    )
