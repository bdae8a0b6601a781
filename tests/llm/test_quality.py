"""Tests for ordinal quality grading on held-out texts. The noisy texts are synthetic."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from forecourt.llm import quality
from forecourt.llm.ftrl import FEATURE_BITS
from forecourt.llm.quality import fit_quality_model
from forecourt.llm.queries import quality_grades
from forecourt.llm.tables import read_table
from forecourt.llm.words import find_words, mix64
from tests.llm.support import (
    DOCS_SCHEMA,
    documents,
    create_df,
    generate_words,
    with_conflicting_columns,
)
from tests.support.compare import values

RATINGS_SCHEMA = "doc_id long, stars int"
NOISE_RATIO_BY_STARS = {1: 0.8, 2: 0.45, 3: 0.15, 5: 0.0}


def make_rated_texts(seed: int, count: int) -> tuple[list[str], list[int]]:
    """Generate texts and star ratings, where lower-rated texts have more noisy words (uppercase, ending in "!!")."""
    rng = random.Random(seed)
    stars = rng.choices(list(NOISE_RATIO_BY_STARS), k=count)
    noise_ratios = map(NOISE_RATIO_BY_STARS.get, stars)
    word_lists = (
        [
            f"{w.upper()}!!" if rng.random() < ratio else w
            for w in generate_words(rng, 120)
        ]
        for ratio in noise_ratios
    )
    return [" ".join(words) for words in word_lists], stars


def collect_grades(spark, model, texts, at_least=None) -> list[tuple]:
    graded = documents(spark, texts).select(
        "doc_id", model.grade("text", at_least).alias("found")
    )
    return [row[1:] for row in values(graded.select("doc_id", "found.*"))]


@pytest.fixture(scope="module")
def model(spark):
    texts, stars = make_rated_texts(1, 800)
    ratings = [
        *enumerate([*stars, 5, 5]),
        (0, stars[0]),
        (1, None),
        (None, 3),
        (9999, 2),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*texts, None, ""]), "stars label weight target"
    )
    return fit_quality_model(
        docs,
        with_conflicting_columns(
            create_df(spark, RATINGS_SCHEMA, ratings), "text draw"
        ),
        grade="stars",
    )


def test_grades_match_reference_using_word_and_shape_features(spark, model):
    lowercase_shape, noisy_shape = 0b000001, 0b100010
    texts = [*make_rated_texts(5, 12)[0], "ka ka KA!! KA!!"]
    expected = []
    for text in texts:
        features, previous_word, previous_shape = Counter(), None, 0
        for word in text.split():
            shape = (noisy_shape if word.isupper() else lowercase_shape) << 1 | (
                word == previous_word
            )
            shape_hashes = mix64(
                np.array([shape, previous_shape + 1 << 16 | shape], np.uint64)
            )
            features.update(
                int(feature_hash) >> 64 - FEATURE_BITS
                for feature_hash in (
                    *find_words(pa.array([word])).hashes(),
                    *shape_hashes,
                )
            )
            previous_word, previous_shape = word, shape
        score = sum(
            model.weights[0, feature] * (count / features.total()) ** 0.5
            for feature, count in features.items()
        )
        tail_probs = [
            1,
            *(1 / (1 + np.exp(threshold - score)) for threshold in model.thresholds),
            0,
        ]
        mean_grade = sum(
            grade * (tail_probs[i] - tail_probs[i + 1])
            for i, grade in enumerate(model.grades)
        )
        expected.append(pytest.approx((mean_grade, tail_probs[2]), abs=1e-5))
    assert collect_grades(spark, model, texts, at_least=3) == expected


def test_cumulative_link_gradient_matches_finite_differences():
    targets = np.arange(4)
    point = np.array([0.3, -1.0, 0.2, -0.5])

    def compute_losses(params: np.ndarray) -> np.ndarray:
        return -np.log(
            -np.diff(
                quality._cumulative_probabilities(
                    np.full(4, params[0]), quality._decode_thresholds(params[1:])
                )
            ).diagonal()
        )

    numeric = np.stack(
        [
            (compute_losses(point + step) - compute_losses(point - step)) / 2e-6
            for step in np.eye(4) * 1e-6
        ],
        axis=1,
    )
    analytic = quality._cumulative_link_gradient(
        np.full((4, 1), point[0]), point[1:], targets
    )
    assert np.hstack(analytic) == pytest.approx(numeric, abs=1e-6)


def test_distinguishes_four_grades_on_unseen_texts(spark, model):
    texts, stars = make_rated_texts(2, 400)
    predicted_grades, prob_at_least_three = np.array(
        collect_grades(spark, model, texts, at_least=3)
    ).T
    assert model.grades == [1, 2, 3, 5] and (np.diff(model.thresholds) > 0).all()
    assert np.abs(predicted_grades - stars).mean() < 0.25
    assert np.mean((prob_at_least_three >= 0.5) == (np.array(stars) >= 3)) > 0.97


def test_blank_texts_get_lowest_grade_and_long_texts_are_not_truncated(spark, model):
    texts, stars = make_rated_texts(3, 50)
    clean_text = texts[stars.index(5)]
    noisy_text = texts[stars.index(1)]
    assert collect_grades(spark, model, [None, "", " \n"]) == [(1.0, 0.0)] * 3

    long_texts = [f"{clean_text} " * 3_000, clean_text + f" {noisy_text}" * 3_000]
    docs = with_conflicting_columns(
        documents(spark, [None, *long_texts]), "tail_probability"
    )
    selected = model.select(docs)
    assert selected.columns == docs.columns and values(selected, "doc_id") == [(1,)]


def test_model_trained_on_fewer_than_two_grades_rejects_nothing(spark):
    docs = documents(spark, ["some words"])
    empty_model = fit_quality_model(
        create_df(spark, DOCS_SCHEMA, []), create_df(spark, RATINGS_SCHEMA, []), "stars"
    )
    assert (
        collect_grades(spark, empty_model, ["some words"]) == [(None, 1.0)]
        and collect_grades(spark, empty_model, []) == []
    )
    assert collect_grades(
        spark,
        fit_quality_model(docs, create_df(spark, RATINGS_SCHEMA, [(0, 4)]), "stars"),
        ["other"],
    ) == [(4.0, 1.0)]


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    grades = (
        quality_grades(spark, sample_dir)
        .filter("held_out")
        .join(read_table(spark, sample_dir, "labels"), "doc_id")
    )
    is_correct = [
        selected == bool(rating)
        for selected, rating in values(grades, "selected", "quality")
    ]
    assert len(is_correct) > 50 and np.mean(is_correct) > 0.97
