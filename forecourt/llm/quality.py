"""Text quality grading by ordinal regression with a cumulative logit link.

A single weight vector over hashed text features maps each text to a latent score, and ordered thresholds divide the
scores into grades: ``P(grade > k) = sigmoid(score - threshold[k])``. Any number of grades is supported; the binary
case has one threshold.
"""

from dataclasses import dataclass
from functools import partial
from string import ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.columns import ColumnOrName
from forecourt.llm.ftrl import (
    FEATURE_BITS,
    NUM_FEATURES,
    FtrlTrainer,
    Objective,
    SparseRows,
    sigmoid,
)
from forecourt.llm.sampling import stratified_sample
from forecourt.llm.words import WordSpans, find_words, mix64, offsets_to_run_ids
from forecourt.llm.workers import ColumnBatch, apply_text_udf

# Character classes for word shape features, one bit each. Any other character is treated as a lower-case letter.
_CHARACTER_CLASSES = (ascii_uppercase, digits, punctuation, ".,;:'\"()-", "!?")


@dataclass(frozen=True)
class QualityModel:
    """A fitted ordinal regression model. `thresholds` are ascending and separate consecutive `grades`."""

    grades: list[float]
    weights: np.ndarray
    thresholds: np.ndarray

    def grade(self, text: ColumnOrName, min_grade: float | None = None) -> Column:
        """Return a struct of the full text's ``expected_grade`` and ``tail_probability``, ``P(grade >= min_grade)``.

        `min_grade` defaults to the highest grade. A null text, or one without words, gets the lowest grade with
        probability 1. A model fitted on no ratings rejects nothing: the grade is null and the tail probability is 1.
        """
        return apply_text_udf(
            partial(self._grade, min_grade),
            text,
            "expected_grade double, tail_probability double",
        )

    def select(
        self, docs: DataFrame, min_grade: float | None = None, confidence: float = 0.5
    ) -> DataFrame:
        """Filter to rows whose ``text`` reaches `min_grade` with probability at least `confidence`. Keeps all columns."""
        return docs.filter(
            self.grade("text", min_grade)["tail_probability"] >= confidence
        )

    def _grade(self, min_grade: float | None, texts: pa.Array) -> ColumnBatch:
        if not self.grades:
            return {
                "expected_grade": [None] * len(texts),
                "tail_probability": np.ones(len(texts)),
            }
        features = _extract_features(texts)
        grades = np.array(self.grades, float)
        has_words = np.bincount(features.rows, minlength=len(texts)) > 0
        tail_probs = _cumulative_probabilities(
            np.where(has_words, features.dot(self.weights)[:, 0], -np.inf),
            self.thresholds,
        )
        return {
            "expected_grade": -np.diff(tail_probs) @ grades,
            "tail_probability": tail_probs[
                :,
                np.searchsorted(grades, grades[-1] if min_grade is None else min_grade),
            ],
        }


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    grade: str = "quality",
    max_sample_rows: int = 20_000,
    trainer: FtrlTrainer = FtrlTrainer(smoothing=1.0, l1=0.1),
) -> QualityModel:
    """Fit a quality model on the texts of at most `max_sample_rows` rated documents.

    `docs` has ``doc_id`` and ``text``; `ratings` has ``doc_id`` and the numeric column `grade`, where higher is better.
    Rows with a null in any of these are dropped, a document with several ratings is used with each, and extra columns
    are ignored.
    """
    sample = stratified_sample(docs, ratings, grade, max_sample_rows)
    if len(sample.classes) < 2:
        return QualityModel(sample.classes, np.zeros((1, NUM_FEATURES)), np.zeros(0))
    objective = Objective(
        _extract_features, 1, len(sample.classes) - 1, _cumulative_link_gradient
    )
    weights, free_terms = trainer.fit(
        sample.rows.filter(F.col("text").rlike(r"\S")), sample.size, objective
    )
    return QualityModel(sample.classes, weights, _decode_thresholds(free_terms))


def _extract_features(texts: pa.Array) -> SparseRows:
    """Return square-rooted relative frequencies of hashed words, word shapes and word shape bigrams."""
    words = find_words(texts)
    rows = offsets_to_run_ids(words.offsets)
    hashes = words.hashes()
    has_previous = np.diff(rows, prepend=-1) == 0
    shapes = _word_shapes(words) << 1 | (has_previous & (hashes == np.roll(hashes, 1)))
    shape_bigrams = (np.roll(shapes, 1) * has_previous + 1) << 16 | shapes
    columns = np.concatenate([hashes, mix64(shapes), mix64(shape_bigrams)]) >> (
        64 - FEATURE_BITS
    )
    counts = SparseRows.counting(len(texts), np.tile(rows, 3), columns)
    return counts.normalised(np.sqrt(counts.values))


def _word_shapes(words: WordSpans) -> np.ndarray:
    class_bits = np.ones(256, np.uint8)
    class_bits[: ord(" ") + 1] = 0
    for bit, characters in enumerate(_CHARACTER_CLASSES, 1):
        class_bits[list(characters.encode())] = 1 << bit
    return np.bitwise_or.reduceat(class_bits.take(words.data), words.starts).astype(
        np.uint64
    )


def _decode_thresholds(free_terms: np.ndarray) -> np.ndarray:
    """Return thresholds that always ascend: the first term is the lowest, and the rest give softplus increments."""
    return np.cumsum(np.append(free_terms[0], np.logaddexp(0, free_terms[1:])))


def _cumulative_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return ``P(grade >= k)`` for each text and grade, from 1 for the lowest grade to 0 for one past the highest."""
    return np.pad(
        sigmoid(scores[:, None] - thresholds), ((0, 0), (1, 1)), constant_values=(1, 0)
    )


def _cumulative_link_gradient(
    scores: np.ndarray, free_terms: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradient of the negative log-likelihood, ``-log(P(grade >= target) - P(grade >= target + 1))``."""
    rows = np.arange(len(targets))
    tail_probs = _cumulative_probabilities(scores[:, 0], _decode_thresholds(free_terms))
    p_target = tail_probs[rows, targets]
    p_next = tail_probs[rows, targets + 1]
    likelihood = np.maximum(p_target - p_next, 1e-12)
    threshold_grad = np.zeros_like(tail_probs)
    threshold_grad[rows, targets] = p_target * (1 - p_target) / likelihood
    threshold_grad[rows, targets + 1] = -p_next * (1 - p_next) / likelihood
    # Each free term shifts its own threshold and all higher ones.
    increment_grad = np.cumsum(threshold_grad[:, -2:0:-1], axis=1)[:, ::-1]
    return (p_target + p_next - 1)[:, None], increment_grad * np.append(
        1, sigmoid(free_terms[1:])
    )
