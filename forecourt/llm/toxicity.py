"""Score toxicity by compression distance to two Zstandard dictionaries.

One dictionary is trained on toxic text and the other on non-toxic text. Every window of a text is compressed, and is
flagged if it compresses well with the toxic dictionary, and better than with the non-toxic one. The score is based on
the passage with the most flagged windows. The thresholds and the logistic curve are calibrated on held-out texts.

Labels apply to whole texts, and even a toxic text is mostly non-toxic, so dictionaries trained on whole texts barely
differ. The toxic dictionary is therefore trained on the windows that discriminate toxic texts, and the non-toxic one
on the most frequent remaining windows.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.columns import ColumnOrName
from forecourt.functions.numbers import totals
from forecourt.llm.ftrl import sigmoid
from forecourt.llm.sampling import compute_duplicate_weights, stratified_sample
from forecourt.llm.text_windows import (
    compressed_lengths,
    sliding_windows,
    train_dictionary,
)
from forecourt.llm.words import counts_to_offsets, offsets_to_run_ids
from forecourt.llm.workers import ColumnBatch, map_slices, apply_text_udf
from forecourt.sources.folders import staged

PASSAGE_WINDOWS = 200

_CALIBRATION_MODULUS = 4
_MIN_LIFT = 15
_MIN_G_STATISTIC = 12
# Compressed bytes that a different suffix adds to a known window, and the candidate minimum gains for such a window.
_SUFFIX_BYTES = 4
_GAIN_CANDIDATES = range(3, 10)
# Cap the dictionary trainer's input regardless of text length.
_MAX_NON_TOXIC_WINDOWS = 12_000
_MAX_TOXIC_WINDOWS = 30_000
_MAX_TRAINING_WINDOW_LENGTH = 256


class CompressionDictionaries(NamedTuple):
    ordinary: bytes
    toxic: bytes
    window_words: int


class Thresholds(NamedTuple):
    """Limits on a window's compressed length under the toxic dictionary, and its gain: bytes saved over the non-toxic one.

    A window no longer than `known`, the length of the toxic training windows, is flagged on any positive gain. A longer
    one up to `longest`, such as an unseen variant of an insult, needs a gain of at least `least_gain`.
    """

    known: int
    longest: int
    least_gain: int

    def flags(self, toxic_lengths: np.ndarray, gains: np.ndarray) -> np.ndarray:
        return (toxic_lengths <= self.longest) & (
            gains >= np.where(toxic_lengths <= self.known, 1, self.least_gain)
        )


class CalibrationCurve(NamedTuple):
    """A logistic curve mapping flagged window counts to scores, with the total weight of the texts it misclassified."""

    errors: float
    intercept: float
    slope: float


@dataclass(frozen=True)
class ToxicityModel:
    """A pair of compression dictionaries and their calibration. Without dictionaries, every text scores 0."""

    dictionaries: CompressionDictionaries | None = None
    thresholds: Thresholds | None = None
    curve: CalibrationCurve | None = None

    def score(self, text: ColumnOrName) -> Column:
        """Return the probability that the text is toxic, from 0 to 1.

        Every window of the full text is evaluated. The score uses the `PASSAGE_WINDOWS` consecutive windows with the
        most flags, so an insult is not diluted by a long text. A null text, or one without words, has no flagged windows.
        """
        return (
            apply_text_udf(self._score, text, "score double")["score"]
            if self.dictionaries
            else F.lit(0.0)
        )

    def without_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows whose ``text`` scores below the threshold, keeping all columns. Rows are scored independently."""
        return docs.filter(self.score("text") < threshold)

    def _score(self, texts: pa.Array) -> ColumnBatch:
        (flagged_counts,) = max_flagged_windows(
            self.dictionaries, [self.thresholds], texts
        )
        return {
            "score": sigmoid(self.curve.intercept + self.curve.slope * flagged_counts)
        }


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    sample_size: int = 20_000,
    window_words: int = 1,
) -> ToxicityModel:
    """Fit a toxicity model on the full texts of at most `sample_size` labelled documents.

    `docs` has ``doc_id`` and ``text``; `labels` has ``doc_id`` and `label_col`, which is 0 for non-toxic text.
    Rows with a null in any of these are dropped and other columns are ignored. Duplicate rows and near-duplicate texts
    count once. Three quarters of the sample is used to train the dictionaries and the rest to calibrate them. Among the
    thresholds with the lowest error, the most permissive is chosen so that unseen word forms are caught. If no window
    discriminates between the classes, every text scores 0.

    Single-word windows learn insults from the fewest examples. Wider windows also learn phrases made of harmless words.
    """
    binary_labels = labels.select(
        "doc_id", (F.col(label_col).cast("int") != 0).alias("toxic")
    )
    sample = stratified_sample(docs, binary_labels, "toxic", sample_size)
    if len(sample.classes) < 2:
        return ToxicityModel()
    is_holdout = F.col("draw") % _CALIBRATION_MODULUS == 0
    non_toxic_windows, toxic_windows = _select_training_windows(
        sample.rows.filter(~is_holdout), window_words
    )
    if not (non_toxic_windows and toxic_windows):
        return ToxicityModel()
    dictionaries = CompressionDictionaries(
        train_dictionary(non_toxic_windows),
        train_dictionary(toxic_windows),
        window_words,
    )

    known_length = int(
        np.quantile(
            compressed_lengths(dictionaries.toxic, toxic_windows), 0.9, method="higher"
        )
    )
    candidates = [
        *(
            Thresholds(known_length, known_length + _SUFFIX_BYTES, gain)
            for gain in _GAIN_CANDIDATES
        ),
        Thresholds(known_length, known_length, 1),
    ]
    count_flagged = partial(_count_flagged_per_threshold, dictionaries, candidates)
    flagged_counts = apply_text_udf(count_flagged, "text", "flagged array<long>")[
        "flagged"
    ]
    holdout_rows = (
        sample.rows.filter(is_holdout)
        .select(F.concat(F.array("target", "weight"), flagged_counts))
        .collect()
    )
    is_toxic, weights, *counts = (
        np.array(sorted(holdout_rows), float).reshape(-1, 2 + len(candidates)).T
    )
    curves = [_fit_logistic_curve(count, is_toxic, weights) for count in counts]
    return ToxicityModel(
        dictionaries, *min(zip(candidates, curves), key=lambda pair: pair[1].errors)
    )


def max_flagged_windows(
    dictionaries: CompressionDictionaries, thresholds: list[Thresholds], texts: pa.Array
) -> np.ndarray:
    """Return the maximum number of flagged windows in any passage, for each set of thresholds and each text."""
    windows = sliding_windows(texts, dictionaries.window_words)
    toxic_lengths = compressed_lengths(dictionaries.toxic, windows.distinct)
    # Windows that are too long under the toxic dictionary can never be flagged, so skip their second compression.
    candidate_indices = np.flatnonzero(toxic_lengths <= max(thresholds).longest)
    gains = -toxic_lengths
    gains[candidate_indices] += compressed_lengths(
        dictionaries.ordinary, [windows.distinct[i] for i in candidate_indices]
    )

    row_ids = offsets_to_run_ids(windows.offsets)
    max_counts = np.zeros((len(thresholds), len(texts)), np.int64)
    passage_ends = np.minimum(
        np.arange(len(row_ids)) + PASSAGE_WINDOWS, windows.offsets[1:][row_ids]
    )
    for limits, max_per_text in zip(thresholds, max_counts):
        prefix_sums = counts_to_offsets(
            limits.flags(toxic_lengths, gains)[windows.places]
        )
        np.maximum.at(
            max_per_text, row_ids, prefix_sums[passage_ends] - prefix_sums[:-1]
        )
    return max_counts


def _count_flagged_per_threshold(
    dictionaries: CompressionDictionaries, thresholds: list[Thresholds], texts: pa.Array
) -> ColumnBatch:
    return {"flagged": max_flagged_windows(dictionaries, thresholds, texts).T.tolist()}


def _select_training_windows(
    examples: DataFrame, window_words: int
) -> tuple[list[str], list[str]]:
    """Return the most frequent non-toxic windows, and the windows that a G-test finds overrepresented in toxic texts.

    Long texts contain many windows by chance, so frequencies are normalised by each class's total window count.
    """
    duplicate_weights = compute_duplicate_weights(examples)

    def compute_doc_frequencies(batch: pa.RecordBatch) -> ColumnBatch:
        windows = sliding_windows(batch["text"], window_words)
        targets = batch["target"].to_numpy()
        window_ids, row_ids = np.divmod(
            np.unique(
                windows.places * np.int64(len(batch))
                + offsets_to_run_ids(windows.offsets)
            ),
            len(batch),
        )
        row_weights = np.array(
            [
                duplicate_weights[key]
                for key in zip(targets.tolist(), batch["draw"].to_pylist())
            ]
        )
        non_toxic_freq, toxic_freq = (
            np.bincount(window_ids, (row_weights * (targets == label))[row_ids])
            for label in (0, 1)
        )
        return {
            "window": windows.distinct,
            "ordinary": non_toxic_freq,
            "toxic": toxic_freq,
        }

    partial_counts = map_slices(
        examples,
        compute_doc_frequencies,
        "window string, ordinary double, toxic double",
    )
    eligible_counts = partial_counts.filter(
        F.octet_length("window") <= _MAX_TRAINING_WINDOW_LENGTH
    )
    doc_frequencies = staged(
        eligible_counts.groupBy("window").agg(*totals("ordinary", "toxic"))
    )
    non_toxic_total, toxic_total = doc_frequencies.agg(
        *totals("ordinary", "toxic")
    ).first()
    if not (non_toxic_total and toxic_total):
        return [], []

    non_toxic_freq = F.col("ordinary")
    toxic_freq = F.col("toxic")
    pooled_rate = (non_toxic_freq + toxic_freq) / (non_toxic_total + toxic_total)
    terms = (
        freq * F.log(freq / (pooled_rate * total))
        for freq, total in (
            (non_toxic_freq, non_toxic_total),
            (toxic_freq, toxic_total),
        )
    )
    is_significant = 2 * sum(map(F.zeroifnull, terms)) >= _MIN_G_STATISTIC
    is_discriminative = is_significant & (
        toxic_freq / toxic_total >= _MIN_LIFT * non_toxic_freq / non_toxic_total
    )

    def collect_top_windows(condition: Column, freq: Column, limit: int) -> list[str]:
        ranked = doc_frequencies.filter(condition & (freq > 0)).orderBy(
            F.round(freq, 6).desc(), "window"
        )
        return [row.window for row in ranked.limit(limit).collect()]

    return collect_top_windows(
        ~is_discriminative, non_toxic_freq, _MAX_NON_TOXIC_WINDOWS
    ), collect_top_windows(is_discriminative, toxic_freq, _MAX_TOXIC_WINDOWS)


def _fit_logistic_curve(
    flagged_counts: np.ndarray, is_toxic: np.ndarray, weights: np.ndarray
) -> CalibrationCurve:
    """Fit a weighted logistic regression using Newton's method.

    A weak prior places the decision boundary between one and two flagged windows. It keeps the coefficients finite when
    the classes are perfectly separable, and the slope positive when there is very little calibration data.
    """
    midpoint, prior = 1.5, np.array([0.0, 3.0])
    design = np.stack([np.ones(len(flagged_counts)), flagged_counts - midpoint], axis=1)
    weights = weights / weights.min(initial=np.inf)

    def compute_loss(coefs: np.ndarray) -> float:
        logits = design @ coefs
        return (
            weights @ (np.logaddexp(0, logits) - is_toxic * logits)
            + (coefs - prior) @ (coefs - prior) / 2
        )

    coefs = prior
    for _ in range(30):
        probs = sigmoid(design @ coefs)
        gradient = design.T @ (weights * (probs - is_toxic)) + coefs - prior
        step = np.linalg.solve(
            (design.T * (weights * probs * (1 - probs))) @ design + np.eye(2), gradient
        )
        coefs = min(
            (coefs - step / 2**halvings for halvings in range(10)), key=compute_loss
        )
    errors = round(weights @ ((design @ coefs >= 0) != is_toxic), 6)
    return CalibrationCurve(
        float(errors), float(coefs[0] - midpoint * coefs[1]), float(coefs[1])
    )
