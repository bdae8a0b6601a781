"""Language identification: multinomial logistic regression on TF-IDF character n-grams, with temperature scaling."""

import unicodedata
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.columns import ColumnOrName
from forecourt.llm.ftrl import (
    FEATURE_BITS,
    NUM_FEATURES,
    FtrlTrainer,
    Objective,
    SparseRows,
)
from forecourt.llm.sampling import stratified_sample
from forecourt.llm.workers import ColumnBatch, map_slices, apply_text_udf

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3

_TEMPERATURES = np.geomspace(0.1, 10, 81)
_CALIBRATION_MODULUS = 5
_EXCERPT_CHARS = (8, 120)
_GOLDEN_RATIO = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier. `weights` has one row per entry in `languages` and is mostly zeros."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    intercepts: np.ndarray
    temperature: float = 1.0

    def predict(self, text: ColumnOrName) -> Column:
        """Return a struct of ``lang_pred``, the most likely language of the whole text, and ``score``, its probability.

        Texts that are null or contain no letters get ``und`` with score 0, as does every text if the model has no
        languages. Ties go to the first language in alphabetical order.
        """
        return apply_text_udf(self._predict, text, "lang_pred string, score double")

    def logits(self, texts: pa.Array) -> np.ndarray:
        return _tf_idf(self.idf, texts).dot(self.weights) + self.intercepts

    def _predict(self, texts: pa.Array) -> ColumnBatch:
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        has_letter = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        probs = np.exp(_log_softmax(self.logits(texts) / self.temperature))
        return {
            "lang_pred": np.where(
                has_letter,
                np.array(self.languages, object)[probs.argmax(axis=1)],
                UNDETERMINED,
            ),
            "score": np.where(has_letter, probs.max(axis=1), 0.0),
        }


def fit_language_model(
    docs: DataFrame, sample_rows: int = 20_000, trainer: FtrlTrainer = FtrlTrainer()
) -> LanguageModel:
    """Train a language classifier on the ``text`` and ``lang`` columns, dropping rows where either is null.

    Document frequencies are computed over all remaining rows. At most `sample_rows` are sampled by ``doc_id``; the
    weights are fitted on 80% of the sample and the temperature on the held-out 20%. Each sampled text is augmented with
    a short excerpt, since short texts are the hardest to classify. Other columns are ignored.
    """
    labelled = docs.select("doc_id", "text", "lang").dropna(subset=["text", "lang"])
    idf = _inverse_document_frequencies(labelled)
    sample = stratified_sample(labelled, labelled, "lang", sample_rows)
    num_classes = len(sample.classes)
    if not sample.size:
        return LanguageModel([], idf, np.zeros((0, NUM_FEATURES)), np.zeros(0))

    is_holdout = F.col("draw") % _CALIBRATION_MODULUS == 0
    examples = sample.rows.withColumn(
        "text", F.explode(F.array("text", _text_excerpt()))
    )
    objective = Objective(
        partial(_tf_idf, idf), num_classes, num_classes, _softmax_gradient
    )
    model = LanguageModel(
        sample.classes,
        idf,
        *trainer.fit(examples.filter(~is_holdout), 2 * sample.size, objective),
    )
    return replace(
        model, temperature=_fit_temperature(model, examples.filter(is_holdout))
    )


def _text_excerpt() -> Column:
    min_length, max_length = _EXCERPT_CHARS
    length = min_length + F.pmod(F.hash("draw"), F.lit(max_length - min_length))
    start = 1 + F.pmod(
        F.hash("draw", "target"), F.greatest(F.length("text") - length, F.lit(1))
    )
    return F.substring("text", start, length)


def _count_ngrams(texts: pa.Array) -> SparseRows:
    """Count hashed character n-grams after lowercasing and collapsing each run of non-letters to a single space."""
    padded = [f" {text or ''} " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    char_map = np.bincount(code_points).astype(np.uint32)
    unique_code_points = np.flatnonzero(char_map)
    char_map[unique_code_points] = [
        _normalise_char(chr(code_point)) for code_point in unique_code_points
    ]
    chars = char_map.take(code_points)
    rows = np.repeat(
        np.arange(len(padded), dtype=np.uint32), [len(text) for text in padded]
    )
    keep_mask = np.append(
        True, (chars[1:] != 0x20) | (chars[:-1] != 0x20) | (rows[1:] != rows[:-1])
    )
    chars, rows = chars[keep_mask], rows[keep_mask]

    hashes = chars * _GOLDEN_RATIO
    all_rows = [rows]
    all_columns = [hashes >> (32 - FEATURE_BITS)]
    for offset in range(1, MAX_NGRAM_LENGTH):
        hashes = ((hashes[:-1] ^ (hashes[:-1] >> 15)) + chars[offset:]) * _GOLDEN_RATIO
        within_text = rows[offset:] == rows[:-offset]
        all_rows.append(rows[offset:][within_text])
        all_columns.append(hashes[within_text] >> (32 - FEATURE_BITS))
    return SparseRows.counting(
        len(padded), np.concatenate(all_rows), np.concatenate(all_columns)
    )


def _normalise_char(character: str) -> int:
    return ord(
        character.lower()[0] if unicodedata.category(character)[0] in "LM" else " "
    )


def _tf_idf(idf: np.ndarray, texts: pa.Array) -> SparseRows:
    counts = _count_ngrams(texts)
    return counts.normalised((1 + np.log(counts.values)) * idf[counts.columns])


def _inverse_document_frequencies(docs: DataFrame) -> np.ndarray:
    """Compute the smoothed IDF of each feature, or 0 if unseen. An extra feature index carries the document count."""

    def count_doc_freqs(batch: pa.RecordBatch) -> ColumnBatch:
        doc_freqs = np.append(
            np.bincount(_count_ngrams(batch["text"]).columns, minlength=NUM_FEATURES),
            len(batch),
        )
        features = np.flatnonzero(doc_freqs)
        return {"feature": features, "holders": doc_freqs[features]}

    partial_counts = map_slices(
        docs.select("text"), count_doc_freqs, "feature long, holders long"
    )
    totals = (
        partial_counts.groupBy("feature")
        .agg(F.sum("holders").alias("holders"))
        .toArrow()
    )
    doc_freqs = np.zeros(NUM_FEATURES + 1)
    doc_freqs[totals["feature"].to_numpy()] = totals["holders"].to_numpy()
    idf = 1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))
    return np.where(doc_freqs[:-1] > 0, idf, 0).astype(np.float32)


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)


def _softmax_gradient(
    scores: np.ndarray, intercepts: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    errors = np.exp(_log_softmax(scores + intercepts))
    errors[np.arange(len(targets)), targets] -= 1
    return errors, errors


def _fit_temperature(model: LanguageModel, holdout: DataFrame) -> float:
    """Return the temperature that minimises weighted log loss on the holdout set, or 1 if that set is empty."""

    def compute_losses(batch: pa.RecordBatch) -> ColumnBatch:
        logits = model.logits(batch["text"])
        target_indices = (np.arange(len(batch)), batch["target"].to_numpy())
        losses = [
            -_log_softmax(logits / temperature)[target_indices]
            @ batch["weight"].to_numpy()
            for temperature in _TEMPERATURES
        ]
        return {"temperature": _TEMPERATURES, "loss": losses}

    totals = (
        map_slices(holdout, compute_losses, "temperature double, loss double")
        .groupBy("temperature")
        .sum("loss")
    )
    return min(
        ((loss, temperature) for temperature, loss in totals.collect()),
        default=(0, 1.0),
    )[1]
