"""Tests for language identification on held-out texts. The small tests use synthetic languages built from syllables."""

import random
import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from forecourt.llm import language
from forecourt.llm.ftrl import FEATURE_BITS, FtrlTrainer
from forecourt.llm.language import UNDETERMINED, fit_language_model
from forecourt.llm.queries import language_predictions
from forecourt.llm.tables import read_table
from tests.llm.support import (
    documents,
    create_df,
    generate_words,
    with_conflicting_columns,
)
from tests.support.compare import values

LABELLED_SCHEMA = "doc_id long, text string, lang string"
SYLLABLES = {
    "north": "ka lo mi ter an su",
    "south": "ka lo mi ve ro di",
    "east": "жа ко ми ту ра",
}


def make_corpus(seed: int, count: int, most_words: int = 40) -> list[tuple]:
    rng = random.Random(seed)
    langs = rng.choices(list(SYLLABLES), [6, 3, 1], k=count)
    texts = (
        " ".join(generate_words(rng, rng.randint(1, most_words), SYLLABLES[lang]))
        for lang in langs
    )
    return list(zip(range(count), texts, langs))


def collect_predictions(spark, model, texts) -> list[tuple]:
    predictions = documents(spark, texts).select(
        "doc_id", model.predict("text").alias("found")
    )
    return [row[1:] for row in values(predictions.select("doc_id", "found.*"))]


@pytest.fixture(scope="module")
def model(spark):
    rows = [*make_corpus(1, 900), *make_corpus(1, 5)]
    rows += [
        (None, "ka lo", "north"),
        (901, None, "west"),
        (902, "ka", None),
        (903, "", "east"),
    ]
    return fit_language_model(
        with_conflicting_columns(
            create_df(spark, LABELLED_SCHEMA, rows), "label target weight draw shard"
        )
    )


def test_ngrams_do_not_span_texts_and_ignore_case_and_punctuation():
    counts = language._count_ngrams(pa.array(["Ab, AB!", None, "ab ab"]))
    first, last = (
        dict(zip(counts.columns[counts.rows == row], counts.values[counts.rows == row]))
        for row in (0, 2)
    )
    assert first == last and sorted(first.values()) == [1, 2, 2, 2, 2, 2, 2, 2, 3]


def test_predictions_match_reference_after_training_on_very_long_text(spark):
    def count_ngrams(text: str) -> Counter:
        normalized = re.sub(r"[\W\d_]+", " ", f" {text.lower()} ")
        counts = Counter()
        for start in range(len(normalized)):
            ngram_hash = 0
            for char in normalized[start : start + 3]:
                ngram_hash = (
                    ((ngram_hash ^ ngram_hash >> 15) + ord(char)) * 0x9E3779B1 % 2**32
                )
                counts[ngram_hash >> 32 - FEATURE_BITS] += 1
        return counts

    rows = [*make_corpus(3, 150), (150, "ka ter an su " * 15_000, "north")]
    model = fit_language_model(create_df(spark, LABELLED_SCHEMA, rows))
    doc_freqs = Counter(
        feature for _, text, _ in rows for feature in count_ngrams(text)
    )
    idf = {
        feature: 1 + np.log((1 + len(rows)) / (1 + count))
        for feature, count in doc_freqs.items()
    }

    texts = [text for _, text, _ in make_corpus(4, 30, most_words=3)] + [
        "Ka-lo, 12 МИ!"
    ]
    expected = []
    for text in texts:
        tfidf = {
            feature: (1 + np.log(count)) * idf.get(feature, 0)
            for feature, count in count_ngrams(text).items()
        }
        scores = (
            model.weights[:, list(tfidf)]
            @ list(tfidf.values())
            / np.linalg.norm(list(tfidf.values()))
        )
        exp_logits = np.exp((scores + model.intercepts) / model.temperature)
        expected.append(
            (
                model.languages[exp_logits.argmax()],
                pytest.approx(exp_logits.max() / exp_logits.sum(), abs=1e-4),
            )
        )
    assert collect_predictions(spark, model, texts) == expected

    uniform_model = replace(
        model, weights=0 * model.weights, intercepts=0 * model.intercepts
    )
    assert collect_predictions(spark, uniform_model, ["ka"]) == [
        ("east", pytest.approx(1 / 3))
    ]


def test_scores_are_calibrated_on_unseen_texts(spark, model):
    _, texts, langs = zip(*make_corpus(2, 2000, most_words=12))
    predicted, scores = map(np.array, zip(*collect_predictions(spark, model, texts)))
    accuracy = np.mean(predicted == np.array(langs))
    assert accuracy > 0.96 and scores.mean() == pytest.approx(accuracy, abs=0.02)


def test_texts_without_letters_are_undetermined_and_long_texts_are_not_truncated(
    spark, model
):
    long_text = "жако мира " * 2_000 + "vero dika lodi " * 100_000
    *edge_case_predictions, (lang, _) = collect_predictions(
        spark, model, [None, "", " \n", "12 345 ?!", "😀", long_text]
    )
    assert edge_case_predictions == [(UNDETERMINED, 0.0)] * 5 and lang == "south"
    assert (
        model.languages == ["east", "north", "south"]
        and collect_predictions(spark, model, ["漢"])[0][0] in model.languages
    )


def test_l1_penalty_makes_model_sparse(spark, model):
    sparse_model = fit_language_model(
        create_df(spark, LABELLED_SCHEMA, make_corpus(1, 900)),
        trainer=FtrlTrainer(l1=1.0),
    )
    assert (
        0 < np.count_nonzero(sparse_model.weights) < np.count_nonzero(model.weights) / 2
    )


def test_empty_or_single_language_training_set_gives_constant_predictions(spark):
    assert collect_predictions(
        spark, fit_language_model(create_df(spark, LABELLED_SCHEMA, [])), ["ka lo"]
    ) == [(UNDETERMINED, 0.0)]
    single_lang_model = fit_language_model(
        create_df(spark, LABELLED_SCHEMA, [(1, "ka", "north")])
    )
    assert (
        collect_predictions(spark, single_lang_model, ["ve ro"]) == [("north", 1.0)]
        and collect_predictions(spark, single_lang_model, []) == []
    )


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    rows = values(
        language_predictions(spark, sample_dir).join(docs, "doc_id"),
        "held_out",
        "lang",
        "lang_pred",
    )
    is_correct = [lang == predicted for held_out, lang, predicted in rows if held_out]
    assert (
        len(rows) == docs.count()
        and len(is_correct) > len(rows) / 5
        and np.mean(is_correct) > 0.98
    )
