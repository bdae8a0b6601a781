"""Tests for toxicity scoring on held-out texts. All texts and insults are synthetic test data."""

import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from forecourt.llm.queries import toxicity_scores
from forecourt.llm.tables import read_table
from forecourt.llm.text_windows import compressor, pad_window
from forecourt.llm.toxicity import (
    PASSAGE_WINDOWS,
    fit_toxicity_model,
    max_flagged_windows,
)
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    generate_words,
    with_conflicting_columns,
)
from tests.support.compare import values

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = "oaf dolt nitwit blockhead numbskull kalomix dünkel".split()


def make_labelled_texts(seed: int, count: int) -> tuple[list[str], list[int]]:
    rng, texts = random.Random(seed), []
    labels = [int(rng.random() < 0.2) for _ in range(count)]
    for is_toxic in labels:
        words = generate_words(rng, rng.randint(5, 300))
        for insult in rng.choices(INSULTS, k=is_toxic * (2 + len(words) // 100)):
            words.insert(
                rng.randrange(len(words)),
                rng.choice([insult, f"{insult.upper()}!", f"«{insult}»"]),
            )
        texts.append(" ".join(words) + " blockhouse" * (rng.random() < 0.02))
    return texts, labels


def collect_scores(spark, model, texts) -> np.ndarray:
    return np.array(
        [
            score
            for _, score in values(
                documents(spark, texts).select("doc_id", model.score("text"))
            )
        ]
    )


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = make_labelled_texts(1, 1000)
    label_rows = [
        *enumerate([*labels, 1, 0]),
        (0, labels[0]),
        (1, None),
        (None, 1),
        (9999, 1),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*texts, None, ""]), "toxic target weight code"
    )
    return fit_toxicity_model(
        docs_df,
        with_conflicting_columns(
            create_df(spark, LABELS_SCHEMA, label_rows), "text draw"
        ),
    )


def reference_score(model, text: str) -> float:
    (clean_dict, toxic_dict, window_words), (known_size, max_size, min_gain) = (
        model.dictionaries,
        model.thresholds,
    )
    words = re.findall(r"\w+", text.lower())
    flags = []
    for start in range(len(words)):
        window = pad_window(" ".join(words[start : start + window_words]))
        clean_size = len(compressor(clean_dict)(window))
        toxic_size = len(compressor(toxic_dict)(window))
        flags.append(
            toxic_size <= max_size
            and clean_size - toxic_size >= (1 if toxic_size <= known_size else min_gain)
        )
    max_flagged = max(
        (sum(flags[start : start + PASSAGE_WINDOWS]) for start in range(len(flags))),
        default=0,
    )
    return 1 / (1 + math.exp(-model.curve.intercept - model.curve.slope * max_flagged))


def test_dictionaries_are_trained_and_contain_class_specific_text(model):
    clean_dict, toxic_dict, _ = model.dictionaries
    assert all(
        zstandard.ZstdCompressionDict(dictionary).dict_id()
        for dictionary in (clean_dict, toxic_dict)
    )
    assert all(
        insult.encode() in toxic_dict and insult.encode() not in clean_dict
        for insult in INSULTS
    )
    assert b" kalo\n" in clean_dict and b" kalo\n" not in toxic_dict


def test_scores_match_reference_implementation(spark, model):
    texts = [
        *make_labelled_texts(3, 60)[0],
        "",
        "oaf" + " ka" * (PASSAGE_WINDOWS - 2) + " oaf oaf",
    ]
    assert collect_scores(spark, model, texts) == pytest.approx(
        [reference_score(model, text) for text in texts]
    )


def test_classifies_unseen_texts_accurately(spark, model):
    texts, labels = make_labelled_texts(2, 500)
    assert np.mean((collect_scores(spark, model, texts) >= 0.5) == labels) > 0.99


def test_detects_toxic_passage_at_end_of_long_text(spark, model):
    long_text = " ".join(generate_words(random.Random(4), 200_000))
    docs_df = with_conflicting_columns(
        documents(spark, [long_text, f"{long_text} you oaf, you dolt, you nitwit"]),
        "score",
    )
    filtered_df = model.without_toxic(docs_df)
    assert filtered_df.columns == docs_df.columns and values(filtered_df, "doc_id") == [
        (0,)
    ]


def test_benign_word_sharing_stem_with_insult_is_not_flagged(spark, model):
    texts = [f"{word} {'ka ' * 32}" * 6 for word in ("blockhouse", "blockheads")]
    benign_score, inflected_score = collect_scores(spark, model, texts)
    assert benign_score < 0.5 < inflected_score


def test_multiword_windows_learn_toxic_phrase_of_benign_words_with_long_training_texts(
    spark,
):
    rng = random.Random(6)
    texts = [
        " ".join(generate_words(rng, 100_000 if i < 2 else 40)) for i in range(200)
    ]
    texts = [
        f"get lost {text} get lost" if i % 2 else f"lost {text} get ka lost"
        for i, text in enumerate(texts)
    ]
    labels_df = create_df(spark, LABELS_SCHEMA, [(i, i % 2) for i in range(200)])
    model = fit_toxicity_model(documents(spark, texts), labels_df, window_words=2)
    unseen_texts = ["Get lost, ka! Get lost.", "ka lost mi get lo lost su get"]
    phrase_score, separate_words_score = collect_scores(spark, model, unseen_texts)
    assert (
        separate_words_score
        < 0.5
        < phrase_score
        == pytest.approx(reference_score(model, unseen_texts[0]))
    )


def test_learns_rare_cooccurring_insults_but_not_words_from_near_duplicates(spark):
    rng, rare_insults = random.Random(5), INSULTS[3:]
    texts = [" ".join(generate_words(rng, 100)) for _ in range(400)]
    for i in range(80):
        texts[i] += " " + " ".join(INSULTS if i % 2 else INSULTS[:3])
    texts += [f"{texts[0]} quince medlar sorrel copy{i}" for i in range(30)]
    labels_df = create_df(
        spark, LABELS_SCHEMA, [(i, int(not 80 <= i < 400)) for i in range(len(texts))]
    )
    model = fit_toxicity_model(documents(spark, texts), labels_df)

    words = [*rare_insults, "quince", "medlar", "sorrel"]
    (flag_counts,) = max_flagged_windows(
        model.dictionaries,
        [model.thresholds],
        pa.array([f"ka {word} ka" for word in words]),
    )
    assert [word for word, count in zip(words, flag_counts) if count] == rare_insults


def test_edge_case_texts_score_low(spark, model):
    scores = collect_scores(spark, model, EDGE_CASE_TEXTS)
    assert ((0 <= scores) & (scores < 0.1)).all() and not len(
        collect_scores(spark, model, [])
    )


@pytest.mark.parametrize(
    "labels",
    [[], [(0, 0), (1, 0)], [(0, 0), (1, 1)]],
    ids=["none", "one_class", "one_each"],
)
def test_insufficient_training_data_flags_nothing(spark, labels):
    docs_df = create_df(spark, DOCS_SCHEMA, [(0, "kind words"), (1, "you oaf")])
    assert (
        collect_scores(
            spark,
            fit_toxicity_model(docs_df, create_df(spark, LABELS_SCHEMA, labels)),
            ["kind words", None],
        )
        < 0.5
    ).all()


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    labels_df = read_table(spark, sample_dir, "labels")
    scored_df = (
        toxicity_scores(spark, sample_dir).filter("held_out").join(labels_df, "doc_id")
    )
    predicted, toxic = np.array(values(scored_df, "predicted", "toxic")).T
    assert predicted[toxic == 1].mean() > 0.6 and predicted[toxic == 0].mean() < 0.03
