"""End-to-end tests for the corpus pipeline, checking each stage against the previous stage's output."""

import random
from statistics import fmean

import pytest

import corpus_pipeline
from forecourt.llm.tables import read_table
from forecourt.sources.folders import staged
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    components,
    create_df,
    generate_words,
    with_conflicting_columns,
)
from tests.llm.test_jaccard_join import expected_similar_pairs
from tests.llm.test_toxicity import make_labelled_texts
from tests.support.compare import values

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_filter_low_quality_toxic_and_duplicate_documents(
    spark, sample_dir, monkeypatch
):
    docs_df = read_table(spark, sample_dir, "documents")
    stage_outputs = []
    monkeypatch.setattr(
        corpus_pipeline,
        "staged",
        lambda df: stage_outputs.append(staged(df)) or stage_outputs[-1],
    )
    packed_df = corpus_pipeline.run(spark, sample_dir)
    assert [stage_df.dtypes for stage_df in stage_outputs] == [docs_df.dtypes] * 3
    high_quality, non_toxic, deduplicated = (
        dict(values(stage_df, "doc_id", "text")) for stage_df in stage_outputs
    )
    labels = values(read_table(spark, sample_dir, "labels"))

    assert (
        fmean((doc_id in high_quality) == quality for doc_id, quality, _ in labels)
        > 0.99
    )
    assert (
        fmean(
            doc_id in non_toxic
            for doc_id, _, toxic in labels
            if doc_id in high_quality and not toxic
        )
        > 0.99
    )
    assert (
        fmean(
            doc_id in non_toxic
            for doc_id, _, toxic in labels
            if doc_id in high_quality and toxic
        )
        < 0.35
    )
    assert (
        deduplicated.keys()
        == set(components(non_toxic, expected_similar_pairs(non_toxic)).values())
        < non_toxic.keys()
    )
    assert {doc_id for (doc_id,) in values(packed_df, "doc_id")} == deduplicated.keys()


@pytest.mark.parametrize("is_empty", [True, False], ids=["empty", "odd"])
def test_handles_edge_case_and_empty_corpora_without_labels(spark, tmp_path, is_empty):
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS, "x"])
    ]
    rows += [rows[-2], (None, "no id", "en", "web", 5)]
    docs_df = with_conflicting_columns(
        create_df(spark, DOCUMENTS_SCHEMA, [] if is_empty else rows),
        "score id quality toxic length",
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    create_df(spark, "doc_id long, quality int, toxic int", []).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    packed_ids = {
        doc_id
        for (doc_id,) in values(corpus_pipeline.run(spark, str(tmp_path)), "doc_id")
    }
    assert packed_ids == (set() if is_empty else {None, *range(len(EDGE_CASE_TEXTS))})


def test_trained_stages_handle_edge_case_and_very_long_documents(spark, tmp_path):
    texts, toxic_labels = make_labelled_texts(1, 300)
    low_quality_texts = [f"{i} ### $$$ " * 20 for i in range(60)]
    long_text = " ".join(generate_words(random.Random(2), 60_000))
    duplicate_text, null_id_text = (
        " ".join(generate_words(random.Random(seed), 150)) for seed in (3, 4)
    )
    edge_cases = [
        (1000, None),
        (1001, ""),
        (1002, duplicate_text),
        (1002, duplicate_text),
        (None, null_id_text),
    ]
    edge_cases += [
        (1003, f"{long_text} oaf dolt oaf"),
        (1004, long_text),
        (1005, f"{long_text} ka"),
    ]
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in (*enumerate(texts + low_quality_texts), *edge_cases)
    ]
    with_conflicting_columns(
        create_df(spark, DOCUMENTS_SCHEMA, rows), "score key pool"
    ).write.parquet(str(tmp_path / "documents.parquet"))
    labels = [
        (doc_id, int(doc_id < 300), is_toxic)
        for doc_id, is_toxic in enumerate(toxic_labels + [0] * 60)
    ]
    create_df(spark, "doc_id long, quality int, toxic int", labels).write.parquet(
        str(tmp_path / "labels.parquet")
    )

    first_chunks_df = corpus_pipeline.run(spark, str(tmp_path)).filter(
        "start = 0 AND coalesce(doc_id, 300) >= 300"
    )
    assert values(first_chunks_df, "doc_id") == [(None,), (1002,), (1004,)]
