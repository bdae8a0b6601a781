"""Tests for the partition-based Jaccard join against a brute-force all-pairs comparison."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import chain

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm import jaccard_join
from forecourt.llm.jaccard_join import (
    cluster_with_link_counts,
    find_similar_pairs,
    cluster_similar_documents,
    without_near_duplicates,
)
from forecourt.llm.queries import ngram_jaccard_classes
from forecourt.llm.segments import Shingling
from tests.llm import support
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    edited,
    create_df,
    generate_words,
)
from tests.support.compare import values
from tests.support.plans import LARGE_DATA_CONFIG, configured


def shingles(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return (
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        if words
        else set()
    )


def expected_similar_pairs(
    texts: dict[int, str | None], shingling: Shingling = Shingling()
) -> set[tuple[int, int]]:
    shingle_sets = {
        doc_id: shingles(text, shingling.width) for doc_id, text in texts.items()
    }
    return support.brute_force_pairs(
        shingle_sets,
        lambda x, y: bool(x) and len(x & y) >= shingling.threshold * len(x | y),
    )


def make_borderline_corpus(seed: int) -> list[str | None]:
    """Generate groups of texts with similarities near the threshold, plus texts that share a passage.

    The groups cover every short text length and a few longer ones.
    """
    rng, texts = random.Random(seed), []
    shared_passage = generate_words(rng, 60)
    for length in [*range(1, 40), 64, 66, 68, 70, 126, 130, 135, 260, 700]:
        base = generate_words(rng, length)
        texts += [base, base[: round(length * rng.uniform(0.7, 0.9))]]
        texts += [
            base + generate_words(rng, length // divisor) for divisor in (1, 3, 9, 10)
        ]
        texts += [edited(rng, base, rng.randint(0, 1 + length // 25)) for _ in range(4)]
        texts.append(shared_passage + generate_words(rng, length // 2))
    texts = (
        [" ".join(words) for words in texts]
        + EDGE_CASE_TEXTS
        + ["Same  WORDS\there", "same words\nhere", "É", "é"]
    )
    return rng.sample(texts, len(texts))


@given(
    st.lists(st.none() | st.text("aAb \n", max_size=40), min_size=1), st.integers(1, 5)
)
@settings(deadline=None)
def test_hashed_shingle_set_sizes_match_exact_sets(texts, width):
    sizes = np.diff(Shingling(width).hashed_sets(pa.array(texts, pa.string()))[1])
    assert list(sizes) == [len(shingles(text, width)) for text in texts]


@pytest.mark.parametrize(
    ("shingling", "longest_list"),
    [
        (Shingling(), 10**6),
        (Shingling(), 0),
        (Shingling(1, Fraction(1, 2)), 16),
        (Shingling(2, 0.9), 16),
    ],
    ids=["segments_only", "rarest_shingles_only", "half", "nine_tenths"],
)
def test_similar_pairs_of_distinct_texts_match_brute_force(
    spark, monkeypatch, shingling, longest_list
):
    monkeypatch.setattr(jaccard_join, "_LONGEST_LIST", longest_list)
    texts = make_borderline_corpus(seed=shingling.width)
    first_id_by_text = {text: texts.index(text) for text in texts}
    pairs, membership = find_similar_pairs(documents(spark, texts), shingling)

    expected = expected_similar_pairs(
        {doc_id: text for text, doc_id in first_id_by_text.items()}, shingling
    )
    assert len(expected) > 100 and values(pairs, "a", "b") == sorted(expected)
    assert values(membership) == [
        (doc_id, first_id_by_text[text] if shingles(text) else doc_id)
        for doc_id, text in enumerate(texts)
    ]


def test_clusters_are_connected_components_of_similar_pairs(spark):
    long_text = generate_words(random.Random(0), 60_000)
    texts = dict(
        enumerate(
            [
                *make_borderline_corpus(seed=7),
                " ".join(long_text),
                " ".join(long_text[9_000:]),
            ]
        )
    )
    docs = support.with_conflicting_columns(
        documents(spark, texts.values()),
        "id size digest component signature n_shingles",
    )
    expected = support.components(texts, expected_similar_pairs(texts))
    assert values(cluster_similar_documents(docs)) == [
        (doc_id, len(shingles(texts[doc_id])), expected[doc_id]) for doc_id in texts
    ]


def test_clusters_are_unchanged_without_broadcast_joins(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "broadcast_if_small", lambda df: df)
    texts = dict(enumerate(make_borderline_corpus(seed=5)))
    with configured(spark, LARGE_DATA_CONFIG):
        actual = values(
            cluster_similar_documents(documents(spark, texts.values())),
            "doc_id",
            "component_id",
        )
    assert dict(actual) == support.components(texts, expected_similar_pairs(texts))


def test_link_counts_include_exact_duplicates(spark):
    base_texts = make_borderline_corpus(seed=3)
    texts = dict(
        enumerate([*base_texts, *base_texts[:60], *base_texts[:20], *EDGE_CASE_TEXTS])
    )
    expected_pairs = expected_similar_pairs(texts)
    link_counts = Counter(chain(*expected_pairs))
    component_ids = support.components(texts, expected_pairs)
    result = cluster_with_link_counts(
        support.with_conflicting_columns(
            documents(spark, texts.values()), "own count n_links"
        )
    )
    assert values(result) == [
        (doc_id, link_counts[doc_id], component_ids[doc_id]) for doc_id in texts
    ]


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    rng, candidate_counts = random.Random(2), []
    base = generate_words(rng, 150)
    original_verify = jaccard_join._verified
    monkeypatch.setattr(
        jaccard_join,
        "_verified",
        lambda *args: candidate_counts.append(args[0].count())
        or original_verify(*args),
    )

    clusters = cluster_similar_documents(
        documents(spark, [" ".join(edited(rng, base, 2)) for _ in range(1000)])
    )
    assert values(clusters.select("component_id").distinct()) == [(0,)]
    assert sum(candidate_counts) < 3000


def test_deduplication_keeps_null_ids_and_collapses_duplicate_rows(spark):
    rows = [
        (None, "a b c"),
        (1, "a b c"),
        (1, "a b c"),
        (2, "A B C"),
        (3, None),
        (4, None),
        (5, "d"),
        (5, None),
    ]
    docs = create_df(spark, DOCS_SCHEMA, rows).selectExpr(
        "text", "doc_id", "map('seen', 1) AS `crawl.tags`"
    )
    docs = support.with_conflicting_columns(docs, "component_id count row digest")
    deduplicated = without_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert values(deduplicated, "doc_id", "text") == [
        (None, "a b c"),
        (1, "a b c"),
        (3, None),
        (4, None),
        (5, "d"),
    ]


def test_empty_input_returns_no_clusters(spark):
    assert cluster_similar_documents(create_df(spark, DOCS_SCHEMA, [])).count() == 0


def test_rejects_threshold_below_one_half():
    with pytest.raises(ValueError, match="threshold"):
        Shingling(threshold=0.3)


def test_query_matches_definition(spark, sample_dir):
    result = ngram_jaccard_classes(spark, sample_dir)
    support.assert_matches_definition(
        result, "ngram_jaccard_classes", sample_dir, "documents"
    )
