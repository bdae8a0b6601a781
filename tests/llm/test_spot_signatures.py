"""Tests for spot signatures against a pure-Python reference and a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import accumulate

import pytest
import regex
from pyspark.sql import functions as F

from forecourt.llm.queries import spot_signature_classes
from forecourt.llm.spot_signatures import (
    SpotSignatures,
    fingerprint,
    jaccard_similarity,
)
from forecourt.llm.succession import DocumentRing, lead_in_ring
from forecourt.llm.tables import read_table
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
from tests.support.plans import physical_plan


def reference_spot_signatures(
    text: str | None, spots: SpotSignatures = SpotSignatures()
) -> set[tuple[str, ...]]:
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    stop_words = {*spots.anchors, *spots.stop_words}
    content_words = [word for word in words if word not in stop_words]
    word_offsets = list(
        zip(words, accumulate(int(word not in stop_words) for word in words))
    )
    signatures = set()
    anchor_counts = Counter(
        offset for word, offset in word_offsets if word in spots.anchors
    )
    for word, offset in word_offsets:
        nearby_anchors = sum(
            anchor_counts[i] for i in range(offset - spots.reach, offset + spots.reach)
        )
        if word in spots.anchors or (
            nearby_anchors < spots.least_anchors and word not in stop_words
        ):
            next_words = content_words[offset : offset + spots.chain * spots.distance]
            signatures.add((word, *next_words[spots.distance - 1 :: spots.distance]))
    return signatures


def expected_classes(
    texts: dict[int, str | None], spots: SpotSignatures = SpotSignatures()
) -> list[tuple]:
    signature_sets = {
        doc_id: reference_spot_signatures(text, spots) for doc_id, text in texts.items()
    }
    similar_pairs = support.brute_force_pairs(
        signature_sets,
        lambda x, y: not x.isdisjoint(y) and len(x & y) / len(x | y) >= spots.threshold,
    )
    component_ids = support.components(signature_sets, similar_pairs)
    return [
        (doc_id, len(signature_sets[doc_id]), component_ids[doc_id])
        for doc_id in sorted(signature_sets)
    ]


def generate_prose(rng: random.Random, count: int) -> list[str]:
    return [
        rng.choice(["the", "A", "of", "is", word, word, f"{word},"])
        for word in generate_words(rng, count)
    ]


def test_fingerprint_ignores_case_and_page_boilerplate(spark):
    article = "The harbour is closed for a week, and the ferry will sail from the northern pier instead."
    rows = [(article, f"Home | News | Log in\n{article.upper()}\nContact | Jobs")]
    spots = SpotSignatures()
    texts = create_df(spark, "one string, other string", rows)
    fingerprints = texts.select(
        *[fingerprint(spots.signatures(col_name)) for col_name in texts.columns]
    )
    ((left, right),) = values(fingerprints)
    assert left == right and regex.fullmatch("([0-9a-f]{16}){6}", left)


@pytest.mark.parametrize("spacing", [2, 20])
def test_near_duplicates_match_when_one_has_an_extra_anchor(spark, spacing):
    def make_listing(n_anchors: int) -> str:
        return " ".join(
            "the " * (n % spacing == 0 and n < n_anchors * spacing) + f"item{n}"
            for n in range(120)
        )

    spots = SpotSignatures()
    rows = [
        (n_anchors, make_listing(n_anchors), make_listing(n_anchors + 1))
        for n_anchors in range(6)
    ]
    pairs = create_df(spark, "anchors int, one string, other string", rows)
    similarities = values(
        pairs.select(
            "anchors",
            jaccard_similarity(spots.signatures("one"), spots.signatures("other")),
        )
    )
    assert [
        n_anchors for n_anchors, similarity in similarities if similarity < 0.9
    ] == []


@pytest.mark.parametrize(
    "spots",
    [
        SpotSignatures(),
        SpotSignatures(chain=3, distance=2, threshold=0.7),
        SpotSignatures(least_anchors=0),
        SpotSignatures(least_anchors=1, reach=2),
        SpotSignatures(least_anchors=4, reach=3),
    ],
)
def test_signature_jaccard_similarity_matches_reference(spark, spots):
    rng = random.Random(8)
    pairs = [
        (text, other_text) for text in EDGE_CASE_TEXTS for other_text in (text, "x")
    ]
    for length in [*range(1, 60), 50_000]:
        words = generate_prose(rng, length)
        pairs.append((" ".join(words), " ".join(edited(rng, words, 1 + length // 20))))

    pairs_df = create_df(
        spark,
        "row int, one string, other string",
        [(row_id, *pair) for row_id, pair in enumerate(pairs)],
    )
    signatures_df = pairs_df.repartition(2).withColumns(
        {col_name: spots.signatures(col_name) for col_name in ("one", "other")}
    )
    result = signatures_df.select(
        "row",
        F.size("one"),
        jaccard_similarity("one", "other"),
        spots.match("one", "other"),
    )
    support.assert_no_python_udfs(result)
    for row_id, size, similarity, is_match in values(result):
        left, right = (reference_spot_signatures(text, spots) for text in pairs[row_id])
        expected = len(left & right) / len(left | right) if left | right else 1
        assert (size, similarity, is_match) == (
            len(left),
            expected,
            expected >= spots.threshold,
        )


def test_clusters_match_brute_force(spark):
    rng = random.Random(9)
    spots = SpotSignatures(threshold=0.6)
    texts = list(EDGE_CASE_TEXTS)
    for length in range(2, 150, 3):
        words = generate_prose(rng, length)
        variants = [
            words,
            words,
            words[: length * 2 // 3],
            *(edited(rng, words, 1 + length // 7) for _ in range(4)),
        ]
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    docs = documents(spark, texts).union(
        create_df(spark, DOCS_SCHEMA, [(None, texts[0]), (1, texts[1])])
    )
    clusters = spots.classes(
        support.with_conflicting_columns(docs, "id set size partition count component")
    )
    assert values(clusters) == expected_classes(dict(enumerate(texts)), spots)


def test_empty_input_returns_no_clusters(spark):
    assert SpotSignatures().classes(create_df(spark, DOCS_SCHEMA, [])).count() == 0


def test_query_clusters_match_brute_force(spark, sample_dir):
    texts = dict(values(read_table(spark, sample_dir, "documents"), "doc_id", "text"))
    assert values(spot_signature_classes(spark, sample_dir)) == expected_classes(texts)


def test_compare_edits_matches_reference_and_uses_single_shuffle(spark):
    rng = random.Random(8)
    texts = [
        *(" ".join(generate_words(rng, length)) for length in (3, 40, 40, 300, 20_000)),
        *EDGE_CASE_TEXTS,
    ]
    docs = support.with_conflicting_columns(
        documents(spark, texts), "own next edited fingerprint"
    )
    edited_text = F.concat_ws(" ", "text", F.substring(lead_in_ring("text"), 1, 30))
    result = SpotSignatures().compare_edits(
        DocumentRing.of(docs).with_column("edited_text", edited_text)
    )

    def jaccard(left: str, right: str) -> float:
        x = reference_spot_signatures(left)
        y = reference_spot_signatures(right)
        return len(x & y) / len(x | y) if x | y else 1.0

    ring_texts = [text or "" for text in texts]
    assert values(result, "doc_id", "n_chars", "near_edited", "near_next") == [
        (
            doc_id,
            len(text),
            pytest.approx(jaccard(text, f"{text} {next_text[:30]}")),
            pytest.approx(jaccard(text, next_text)),
        )
        for doc_id, (text, next_text) in enumerate(
            zip(ring_texts, ring_texts[1:] + ring_texts[:1])
        )
    ]
    assert physical_plan(result).count("Exchange hashpartitioning") == 1
