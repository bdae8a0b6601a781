"""Tests for looking up the next document in ID order, using a sorted list as the reference."""

import random

import pytest

from forecourt.llm.succession import DocumentRing, lead_in_ring
from tests.llm.support import DOCS_SCHEMA, create_df, with_conflicting_columns
from tests.support.compare import values


def with_next_texts(docs):
    return DocumentRing.of(docs).with_column("next", lead_in_ring("text")).rows()


@pytest.mark.parametrize("count", [0, 1, 2, 500])
def test_lead_returns_next_document_and_wraps_around(spark, count):
    ids = random.Random(count).sample(range(-(10**12), 10**12), count)
    sorted_ids = sorted(ids)
    result = with_next_texts(
        create_df(spark, DOCS_SCHEMA, [(doc_id, str(doc_id)) for doc_id in ids])
    )
    assert values(result) == [
        (doc_id, str(doc_id), str(next_id))
        for doc_id, next_id in zip(sorted_ids, sorted_ids[1:] + sorted_ids[:1])
    ]


def test_null_ids_are_dropped_and_duplicate_ids_are_adjacent(spark):
    rows = [(1, "b"), (1, "a"), (None, "lost"), (2, None), (3, "c"), (3, "c")]
    result = with_next_texts(
        with_conflicting_columns(
            create_df(spark, DOCS_SCHEMA, rows), "range is_lent next"
        )
    )
    assert values(result) == [
        (1, "a", "b"),
        (1, "b", ""),
        (2, "", "c"),
        (3, "c", "a"),
        (3, "c", "c"),
    ]
