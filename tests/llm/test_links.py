"""Tests for connected components and for candidate pair generation that skips already connected nodes."""

import random

import pytest

from forecourt.llm.links import (
    connected_components,
    hub_pairs,
    find_cross_component_pairs,
)
from tests.llm.support import components, create_df
from tests.support.compare import values

ORDER = random.Random(1).sample(range(-20, 100), 120)
GRAPHS = {
    "empty": [],
    "loops_repeats_and_nulls": [(1, 1), (2, 3), (3, 2), (2, 3), (4, None)],
    "shuffled_path": list(zip(ORDER, ORDER[1:])),
    "star_around_the_greatest": [(500, leaf) for leaf in range(50)] + [(600, 601)],
}


@pytest.mark.parametrize("graph", GRAPHS)
def test_connected_components_maps_nodes_to_min_reachable_id(spark, graph):
    edges = [edge for edge in GRAPHS[graph] if None not in edge]
    expected = components({node for edge in edges for node in edge}, edges)
    result = connected_components(create_df(spark, "a long, b long", GRAPHS[graph]))
    assert values(result) == sorted(
        (node, min_id) for node, min_id in expected.items() if node != min_id
    )


def test_hub_pairs_connect_group_without_generating_all_pairs(spark):
    postings = create_df(
        spark,
        "id long, signature long",
        [(doc_id, signature) for doc_id in range(300) for signature in (1, 2)],
    )
    pairs = values(hub_pairs(postings))
    assert len(pairs) < 600 and set(components(range(300), pairs).values()) == {0}


def test_pairs_require_different_components_and_sufficient_possible_overlap(spark):
    rows = [
        (1, 1, 12, 12, "k"),
        (2, 1, 12, 9, "k"),
        (3, 3, 9, 9, "k"),
        (4, 4, 2, 2, "k"),
        (5, 5, 12, 8, "k"),
    ]
    postings = create_df(
        spark, "id long, component long, size long, shareable long, key string", rows
    )
    assert values(find_cross_component_pairs(postings, postings, ["key"], 0.75)) == [
        (3, 1),
        (3, 2),
    ]
