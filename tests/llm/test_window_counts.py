"""Tests for bitset-based collision counting against a brute-force comparison of all pairs on all projections."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm.window_counts import find_colliding_pairs


@given(
    st.integers(0, 9),
    st.sampled_from([0, 1, 63, 64, 65, 200]),
    st.integers(1, 40),
    st.data(),
)
@settings(deadline=None)
def test_returns_pairs_meeting_collision_threshold(
    n_queries, n_candidates, n_projections, data
):
    rng = np.random.default_rng(data.draw(st.integers(0, 99)))
    min_collisions = data.draw(st.integers(0, n_projections))
    # Small integers produce frequent ties and values exactly on a window boundary.
    queries, candidates = (
        rng.integers(0, 6, (count, n_projections)).astype(float)
        for count in (n_queries, n_candidates)
    )
    diffs = candidates - queries[:, None]
    expected = np.nonzero(((-2 <= diffs) & (diffs < 2)).sum(axis=2) >= min_collisions)
    assert np.array_equal(
        find_colliding_pairs(queries, candidates, 2, min_collisions), expected
    )
