"""Tests for the vectorised word tokeniser and the slicing of its input batches."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm.words import find_words
from forecourt.llm.workers import iter_slices

TEXTS = st.lists(
    st.none()
    | st.text("ab \t\n\x0b\x1f\x00é😀", max_size=60)
    | st.text("a", max_size=50),
    min_size=1,
)


@given(TEXTS)
@settings(deadline=None)
def test_splits_on_ascii_whitespace_and_hashes_match_only_for_equal_words(texts):
    words = find_words(pa.array([None, *texts], pa.string())[1:])
    expected = [
        [word.decode() for word in (text or "").encode().split()] for text in texts
    ]
    tokens = words.as_lines(np.arange(len(words.starts))).split("\n")[:-1]

    assert [
        tokens[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ] == expected
    assert (
        len(set(zip(tokens, words.hashes())))
        == len(set(tokens))
        == len(set(words.hashes()))
    )


def test_slices_cover_all_rows_and_isolate_oversized_text():
    texts = pa.array(["abc", None, "de", "a long text", "", "f"])
    assert list(iter_slices(texts, limit=5)) == [slice(0, 3), slice(3, 4), slice(4, 6)]
