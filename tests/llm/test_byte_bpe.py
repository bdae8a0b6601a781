"""Tests for byte-pair encoding: parity with tiktoken and encode/decode round trips."""

import random
from hashlib import sha256

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm.byte_bpe import BytePairCodec
from forecourt.llm.queries import BYTE_PAIR_RANKS, byte_pair_round_trip
from forecourt.llm.tables import read_table, get_tokenizer_path
from forecourt.llm.word_blocks import (
    MAX_SINGLE_PASS_WORD_LENGTH,
    SPLIT_PATTERN,
    BlockSplitter,
)
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    with_conflicting_columns,
)
from tests.support.compare import values

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
EDGE_CASE_CHARACTERS = "ab s't 1.\n\t\r\x0b\x1c\x85\xa0 　 —é¿漢あ😀"


def make_tiktoken_encoding(codec: BytePairCodec) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN.pattern,
        mergeable_ranks=codec.ranks,
        special_tokens={},
    )


@pytest.fixture(scope="module")
def codec() -> BytePairCodec:
    return BytePairCodec.load(get_tokenizer_path(BYTE_PAIR_RANKS))


@given(st.lists(st.none() | st.text(EDGE_CASE_CHARACTERS, max_size=30), min_size=1))
@settings(deadline=None, max_examples=300)
def test_block_splitter_matches_split_pattern(texts):
    batch = pa.record_batch(
        {"doc_id": range(len(texts)), "text": pa.array(texts, pa.string())}
    )
    words, split_texts = (
        column[0].as_py()
        for column in BlockSplitter(SINGLE_BYTE_RANKS).split(batch).values()
    )
    actual = [
        [words[word_index]["bytes"].decode() for word_index in text["words"]]
        for text in split_texts
    ]
    assert actual == [SPLIT_PATTERN.findall(text or "") for text in texts]


def test_token_ids_match_tiktoken_and_decode_to_original_text(spark, codec):
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        "It's  the year 2026,\n\n  and we'll see <|endoftext|> ",
        *("".join(rng.choices(EDGE_CASE_CHARACTERS, k=40)) for _ in range(100)),
        *(
            "a" * length
            for length in range(
                MAX_SINGLE_PASS_WORD_LENGTH - 2, MAX_SINGLE_PASS_WORD_LENGTH + 3
            )
        ),
        "".join(rng.choices("etaoinshré", k=100_000)),
        " " * 5_000 + "words again " * 50_000,
        "".join(map(chr, range(0x800))),
    ]
    encoded_df = codec.encode(
        with_conflicting_columns(documents(spark, texts), "words texts token_ids")
    )
    expected = make_tiktoken_encoding(codec).encode_ordinary_batch(
        [text or "" for text in texts]
    )
    assert values(encoded_df.withColumn("decoded", codec.decode("token_ids"))) == [
        (doc_id, expected[doc_id], (text or "").encode())
        for doc_id, text in enumerate(texts)
    ]


def test_ties_merge_leftmost_and_in_vocabulary_words_skip_merging(spark):
    codec = BytePairCodec(
        {**SINGLE_BYTE_RANKS, b"aab": 256, b"aa": 257, b"bc": 258, b"xyz": 259}
    )
    rows = [(1, "aaa"), (1, "aaa"), (2, "aabc"), (3, "xyz"), (None, "xyzz")]
    assert values(codec.encode(create_df(spark, DOCS_SCHEMA, rows))) == [
        (None, [120, 121, 122, 122]),
        (1, [257, 97]),
        (1, [257, 97]),
        (2, [256, 99]),
        (3, [259]),
    ]
    assert codec.encode(create_df(spark, DOCS_SCHEMA, [])).count() == 0


def test_decode_preserves_partial_utf8_and_skips_unknown_ids(spark):
    token_ids_df = create_df(
        spark,
        "row int, ids array<int>",
        [(1, [0xC3]), (2, [97, None, -1, 999, 98]), (3, None)],
    )
    assert values(
        token_ids_df.select("row", BytePairCodec(SINGLE_BYTE_RANKS).decode("ids"))
    ) == [(1, b"\xc3"), (2, b"ab"), (3, None)]


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="every single byte"):
        BytePairCodec({b"a": 0})


def test_round_trip_query_digests_match_tiktoken(spark, sample_dir, codec):
    encoding = make_tiktoken_encoding(codec)
    expected = []
    for doc_id, text in values(
        read_table(spark, sample_dir, "documents"), "doc_id", "text"
    ):
        token_ids = encoding.encode_ordinary(text)
        digests = (
            sha256(content.encode()).hexdigest()
            for content in (",".join(map(str, token_ids)), text)
        )
        expected.append((doc_id, len(token_ids), *digests))
    assert values(byte_pair_round_trip(spark, sample_dir)) == expected
