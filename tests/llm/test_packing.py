"""Tests for mixture-controlled packing against the reference tokenizer and an iterative deficit round-robin."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from forecourt.llm import packing, tokenization
from forecourt.llm.packing import DeficitRoundRobin, pack_documents, assemble_sequences
from forecourt.llm.queries import END_OF_DOCUMENT, PACKING_VOCABULARY, mixture_packing
from forecourt.llm.tables import read_table, get_tokenizer_path
from forecourt.llm.tokenization import Vocabulary
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_df,
    generate_words,
    with_conflicting_columns,
)
from tests.support.compare import values
from tests.support.plans import configured

SOURCED_DOCS_SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.load(get_tokenizer_path(PACKING_VOCABULARY))


def reference_token_ids(
    texts: list[str | None], tokenizer_name: str = PACKING_VOCABULARY
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(tokenizer_name)))
    tokenizer.encode_special_tokens = True
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def make_corpus(**doc_counts: int) -> list[tuple]:
    rng = random.Random(4)
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    return [
        (doc_id, " ".join(generate_words(rng, rng.randint(1, 200))), source)
        for doc_id, source in enumerate(sources)
    ]


def assert_contiguous(chunks: list, window: int) -> None:
    position = 0
    for chunk in sorted(chunks, key=lambda chunk: (chunk.sequence_id, chunk.offset)):
        assert (chunk.sequence_id, chunk.offset) == divmod(position, window)
        assert 0 < chunk.length <= window - chunk.offset
        position += chunk.length


@pytest.mark.parametrize("name", [PACKING_VOCABULARY, "byte_bpe_50k.json"])
def test_token_ids_match_reference_for_cached_and_uncached_words(name, monkeypatch):
    rng = random.Random(5)
    vocabulary = Vocabulary.load(get_tokenizer_path(name))
    monkeypatch.setattr(tokenization, "_MOST_CACHED_IDS", 20_000)
    for _ in range(5):
        texts = [*EDGE_CASE_TEXTS, "a <|endoftext|> b", "y" * 5_000]
        texts += [
            "".join(rng.choices("aB s't 12.\n\x1c\x85\xa0́ΣİÉ漢", k=50))
            for _ in range(200)
        ]
        ids, offsets = vocabulary.encode(pa.array(texts))
        assert [
            list(token_ids) for token_ids in np.split(ids, offsets[1:-1])
        ] == reference_token_ids(texts, name)


def test_schedule_matches_iterative_deficit_round_robin():
    weights, window, packet_size = [5, 2, 1], 64, 16
    schedule = DeficitRoundRobin(
        np.array(weights) * 1024, np.array(weights, float), window, packet_size
    )
    deficits = [Fraction(0)] * 3
    tokens_served = [0] * 3
    for cycle in range(1, 129):
        for queue, weight in enumerate(weights):
            deficits[queue] += Fraction(window * weight, sum(weights))
            while deficits[queue] >= packet_size:
                deficits[queue] -= packet_size
                tokens_served[queue] += packet_size
        assert list(schedule.served(np.array(cycle), np.arange(3))) == tokens_served


@given(
    st.lists(
        st.tuples(st.integers(0, 10**13), st.floats(1e-4, 1e4)), min_size=1, max_size=6
    ),
    st.integers(1, 40),
)
@settings(deadline=None, max_examples=300)
def test_every_packet_is_served_in_its_scheduled_cycle(queues, packet_size):
    totals, weights = map(np.array, zip(*queues))
    schedule = DeficitRoundRobin(totals, weights, 4096, packet_size)
    for queue in np.flatnonzero(totals):
        token_offsets = np.linspace(0, totals[queue] - 1, 50).astype(np.int64)
        queue_ids = np.full(len(token_offsets), queue)
        starts, ends, _ = schedule.turns(
            schedule.cycle_of(token_offsets // packet_size, queue_ids), queue_ids
        )
        assert ((starts <= token_offsets) & (token_offsets < ends)).all()


def test_windows_follow_mixture_and_redistribute_share_of_exhausted_sources(
    spark, vocabulary
):
    docs = create_df(
        spark, SOURCED_DOCS_SCHEMA, make_corpus(books=50, code=170, web=330)
    )
    mixture = {"books": 2, "code": 1, "web": 1}
    chunks = pack_documents(
        docs, vocabulary, END_OF_DOCUMENT, window=512, mixture=mixture, packet=2
    ).collect()
    assert_contiguous(chunks, 512)

    windows = defaultdict(Counter)
    for chunk in chunks:
        windows[chunk.sequence_id][chunk.source] += chunk.length
    steady_state_windows = [
        token_counts
        for n, token_counts in list(windows.items())
        if windows[n - 1].keys() == windows[n + 1].keys()
    ]
    assert len(steady_state_windows) > 200 and {
        len(token_counts) for token_counts in steady_state_windows
    } == {1, 2, 3}
    for token_counts in steady_state_windows:
        for source, n_tokens in token_counts.items():
            assert n_tokens == pytest.approx(
                512 * mixture[source] / sum(map(mixture.get, token_counts)), abs=6
            )


def test_multi_level_schedule_preserves_source_shares_in_every_window(
    spark, vocabulary, monkeypatch
):
    monkeypatch.setattr(packing, "MOST_QUEUES", 2)
    rows = make_corpus(a=60, b=50, c=30, d=25, e=20, f=15, g=5)
    chunks = pack_documents(
        create_df(spark, SOURCED_DOCS_SCHEMA, rows),
        vocabulary,
        END_OF_DOCUMENT,
        window=512,
        packet=2,
    ).collect()
    assert_contiguous(chunks, 512)

    token_counts = Counter()
    source_totals = Counter()
    ids_by_doc = defaultdict(list)
    for chunk in sorted(
        chunks, key=lambda chunk: (chunk.doc_id, chunk.sequence_id, chunk.offset)
    ):
        assert chunk.start == len(ids_by_doc[chunk.doc_id])
        ids_by_doc[chunk.doc_id] += np.frombuffer(chunk.token_ids, "<u4").tolist()
        token_counts[chunk.sequence_id, chunk.source] += chunk.length
        source_totals[chunk.source] += chunk.length
    assert list(ids_by_doc.values()) == [
        [*token_ids, END_OF_DOCUMENT]
        for token_ids in reference_token_ids([row[1] for row in rows])
    ]
    for sequence_id in range(source_totals.total() // 512):
        for source, n_tokens in source_totals.items():
            assert token_counts[sequence_id, source] == pytest.approx(
                512 * n_tokens / source_totals.total(), abs=10
            )


def test_multi_level_schedule_matches_nested_deficit_round_robin():
    def interleave(streams: list[list], tokens_per_cycle: int) -> list:
        total = sum(map(len, streams))
        deficits = [0] * len(streams)
        output = []
        quanta = [Fraction(tokens_per_cycle * len(stream), total) for stream in streams]
        while len(output) < total:
            for queue, stream in enumerate(streams):
                deficits[queue] += quanta[queue]
                while stream and deficits[queue] >= len(packet := stream[:3]):
                    deficits[queue] -= len(packet)
                    output += packet
                    del stream[:3]
        return output

    totals = [288, 96, 112, 16]
    a, b, c, d = (
        [(source, token) for token in range(total)]
        for source, total in enumerate(totals)
    )
    expected = interleave([interleave([a, b], 24), interleave([c, d], 8)], 32)
    root_level = packing._build_schedule_levels(
        None, 32, 3, 2, {0: [[384, 128], totals[:2]], 1: [[384, 128], totals[2:]]}
    )
    _, starts, ends = root_level.send(np.arange(4), np.zeros(4, int), np.array(totals))
    assert [
        token for start, end in zip(starts, ends) for token in expected[start:end]
    ] == sorted(expected)


def test_high_cardinality_unlisted_sources_share_remaining_weight(spark, vocabulary):
    docs = spark.range(150_000).selectExpr(
        "id doc_id", "'ka lo' text", "IF(id % 3 = 0, 'web', string(id)) source"
    )
    chunks = (
        pack_documents(docs, vocabulary, END_OF_DOCUMENT, mixture={"web": 1, None: 2})
        .drop("token_ids")
        .toPandas()
    )
    assert_contiguous(list(chunks.itertuples()), 4096)
    assert (
        chunks.source.nunique() == 100_001
        and chunks.length.sum() == 150_000 * chunks.doc_tokens[0]
    )
    web_token_counts = (
        chunks[chunks.source == "web"].groupby("sequence_id").length.sum()
    )
    assert web_token_counts.iloc[:-1].between(4096 / 3 - 48, 4096 / 3 + 48).all()


def test_packing_edge_case_rows_is_lossless_and_independent_of_partitioning(
    spark, vocabulary, monkeypatch
):
    monkeypatch.setattr(packing, "MOST_QUEUES", 2)
    rows = [
        *make_corpus(a=10, b=10, c=3),
        *((50 + i, text, None) for i, text in enumerate(EDGE_CASE_TEXTS)),
    ]
    rows += [
        (None, "no id", "a"),
        (70, "twice", "b"),
        (70, "twice", "b"),
        (71, "very long " * 30_000, ""),
    ]
    docs = with_conflicting_columns(
        create_df(spark, SOURCED_DOCS_SCHEMA, rows),
        "queue draw ids position start length offset stretch",
    )
    chunks = pack_documents(docs, vocabulary, END_OF_DOCUMENT, window=1000)
    assert_contiguous(chunks.collect(), 1000)
    with configured(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert values(
            pack_documents(
                docs.repartition(5), vocabulary, END_OF_DOCUMENT, window=1000
            )
        ) == values(chunks)

    sequences = assemble_sequences(chunks).orderBy("sequence_id").collect()
    packed_ids = np.frombuffer(
        b"".join(sequence.token_ids for sequence in sequences), "<u4"
    )
    expected = [
        token
        for ids in reference_token_ids([row[1] for row in rows])
        for token in (*ids, END_OF_DOCUMENT)
    ]
    assert sorted(packed_ids) == sorted(expected) and {
        sequence.n_tokens for sequence in sequences[:-1]
    } == {1000}


def test_empty_input_returns_no_chunks(spark, vocabulary):
    assert (
        pack_documents(
            create_df(spark, SOURCED_DOCS_SCHEMA, []), vocabulary, END_OF_DOCUMENT
        ).count()
        == 0
    )


def test_rejects_zero_mixture_weight(spark, vocabulary):
    with pytest.raises(ValueError, match="positive"):
        pack_documents(
            create_df(spark, SOURCED_DOCS_SCHEMA, []),
            vocabulary,
            END_OF_DOCUMENT,
            mixture={"web": 0},
        )


def test_query_chunks_cover_every_document_without_gaps_or_overlaps(spark, sample_dir):
    doc_ids, texts = zip(
        *values(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    )
    ids_by_doc = {
        doc_id: np.array([*token_ids, END_OF_DOCUMENT], "<u4")
        for doc_id, token_ids in zip(doc_ids, reference_token_ids(texts))
    }
    chunks = sorted(mixture_packing(spark, sample_dir).collect())
    tokens_covered = Counter()
    assert_contiguous(chunks, 4096)
    for chunk in chunks:
        assert (chunk.start, chunk.doc_tokens) == (
            tokens_covered[chunk.doc_id],
            len(ids_by_doc[chunk.doc_id]),
        )
        assert chunk.ids_crc32 == crc32(
            ids_by_doc[chunk.doc_id][chunk.start : chunk.start + chunk.length]
        )
        tokens_covered[chunk.doc_id] += chunk.length
    assert tokens_covered == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
