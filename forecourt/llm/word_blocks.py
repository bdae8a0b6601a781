"""Prepare blocks of texts for byte-pair encoding (BPE) by extracting distinct words and their candidate merges."""

import heapq
from array import array
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import regex

from forecourt.llm.words import (
    is_space,
    counts_to_offsets,
    offsets_to_run_ids,
    concat_text_bytes,
)
from forecourt.llm.workers import ColumnBatch

# Pre-tokenization pattern used by the GPT-2 family of vocabularies.
SPLIT_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A word's byte boundaries must fit in a 64-bit mask.
MAX_SINGLE_PASS_WORD_LENGTH = 60

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_WORD_BATCH_SIZE = 10_000


class BlockSplitter:
    """Pre-tokenize texts for a given BPE vocabulary.

    A single pass over a word's merges in rank order is equivalent to BPE as long as no merge enables one of lower
    rank. Trained vocabularies have this property. A word that contains a token violating it, or that is too long
    for the single pass, is fully merged here and emitted as its tokens.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.out_of_order = [
            token for token in ranks if self._is_made_out_of_order(token)
        ]
        prefixes = sorted(
            {token[:end] for token in ranks for end in range(len(token) + 1)},
            key=lambda p: (len(p), p),
        )
        node_ids = {prefix: node_id for node_id, prefix in enumerate(prefixes)}
        # Trie stored as a sorted array of packed (parent, byte) edges. Edge n leads to node n + 1.
        self.edges = np.array(
            [node_ids[prefix[:-1]] << 8 | prefix[-1] for prefix in prefixes[1:]],
            np.int32,
        )
        self.edge_ranks = np.array(
            [ranks.get(prefix, -1) for prefix in prefixes[1:]], np.int32
        )

    def split(self, batch: pa.RecordBatch) -> ColumnBatch:
        """Return one row for the block: its distinct ``words`` with their merges, and ``texts`` as lists of word ids."""
        words, text_word_ids = self._numbered_words(batch["text"])
        word_batches = (
            words[start : start + _WORD_BATCH_SIZE]
            for start in range(0, len(words) + 1, _WORD_BATCH_SIZE)
        )
        merges = pa.concat_arrays(
            [self._ranked_merges(word_batch) for word_batch in word_batches]
        )
        return {
            "words": _to_single_list_array(
                bytes=pa.array(words, pa.binary()), merges=merges
            ),
            "texts": _to_single_list_array(doc_id=batch["doc_id"], words=text_word_ids),
        }

    def _numbered_words(self, texts: pa.Array) -> tuple[list[bytes], pa.Array]:
        chunks, text_chunk_offsets = _split_into_chunks(texts)
        word_to_id = defaultdict(count().__next__)
        word_ids = array("i")
        offsets = array("i", [0])
        for start in range(0, len(chunks.dictionary), _WORD_BATCH_SIZE):
            for chunk in chunks.dictionary[start : start + _WORD_BATCH_SIZE].to_numpy(
                zero_copy_only=False
            ):
                for word in map(str.encode, SPLIT_PATTERN.findall(chunk)):
                    if len(word) > MAX_SINGLE_PASS_WORD_LENGTH or (
                        self.out_of_order and self._holds_piece_out_of_order(word)
                    ):
                        word_ids.extend(
                            word_to_id[token] for token in self._pieces(word)
                        )
                    else:
                        word_ids.append(word_to_id[word])
                offsets.append(len(word_ids))
        chunk_word_ids = pa.ListArray.from_arrays(
            np.asarray(offsets), np.asarray(word_ids)
        ).take(chunks.indices)
        return list(word_to_id), pa.ListArray.from_arrays(
            chunk_word_ids.offsets.take(text_chunk_offsets), chunk_word_ids.values
        )

    def _ranked_merges(self, words: list[bytes]) -> pa.Array:
        """Return each word's spans that match a token, sorted by rank and then by start position.

        Each span is a bitmask with one bit set for every byte boundary from its start to its end.
        A word that is already a token has no spans.
        """
        words = [b"" if word in self.ranks else word for word in words]
        data = np.frombuffer(b"".join(words), np.uint8)
        offsets = counts_to_offsets([len(word) for word in words])
        word_ids = offsets_to_run_ids(offsets).astype(np.int32)
        starts = np.arange(len(data), dtype=np.int32)
        nodes = np.searchsorted(self.edges, data).astype(np.int32) + 1
        matches = []
        for length in range(2, MAX_SINGLE_PASS_WORD_LENGTH + 1):
            in_bounds = starts + length <= offsets[1:][word_ids[starts]]
            starts, edge_keys = (
                starts[in_bounds],
                nodes[in_bounds] << 8 | data[starts[in_bounds] + (length - 1)],
            )
            edge_ids = np.searchsorted(self.edges, edge_keys).astype(np.int32)
            has_edge = self.edges.take(edge_ids, mode="clip") == edge_keys
            starts = starts[has_edge]
            nodes = edge_ids[has_edge] + 1
            ranks = self.edge_ranks[edge_ids[has_edge]]
            token_starts = starts[ranks >= 0]
            ranks = ranks[ranks >= 0].astype(np.int64)
            matches.append(
                word_ids[token_starts].astype(np.int64) << 36
                | ranks << 12
                | (token_starts - offsets[word_ids[token_starts]]) << 6
                | length
            )
        spans = np.sort(np.concatenate(matches))
        span_offsets = np.searchsorted(spans, np.arange(len(words) + 1) << 36)
        return pa.ListArray.from_arrays(
            span_offsets, ((2 << (spans & 63)) - 1) << (spans >> 6 & 63)
        )

    def _holds_piece_out_of_order(self, word: bytes) -> bool:
        return any(token in word for token in self.out_of_order)

    def _is_made_out_of_order(self, token: bytes) -> bool:
        return any(rank > self.ranks[token] for rank, _ in self._merges_made(token))

    def _pieces(self, word: bytes) -> list[bytes]:
        if word in self.ranks:
            return [word]
        boundaries = sorted(
            set(range(len(word) + 1))
            - {boundary for _, boundary in self._merges_made(word)}
        )
        return [word[start:end] for start, end in zip(boundaries, boundaries[1:])]

    def _merges_made(self, word: bytes) -> Iterator[tuple[int, int]]:
        """Yield the rank and removed boundary of each merge, always applying the lowest available rank next."""
        end_by_start = {start: start + 1 for start in range(len(word))}
        start_by_end = {end: start for start, end in end_by_start.items()}
        candidates: list[tuple[int, int, int]] = []

        def push_candidate(start: int | None) -> None:
            end = end_by_start.get(end_by_start.get(start))
            if end and word[start:end] in self.ranks:
                heapq.heappush(candidates, (self.ranks[word[start:end]], start, end))

        for start in range(len(word)):
            push_candidate(start)
        while candidates:
            rank, start, end = heapq.heappop(candidates)
            if end_by_start.get(end_by_start.get(start)) == end:
                yield rank, end_by_start[start]
                del end_by_start[end_by_start[start]]
                end_by_start[start], start_by_end[end] = end, start
                push_candidate(start)
                push_candidate(start_by_end.get(start))


def _split_into_chunks(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts just before the last whitespace character preceding each word.

    Returns the dictionary-encoded chunks and the index of each text's first chunk. No match of `SPLIT_PATTERN`
    crosses a split point, so the pattern only needs to run on the distinct chunks.
    """
    data, text_offsets = concat_text_bytes(texts)
    is_inner_space = is_space(data)
    is_inner_space[text_offsets[text_offsets > 0] - 1] = False
    space_positions = np.flatnonzero(is_inner_space).astype(np.int32)
    next_bytes = data[space_positions + 1]
    split_points = space_positions[
        ~is_space(next_bytes) & ~np.isin(next_bytes, _UNICODE_SPACE_LEAD_BYTES)
    ]
    first_split_indices = np.searchsorted(split_points, text_offsets.astype(np.int32))
    split_points = np.insert(split_points, first_split_indices, text_offsets)
    chunks = pa.StringArray.from_buffers(
        len(split_points) - 1, pa.py_buffer(split_points), pa.py_buffer(data)
    )
    return chunks.dictionary_encode(), first_split_indices + np.arange(
        len(first_split_indices)
    )


def _to_single_list_array(**fields: pa.Array) -> pa.Array:
    values = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays([0, len(values)], values)
