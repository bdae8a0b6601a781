"""Encode full texts as token ids using a vocabulary from the ``tokenizers`` library."""

from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
from tokenizers import AddedToken, Tokenizer

from forecourt.llm.words import WordSpans, find_words, counts_to_offsets, ranges

_MOST_CACHED_IDS = 1 << 23
_WORDS_PER_CALL = 200
_PROBE_TEXT = " One  two,\nthree's\t4 "


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition that is serialised with each task, so executors do not need the tokenizer file.

    Special token strings are encoded as plain text, so a document cannot inject a special token.

    Attributes:
        definition: The tokenizer as JSON.
        size: The number of token ids.
        ignores_spacing: Whether whitespace only separates words, so that each word can be encoded independently.
    """

    definition: str
    size: int
    ignores_spacing: bool

    @classmethod
    def load(cls, path: str | Path) -> Self:
        definition = Path(path).read_text(encoding="utf-8")
        tokenizer = _parse_tokenizer(definition)
        per_word_ids = list(
            chain.from_iterable(_encode_texts(tokenizer, _PROBE_TEXT.split()))
        )
        return cls(
            definition,
            tokenizer.get_vocab_size(),
            _encode_texts(tokenizer, [_PROBE_TEXT]) == [per_word_ids],
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids as a flat array, along with per-text offsets. A null text produces no tokens."""
        if self.ignores_spacing:
            return _get_word_cache(self.definition).encode(texts)
        encoded = _encode_texts(
            _get_whole_text_tokenizer(self.definition), texts.fill_null("").to_pylist()
        )
        return np.fromiter(chain.from_iterable(encoded), np.uint32), counts_to_offsets(
            [len(ids) for ids in encoded]
        )


def release_tokenizers() -> None:
    """Free this worker's tokenizers and word cache, which would otherwise stay in memory for all later stages."""
    _get_word_cache.cache_clear()
    _get_whole_text_tokenizer.cache_clear()


class _WordCache:
    """A per-worker cache of token ids keyed by 64-bit word hash, so that each word is encoded only once."""

    def __init__(self, definition: str):
        self.tokenizer = _parse_tokenizer(definition)
        # Uncached words are encoded in batches. Words never contain a newline, so it is safe to use as a delimiter.
        self.tokenizer.add_tokens([AddedToken("\n", normalized=False)])
        self.end_of_word = self.tokenizer.token_to_id("\n")
        self._clear()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self.ids) > _MOST_CACHED_IDS:
            self._clear()
        words = find_words(texts)
        hashes, inverse = np.unique(words.hashes(), return_inverse=True)
        word_indices = np.empty(len(hashes), np.int64)
        word_indices[inverse] = np.arange(len(inverse))
        is_new = (
            self.hashes.take(np.searchsorted(self.hashes, hashes), mode="clip")
            != hashes
        )
        self._learn(hashes[is_new], words, word_indices[is_new])

        cache_indices = np.searchsorted(self.hashes, hashes)
        starts = self.starts[cache_indices][inverse]
        counts = self.counts[cache_indices][inverse]
        return (
            self.ids[ranges(starts, counts)],
            counts_to_offsets(counts)[words.offsets],
        )

    def _learn(
        self, hashes: np.ndarray, words: WordSpans, word_indices: np.ndarray
    ) -> None:
        batches = (
            words.as_lines(word_indices[i : i + _WORDS_PER_CALL])
            for i in range(0, len(word_indices), _WORDS_PER_CALL)
        )
        ids = np.fromiter(
            chain.from_iterable(
                _encode_texts(self.tokenizer, [batch])[0] for batch in batches
            ),
            self.ids.dtype,
        )
        bounds = np.append(0, np.flatnonzero(ids == self.end_of_word) + 1)
        insert_positions = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, insert_positions, hashes)
        self.starts = np.insert(
            self.starts, insert_positions, len(self.ids) + bounds[:-1]
        )
        self.counts = np.insert(self.counts, insert_positions, np.diff(bounds) - 1)
        self.ids = np.concatenate([self.ids, ids])

    def _clear(self) -> None:
        """Reset the cache to one sentinel entry with no ids, so that lookups never index an empty array."""
        self.hashes, self.starts, self.counts = (
            np.zeros(1, np.uint64),
            np.zeros(1, np.int32),
            np.zeros(1, np.int32),
        )
        self.ids = np.zeros(0, np.min_scalar_type(self.tokenizer.get_vocab_size()))


def _parse_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode_texts(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


_get_word_cache = lru_cache(maxsize=1)(_WordCache)
_get_whole_text_tokenizer = lru_cache(maxsize=1)(_parse_tokenizer)
