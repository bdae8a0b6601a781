"""Partition the shingle sets of a batch of texts into segments for the pigeonhole filter of the Jaccard join.

Two sets with a Jaccard similarity of at least t differ in at most ``(1 - t) / (1 + t)`` of their combined size. When
shingles are hash-partitioned into segments, each difference changes one segment and leaves the others equal.
Segments are only comparable between sets with the same segment count, so the count is fixed per size band: band b
covers sizes from ``2 ** b`` up to the next power of two. A pair is compared in the band of its smaller set, so the
larger set may be replicated to the band below its own.
"""

from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from forecourt.llm.words import (
    find_words,
    mix64,
    counts_to_offsets,
    offsets_to_run_ids,
    ranges,
    run_starts,
)

_SEGMENT_HEADROOM_FACTOR = 1.25
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Segments(NamedTuple):
    """Segmented shingle sets, with one entry in each set's own band and a replica in the band below if it may match there.

    Attributes:
        rows, sizes, bands, guests: Per entry, the text index, set size, band, and whether it is a lower-band replica.
        offsets: The start offset of each entry's segments.
        signatures: Per segment, a hash of its band and index plus the sum of its shingle hashes.
        shingles, holders: Per shingle of each entry, its hash and its segment index.
    """

    rows: np.ndarray
    sizes: np.ndarray
    bands: np.ndarray
    guests: np.ndarray
    offsets: np.ndarray
    signatures: np.ndarray
    shingles: np.ndarray
    holders: np.ndarray

    def lengths(self) -> np.ndarray:
        return np.bincount(self.holders, minlength=len(self.signatures))

    def leading(self, counts: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """Return the entry indices and signatures of the first `counts` non-empty segments of each entry."""
        non_empty = np.flatnonzero(self.lengths())
        bounds = np.searchsorted(non_empty, self.offsets)
        prefix_lengths = np.minimum(np.diff(bounds), counts)
        return (
            offsets_to_run_ids(counts_to_offsets(prefix_lengths)),
            self.signatures[non_empty[ranges(bounds[:-1], prefix_lengths)]],
        )

    def one_deletion_signatures(self) -> np.ndarray:
        """Return, for each shingle, the signature of its segment with that shingle removed."""
        return self.signatures[self.holders] - self.shingles


@dataclass(frozen=True)
class Shingling:
    """Shingling settings: `width` consecutive words per shingle, and the minimum Jaccard similarity `threshold`.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text with fewer than `width` words produces a single
    shingle of all its words; a null text or one without words produces none.
    """

    width: int = 5
    threshold: Fraction = Fraction(3, 4)

    def __post_init__(self):
        object.__setattr__(
            self, "threshold", Fraction(self.threshold).limit_denominator(1_000_000)
        )
        if not Fraction(1, 2) <= self.threshold <= 1:
            raise ValueError(
                "The threshold must be from 0.5 to 1, so that partners lie in neighbouring size bands"
            )

    def exact_set(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(*(words[shift:] for shift in range(min(self.width, len(words)))))
        )

    def hashed_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct 64-bit shingle hashes as a flat array, along with per-text offsets."""
        words = find_words(pc.ascii_lower(texts))
        word_counts = np.diff(words.offsets)
        padded_offsets = counts_to_offsets(word_counts + self.width)
        padded_hashes = np.zeros(padded_offsets[-1], np.uint64)
        padded_hashes[ranges(padded_offsets[:-1], word_counts)] = words.hashes()
        rolling_hashes = padded_hashes
        for shift in range(1, self.width):
            rolling_hashes = (
                rolling_hashes[:-1] * _ODD_MULTIPLIER + padded_hashes[shift:]
            )

        counts = np.maximum(word_counts - self.width + 1, word_counts > 0)
        shingles = mix64(rolling_hashes[ranges(padded_offsets[:-1], counts)])
        offsets = counts_to_offsets(counts)
        for text_shingles in np.split(shingles, offsets[1:-1]):
            text_shingles.sort()
        distinct_indices = run_starts(offsets_to_run_ids(offsets), shingles)
        return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)

    def distance_to_any(self, sizes: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference, in shingles, between a set and any similar set."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return sizes * (denominator - numerator) // numerator

    def distance_to_smaller(self, sizes: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference, in shingles, between a set and a similar set that is no larger."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return 2 * sizes * (denominator - numerator) // (denominator + numerator)

    def visits_band_below(self, sizes: np.ndarray) -> np.ndarray:
        numerator, denominator = self.threshold.as_integer_ratio()
        return (sizes > 0) & (
            sizes * numerator <= ((1 << _size_band(sizes)) - 1) * denominator
        )

    def segments(self, texts: pa.Array) -> Segments:
        shingles, offsets = self.hashed_sets(texts)
        sizes = np.diff(offsets)
        non_empty_rows = np.flatnonzero(sizes)
        rows = np.concatenate(
            [non_empty_rows, np.flatnonzero(self.visits_band_below(sizes))]
        )
        is_replica = np.arange(len(rows)) >= len(non_empty_rows)
        sizes = sizes[rows]
        bands = _size_band(sizes) - is_replica

        counts = np.ceil(
            _SEGMENT_HEADROOM_FACTOR * (self.distance_to_any(2 << bands) + 1)
        ).astype(np.int64)
        starts = counts_to_offsets(counts)
        shingles = shingles[ranges(offsets[rows], sizes)]
        segment_ids = np.repeat(starts[:-1], sizes) + (
            (shingles >> 32).view(np.int64) * np.repeat(counts, sizes) >> 32
        )
        signatures = mix64(ranges(bands + 1 << 32, counts).view(np.uint64))
        np.add.at(signatures, segment_ids, shingles)
        return Segments(
            rows,
            sizes,
            bands,
            is_replica,
            starts,
            signatures.view(np.int64),
            shingles.view(np.int64),
            segment_ids,
        )


def _size_band(sizes: np.ndarray) -> np.ndarray:
    return np.frexp(np.maximum(sizes, 1))[1].astype(np.int64) - 1
