"""Vectorized word splitting and hashing for batches of texts, without creating a Python object per word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_LONG_SPAN = 32


class WordSpans(NamedTuple):
    """Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` has the words ``offsets[t]`` to ``offsets[t + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def as_lines(self, indices: np.ndarray) -> str:
        """Return the selected words as one string, each followed by a newline."""
        lengths = self.ends[indices] - self.starts[indices] + 1
        lines = self.data[ranges(self.starts[indices], lengths)]
        lines[np.cumsum(lengths) - 1] = ord("\n")
        return lines.tobytes().decode()


def concat_text_bytes(
    texts: pa.Array, suffix: str = ""
) -> tuple[np.ndarray, np.ndarray]:
    """Append `suffix` to each text and return the concatenated UTF-8 bytes and offsets. Nulls are treated as empty."""
    suffixed = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), suffix, ""
    )
    offsets = counts_to_offsets(pc.binary_length(suffixed).to_numpy())
    return np.frombuffer(suffixed.buffers()[2], np.uint8, offsets[-1]), offsets


def find_words(texts: pa.Array, word_byte_mask: np.ndarray | None = None) -> WordSpans:
    """Find runs of bytes allowed by the 256-entry `word_byte_mask` (by default, all but ASCII whitespace)."""
    data, text_offsets = concat_text_bytes(texts, " ")
    is_word_byte = (
        ~is_space(data) if word_byte_mask is None else word_byte_mask.take(data)
    )
    boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2].copy()
    return WordSpans(data, starts, ends, np.searchsorted(starts, text_offsets))


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, processing eight bytes at a time across all spans."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = mix64(
        mix64(lengths.astype(np.uint64))
        ^ (uint64_view[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip"))
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_SPAN, 8):
        next_bytes = uint64_view[starts[pending] + offset] & _LOW_BYTE_MASKS.take(
            lengths[pending] - offset, mode="clip"
        )
        hashes[pending] = mix64(hashes[pending] ^ next_bytes)
        pending = pending[lengths[pending] > offset + 8]
    hashes[pending] = [xxh3_64_intdigest(padded[starts[i] : ends[i]]) for i in pending]
    return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def counts_to_offsets(counts: np.ndarray | list[int]) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the run that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each pair of start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the indices where any key differs from its previous value, including index 0."""
    changed = np.zeros(len(keys[0]), bool)
    changed[:1] = True
    for key in keys:
        changed[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(changed)
