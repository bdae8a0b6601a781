"""Sliding word windows over batches of texts, and their compressed lengths under a Zstandard dictionary."""

from collections.abc import Callable, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from forecourt.llm.words import WordSpans, find_words, mix64

_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
# Non-ASCII spaces and punctuation from the Latin-1, General Punctuation and CJK blocks.
_UNICODE_PUNCTUATION_PATTERN = r"[\x{00A0}-\x{00BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"
# The dictionary trainer needs space for its entropy tables and fails if given too few samples.
_TABLE_BYTES = 1024
_MIN_SAMPLES = 16


class Windows(NamedTuple):
    """Dictionary-encoded windows, one starting at each word. Text ``t`` has windows ``offsets[t]`` to ``offsets[t + 1]``.

    The content of window ``i`` is ``distinct[places[i]]``.
    """

    distinct: list[str]
    places: np.ndarray
    offsets: np.ndarray


def hash_windows(texts: pa.Array, width: int) -> tuple[WordSpans, np.ndarray]:
    """Return the lowercased words without punctuation, and the hash of the window starting at each word."""
    words = find_words(
        pc.replace_substring_regex(
            pc.utf8_lower(texts), _UNICODE_PUNCTUATION_PATTERN, " "
        ),
        _IS_WORD_BYTE,
    )
    hashes = word_hashes = words.hashes()
    for step in range(1, width):
        hashes = np.where(
            _count_remaining_words(words) > step,
            mix64(hashes) + np.roll(word_hashes, -step),
            hashes,
        )
    return words, hashes


def sliding_windows(texts: pa.Array, width: int) -> Windows:
    """Return sliding windows of `width` words, truncated at the end of each text."""
    words, hashes = hash_windows(texts, width)
    encoded = pc.dictionary_encode(hashes)
    indices = encoded.indices.to_numpy()
    starts = np.empty(len(encoded.dictionary), np.intp)
    starts[indices] = np.arange(len(indices))
    distinct_windows = words.as_lines(starts).split("\n")[:-1]
    for step in range(1, width):
        extendable = np.flatnonzero(_count_remaining_words(words)[starts] > step)
        for i, word in zip(
            extendable, words.as_lines(starts[extendable] + step).split("\n")
        ):
            distinct_windows[i] += f" {word}"
    return Windows(distinct_windows, indices, words.offsets)


def pad_window(window: str) -> bytes:
    """Pad and encode a window for compression.

    Zstandard does not search for matches in the last bytes of its input and stores very short input uncompressed. The
    padding leaves room for matches and makes a whole-word match save more bytes than a partial one.
    """
    return f"  {window}\n\n\n\n\n\n\n\n\n\n".encode()


def train_dictionary(windows: Sequence[str]) -> bytes:
    """Train a Zstandard dictionary on the given windows.

    The segment size is large enough to fit all windows. Shorter segments would split windows, which would then
    compress like unseen ones.
    """
    # The trainer trims repeated content from the end of a segment, so append an empty window to keep the final padding.
    samples = [pad_window(window) for window in (*windows, "")]
    segment_size = 2 * sum(map(len, samples))
    dictionary = zstandard.train_dictionary(
        segment_size + _TABLE_BYTES,
        samples * _MIN_SAMPLES,
        k=segment_size,
        d=8,
        split_point=1.0,
    )
    return dictionary.as_bytes()


def compressed_lengths(dictionary: bytes, windows: Sequence[str]) -> np.ndarray:
    compress = compressor(dictionary)
    return np.fromiter(
        (len(compress(pad_window(window))) for window in windows),
        np.int64,
        len(windows),
    )


@lru_cache(maxsize=4)
def compressor(dictionary: bytes) -> Callable[[bytes], bytes]:
    """Return a compress function that finds the longest match. Faster strategies miss it if many words share a prefix."""
    size_log = max(16, len(dictionary).bit_length() + 1)
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_BTLAZY2,
        window_log=size_log,
        hash_log=size_log,
        chain_log=size_log,
        search_log=8,
        min_match=4,
    )
    compression_dict = zstandard.ZstdCompressionDict(dictionary)
    compression_dict.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(
        dict_data=compression_dict, compression_params=parameters
    ).compress


def _count_remaining_words(words: WordSpans) -> np.ndarray:
    """Return, for each word, the number of words remaining in its text, including itself."""
    return np.repeat(words.offsets[1:], np.diff(words.offsets)) - np.arange(
        len(words.starts)
    )
