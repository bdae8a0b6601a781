"""Count collisions between queries and candidate vectors: how many of a query's windows contain each candidate.

A window is a contiguous range of the candidates sorted along one projection. With a bitset precomputed for every
prefix of that order, a window is the difference of two prefix bitsets. Counters are bit-sliced (one bitset per binary
digit), so a window is added 64 candidates at a time and only pairs that reach the threshold are handled individually.
"""

import numpy as np

_WORD_DTYPE = np.dtype("<u8")
_WORD_BITS = 64


def find_colliding_pairs(
    queries: np.ndarray, candidates: np.ndarray, radius: float, threshold: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and candidate row indices of pairs that collide on at least `threshold` projections, ascending.

    Both matrices have one row per vector and one column per projection. The window around a query's projected value
    ``q`` is the half-open interval ``[q - radius, q + radius)``.
    """
    shape = len(queries), -(-len(candidates) // _WORD_BITS)
    # Initialise counters to a power of two minus `threshold`, so reaching the threshold carries out of the top bit.
    num_bits = threshold.bit_length()
    initial_count = (1 << num_bits) - threshold
    *bit_planes, overflow = (
        np.full(
            shape, np.iinfo(_WORD_DTYPE).max * (initial_count >> bit & 1), _WORD_DTYPE
        )
        for bit in range(num_bits + 1)
    )

    for centres, values in zip(queries.T, candidates.T):
        carry = _window_bitsets(centres, values, radius)
        for plane in bit_planes:
            plane ^= carry
            carry &= ~plane
        overflow |= carry
    match_mask = np.unpackbits(
        overflow.view(np.uint8), axis=1, count=len(candidates), bitorder="little"
    ).view(bool)
    return np.divmod(np.flatnonzero(match_mask), len(candidates))


def _window_bitsets(
    centres: np.ndarray, values: np.ndarray, radius: float
) -> np.ndarray:
    """Return one bitset per centre, marking the values that fall within its window."""
    order = np.argsort(values)
    start, end = np.searchsorted(values[order], [centres - radius, centres + radius])
    word_indices, bit_offsets = np.divmod(order, _WORD_BITS)
    prefix_bitsets = np.zeros(
        (len(values) + 1, -(-len(values) // _WORD_BITS)), _WORD_DTYPE
    )
    prefix_bitsets[np.arange(1, len(prefix_bitsets)), word_indices] = _WORD_DTYPE.type(
        1
    ) << bit_offsets.astype(_WORD_DTYPE)
    np.bitwise_or.accumulate(prefix_bitsets, out=prefix_bitsets)
    return prefix_bitsets.take(end, axis=0) ^ prefix_bitsets.take(start, axis=0)
