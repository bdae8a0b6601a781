"""K-way merge of sorted runs with a loser tree (Knuth, The Art of Computer Programming, volume 3, section 5.4.1)."""

from collections.abc import Iterator, Sequence


def merge_order(keys: Sequence, run_offsets: Sequence[int]) -> Iterator[int]:
    """Yield positions in ascending key order. Each run ``keys[run_offsets[i]:run_offsets[i + 1]]`` must be sorted.

    The run heads form a tournament tree in which each internal node stores the loser of its comparison. After the
    winner is emitted, its successor is compared only along its path to the root: one comparison per level, where a
    heap needs two. The merge is stable: ties go to the earlier position.
    """
    num_runs = len(run_offsets) - 1
    if num_runs < 1:
        return

    def make_entry(run: int, position: int) -> tuple:
        """Return the tree entry for a position, or a sentinel that sorts last if the run is exhausted."""
        return (
            (False, keys[position], position, run)
            if position < run_offsets[run + 1]
            else (True,)
        )

    # Node 1 is the root, node n has children 2n and 2n + 1, and run r is leaf num_runs + r.
    winners = [()] * num_runs + [
        make_entry(run, run_offsets[run]) for run in range(num_runs)
    ]
    losers = [()] * num_runs
    for node in range(num_runs - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])

    winner = winners[1]
    while not winner[0]:
        _, _, position, run = winner
        yield position
        winner = make_entry(run, position + 1)
        node = num_runs + run
        while node := node // 2:
            if losers[node] < winner:
                winner, losers[node] = losers[node], winner
