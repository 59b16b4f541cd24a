"""Merge sorted runs with a loser tree (Knuth, The Art of Computer Programming, 5.4.1)."""

from collections.abc import Iterable, Iterator, Sequence
from typing import TypeVar

Item = TypeVar("Item")

_EXHAUSTED = object()


def merge_runs(runs: Sequence[Iterable[Item]]) -> Iterator[Item]:
    """Merge sorted ``runs`` in ascending order, buffering one item per run.

    The heads of the runs form a tournament tree in which each node stores the loser. Advancing the
    winning run only updates its path to the root, with one comparison per level.
    """
    if not runs:
        return
    n_runs = len(runs)
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, _EXHAUSTED) for iterator in iterators]

    def precedes(run: int, other_run: int) -> bool:
        head, other_head = heads[run], heads[other_run]
        return head is not _EXHAUSTED and (
            other_head is _EXHAUSTED or head < other_head
        )

    # Node n has children 2n and 2n + 1, and run r is the leaf at index n_runs + r.
    losers = [0] * n_runs
    winners = [0] * n_runs + list(range(n_runs))
    for node in range(n_runs - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (right, left) if precedes(right, left) else (left, right)
        )

    winner = winners[1]
    while heads[winner] is not _EXHAUSTED:
        yield heads[winner]
        heads[winner] = next(iterators[winner], _EXHAUSTED)
        node = n_runs + winner
        while node := node // 2:
            if precedes(losers[node], winner):
                losers[node], winner = winner, losers[node]
