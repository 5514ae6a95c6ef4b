"""A bucket priority queue for small integer ranks, with a hierarchical bitmap to find the lowest rank."""

import numpy as np


class RankQueue:
    """Priority queue of positions, bucketed by rank.

    Each bit in a bitmap level indicates whether a 64-bit word in the level below is nonzero, so finding the lowest
    rank takes one find-first-set per level: three for up to 262,144 ranks.
    """

    def __init__(self, ranks: int) -> None:
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._levels: list[list[int]] = []
        while not self._levels or ranks > 1:
            ranks = (ranks + 63) // 64
            self._levels.append([0] * ranks)

    def __bool__(self) -> bool:
        return bool(self._buckets)

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add each position to the bucket for its rank."""
        if not len(ranks):
            return
        order = ranks.argsort()
        ranks, positions = ranks[order], positions[order]
        starts = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()]
        for rank, start, stop in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(ranks)], strict=True
        ):
            if rank not in self._buckets:
                self._open(rank)
            self._buckets[rank].append(positions[start:stop])

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove the lowest rank, and return it with its positions."""
        rank = 0
        for level in reversed(self._levels):
            word = level[rank]
            rank = 64 * rank + (word & -word).bit_length() - 1
        index = rank
        for level in self._levels:
            index, bit = divmod(index, 64)
            level[index] ^= 1 << bit
            if level[index]:
                break
        return rank, np.concatenate(self._buckets.pop(rank))

    def _open(self, rank: int) -> None:
        self._buckets[rank] = []
        index = rank
        for level in self._levels:
            index, bit = divmod(index, 64)
            level[index] |= 1 << bit
