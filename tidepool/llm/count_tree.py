"""An R-tree over group-count vectors, for finding sets with a high Jaccard similarity.

The elements of a set are hashed into groups, and the number in each group is one
coordinate of a point.  Two sets cannot share more elements than the sum, over the
coordinates, of the smaller count; for a tree node the largest count below it gives a
bound on every point below it.
"""

from __future__ import annotations

import numpy as np

GROUPS = 256
FANOUT = 16


def count_vector(elements: np.ndarray) -> np.ndarray:
    """Point of a set of 64-bit hashes."""
    return np.bincount((elements & np.uint64(GROUPS - 1)).astype(np.int64), minlength=GROUPS)


def may_link(bound: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Whether an overlap of at most ``bound`` allows 100 * intersection >= 75 * union."""
    return 100 * bound >= 75 * (size_a + size_b - bound)


class CountTree:
    """R-tree packed from the points sorted by set size, then by their first coordinates."""

    def __init__(self, counts: np.ndarray, sizes: np.ndarray):
        self.order = np.lexsort((counts[:, 1], counts[:, 0], sizes))
        self.levels = [(counts[self.order], sizes[self.order], sizes[self.order])]
        while len(self.levels[-1][0]) > FANOUT:
            top, least, most = self.levels[-1]
            cut = np.arange(0, len(top), FANOUT)
            self.levels.append((np.maximum.reduceat(top, cut), np.minimum.reduceat(least, cut),
                                np.maximum.reduceat(most, cut)))

    def candidates(self, counts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, point) whose overlap bound allows a link."""
        found: list[tuple[np.ndarray, np.ndarray]] = []
        for at in range(0, len(counts), 256):
            query = np.repeat(np.arange(at, min(at + 256, len(counts))), len(self.levels[-1][0]))
            node = np.tile(np.arange(len(self.levels[-1][0])), min(256, len(counts) - at))
            for depth in range(len(self.levels) - 1, -1, -1):
                top, least, most = self.levels[depth]
                near = (3 * least[node] <= 4 * sizes[query]) & (4 * most[node] >= 3 * sizes[query])
                query, node = query[near], node[near]
                keep = np.zeros(len(query), dtype=bool)
                for k in range(0, len(query), 2048):
                    q, m = query[k:k + 2048], node[k:k + 2048]
                    keep[k:k + 2048] = may_link(np.minimum(counts[q], top[m]).sum(axis=1), sizes[q], least[m])
                query, node = query[keep], node[keep]
                if depth:
                    below = len(self.levels[depth - 1][0])
                    query = np.repeat(query, FANOUT)
                    node = (node[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                    query, node = query[node < below], node[node < below]
            found.append((query, self.order[node]))
        return (np.concatenate([q for q, _ in found] or [np.zeros(0, np.int64)]),
                np.concatenate([p for _, p in found] or [np.zeros(0, np.int64)]))
