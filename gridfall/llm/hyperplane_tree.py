"""A tree of split points over vectors, after Brin's geometric near-neighbour access tree.

Each node holds a few split points and gives every vector to the nearest, so the borders
between its subtrees are hyperplanes. Each split point knows the smallest and largest distance
to the vectors of every sibling subtree. A search whose results must lie in a ring around a
point leaves out the subtrees whose ranges don't meet that ring.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def gaps(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Euclidean distances of all ``points`` to all ``others``."""
    squares = (points * points).sum(axis=1)[:, None] + (others * others).sum(axis=1) - 2 * points @ others.T
    return np.sqrt(np.maximum(squares, 0))


class HyperplaneTree:
    """Split points fitted on a sample; ``leaves`` numbers the leaves from left to right."""

    def __init__(self, sample: np.ndarray, least_share: float, fanout: int = 8, seed: int = 5):
        self.points: list[np.ndarray] = []
        self.below: list[list[int]] = []  # a node's number, or -1 - leaf
        self.leaves, self.fanout = 0, fanout
        self.length = sample.shape[1]
        self._grow(sample.astype(np.float64), max(least_share * len(sample), 2 * fanout), np.random.default_rng(seed))
        shape = (len(self.points), fanout, fanout)
        self.nearest, self.farthest = np.full(shape, np.inf), np.full(shape, -np.inf)
        self.shortest, self.longest = np.full(shape[:2], np.inf), np.full(shape[:2], -np.inf)

    def _grow(self, sample: np.ndarray, least: float, rng: np.random.Generator) -> int:
        chosen: list[int] = []
        if len(sample) > least:
            tried = sample[rng.choice(len(sample), min(len(sample), 3 * self.fanout), replace=False)]
            apart = np.full(len(tried), np.inf)
            while len(chosen) < self.fanout and apart.max() > 1e-6:  # the farthest from those chosen
                chosen.append(int(apart.argmax()))
                apart = np.minimum(apart, np.sqrt(((tried - tried[chosen[-1]]) ** 2).sum(axis=1)))
        if len(chosen) < 2:
            self.leaves += 1
            return -self.leaves
        node = len(self.points)
        self.points.append(tried[chosen])
        self.below.append([])
        side = gaps(sample, self.points[node]).argmin(axis=1)
        self.below[node] = [self._grow(sample[side == j], least, rng) for j in range(len(chosen))]
        return node

    def _walk(self, vectors: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Every node with the rows that pass it, their distances to its points and their sides."""
        at = np.zeros(len(vectors), dtype=np.int64)
        for node, points in enumerate(self.points):
            rows = np.flatnonzero(at == node)
            if len(rows):
                far = gaps(vectors[rows], points)
                side = far.argmin(axis=1)
                at[rows] = np.array(self.below[node])[side]
                yield node, rows, far, side

    def place(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector."""
        leaf = np.zeros(len(vectors), dtype=np.int64)
        for node, rows, _, side in self._walk(vectors):
            leaf[rows] = -1 - np.array(self.below[node])[side]
        return leaf

    def measure(self, vectors: np.ndarray) -> None:
        """Widen the ranges so that they hold ``vectors`` too."""
        lengths = np.sqrt((vectors * vectors).sum(axis=1))
        for node, rows, far, side in self._walk(vectors):
            for j in np.unique(side):
                here = side == j
                n = far.shape[1]
                self.nearest[node, :n, j] = np.minimum(self.nearest[node, :n, j], far[here].min(axis=0))
                self.farthest[node, :n, j] = np.maximum(self.farthest[node, :n, j], far[here].max(axis=0))
                self.shortest[node, j] = min(self.shortest[node, j], lengths[rows[here]].min())
                self.longest[node, j] = max(self.longest[node, j], lengths[rows[here]].max())

    def distances_to_leaves(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Bounds (query, leaf) for the distance from a query to any vector of a leaf, and the
        bounds (leaf) for the length of the leaf's vectors."""
        low, high = np.zeros((len(queries), self.leaves), np.float32), np.full((len(queries), self.leaves), np.inf, np.float32)
        shortest, longest = np.zeros(self.leaves), np.full(self.leaves, np.inf)
        paths = [(np.zeros(len(queries)), np.full(len(queries), np.inf))] + [None] * len(self.points)
        for node, points in enumerate(self.points):
            far = gaps(queries, points)
            for j, below in enumerate(self.below[node]):
                near_j, far_j = self.nearest[node, : len(points), j], self.farthest[node, : len(points), j]
                least = np.maximum(paths[node][0], np.maximum(far - far_j, near_j - far).max(axis=1))
                most = np.minimum(paths[node][1], (far + far_j).min(axis=1))
                if below >= 0:
                    paths[below] = least, most
                else:
                    leaf = -1 - below
                    low[:, leaf], high[:, leaf] = least, most
                    shortest[leaf], longest[leaf] = self.shortest[node, j], self.longest[node, j]
        return low, high, shortest, longest
