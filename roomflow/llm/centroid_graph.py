"""Balanced cluster centres and a neighbour graph that finds the nearest of them."""

from __future__ import annotations

import numpy as np

#: Edges of a centre, and centres that a search keeps in view.
DEGREE = 16
VIEW = 32
#: So few centres are compared directly: a search would look at most of them anyway.
FEW = 256


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Between every row of a and every row of b."""
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0)


def balanced_centres(sample: np.ndarray, size: int, seed: int = 5) -> np.ndarray:
    """Means of clusters of at most about `size` sampled rows, made by splitting larger ones in two, again and again.

    Halves are cut at the median of the difference of their distances, so they are equally large. Rows that are all
    alike stay together. Centres that were split last stand beside each other.
    """
    draw = np.random.default_rng(seed)
    waiting, centres = [sample], []
    while waiting:
        rows = waiting.pop()
        if len(rows) > size and np.ptp(rows, axis=0).any():
            pair = rows[draw.choice(len(rows), 2, replace=False)]
            for _ in range(8):
                lean = squared_distances(rows, pair) @ np.array([1.0, -1.0])
                left = np.zeros(len(rows), bool)
                left[np.argsort(lean, kind="stable")[: len(rows) // 2]] = True
                pair = np.stack([rows[left].mean(0), rows[~left].mean(0)])
            waiting += [rows[left], rows[~left]]
        elif len(rows):
            centres.append(rows.mean(0))
    if not centres:
        return np.zeros((0, sample.shape[1]))
    _, first = np.unique(np.array(centres), axis=0, return_index=True)
    return np.array(centres)[np.sort(first)]


class CentroidGraph:
    """Centres with edges to their nearest neighbours; a search walks the edges towards a vector."""

    def __init__(self, centres: np.ndarray):
        self.centres = centres
        n = len(centres)
        near = [np.argsort(squared_distances(centres[k : k + 512], centres), axis=1)[:, 1 : DEGREE + 1] for k in range(0, n, 512)]
        near = np.concatenate(near) if near else np.zeros((0, 0), np.int64)
        far = np.random.default_rng(7).integers(0, max(n, 1), (n, 4))
        self.edges = np.concatenate([near, far], axis=1)
        self.entries = np.unique(np.linspace(0, max(n - 1, 0), min(n, VIEW)).astype(np.int64))

    def nearest(self, vectors: np.ndarray, wanted: int = VIEW) -> tuple[np.ndarray, np.ndarray]:
        """For each vector up to `wanted` near centres, nearest first, and their squared distances."""
        wanted = min(wanted, len(self.centres))
        if len(self.centres) <= FEW:
            gaps = squared_distances(vectors, self.centres)
            order = np.argsort(gaps, axis=1, kind="stable")[:, :wanted]
            return order, np.take_along_axis(gaps, order, 1)
        found = [self._walk(vectors[k : k + 256], wanted) for k in range(0, len(vectors), 256)]
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])

    def _walk(self, vectors: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
        rows = np.arange(len(vectors))[:, None]
        seen = np.full((len(vectors), len(self.centres)), np.inf)
        frontier = np.broadcast_to(self.entries, (len(vectors), len(self.entries)))
        view = np.zeros((len(vectors), 0), np.int64)
        while True:
            gap = self.centres[frontier] - vectors[:, None, :]
            seen[rows, frontier] = np.einsum("ijk,ijk->ij", gap, gap)
            size = min(max(wanted, VIEW), len(self.centres))
            better = np.argpartition(seen, size - 1, axis=1)[:, :size]
            better = np.sort(better, axis=1)
            if np.array_equal(better, view):
                break
            view = better
            closest = np.take_along_axis(view, np.argsort(np.take_along_axis(seen, view, 1), axis=1)[:, :8], 1)
            frontier = self.edges[closest].reshape(len(vectors), -1)
        order = np.argsort(np.take_along_axis(seen, view, 1), axis=1, kind="stable")[:, :wanted]
        chosen = np.take_along_axis(view, order, 1)
        return chosen, np.take_along_axis(seen, chosen, 1)
