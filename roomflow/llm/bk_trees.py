"""Burkhard-Keller trees over 64-bit fingerprints, one per shard, built and searched as arrays."""

from __future__ import annotations

import numpy as np

#: Pairs of a query and a tree node looked at together.
STEP = 1 << 18


class BKForest:
    """One tree for each shard of fingerprints. A child hangs below its parent at their Hamming distance.

    `shards` must be sorted; a fingerprint must not repeat within its shard.
    """

    def __init__(self, fingerprints: np.ndarray, shards: np.ndarray):
        self.fingerprints = fingerprints
        n = len(fingerprints)
        new = np.ones(n, bool)
        new[1:] = shards[1:] != shards[:-1]
        self.root = np.maximum.accumulate(np.where(new, np.arange(n), 0))
        parents, edges, children = [], [], []
        waiting = np.flatnonzero(~new)
        at = self.root[waiting]
        while len(waiting):
            distance = np.bitwise_count(fingerprints[waiting] ^ fingerprints[at])
            slot = at * 65 + distance
            _, first, group = np.unique(slot, return_index=True, return_inverse=True)
            parents.append(at[first])
            edges.append(distance[first])
            children.append(waiting[first])
            at = waiting[first][group]
            rest = np.ones(len(waiting), bool)
            rest[first] = False
            waiting, at = waiting[rest], at[rest]
        none = [np.zeros(0, np.int64)]
        parent, edge, child = (np.concatenate(none + x).astype(np.int64) for x in (parents, edges, children))
        order = np.argsort(parent * 65 + edge)
        self.slots, self.children = (parent * 65 + edge)[order], child[order]

    def components(self, radius: int) -> np.ndarray:
        """For every fingerprint, the first one of its shard that links within the radius lead to."""
        label = np.arange(len(self.fingerprints))
        stack = [(q, self.root[q]) for q in np.array_split(label.copy(), 1 + len(label) // STEP)]
        while stack:
            query, node = stack.pop()
            distance = np.bitwise_count(self.fingerprints[query] ^ self.fingerprints[node]).astype(np.int64)
            near = distance <= radius
            merge(label, query[near], node[near])
            low = np.searchsorted(self.slots, node * 65 + np.maximum(distance - radius, 0), "left")
            high = np.searchsorted(self.slots, node * 65 + np.minimum(distance + radius, 64), "right")
            counts = high - low
            ends = np.cumsum(counts)
            for part in np.split(np.arange(len(query)), np.searchsorted(ends, np.arange(STEP, ends[-1] if len(ends) else 0, STEP))):
                n = counts[part]
                if n.sum():
                    steps = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                    stack.append((np.repeat(query[part], n), self.children[np.repeat(low[part], n) + steps]))
        return find(label, label)


def find(label: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The root above each place."""
    at = label[at]
    while not np.array_equal(up := label[at], at):
        at = up
    return at


def merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of every a[i] and b[i] in a forest of labels that point to smaller places."""
    while len(a):
        a, b = find(label, a), find(label, b)
        apart = a != b
        a, b = np.maximum(a, b)[apart], np.minimum(a, b)[apart]
        np.minimum.at(label, a, b)
