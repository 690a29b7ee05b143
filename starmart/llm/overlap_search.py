"""Search for overlapping sets among the points of a count-vector R-tree.

The members of a set are hashed into groups, and the group sizes are the set's coordinates.  Two sets
share at most the sum of the smaller coordinates.  A tree node keeps the largest coordinates below it,
so the same sum bounds the overlap with every set in the node.
"""

from __future__ import annotations

import numpy as np

GROUPS = 48
LEAF = 16


class CountTree:
    """Sorted 64-bit sets as points of a tree; found points can be removed."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.order = np.lexsort(([s[0] if len(s) else 0 for s in sets], [len(s) for s in sets]))
        self.sets = [sets[i] for i in self.order]
        self.percent = percent
        self.sizes = np.array([len(s) for s in self.sets])
        self.starts = np.concatenate([[0], np.cumsum(self.sizes)])
        self.members = np.concatenate(self.sets)
        self.counts = self.coordinates(self.members, np.repeat(np.arange(len(sets)), self.sizes), len(sets))
        self.alive = np.ones(len(sets), np.bool_)
        self.levels, top, least = [], self.counts, self.sizes
        while len(top) > LEAF:
            cuts = np.arange(0, len(top), LEAF)
            top, least = np.maximum.reduceat(top, cuts), np.minimum.reduceat(least, cuts)
            self.levels.append((top, least))

    @staticmethod
    def coordinates(members: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
        return np.bincount(owner * GROUPS + (members % np.uint64(GROUPS)).astype(np.int64), minlength=n * GROUPS).reshape(n, GROUPS)

    def _may_link(self, point: np.ndarray, size: int, top: np.ndarray, least: np.ndarray) -> np.ndarray:
        bound = np.minimum(top, point).sum(axis=1)
        return (100 + self.percent) * bound >= self.percent * (least + size)

    def linked(self, query: np.ndarray) -> np.ndarray:
        """Places in ``order`` of the remaining sets similar enough to ``query``."""
        point = self.coordinates(query, np.zeros(len(query), np.int64), 1)[0]
        nodes = None
        for top, least in reversed(self.levels):
            nodes = np.arange(len(top)) if nodes is None else nodes[nodes < len(top)]
            nodes = nodes[self._may_link(point, len(query), top[nodes], least[nodes])]
            nodes = (nodes[:, None] * LEAF + np.arange(LEAF)).ravel()
        found = np.arange(len(self.sets)) if nodes is None else nodes[nodes < len(self.sets)]
        found = found[self.alive[found]]
        found = found[self._may_link(point, len(query), self.counts[found], self.sizes[found])]
        if not len(found) or not len(query):
            return found[:0]
        sizes = self.sizes[found]
        ends = np.cumsum(sizes)
        members = self.members[np.arange(ends[-1]) + np.repeat(self.starts[found] - ends + sizes, sizes)]
        shared = query[np.minimum(np.searchsorted(query, members), len(query) - 1)] == members
        overlap = np.add.reduceat(shared, ends - sizes, dtype=np.int64)
        return found[100 * overlap >= self.percent * (sizes + len(query) - overlap)]

    def components(self) -> np.ndarray:
        """A number for each set, equal for sets connected by links.

        A set found once is never searched again, so a large group of copies costs a search for each
        copy among what is left, not a comparison of all pairs.
        """
        label = np.zeros(len(self.sets), np.int64)
        for first in range(len(self.sets)):
            if self.alive[first]:
                self.alive[first] = False
                label[first], waiting = first, [first]
                while waiting:
                    found = self.linked(self.sets[waiting.pop()])
                    self.alive[found] = False
                    label[found] = first
                    waiting.extend(found.tolist())
        back = np.empty(len(label), np.int64)
        back[self.order] = label
        return back
