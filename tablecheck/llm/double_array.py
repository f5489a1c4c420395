"""Double-array tries: each node finds its children by one addition.

Nodes are places in two arrays.  The child of node ``s`` for item ``c`` is
``t = base[s] + c`` if ``check[t]`` is ``s``.  Items are dense numbers from 1 on.
Children are packed into the free places of the arrays, so their length stays
near the number of nodes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_FREE = -1

# Places tried for several children before they go behind all others.
_TRIES = 64


class DoubleArray:
    """A trie of sequences, given as one array of items and each sequence's length."""

    def __init__(self, items: np.ndarray, lengths: np.ndarray):
        self.items, self.lengths = items.astype(np.int64), lengths.astype(np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.base, self.check = np.zeros(1, np.int64), np.zeros(1, np.int64)  # the root is its own parent
        self._end, self._first_free = 1, 1
        self._build()

    def _grow(self, size: int) -> None:
        more = max(size, 2 * len(self.check)) - len(self.check)
        if size > len(self.check):
            self.base = np.concatenate([self.base, np.zeros(more, np.int64)])
            self.check = np.concatenate([self.check, np.full(more, _FREE)])

    def _free(self, count: int) -> np.ndarray:
        """The first ``count`` free places."""
        self._grow(self._end + count)
        window = 4 * count + 1024
        while True:
            free = self._first_free + np.flatnonzero(self.check[self._first_free : self._first_free + window] == _FREE)
            if len(free) >= count:
                self._first_free = int(free[0])
                return free[:count]
            window *= 4

    def _place(self, items: np.ndarray) -> int:
        """A base under which the places of all ``items`` are free."""
        for place in self._free(_TRIES):
            base = int(place - items[0])
            self._grow(base + int(items[-1]) + 1)
            if (self.check[base + items] == _FREE).all():
                return base
        self._grow(self._end + int(items[-1] - items[0]) + 1)
        return self._end - int(items[0])

    def _build(self) -> None:
        nodes, depth = np.zeros(len(self.lengths), np.int64), 0
        while len(active := np.flatnonzero(self.lengths > depth)):
            parents, items = nodes[active], self.items[self.starts[active] + depth]
            order = np.lexsort((items, parents))
            p, c = parents[order], items[order]
            new = np.r_[True, (p[1:] != p[:-1]) | (c[1:] != c[:-1])]
            p, c = p[new], c[new]
            firsts = np.flatnonzero(np.r_[True, p[1:] != p[:-1]])
            counts = np.diff(np.r_[firsts, len(p)])
            for first, count in zip(firsts[counts > 1], counts[counts > 1]):
                children = c[first : first + count]
                base = self._place(children)
                self.base[p[first]] = base
                self.check[base + children] = p[first]
                self._end = max(self._end, base + int(children[-1]) + 1)
            single = firsts[counts == 1]
            if len(single):  # an only child fits everywhere
                places = self._free(len(single))
                self.base[p[single]] = places - c[single]
                self.check[places] = p[single]
                self._end = max(self._end, int(places[-1]) + 1)
            nodes[active] = self.base[parents] + items
            depth += 1
        self.base, self.check = self.base[: self._end], self.check[: self._end]

    def walk(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each depth from 0 on: the sequences that reach it, and the nodes where they are."""
        nodes, active, depth = np.zeros(len(self.lengths), np.int64), np.arange(len(self.lengths)), 0
        while len(active):
            yield depth, active, nodes
            longer = self.lengths[active] > depth
            active, parents = active[longer], nodes[longer]
            nodes = self.base[parents] + self.items[self.starts[active] + depth]
            assert (self.check[nodes] == parents).all()
            depth += 1
