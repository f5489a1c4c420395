"""Minimal perfect hash tables of words: every key has a slot of its own, and no slot is empty.

A table is built level by level.  Each level hashes the keys that are left to a
bit map somewhat larger than their number; keys alone on their bit are placed
there, the others go on to the next level, which hashes anew.  A key's slot is
the number of bits set before its own.  The keys are stored in slot order, so
words that aren't in the table are told apart exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_BITS_PER_KEY = 2


def _bits(keys: Sequence[bytes], level: int, size: int) -> np.ndarray:
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(k, level) for k in keys), np.uint64, len(keys))
    return (hashes % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """A table of distinct keys, from the bit maps of its levels and its keys in slot order."""

    def __init__(self, levels: Sequence[bytes], keys: pa.Array):
        self.levels = [np.frombuffer(level, np.uint8) for level in levels]
        self.keys = keys
        ones = [np.bitwise_count(level).astype(np.int64) for level in self.levels]
        ends = np.cumsum([n.sum() for n in ones])
        self._before = [np.cumsum(n) - n + end - n.sum() for n, end in zip(ones, ends)]

    def __len__(self) -> int:
        return len(self.keys)

    @classmethod
    def build(cls, keys: Sequence[bytes]) -> "PerfectHash":
        levels, placed, left = [], [], list(keys)
        while left:
            size = 8 * -(-_BITS_PER_KEY * len(left) // 8)
            bits = _bits(left, len(levels), size)
            alone = np.bincount(bits, minlength=size) == 1
            levels.append(np.packbits(alone, bitorder="little").tobytes())
            own = alone[bits]
            placed += [left[i] for i in np.flatnonzero(own)[np.argsort(bits[own])]]
            left = [left[i] for i in np.flatnonzero(~own)]
        return cls(levels, pa.array(placed, pa.binary()))

    def slots(self, words: Sequence[bytes]) -> np.ndarray:
        """The slot of each word; -1 for words that aren't keys."""
        found, waiting = np.full(len(words), -1), np.arange(len(words))
        for number, (level, before) in enumerate(zip(self.levels, self._before)):
            bits = _bits([words[i] for i in waiting], number, 8 * len(level))
            byte, bit = level[bits >> 3], bits & 7
            placed = (byte >> bit & 1).astype(bool)
            rank = before[bits >> 3] + np.bitwise_count(byte & ((1 << bit) - 1).astype(np.uint8))
            found[waiting[placed]] = rank[placed]
            waiting = waiting[~placed]
        known = np.flatnonzero(found >= 0)
        same = pc.equal(self.keys.take(pa.array(found[known])), pa.array([words[i] for i in known], pa.binary()))
        found[known[~same.to_numpy(zero_copy_only=False)]] = -1
        return found
