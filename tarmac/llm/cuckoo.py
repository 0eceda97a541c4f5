"""Cuckoo filters over numpy arrays: sets of hashes that take insertions and deletions, at two bytes an entry and slot."""

from __future__ import annotations

import sys

import numpy as np

from tarmac.llm.tables import ship
from tarmac.llm.words import mix

BUCKETS, SLOTS = 1 << 15, 4
#: Entries of one filter that leave room for insertions to end soon.
FILL = int(0.7 * BUCKETS * SLOTS)
MOVES = 500


class CuckooFilter:
    """Holds a 16-bit mark for each entry in one of two buckets; equal hashes may be entered up to eight times.

    Hashes are unsigned 64-bit numbers. ``count`` never tells too few; it tells too many for
    about one hash in eight thousand. Only remove what was inserted.
    """

    def __init__(self, data: bytes | None = None):
        self.slots = (np.frombuffer(data, np.uint16).copy() if data else np.zeros(BUCKETS * SLOTS, np.uint16)).reshape(BUCKETS, SLOTS)

    def tobytes(self) -> bytes:
        return self.slots.tobytes()

    def __len__(self) -> int:
        return int(np.count_nonzero(self.slots))

    @staticmethod
    def _partner(bucket: np.ndarray, mark: np.ndarray) -> np.ndarray:
        return bucket ^ (mix(mark.astype(np.uint64)) % np.uint64(BUCKETS)).astype(np.int64)

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        mark = np.maximum(hashes & np.uint64(0xFFFF), np.uint64(1)).astype(np.uint16)
        bucket = (hashes >> np.uint64(16)).astype(np.int64) % BUCKETS
        return mark, bucket, self._partner(bucket, mark)

    def count(self, hashes: np.ndarray) -> np.ndarray:
        """How often each hash was inserted, or more."""
        mark, one, two = self._places(hashes)
        first, second = ((self.slots[b] == mark[:, None]).sum(1) for b in (one, two))
        return first + np.where(one == two, 0, second)

    def insert(self, hashes: np.ndarray) -> None:
        """Enter each hash once. Whole batches move at a time: what finds no room pushes out another mark."""
        mark, bucket, _ = self._places(hashes)
        noise = np.random.default_rng(len(hashes))
        for _ in range(MOVES):
            if not len(mark):
                return
            order = np.argsort(bucket, kind="stable")
            mark, bucket = mark[order], bucket[order]
            turn = np.arange(len(bucket)) - np.searchsorted(bucket, bucket)  # position among those that want this bucket
            free = self.slots[bucket] == 0
            room = free.sum(1)
            fits = turn < room
            slot = np.argmax(np.cumsum(free[fits], 1) == turn[fits, None] + 1, 1)
            self.slots[bucket[fits], slot] = mark[fits]
            push = np.flatnonzero(turn == room)  # one mark a bucket and round is pushed out
            slot = noise.integers(0, SLOTS, len(push))
            out = self.slots[bucket[push], slot].copy()
            self.slots[bucket[push], slot] = mark[push]
            mark[push] = out
            mark, bucket = mark[~fits], self._partner(bucket[~fits], mark[~fits])
        raise RuntimeError("cuckoo filter is full")

    def remove(self, hashes: np.ndarray) -> None:
        """Take out one entry of each hash."""
        mark, one, two = self._places(hashes)
        while len(mark):
            bucket = np.where((self.slots[one] == mark[:, None]).any(1), one, two)
            hit = self.slots[bucket] == mark[:, None]
            if not hit.any(1).all():
                raise KeyError("a hash to remove is not in the filter")
            cell, first = np.unique(bucket * SLOTS + hit.argmax(1), return_index=True)
            self.slots.reshape(-1)[cell] = 0
            left = np.ones(len(mark), bool)
            left[first] = False
            mark, one, two = mark[left], one[left], two[left]


ship(sys.modules[__name__])
