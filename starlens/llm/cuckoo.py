"""Cuckoo filters: which of many hashes a set may hold, in about two bytes for each, with deletion."""

from __future__ import annotations

import numpy as np

from starlens.llm.hashing import mix

SLOTS = 4
FEWEST_BUCKETS = 256
#: Up to this share of its slots a table takes new hashes without long chains of moves.
LOAD = 0.85
MOVES = 200


def _first_of_each(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_index=True)[1]


class CuckooFilter:
    """Tables of 16-bit fingerprints, each of which lies in one of two buckets.

    A table that has no room is followed by a larger one, so the filter grows with what it holds. It never
    denies a hash that it holds, and takes one in some thousands for another.
    """

    def __init__(self, tables: list[bytes] = ()):
        self.tables = [np.frombuffer(t, np.uint16).reshape(-1, SLOTS).copy() for t in tables]

    def to_bytes(self) -> list[bytes]:
        return [t.tobytes() for t in self.tables]

    @staticmethod
    def _places(table: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The fingerprint of each hash and its two buckets."""
        prints = ((hashes >> np.uint64(48)) % np.uint64(65535) + np.uint64(1)).astype(np.uint16)
        one = (hashes & np.uint64(len(table) - 1)).astype(np.int64)
        return prints, one, CuckooFilter._other(table, prints, one)

    @staticmethod
    def _other(table: np.ndarray, prints: np.ndarray, bucket: np.ndarray) -> np.ndarray:
        return bucket ^ (mix(prints.astype(np.uint64)) & np.uint64(len(table) - 1)).astype(np.int64)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each hash may have been added; always true if it was."""
        found = np.zeros(len(hashes), bool)
        for table in self.tables:
            prints, one, two = self._places(table, hashes)
            found |= (table[one] == prints[:, None]).any(1) | (table[two] == prints[:, None]).any(1)
        return found

    def add(self, hashes: np.ndarray) -> None:
        """Adds hashes that the filter was not given before."""
        if not len(hashes):
            return
        if self.tables:
            last = self.tables[-1]
            if np.count_nonzero(last) + len(hashes) <= LOAD * last.size:
                filled = self._filled(last, hashes)
                if filled is not None:
                    self.tables[-1] = filled
                    return
        buckets = 2 * len(self.tables[-1]) if self.tables else FEWEST_BUCKETS
        while len(hashes) > LOAD / 2 * buckets * SLOTS:
            buckets *= 2
        while (filled := self._filled(np.zeros((buckets, SLOTS), np.uint16), hashes)) is None:
            buckets *= 2
        self.tables.append(filled)

    @classmethod
    def _filled(cls, table: np.ndarray, hashes: np.ndarray) -> np.ndarray | None:
        """A copy of ``table`` with the hashes, or None if they don't find room."""
        table = table.copy()
        prints, bucket, _ = cls._places(table, hashes)
        for move in range(MOVES):
            for slot in range(SLOTS):
                free = np.flatnonzero(table[bucket, slot] == 0)
                chosen = free[_first_of_each(bucket[free])]
                table[bucket[chosen], slot] = prints[chosen]
                left = np.ones(len(prints), bool)
                left[chosen] = False
                prints, bucket = prints[left], bucket[left]
            if not len(prints):
                return table
            if move:  # each full bucket gives up one fingerprint for a waiting one
                slot, chosen = move % SLOTS, _first_of_each(bucket)
                prints[chosen], table[bucket[chosen], slot] = table[bucket[chosen], slot], prints[chosen].copy()
            bucket = cls._other(table, prints, bucket)
        return None

    def remove(self, hashes: np.ndarray) -> None:
        """Removes hashes that were added."""
        for table in reversed(self.tables):
            prints, one, two = self._places(table, hashes)
            left = np.ones(len(hashes), bool)
            for bucket in (one, two):
                for slot in range(SLOTS):
                    found = np.flatnonzero(left & (table[bucket, slot] == prints))
                    chosen = found[_first_of_each(bucket[found])]
                    table[bucket[chosen], slot] = 0
                    left[chosen] = False
            hashes = hashes[left]
