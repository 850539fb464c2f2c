"""Token ids of repeated text pieces, computed once and then looked up for whole arrays of pieces."""

from __future__ import annotations

import itertools
from collections.abc import Callable

import numpy as np

from seqframe.llm.word_arrays import spread

SLOTS = 1 << 21
POOL_IDS = 1 << 23
POOL_BYTES = 1 << 25


_kept: dict[tuple, object] = {}


def forget() -> None:
    """Give up what :func:`keep_one` holds, for a task that fills tables of its own."""
    _kept.clear()


def keep_one(key: tuple, make: Callable[[], object]):
    """What ``make`` returns, kept for this worker's later tasks until one asks for another key.

    Python workers outlive a stage, and tables left from an earlier one would
    take memory next to those in use.
    """
    if key not in _kept:
        forget()
        _kept[key] = make()
    return _kept[key]


class Pool:
    """An array that grows at its end."""

    def __init__(self, dtype) -> None:
        self.values, self.used = np.zeros(1 << 16, dtype=dtype), 0

    def add(self, new: np.ndarray) -> int:
        """Append values and return the place of the first."""
        start, end = self.used, self.used + len(new)
        if end > len(self.values):
            # Room that is not yet written to takes no memory.
            larger = np.zeros(start + end, dtype=self.values.dtype)
            larger[:start] = self.values[:start]
            self.values = larger
        self.values[start:end] = new
        self.used = end
        return start


def flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All ids of the lists in order, and the length of each list."""
    counts = np.fromiter(map(len, lists), dtype=np.int64, count=len(lists))
    return np.fromiter(itertools.chain.from_iterable(lists), dtype=np.uint32, count=int(counts.sum())), counts


class PieceCache:
    """A fixed-size table from text pieces to token ids, found by their 64-bit hashes.

    ``encode`` turns a list of byte strings into their ids, one after the other,
    and the number of ids of each; :func:`flat` makes both from lists.  The bytes
    of a piece are compared with those in the table, so pieces of equal hash
    are never mistaken for each other.  A piece that is not in the table, or has
    lost its slot to another, is encoded again, so memory stays bounded however
    many different pieces there are.
    """

    def __init__(self, encode: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]], slots: int = SLOTS) -> None:
        self.encode, self.slots = encode, slots
        self._clear()

    def _clear(self) -> None:
        self.keys = np.zeros(self.slots, dtype=np.uint64)
        self.first = np.zeros(self.slots, dtype=np.int32)
        self.count = np.zeros(self.slots, dtype=np.int32)
        self.text = np.zeros(self.slots, dtype=np.int32)
        self.size = np.zeros(self.slots, dtype=np.int32)
        self.pool, self.bytes = Pool(np.uint32), Pool(np.uint8)

    def _differ(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, slot: np.ndarray) -> np.ndarray:
        """Which pieces have other bytes than the piece in their slot, of the same size."""
        unlike = data[spread(starts, sizes)] != self.bytes.values[spread(self.text[slot], sizes)]
        if not unlike.any():
            return np.zeros(len(starts), dtype=bool)
        before = np.concatenate([[0], np.cumsum(unlike)])
        ends = np.cumsum(sizes)
        return before[ends] > before[ends - sizes]

    def ids(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray):
        """All pieces' ids in order, and the number of ids of each piece."""
        if self.pool.used > POOL_IDS or self.bytes.used > POOL_BYTES:
            self._clear()
        slot, sizes = (hashes & np.uint64(self.slots - 1)).astype(np.int64), ends - starts
        first, count = self.first[slot], self.count[slot]
        known = (self.keys[slot] == hashes) & (self.size[slot] == sizes)
        held = np.flatnonzero(known)
        known[held[self._differ(data, starts[held], sizes[held], slot[held])]] = False
        missing = np.flatnonzero(~known)
        if len(missing):
            raw = data.tobytes()
            pieces = [raw[a:b] for a, b in zip(starts[missing].tolist(), ends[missing].tolist())]
            places: dict[bytes, int] = {}
            back = np.fromiter((places.setdefault(p, len(places)) for p in pieces), dtype=np.int64, count=len(pieces))
            new = missing[np.unique(back, return_index=True)[1]]
            coded, counts = self.encode(list(places))
            begins = self.pool.add(coded) + np.cumsum(counts) - counts
            first[missing], count[missing] = begins[back], counts[back]
            texts = self.bytes.add(np.frombuffer(b"".join(places), dtype=np.uint8)) + np.cumsum(sizes[new]) - sizes[new]
            at = slot[new]
            self.keys[at], self.first[at], self.count[at], self.text[at], self.size[at] = hashes[new], begins, counts, texts, sizes[new]
        return self.pool.values[spread(first, count)], count
