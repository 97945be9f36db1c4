"""Suffix order of a text by induced sorting with queues that spill to disk.

A suffix is of type S if it is smaller than the next one and else of type L; an S suffix after an L one
is a star.  Once the stars are in order, they induce the order of all L suffixes in one upward pass
over the buckets of first bytes, and these that of all S suffixes in one downward pass.  Each pass
takes a bucket's positions from a queue and puts their predecessors into the queues of their first
bytes.  The same two passes, started with unordered stars, sort the pieces between stars.  Their names
form a text of a third of the length or less, whose suffix order is the order of the stars.
"""

from __future__ import annotations

import tempfile

import numpy as np

from syncwell.llm.hashing import prefix_sums, range_hashes

# Positions, eight bytes each, that the queues keep in memory.
IN_MEMORY = 16_000_000


class Buckets:
    """One first-in, first-out queue of position arrays per byte; arrays beyond a limit go to disk."""

    def __init__(self, limit: int = IN_MEMORY):
        self._queues: list[list] = [[] for _ in range(256)]
        self._held, self._limit, self._file = 0, limit, None

    def put(self, byte: int, positions: np.ndarray) -> None:
        if self._held + len(positions) > self._limit:
            self._file = self._file or tempfile.TemporaryFile()
            at = self._file.seek(0, 2)
            self._file.write(positions.tobytes())
            self._queues[byte].append((at, len(positions)))
        else:
            self._held += len(positions)
            self._queues[byte].append(positions)

    def take(self, byte: int):
        """The queue's positions in order, in large arrays, with those that are put while it is read."""
        while self._queues[byte]:
            queue, self._queues[byte] = self._queues[byte], []
            batch, size = [], 0
            for n, positions in enumerate(queue):
                if isinstance(positions, tuple):
                    self._file.seek(positions[0])
                    positions = np.frombuffer(self._file.read(8 * positions[1]), dtype=np.int64)
                else:
                    self._held -= len(positions)
                batch.append(positions)
                size += len(positions)
                if size >= self._limit:
                    self._queues[byte] = queue[n + 1:]
                    break
            yield np.concatenate(batch)

    def put_before(self, text: np.ndarray, positions: np.ndarray, wanted: np.ndarray) -> None:
        """Queues the predecessors of ``positions`` that are ``wanted``, each under its first byte."""
        before = positions[positions > 0] - 1
        before = before[wanted[before]]
        if len(before):
            first = text[before]
            order = np.argsort(first, kind="stable")
            ends = np.flatnonzero(np.diff(first[order], append=-1))
            for part, byte in zip(np.split(before[order], ends[:-1] + 1), first[order][ends]):
                self.put(int(byte), part)


def _types(text: np.ndarray) -> np.ndarray:
    """Whether the suffix at each position is of type S.  The last one, before the end, is not."""
    step = np.diff(text.astype(np.int16), append=-1)
    changes = np.flatnonzero(step)
    return np.repeat(step[changes] > 0, np.diff(changes, prepend=-1))


def _induce(text: np.ndarray, small: np.ndarray, stars: np.ndarray) -> np.ndarray:
    """All positions in the order that follows from ``stars``, which are in order within their bucket."""
    first = text[stars]
    edges = np.searchsorted(first, np.arange(257))
    up, large = Buckets(), [[] for _ in range(256)]
    up.put(int(text[-1]), np.array([len(text) - 1]))
    for byte in range(256):
        for positions in up.take(byte):
            large[byte].append(positions)
            up.put_before(text, positions, ~small)
        up.put_before(text, stars[edges[byte]:edges[byte + 1]], ~small)
    down, order = Buckets(), []
    for byte in range(255, -1, -1):
        for positions in down.take(byte):
            order.append(positions)
            down.put_before(text, positions, small)
        for positions in reversed(large[byte]):
            order.append(positions[::-1])
            down.put_before(text, positions[::-1], small)
    return np.concatenate(order)[::-1]


def _ranks(names: np.ndarray, pieces: int) -> np.ndarray:
    """Ranks of the suffixes of ``names`` by their first ``pieces`` values, doubling what is compared.

    A rank is the place of the first suffix of its group, so that only groups with ties are sorted again."""
    n, step = len(names), 0
    ranks, tied = np.zeros(n, dtype=np.int64), np.arange(n)
    while len(tied) and step < pieces:
        if step:
            following = np.where(tied + step < n, ranks[np.minimum(tied + step, n - 1)] + 1, 0)
        else:
            following = names
        key = ranks[tied] * (n + 1) + following
        order = np.argsort(key)
        tied, key, old = tied[order], key[order], ranks[tied[order]]
        starts = np.flatnonzero(np.diff(key, prepend=-1))
        group = np.flatnonzero(np.diff(old, prepend=-1))
        first = np.repeat(group, np.diff(group, append=len(old)))[starts]
        sizes = np.diff(starts, append=len(tied))
        ranks[tied] = np.repeat(old[starts] + starts - first, sizes)
        tied = tied[np.repeat(sizes > 1, sizes)]
        step = max(1, 2 * step)
    return ranks


def suffix_order(text: np.ndarray, depth: int, sums: np.ndarray | None = None) -> np.ndarray:
    """Positions of ``text`` (bytes) sorted by at least the first ``depth`` bytes of their suffixes."""
    if len(text) == 0:
        return np.zeros(0, dtype=np.int64)
    small = _types(text)
    stars = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    by_byte = stars[np.argsort(text[stars], kind="stable")]
    if len(stars) < 2:
        return _induce(text, small, by_byte)
    order = _induce(text, small, by_byte)
    is_star = np.zeros(len(text), dtype=bool)
    is_star[stars] = True
    order = order[is_star[order]]
    ends = np.append(stars[1:] + 1, len(text))
    sums = prefix_sums(text) if sums is None else sums
    piece = (np.cumsum(is_star) - 1)[order]
    content, length = range_hashes(sums, stars, ends)[piece], (ends - stars)[piece]
    # The last piece ends with the text and equals no other.
    new = (content[1:] != content[:-1]) | (length[1:] != length[:-1]) | (np.maximum(piece[1:], piece[:-1]) == len(stars) - 1)
    names = np.empty(len(stars), dtype=np.int64)
    names[piece] = np.concatenate([[0], np.cumsum(new)])
    # Two stars are at least two bytes apart.
    return _induce(text, small, stars[np.argsort(_ranks(names, depth // 2 + 1), kind="stable")])
