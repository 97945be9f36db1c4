"""Vectorised 64-bit hashes of words and byte windows over the buffers of Arrow string columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_random = np.random.RandomState(20240229)


def _odd(n: int) -> np.ndarray:
    return _random.randint(0, 2**63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


# The base leaves the remainder 3 when divided by 8, which keeps its powers apart modulo 2**64.
BASE = (int(_odd(1)[0]) & ~7) | 3
BYTE_VALUES = _odd(256)
ORDER_FACTORS = _odd(64)
# Text bytes that are hashed at a time, so that the arrays stay small.
CHUNK = 1 << 21

SPACE = np.isin(np.arange(256), list(b"\t\n\x0b\x0c\r "))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE ** i and BASE ** -i modulo 2**64 for i < n."""
    if not _powers or len(_powers["up"]) < n:
        size = max(n, CHUNK + 1)
        for name, base in (("up", BASE), ("down", pow(BASE, -1, 2**64))):
            table = np.full(size, base, dtype=np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table, dtype=np.uint64)
    return _powers["up"][:n], _powers["down"][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit values."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Sums s with s[e] - s[b] = hash of data[b:e] times BASE ** b."""
    up, _ = _power_tables(len(data))
    s = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_VALUES[data] * up, out=s[1:])
    return s


def range_hashes(s: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    _, down = _power_tables(len(s))
    return mix((s[ends] - s[begins]) * down[begins])


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts of an Arrow column, and the offsets that part them; null is empty."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    return data[offsets[0]:offsets[-1]] if len(offsets) else data[:0], offsets - offsets[0]


def chunks(offsets: np.ndarray, size: int = CHUNK):
    """Ranges (first, last) of neighbouring texts with about ``size`` bytes; a longer text stands alone."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
        yield first, last
        first = last


def shingle_sets(texts: pa.Array, size: int):
    """For each text the sorted distinct hashes of its runs of ``size`` words, A-Z in lower case.

    A text with fewer words has one run, all its words; one without words has none."""
    data, offsets = text_buffers(texts)
    for first, last in chunks(offsets):
        part, at = LOWER[data[offsets[first]:offsets[last]]], offsets[first:last + 1] - offsets[first]
        filled = np.zeros(len(part) + 2, dtype=bool)
        filled[1:-1] = ~SPACE[part]
        cut = np.zeros(len(part) + 1, dtype=bool)
        cut[at] = True
        begins = np.flatnonzero(filled[1:-1] & (~filled[:-2] | cut[:-1]))
        ends = np.flatnonzero(filled[1:-1] & (~filled[2:] | cut[1:])) + 1
        h = range_hashes(prefix_sums(part), begins, ends)
        runs = sum((h[k:len(h) - size + 1 + k] * ORDER_FACTORS[k] for k in range(size)), np.uint64(0)) \
            if len(h) >= size else h[:0]
        runs = mix(runs)
        words = np.searchsorted(begins, at)
        for b, e in zip(words[:-1], words[1:]):
            if e - b >= size:
                yield np.unique(runs[b:e - size + 1])
            elif e > b:
                yield mix((h[b:e] * ORDER_FACTORS[:e - b]).sum(keepdims=True) + np.uint64(e - b))
            else:
                yield h[:0]
