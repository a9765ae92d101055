"""Hashed word and byte n-gram features of texts, computed for a whole text at once.

Prefix sums of bytes times powers of an odd base (modulo 2**64) give the hash of any
substring in constant time, so words and n-grams need no loop in Python.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SLOTS_LOG2 = 18
#: Bytes hashed at once; longer texts are cut at a separator. So many bytes after a cut are
#: hashed with the part before it, for the n-grams that begin there.
CHUNK, TAIL = 1 << 16, 16
NEWLINE, SPACE = 10, 32

_BASE = 0x9E3779B97F4A7C15
_MIX = {0: 0xD6E8FEB86659FD93, 1: 0xA0761D6478BD642F}


def _powers(base: int) -> np.ndarray:
    table = np.full(CHUNK + TAIL + 1, base, np.uint64)
    table[0] = 1
    return np.multiply.accumulate(table)


POWERS, INVERSE = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


def chunks(data: bytes, cut: bytes) -> Iterator[tuple[bytes, int]]:
    """data in pieces of at most CHUNK bytes, cut after the last cut byte where there is one.

    Each piece comes with up to TAIL bytes of the next one; its own size stands beside it.
    """
    at = 0
    while len(data) - at > CHUNK:
        end = data.rfind(cut, at, at + CHUNK) + 1
        if end <= at:
            end = data.rfind(b" ", at, at + CHUNK) + 1
        end = end if end > at else at + CHUNK
        yield data[at:end + TAIL], end - at
        at = end
    if at < len(data):
        yield data[at:], len(data) - at


def features(data: bytes, size: int, orders: tuple[int, ...]) -> list[tuple[np.ndarray, np.ndarray | slice]]:
    """Slots of the features that start in a chunk's first size bytes, and where each starts:
    words, then n-grams of each order.
    """
    raw = np.frombuffer(data, np.uint8)
    n = len(raw)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(raw * POWERS[:n], out=sums[1:])
    shift = np.uint64(64 - SLOTS_LOG2)

    def slots(hashes: np.ndarray, salt: int) -> np.ndarray:
        hashes ^= hashes >> np.uint64(32)
        hashes *= np.uint64(_MIX[salt])
        return (hashes >> shift).astype(np.int32)

    gaps = np.flatnonzero((raw == SPACE) | (raw == NEWLINE))
    starts, ends = np.concatenate(([0], gaps + 1)), np.concatenate((gaps, [n]))
    real = (ends > starts) & (starts < size)
    starts, ends = starts[real], ends[real]
    found = [(slots((sums[ends] - sums[starts]) * INVERSE[starts], 0), starts)]
    for k in orders:
        if n >= k:
            upto = min(size, n - k + 1)
            found.append((slots((sums[k:k + upto] - sums[:upto]) * INVERSE[:upto], 1), slice(0, upto)))
    return found


def weights_at(data: bytes, size: int, orders: tuple[int, ...], weights: np.ndarray) -> np.ndarray:
    """For each of a chunk's first size bytes, the summed weights of the features that start there."""
    total = np.zeros(size, np.float32)
    for slots, where in features(data, size, orders):
        total[where] += weights[slots]
    return total
