"""Hash the words of a text in bulk with numpy.

Words are runs of bytes other than the six ASCII white-space characters, which is the same
in UTF-8 as splitting the decoded text there.
"""

from __future__ import annotations

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
#: Texts are hashed in parts of about this many bytes, cut at white space.
PART = 1 << 20
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        size = max(n, 1 << 14)
        up, down = np.full(size, _BASE), np.full(size, _INVERSE)
        up[0] = down[0] = 1
        _powers = np.multiply.accumulate(up), np.multiply.accumulate(down)
    return _powers


def _part(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    edges = np.diff(np.concatenate(([True], _SPACE[data], [True])).astype(np.int8))
    starts, ends = np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)
    up, down = _power_tables(len(data) + 1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * up[: len(data)])))
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64)), starts, ends


def words(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash, first byte and end of every word."""
    data = np.frombuffer(text, np.uint8)
    parts, at = [], 0
    while at < len(data):
        end = min(at + PART, len(data))
        while end < len(data) and not _SPACE[data[end]]:
            end += 1
        hashes, starts, ends = _part(data[at:end])
        parts.append((hashes, starts + at, ends + at))
        at = end
    if not parts:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(p) for p in zip(*parts, strict=True))


def windows(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash for each window of ``n`` words, in order; the work does not grow with ``n``."""
    count = max(0, len(hashes) - n + 1)
    up, down = _power_tables(len(hashes) + 1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * up[: len(hashes)])))
    return mix((sums[n : n + count] - sums[:count]) * down[:count] + np.uint64(n))


def shingles(text: bytes, n: int) -> np.ndarray:
    """The distinct hashed ``n``-word shingles of a text, sorted.

    A text with fewer words has its whole sequence as its only one; none has none.
    """
    hashes = words(text)[0]
    return np.unique(windows(hashes, min(n, len(hashes)))) if len(hashes) else hashes
