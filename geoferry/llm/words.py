"""Words of many texts at once, as arrays: where they stand, and a hash of each."""

from __future__ import annotations

from functools import cache

import numpy as np


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


_CODES = np.random.default_rng(12).integers(0, 1 << 63, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15


@cache
def _powers(base: int, size: int) -> np.ndarray:
    powers = np.full(size, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


class Words:
    """The words of some lines of text: where they start and end, their line, and a hash of each."""

    def __init__(self, data: np.ndarray):
        inside = np.concatenate([[False], (data != 32) & (data != 10), [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts, self.ends = edges[::2], edges[1::2]
        self.lines = np.cumsum(data == 10)[self.starts]
        # Running sums of each byte's code times a power of the base give the hash of any stretch.
        size = 1 << max(len(data), 1).bit_length()
        sums = np.append(np.uint64(0), np.cumsum(_CODES[data] * _powers(_BASE, size)[:len(data)], dtype=np.uint64))
        self.hashes = mixed((sums[self.ends] - sums[self.starts]) * _powers(pow(_BASE, -1, 1 << 64), size)[self.starts])
        number = np.arange(len(self.starts))
        first = np.append(np.flatnonzero(np.diff(self.lines, prepend=-1)), len(number))
        self.line_ends = first[np.searchsorted(first, number, "right")] if len(number) else number

    def digests(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A hash of each run of words from ``first`` up to, not including, ``end``."""
        size = 1 << len(self.hashes).bit_length()
        sums = np.append(np.uint64(0), np.cumsum(self.hashes * _powers(_BASE, size)[:len(self.hashes)], dtype=np.uint64))
        return mixed((sums[end] - sums[first]) * _powers(pow(_BASE, -1, 1 << 64), size)[first])
