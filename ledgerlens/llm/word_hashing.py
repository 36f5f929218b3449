"""Hashes of words and of runs of words, computed for whole texts at once in numpy.

They are polynomials modulo 2 ** 64 with odd bases, taken from running sums, with
their bits mixed afterwards. A word or run has the same hash wherever it stands.
"""

from __future__ import annotations

import numpy as np

#: Odd multipliers of the rolling hashes, modulo 2 ** 64.
BYTE_BASE, WORD_BASE, SECOND_BASE = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9
#: Bytes hashed at once; texts are cut between words, never inside one.
BLOCK = 1 << 20

_GAP = np.zeros(256, bool)
_GAP[[0x20, *range(0x09, 0x0E)]] = True


class _Powers:
    """Powers of an odd number modulo 2 ** 64 and of its inverse, as many as asked for so far."""

    def __init__(self, base: int):
        self.bases = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up, self.down = (
                np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(2 * n, b, np.uint64)])) for b in self.bases
            )
        return self.up[:n], self.down[:n]


_POWERS = {base: _Powers(base) for base in (BYTE_BASE, WORD_BASE, SECOND_BASE)}


def mixed(x: np.ndarray) -> np.ndarray:
    """Every bit of the result depends on every bit of ``x``; different numbers stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """A hash of ``values[start:end]`` for each range, the same wherever those values stand."""
    up, down = _POWERS[base].get(len(values) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * up[: len(values)])])
    return mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of each word of a text; words are cut at ASCII white space."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    found, at = [np.zeros(0, np.uint64)], 0
    while at < len(data):
        end = at + BLOCK
        while end < len(data) and not _GAP[data[end]]:
            end += 1
        block = data[at:end]
        inside = np.concatenate([[False], ~_GAP[block], [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        found.append(range_hashes(block.astype(np.uint64) + np.uint64(1), edges[::2], edges[1::2], BYTE_BASE))
        at = end
    return np.concatenate(found)
