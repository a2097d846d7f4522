"""Hashes of the words of many texts at once, from the bytes of an Arrow column.

Words are runs of characters other than the six ASCII white-space characters; A to Z count as
lower case. A word's hash is a difference of prefix sums modulo 2^64, so no word is ever made into
a Python object.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are worked on together up to this many bytes; a longer text is worked on alone.
BYTES_AT_ONCE = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, np.uint64)
_VALUES[65:91] = _VALUES[97:123]
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


class _Powers:
    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def reach(cls, n: int) -> None:
        while len(cls.up) <= n:
            size = len(cls.up)
            cls.up = np.concatenate([cls.up, cls.up * np.uint64(pow(_BASE, size, 1 << 64))])
            cls.down = np.concatenate([cls.down, cls.down * np.uint64(pow(_BASE, -size, 1 << 64))])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Words of consecutive texts: their hashes, and where each text's words (and bytes) begin and end."""

    first_text: int
    hashes: np.ndarray
    bounds: np.ndarray
    data: np.ndarray
    byte_bounds: np.ndarray


def words_of(texts: pa.Array) -> Iterator[Words]:
    """Hash the words of all texts (strings without nulls), some texts at a time."""
    if len(texts) == 0:
        return
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + BYTES_AT_ONCE, "right")) - 1)
        own, bounds = data[offsets[start]:offsets[end]], offsets[start:end + 1] - offsets[start]
        inside = np.zeros(len(own) + 2, bool)
        np.logical_not(_IS_SPACE[own], out=inside[1:-1])
        begins = inside[1:] & ~inside[:-1]
        ends = inside[:-1] & ~inside[1:]
        # A text's end also ends its last word, whatever follows in the next text.
        cuts = bounds[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < len(own))]
        cuts = cuts[inside[cuts] & inside[cuts + 1]]
        begins[cuts] = ends[cuts] = True
        begins, ends = np.flatnonzero(begins), np.flatnonzero(ends)
        _Powers.reach(len(own))
        sums = np.zeros(len(own) + 1, np.uint64)
        np.cumsum(_VALUES[own] * _Powers.up[:len(own)], out=sums[1:])
        yield Words(start, mixed((sums[ends] - sums[begins]) * _Powers.down[begins]),
                    np.searchsorted(begins, bounds), own, bounds)
        start = end


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``width`` words, and where each text's windows begin and end.

    A text with fewer words, but at least one, has one window: all its words.
    """
    sizes = np.diff(words.bounds)
    counts = np.where(sizes > 0, np.maximum(sizes - width + 1, 1), 0)
    bounds = np.concatenate([[0], np.cumsum(counts)])
    at = np.arange(bounds[-1]) + np.repeat(words.bounds[:-1] - bounds[:-1], counts)
    last = np.repeat(words.bounds[1:], counts)
    padded = np.concatenate([words.hashes, np.zeros(width, np.uint64)])
    total = np.zeros(len(at), np.uint64)
    for k in range(width):
        total = total * np.uint64(_BASE) + np.where(at + k < last, padded[at + k], np.uint64(k + 1))
    return mixed(total), bounds
