"""Words of many texts at once: spans, hashes and shingles as numpy arrays.

Words are runs of bytes other than space and U+0009 to U+000D.  Texts are
worked on as UTF-8 bytes in blocks of a bounded size, each text whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
STEP = 0x9E3779B97F4A7C15
INVERSE = pow(STEP, -1, 1 << 64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(STEP))


_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base ** 0 ... base ** (n - 1), modulo 2 ** 64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        known = np.multiply.accumulate(steps)
        if len(known) <= 4 * BLOCK_BYTES:
            _powers[base] = known
    return known[:n]


def text_blocks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of a column of texts: first row, all bytes, and each text's bounds.

    A null is an empty text.  A block has about a MB unless one text is longer.
    """
    column = column.cast(pa.large_binary()).fill_null(b"")
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(column.buffers()[2], np.uint8) if column.buffers()[2] else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + BLOCK_BYTES, "right")) - 1)
        yield row, raw[bounds[row] : bounds[stop]], bounds[row : stop + 1] - bounds[row]
        row = stop


def spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and each text's bounds in that list."""
    inside = ~SPACE[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    full = bounds[1:] > bounds[:-1]
    first, last = bounds[:-1][full], bounds[1:][full] - 1
    begins[first] = inside[first]
    ends[last] = inside[last]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, bounds)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, whatever its place."""
    n = len(data)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_byte_values()[data] * _power(STEP, n), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power(INVERSE, n + 1)[starts] + (ends - starts).astype(np.uint64))


def run_hashes(words: np.ndarray, at: np.ndarray, size: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``size`` words from each place in ``at`` on."""
    n = len(words)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(words * _power(STEP, n), out=sums[1:])
    return mix((sums[at + size] - sums[at]) * _power(INVERSE, n + 1)[at])


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all windows of ``size`` words; none if there are fewer."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = mix(out + words[k : k + n] + np.uint64(k + 1))
    return out
