"""64-bit hashes of the words of many texts at once, and of runs of words, in numpy.

A run's hash is a weighted sum over its elements modulo 2**64, taken from running sums, so
it costs the same whatever the run's length.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_RNG = np.random.default_rng(20_260_109)
BYTE_VALUES = _RNG.integers(1, 2**63, 256, dtype=np.uint64)
FACTOR = 0x9E3779B97F4A7C15
#: Bytes hashed together; the running sums take about forty times as many.
CHUNK_BYTES = 2 << 20

#: Turns A-Z into a-z.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
#: The six ASCII bytes that separate words in plain text.
SPACES = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


@lru_cache(1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    rise = lambda factor: np.cumprod(np.r_[np.uint64(1), np.full(size, factor, np.uint64)], dtype=np.uint64)
    return rise(FACTOR), rise(pow(FACTOR, -1, 2**64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def run_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of values[start:end] for each pair of positions."""
    up, down = _powers(1 << max(20, len(values).bit_length()))
    sums = np.r_[np.uint64(0), np.cumsum(values * up[: len(values)], dtype=np.uint64)]
    return mix((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))


def word_places(data: np.ndarray, separators: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word in an array of bytes."""
    edge = np.flatnonzero(np.diff(np.r_[True, separators[data], True]))
    return edge[::2], edge[1::2]


def chunks(texts: list[str | None]):
    """(first, last, bytes, ends): runs of texts[first:last] joined by line ends, about CHUNK_BYTES each."""
    first, parts, held = 0, [], 0
    for n, text in enumerate(texts):
        parts.append((text or "").encode() + b"\n")
        held += len(parts[-1])
        if held >= CHUNK_BYTES or n == len(texts) - 1:
            yield first, n + 1, np.frombuffer(b"".join(parts), np.uint8), np.cumsum(list(map(len, parts)))
            first, parts, held = n + 1, [], 0
