"""Word shingles and their SetSketch registers.

A register keeps the smallest of exponentially distributed hashes of a set,
truncated to powers of BASE.  Registers of a union are the maxima of the
registers, and equal registers are the more likely the more alike two sets
are.
"""

from __future__ import annotations

import numpy as np
import xxhash

REGISTERS = 160
BAND = 5
BASE = 1.05
RATE = 20.0
TOP = (1 << 16) - 2
_draw = np.random.default_rng(160)
FLIPS = _draw.integers(0, 1 << 32, (REGISTERS, 1), np.uint32)
FACTORS = _draw.integers(0, 1 << 32, (REGISTERS, 1), np.uint32) | np.uint32(1)
BAND_FACTORS = _draw.integers(0, 1 << 63, (REGISTERS // BAND, BAND), np.uint64) | np.uint64(1)
MOST_WORDS = 100_000


class WordHashes(dict):
    """64-bit hashes of words, remembered."""

    def __missing__(self, word: bytes) -> int:
        self[word] = out = xxhash.xxh3_64_intdigest(word)
        return out


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingles(text: str | None, size: int, known: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; of the whole text if it has fewer.

    Words are runs without ASCII white space; A-Z are lower-cased.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    if len(known) > MOST_WORDS:
        known.clear()
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    size = min(size, len(words))
    out = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        out = mix(out + hashes[i : len(words) - size + 1 + i])
    return np.unique(out)


def registers(shingle_set: np.ndarray) -> np.ndarray:
    """The sketch of a set that is not empty."""
    high = (shingle_set >> np.uint64(32)).astype(np.uint32)
    least = np.full(REGISTERS, (1 << 32) - 1, np.uint32)
    for at in range(0, len(high), 4096):
        least = np.minimum(least, ((high[at : at + 4096] ^ FLIPS) * FACTORS).min(axis=1))
    smallest = -np.log1p(-(least + 0.5) / (1 << 32)) / RATE
    return np.clip(np.floor(1 - np.log(smallest) / np.log(BASE)), 0, TOP).astype(np.uint16)


def bands(sketch: np.ndarray) -> np.ndarray:
    """One integer per band of register values."""
    return mix((sketch.reshape(-1, BAND) * BAND_FACTORS).sum(axis=1, dtype=np.uint64)).view(np.int64)


def likely_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """The Jaccard similarity of largest joint likelihood for each pair of sketches (rows of a and b)."""
    u = (size_a / (size_a + size_b))[:, None]
    v = 1 - u
    grid = np.linspace(0, 1, 51)[None, :] * np.minimum(u / v, v / u)
    chance = lambda x: -np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE)
    above, below = chance(u - v * grid), chance(v - u * grid)
    more, less = (a > b).sum(axis=1)[:, None], (a < b).sum(axis=1)[:, None]
    log = lambda p: np.log(np.maximum(p, 1e-12))
    fit = more * log(above) + less * log(below) + (REGISTERS - more - less) * log(1 - above - below)
    return np.take_along_axis(grid, fit.argmax(axis=1)[:, None], axis=1)[:, 0]
