"""A wavelet matrix: how often a small number occurs before a position, for many positions at once."""

from __future__ import annotations

import numpy as np


class Bits:
    """Set bits before a position: running counts per 64 bits, and the rest of a word by its population count."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self.words = np.zeros(len(bits) // 64 + 1, np.uint64)
        self.words.view(np.uint8)[: len(packed)] = packed
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def rank(self, at: np.ndarray) -> np.ndarray:
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        below = (np.uint64(1) << bit) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class WaveletMatrix:
    """Numbers of ``bits`` bits; each level sorts them by one more bit, which keeps their order otherwise."""

    def __init__(self, values: np.ndarray, bits: int) -> None:
        self.levels: list[tuple[int, Bits, int]] = []
        for bit in reversed(range(bits)):
            ones = (values >> bit) & 1 == 1
            self.levels.append((bit, Bits(ones), len(values) - int(ones.sum())))
            values = np.concatenate([values[~ones], values[ones]])

    def rank(self, value: int, at: np.ndarray) -> np.ndarray:
        """How often ``value`` occurs before each position."""
        first, last = np.zeros_like(at), at
        for bit, ones, zeros in self.levels:
            if value >> bit & 1:
                first, last = zeros + ones.rank(first), zeros + ones.rank(last)
            else:
                first, last = first - ones.rank(first), last - ones.rank(last)
        return last - first
