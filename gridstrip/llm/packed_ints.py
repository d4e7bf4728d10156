"""Word-aligned packing of integers, Simple-8b style, in blocks.

The upper four bits of a 64-bit word select how many equally wide integers the
other 60 bits hold.  Integers of more than 60 bits take two words with the
escape selectors 0 (upper half) and 1 (lower half).  Every block starts a new
word, so blocks can be decoded alone, and all of them at once.
"""

from __future__ import annotations

import numpy as np

BLOCK = 1024
WIDTHS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
COUNTS = 60 // WIDTHS
ESCAPE = len(WIDTHS)
PAD = 60


#: The index in WIDTHS of the narrowest width for every 16-bit integer.
SMALL = np.searchsorted(1 << WIDTHS, np.arange(1 << 16), side="right").astype(np.uint8)


def _width_indexes(values: np.ndarray) -> np.ndarray:
    if not len(values) or values.max() < len(SMALL):
        return SMALL[values.astype(np.uint16)]
    return np.searchsorted(np.uint64(1) << WIDTHS.astype(np.uint64), values, side="right").astype(np.uint8)


def _choices(sizes: np.ndarray) -> np.ndarray:
    """For each position the narrowest width that fits all integers its word would hold."""
    windows = {1: sizes}
    for k in (2, 4, 8, 16, 32):
        half = windows[k // 2]
        windows[k] = half.copy()
        np.maximum(half[: -k // 2], half[k // 2 :], out=windows[k][: -k // 2])
    # A word that fits at one width also fits, with fewer integers, at the next.
    out = np.full(len(sizes), ESCAPE, np.uint8)
    for j, n in enumerate(COUNTS.tolist()):
        k = 1 << (n.bit_length() - 1)
        fits = windows[k] <= j
        if n > k:
            fits[: k - n] &= fits[n - k :].copy()
        out -= fits
    return out


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of all blocks in order, and how many words each block has."""
    n = len(values)
    blocks = -(-n // BLOCK)
    table = np.zeros((blocks, BLOCK + PAD), np.uint64)
    whole = np.zeros(blocks * BLOCK, np.uint64)
    whole[:n] = values
    table[:, :BLOCK] = whole.reshape(blocks, BLOCK)
    flat = table.ravel()
    choices = _choices(_width_indexes(flat))
    steps = np.append(COUNTS, 1)
    lengths = np.full(blocks, BLOCK)
    if blocks:
        lengths[-1] = n - (blocks - 1) * BLOCK
    at, first, found = np.zeros(blocks, np.int64), np.arange(blocks) * (BLOCK + PAD), []
    while (open_ := at < lengths).any():
        found.append(np.where(open_, at, -1))
        at += np.where(open_, steps[choices[first + np.minimum(at, BLOCK)]], 0)
    if not found:
        return np.empty(0, np.uint64), np.zeros(0, np.int64)
    starts = np.stack(found, axis=1)
    valid = starts >= 0
    at = (starts + first[:, None])[valid]
    row = np.nonzero(valid)[0]
    chosen = choices[at]
    takes = 1 + (chosen == ESCAPE)
    place = np.cumsum(takes) - takes
    words = np.zeros(takes.sum(), np.uint64)
    for j, (width, count) in enumerate(zip(WIDTHS.tolist(), COUNTS.tolist())):
        own = chosen == j
        start = at[own]
        packed = np.full(len(start), (j + 2) << 60, np.uint64)
        for i in range(count if len(start) else 0):
            packed |= flat[start + i] << np.uint64(i * width)
        words[place[own]] = packed
    own = chosen == ESCAPE
    words[place[own]] = flat[at[own]] >> np.uint64(32)
    words[place[own] + 1] = (flat[at[own]] & np.uint64(0xFFFFFFFF)) | np.uint64(1 << 60)
    return words, np.bincount(row, weights=takes, minlength=blocks).astype(np.int64)


def unpack(words: np.ndarray, per_block: np.ndarray, n: int) -> np.ndarray:
    """The first ``n`` integers of whole blocks that have ``per_block`` words each."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    holds = np.concatenate([[0, 1], COUNTS])[selector]
    before = np.concatenate([[0], np.cumsum(holds)])
    first = np.cumsum(per_block) - per_block
    row = np.repeat(np.arange(len(per_block)), per_block)
    at = before[:-1] - before[first][row] + row * (BLOCK + PAD)
    out = np.zeros(len(per_block) * (BLOCK + PAD), np.uint64)
    for j, (width, count) in enumerate(zip(WIDTHS.tolist(), COUNTS.tolist())):
        own = selector == j + 2
        packed, start = words[own], at[own]
        for i in range(count if len(start) else 0):
            out[start + i] = (packed >> np.uint64(i * width)) & np.uint64((1 << width) - 1)
    low = np.flatnonzero(selector == 1)
    out[at[low]] = (words[low - 1] << np.uint64(32)) | (words[low] & np.uint64(0xFFFFFFFF))
    return out.reshape(-1, BLOCK + PAD)[:, :BLOCK].ravel()[:n]
