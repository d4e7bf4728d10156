"""Texts of an Arrow column as one run of UTF-8 bytes, and their words found in it all at once."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Texts are worked through in slices of about so many bytes; a single text may be longer.
SLICE_BYTES = 1 << 22


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and where each text starts in them (the end last); nulls count as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    edges = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    every = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return every[edges[0] : edges[-1]], edges - edges[0]


def slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Runs (first, length) of rows whose texts have about SLICE_BYTES together."""
    edges = utf8(texts)[1]
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(edges, edges[first] + SLICE_BYTES, "right")) - 1)
        yield first, last - first
        first = last


class Words(NamedTuple):
    """The words of several texts, in order."""

    #: Number of each word in ``distinct``.
    codes: np.ndarray
    distinct: list[bytes]
    #: First byte of each word in all bytes of the texts, and its length.
    starts: np.ndarray
    sizes: np.ndarray
    #: Whether a break lies between a word and the one before it; true for the first word of a text.
    breaks: np.ndarray
    #: The text of each word.
    rows: np.ndarray


def find_words(data: np.ndarray, edges: np.ndarray, kinds: np.ndarray, written: np.ndarray) -> Words:
    """Split texts into words.

    ``kinds`` tells for each byte value whether it belongs to a word (0), parts
    words (1) or parts them by a break (2).  ``written`` maps byte values to
    those that the words are spelled with, for instance lower case.
    """
    kind = kinds[data]
    inside = kind == 0
    heads = edges[:-1][np.diff(edges) > 0]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    first[heads] = inside[heads]
    tails = heads[heads > 0] - 1
    last[tails] = inside[tails]
    starts = np.flatnonzero(first)
    sizes = np.flatnonzero(last) + 1 - starts
    spelled = written[data[inside]]
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    array = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(spelled)])
    coded = array.dictionary_encode()
    rows = np.searchsorted(edges, starts, "right") - 1
    passed = np.searchsorted(np.flatnonzero(kind == 2), starts)
    breaks = np.ones(len(starts), bool)
    breaks[1:] = (np.diff(passed) > 0) | (np.diff(rows) > 0)
    return Words(coded.indices.to_numpy(zero_copy_only=False), coded.dictionary.to_pylist(), starts, sizes, breaks, rows)
