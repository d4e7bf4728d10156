"""Sorted runs of byte strings, front-coded, and their merge by a loser tree.

Each string is stored as the length of the prefix it shares with the one
before and its remaining bytes.  The tree keeps, for every run, how much of the
next string is known to agree with the last one put out; two strings are only
compared behind the part that both are known to share.
"""

from __future__ import annotations

from collections.abc import Iterator


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """How many leading bytes agree, ``known`` of which need no comparison."""
    n = min(len(a), len(b))
    x = int.from_bytes(a[known:n], "big") ^ int.from_bytes(b[known:n], "big")
    return n - (x.bit_length() + 7) // 8


def front_code(strings: list[bytes]) -> tuple[list[int], bytes, list[int]]:
    """Shared prefix lengths, all remaining bytes, and how many of them each sorted string has."""
    shared = [0, *(common_prefix(a, b) for a, b in zip(strings, strings[1:]))][: len(strings)]
    return shared, b"".join(s[n:] for s, n in zip(strings, shared)), [len(s) - n for s, n in zip(strings, shared)]


def read_run(shared: list[int], rest: bytes, sizes: list[int]) -> Iterator[tuple[int, bytes]]:
    """Each string with the length of the prefix it shares with the one before."""
    last, at = b"", 0
    for n, size in zip(shared, sizes):
        last = last[:n] + rest[at : at + size]
        at += size
        yield n, last


def merge(runs: list[Iterator[tuple[int, bytes]]]) -> Iterator[tuple[int, bytes, int]]:
    """All strings in order: shared prefix with the one before, string, number of its run."""
    leaves = 1
    while leaves < len(runs):
        leaves *= 2
    heads: list[tuple[int, bytes] | None] = [next(r, None) for r in runs] + [None] * (leaves - len(runs))
    heads = [h and (0, h[1]) for h in heads]
    losers = [0] * leaves

    def play(x: int, y: int) -> tuple[int, int]:
        """The run with the smaller head first; the other then knows its prefix shared with it."""
        a, b = heads[x], heads[y]
        if a is None or b is None:
            return (y, x) if a is None else (x, y)
        # The longer the prefix shared with the last string, the smaller.
        if a[0] != b[0]:
            return (x, y) if a[0] > b[0] else (y, x)
        n = common_prefix(a[1], b[1], a[0])
        if a[1][n:] <= b[1][n:]:
            heads[y] = (n, b[1])
            return x, y
        heads[x] = (n, a[1])
        return y, x

    winners = [0] * leaves + list(range(leaves))
    for node in range(leaves - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    best = winners[1] if leaves > 1 else 0
    while heads[best] is not None:
        shared, string = heads[best]
        yield shared, string, best
        heads[best] = next(runs[best], None)
        node = (best + leaves) // 2
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2
