"""A linear-chain conditional random field with two labels over chains of small numbers.

The label of a word is plain (0) or marked (1).  A chain's labels are as likely
as the exponential of a sum of weights: for each marked word those of its own
symbol and of both neighbours', and one for each step between labels.  Chains
lie in the rows of a matrix, so each step along them works on all at once.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: Words of a chain; a text is a row of chains.
LENGTH = 32
#: Symbol 0 says nothing; the last one fills chains up.
SYMBOLS = 9
FILL = SYMBOLS
ROUNDS = 120
PENALTY = 1.0


class Weights(NamedTuple):
    #: For the symbol before, of the word itself, and after it.
    symbols: np.ndarray
    #: From a plain to a marked word, from marked to plain, and between marked ones.
    steps: np.ndarray


def chains(symbols: np.ndarray, rows: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The symbols of texts as a matrix of chains, and where in it each word lies."""
    counts = np.bincount(rows, minlength=texts)
    lines = -(-counts // LENGTH)
    first_word, first_line = np.cumsum(counts) - counts, np.cumsum(lines) - lines
    place = np.arange(len(rows)) - first_word[rows]
    line, column = first_line[rows] + place // LENGTH, place % LENGTH
    matrix = np.full((int(lines.sum()), LENGTH), FILL, np.uint8)
    matrix[line, column] = symbols
    return matrix, line, column


def _padded(matrix: np.ndarray) -> np.ndarray:
    edge = np.full((len(matrix), 1), FILL, np.uint8)
    return np.concatenate([edge, matrix, edge], axis=1)


def marginals(matrix: np.ndarray, weights: Weights) -> tuple[np.ndarray, np.ndarray]:
    """How likely each word is marked, and how often each of the three steps is expected in each chain."""
    around = _padded(matrix)
    lift = np.exp(sum(weights.symbols[i][around[:, i : i + LENGTH]] for i in range(3)))
    lift[matrix == FILL] = 0
    up, down, stay = np.exp(weights.steps)
    n = len(matrix)
    forward, backward = np.empty((LENGTH, 2, n)), np.empty((LENGTH, 2, n))
    plain, marked = np.ones(n), np.zeros(n)
    for t in range(LENGTH):
        # A chain begins as if after a plain word.
        plain, marked = plain + marked * down, (plain * up + marked * stay) * lift[:, t]
        total = plain + marked
        plain, marked = plain / total, marked / total
        forward[t] = plain, marked
    plain, marked = np.ones(n), np.ones(n)
    steps = np.zeros((n, 3))
    for t in reversed(range(LENGTH)):
        backward[t] = plain, marked
        before = forward[t - 1] if t else (np.ones(n), np.zeros(n))
        ahead = marked * lift[:, t]
        each = np.stack([before[0] * up * ahead, before[1] * down * plain, before[1] * stay * ahead], axis=1)
        steps += each / (each.sum(axis=1) + before[0] * plain)[:, None]
        plain, marked = plain + up * ahead, down * plain + stay * ahead
        total = plain + marked
        plain, marked = plain / total, marked / total
    both = forward * backward
    return (both[:, 1] / both.sum(axis=1)).T, steps


def fit(matrix: np.ndarray, labels: np.ndarray, counts: np.ndarray) -> Weights:
    """Weights under which the labels of the chains, each as often as ``counts`` says, are most likely."""
    around = _padded(matrix)
    own = counts[:, None]

    def sums(marked: np.ndarray) -> np.ndarray:
        return np.stack([np.bincount(around[:, i : i + LENGTH].ravel(), (marked * own).ravel(), SYMBOLS + 1) for i in range(3)])

    previous = np.concatenate([np.zeros((len(labels), 1)), labels[:, :-1]], axis=1)
    seen_steps = np.stack([((1 - previous) * labels), previous * (1 - labels), previous * labels]).sum(axis=2) @ counts
    seen = np.append(sums(labels).ravel(), seen_steps)
    free = np.ones((3, SYMBOLS + 1))
    free[[0, 2], 0] = free[:, FILL] = 0
    free = np.append(free.ravel(), np.ones(3))
    x, mean, square = np.zeros(len(free)), np.zeros(len(free)), np.zeros(len(free))
    for i in range(1, ROUNDS + 1):
        likely, steps = marginals(matrix, Weights(x[:-3].reshape(3, -1), x[-3:]))
        slope = (seen - np.append(sums(likely).ravel(), counts @ steps) - PENALTY * x) * free
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        x = x + 0.3 * (1 - i / (ROUNDS + 1)) * (mean / (1 - 0.9**i)) / (np.sqrt(square / (1 - 0.99**i)) + 1e-9)
    return Weights(x[:-3].reshape(3, -1), x[-3:])
