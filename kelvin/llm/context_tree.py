"""Context-tree weighting over bytes.

The next byte is eight binary decisions. For each decision and each context (the
last 0, 1, 2 ... bytes) a Krichevsky-Trofimov estimate is kept. A context's
weighted probability of all it has seen is half its own estimate and half the
product of the contexts one byte longer, which mixes the estimates of every
depth by how well each explains the data.

A gram is an integer: the next byte lowest, the byte before it above that, and so
on. A node is a context shifted by 8 bits, plus the decisions taken so far.
"""

from __future__ import annotations

import numpy as np

# For each byte, the node (1 to 255) and outcome of its eight decisions.
_SYMBOLS, _STEPS = np.arange(256)[:, None], np.arange(8)[None]
NODES = (1 << _STEPS) | (_SYMBOLS >> (8 - _STEPS))
BITS = (_SYMBOLS >> (7 - _STEPS)) & 1

# Nodes in ascending order, zeros and ones seen, log ratio of the own estimate to the longer contexts'.
Level = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def grams(text: bytes, depth: int) -> np.ndarray:
    """The gram of each byte of a text and of its end, which is the byte 255."""
    raw = np.frombuffer(bytes(depth) + text + b"\xff", np.uint8).astype(np.int64)
    out = raw[depth:].copy()
    for i in range(1, depth + 1):
        out |= raw[depth - i:len(raw) - i] << (8 * i)
    return out


def _log_gamma(x: np.ndarray) -> np.ndarray:
    y = x + 7
    rise = np.prod([x + i for i in range(7)], axis=0)
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y ** 3) - np.log(rise)


def log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability of a sequence with so many zeros and ones."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - np.log(np.pi)


def _keys(gram: np.ndarray, depth: int) -> np.ndarray:
    context = (gram >> 8) & ((1 << 8 * depth) - 1)
    return (context << 8)[:, None] | NODES[gram & 255]


def _parents(nodes: np.ndarray, depth: int) -> np.ndarray:
    """Nodes of the contexts cut to ``depth`` bytes."""
    return ((nodes >> 8) & ((1 << 8 * depth) - 1)) << 8 | (nodes & 255)


def weigh(zeros: np.ndarray, ones: np.ndarray, longer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ratio of own estimate to longer contexts, and weighted probability, both in logs."""
    own = log_estimate(zeros, ones)
    return own - longer, np.logaddexp(own, longer) - np.log(2)


def subtree(gram: np.ndarray, count: np.ndarray, lowest: int, depth: int) -> tuple[dict[int, Level], np.ndarray]:
    """Levels ``depth`` down to ``lowest`` from counted grams, and the lowest level's weighted probabilities."""
    seen = count > 0
    gram, count = gram[seen], count[seen]
    levels: dict[int, Level] = {}
    nodes = weighted = np.empty(0)
    for d in range(depth, lowest - 1, -1):
        shorter, place = np.unique(_keys(gram, d), return_inverse=True)
        bits, times = BITS[gram & 255].ravel(), np.repeat(count, 8)
        ones = np.bincount(place.ravel(), times * bits, len(shorter))
        zeros = np.bincount(place.ravel(), times * (1 - bits), len(shorter))
        if d == depth:
            ratio, weighted = np.full(len(shorter), np.inf), log_estimate(zeros, ones)
        else:
            longer = np.bincount(np.searchsorted(shorter, _parents(nodes, d)), weighted, len(shorter))
            ratio, weighted = weigh(zeros, ones, longer)
        nodes = shorter
        levels[d] = (nodes, zeros, ones, ratio)
    return levels, weighted


def parents_of(level: Level, weighted: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sums of a level's counts and weighted logs for the contexts cut to ``depth`` bytes."""
    nodes, place = np.unique(_parents(level[0], depth), return_inverse=True)
    return (nodes, *(np.bincount(place, x, len(nodes)) for x in (level[1], level[2], weighted)))


def log10_probability(gram: np.ndarray, levels: dict[int, Level]) -> np.ndarray:
    """Log probability of each gram's byte after its context.

    A context never seen has no say: the mixture starts at the longest seen one.
    """
    chance = np.full((len(gram), 8), np.nan)
    bits = BITS[gram & 255]
    for d in sorted(levels, reverse=True):
        nodes, zeros, ones, ratio = levels[d]
        if not len(nodes):
            continue
        keys = _keys(gram, d)
        place = np.minimum(np.searchsorted(nodes, keys), len(nodes) - 1)
        own = (np.where(bits, ones[place], zeros[place]) + 0.5) / (zeros[place] + ones[place] + 1)
        weight = 1 / (1 + np.exp(-np.clip(ratio[place], -700, 700)))
        mixed = np.where(np.isnan(chance), own, weight * own + (1 - weight) * chance)
        chance = np.where(nodes[place] == keys, mixed, np.nan)
    return np.log10(np.where(np.isnan(chance), 0.5, chance)).sum(1)
