"""Vectorised hashes of a text's words."""

from __future__ import annotations

import numpy as np

_BYTES = np.random.default_rng(20240229).integers(0, 2 ** 64, 256, np.uint64)
POWER = np.uint64(0x9E3779B97F4A7C17)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: bytes) -> np.ndarray:
    """One 64-bit hash per word; words are what stands between ASCII white space."""
    raw = np.frombuffer(text.strip(), np.uint8)
    if not len(raw):
        return np.empty(0, np.uint64)
    space = (raw == 32) | ((raw >= 9) & (raw <= 13))
    starts = np.flatnonzero(~space & np.concatenate(([True], space[:-1])))
    place = np.arange(len(raw)) - np.repeat(starts, np.diff(np.append(starts, len(raw))))
    powers = np.multiply.accumulate(np.full(int(place.max()) + 1, POWER, np.uint64))
    return mix(np.add.reduceat(np.where(space, np.uint64(0), _BYTES[raw] * powers[place]), starts))
