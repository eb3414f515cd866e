"""Hashes of many stretches of one text at once."""

from __future__ import annotations

import numpy as np

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)

_known_powers: dict[int, np.ndarray] = {}


def stretch_hashes(text: str, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of text[start:end]; equal stretches have equal hashes.

    Prefix sums of code * m^place give each stretch's polynomial hash in a few
    array operations.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype("u8") + np.uint64(1)
    prefix = np.r_[np.uint64(0), np.cumsum(codes * _powers(_MULTIPLIER, len(codes)))]
    return mix((prefix[ends] - prefix[starts]) * _powers(_INVERSE, len(codes) + 1)[starts])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    known = _known_powers.get(base)
    if known is None or len(known) < count:
        factors = np.full(max(count, 1 << 16), base, "u8")
        factors[0] = 1
        known = _known_powers[base] = np.cumprod(factors)
    return known[:count]
