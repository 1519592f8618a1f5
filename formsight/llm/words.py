"""64-bit hashes of the words and word n-grams of many texts at once."""

from __future__ import annotations

import numpy as np

_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
#: A random 64-bit number per byte; capital letters A-Z share that of their small letter.
_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_CODES[65:91] = _CODES[97:123]
_powers: dict[str, np.ndarray] = {}


def _power(name: str, base: np.uint64, n: int) -> np.ndarray:
    """base ** 0 to base ** (n - 1), modulo 2 ** 64; kept for the next call."""
    known = _powers.get(name)
    if known is None or len(known) < n:
        known = np.full(max(n, 1 << 20), base)
        known[0] = 1
        known = np.multiply.accumulate(known)
        if n <= 1 << 23:
            _powers[name] = known
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of the texts in order, and for each text the end of its words.

    Words are runs of bytes other than space and tab to carriage return; letters
    A-Z count as a-z. A word's hash is a polynomial in its bytes, read off one
    running sum over all texts.
    """
    row = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    inside = ~_SPACE[row]
    edge = np.diff(inside.astype(np.int8), prepend=np.int8(0), append=np.int8(0))
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    sums = np.zeros(len(row) + 1, np.uint64)
    np.cumsum(_CODES[row] * _power("up", _BASE, len(row)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _power("down", _INVERSE, len(row) + 1)[starts])
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    return hashes, np.searchsorted(starts, text_ends)


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words from each position on; the last ``n - 1`` positions have none."""
    size = max(len(words) - n + 1, 0)
    out = np.zeros(size, np.uint64)
    for i in range(n):
        out = out * _BASE + words[i:i + size]
    return mix(out)
