"""Word shingles of many texts at once, hashed in numpy."""

from __future__ import annotations

import numpy as np

#: What separates words when passages are looked up: ASCII other than letters and digits. A-Z is lower-cased.
FOLDED = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))

_rng = np.random.default_rng(20)
_BYTE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_TABLE = np.frombuffer(FOLDED, np.uint8)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every other."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def word_list(text: bytes) -> list[bytes]:
    return text.translate(FOLDED).split()


def shingle_hashes(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and the text each belongs to.

    ``data`` holds the texts' bytes one after the other, cut at ``offsets``.
    Equal runs of words get equal hashes in any text.
    """
    folded = _TABLE[data]
    solid = folded != 32
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    cuts = offsets[1:-1]
    cuts = cuts[cuts < len(data)]
    begins[cuts] = solid[cuts]
    starts = np.flatnonzero(begins)
    if len(starts) < size:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    place = np.arange(len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data)))) if starts[0] == 0 else \
        np.concatenate([np.zeros(starts[0], np.int64),
                        np.arange(starts[0], len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))])
    powers = np.cumprod(np.full(int(place.max()) + 1, _BASE))
    words = mix(np.add.reduceat(np.where(solid, _BYTE[folded] * powers[place], np.uint64(0)), starts))
    owner = np.searchsorted(offsets, starts, side="right") - 1
    n = len(words) - size + 1
    hashes = np.zeros(n, np.uint64)
    for k in range(size):
        hashes = hashes * _BASE + words[k:k + n]
    whole = owner[:n] == owner[size - 1:]
    return mix(hashes[whole]), owner[:n][whole]
