"""Hashes of words and word runs, computed for a whole text at once.

Words are runs of anything but ASCII white space, as UTF-8 bytes.  Hashes have
64 bits and depend on nothing but the words, so they agree between machines.
"""

from __future__ import annotations

import numpy as np

U64 = np.uint64
SPACE = np.zeros(256, bool)
SPACE[[0x20, 9, 10, 11, 12, 13]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    h = (h ^ (h >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> U64(27))) * U64(0x94D049BB133111EB)
    return h ^ (h >> U64(31))


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[U64(1)], np.full(n - 1, base, U64)]), dtype=U64)


BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
BYTE = mix(np.arange(1, 257, dtype=U64) * U64(BASE))
_tables = {"up": _powers(BASE, 1 << 16), "down": _powers(INVERSE, 1 << 16)}


def hash_words(data: bytes) -> np.ndarray:
    """One hash for each word of a text, in order."""
    n = len(data)
    if n >= len(_tables["up"]):
        size = 1 << n.bit_length()
        _tables.update(up=_powers(BASE, size), down=_powers(INVERSE, size))
    raw = np.frombuffer(data, np.uint8)
    space = np.concatenate([[True], SPACE[raw], [True]])
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.concatenate([[U64(0)], np.cumsum(BYTE[raw] * _tables["up"][:n], dtype=U64)])
    return mix((sums[ends] - sums[starts]) * _tables["down"][starts])


def hash_runs(words: np.ndarray, length: int) -> np.ndarray:
    """One hash for each run of ``length`` words; doubling keeps it to few steps."""
    done, out, power, width = 0, None, words, 1
    while True:
        if length & width:
            if out is None:
                out = power
            else:
                n = len(power) - done
                out = mix(out[:max(n, 0)] * U64(BASE) + power[done:])
            done += width
        width *= 2
        if width > length:
            return out[:max(len(words) - length + 1, 0)]
        half = width // 2
        power = mix(power[:max(len(power) - half, 0)] * U64(BASE) + power[half:] + U64(width))
