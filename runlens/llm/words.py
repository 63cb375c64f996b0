"""Words of whole texts as 64-bit hashes, a text at a time in numpy.

A word is a run of bytes other than space and the ASCII controls 9 to 13.
Its hash depends on its bytes alone, so equal words have equal hashes in every
task. Texts are UTF-8 bytes; a null text has no words.
"""

from __future__ import annotations

import functools
import hashlib

import numpy as np

# Bytes hashed at a time: the tables of powers are this long.
BLOCK = 1 << 18
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = x + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_VALUE = mix(np.arange(256, dtype=np.uint64))


@functools.cache
def powers(base: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64."""
    up = np.full(count, base, np.uint64)
    down = np.full(count, pow(base, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def _block_hashes(data: np.ndarray, gap: np.ndarray) -> np.ndarray:
    edges = np.flatnonzero(np.diff(np.concatenate(([True], gap, [True]))))
    starts, ends = edges[::2], edges[1::2]
    up, down = powers(0x5851F42D4C957F2D, BLOCK + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUE[data] * up[:len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def word_hashes(text: bytes | None, lower: bool = False) -> np.ndarray:
    """One hash per word of ``text``; ``lower`` folds A-Z first."""
    data = np.frombuffer(text or b"", np.uint8)
    if lower:
        data = _LOWER[data]
    gap, parts, at = _SPACE[data], [], 0
    while at < len(data):
        end = min(at + BLOCK, len(data))
        if end < len(data) and not gap[end]:
            spaces = np.flatnonzero(gap[at:end])
            if len(spaces):
                end = at + int(spaces[-1])
            else:  # a word longer than a block
                rest = np.flatnonzero(gap[end:])
                end = end + int(rest[0]) if len(rest) else len(data)
                digest = hashlib.blake2b(data[at:end].tobytes(), digest_size=8).digest()
                parts.append(np.frombuffer(digest, np.uint64))
                at = end
                continue
        parts.append(_block_hashes(data[at:end], gap[at:end]))
        at = end if end > at else at + 1
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash for each run of ``n`` consecutive items; none if there are fewer."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    base = np.uint64(0xD6E8FEB86659FD93)
    out = hashes[:count].copy()
    for k in range(1, n):
        out *= base
        out += hashes[k:k + count]
    return mix(out)
