"""64-bit hashes of words and of word n-grams, computed on whole byte arrays with numpy.

A word's hash is a polynomial over its UTF-8 bytes modulo 2**64, read off a
running sum, then mixed; equal words give equal hashes wherever they stand.
Two different words or n-grams share a hash with a probability near 2**-64.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

#: Bytes handled at a time; long texts are cut at separators, so memory stays bounded.
BLOCK = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))

#: Byte tables: A-Z to a-z, and the separators space and 0x09 to 0x0D.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACES = np.zeros(256, dtype=bool)
SPACES[[32, 9, 10, 11, 12, 13]] = True


@lru_cache(maxsize=8)
def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    size = max(BLOCK * 2, 1 << (n - 1).bit_length())
    return _powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size)


def _blocks(raw: np.ndarray, separators: np.ndarray):
    at = 0
    while len(raw) - at > BLOCK * 2:
        cut = at + BLOCK
        while not separators[raw[cut:cut + BLOCK]].any() and cut + BLOCK < len(raw):
            cut += BLOCK
        gap = np.flatnonzero(separators[raw[cut:cut + BLOCK]])
        if len(gap) == 0:
            break
        yield at, raw[at:cut + gap[0]]
        at = cut + int(gap[0])
    yield at, raw[at:]


def words(text: str, separators: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, first byte, end byte) of each word of ``text``, A-Z lower-cased."""
    raw = LOWER[np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)]
    hashes, starts, ends = [], [], []
    for at, block in _blocks(raw, separators):
        gap = np.ones(len(block) + 2, dtype=np.int8)
        gap[1:-1] = separators[block]
        edges = np.flatnonzero(np.diff(gap))
        first, end = edges[::2], edges[1::2]
        power, inverse = _power_tables(len(block) + 1)
        total = np.zeros(len(block) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[block] * power[:len(block)], dtype=np.uint64, out=total[1:])
        hashes.append(mix((total[end] - total[first]) * inverse[first]))
        starts.append(first + at)
        ends.append(end + at)
    return np.concatenate(hashes), np.concatenate(starts), np.concatenate(ends)


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` consecutive words; of all words as one run when there are fewer."""
    n = min(n, len(hashes))
    if n == 0:
        return hashes
    last = len(hashes) - n + 1
    out = hashes[:last]
    for k in range(1, n):
        out = mix(out * _STEP + hashes[k:last + k])
    return out


def shingle_set(text: str | None, n: int) -> np.ndarray:
    """Sorted distinct n-gram hashes of ``text``; empty without words or text."""
    return np.unique(ngrams(words(text)[0], n)) if text else np.empty(0, dtype=np.uint64)
