"""Hashed word shingles of texts, in numpy."""

from __future__ import annotations

import numpy as np

from selftrace.llm.common import ASCII_LOWER, WHITE_SPACE

SHINGLE_WORDS = 5

_random = np.random.default_rng(20240607)
_LETTERS = _random.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_IS_SPACE = np.isin(np.arange(256), list(WHITE_SPACE))
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base``, from 1 on."""
    steps = np.full(n, base, dtype=np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


class _Powers:
    """Powers of the base and of its inverse, as many as the longest text so far needs."""

    up = down = np.ones(1, dtype=np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            cls.up, cls.down = _powers(_BASE, 2 * n), _powers(_INVERSE, 2 * n)
        return cls.up[:n], cls.down[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(32))


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash for each word of a text, A-Z lower-cased."""
    raw = (text or "").encode("utf-8", "replace").translate(ASCII_LOWER)
    data = np.frombuffer(raw, dtype=np.uint8)
    space = np.concatenate([[True], _IS_SPACE[data], [True]])
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = _Powers.upto(len(data) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_LETTERS[data] * up[:-1])])
    return mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def shingle_sequence(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """A hash for each run of ``size`` words; fewer words make one shingle, no words none."""
    n = len(words)
    if not n:
        return words
    size = min(size, n)
    total = np.zeros(n - size + 1, dtype=np.uint64)
    for k in range(size):
        total = total * _BASE + words[k : n - size + 1 + k]
    return mixed(total + np.uint64(size))


def shingle_set(text: str | None) -> np.ndarray:
    """The distinct shingles of a text, sorted."""
    shingles = np.sort(shingle_sequence(word_hashes(text)))
    return shingles[np.concatenate([[True], shingles[1:] != shingles[:-1]])] if len(shingles) else shingles
