"""Rolling 64-bit hashes of words and word n-grams over many texts at once, in numpy."""

from __future__ import annotations

import numpy as np

from threadscope.llm.texts import BLANK

# Rolling hashes are sums of byte values times powers of an odd base, modulo 2^64.
BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(BASE, -1, 1 << 64)
_NGRAM_BASE = np.uint64(0xD6E8FEB86659FD93)
_BYTE_VALUE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

# A-Z to lower case, other bytes as they are.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32

_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(n, base, dtype=np.uint64)
        if n:
            have[0] = 1
        have = _powers[base] = np.multiply.accumulate(have)
    return have[:n]


def find_words(buf: np.ndarray, at: np.ndarray, blank: np.ndarray = BLANK) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every word; `at` holds the texts' offsets into buf, `blank` the bytes between words."""
    word = ~blank[buf]
    first = word.copy()
    first[1:] &= ~word[:-1]
    inner = at[:-1][at[:-1] < at[1:]]
    first[inner] = word[inner]
    last = word.copy()
    last[:-1] &= first[1:] | ~word[1:]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(at, starts, "right") - 1


def hash_sums(buf: np.ndarray) -> np.ndarray:
    """Running sums from which the hash of any span follows."""
    sums = np.zeros(len(buf) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUE[buf] * _powers_of(BASE, len(buf)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each byte span, the same wherever the span lies."""
    return (sums[ends] - sums[starts]) * _powers_of(_BASE_INVERSE, len(sums))[starts]


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Rolling hash of every run of n words, by doubling the run length."""
    total, length, run, size = None, 0, words, 1
    while n:
        if n & 1:
            if total is None:
                total, length = run, size
            else:
                reach = len(words) - length - size + 1
                total = total[:reach] + run[length: length + reach] * _NGRAM_BASE ** np.uint64(length)
                length += size
        n >>= 1
        if n:
            reach = max(0, len(run) - size)
            run = run[:reach] + run[size: size + reach] * _NGRAM_BASE ** np.uint64(size)
            size *= 2
    return total
