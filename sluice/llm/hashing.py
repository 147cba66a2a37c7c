"""Words of many texts at once, as 64-bit hashes computed with numpy."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
# bytes that are neither ASCII letters or digits nor part of another character
NOT_ALPHANUMERIC = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])

_LETTERS = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_LETTERS[ord("A") : ord("Z") + 1] = _LETTERS[ord("a") : ord("z") + 1]  # case of A-Z does not matter
_BASE = 0x9E3779B97F4A7C15
_BLOCK = 1 << 12


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 to base**(n-1) modulo 2**64."""
    one = np.ones(1, np.uint64)
    small = np.cumprod(np.append(one, np.full(_BLOCK - 1, base, np.uint64)), dtype=np.uint64)
    step = pow(base, _BLOCK, 1 << 64)
    large = np.cumprod(np.append(one, np.full(max(0, -(-n // _BLOCK) - 1), step, np.uint64)), dtype=np.uint64)
    return (large[:, None] * small[None, :]).ravel()[:n]


class Words(NamedTuple):
    raw: np.ndarray  # bytes of all texts
    start: np.ndarray  # first byte of each word
    end: np.ndarray  # the byte after it
    hash: np.ndarray
    border: np.ndarray  # words before each text, and their number at the end


def hashed_words(texts: pa.StringArray, breaks: np.ndarray) -> Words:
    """The words between ``breaks``, a mask over bytes, with A-Z read as a-z."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    inner = ~breaks[raw]
    first, last = inner.copy(), inner.copy()
    first[1:] &= ~inner[:-1]
    last[:-1] &= ~inner[1:]
    edges = offsets[(offsets > 0) & (offsets < len(raw))]  # a text's end also ends its last word
    first[edges] = inner[edges]
    last[edges - 1] = inner[edges - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    # a word's hash is the sum of letter * base**position, taken from a running sum and shifted to position 0
    running = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_LETTERS[raw] * _powers(_BASE, len(raw)), out=running[1:])
    back = _powers(pow(_BASE, -1, 1 << 64), len(raw))[start]
    return Words(raw, start, end, mixed((running[end] - running[start]) * back), np.searchsorted(start, offsets))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for every run of ``size`` neighbouring words."""
    n = max(0, len(hashes) - size + 1)
    out = np.full(n, size, np.uint64)
    for k in range(size):
        out = (out ^ hashes[k : k + n]) * np.uint64(0xD6E8FEB86659FD93)
        out ^= out >> np.uint64(32)
    return mixed(out)
