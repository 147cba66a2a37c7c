"""Minimal perfect hashing of 64-bit keys.

n distinct keys get the slots 0 to n - 1 without a table of keys.  Every key
that no other key meets at its place of a bit array keeps that place; the
others try again in the next, smaller array.  A key's slot is the number of
places taken before its own, about three bits per key in all.

Keys are dealt to shards first.  Each shard is built alone, and shards laid end
to end make one hash of all their keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from sluice.llm.hashing import mixed

ROOM = 2  # places per key of a level


def _place(keys: np.ndarray, level: int, size: int | np.ndarray) -> np.ndarray:
    seed = np.uint64(0x9E3779B97F4A7C15 * (level + 1) % 2**64)
    return (mixed(keys.view(np.uint64) ^ seed) % np.asarray(size, np.uint64)).astype(np.int64)


class Shard(NamedTuple):
    sizes: list[int]  # places of every level
    taken: np.ndarray  # which of them a key keeps, as packed bits


def build(keys: np.ndarray) -> Shard:
    """The hash of one shard's keys, which must be distinct."""
    sizes, taken = [], []
    while len(keys):
        size = ROOM * len(keys)
        at = _place(keys, len(sizes), size)
        alone = np.bincount(at, minlength=size) == 1
        sizes.append(size)
        taken.append(alone)
        keys = keys[~alone[at]]
    return Shard(sizes, np.packbits(np.concatenate(taken) if taken else np.zeros(0, bool)))


class PerfectHash:
    """The slots of the keys of several shards."""

    def __init__(self, shards: Sequence[Shard]):
        levels = max((len(s.sizes) for s in shards), default=0)
        self.size = np.ones((levels, len(shards)), np.int64)
        self.base = np.full((levels, len(shards)), -1)
        bits, at = [np.zeros(0, np.uint8)], 0
        for i, s in enumerate(shards):
            n = sum(s.sizes)
            self.size[: len(s.sizes), i] = s.sizes
            self.base[: len(s.sizes), i] = at + np.cumsum(s.sizes) - s.sizes
            bits.append(np.unpackbits(s.taken, count=n))
            at += n
        self.taken = np.concatenate(bits).astype(bool)
        self.before = np.cumsum(self.taken) - self.taken

    def slots(self, keys: np.ndarray, shard: np.ndarray) -> np.ndarray:
        """Each key's slot.  A key that the hash was not built for gets -1 or
        another key's slot, so callers compare it with the key they keep there."""
        out, left = np.full(len(keys), -1), np.arange(len(keys))
        for level, (size, base) in enumerate(zip(self.size, self.base)):
            left = left[base[shard[left]] >= 0]
            of = shard[left]
            at = base[of] + _place(keys[left], level, size[of])
            here = self.taken[at]
            out[left[here]] = self.before[at[here]]
            left = left[~here]
        return out
