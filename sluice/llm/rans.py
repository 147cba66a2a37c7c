"""Static range coding of token ids in interleaved lanes (rANS).

A block's tokens are dealt to LANES coders in turn, so that numpy moves all
lanes one token at a time.  All blocks share one table of frequencies that sum
to 2**SCALE_BITS.  A block keeps the state of every lane at regular steps;
decoding can begin at any of these checkpoints, and each section between two
has its own checksum.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

LANES = 1024
SCALE_BITS = 18
SECTION_STEPS = 256  # a checkpoint after so many tokens of every lane
_LOW = np.uint64(1 << 31)
_HEAD = struct.Struct("<4sQI")  # format, tokens, sections
_SECTION = struct.Struct("<III")  # words, checksum of the words, checksum of the ids


def scaled(counts: np.ndarray) -> np.ndarray:
    """Frequencies that sum to 2**SCALE_BITS in proportion to counts, at least
    1 for every id that occurs."""
    total = 1 << SCALE_BITS
    used = np.flatnonzero(counts)
    if len(used) > total // 2:
        raise ValueError(f"at most {total // 2} distinct ids can share a table")
    freqs = np.zeros(len(counts), np.int64)
    if not len(used):
        return freqs
    share = counts[used] / counts[used].sum() * (total - len(used))
    freqs[used] = 1 + share.astype(np.int64)
    freqs[used[np.argmax(counts[used])]] += total - freqs.sum()
    return freqs


class Coder:
    """Encode and decode blocks with one table of scaled frequencies."""

    def __init__(self, freqs: np.ndarray):
        self.freqs = freqs.astype(np.uint64)
        starts = np.cumsum(freqs) - freqs
        self.starts = starts.astype(np.uint64)
        self.id_at = np.repeat(np.arange(len(freqs), dtype=np.uint32), freqs)
        self.rest_at = (np.arange(len(self.id_at)) - starts[self.id_at]).astype(np.uint64)

    def encode(self, ids: np.ndarray) -> bytes:
        per_section = LANES * SECTION_STEPS
        sections = [self._section(ids[a : a + per_section]) for a in range(0, len(ids), per_section)]
        return b"".join([_HEAD.pack(b"rns1", len(ids), len(sections)), *(h for h, _ in sections), *(d for _, d in sections)])

    def _section(self, ids: np.ndarray) -> tuple[bytes, bytes]:
        steps = -(-len(ids) // LANES)
        state = np.full(LANES, _LOW, np.uint64)
        freq, start = self.freqs[ids], self.starts[ids]
        bits, low32 = np.uint64(SCALE_BITS), np.uint64(0xFFFFFFFF)
        room = np.uint64(63 - SCALE_BITS)
        words = []
        for step in range(steps - 1, -1, -1):
            f, c = freq[step * LANES : (step + 1) * LANES], start[step * LANES : (step + 1) * LANES]
            x = state[: len(f)]
            full = x >= f << room
            words.append((x[full] & low32).astype("<u4"))
            x = np.where(full, x >> np.uint64(32), x)
            whole = x // f
            state[: len(f)] = (whole << bits) + (x - whole * f) + c
        data = np.concatenate([np.zeros(0, "<u4"), *reversed(words)]).tobytes()
        data = state.astype("<u8").tobytes() + data
        return _SECTION.pack(len(data) // 4, zlib.crc32(data), zlib.crc32(ids.astype("<u4").tobytes())), data

    def sections(self, block: bytes) -> list[tuple[int, int, int, int, int]]:
        """Where each section lies: first byte, bytes, tokens, and the
        checksums of its bytes and ids."""
        kind, tokens, n = _HEAD.unpack_from(block)
        if kind != b"rns1":
            raise ValueError("not a block of coded ids")
        at, out = _HEAD.size + n * _SECTION.size, []
        for k in range(n):
            words, data_sum, ids_sum = _SECTION.unpack_from(block, _HEAD.size + k * _SECTION.size)
            out.append((at, 4 * words, min(LANES * SECTION_STEPS, tokens - k * LANES * SECTION_STEPS), data_sum, ids_sum))
            at += 4 * words
        return out

    def decode_section(self, block: bytes, section: tuple[int, int, int, int, int]) -> np.ndarray:
        at, size, tokens, data_sum, ids_sum = section
        data = memoryview(block)[at : at + size]
        if zlib.crc32(data) != data_sum:
            raise ValueError("a section of coded ids is damaged")
        state = np.frombuffer(data, "<u8", LANES).copy()
        words = np.frombuffer(data, "<u4", offset=8 * LANES).astype(np.uint64)
        ids, used = np.empty(tokens, np.uint32), 0
        bits, mask = np.uint64(SCALE_BITS), np.uint64((1 << SCALE_BITS) - 1)
        for a in range(0, tokens, LANES):
            x = state[: min(LANES, tokens - a)]
            slot = (x & mask).astype(np.int64)
            ids[a : a + len(x)] = found = self.id_at[slot]
            x = self.freqs[found] * (x >> bits) + self.rest_at[slot]
            short = np.flatnonzero(x < _LOW)
            x[short] = x[short] << np.uint64(32) | words[used : used + len(short)]
            used += len(short)
            state[: len(x)] = x
        if zlib.crc32(ids.astype("<u4").tobytes()) != ids_sum:
            raise ValueError("decoded ids differ from the encoded ones")
        return ids

    def decode(self, block: bytes) -> np.ndarray:
        return np.concatenate([np.zeros(0, np.uint32), *(self.decode_section(block, s) for s in self.sections(block))])
