"""A minimal perfect hash over 64-bit keys, built and probed with whole arrays."""

from __future__ import annotations

import numpy as np

#: Bits for each key on a level; more bits need fewer levels.
_SPREAD = 2


def _mixed(keys: np.ndarray, level: int) -> np.ndarray:
    """Another hash of the keys for each level."""
    x = keys ^ np.uint64((level * 0x9E3779B97F4A7C15) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Gives each of ``n`` distinct keys its own number from 0 to ``n - 1``.

    On each level the keys left are hashed into a bit array; keys that are
    alone on their bit are placed there and the rest go on to the next level.
    A key's number is the count of set bits before its own.  Keys that were
    not in the set get some number, or -1, so callers compare a fingerprint.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        placed = 0
        while keys.size:
            words = keys.size * _SPREAD // 64 + 1
            at = _mixed(keys, len(self.levels)) % np.uint64(words * 64)
            order = np.argsort(at)
            ordered = at[order]
            fresh = np.concatenate(([True], ordered[1:] != ordered[:-1], [True]))
            alone = fresh[1:] & fresh[:-1]
            bits = np.zeros(words * 64, dtype=np.uint8)
            bits[ordered[alone]] = 1
            packed = np.packbits(bits, bitorder="little").view("<u8")
            before = placed + np.concatenate(([0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)[:-1]))
            self.levels.append((packed, before))
            placed += int(alone.sum())
            keys = keys[order[~alone]]
        self.size = placed

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        out = np.full(keys.size, -1, dtype=np.int64)
        open_ = np.arange(keys.size)
        for level, (packed, before) in enumerate(self.levels):
            at = _mixed(keys[open_], level) % np.uint64(packed.size * 64)
            word, bit = (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
            there = (packed[word] >> bit) & np.uint64(1) == 1
            below = packed[word[there]] & ((np.uint64(1) << bit[there]) - np.uint64(1))
            out[open_[there]] = before[word[there]] + np.bitwise_count(below)
            open_ = open_[~there]
            if not open_.size:
                break
        return out
