"""Minimal perfect hashes over byte keys, built shard by shard and looked up together.

A shard gives each of its n keys its own slot from 0 to n - 1.  Keys are thrown
at a row of bits; those that land alone set their bit, the others go on to the
next, smaller row.  A key's slot is the number of bits set before its own.  The
keys are stored in slot order, so that a lookup of any other key is noticed.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

SEED = 42
BITS_A_KEY = 2
STEP, MULTIPLIER = 0x9E3779B97F4A7C15, np.uint64(0xBF58476D1CE4E5B9)


def key_hashes(keys: list[bytes], seed: int = SEED) -> np.ndarray:
    return np.array([xxh64_intdigest(k, seed) for k in keys], np.uint64)


def landing(hashes: np.ndarray, level: int, size: np.ndarray | int) -> np.ndarray:
    """Where hashes land in a row of size bits; rows of different levels are independent."""
    x = hashes + np.uint64((level + 1) * STEP % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * MULTIPLIER
    return ((x ^ (x >> np.uint64(31))) % np.asarray(size, np.uint64)).astype(np.int64)


@dataclass
class Shard:
    """One shard: its number, the seed that tells its keys apart, its rows' sizes in bits, the bits, and keys in slot order."""

    number: int
    seed: int
    sizes: list[int]
    words: bytes
    keys: bytes
    lengths: bytes


def build_shard(number: int, keys: list[bytes]) -> tuple[Shard, np.ndarray]:
    """The perfect hash of different keys, and the keys' positions in slot order."""
    for seed in count(SEED):
        hashes = key_hashes(keys, seed)
        if len(np.unique(hashes)) == len(keys):
            break
    left, sizes, rows, order = np.arange(len(keys)), [], [], []
    while len(left):
        size = -(-BITS_A_KEY * len(left) // 64) * 64
        at = landing(hashes[left], len(sizes), size)
        alone = np.bincount(at, minlength=size) == 1
        placed = alone[at]
        order.append(left[placed][np.argsort(at[placed])])
        rows.append(np.packbits(alone, bitorder="little"))
        sizes.append(size)
        left = left[~placed]
    order = np.concatenate(order)
    stored = [keys[i] for i in order]
    return Shard(number, seed, sizes, np.concatenate(rows).tobytes(), b"".join(stored),
                 np.array([len(k) for k in stored], np.int32).tobytes()), order


class PerfectSlots:
    """Lookup over some of the shards that keys were dealt into by their hash, as a signed number, modulo the number of shards."""

    def __init__(self, shards: list[Shard], dealt: int):
        self.numbers = np.array([s.number for s in shards])
        self.place = np.full(dealt, -1)
        self.place[self.numbers] = np.arange(len(shards))
        self.reseeded = [(i, s.seed) for i, s in enumerate(shards) if s.seed != SEED]
        words = np.frombuffer(b"".join(s.words for s in shards) + bytes(8), "<u8")  # the last word stands for rows a shard lacks
        self.words, self.before = words, np.cumsum(np.bitwise_count(words), dtype=np.int64) - np.bitwise_count(words)
        levels = max(len(s.sizes) for s in shards)
        self.sizes, self.starts, at = np.ones((levels, len(shards)), np.int64), np.full((levels, len(shards)), len(words) * 64 - 64), 0
        for i, s in enumerate(shards):
            for level, size in enumerate(s.sizes):
                self.sizes[level, i], self.starts[level, i] = size, at
                at += size
        lengths = np.frombuffer(b"".join(s.lengths for s in shards), np.int32)
        self.first = np.cumsum([0, *(len(s.lengths) // 4 for s in shards)])[:-1]
        ends = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
        self.keys = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(ends), pa.py_buffer(b"".join(s.keys for s in shards))])

    def find(self, keys: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Positions of the keys that a shard here stores, with their shard's number and their slot in it."""
        hashes = key_hashes(keys)
        shard = self.place[hashes.view(np.int64) % len(self.place)]
        for i, seed in self.reseeded:
            again = np.flatnonzero(shard == i)
            hashes[again] = key_hashes([keys[j] for j in again], seed)
        left, slots = np.flatnonzero(shard >= 0), np.full(len(keys), -1)
        for level, (sizes, starts) in enumerate(zip(self.sizes, self.starts)):
            bit = starts[shard[left]] + landing(hashes[left], level, sizes[shard[left]])
            word, inside = self.words[bit >> 6], (bit & 63).astype(np.uint64)
            here = (word >> inside) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << inside) - np.uint64(1)))
            slots[left[here]] = (self.before[bit >> 6] + below)[here]
            left = left[~here]
        maybe = np.flatnonzero(slots >= 0)
        same = pc.equal(self.keys.take(pa.array(slots[maybe])), pa.array([keys[i] for i in maybe], pa.large_binary()))
        known = maybe[same.to_numpy(zero_copy_only=False).astype(bool)]
        return known, self.numbers[shard[known]], slots[known] - self.first[shard[known]]
