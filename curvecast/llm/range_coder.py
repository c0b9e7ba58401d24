"""Context-mixing range coder for token ids, many blocks at a time.

A segment of ids is cut into blocks that are coded side by side, one numpy lane
each, and that share nothing but the segment's table of id frequencies.  Each
id is predicted by a mixture of three guesses: the id that last followed the
two ids before it (order 2), the id that last followed the one before it
(order 1), and the frequency table (order 0).  The weights of the first two
adapt, per block, to how often each of them was right.
Every block has its own checksum and can be decoded alone.

Layout, little-endian: magic, ids in the segment, ids in a block, size of the
frequency table, the table (zlib: ids, then frequencies, 32-bit each), then for
each block the number of 16-bit words and the crc32 of its ids, then the words.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAGIC = b"CMX1"
BLOCK = 2048
SLOTS = 1024  # remembered contexts of each order in a block
FREQ_BITS, WEIGHT_BITS = 20, 12
MOST_IDS = 1 << 26  # an id and its state share 32 bits
WORD, TOP, LEAST = np.uint64(16), np.uint64(1 << 48), np.uint64(1 << 44)


def weights() -> tuple[np.ndarray, np.ndarray]:
    """Order-2 and order-1 weights by how well proven both guesses are (order-2 state * 16 + order-1 state)."""
    trust = np.array([0, *(0.12 + 0.86 * n / (n + 2.5) for n in range(15))])  # state 0: no guess yet
    two, one = np.repeat(trust, 16), np.tile(trust, 16)
    scale = (1 << WEIGHT_BITS) - 8  # the frequency table always keeps a share
    return (two * scale).astype(np.int64), ((1 - two) * one * scale).astype(np.int64)


W2, W1 = weights()
BETTER = np.array([0, *range(2, 16), 15], np.int32)
WORSE = np.array([0, 0, 1, 1, 2, 2, 3, 3, 4, 4, 5, 5, 6, 6, 7, 7], np.int32)  # 0: the guess is replaced
CHANGE = np.concatenate([WORSE, BETTER]) - np.tile(np.arange(16, dtype=np.int32), 2)  # of a state, wrong guesses first
REPLACED = np.concatenate([WORSE == 0, BETTER == 0])


class Mixer:
    """Adaptive order-1 and order-2 guesses of a number of blocks, each block with its own memory.

    A guess is the id that followed its context last, with a state of 1 to 15
    that rises with every right guess and halves with every wrong one.
    """

    def __init__(self, lanes: int):
        self.last = self.before = np.zeros(lanes, np.int32)
        self.two, self.one = (np.zeros(lanes * SLOTS, np.int32) for _ in range(2))  # id << 4 | state
        self.base = np.arange(lanes) * SLOTS

    def guess(self, n: int):
        """For the first n blocks: the order-2 and order-1 guesses and their weights."""
        last, base = self.last[:n], self.base[:n]
        mixed = last * 40503
        self.at_one = base + ((mixed >> 5) & (SLOTS - 1))
        self.at_two = base + (((mixed ^ (self.before[:n] * 60493)) >> 7) & (SLOTS - 1))
        self.e2, self.e1 = self.two.take(self.at_two), self.one.take(self.at_one)
        self.s2, self.s1 = self.e2 & 15, self.e1 & 15
        both = (self.s2 << 4) + self.s1
        self.g2, self.g1 = self.e2 >> 4, self.e1 >> 4
        return self.g2, self.g1, W2.take(both), W1.take(both)

    def learn(self, ids: np.ndarray) -> None:
        fresh = (ids << 4) + 1
        for seen, at, entry, state, guess in ((self.two, self.at_two, self.e2, self.s2, self.g2), (self.one, self.at_one, self.e1, self.s1, self.g1)):
            state = state + ((guess == ids).view(np.int8) << 4)
            seen[at] = np.where(REPLACED.take(state), fresh, entry + CHANGE.take(state))
        self.before, self.last = self.last, ids


def frequencies(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids that occur and their shares of 2**FREQ_BITS, at least 1 each."""
    counts = np.bincount(ids)
    present = np.flatnonzero(counts)
    if len(present) >= 1 << (FREQ_BITS - 1):
        raise ValueError("too many different ids in a segment")
    share = 1 + counts[present] * ((1 << FREQ_BITS) - len(present)) // len(ids)
    share[np.argmax(share)] += (1 << FREQ_BITS) - share.sum()
    return present, share


def step_size(w0: np.ndarray, w1: np.ndarray, w2: np.ndarray, kind: np.ndarray, start: np.ndarray, share: np.ndarray):
    """Start and size, of 2**32, of the interval of an id: kind 2 and 1 for a right guess, 0 for the table."""
    w1, w2, one, two = w1 << FREQ_BITS, w2 << FREQ_BITS, kind == 1, kind == 2
    low, size = w1 + w2 + w0 * start, w0 * share
    for part, at_one, at_two in ((low, w2, 0), (size, w1, w2)):
        np.copyto(part, at_one, where=one)
        np.copyto(part, at_two, where=two)
    return low.view(np.uint64), size.view(np.uint64)


def settle(low: np.ndarray, width: np.ndarray) -> np.ndarray:
    """Which blocks must pass on their top word; where a range still straddles it, the range is cut."""
    go = np.flatnonzero(width < LEAST)
    if len(go):
        l, w = low[go], width[go]
        width[go] = np.where((l ^ (l + w)) < TOP, w, (np.uint64(0) - l) & (LEAST - np.uint64(1)))
    return go


def lanes_of(count: int, block: int) -> tuple[int, int]:
    """Number of blocks and the length of the last one."""
    lanes = -(-count // block)
    return lanes, count - (lanes - 1) * block


def encode(ids: np.ndarray, block: int = BLOCK) -> bytes:
    """Code a segment of ids (any number, none included)."""
    ids = np.asarray(ids, np.int64)
    if len(ids) and ids.max() >= MOST_IDS:
        raise ValueError(f"ids must be below {MOST_IDS}")
    if not len(ids):
        return struct.pack("<4sQII", MAGIC, 0, block, 0)
    present, share = frequencies(ids)
    place = np.zeros(int(present[-1]) + 1, np.int64)
    place[present] = np.arange(len(present))
    start = np.cumsum(share) - share
    lanes, rest = lanes_of(len(ids), block)
    grid = np.zeros(lanes * block, np.int32)
    grid[:len(ids)] = ids
    grid = np.ascontiguousarray(grid.reshape(lanes, block).T)
    low, width = np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64)
    out, used, mixer = np.zeros((lanes, 2 * block + 8), np.uint16), np.zeros(lanes, np.int64), Mixer(lanes)
    for t in range(block if lanes > 1 else rest):
        n = lanes if t < rest else lanes - 1
        now = grid[t, :n]
        two, one, w2, w1 = mixer.guess(n)
        kind = np.where((two == now) & (w2 > 0), 2, ((one == now) & (w1 > 0)).astype(np.int64))
        at = place.take(now)
        begin, size = step_size((1 << WEIGHT_BITS) - w1 - w2, w1, w2, kind, start.take(at), share.take(at))
        l, w = low[:n], width[:n]
        unit = w >> np.uint64(32)
        l += unit * begin
        w[:] = unit * size
        while len(go := settle(l, w)):
            out[go, used[go]] = l[go] >> np.uint64(48)
            used[go] += 1
            l[go] <<= WORD
            w[go] <<= WORD
        mixer.learn(now)
    for shift in (48, 32, 16, 0):
        out[np.arange(lanes), used] = (low >> np.uint64(shift)) & np.uint64(0xFFFF)
        used += 1
    raw = ids.astype("<u4")
    sums = [zlib.crc32(raw[i:i + block].tobytes()) for i in range(0, len(ids), block)]
    table = zlib.compress(np.concatenate([present, share]).astype("<u4").tobytes(), 1)
    return b"".join([struct.pack("<4sQII", MAGIC, len(ids), block, len(table)), table,
                     np.array([used, sums]).T.astype("<u4").tobytes(),
                     *(out[i, :used[i]].astype("<u2").tobytes() for i in range(lanes))])


def decode(coded: bytes) -> np.ndarray:
    """The ids of a coded segment; raises ValueError if a block does not match its checksum."""
    magic, count, block, table_size = struct.unpack_from("<4sQII", coded)
    if magic != MAGIC:
        raise ValueError("not a coded segment")
    if not count:
        return np.zeros(0, np.uint32)
    at = struct.calcsize("<4sQII")
    present, share = np.frombuffer(zlib.decompress(coded[at:at + table_size]), "<u4").astype(np.int64).reshape(2, -1)
    start, present = np.cumsum(share) - share, present.astype(np.int32)
    slot = np.repeat(np.arange(len(present), dtype=np.int32), share)
    lanes, rest = lanes_of(count, block)
    at += table_size
    used, sums = np.frombuffer(coded, "<u4", 2 * lanes, at).astype(np.int64).reshape(-1, 2).T
    words = np.frombuffer(coded, "<u2", offset=at + 8 * lanes)
    words = np.concatenate([words, np.zeros(8, "<u2")]).astype(np.uint64)
    first = np.cumsum(used) - used
    last = first + used
    code, low, width = np.zeros(lanes, np.uint64), np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64)
    read = first.copy()
    for _ in range(4):
        code = (code << WORD) | words[read]
        read += 1
    grid, mixer = np.zeros((block, lanes), np.uint32), Mixer(lanes)
    for t in range(block if lanes > 1 else rest):
        n = lanes if t < rest else lanes - 1
        two, one, w2, w1 = mixer.guess(n)
        w0 = (1 << WEIGHT_BITS) - w1 - w2
        l, w, c = low[:n], width[:n], code[:n]
        unit = w >> np.uint64(32)
        value = np.minimum((c - l) // unit, np.uint64(2**32 - 1)).astype(np.int64)
        kind = np.where(value < w2 << FREQ_BITS, 2, (value < (w1 + w2) << FREQ_BITS).astype(np.int64))
        row = slot.take((value - ((w1 + w2) << FREQ_BITS)) // w0, mode="clip")
        now = np.where(kind == 2, two, np.where(kind == 1, one, present.take(row)))
        begin, size = step_size(w0, w1, w2, kind, start.take(row), share.take(row))
        l += unit * begin
        w[:] = unit * size
        while len(go := settle(l, w)):
            c[go] = (c[go] << WORD) | words[np.minimum(read[go], last[go])]
            read[go] += 1
            l[go] <<= WORD
            w[go] <<= WORD
        grid[t, :n] = now
        mixer.learn(now)
    ids = np.ascontiguousarray(grid.T).reshape(-1)[:count]
    for i in range(lanes):
        if zlib.crc32(ids[i * block:(i + 1) * block].astype("<u4").tobytes()) != sums[i]:
            raise ValueError(f"block {i} does not match its checksum")
    return ids
