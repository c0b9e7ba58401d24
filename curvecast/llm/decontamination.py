"""Find benchmark passages in documents by spaced seeds, which survive replaced words.

A word is a run without white space, lower-cased, reduced to letters and digits.
Each mask fixes which of the words in a short window must agree; the hashes of
the benchmark's windows are looked up for every window of every document.
Around a hit, both texts are aligned and the stretch with the most agreement is
measured, so a hit counts only if a long enough stretch agrees closely enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 1: the word must agree, 0: it may differ.
MASKS = ("11111", "1101101", "11001011", "101100011", "1110000011")
MIN_WORDS = 13
MIN_SAME = 0.8
OVERLAPS = "array<struct<item_id: {}, start_word: int, words: int, same_words: int>>"


def plain(word: str) -> str:
    return (word if word.isalnum() else "".join(filter(str.isalnum, word))).lower()


class WordNumbers(dict):
    """Number of each raw word in a vocabulary: 0 if unknown, -1 if nothing is left of it; a bounded memory."""

    def __init__(self, vocabulary: dict[str, int], limit: int = 300_000):
        super().__init__()
        self.vocabulary, self.limit = vocabulary, limit

    def __missing__(self, raw: str) -> int:
        word = plain(raw)
        number = self.vocabulary.get(word, 0) if word else -1
        if len(raw) <= 48:
            if len(self) >= self.limit:
                self.clear()
            self[raw] = number
        return number


def window_hashes(numbers: np.ndarray, known: np.ndarray, mask: str) -> tuple[np.ndarray, np.ndarray]:
    """Places of the windows whose fixed words are all known, and the hashes of those words."""
    n = len(numbers) - len(mask) + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    fixed = [i for i, bit in enumerate(mask) if bit == "1"]
    whole = known[fixed[0]:fixed[0] + n].copy()
    for i in fixed[1:]:
        whole &= known[i:i + n]
    at = np.flatnonzero(whole)
    hashed = np.full(len(at), len(mask), np.uint64)
    for i in fixed:
        hashed = (hashed ^ numbers[at + i].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        hashed ^= hashed >> np.uint64(29)
    return at, hashed


@dataclass
class SeedIndex:
    """The windows of one block of benchmark items, by ascending hash."""

    item_ids: list
    items: list[np.ndarray]
    vocabulary: dict[str, int]
    masks: list[str]
    hashes: np.ndarray
    owners: np.ndarray  # item and place of each window
    bits: np.uint64  # how far a hash is shifted to give its place in leads
    leads: np.ndarray  # whether any hash starts with these bits, which rules out most windows at once

    @classmethod
    def build(cls, rows: list, masks: tuple[str, ...]) -> SeedIndex:
        vocabulary: dict[str, int] = {}
        texts = [[vocabulary.setdefault(w, len(vocabulary) + 1) for raw in (r.text or "").split() if (w := plain(raw))] for r in rows]
        kept = [(r.item_id, np.array(t, np.int64)) for r, t in zip(rows, texts) if t]
        # Items shorter than the shortest mask get a mask of their own length.
        shortest = min(map(len, masks))
        masks = [*masks, *("1" * n for n in sorted({len(t) for _, t in kept if len(t) < shortest}))]
        hashes, owners = [], []
        for i, (_, numbers) in enumerate(kept):
            for mask in masks:
                if len(mask) >= shortest or len(mask) == len(numbers):
                    at, found = window_hashes(numbers, numbers > 0, mask)
                    hashes.append(found)
                    owners.append(np.stack([np.full(len(found), i), at], 1))
        hashed = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
        order = np.argsort(hashed, kind="stable")
        bits = np.uint64(64 - max(16, (8 * len(hashed)).bit_length()))
        leads = np.zeros(1 << (64 - int(bits)), bool)
        leads[hashed >> bits] = True
        return cls([k for k, _ in kept], [t for _, t in kept], vocabulary, masks, hashed[order],
                   np.concatenate(owners)[order] if owners else np.zeros((0, 2), np.int64), bits, leads)

    def overlaps(self, texts: list[np.ndarray], min_words: int, min_same: float) -> list[list[tuple]]:
        """For each text, the best stretch shared with each item: (item_id, start_word, words, same_words)."""
        # The texts stand in one row, with unknown words between them that no window spans.
        gap = np.zeros(max(map(len, self.masks)), np.int64)
        starts = np.cumsum([0, *(len(t) + len(gap) for t in texts)])
        row = np.concatenate([part for t in texts for part in (t, gap)] or [gap])
        lines, known = set(), row > 0
        for mask in self.masks:
            at, hashed = window_hashes(row, known, mask)
            maybe = self.leads[hashed >> self.bits]
            at, hashed = at[maybe], hashed[maybe]
            left, right = (np.searchsorted(self.hashes, hashed, side) for side in ("left", "right"))
            text = np.searchsorted(starts, at, "right") - 1
            for i in np.flatnonzero(right > left):
                first = int(at[i] - starts[text[i]])
                lines.update((int(text[i]), int(item), first - int(place)) for item, place in self.owners[left[i]:right[i]])
        best: list[dict[int, tuple]] = [{} for _ in texts]
        for text, item, shift in sorted(lines):
            words, numbers, found = texts[text], self.items[item], best[text]
            a, b = max(0, -shift), min(len(numbers), len(words) - shift)
            same = words[shift + a:shift + b] == numbers[a:b]
            stretch = closest_stretch(same, min_same)
            if stretch and stretch[1] - stretch[0] >= min(min_words, len(numbers)) and (item not in found or stretch[2] > found[item][3]):
                found[item] = (self.item_ids[item], shift + a + stretch[0], stretch[1] - stretch[0], stretch[2])
        return [list(found.values()) for found in best]


def closest_stretch(same: np.ndarray, min_same: float) -> tuple[int, int, int] | None:
    """The longest stretch (start, end, agreeing words) whose share of agreeing words is at least min_same."""
    gain = np.append(0, np.cumsum(same - min_same)) + np.arange(len(same) + 1) * 1e-9
    lowest = np.minimum.accumulate(gain)  # the first place at or below each height starts the longest stretch
    starts = np.searchsorted(-lowest, -gain, "left")
    end = int(np.argmax(np.arange(len(gain)) - starts))
    start = int(starts[end])
    return (start, end, int(same[start:end].sum())) if end > start else None


def benchmark_blocks(benchmark: DataFrame, size: int = 20_000) -> Iterator[list]:
    """The benchmark's items in blocks of a bounded number, so no more than one block is held at a time."""
    rows = benchmark.select("item_id", "text").toLocalIterator()
    while block := list(islice(rows, size)):
        yield block


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, text: str = "text", masks: tuple[str, ...] = MASKS,
                       min_words: int = MIN_WORDS, min_same: float = MIN_SAME) -> Column:
    """An array column for docs[text]: the benchmark items it holds, with place and size of the shared stretch.

    A stretch counts from min_words words, or an item's whole length if that is
    less, with at least min_same of them equal.  Null and empty texts and
    benchmark items share nothing.  Repeated items each get an entry.
    """
    key = benchmark.schema["item_id"].dataType.simpleString()
    found = [F.array().cast(OVERLAPS.format(key))]
    for block in benchmark_blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(SeedIndex.build(block, masks))  # bounded by the block's size

        @F.pandas_udf(OVERLAPS.format(key))
        def scan(texts: pd.Series) -> pd.Series:
            index = shared.value
            if not hasattr(index, "numbers"):
                index.numbers = WordNumbers(index.vocabulary)
            number, out = index.numbers.__getitem__, []
            for i in range(0, len(texts), 128):
                rows = []
                for value in texts[i:i + 128]:
                    raw = value.split() if value else []
                    words = np.fromiter(map(number, raw), np.int64, len(raw))
                    rows.append(words[words >= 0])
                out += [[dict(zip(("item_id", "start_word", "words", "same_words"), o)) for o in found]
                        for found in index.overlaps(rows, min_words, min_same)]
            return pd.Series(out, dtype=object)

        found.append(scan(F.col(text)))
    return F.concat(*found)
