"""Code points of many texts at once, for operators that count characters with numpy."""

from __future__ import annotations

from functools import lru_cache

import numpy as np


@lru_cache(maxsize=1)
def letter_symbols() -> np.ndarray:
    """A symbol of 0 to 63 for every code point: 0 no letter, 1 to 26 a to z, else a letter folded into 27 to 63.

    Neighbouring letters of a script get different symbols as long as it has at
    most 37 letters beside a to z.
    """
    table = np.zeros(0x110000, np.uint8)
    other = np.array([i for i in range(0x110000) if chr(i).isalpha()])
    table[other] = 27 + other % 37
    table[ord("a"):ord("z") + 1] = np.arange(1, 27)
    return table


def code_points(texts: list[str]) -> np.ndarray:
    """The code points of all texts, one after another, with a space after each."""
    return np.frombuffer(" ".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)


LOWER, UPPER, DIGIT, SPACE, MARK = 1, 2, 3, 4, 5


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """The class of every code point; letters without case count as LOWER."""
    def kind(c: str) -> int:
        return (UPPER if c.isupper() else LOWER) if c.isalpha() else DIGIT if c.isdigit() else SPACE if c.isspace() else MARK

    return np.array([kind(chr(i)) for i in range(0x110000)], np.uint8)
