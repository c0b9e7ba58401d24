"""Ranked search against scoring every document directly, on small made-up rows with odd ones among them."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from curvecast.llm import lexical_search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def direct_ranks(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    terms = lambda text: TERM.findall((text or "").translate(LOWER))
    counted = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, words = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    holders = Counter(t for _, c in counted for t in c)
    out = []
    for item in {i for i, _ in items}:
        best = {}
        for text in (t for i, t in items if i == item):
            for doc, c in counted:
                m = 25 + 75 * c.total() * n_docs // words
                score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                            for t in terms(text) if c[t])
                if score > 0 and doc is not None:
                    best[doc] = max(best.get(doc, 0), score)
        ranked = sorted(best.items(), key=lambda b: (-b[1], b[0]))[:k]
        out += [(item, i + 1, doc, score) for i, (doc, score) in enumerate(ranked)]
    return sorted(out)


@pytest.fixture(scope="module")
def docs() -> list[tuple]:
    rng = np.random.default_rng(4)
    words = np.array([f"{a}{b}" for a in ["The", "löwe", "na", "É", "猫", "x9"] for b in ["", "s", "S", "x", "7y", "-", "é", "_q", "0"]])
    made = [(i, " ".join(words[(rng.random(rng.integers(0, 80)) ** 3 * len(words)).astype(int)])) for i in range(300)]
    return [*made, made[7], (900, made[8][1]), (901, made[8][1]), (902, None), (903, ""), (904, "the " * 40_000), (None, "the löwe"), (5, "na na")]


ITEMS = [(1, "the THE löwe 7y"), (2, " ".join(f"{a}{b}" for a in ["the", "löwe", "na", "É", "猫", "x9", "none"] for b in "sxqéabcdefgh")), (3, None),
         (4, "?!"), (5, "nowhere"), (6, "na"), (6, "猫 猫s 7y"), (6, "na")]


@pytest.mark.parametrize("limits", [{}, {"BLOCK_TERMS": 2, "DENSE_CELLS": 100, "MASKS_AT_ONCE": 2}])
def test_ranks_equal_those_of_scoring_every_document(spark, docs, limits, monkeypatch):
    for name, value in limits.items():
        monkeypatch.setattr(lexical_search, name, value)
    table = spark.createDataFrame([(*d, "x", 1, 2) for d in docs], "doc_id long, text string, n string, score int, rank int").repartition(3)
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert sorted(tuple(r) for r in lexical_search.best_documents(table, items, 6).collect()) == direct_ranks(docs, ITEMS, 6)


def test_search_in_and_for_nothing(spark, docs):
    empty = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert lexical_search.best_documents(empty, items).collect() == []
    assert lexical_search.best_documents(spark.createDataFrame(docs, empty.schema), items.limit(0)).collect() == []
