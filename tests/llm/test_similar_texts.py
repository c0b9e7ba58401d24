"""Groups of similar texts against comparing all pairs directly, on small made-up rows with odd ones among them."""

from __future__ import annotations

import re

import numpy as np
import pytest

from curvecast.llm import similar_texts

WORD = re.compile("[^\x20\x09-\x0d]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def direct_groups(docs: list[tuple], words: int, percent: int) -> list[tuple]:
    sets = []
    for _, text in docs:
        w = WORD.findall((text or "").translate(LOWER))
        sets.append({tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    root = list(range(len(docs)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and docs[i][0] is not None and docs[j][0] is not None and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    least = {}
    for (i, _), r in zip(docs, root):
        if i is not None:
            least[r] = min(i, least.get(r, i))
    return sorted(((i, len(s), least.get(r) if i is not None else None) for (i, _), s, r in zip(docs, sets, root)), key=str)


@pytest.fixture(scope="module")
def docs() -> list[tuple]:
    rng = np.random.default_rng(6)
    pool = np.array([f"{a}{i}" for a in ["the", "Löwe,", "猫"] for i in range(60)])
    passage, texts = list(rng.choice(pool, 80)), []
    for _ in range(25):
        base = list(rng.choice(pool, rng.integers(1, 150)))
        for _ in range(rng.integers(1, 9)):  # copies with more and more words changed, so that some are linked through others only
            texts.append(" ".join(base))
            base[rng.integers(len(base))] = rng.choice(pool)
    for n in range(40):  # one passage that many texts share and that is nearly all of some
        texts.append(" ".join([*rng.choice(pool, n // 2), *passage]))
    rng.shuffle(texts)
    made = list(enumerate(map(str, texts), 10))
    return [*made, made[3], (3, made[5][1].upper()), (4, made[5][1] + "\t\n"), (5, None), (6, ""), (7, " \n"), (8, "one"), (9, "ONE"), (1000, "one two"),
            (None, made[5][1]), (1001, "x " * 20_000), (1002, "x x x x"), (10, "another text under a key that is taken"), (1003, "a b c d")]


@pytest.mark.parametrize("words, percent, limits", [
    (4, 85, {}), (2, 60, {"COMMON_SHINGLES": 0}), (2, 70, {"CHUNK": 50, "KNOWN_WORDS": 10, "COMPARISON_COST": 5000.0})])
def test_groups_equal_those_of_comparing_all_pairs(spark, docs, limits, words, percent, monkeypatch):
    for name, value in limits.items():
        monkeypatch.setattr(similar_texts, name, value)
    table = spark.createDataFrame([(*d, 1, "x", "y") for d in docs], "doc_id long, text string, n int, key string, start string").repartition(3)
    found = similar_texts.similar_texts(table, words, percent).collect()
    assert sorted((tuple(r) for r in found), key=str) == direct_groups(docs, words, percent)


def test_groups_of_an_empty_table(spark):
    assert similar_texts.similar_texts(spark.createDataFrame([], "doc_id long, text string")).collect() == []
