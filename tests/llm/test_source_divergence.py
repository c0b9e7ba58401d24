"""Source comparison and its perfect hashes against direct counts, on small made-up rows with odd ones among them."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from curvecast.llm import perfect_hash, source_divergence

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")


def direct_comparison(rows: list[tuple], least: int, top: int) -> list[tuple]:
    docs = [[x or "" for x in r] for r in rows]
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    seen, uses = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        terms = TERM.findall(text.translate(lower))
        seen[lang].update(set(terms))
        uses[lang, source].update(terms)
        uses[lang, None].update(terms)
    out = []
    for lang in seen:
        kept = [t for t, n in seen[lang].items() if n >= least]
        total = {g: sum(uses[g][t] for t in kept) for g in uses if g[0] == lang}
        p = {g: {t: 1 + 10**9 * (uses[g][t] + 2) // (total[g] + 2 * len(kept)) for t in kept} for g in total}
        sources = [s for _, s in total if s is not None]
        for s in sources:
            f = {o: {t: (p[lang, s][t] - p[lang, o][t])**2 // (p[lang, s][t] + p[lang, o][t]) for t in kept} for o in [*sources, None]}
            pairs = [(-sum(f[o].values()), o.encode()) for o in sources if o != s]
            terms = [(-f[None][t], t.encode()) for t in kept if uses[lang, s][t] and p[lang, s][t] > p[lang, None][t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(found)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = np.random.default_rng(2)
    words = np.array([f"{a}{b}" for a in ["the", "Löwe", "na", "été", "猫"] for b in ["", "s", "S", "x", "7y", "-", "é"]])
    made = [(" ".join(rng.choice(words, rng.integers(0, 60), p=None)), str(rng.choice(["en", "de"])), str(rng.choice(["a", "b", "ç", "Z"])))
            for _ in range(150)]
    return [*made, made[0], made[0], (None, "en", "a"), ("the the", None, None), ("", "fr", "only"), ("rare", "fr", "other"),
            ("the " * 30_000, "en", "b"), ("x" * 50_000, "de", None)]


@pytest.mark.parametrize("limits", [{}, {"BROADCAST_BYTES": 1, "SHARD_TERMS": 3, "HELD_COUNTS": 5, "DENSE_CELLS": 4}])
def test_sources_compare_as_counted_directly(spark, rows, limits, monkeypatch):
    for name, value in limits.items():
        monkeypatch.setattr(source_divergence, name, value)
    docs = spark.createDataFrame([(*r, 1, "x", "y") for r in rows], "text string, lang string, source string, n long, item string, term string")
    found = source_divergence.source_divergence(docs.repartition(3), least_docs=5, top=4).collect()
    assert sorted(tuple(r) for r in found) == direct_comparison(rows, 5, 4)


def test_sources_of_an_empty_table(spark):
    docs = spark.createDataFrame([], "text string, lang string, source string")
    assert source_divergence.source_divergence(docs).collect() == []


def test_shares_stay_exact_beyond_64_bits():
    counts, total = np.array([0, 5, 10**15]), 10**15 + 5
    assert source_divergence.shares(counts, total, 3).tolist() == [1 + 10**9 * (c + 2) // (total + 6) for c in counts.tolist()]


def test_perfect_hash_gives_each_key_its_own_slot_and_knows_no_other(monkeypatch):
    keys = [f"key {i}".encode() for i in range(3000)]
    hashes = perfect_hash.key_hashes
    # Two keys of one shard get the same hash under the first seed, so that shard needs another one.
    same = hashes(keys[:1])[0]
    monkeypatch.setattr(perfect_hash, "key_hashes", lambda ks, seed=perfect_hash.SEED: np.array(
        [same if k == keys[1] and seed == perfect_hash.SEED else h for k, h in zip(ks, hashes(ks, seed))], np.uint64))
    dealt = defaultdict(list)
    for key, h in zip(keys, perfect_hash.key_hashes(keys).view(np.int64)):
        dealt[int(h % 4)].append(key)
    built = {n: perfect_hash.build_shard(n, ks) for n, ks in dealt.items()}
    slots = perfect_hash.PerfectSlots([built[n][0] for n in (2, 0, 3)], 4)
    at, shard, slot = slots.find([*keys, *(k + b"!" for k in keys)])
    assert {keys[i] for i in at} == {*dealt[0], *dealt[2], *dealt[3]}
    assert all(dealt[s][built[s][1][p]] == keys[i] for i, s, p in zip(at, shard, slot))
