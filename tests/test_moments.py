"""One-pass pairwise co-moments against a brute-force computation per group and pair."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

from curvecast.operators.moments import block_stats, merged_groups, pairwise_comoments
from curvecast.operators.profiling import correlation_pairs

COLS = ["a", "b", "c", "d"]


def sample(rng: np.random.Generator) -> pd.DataFrame:
    rows = []
    for g, n in [(1, 400), (2, 3), (3, 1)]:
        for _ in range(n):
            a = rng.normal(1000.0, 5.0)
            b = 0.5 * a + rng.normal(0, 1) if rng.random() > 0.2 else None
            c = 0.1  # constant, and not exact in binary
            d = rng.normal() if g != 1 or rng.random() > 0.9 else None
            rows.append((g, a, b, c, d if (g != 2) else None))
    return pd.DataFrame(rows, columns=["g", *COLS])


def brute(pdf: pd.DataFrame, x: str, y: str) -> tuple[int, float | None]:
    both = pdf[[x]].dropna() if x == y else pdf[[x, y]].dropna()
    n = len(both)
    if n < 2:
        return n, None
    dx, dy = both[x] - both[x].mean(), both[y] - both[y].mean()
    sxx, syy = float((dx * dx).sum()), float((dy * dy).sum())
    if sxx <= 1e-12 or syy <= 1e-12:
        return n, None
    return n, float((dx * dy).sum() / math.sqrt(sxx * syy))


def test_correlations_match_brute_force_over_many_partitions(spark):
    pdf = sample(np.random.default_rng(7))
    df = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None), "g long, a double, b double, c double, d double")
    got = {(r.g, r.col_a, r.col_b): (r.n_pairs, r.corr)
           for r in correlation_pairs(df.repartition(5), COLS, ["g"]).collect()}
    assert len(got) == 3 * len(COLS) ** 2
    for g, part in pdf.groupby("g"):
        for x in COLS:
            for y in COLS:
                n, want = brute(part, x, y)
                n_got, corr = got[(g, x, y)]
                assert n_got == n, (g, x, y)
                if want is None:
                    assert corr is None, (g, x, y, corr)
                else:
                    assert abs(corr - want) < 1e-9, (g, x, y)


def test_constant_column_has_exactly_zero_spread(spark):
    pdf = sample(np.random.default_rng(3))
    df = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None), "g long, a double, b double, c double, d double")
    mom = pairwise_comoments(df.repartition(7), COLS, ["g"]).filter("i = 2 and j = 2").collect()
    assert {r.g for r in mom} == {1, 2, 3}
    assert all(r.m2_i == 0.0 and r.c == 0.0 and r.mean_i == 0.1 for r in mom)


def test_without_keys_is_one_group(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 4.5), (3.0, None), (4.0, 8.0)], "a double, b double")
    got = {(r.col_a, r.col_b): (r.n_pairs, r.corr) for r in correlation_pairs(df, ["a", "b"]).collect()}
    n, want = brute(pd.DataFrame({"a": [1.0, 2.0, 3.0, 4.0], "b": [2.0, 4.5, None, 8.0]}), "a", "b")
    assert got[("a", "b")][0] == n and abs(got[("a", "b")][1] - want) < 1e-12
    assert got[("a", "a")] == (4, 1.0) or abs(got[("a", "a")][1] - 1.0) < 1e-12


def test_many_groups_are_passed_on_before_all_are_read():
    read = []

    def blocks():
        for g in range(1000):
            read.append(g)
            yield (g,), block_stats(np.array([[g, 1.0], [g + 2.0, 2.0]]))

    parts = merged_groups(blocks(), held=10)
    assert len(next(parts)) == 10 and len(read) == 11
    assert sum(map(len, parts)) == 990


def test_more_groups_than_are_held_at_once_come_out_whole(spark):
    df = spark.range(6000).selectExpr("id % 600 as g", "cast(id as double) as a", "cast(id * id % 7 as double) as b").repartition(5)
    found = pairwise_comoments(df, ["a", "b"], ["g"]).collect()
    assert len(found) == 1800 and all(r.n == 10 for r in found)
    assert all(abs(r.mean_i - (r.g + 2700)) < 1e-6 for r in found if r.i == 0)
