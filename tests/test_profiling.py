"""Exact quantiles and column checks against direct computations on small tables, odd ones included."""

from __future__ import annotations

import numpy as np
import pytest

from curvecast.operators import profiling as P


def test_quantiles_of_long_tailed_and_tied_values(spark):
    rng = np.random.default_rng(4)
    columns = {"tail": np.exp(rng.normal(0, 8, 3001)), "tied": rng.integers(0, 3, 3001).astype(float),
               "mixed": np.concatenate([np.full(2900, 7.0), rng.normal(0, 1e9, 101)])}
    df = spark.createDataFrame([tuple(map(float, r)) for r in zip(*columns.values())], [*columns]).repartition(5)
    probs = [0.0, 0.25, 0.333, 0.5, 0.75, 0.99, 1.0]
    for ranges in (2, 7, 100):
        got = {r.column_name: r for r in P.exact_quantiles(P.value_counts(df, [*columns]), probs, ranges).collect()}
        for name, values in columns.items():
            assert (got[name].n, got[name].min, got[name].max) == (3001, values.min(), values.max())
            for p in probs:
                assert got[name][f"q{round(p * 100)}"] == pytest.approx(np.quantile(values, p), rel=1e-12), (name, p, ranges)


def test_quantiles_of_short_and_empty_columns(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, None), (None, 5.0)], "a double, b double")
    got = {r.column_name: (r.n, r.q50) for r in P.exact_quantiles(P.value_counts(df, ["a", "b"]), [0.5]).collect()}
    assert got == {"a": (2, 1.5), "b": (1, 5.0)}
    assert P.exact_quantiles(P.value_counts(df.limit(0), ["a", "b"]), [0.5]).count() == 0


def test_varying_columns_agree_with_distinct_counts(spark):
    rows = [(1, 1.0, None, None, 2.0), (1, 1.0, None, 3.0, 2.0), (2, 1.0, 4.0, 5.0, None), (2, 2.0, 4.0, 5.0, None), (None, 1.0, 1.0, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "g int, a double, b double, c double, d double")
    cols = ["a", "b", "c", "d"]
    want = {(r.g, r.column_name) for r in P.distinct_counts(df, cols, ["g"]).where("not constant").collect()}
    got = [(r.g, r.column_name) for r in P.varying_columns(df, cols, ["g"]).collect()]
    assert sorted(got) == sorted(want) == [(1, "c"), (2, "a")]
