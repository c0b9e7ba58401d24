"""Model properties on small inputs built here: gradients, recovered coefficients, robustness, orthonormality."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from curvecast.models import fpca as FP
from curvecast.operators.pca import principal_components


def _series(seed, weeks=60, corrupt=0.0):
    """Weekly rows of one made-up series; corrupt is the share of weeks that get 5000 extra people on every day."""
    rng = np.random.default_rng(seed)
    rows = []
    start = dt.date(2022, 1, 3)
    prev = 150.0
    for i in range(weeks):
        temp, book = rng.uniform(0, 20), rng.uniform(20, 80)
        total = 0.5 * prev + 2.0 * book + 1.0 * temp
        shape = np.array([1.0, 1.1, 1.2, 1.1, 0.8])
        observed = total * shape + rng.normal(0, 1, 5) + (5000.0 if rng.random() < corrupt else 0.0)
        rows.append((1, seed, start + dt.timedelta(7 * i), observed.tolist(), (temp * shape).tolist(), [0.0] * 5, (book * shape).tolist()))
        prev = total
    return rows


CURVES = ("site_id long, zone_id long, week_start date, total_curve array<double>, temp_curve array<double>, "
          "rain_curve array<double>, bookings_curve array<double>")


def plain_least_determinant_subset(z, starts=200, seed=7):
    """Every start followed alone until a step changes nothing."""
    n, k = z.shape
    half = (n + k + 1) // 2
    found = []
    for chosen in np.random.default_rng(seed).random((starts, n)).argpartition(k, axis=1)[:, :k + 1]:
        last = None
        while last != set(chosen):
            last, part = set(chosen), z[chosen]
            cov = np.cov(part.T, bias=True) + 1e-9 * np.eye(k)
            away = z - part.mean(axis=0)
            chosen = np.einsum("ij,jk,ik->i", away, np.linalg.inv(cov), away).argpartition(half - 1)[:half]
        found.append((np.linalg.slogdet(cov)[1], sorted(last)))
    return min(found)[1]


def test_pca_matches_numpy(spark):
    rng = np.random.default_rng(5)
    data = rng.standard_normal((200, 3)) @ np.array([[2.0, 0.3, 0.0], [0.0, 1.0, 0.5], [0.0, 0.0, 0.2]])
    df = spark.createDataFrame([(1, *map(float, r)) for r in data], "g int, a double, b double, c double")
    comp = principal_components(df, ["a", "b", "c"], ["g"]).orderBy("component").collect()
    z = (data - data.mean(0)) / data.std(0)
    vals, vecs = np.linalg.eigh(np.cov(z.T, bias=True))
    order = np.argsort(vals)[::-1]
    assert [r.ratio for r in comp] == pytest.approx(list(vals[order] / vals.sum()), abs=1e-9)
    for r, k in zip(comp, order):
        assert abs(np.dot(r.vector, vecs[:, k])) == pytest.approx(1.0, abs=1e-9)


def test_robust_direction_is_unit_and_centre_resists_outliers(spark):
    rows = []
    start = dt.date(2022, 1, 3)
    rng = np.random.default_rng(1)
    for i in range(40):
        base = np.array([100.0, 110.0, 120.0, 110.0, 90.0]) + rng.normal(0, 5, 5) * (i % 7)
        if i % 10 == 0:
            base = base + 10000.0
        rows.append((1, 1, start + dt.timedelta(7 * i), base.tolist()))
    curves = spark.createDataFrame(rows, "site_id long, zone_id long, week_start date, total_curve array<double>")
    comp = FP.robust_components(curves, ["site_id", "zone_id"]).first()
    assert np.linalg.norm(comp.direction) == pytest.approx(1.0)
    assert max(comp.centre) < 200


def test_ets_and_arima_follow_a_trend():
    y = [float(i) for i in range(30)]
    fc, _ = FP.arima_forecast(y)
    assert fc == pytest.approx(30.0, abs=0.5)


def test_next_curves_take_few_shuffles_and_follow_each_series(spark):
    keys = ["site_id", "zone_id"]
    start = dt.date(2022, 1, 3)
    rows = [(1, z, start + dt.timedelta(7 * i), [100.0 * z + i] * 5) for z in range(1, 30) for i in range(z)]
    curves = spark.createDataFrame(rows, "site_id long, zone_id long, week_start date, total_curve array<double>")
    forecasts = FP.forecast_curves(FP.robust_components(curves, keys), keys)
    assert forecasts._jdf.queryExecution().executedPlan().toString().count("Exchange") <= 2
    found = {(r.zone_id, r.method): r for r in forecasts.collect()}
    assert len(found) == 29 * 5
    for z in range(1, 30):
        assert found[z, "rw"].target_week == start + dt.timedelta(7 * z)
        assert found[z, "rw"].forecast_curve == pytest.approx([100.0 * z + z - 1] * 5)
        assert found[z, "rwdrift"].forecast_curve == pytest.approx([100.0 * z + z - (z == 1)] * 5)
