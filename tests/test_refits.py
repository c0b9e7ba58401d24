"""Running refits against fitting every week directly, on small made-up series."""

from __future__ import annotations

import datetime as dt

import numpy as np

from curvecast.models import refits


def direct(x: np.ndarray, y: np.ndarray, at: int, penalty: float) -> np.ndarray:
    mean, spread = x[:at].mean(0), x[:at].std(0)
    scale = np.where(spread > 0, 1 / np.where(spread > 0, spread, 1), 0)
    z = (x[:at] - mean) * scale
    weights = np.linalg.solve(z.T @ z + penalty * np.eye(x.shape[1]), z.T @ (y[:at] - y[:at].mean(0)))
    return y[:at].mean(0) + (x[at] - mean) * scale @ weights


def test_running_refits_equal_direct_fits():
    rng = np.random.default_rng(2)
    x, y = rng.normal(100, 20, (60, 6)), rng.normal(500, 50, (60, 5))
    x[:, 2] = 7.0  # constant throughout
    x[:45, 3] = 1.0  # constant at first
    found = refits.refit_forecasts(x, y, 39, 1e-4)
    assert np.allclose(found, [direct(x, y, at, 1e-4) for at in range(39, 60)], rtol=1e-7)
    changed = y.copy()
    changed[50:] *= 3
    assert np.array_equal(refits.refit_forecasts(x, changed, 39, 1e-4)[:12], found[:12])  # later weeks never change a forecast
    assert np.allclose(refits.refit_forecasts(x, y + 1000, 39, 1e-4), found + 1000)


def test_short_series_give_no_forecasts(spark):
    rng = np.random.default_rng(1)
    rows = [(1, zone, dt.date(2023, 1, 2) + dt.timedelta(7 * i), rng.normal(size=25).tolist(), rng.normal(size=5).tolist())
            for zone, n in ((1, 39), (2, 41), (3, 1)) for i in range(n)]
    design = spark.createDataFrame(rows, "site_id long, zone_id long, week_start date, features array<double>, target array<double>")
    found = refits.forecast_every_week(design).collect()
    assert len(found) == 2 * len(refits.FEATURE_SETS) and {(r.zone_id, r.n_train) for r in found} == {(2, 39), (2, 40)}
