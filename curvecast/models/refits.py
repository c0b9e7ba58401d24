"""Ridge regressions refitted before every week of a series, from running sums of cross-products.

A refit needs only the sums over the samples before it, so a series is read once
and no sample is copied for the folds that train on it.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

KEYS = ["site_id", "zone_id"]
# Places of the weekly design's features: ten lagged totals, then five each of temperature, rain and bookings.
FEATURE_SETS = {"lags": range(10), "lags_temp": range(15), "lags_rain": [*range(10), *range(15, 20)],
                "lags_bookings": [*range(10), *range(20, 25)], "all": range(25)}
FORECASTS = "site_id long, zone_id long, week_start date, feature_set string, n_train int, forecast array<double>, actual array<double>, rmse double"


def refit_forecasts(x: np.ndarray, y: np.ndarray, least: int, penalty: float) -> np.ndarray:
    """Forecasts of rows least.. of y, each by a regression on all rows before it.

    Features are scaled to unit deviation over those rows, constant ones drop out,
    and the penalty applies to their squared coefficients, not to the intercept.
    """
    x, base = x - x[0], y[0]  # differences from the first row keep the sums small and constant features at 0
    y = y - base
    n = np.arange(1, len(x) + 1)[least - 1:-1, None]
    before = lambda v: np.cumsum(v, 0)[least - 1:-1]
    mean_x, mean_y = before(x) / n, before(y) / n
    products = before(x[:, :, None] * x[:, None]) / n[..., None] - mean_x[:, :, None] * mean_x[:, None]
    shared = before(x[:, :, None] * y[:, None]) / n[..., None] - mean_x[:, :, None] * mean_y[:, None]
    spread = np.sqrt(np.maximum(np.diagonal(products, axis1=1, axis2=2), 0))
    known = spread > 1e-9 * np.sqrt(before(x * x) / n)
    scale = np.where(known, 1 / np.where(known, spread, 1), 0)
    gram = products * scale[:, :, None] * scale[:, None] + np.eye(x.shape[1]) * (penalty / n)[..., None]
    weights = np.linalg.solve(gram, shared * scale[..., None])
    return base + mean_y + np.einsum("ij,ijk->ik", (x[least:] - mean_x) * scale, weights)


def forecast_every_week(design: DataFrame, least: int = 39, penalty: float = 1e-4, sets: dict[str, Sequence[int]] = FEATURE_SETS) -> DataFrame:
    """Every sample of design with at least `least` earlier ones in its series, forecast from those by each feature set."""
    def forecast(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("week_start")
        parts = []
        if len(rows) > least:
            x, y = (np.array(rows[c].tolist(), float) for c in ("features", "target"))
            for name, places in sets.items():
                found = refit_forecasts(x[:, list(places)], y, least, penalty)
                parts.append(pd.DataFrame({
                    "site_id": key[0], "zone_id": key[1], "week_start": rows["week_start"].iloc[least:], "feature_set": name,
                    "n_train": np.arange(least, len(rows)), "forecast": list(found), "actual": list(y[least:]),
                    "rmse": np.sqrt(((found - y[least:]) ** 2).mean(1))}))
        return pd.concat(parts) if parts else pd.DataFrame(columns=[f.split()[0] for f in FORECASTS.split(", ")])

    return design.select(*KEYS, "week_start", "features", "target").groupBy(*KEYS).applyInPandas(forecast, FORECASTS)
