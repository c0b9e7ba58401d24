"""Robust functional principal components of weekly curves and forecasts of their scores.

Per group (a series, or a series and backtest origin):

* the centre is the spatial median of the curves, found by Weiszfeld rounds;
* the direction is the leading eigenvector of the spatial-sign covariance
  (the mean outer product of unit-length centred curves);
* each week's score is its centred curve projected on that direction.

Next-week forecasts of the score use a random walk, drift, exponential
smoothing chosen by AICc over a fixed parameter grid, ARIMA and fractional
ARIMA; the forecast curve is centre + forecast score x direction.

A group holds one row a week, so the curves are shuffled once and each task works
on all groups of a batch together.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from curvecast.models.groups import map_groups


def robust_components(curves: DataFrame, keys: Sequence[str], col: str = "total_curve", rounds: int = 10) -> DataFrame:
    """Per week: centre, robust direction (and its share of the sign covariance) and score of the group's curves."""
    def work(rows: pd.DataFrame) -> pd.DataFrame:
        x, group = np.stack(rows[col].to_list()), rows["group"].to_numpy()
        starts = np.flatnonzero(np.diff(group, prepend=-1))

        def total(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values, starts, axis=0)

        centre = total(x) / total(np.ones((len(x), 1)))
        for _ in range(rounds):
            near = 1 / np.maximum(np.linalg.norm(x - centre[group], axis=1, keepdims=True), 1e-9)
            centre = total(near * x) / total(near)
        away = x - centre[group]
        size = np.linalg.norm(away, axis=1, keepdims=True)
        signs = np.divide(away, size, out=np.zeros_like(away), where=size > 0)
        apart = np.maximum(total((size > 0).astype(float)), 1)
        values, vectors = np.linalg.eigh(total(signs[:, :, None] * signs[:, None, :]) / apart[:, :, None])
        direction = vectors[:, :, -1]
        largest = np.take_along_axis(direction, np.abs(direction).argmax(axis=1)[:, None], axis=1)
        direction = np.where(largest < 0, -direction, direction)
        return rows[kept].assign(centre=list(centre[group]), direction=list(direction[group]), sign_var=values[group, -1],
                                 score=(away * direction[group]).sum(axis=1))

    kept = [*keys, "week_start", col]
    fields = ", ".join(f"{c} {curves.schema[c].dataType.simpleString()}" for c in kept)
    return map_groups(curves.select(*kept), keys, "week_start", work,
                      f"{fields}, centre array<double>, direction array<double>, sign_var double, score double")


# ---------------------------------------------------------------- score forecasters

def ets_grid() -> list[tuple[str, float, float, float]]:
    """(form, alpha, beta, phi): simple smoothing, Holt trend and damped trend."""
    alphas = [round(0.05 * i, 2) for i in range(1, 20)]
    grid = [("ANN", a, 0.0, 0.0) for a in alphas]
    for a in alphas:
        for b in (0.05, 0.1, 0.2, 0.3):
            grid.append(("AAN", a, b, 1.0))
            grid.append(("AAdN", a, b, 0.9))
            grid.append(("AAdN", a, b, 0.98))
    return grid


_ETS_PARAMS = {"ANN": 2, "AAN": 4, "AAdN": 5}


def ets_forecasts(series: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """One-step exponential-smoothing forecast of each series, and the place in `ets_grid` that AICc chose for it.

    All candidates of all series advance together, one value at a time.  Where a
    series is too short for the criterion, the form with the fewest parameters
    wins, then the smaller error; a single value is its own forecast.
    """
    forms, alpha, beta, phi = (np.array(v) for v in zip(*ets_grid()))
    k = np.array([float(_ETS_PARAMS[f]) for f in forms])
    n = np.array([len(y) for y in series])
    order = np.argsort(-n, kind="stable")  # the series that still have values come first
    y = np.zeros((len(n), n.max()))
    for row, i in zip(y, order):
        row[:n[i]] = series[i]
    n = n[order]
    level = np.repeat(y[:, :1], len(k), axis=1)
    trend = np.where(phi > 0, np.where(n > 1, y[:, min(1, y.shape[1] - 1)] - y[:, 0], 0.0)[:, None], 0.0)
    sse = np.zeros_like(level)
    for t in range(1, y.shape[1]):
        left = slice(0, int((n > t).sum()))
        value, last, slope = y[left, t, None], level[left], phi * trend[left]
        expected = last + slope
        new = alpha * value + (1.0 - alpha) * expected
        sse[left] += (value - expected) ** 2
        trend[left] = beta * (new - last) + (1.0 - beta) * slope
        level[left] = new
    m = np.maximum(n - 1, 1.0)[:, None]
    spare = m - k - 1
    short = np.divide(2 * k * (k + 1), spare, out=np.full_like(sse, np.inf), where=spare > 0)
    aicc = m * np.log(np.maximum(sse / m, 1e-12)) + 2 * k + short
    best = np.lexsort((sse, np.broadcast_to(k, sse.shape), aicc))[:, 0]
    forecast, chosen, rows = np.empty(len(n)), np.empty(len(n), int), np.arange(len(n))
    forecast[order], chosen[order] = (level + phi * trend)[rows, best], best
    return forecast, chosen


def ets_scores(series: DataFrame) -> DataFrame:
    """`ets_forecasts` of the array column y: the forecast with the form and parameters chosen for each row."""
    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                forecast, chosen = ets_forecasts([np.asarray(y, float) for y in rows["y"]])
                found = pd.DataFrame([ets_grid()[i] for i in chosen], rows.index, ["ets_form", "ets_alpha", "ets_beta", "ets_phi"])
                yield pd.concat([rows[keys].assign(ets=forecast), found], axis=1)

    keys = [c for c in series.columns if c != "y"]
    fields = "".join(f"{k} {series.schema[k].dataType.simpleString()}, " for k in keys)
    return series.mapInPandas(work, f"{fields}ets double, ets_form string, ets_alpha double, ets_beta double, ets_phi double")


def _ols(X: np.ndarray, y: np.ndarray):
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    resid = y - X @ beta
    return beta, resid


def needs_difference(y: np.ndarray) -> bool:
    """Whether a KPSS test at 5% rejects that the series varies around a fixed level."""
    n, e = len(y), y - y.mean()
    lags = int(4 * (n / 100) ** 0.25)
    spread = e @ e + 2 * sum((1 - k / (lags + 1)) * (e[k:] @ e[:-k]) for k in range(1, lags + 1))
    return bool(spread > 0 and (np.cumsum(e) ** 2).sum() / (n * spread) > 0.463)


def _innovations(y: np.ndarray) -> tuple[np.ndarray, int]:
    """Residuals of a long autoregression and its order, or order 0 for a series too short for one."""
    n = len(y)
    m = min(max(3, int(round(math.log(n) ** 2))), n // 4)
    if n - m < 2 * m + 2 or m < 1:
        return np.zeros(n), 0
    lags = np.column_stack([np.ones(n - m)] + [y[m - i - 1:n - i - 1] for i in range(m)])
    return np.concatenate([np.zeros(m), _ols(lags, y[m:])[1]]), m


def arima_forecast(y: Sequence[float], max_p: int = 2, max_q: int = 2, max_d: int = 1):
    """One-step ARIMA forecast by Hannan-Rissanen least squares.

    A stationarity test decides on differencing; the order (p, q) then has the
    smallest AICc, with every order fitted to the same rows, so that the choice
    does not depend on the units.  Short or constant series keep their last value.
    """
    y = np.asarray(y, dtype=float)
    d = int(max_d > 0 and len(y) > 4 and needs_difference(y))
    z = np.diff(y) if d else y
    n, scale = len(z), float(np.var(z)) if len(z) else 0.0
    if n < 4 or scale <= 1e-24 * float(np.mean(y ** 2)):
        return float(y[-1] + (z.mean() if d and n else 0.0)), "naive"
    e, m = _innovations(z)
    start = max(max_p, m + max_q) if m else max_p
    rows = n - start
    best = None
    for p in range(max_p + 1):
        for q in range((max_q if m else 0) + 1):
            k = 1 + p + q
            if rows - k - 1 <= 0:
                continue
            X = np.column_stack([np.ones(rows)] + [z[start - i - 1:n - i - 1] for i in range(p)]
                                + [e[start - j - 1:n - j - 1] for j in range(q)])
            beta, resid = _ols(X, z[start:])
            fit = max(float(np.mean(resid ** 2)) / scale, 1e-12)
            aicc = rows * math.log(fit) + 2 * k + 2 * k * (k + 1) / (rows - k - 1)
            if best is None or aicc < best[0]:
                x_next = np.concatenate([[1.0], z[::-1][:p], e[::-1][:q]])
                best = (aicc, float(x_next @ beta) + (y[-1] if d else 0.0), f"ARIMA({p},{d},{q})")
    return (float(y[-1]), "naive") if best is None else (float(best[1]), best[2])


def gph_d(y: np.ndarray) -> float:
    """Long-memory parameter by the log-periodogram regression on the lowest sqrt(n) frequencies."""
    n = len(y)
    m = int(math.floor(math.sqrt(n)))
    if m < 3:
        return 0.0
    z = y - y.mean()
    freqs = 2 * math.pi * np.arange(1, m + 1) / n
    t = np.arange(n)
    per = np.array([abs(np.sum(z * np.exp(-1j * w * t))) ** 2 / (2 * math.pi * n) for w in freqs])
    x = np.log(4 * np.sin(freqs / 2) ** 2)
    ok = per > 0
    if ok.sum() < 3:
        return 0.0
    slope = np.polyfit(x[ok], np.log(per[ok]), 1)[0]
    return float(np.clip(-slope, -0.49, 0.49))


def frac_weights(d: float, n: int) -> np.ndarray:
    w = np.empty(n)
    w[0] = 1.0
    for k in range(1, n):
        w[k] = w[k - 1] * (k - 1 - d) / k
    return w


def arfima_forecast(y: Sequence[float]):
    """Fractionally difference by the log-periodogram d, fit ARMA(p <= 1, q <= 1), forecast and invert."""
    y = np.asarray(y, dtype=float)
    n = len(y)
    if n < 6:
        return float(y[-1]), 0.0
    d = gph_d(y)
    mu = y.mean()
    z = y - mu
    w = frac_weights(d, n + 1)
    x = np.array([np.dot(w[:t + 1], z[t::-1]) for t in range(n)])
    x_next, _ = arima_forecast(x, max_p=1, max_q=1, max_d=0)
    z_next = x_next - np.dot(w[1:n + 1], z[::-1])
    return float(z_next + mu), d


METHODS = ["arima", "ets", "rw", "rwdrift", "arfima"]

# One-step forecasts of several score series.
FORECASTERS: dict[str, Callable[[Sequence[np.ndarray]], Sequence[float]]] = {
    "arima": lambda series: [arima_forecast(y)[0] for y in series],
    "ets": lambda series: ets_forecasts(series)[0],
    "rw": lambda series: [y[-1] for y in series],
    "rwdrift": lambda series: [y[-1] + (y[-1] - y[0]) / max(len(y) - 1, 1) for y in series],
    "arfima": lambda series: [arfima_forecast(y)[0] for y in series],
}


def forecast_curves(components: DataFrame, keys: Sequence[str], methods: Sequence[str] = METHODS) -> DataFrame:
    """Long-form next-week curve forecasts per group and method: centre + score forecast x direction."""
    keys, methods = list(keys), list(methods)

    def work(rows: pd.DataFrame) -> pd.DataFrame:
        ends = np.flatnonzero(np.diff(rows["group"], append=-1))
        series = np.split(rows["score"].to_numpy(float), ends[:-1] + 1)
        last = rows.iloc[ends]
        centre, direction = (np.stack(last[c].to_list()) for c in ("centre", "direction"))
        target = [week + dt.timedelta(7) for week in last["week_start"]]
        scores = {name: np.array(FORECASTERS[name](series), float) for name in methods}
        return pd.concat([last[keys].assign(target_week=target, method=name, score_forecast=score,
                                            forecast_curve=list(centre + score[:, None] * direction)) for name, score in scores.items()])

    fields = ", ".join(f"{k} {components.schema[k].dataType.simpleString()}" for k in keys)
    return map_groups(components.select(*keys, "week_start", "score", "centre", "direction"), keys, "week_start", work,
                      f"{fields}, target_week date, method string, score_forecast double, forecast_curve array<double>")
