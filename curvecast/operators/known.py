"""Weekly curves as they were known at a moment, next to those that all later exports give."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curvecast.functions.curves import CURVE_LEN
from curvecast.functions.dates import week_start, weekday_number
from curvecast.sources.presence import with_parsed_date

SERIES_KEYS = ["site_id", "zone_id"]
DAY_MICROS = 86_400_000_000
FORECASTS = ("site_id long, zone_id long, target_week date, method string, known_forecast array<double>, final_forecast array<double>, "
             "actual array<double>, known_rmse double, final_rmse double, n_known int, n_final int")


def start_of_day(date: Column) -> Column:
    """00:00 UTC of a date, whatever the session's time zone."""
    return F.timestamp_seconds(F.unix_date(date).cast("long") * 86_400)


def point_in_time_curves(raw: DataFrame) -> DataFrame:
    """Per series and ISO week, the total curve known when the week had ended and the one known now.

    A forecast of the next week is due at 00:00 UTC on the Monday after the week.
    known_curve takes each day's latest export before that moment, final_curve the
    latest of all; equal export times go to the larger total.  n_late counts days
    that came too late, n_changed those that were corrected later.
    """
    days = with_parsed_date(raw).where(weekday_number("date") < CURVE_LEN).withColumn("week_start", week_start("date"))
    version = F.struct("exported_at", "total")
    in_time = F.col("exported_at") < start_of_day(F.date_add("week_start", 7))
    latest = days.groupBy(*SERIES_KEYS, "week_start", "date").agg(
        F.max(F.when(in_time, version))["total"].alias("known"), F.max(version)["total"].alias("final"))
    curve = lambda c: F.array(*(F.max(F.when(weekday_number("date") == d, F.col(c))) for d in range(CURVE_LEN)))
    count = lambda of: F.count_if(of).cast("int")
    known, final = F.col("known"), F.col("final")
    return latest.groupBy(*SERIES_KEYS, "week_start").agg(
        curve("known").alias("known_curve"), curve("final").alias("final_curve"),
        F.count("known").cast("int").alias("n_known"), F.count("final").cast("int").alias("n_final"),
        count(known.isNull() & final.isNotNull()).alias("n_late"), count(known != final).alias("n_changed"))


def next_curves(history: np.ndarray) -> dict[str, np.ndarray]:
    """The next curve by each method, from at least two complete weeks in order."""
    return {"mean": history.mean(0), "naive": history[-1], "drift": history[-1] + (history[-1] - history[0]) / (len(history) - 1)}


def backtest_series(day: np.ndarray, exported: np.ndarray, total: np.ndarray) -> list[tuple]:
    """Forecasts of one series' weeks, each from what was exported before it began and from what is known now.

    day counts from 1970-01-01, a Thursday; exported is in microseconds; a missing total is NaN.
    """
    weeks, row = np.unique(day - (day + 3) % 7, return_inverse=True)
    order = np.lexsort((np.nan_to_num(total, nan=-np.inf), exported))  # of equal times the larger total comes last and stays
    place, exported, total = (row * 7 + (day + 3) % 7)[order], exported[order], total[order]
    known, final = np.full((2, len(weeks), 7), np.nan)
    for p, value in zip(place, total):
        final.flat[p] = value
    whole = lambda curves: curves[~np.isnan(curves[:, :CURVE_LEN]).any(1), :CURVE_LEN]
    found, seen = [], 0
    for i, week in enumerate(weeks):
        until = np.searchsorted(exported, week * DAY_MICROS)
        for p, value in zip(place[seen:until], total[seen:until]):
            known.flat[p] = value
        seen, actual, then, now = until, final[i, :CURVE_LEN], whole(known[:i]), whole(final[:i])
        if np.isnan(actual).any() or min(len(then), len(now)) < 2:
            continue
        now_curves = next_curves(now)
        for method, curve in next_curves(then).items():
            errors = [float(np.sqrt(np.mean((c - actual) ** 2))) for c in (curve, now_curves[method])]
            found.append((int(week), method, curve, now_curves[method], actual, *errors, len(then), len(now)))
    return found


def as_known_backtest(raw: DataFrame) -> DataFrame:
    """Every week's forecasts from the exports that had arrived when it began, beside those from today's corrected data.

    A series holds a few exports a day, so its whole history fits in one group.
    """
    def backtest(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        found = backtest_series(*(rows[c].to_numpy() for c in ("day", "exported", "total")))
        table = pd.DataFrame([(*key, *f) for f in found], columns=[f.split()[0] for f in FORECASTS.split(", ")])
        return table.assign(target_week=pd.to_datetime(table["target_week"].astype("int64"), unit="D").dt.date)

    rows = with_parsed_date(raw).where(weekday_number("date") < CURVE_LEN).select(
        *SERIES_KEYS, F.unix_date("date").cast("long").alias("day"), F.unix_micros("exported_at").alias("exported"), F.col("total").cast("double")).distinct()
    return rows.groupBy(*SERIES_KEYS).applyInPandas(backtest, FORECASTS)
