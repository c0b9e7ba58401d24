"""Choose per series the forecasting method with the lowest backtest error, then forecast with it.

All methods' forecasts of a week are running aggregates over the weeks before it,
so every refit comes from one pass over a series and no row is copied per fold.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curvecast.functions.curves import CURVE_LEN

SERIES_KEYS = ["site_id", "zone_id"]
METHODS = ["mean", "naive", "drift"]  # equal errors go to the first of them
TIE = 1e-9


def next_curves(last_row: int) -> dict[str, Column]:
    """Each method's forecast from the weeks of a series up to last_row, counted from the current one."""
    rows = Window.partitionBy(*SERIES_KEYS).orderBy("week_start").rowsBetween(Window.unboundedPreceding, last_row)
    day = [F.col("total_curve")[d] for d in range(CURVE_LEN)]
    first, last, n = ([f(v).over(rows) for v in day] for f in (F.first, F.last, F.count))
    return {"mean": F.array(*(F.avg(v).over(rows) for v in day)), "naive": F.array(*last),
            "drift": F.array(*(b + (b - a) / F.nullif(k - 1, F.lit(0)) for a, b, k in zip(first, last, n)))}


def curve_rmse(forecast: str, actual: str) -> Column:
    squares = [(F.col(forecast)[d] - F.col(actual)[d]) ** 2 for d in range(CURVE_LEN)]
    return F.sqrt(reduce(Column.__add__, squares) / CURVE_LEN)


def method_errors(curves: DataFrame, folds: int = 2, min_train: int = 2) -> DataFrame:
    """Per series, every method's mean RMSE over its last weeks and its forecast of the next week.

    Each of the last `folds` weeks with at least min_train weeks before it is
    forecast from those.  Series without such a week give no row.
    """
    whole = Window.partitionBy(*SERIES_KEYS)
    place = F.row_number().over(whole.orderBy("week_start"))
    tested = curves.select(*SERIES_KEYS, "week_start", "total_curve", place.alias("place"), F.count("*").over(whole).alias("n_weeks"),
                           *(f.alias(m) for m, f in next_curves(-1).items()), *(f.alias(f"next_{m}") for m, f in next_curves(0).items()))
    tested = tested.where((F.col("place") > F.col("n_weeks") - folds) & (F.col("place") > min_train))
    return tested.groupBy(*SERIES_KEYS).agg(
        F.max("week_start").alias("last_week"), F.max("n_weeks").cast("int").alias("n_weeks"),
        *(F.avg(curve_rmse(m, "total_curve")).alias(f"{m}_rmse") for m in METHODS),
        *(F.max_by(f"next_{m}", "week_start").alias(f"next_{m}") for m in METHODS))


def best_method_forecasts(errors: DataFrame) -> DataFrame:
    """The next week's forecast by each series' best method, one row per weekday position."""
    lowest = F.least(*(f"{m}_rmse" for m in METHODS))
    choices = [F.when(F.col(f"{m}_rmse") <= lowest + TIE, F.struct(
        F.lit(m).alias("method"), F.col(f"{m}_rmse").alias("mean_rmse"), F.col(f"next_{m}").alias("curve"))) for m in METHODS]
    best = errors.withColumn("best", F.coalesce(*choices))
    return best.select(*SERIES_KEYS, F.posexplode("best.curve").alias("pos", "forecast"), F.date_add("last_week", 7).alias("target_week"),
                       "best.method", "best.mean_rmse", "n_weeks").select(
        *SERIES_KEYS, "pos", "target_week", "method", "mean_rmse", "forecast", "n_weeks")
