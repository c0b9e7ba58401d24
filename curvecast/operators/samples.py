"""Weekly training samples, lagged curves and expanding backtest folds.

Samples are built on the row of their target week with `lag` over a window
partitioned by series and ordered by week_start.  A series holds one row per
week, so every window partition is bounded by the calendar, and frames that
collect history have a fixed maximum length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curvecast.functions.curves import CURVE_LEN, divide_curve, item, transpose

SERIES_KEYS = ["site_id", "zone_id"]


def _w(keys: Sequence[str], order: str = "week_start"):
    return Window.partitionBy(*keys).orderBy(order)


def number_weeks(curves: DataFrame, keys: Sequence[str] = SERIES_KEYS, start: int = 0,
                 col: str = "week_no") -> DataFrame:
    return curves.withColumn(col, (F.row_number().over(_w(keys)) - 1 + start).cast("int"))


def curve_design(curves: DataFrame, n_test: int = 8, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Next week's total curve as target; 25 features from the two last total curves and this week's covariates.

    Sample i (weeks numbered 0..n-1) exists for i = 2..n-2 and sits on the row
    of its target week i+1: features are the total curves of weeks i and i-1,
    then the temperature, rain and bookings curves of week i.  The last n_test
    samples of each series are 'test'.
    """
    w = _w(keys)
    feats = F.concat(F.lag("total_curve", 1).over(w), F.lag("total_curve", 2).over(w),
                     F.lag("temp_curve", 1).over(w), F.lag("rain_curve", 1).over(w),
                     F.lag("bookings_curve", 1).over(w))
    numbered = number_weeks(curves, keys, col="_wk")
    samples = (numbered.withColumn("features", feats)
               .withColumn("target", F.col("total_curve"))
               .filter(F.col("_wk") >= 3))
    wd = Window.partitionBy(*keys).orderBy(F.col("week_start").desc())
    return (samples.withColumn("split", F.when(F.row_number().over(wd) <= n_test, "test").otherwise("train"))
            .drop("_wk"))


def mean_padded_lags(curves: DataFrame, lags: int = 2, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """lag-k total curves, with missing leading lags filled by the training mean curve.

    Training weeks are all but the last of each series; the mean curve is
    their per-position mean (NULL for a series of one week).
    """
    w = _w(keys)
    whole = Window.partitionBy(*keys)
    is_train = F.col("week_start") < F.max("week_start").over(whole)
    n_train = F.count(F.when(is_train, 1)).over(whole)
    mean_curve = F.when(n_train > 0, F.array(*[
        F.avg(F.when(is_train, item("total_curve", j))).over(whole) for j in range(CURVE_LEN)]))
    out = curves.withColumn("_mean", mean_curve)
    for k in range(1, lags + 1):
        out = out.withColumn(f"lag{k}", F.coalesce(F.lag("total_curve", k).over(w), F.col("_mean")))
    return out.drop("_mean")


def staggered_samples(curves: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Two-week-ahead samples of 5 days x 4 channels.

    On the row of target week j = i + 2: x[d] = [total of week i+1, temp/25,
    rain/15 and bookings of week i], day d.
    """
    w = _w(keys)
    nxt = F.lag("total_curve", 1).over(w)
    temp = divide_curve(F.lag("temp_curve", 2).over(w), 25.0)
    rain = divide_curve(F.lag("rain_curve", 2).over(w), 15.0)
    book = F.lag("bookings_curve", 2).over(w)
    channels = F.array(nxt, temp, rain, book)
    numbered = number_weeks(curves, keys, col="_wk")
    return (numbered.withColumn("_ch", channels)
            .filter(F.col("_wk") >= 2)
            .withColumn("x", transpose("_ch", 4, CURVE_LEN))
            .withColumn("target", F.col("total_curve"))
            .drop("_wk", "_ch"))


def padded_history(curves: DataFrame, max_weeks: int = 44, bookings_scale: float = 100.0,
                   keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Samples holding all earlier weeks' totals and scaled bookings, zero-padded to 2 * max_weeks channels.

    Sample i sits on the row of its target week i + 2; its history is weeks
    i - max_weeks .. i - 1 (oldest first), so it ends three weeks before the
    target and sample 0 is all zeros.  x is days x channels (5 x 88).

    Each week first becomes five day pairs [total, bookings / scale]; one
    window per day collects the pairs of the history weeks (a window frame
    feeds its rows in the window's week order) and flattens them, so row d of
    x is built directly, with no per-element lambdas and inside codegen.
    """
    w = _w(keys)
    frame = w.rowsBetween(-(max_weeks + 2), -3)
    width = 2 * max_weeks
    days = []
    for d in range(CURVE_LEN):
        pair = F.array(F.col("total_curve")[d], F.col("bookings_curve")[d] / F.lit(bookings_scale))
        flat = F.flatten(F.collect_list(pair).over(frame))
        days.append(F.concat(flat, F.array_repeat(F.lit(0.0), F.lit(width) - F.size(flat))))
    numbered = curves.select("*", (F.row_number().over(w) - 1).alias("_wk"), F.array(*days).alias("x"))
    return (numbered.filter(F.col("_wk") >= 2)
            .withColumn("target", F.col("total_curve"))
            .drop("_wk"))


def expanding_folds(curves: DataFrame, folds: int = 2, keys: Sequence[str] = SERIES_KEYS,
                    min_origin: int = 1) -> DataFrame:
    """Backtest folds: for origin o, weeks 1..o train and week o+1 tests.

    Origins are n - folds .. n - 1 (weeks numbered 1..n), kept when >= min_origin.
    Rows grow by at most `folds` times.
    """
    whole = Window.partitionBy(*keys)
    numbered = (number_weeks(curves, keys, start=1, col="week_no")
                .withColumn("_n", F.count(F.lit(1)).over(whole)))
    origins = F.sequence(F.greatest(F.col("_n") - folds, F.lit(min_origin)), F.col("_n") - 1)
    out = (numbered.filter(F.col("_n") - 1 >= min_origin)
           .withColumn("origin", F.explode(origins))
           .withColumn("origin", F.col("origin").cast("int"))
           .filter(F.col("week_no") <= F.col("origin") + 1))
    role = F.when(F.col("week_no") <= F.col("origin"), "train").otherwise("test")
    return out.withColumn("role", role).drop("_n")


def naive_drift_folds(curves: DataFrame, folds: int = 2, min_origin: int = 2,
                      keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Random-walk and drift forecasts of the test week of each expanding fold, in long form.

    Weeks numbered 1..n; fold o trains on 1..o and forecasts week o+1:
    naive = curve o; drift = curve o + (curve o - curve 1) / (o - 1).
    One row per series, method, origin and position.
    """
    w = _w(keys)
    whole = Window.partitionBy(*keys)
    numbered = (number_weeks(curves, keys, start=1, col="week_no")
                .withColumn("_n", F.count(F.lit(1)).over(whole))
                .withColumn("_prev", F.lag("total_curve", 1).over(w))
                .withColumn("_first", F.first("total_curve").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    test = (numbered.withColumn("origin", F.col("week_no") - 1)
            .filter((F.col("origin") >= F.col("_n") - folds) & (F.col("origin") >= min_origin)))
    long = test.select(*keys, "origin", F.col("week_start").alias("test_week"),
                       F.posexplode(F.arrays_zip(F.col("total_curve").alias("a"), F.col("_prev").alias("p"),
                                                 F.col("_first").alias("f"))).alias("pos", "z"))
    o = F.col("origin")
    naive = F.col("z.p")
    drift = F.col("z.p") + (F.col("z.p") - F.col("z.f")) / (o - 1)
    base = long.select(*keys, "origin", "test_week", F.col("pos").cast("int").alias("pos"),
                       F.col("z.a").alias("actual"), naive.alias("naive"), drift.alias("drift"))
    return base.unpivot([*keys, "origin", "test_week", "pos", "actual"], ["naive", "drift"],
                        "method", "prediction") \
        .withColumn("date", F.date_add("test_week", F.col("pos"))) \
        .withColumn("n_train", o)


def next_week_naive_drift(curves: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Next week's curve by random walk and by drift, per weekday position."""
    long = curves.select(*keys, "week_start", F.posexplode("total_curve").alias("pos", "x"))
    agg = long.groupBy(*keys, "pos").agg(
        F.max_by("x", "week_start").alias("last"), F.min_by("x", "week_start").alias("first"),
        F.count(F.lit(1)).cast("int").alias("n_weeks"), F.max("week_start").alias("_last_week"))
    drift = F.when(F.col("n_weeks") > 1, F.col("last") + (F.col("last") - F.col("first")) / (F.col("n_weeks") - 1))
    return agg.select(*keys, F.date_add("_last_week", 7).alias("target_week"), F.col("pos").cast("int").alias("pos"),
                      F.col("last").alias("naive"), drift.alias("drift"), "n_weeks")
