"""Reshape daily rows into weekly five-day curves and filter weeks.

A week is an ISO week keyed by its Monday (week_start).  Curves are built with
conditional aggregates (one per weekday and value column) rather than by
collecting lists: the aggregate is partial on the map side, codegen'd, and its
buffer is a fixed handful of values per week, whatever the data size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curvecast.functions.curves import CURVE_LEN, curve_has_no_null, curve_min
from curvecast.functions.dates import week_start, weekday_number

SERIES_KEYS = ["site_id", "zone_id"]
CURVE_COLUMNS = ["total", "temp", "rain", "bookings"]


def working_days(daily: DataFrame, date_col: str = "date") -> DataFrame:
    """Monday to Friday rows, whatever a stored weekday name says."""
    return daily.filter(weekday_number(date_col) < 5)


def weekend_rows_per_site(daily: DataFrame, date_col: str = "date") -> DataFrame:
    return (daily.filter(weekday_number(date_col) >= 5)
            .groupBy("site_id").agg(F.count(F.lit(1)).alias("n_weekend_rows")))


def days_above_floor(daily: DataFrame, col: str = "total", floor: float = 100) -> DataFrame:
    """Days whose value is strictly above the floor; each day is judged alone."""
    return daily.filter(F.col(col) > F.lit(floor))


def week_summary(daily: DataFrame, value_cols: Sequence[str] = CURVE_COLUMNS,
                 keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """One row per series and ISO week with any working-day row.

    The daily table must hold one row per series and date (the clean and
    enriched tables do), so n_days, the row count, is the number of distinct
    working dates; `<col>_curve` holds the value of each weekday, Monday first,
    NULL where the day is missing or its value is NULL; `<col>_nulls` counts
    the present days whose value is NULL.
    """
    wd = working_days(daily).withColumn("_dow", weekday_number("date")) \
        .withColumn("week_start", week_start("date"))
    aggs = [F.count(F.lit(1)).cast("int").alias("n_days")]
    for c in value_cols:
        aggs.append(F.array(*[F.max(F.when(F.col("_dow") == d, F.col(c))).cast("double")
                              for d in range(CURVE_LEN)]).alias(f"{c}_curve"))
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}_nulls"))
    return wd.groupBy(*keys, "week_start").agg(*aggs)


def complete_weeks(daily: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Every series week with a working-day row, flagged complete when all five days are present."""
    summary = week_summary(daily, value_cols=[], keys=keys)
    return summary.select(*keys, "week_start", "n_days", (F.col("n_days") == CURVE_LEN).alias("complete"))


def weekly_curves(daily: DataFrame, value_cols: Sequence[str] = CURVE_COLUMNS,
                  keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """`summary_curves` of a daily table."""
    return summary_curves(week_summary(daily, value_cols, keys), value_cols, keys)


def summary_curves(summary: DataFrame, value_cols: Sequence[str] = CURVE_COLUMNS,
                   keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Complete weeks of a `week_summary` without a missing value, as five-point curves per value column.

    week_index numbers the kept weeks of a series from 0 in time order.
    """
    keep = F.col("n_days") == CURVE_LEN
    for c in value_cols:
        keep = keep & curve_has_no_null(f"{c}_curve")
    w = Window.partitionBy(*keys).orderBy("week_start")
    return (summary.filter(keep)
            .withColumn("week_index", (F.row_number().over(w) - 1).cast("int"))
            .select(*keys, "week_start", "week_index", *[f"{c}_curve" for c in value_cols]))


def drop_low_weeks(curves: DataFrame, col: str = "total_curve", floor: float = 100) -> DataFrame:
    """Drop weeks where some day is below the floor; a lowest day equal to the floor stays."""
    return curves.filter(curve_min(col) >= F.lit(float(floor)))


def removed_weeks(daily: DataFrame, value_cols: Sequence[str] = CURVE_COLUMNS,
                  floor: float = 100, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Audit of the weeks the completeness, missing-value and floor filters remove.

    The first failing reason, in that order, is reported; kept weeks give no row.
    """
    summary = week_summary(daily, value_cols, keys)
    missing = F.lit(False)
    for c in value_cols:
        missing = missing | (F.col(f"{c}_nulls") > 0)
    reason = (F.when(F.col("n_days") < CURVE_LEN, "incomplete")
              .when(missing, "missing_value")
              .when(curve_min("total_curve") < F.lit(float(floor)), "below_floor"))
    return (summary.select(*keys, "week_start", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def chunk_curves(indexed: DataFrame, col: str = "total", size: int = CURVE_LEN,
                 keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Consecutive blocks of `size` retained days per series, whatever their dates.

    `indexed` carries idx, the 0-based position of the day in its series.  A
    NULL value stays in place; a short final block is dropped.
    """
    blocked = indexed.withColumn("block", F.floor(F.col("idx") / size).cast("int")) \
        .withColumn("_pos", (F.col("idx") % size).cast("int"))
    agg = blocked.groupBy(*keys, "block").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.array(*[F.max(F.when(F.col("_pos") == j, F.col(col))).cast("double") for j in range(size)])
        .alias(f"{col}_curve"))
    return agg.filter(F.col("_n") == size).drop("_n")
