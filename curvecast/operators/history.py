"""Decide which series have enough history for the daily and the weekly models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curvecast.operators.weekly import week_summary, working_days
from curvecast.functions.curves import curve_has_no_null

SERIES_KEYS = ["site_id", "zone_id"]


def complete_total_weeks(summary: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Weeks of a `week_summary` whose five working days are all present with a non-null total."""
    return summary.filter((F.col("n_days") == 5) & curve_has_no_null("total_curve")) \
        .select(*keys, "week_start", "total_curve")


def usable_series(daily: DataFrame, lookback: int = 7, min_daily: int = 30,
                  weekly_lost: int = 3, min_weekly: int = 13, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Per series: n_days (working days with a total), n_weeks (complete weeks) and both verdicts.

    daily_ok needs `min_daily` rows left after the first `lookback` are spent on
    lags; weekly_ok needs `min_weekly` samples after `weekly_lost` weeks are
    spent on lags and the lead.  Every series of the table gets a row.
    """
    series = daily.select(*keys).distinct()
    n_days = (working_days(daily).filter(F.col("total").isNotNull())
              .groupBy(*keys).agg(F.count(F.lit(1)).alias("n_days")))
    n_weeks = complete_total_weeks(week_summary(daily, ["total"], keys), keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("n_weeks"))
    out = (series.join(n_days, list(keys), "left").join(n_weeks, list(keys), "left")
           .fillna(0, ["n_days", "n_weeks"]))
    return out.select(*keys, F.col("n_days").cast("long"), F.col("n_weeks").cast("long"),
                      (F.col("n_days") - lookback >= min_daily).alias("daily_ok"),
                      (F.col("n_weeks") - weekly_lost >= min_weekly).alias("weekly_ok"))
