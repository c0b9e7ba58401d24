"""Clean the raw daily presence exports into one typed row per zone and date.

The source system re-exports days: late rows arrive weeks after the day, some
days get corrected with another total, and a few rows are exact repeats.  The
clean table keeps, per (site_id, zone_id, date), the latest export.  Rows whose
date text does not parse go to a quarantine table instead of being dropped
silently.

Scale: the exports are dealt by (site_id, zone_id, date), or by week, before the
latest is chosen, so a hot series (even a third of all raw rows) is spread over
its days or weeks rather than sent to one task.  Choosing a part before the
exchange would first sort each whole input split, which spills once splits are
large, and saves little: few exports are repeats.  After cleaning, a series
holds at most one row per calendar day, so the later per-series windows and
weekly aggregates shuffle bounded groups.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curvecast.functions.curves import CURVE_LEN
from curvecast.functions.dates import parse_day_first, week_start, weekday_number

SERIES_KEYS = ["site_id", "zone_id"]
DAILY_KEYS = ["site_id", "zone_id", "date"]

CLEAN_COLUMNS = [
    "site_id", "zone_id", "date", "total", "d1", "d2", "d3", "d4",
    "public_holiday", "bridge_day", "holiday", "weekday_name", "temp", "rain",
    "strike_other", "strike_national", "strike_rail", "strike_prof", "bookings",
    "exported_at", "n_versions",
]

# Stored calendar columns that the clean table can carry for validation.
CALENDAR_COLUMNS = ["week", "year", "week_label"]

NUMERIC_COLUMNS = [
    "total", "d1", "d2", "d3", "d4", "public_holiday", "bridge_day", "holiday",
    "temp", "rain", "strike_other", "strike_national", "strike_rail", "strike_prof", "bookings",
]

_PAYLOAD = [
    "total", "d1", "d2", "d3", "d4", "public_holiday", "bridge_day", "holiday",
    "weekday_name", "week", "year", "week_label", "temp", "rain",
    "strike_other", "strike_national", "strike_rail", "strike_prof", "bookings", "exported_at",
]


def nan_to_null(c: str):
    col = F.col(c)
    return F.when(~F.isnan(col), col)


def with_parsed_date(raw: DataFrame) -> DataFrame:
    return raw.withColumn("date", parse_day_first("date_text"))


def quarantine_rows(raw: DataFrame) -> DataFrame:
    """Raw rows whose date text is not a real day-first date, with the reason."""
    parsed = with_parsed_date(raw)
    return (parsed.filter(F.col("date").isNull())
            .withColumn("reason", F.when(F.col("date_text").isNull(), "null_date")
                        .when(F.trim("date_text") == "", "empty_date")
                        .otherwise("unparseable_date"))
            .drop("date"))


def clean_daily(raw: DataFrame, keep_calendar: bool = False, columns: Sequence[str] | None = None) -> DataFrame:
    """Latest export per (site_id, zone_id, date).

    The winner has the latest exported_at; ties go to the larger total (NULL
    lowest), then the larger bookings, then the remaining columns so that the
    result never depends on input order.  NaN temperatures and rain become
    NULL, the weekday name is trimmed and lower-cased, and n_versions counts
    the input rows of the key, exact repeats included.  With columns, only the
    keys and those columns are returned.
    """
    return latest_per_day(with_parsed_date(raw).filter(F.col("date").isNotNull()), keep_calendar, columns)


def deciding_columns(columns: Sequence[str] | None = None) -> list[str]:
    """The columns that rank the exports of a day, in order, up to the last wanted one.

    A column decides only between rows that are equal in all columns before it,
    so those after the last wanted one cannot change the result.
    """
    ordered = ["exported_at", "total", "bookings", *(c for c in _PAYLOAD if c not in ("exported_at", "total", "bookings"))]
    return ordered if columns is None else ordered[:1 + max((ordered.index(c) for c in columns), default=0)]


def latest_weeks(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The working weeks of the clean rows, as `week_summary` gives them, straight from the exports.

    Each weekday's latest export is chosen while the week is put together, so the
    exports move once.
    """
    latest = F.struct(*deciding_columns(columns))
    days = [f"_day{d}" for d in range(CURVE_LEN)]
    weeks = (with_parsed_date(raw).filter(weekday_number("date") < CURVE_LEN)
             .withColumn("week_start", week_start("date"))
             .repartition(*SERIES_KEYS, "week_start").groupBy(*SERIES_KEYS, "week_start")
             .agg(*[F.max(F.when(weekday_number("date") == d, latest)).alias(day) for d, day in enumerate(days)]))

    def count(held: Callable[[str], Column]) -> Column:
        return sum((held(day).cast("int") for day in days), F.lit(0))

    out = [count(lambda day: F.col(day).isNotNull()).alias("n_days")]
    for c in columns:
        value = nan_to_null if c in ("temp", "rain") else F.col
        out.append(F.array(*[value(f"{day}.{c}").cast("double") for day in days]).alias(f"{c}_curve"))
        out.append(count(lambda day: F.col(day).isNotNull() & value(f"{day}.{c}").isNull()).cast("long").alias(f"{c}_nulls"))
    return weeks.select(*SERIES_KEYS, "week_start", *out)


def latest_per_day(parsed: DataFrame, keep_calendar: bool = False, columns: Sequence[str] | None = None) -> DataFrame:
    """The latest-export choice of `clean_daily` over rows that already carry a typed `date`."""
    order = F.struct(*deciding_columns(columns))
    agg = (parsed.repartition(*DAILY_KEYS).groupBy(*DAILY_KEYS)
           .agg(F.max(order).alias("w"), F.count(F.lit(1)).alias("n_versions")))
    cols = [F.col(k) for k in DAILY_KEYS]
    for c in _PAYLOAD:
        if c not in columns if columns is not None else c in CALENDAR_COLUMNS and not keep_calendar:
            continue
        v = F.col("w." + c)
        if c in ("temp", "rain"):
            v = F.when(~F.isnan(v), v)
        elif c == "weekday_name":
            v = F.lower(F.trim(v))
        cols.append(v.alias(c))
    if columns is None:
        cols.append(F.col("n_versions"))
    out = agg.select(*cols)
    order_cols = [c for c in CLEAN_COLUMNS if c in out.columns]
    extra = [c for c in out.columns if c not in order_cols]
    return out.select(*order_cols, *extra)
