"""Typed daily covariate tables: weather per site, strikes per country, bookings per site.

Each raw feed has its own date encoding (spreadsheet serials, day-first text,
ISO text) and its own kind of dirt.  These jobs return one row per key and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curvecast.functions.dates import parse_day_first, parse_iso_date, serial_to_date

STRIKE_FLAGS = ["strike_other", "strike_national", "strike_rail", "strike_prof"]


def weather_daily(raw: DataFrame) -> DataFrame:
    """One weather row per (site_id, date) from readings keyed by serial day.

    Rows without a serial are dropped and NaN readings count as missing.  When
    rows of a key disagree, a reading beats a missing one and the largest
    reading wins, per column.
    """
    typed = (raw.filter(F.col("date_serial").isNotNull())
             .select("site_id", serial_to_date("date_serial").alias("date"),
                     F.when(~F.isnan("temp"), F.col("temp")).alias("temp"),
                     F.when(~F.isnan("rain"), F.col("rain")).alias("rain")))
    return (typed.groupBy("site_id", "date")
            .agg(F.max("temp").alias("temp"), F.max("rain").alias("rain"),
                 F.count(F.lit(1)).alias("n_rows")))


def strike_daily(raw: DataFrame) -> DataFrame:
    """One row of 0/1 strike flags per (country, date); a strike recorded once counts."""
    typed = raw.select(F.upper(F.trim("country_code")).alias("country"),
                       parse_day_first("date_text").alias("date"), *STRIKE_FLAGS)
    return (typed.filter(F.col("date").isNotNull())
            .groupBy("country", "date")
            .agg(*[F.max(c).cast("int").alias(c) for c in STRIKE_FLAGS]))


def bookings_daily(raw: DataFrame) -> DataFrame:
    """One booking total per (site_id, date).

    Exact repeats count once; the remaining distinct rows of a day are summed
    (partial rows of a day add up).  Both steps aggregate partially before
    their exchange, so repeats of a busy site-day collapse map-side instead of
    landing in one task.
    """
    typed = (raw.withColumn("date", parse_iso_date("start_date"))
             .filter(F.col("date").isNotNull()))
    distinct_rows = typed.select("site_id", "date", "start_date", "total_reservations").distinct()
    return (distinct_rows.groupBy("site_id", "date")
            .agg(F.sum("total_reservations").cast("long").alias("total_reservations")))


def site_countries(sites: DataFrame) -> DataFrame:
    return sites.select("site_id", F.upper(F.trim("country_code")).alias("country"))
