"""Join clean daily presence to weather, strike and booking covariates.

The three covariate feeds are first combined into one table keyed by
(site_id, date): strikes are keyed by country, so they reach sites through the
site table.  That covariate table has one row per site and day, far fewer
than presence rows (one per zone and day), and presence joins it once on
(site_id, date).  Adaptive execution turns that join into a broadcast join when
the measured covariate side is small, and into a sort-merge join otherwise;
no side is broadcast on trust.  A hot site spreads over its days, so the join
keys are never skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curvecast.sources.covariates import STRIKE_FLAGS

OWN_COLUMNS = ["total", "d1", "d2", "d3", "d4", "public_holiday", "bridge_day", "holiday"]
ENRICHED_COLUMNS = ["site_id", "zone_id", "date", *OWN_COLUMNS, "temp", "rain", *STRIKE_FLAGS, "bookings"]


def site_covariates(weather: DataFrame, strikes: DataFrame, bookings: DataFrame,
                    site_country: DataFrame) -> DataFrame:
    """One row per (site_id, date) present in all three feeds."""
    site_strikes = site_country.join(strikes, "country", "inner").drop("country")
    return (weather.select("site_id", "date", "temp", "rain")
            .join(site_strikes, ["site_id", "date"], "inner")
            .join(bookings.select("site_id", "date", F.col("total_reservations").alias("bookings")),
                  ["site_id", "date"], "inner"))


def enrich_daily(clean: DataFrame, weather: DataFrame, strikes: DataFrame, bookings: DataFrame,
                 site_country: DataFrame) -> DataFrame:
    """Inner-join presence with every covariate; a day missing from any feed drops out."""
    cov = site_covariates(weather, strikes, bookings, site_country)
    own = clean.select("site_id", "zone_id", "date", *OWN_COLUMNS)
    return own.join(cov, ["site_id", "date"], "inner").select(*ENRICHED_COLUMNS)
