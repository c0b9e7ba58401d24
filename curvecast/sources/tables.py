"""Explicit schemas of the raw source tables and a reader that enforces them.

Reading with a declared schema (rather than trusting whatever a file says)
keeps column types stable across exports and lets the Parquet scan prune
columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SITES = T.StructType([
    T.StructField("site_id", T.LongType()),
    T.StructField("site_code", T.StringType()),
    T.StructField("site_name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("capacity", T.LongType()),
    T.StructField("opened_on", T.DateType()),
    T.StructField("closed_on", T.DateType()),
])

PRESENCE_DAYS = T.StructType([
    T.StructField("site_id", T.LongType()),
    T.StructField("zone_id", T.LongType()),
    T.StructField("date_text", T.StringType()),
    T.StructField("total", T.LongType()),
    T.StructField("d1", T.LongType()),
    T.StructField("d2", T.LongType()),
    T.StructField("d3", T.LongType()),
    T.StructField("d4", T.LongType()),
    T.StructField("public_holiday", T.IntegerType()),
    T.StructField("bridge_day", T.IntegerType()),
    T.StructField("holiday", T.IntegerType()),
    T.StructField("weekday_name", T.StringType()),
    T.StructField("week", T.IntegerType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("week_label", T.StringType()),
    T.StructField("temp", T.DoubleType()),
    T.StructField("rain", T.DoubleType()),
    T.StructField("strike_other", T.IntegerType()),
    T.StructField("strike_national", T.IntegerType()),
    T.StructField("strike_rail", T.IntegerType()),
    T.StructField("strike_prof", T.IntegerType()),
    T.StructField("bookings", T.LongType()),
    T.StructField("exported_at", T.TimestampType()),
])

WEATHER_DAYS = T.StructType([
    T.StructField("site_id", T.LongType()),
    T.StructField("date_serial", T.LongType()),
    T.StructField("temp", T.DoubleType()),
    T.StructField("rain", T.DoubleType()),
])

STRIKE_DAYS = T.StructType([
    T.StructField("country_code", T.StringType()),
    T.StructField("date_text", T.StringType()),
    T.StructField("strike_other", T.IntegerType()),
    T.StructField("strike_national", T.IntegerType()),
    T.StructField("strike_rail", T.IntegerType()),
    T.StructField("strike_prof", T.IntegerType()),
])

ROOM_BOOKINGS = T.StructType([
    T.StructField("site_id", T.LongType()),
    T.StructField("start_date", T.StringType()),
    T.StructField("total_reservations", T.LongType()),
])

EXPORT_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("site_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("content", T.BinaryType()),
])

PRESENCE_WORKBOOKS = T.StructType([T.StructField("workbook_id", T.LongType()), *EXPORT_FILES.fields[1:]])

SCHEMAS: dict[str, T.StructType] = {
    "sites": SITES,
    "presence_days": PRESENCE_DAYS,
    "weather_days": WEATHER_DAYS,
    "strike_days": STRIKE_DAYS,
    "room_bookings": ROOM_BOOKINGS,
    "export_files": EXPORT_FILES,
    "presence_workbooks": PRESENCE_WORKBOOKS,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one source table of a folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
