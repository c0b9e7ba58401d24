"""Shared inputs of the jobs: the raw source tables of a folder and the clean tables derived from them.

Every job reads a folder of source tables (one Parquet table per name) and
derives what it needs lazily, so Catalyst sees one plan from scan to result and
prunes columns and pushes filters into the scans.  Tables that a job must
persist are written under the session's shared work folder.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curvecast.operators.history import complete_total_weeks
from curvecast.operators.weekly import CURVE_COLUMNS, summary_curves, week_summary
from curvecast.session import work_path
from curvecast.sources import covariates, presence
from curvecast.sources.tables import read_table, table_path


# Setting that lets jobs of one session reuse the clean tables an earlier job wrote.
REUSE_CONF = "curvecast.reuse.written"

# (application id, source table fingerprint, table name) -> path of a table written in this session.
_WRITTEN: dict[tuple[str, str, str], str] = {}

CLEAN_SOURCES = ("presence_days",)
ENRICHED_SOURCES = ("presence_days", "weather_days", "strike_days", "room_bookings", "sites")


class SourceTables:
    """The source tables of one folder and the clean daily tables built on them.

    load_presence_days and enrich_daily_presence write the clean and enriched
    daily tables; later jobs of the same session over the same, unchanged
    source files read those tables instead of re-deriving them, as the jobs of
    a daily pipeline would.  Setting curvecast.reuse.written to false makes
    every job derive them from the raw tables.
    """

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self._noted: dict[str, str] = {}

    def note_sources(self, names: tuple[str, ...]) -> str:
        """Path, length and time of every file of some tables, nested ones too, as one text of checksums.

        A table is looked at once, so the text stands for the files that were there
        before it was read: a file that arrives later is noticed by the next job.
        Works on any storage, with one Spark job for all tables not seen yet.
        """
        new = [n for n in names if n not in self._noted]
        if new:
            files = (self.spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                     .load([table_path(self.tables_dir, n) for n in new]).select("path", "length", "modificationTime"))
            table = F.regexp_extract("path", f"/({'|'.join(new)})[.]parquet(/[^/]*)*$", 1)
            sums = files.groupBy(table.alias("table")).agg(F.count("*").alias("n"), F.sum(
                F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")).alias("total")).collect()  # one row for each table
            self._noted |= dict.fromkeys(new, "0:0") | {r.table: f"{r.n}:{r.total}" for r in sums}
        return "|".join(f"{n}:{self._noted[n]}" for n in names)

    def _reuse_key(self, name: str, sources: tuple[str, ...]) -> tuple[str, str, str] | None:
        if self.spark.conf.get(REUSE_CONF, "true").lower() != "true":
            return None
        return (self.spark.sparkContext.applicationId, self.note_sources(sources), name)

    def written(self, name: str, sources: tuple[str, ...]) -> DataFrame | None:
        key = self._reuse_key(name, sources)
        if key is not None and key in _WRITTEN:
            return self.spark.read.parquet(_WRITTEN[key])
        return None

    def remember(self, name: str, path: str, sources: tuple[str, ...]) -> None:
        key = self._reuse_key(name, sources)
        if key is not None:
            _WRITTEN[key] = path

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    # --- clean daily tables -------------------------------------------------

    @cached_property
    def clean_daily(self) -> DataFrame:
        """One latest-export row per (site_id, zone_id, date)."""
        reused = self.written("clean_daily", CLEAN_SOURCES)
        return reused if reused is not None else presence.clean_daily(self.raw("presence_days"))

    def clean_columns(self, *columns: str) -> DataFrame:
        """The keys and some columns of the clean rows, without shuffling what they do not depend on."""
        reused = self.written("clean_daily", CLEAN_SOURCES)
        if reused is not None:
            return reused.select(*presence.DAILY_KEYS, *columns)
        return presence.clean_daily(self.raw("presence_days"), columns=columns)

    def week_summary(self, *columns: str) -> DataFrame:
        """`week_summary` of the clean rows."""
        reused = self.written("clean_daily", CLEAN_SOURCES)
        if reused is not None:
            return week_summary(reused, columns)
        return presence.latest_weeks(self.raw("presence_days"), columns)

    @cached_property
    def curves(self) -> DataFrame:
        """Curves of total, temperature, rain and bookings of every complete week without a missing value."""
        return summary_curves(self.week_summary(*CURVE_COLUMNS))

    @cached_property
    def total_weeks(self) -> DataFrame:
        """The total curve of every week whose five working days have one."""
        return complete_total_weeks(self.week_summary("total"))

    @cached_property
    def clean_daily_with_calendar(self) -> DataFrame:
        """The clean rows with the stored week, year and week label of the winning export."""
        return presence.clean_daily(self.raw("presence_days"), keep_calendar=True)

    @cached_property
    def quarantine(self) -> DataFrame:
        return presence.quarantine_rows(self.raw("presence_days"))

    @cached_property
    def weather(self) -> DataFrame:
        return covariates.weather_daily(self.raw("weather_days"))

    @cached_property
    def strikes(self) -> DataFrame:
        return covariates.strike_daily(self.raw("strike_days"))

    @cached_property
    def bookings(self) -> DataFrame:
        return covariates.bookings_daily(self.raw("room_bookings"))

    @cached_property
    def site_country(self) -> DataFrame:
        return covariates.site_countries(self.raw("sites"))

    @cached_property
    def enriched_daily(self) -> DataFrame:
        from curvecast.operators.enrich import OWN_COLUMNS, enrich_daily
        reused = self.written("enriched_daily", ENRICHED_SOURCES)
        if reused is not None:
            return reused
        return enrich_daily(self.clean_columns(*OWN_COLUMNS), self.weather, self.strikes, self.bookings, self.site_country)

    # --- persistence ----------------------------------------------------------

    def output_path(self, name: str) -> str:
        return work_path(self.spark, "outputs", name)

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> str:
        """Write a table to a fresh folder under the shared work folder and return its path."""
        path = self.output_path(name)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def persist(self, df: DataFrame, name: str) -> DataFrame:
        """Write a table and read it back, cutting the lineage of what follows."""
        return self.spark.read.parquet(self.write(df, name))

    def publish(self, df: DataFrame, name: str, sources: tuple[str, ...]) -> DataFrame:
        """Write a shared clean table, let later jobs of this session reuse it, and read it back."""
        path = self.write(df, name)
        self.remember(name, path, sources)
        return self.spark.read.parquet(path)
