"""Ingest export files as they land, parsing each file exactly once.

The Parquet file source records in its checkpoint which files each
micro-batch consumed, so a file is parsed once.  Every batch writes its typed
rows and quarantine into folders named by batch id, overwritten on replay, so
a restart after a crash re-creates the same rows instead of adding them twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from curvecast.sources import exports as X
from curvecast.sources.tables import EXPORT_FILES


def write_batch(batch: DataFrame, batch_id: int, output_dir: str, quarantine_dir: str) -> None:
    good, bad = X.ingest(batch)
    good.write.mode("overwrite").parquet(f"{output_dir}/batch={batch_id}")
    bad.write.mode("overwrite").parquet(f"{quarantine_dir}/batch={batch_id}")


def start_export_ingest(spark: SparkSession, source_dir: str, output_dir: str, quarantine_dir: str,
                        checkpoint_dir: str, max_files_per_trigger: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Start the ingest stream over Parquet files of export records landing in source_dir."""
    reader = spark.readStream.schema(EXPORT_FILES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (reader.parquet(source_dir).writeStream.option("checkpointLocation", checkpoint_dir)
              .foreachBatch(lambda df, bid: write_batch(df, bid, output_dir, quarantine_dir)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_ingested(spark: SparkSession, output_dir: str) -> DataFrame:
    schema = ("file_id bigint, site_id bigint, line_no int, date date, total bigint, d1 bigint, d2 bigint, "
              "d3 bigint, d4 bigint, jour_ferie int, pont_conge int, holiday int, weekday_name string, "
              "temp double, rain double, strike_other int, strike_national int, strike_rail int, "
              "strike_prof int, bookings bigint, batch bigint")
    return spark.read.schema(schema).parquet(output_dir).drop("batch")
