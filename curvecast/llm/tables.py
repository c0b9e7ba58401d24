"""Small helpers the corpus operators share: reading, writing intermediate tables and splitting rows by key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curvecast.session import work_path


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a table under the shared work folder and read it back.

    What follows then restarts from files every executor sees, so a lost
    executor costs only its own tasks.
    """
    path = work_path(df.sparkSession, "corpus", name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_fold(key: Column, folds: int, fold: int) -> Column:
    """Whether a row's key falls into one fold: crc32 of the key as text, modulo folds (a null key: false)."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds == fold, F.lit(False))
