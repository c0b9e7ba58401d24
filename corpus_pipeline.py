"""Prepare a document table for training: keep known languages and one of each group of near duplicates, drop
documents that hold benchmark passages, take secrets out and pack what is left into sequences.

Each stage takes (spark, docs, tables_dir) and returns a table.  All but the last
return the columns they were given.  Columns that docs may have beside doc_id and
text pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curvecast.llm import decontamination, fingerprints, language, packing, secrets
from curvecast.llm.queries import MOST_BITS, SHINGLE_WORDS, vocabulary
from curvecast.llm.tables import read, saved


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters and those that no language seen in docs explains."""
    return docs.where(~language.identify(docs, language.train_language_models(docs))["rejected"])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest doc_id, once if it is repeated."""
    return fingerprints.one_of_each_group(docs, SHINGLE_WORDS, MOST_BITS)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold the words of a benchmark item."""
    return docs.where(F.size(decontamination.benchmark_overlaps(docs, read(spark, tables_dir, "benchmark"))) == 0)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    found = secrets.find_secrets(docs)
    return found.withColumn("text", secrets.redact(F.col("text"), F.col("secret_spans"))).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Places of all documents' pieces in training sequences."""
    return packing.pack_documents(docs, vocabulary("byte_bpe_50k.json"), end_id=2)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark", drop_benchmark_passages),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each to the written result of the one before it."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, tables_dir), name)
    return STAGES[-1][1](spark, docs, tables_dir)
