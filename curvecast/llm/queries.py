"""Jobs over a folder of corpus tables: each takes (spark, tables_dir) and returns one result table.

They apply an operator of this package to its whole table and reduce its output
to keys, counts, places and checksums.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curvecast.llm import (decontamination, fingerprints, language, lexical_search, packing, personal_data, quality, secrets, similar_texts,
                           source_divergence, token_files, top_scores, toxicity)
from curvecast.llm.spans import count_kind, listed
from curvecast.llm.tables import in_fold, read, saved
from curvecast.session import work_path

SHINGLE_WORDS, MOST_BITS = 3, 3  # of the near-duplicate fingerprints
TOXIC_SAMPLE = 1500  # documents of each label that train the toxicity model at most


def vocabulary(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's pieces of at most 1024 tokens lie in as few sequences as the search finds."""
    docs = read(spark, tables_dir, "documents")
    return packing.pack_documents(docs, vocabulary("byte_bpe_50k.json"), end_id=2).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint and the smallest doc_id of its group of near duplicates."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    found = fingerprints.near_duplicates(docs, SHINGLE_WORDS, MOST_BITS)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's language, as learned from the other three quarters' texts and lang."""
    docs = read(spark, tables_dir, "documents")
    held_out = in_fold(F.col("doc_id"), 4, 2)
    models = language.train_language_models(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language.identify(docs, models).alias("found")).select(
        "doc_id", "held_out", "found.lang_pred", "found.score", "found.cross_entropy", "found.rejected")


def token_file_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' ids to coded files and check them on reading: start, number and checksum of ids."""
    path = work_path(spark, "corpus", "token_files")
    token_files.write_token_files(read(spark, tables_dir, "documents"), path, vocabulary("word_bpe_49k.json"), end_id=1)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item's words, with the item and the size of the shared stretch."""
    docs = read(spark, tables_dir, "documents")
    leaks = decontamination.benchmark_overlaps(docs, read(spark, tables_dir, "benchmark"))
    return docs.select("doc_id", F.explode(leaks).alias("leak")).select("doc_id", "leak.*")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of secrets in every document: counts, a checksum of the strong ones, and all spans."""
    found = secrets.find_secrets(read(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", *(count_kind(F.col("strong_spans"), k).alias(f"n_{k}") for k in secrets.BASE_KINDS),
                        F.sha2(listed(F.col("strong_spans")), 256).alias("base_sha256"), listed(F.col("secret_spans")).alias("spans"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of personal data and of terms that disclose it: counts, a checksum of the former, and all spans."""
    found = personal_data.find_personal_data(read(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", *(count_kind(F.col("base"), k).alias(f"n_{k}") for k in personal_data.BASE_KINDS),
                        F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.col("all")).alias("spans"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's quality score, as learned from the labels of the other three quarters."""
    held_out = in_fold(F.col("doc_id"), 4, 2)
    docs = saved(read(spark, tables_dir, "documents").select(
        "doc_id", held_out.alias("held_out"), quality.document_statistics(F.col("text")).alias("statistics")), "statistics")
    labels = read(spark, tables_dir, "labels").where("quality is not null").select("doc_id", F.col("quality").alias("label"))
    model = quality.train_quality(docs.where("not held_out").join(labels, "doc_id").select("statistics", "label"))
    return scored(docs.select("doc_id", "held_out", quality.quality_score(F.col("statistics"), model).alias("score")))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's toxicity score and offending places, as learned from the labels of the other two thirds."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text", in_fold(F.col("doc_id"), 3, 1).alias("held_out"))
    labels = read(spark, tables_dir, "labels").where(F.col("toxic").isNotNull() & ~in_fold(F.col("doc_id"), 3, 1))
    known = labels.select("doc_id", F.col("toxic").alias("label"))
    model = toxicity.train_toxicity(*toxicity.labelled_sample(docs, known, TOXIC_SAMPLE))
    found = docs.select("doc_id", "held_out", toxicity.toxic_words(docs, model).alias("found"))
    return scored(found.select("doc_id", "held_out", "found.score", "found.spans"))


def scored(df: DataFrame) -> DataFrame:
    """Add predicted: 1 from a score of 0.7."""
    rest = [c for c in df.columns if c not in ("doc_id", "held_out", "score")]
    return df.select("doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), *rest)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector."""
    vectors = read(spark, tables_dir, "embeddings").select("vec_id", top_scores.whole_components(F.col("embedding")).alias("parts"))
    return top_scores.top_scores(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def source_word_use(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far every source's words lie from those of the other sources of its language, and the words it prefers."""
    return source_divergence.source_divergence(read(spark, tables_dir, "documents"))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item's words best."""
    return lexical_search.best_documents(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's number of four-word shingles and the smallest doc_id of its group, linked at 85% overlap."""
    return similar_texts.similar_texts(read(spark, tables_dir, "documents"))
