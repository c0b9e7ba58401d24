"""Write the token ids of a corpus as compressed binary segments in document order, and read them back.

Each row of a written table is one segment: the ids of neighbouring documents
as coded by range_coder, with the documents' keys and lengths beside it.  Spark's
own writer stores the rows, so a lost task leaves no half-written file, and the
table works on any storage that Spark reads.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curvecast.llm import range_coder
from curvecast.llm.word_ids import encoder

SEGMENT_IDS = 4_000_000


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, segment_ids: int = SEGMENT_IDS) -> None:
    """Encode every whole text, add the end id and write the segments in ascending doc_id order.

    A null or empty text gives the end id alone; null keys come first; rows
    with the same key stand side by side.  A segment closes once it holds
    segment_ids ids, so memory is bounded by that and the longest document.
    """
    end = np.array([end_id], "<u4").tobytes()
    key = docs.schema["doc_id"].dataType

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = encoder(tokenizer).encode, TaskContext.get().partitionId()
        keys, texts, held, number = [], [], 0, 0

        def segment() -> pa.RecordBatch:
            lengths = [len(t) // 4 for t in texts]
            coded = range_coder.encode(np.frombuffer(b"".join(texts), "<u4"))
            columns = [pa.array([part], pa.int32()), pa.array([number], pa.int32()), pa.array([sum(lengths)], pa.int64()),
                       pa.array([keys], pa.list_(key_type)), pa.array([lengths], pa.list_(pa.int64())), pa.array([coded], pa.binary())]
            return pa.RecordBatch.from_arrays(columns, ["part", "segment", "n_tokens", "doc_ids", "lengths", "content"])

        for batch in (b.slice(i, 1024) for b in batches for i in range(0, b.num_rows, 1024)):
            key_type = batch.schema.field(0).type
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = encode(text) + end
                keys.append(doc_id)
                texts.append(ids)
                held += len(ids) // 4
                if held >= segment_ids:
                    yield segment()
                    keys, texts, held, number = [], [], 0, number + 1
        if keys:
            yield segment()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, f"part int, segment int, n_tokens long, doc_ids array<{key.simpleString()}>, "
                              "lengths array<long>, content binary").write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per written document: doc_id, start (ids of all documents before it), n_tokens and ids (bytes)."""
    files = spark.read.parquet(path)
    key = files.schema["doc_ids"].dataType.elementType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, 1) for b in batches for i in range(b.num_rows)):
            segment_start, doc_ids, lengths, content = batch.columns
            ids = range_coder.decode(content[0].as_py()).astype("<u4").tobytes()
            lengths = np.array(lengths[0].as_py(), np.int64)
            ends = np.cumsum(lengths)
            starts = segment_start[0].as_py() + ends - lengths
            keys = doc_ids.flatten()
            for i in range(0, len(keys), 1024):
                one = slice(i, i + 1024)
                texts = [ids[4 * (e - n):4 * e] for e, n in zip(ends[one].tolist(), lengths[one].tolist())]
                yield pa.RecordBatch.from_arrays([keys[one], pa.array(starts[one]), pa.array(lengths[one]), pa.array(texts, pa.binary())],
                                                 ["doc_id", "start", "n_tokens", "ids"])

    # Totals of the parts come first, so that no window spans more than one row a part or one part's segments.
    earlier = lambda w: F.coalesce(F.sum("n_tokens").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    segments = files.select("part", "segment", "n_tokens")
    parts = segments.groupBy("part").agg(F.sum("n_tokens").alias("n_tokens")).select("part", earlier(Window.orderBy("part")).alias("part_start"))
    starts = segments.withColumn("segment_start", earlier(Window.partitionBy("part").orderBy("segment"))).join(parts, "part").select(
        "part", "segment", (F.col("part_start") + F.col("segment_start")).alias("segment_start"))
    # Segments learn their start while still coded, so that no ids are shuffled; starts are one short row for each segment.
    return files.join(F.broadcast(starts), ["part", "segment"]).select("segment_start", "doc_ids", "lengths", "content").mapInArrow(
        read, f"doc_id {key}, start long, n_tokens long, ids binary")
