"""Exact top-k inner-product search over an impact-ordered index, score at a time.

Vectors are compared as whole numbers.  The vectors are dealt into blocks; in a
block, the postings (dimension, vector, component) are kept in segments by the
size of the component, largest first.  Queries add up one segment after another.
What a vector still lacks is at most the query's length times the length of the
vector's components yet unread, so a vector that cannot reach the k-th best sum
even then is out for certain.  Once few possible members remain, their scores are
computed exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 16_384
QUERIES = 1024
RESULT = "query_id {0}, vec_id {0}, score long"


def whole_components(embedding: Column, scale: int = 256) -> Column:
    """floor(scale * x) of every component; null if the vector is null, or holds a null or non-finite component."""
    odd = F.exists(embedding, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~odd, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale)))


def impact_segments(vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Segments of postings by descending size of the component, each with the length of what stays unread after it.

    A segment holds the components between one power of two and the next, the
    others as 0; the last segment holds all small ones.
    """
    size = np.abs(vectors)
    top = int(size.max(initial=1)).bit_length()
    edges = [*(2 ** np.arange(top - 1, max(top - 5, 0), -1)).tolist(), 0]
    segments, above = [], np.inf
    for edge in edges:
        part = np.where((size >= edge) & (size < above), vectors, 0)
        rest = np.sqrt((np.where(size < edge, vectors, 0).astype(float) ** 2).sum(1))
        segments.append((part.astype(float), rest))
        above = edge
    return segments


def best_in_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """(query, vector, score) of each query's k best vectors of a block; ties go to smaller ids, own rows are left out."""
    sums = np.zeros((len(queries), len(vectors)))
    own = query_ids[:, None] == ids[None, :]
    sums[own] = -np.inf
    length = np.sqrt((queries.astype(float) ** 2).sum(1))
    k = min(k, len(vectors))
    possible = None
    for part, rest in impact_segments(vectors):
        sums += queries.astype(float) @ part.T
        lacking = length[:, None] * rest[None, :] * (1 + 1e-9) + 1e-6
        least = np.partition(sums - lacking, len(vectors) - k, axis=1)[:, len(vectors) - k]
        possible = sums + lacking >= least[:, None]
        if possible.sum() <= 20 * k * len(queries):
            break  # the proof leaves few enough to rescore
    found = []
    for q, row in enumerate(possible & ~own):
        at = np.flatnonzero(row)
        scores = vectors[at] @ queries[q]
        best = np.lexsort((ids[at], -scores))[:k]
        found += [(q, int(at[b]), int(scores[b])) for b in best]
    return found


def top_scores(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Each query's k highest inner products with the vectors: query_id, rank (from 1), vec_id, score.

    Both tables hold vec_id and parts (whole numbers, all of one length); null
    parts take no part.  Every row but those with the query's own vec_id is a
    candidate; a repeated row counts each time.  Queries that share a vec_id
    count as one, the smaller vector standing for them.  Every block of queries
    meets every block of vectors, and no task holds more than one of each.
    """
    key = vectors.schema["vec_id"].dataType.simpleString()
    vectors = vectors.where("parts is not null and vec_id is not null").select("vec_id", "parts")
    queries = queries.where("parts is not null and vec_id is not null").groupBy("vec_id").agg(F.min("parts").alias("parts"))
    blocks, sets = (max(1, -(-df.count() // size)) for df, size in ((vectors, BLOCK), (queries, QUERIES)))
    deal = lambda n, seed: F.pmod(F.xxhash64("vec_id", "parts", F.lit(seed)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.select("vec_id", "parts", deal(sets, 1).alias("query_set"), every(blocks).alias("block"))
    # Repeated rows are dealt by their place among themselves too, so that none fills a block.
    right = vectors.withColumn("copy", F.monotonically_increasing_id()).select(
        "vec_id", "parts", F.pmod(F.xxhash64("vec_id", "parts", "copy"), F.lit(blocks)).cast("int").alias("block"), every(sets).alias("query_set"))

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(held):
            return pd.DataFrame({"query_id": asked.vec_id[:0], "vec_id": asked.vec_id[:0], "score": pd.Series(dtype="int64")})
        query_ids, ids = asked.vec_id.to_numpy(), held.vec_id.to_numpy()
        queries, vectors = np.stack(asked.parts).astype(np.int64), np.stack(held.parts).astype(np.int64)
        found = [(query_ids[i + q], ids[v], s) for i in range(0, len(queries), 128)
                 for q, v, s in best_in_block(queries[i:i + 128], query_ids[i:i + 128], vectors, ids, k)]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    near = left.groupBy("block", "query_set").cogroup(right.groupBy("block", "query_set")).applyInPandas(search, RESULT.format(key))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
