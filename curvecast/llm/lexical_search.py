"""The documents that best match each of a set of texts, by weighted terms in exact whole numbers.

A first pass counts the searched terms in every document and writes the counts;
they also give the terms' weights.  Then each task goes through its documents in
chunks of similar length.  For every item it groups a chunk's documents by the
mask of terms they hold.  No document of a mask can score more than the sum of
its terms' highest scores in the chunk, so masks are evaluated by falling bound
until none can reach the places found so far.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curvecast.llm.tables import saved
from curvecast.llm.terms import term_bytes, terms_of

LETTERS_AND_DIGITS = term_bytes(digits=True)
BLOCK_TERMS = 16_384  # different terms of the items that are searched for together
DENSE_CELLS = 1 << 24  # terms times documents that are held as a table at once
MASKS_AT_ONCE = 32


@dataclass
class Items:
    """Items searched for together: their ids, the numbers of their terms with repeats, and the terms' numbers."""

    ids: list
    terms: list[Counter]
    numbers: dict[bytes, int]


def item_blocks(rows: Iterable, most: int) -> Iterator[Items]:
    """Items (id, text) in blocks of about so many different terms; an item without terms is left out."""
    block = Items([], [], {})
    for item_id, text in rows:
        if len(block.numbers) >= most:
            yield block
            block = Items([], [], {})
        terms = terms_of((text or "").encode(), LETTERS_AND_DIGITS)
        if terms:
            block.ids.append(item_id)
            block.terms.append(Counter(block.numbers.setdefault(t, len(block.numbers)) for t in terms))
    if block.ids:
        yield block


def count_terms(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Every document as doc_id, n (its terms, repeats included), and the searched terms in it with their counts."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = shared.value
        for batch in batches:
            lengths, terms, counts = [], [], []
            for text in batch["text"]:
                found = terms_of(text.as_py(), LETTERS_AND_DIGITS)
                held = {numbers[t]: n for t, n in Counter(found).items() if t in numbers}
                lengths.append(len(found))
                terms.append(pa.array(held.keys(), pa.int32()))
                counts.append(pa.array(held.values(), pa.int64()))
            ends = np.cumsum([0, *map(len, terms)], dtype=np.int32)
            columns = [pa.ListArray.from_arrays(ends, pa.concat_arrays(c)) for c in (terms, counts)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(lengths, pa.int64()), *columns], ["doc_id", "n", "terms", "counts"])

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        count, "doc_id long, n long, terms array<int>, counts array<long>")


class Places:
    """The best documents found so far for one item: highest score first, then smallest doc_id, each doc_id once."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def least(self) -> int:
        """What a document must score at least to get a place."""
        return max(1, int(self.scores[-1])) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.append(self.scores, scores), np.append(self.ids, ids)
        order = np.lexsort((ids, -scores))
        first = np.sort(np.unique(ids[order], return_index=True)[1])[:self.k]
        self.scores, self.ids = scores[order[first]], ids[order[first]]


def search_chunk(ids: np.ndarray, starts: np.ndarray, terms: np.ndarray, worth: np.ndarray, n_terms: int,
                 items: list[Counter], places: list[Places]) -> None:
    """Give the chunk's documents their places for all items.

    Document i holds terms[starts[i]:starts[i + 1]], which add the same part of worth to its score.
    """
    lengths = np.diff(starts)
    held = np.zeros((n_terms, len(ids)), bool)
    held[terms, np.repeat(np.arange(len(ids)), lengths)] = True
    highest, repeats = np.zeros(n_terms, np.int64), np.zeros(n_terms, np.int64)
    np.maximum.at(highest, terms, worth)
    for item, best in zip(items, places):
        its, times = np.array(list(item)), np.array(list(item.values()), np.int64)
        most = highest[its] * times
        if most.sum() < best.least():
            continue
        masks = np.ascontiguousarray(np.packbits(held[its], axis=0).T)
        _, first, mask_of = np.unique(masks.view(f"V{masks.shape[1]}").ravel(), return_index=True, return_inverse=True)
        bounds = np.unpackbits(masks[first], axis=1, count=len(its)).astype(np.int64) @ most
        order = np.argsort(-bounds)
        repeats[its] = times
        for at in range(0, len(order), MASKS_AT_ONCE):
            some = order[at:at + MASKS_AT_ONCE]
            some = some[bounds[some] >= best.least()]
            if not len(some):
                break
            chosen = np.zeros(len(order), bool)
            chosen[some] = True
            found = np.flatnonzero(chosen[mask_of])
            sizes = lengths[found]
            firsts = np.cumsum(sizes) - sizes
            cells = np.repeat(starts[found] - firsts, sizes) + np.arange(sizes.sum())
            scores = np.add.reduceat(worth[cells] * repeats[terms[cells]], firsts)
            good = scores >= best.least()
            best.add(scores[good], ids[found[good]])
        repeats[its] = 0


def search(counted: DataFrame, items: Items, weights: np.ndarray, n_docs: int, n_words: int, k: int, id_type: str) -> DataFrame:
    """Each task's k best documents for every item: item_id, doc_id, score."""
    shared = counted.sparkSession.sparkContext.broadcast((items.ids, items.terms, weights))
    arrow_type = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[id_type]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids, item_terms, weights = shared.value
        places, size = [Places(k) for _ in item_ids], max(1, DENSE_CELLS // len(weights))
        for batch in batches:
            ids, n = (batch[c].to_numpy(zero_copy_only=False) for c in ("doc_id", "n"))
            starts = batch["terms"].offsets.to_numpy()
            terms, counts = (batch[c].values.to_numpy(zero_copy_only=False) for c in ("terms", "counts"))
            damping = 25 + 75 * n * n_docs // n_words
            order = np.argsort(damping, kind="stable")
            order = order[np.diff(starts)[order] > 0]
            for at in range(0, len(order), size):
                some = order[at:at + size]
                sizes = np.diff(starts)[some]
                ends = np.append(0, np.cumsum(sizes))
                cells = np.repeat(starts[some] - ends[:-1], sizes) + np.arange(ends[-1])
                tf, its = counts[cells], terms[cells]
                worth = weights[its] * (10**9 * tf // (1000 * tf + 8 * np.repeat(damping[some], sizes)))
                search_chunk(ids[some], ends, its, worth, len(weights), item_terms, places)
        for item_id, best in zip(item_ids, places):
            columns = [pa.array([item_id] * len(best.ids), arrow_type), pa.array(best.ids), pa.array(best.scores)]
            yield pa.RecordBatch.from_arrays(columns, ["item_id", "doc_id", "score"])

    return counted.where("doc_id is not null").mapInArrow(find, f"item_id {id_type}, doc_id long, score long")


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The k documents of docs (doc_id, text) that score highest, above 0, for each of items (item_id, text).

    Returns item_id, rank (from 1, equal scores by doc_id), doc_id and score.  A
    repeated doc_id takes one place with its highest score, and so does a document
    for an item_id with several texts.  Rows without doc_id count in the weights but
    take no place; items without terms and documents that share none give no rows.
    """
    found = docs.sparkSession.createDataFrame([], f"item_id {items.schema['item_id'].dataType.simpleString()}, doc_id long, score long")
    for block in item_blocks(items.select("item_id", "text").distinct().toLocalIterator(), BLOCK_TERMS):
        counted = saved(count_terms(docs, block.numbers), "term_counts")
        n_docs, n_words = counted.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
        if not n_docs:
            return found.withColumn("rank", F.lit(1)).select("item_id", "rank", "doc_id", "score")
        holders = np.zeros(len(block.numbers), np.int64)
        for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row for each term of the block
            holders[term] = n
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
        found = found.union(search(counted, block, weights, n_docs, n_words, k, items.schema["item_id"].dataType.simpleString()))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.groupBy("item_id", "doc_id").agg(F.max("score").alias("score")).withColumn("rank", rank).where(F.col("rank") <= k).select(
        "item_id", "rank", "doc_id", "score")
