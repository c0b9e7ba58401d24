"""How far each source's word use lies from that of the other sources of its language, in exact whole numbers.

Two passes over the texts.  The first counts in how many documents of a language
each term stands and keeps the frequent ones.  These are dealt into shards, each
with a minimal perfect hash, and broadcast in batches of bounded size.  The
second pass counts occurrences by slot.  Per shard, the slots of all sources of a
language then form one dense table, from which all comparisons are added up.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curvecast.llm.perfect_hash import PerfectSlots, Shard, build_shard
from curvecast.llm.tables import saved
from curvecast.llm.terms import term_bytes, terms_of

LETTERS = term_bytes(digits=False)
SHARD_TERMS = 8192
BROADCAST_BYTES = 128 << 20  # keys and bits of the shards that one pass over the texts looks up
HELD_COUNTS = 500_000  # different terms that a task counts before it hands them on
DENSE_CELLS = 1 << 20  # sources times slots that are compared at once


def frequent_terms(docs: DataFrame, least_docs: int) -> DataFrame:
    """Terms in at least least_docs documents of a language: lang, term (both UTF-8 bytes)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[bytes, Counter] = defaultdict(Counter)

        def counted() -> pa.RecordBatch:
            rows = [(lang, t, n) for lang, terms in found.items() for t, n in terms.items()]
            found.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), (pa.binary(), pa.binary(), pa.int64()))],
                                              ["lang", "term", "n"])

        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                found[lang].update(set(terms_of(text.as_py(), LETTERS)))
                if sum(map(len, found.values())) > HELD_COUNTS:
                    yield counted()
        if any(found.values()):
            yield counted()

    parts = docs.select("lang", "text").mapInArrow(count, "lang binary, term binary, n long")
    return parts.groupBy("lang", "term").agg(F.sum("n").alias("n")).where(F.col("n") >= least_docs).select("lang", "term")


def shard_terms(kept: DataFrame, dealt: int) -> DataFrame:
    """One row per shard: its perfect hash over language and term, and both in slot order."""
    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        shard, order = build_shard(int(key[0]), rows["key"].tolist())
        placed = rows.iloc[order]
        return pd.DataFrame([{**vars(shard), "langs": placed["lang"].tolist(), "terms": placed["term"].tolist()}])

    # No term holds a blank, so the last one in a key ends the language.
    keyed = kept.withColumn("key", F.concat("lang", F.lit(b" "), "term"))
    return keyed.groupBy(F.pmod(F.xxhash64("key"), F.lit(dealt)).cast("int").alias("number")).applyInPandas(
        build, "number int, seed long, sizes array<int>, words binary, keys binary, lengths binary, langs array<binary>, terms array<binary>")


def in_batches(shards: Iterable[Shard], most: int) -> Iterator[list[Shard]]:
    """Shards in lists of at most so many bytes, or of one shard."""
    held, size = [], 0
    for shard in shards:
        its = len(shard.words) + len(shard.keys) + len(shard.lengths)
        if held and size + its > most:
            yield held
            held, size = [], 0
        held.append(shard)
        size += its
    if held:
        yield held


def count_slots(docs: DataFrame, slots: PerfectSlots) -> DataFrame:
    """Occurrences of the terms that slots holds: lang, source, shard, slot, n."""
    shared = docs.sparkSession.sparkContext.broadcast(slots)
    names, kinds = ["lang", "source", "shard", "slot", "n"], (pa.binary(), pa.binary(), pa.int32(), pa.int32(), pa.int64())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[bytes, bytes], Counter] = defaultdict(Counter)

        def counted() -> Iterator[pa.RecordBatch]:
            for (lang, source), terms in found.items():
                at, shard, slot = shared.value.find([lang + b" " + t for t in terms])
                n = np.fromiter(terms.values(), np.int64, len(terms))[at]
                columns = [[lang] * len(at), [source] * len(at), shard, slot, n]
                yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], names)
            found.clear()

        for batch in batches:
            for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), batch["text"]):
                found[lang, source].update(terms_of(text.as_py(), LETTERS))
                if sum(map(len, found.values())) > HELD_COUNTS:
                    yield from counted()
        yield from counted()

    parts = docs.select("lang", "source", "text").mapInArrow(count, "lang binary, source binary, shard int, slot int, n long")
    return parts.groupBy("lang", "source", "shard", "slot").agg(F.sum("n").alias("n"))


def shares(counts: np.ndarray, total: np.ndarray | int, terms: int) -> np.ndarray:
    """1 + floor(10^9 (count + 2) / (total + 2 terms)), by long division so that no step leaves 64 bits."""
    whole = np.asarray(total, np.int64) + 2 * terms
    rest, out = counts + 2, 0
    for _ in range(3):
        out, rest = out * 1000 + rest * 1000 // whole, rest * 1000 % whole
    return out + 1


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def compare_shard(cells: pd.DataFrame, terms: pd.DataFrame, top: int) -> pd.DataFrame:
    """Of one language and shard: distances between its sources, added up, and each source's top terms.

    cells: source, slot, n.  terms: one row with the shard's slots and terms of this
    language, all its sources, their totals, and the number of terms in all shards.
    """
    its = terms.iloc[0]
    names, totals, kept = list(its["sources"]), np.array(its["totals"], np.int64), int(its["kept"])
    row = {s: i for i, s in enumerate(names)}
    rows, columns = cells["source"].map(row).to_numpy(), np.searchsorted(its["slots"], cells["slot"].to_numpy())
    n, words = cells["n"].to_numpy(), list(its["terms"])
    between, best = np.zeros((len(names), len(names)), np.int64), [[] for _ in names]
    width = max(1, DENSE_CELLS // len(names))
    for start in range(0, len(words), width):
        here = (columns >= start) & (columns < start + width)
        counts = np.zeros((len(names), min(width, len(words) - start)), np.int64)
        counts[rows[here], columns[here] - start] = n[here]
        p, q = shares(counts, totals[:, None], kept), shares(counts.sum(0), int(totals.sum()), kept)
        for i in range(len(names) - 1):
            between[i, i + 1:] += distance(p[i], p[i + 1:]).sum(1)
        f = distance(p, q)
        for i in range(len(names)):
            over = np.flatnonzero((counts[i] > 0) & (p[i] > q))
            if len(over) > top:  # ties with the last place stay until terms decide
                over = over[f[i, over] >= np.partition(f[i, over], -top)[-top]]
            best[i] = sorted([*best[i], *((-int(f[i, j]), words[start + j]) for j in over)])[:top]
    between += between.T
    pairs = [(names[i], "pair", names[j], int(between[i, j])) for i in range(len(names)) for j in range(len(names)) if i != j]
    tops = [(names[i], "term", word, -value) for i in range(len(names)) for value, word in best[i]]
    return pd.DataFrame([(its["lang"], *r) for r in pairs + tops], columns=["lang", "source", "part", "item", "value"])


def source_divergence(docs: DataFrame, least_docs: int = 10, top: int = 10) -> DataFrame:
    """Compare every source of docs (text, lang, source) with the others of its language.

    Rows of part 'pair' hold the distance to each other source (item), 0 where the
    language has no frequent term; rows of part 'term' the top terms that the source
    uses more than its language.  rank counts from 1 by falling value, ties by item.
    Nulls count as empty text, language or source; repeated rows count each.
    """
    docs = docs.select(*(F.coalesce(F.col(c), F.lit("")).cast("binary").alias(c) for c in ("text", "lang", "source")))
    kept = saved(frequent_terms(docs, least_docs), "frequent_terms")
    dealt = max(1, -(-kept.count() // SHARD_TERMS))
    shards = saved(shard_terms(kept, dealt), "term_shards")
    rows = shards.select("number", "seed", "sizes", "words", "keys", "lengths").toLocalIterator()
    cells = kept.sparkSession.createDataFrame([], "lang binary, source binary, shard int, slot int, n long")
    for batch in in_batches((Shard(*map(lambda v: bytes(v) if isinstance(v, bytearray) else v, r)) for r in rows), BROADCAST_BYTES):
        cells = cells.union(saved(count_slots(docs, PerfectSlots(batch, dealt)), "term_counts"))

    totals = cells.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = saved(docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").fillna(0, ["total"]), "sources")
    languages = groups.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "total"))).alias("sources")).join(
        kept.groupBy("lang").agg(F.count("*").alias("kept")), "lang")
    slots = shards.select("number", F.posexplode(F.arrays_zip("langs", "terms")).alias("slot", "term")).groupBy(
        F.col("term.langs").alias("lang"), F.col("number").alias("shard")).agg(F.sort_array(F.collect_list(F.struct("slot", "term.terms"))).alias("terms"))
    tables = slots.join(languages, "lang").select("lang", "shard", F.col("terms.slot").alias("slots"), F.col("terms.terms").alias("terms"),
                                                  F.col("sources.source").alias("sources"), F.col("sources.total").alias("totals"), "kept")
    compared = cells.groupBy("lang", "shard").cogroup(tables.groupBy("lang", "shard")).applyInPandas(
        lambda cells, terms: compare_shard(cells, terms, top), "lang binary, source binary, part string, item binary, value long")
    compared = saved(compared, "compared_shards")

    other = groups.select("lang", F.col("source").alias("item"))
    sums = compared.where("part = 'pair'").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = groups.select("lang", "source").join(other, "lang").where("source <> item").join(sums, ["lang", "source", "item"], "left")
    both = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")).union(
        compared.where("part = 'term'"))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    text = [F.col(c).cast("string").alias(c) for c in ("lang", "source")]
    return both.withColumn("rank", rank).where((F.col("part") == "pair") | (F.col("rank") <= top)).select(
        *text, "part", F.col("item").cast("string").alias("item"), "value", "rank")
