"""Groups of texts whose sets of word shingles overlap almost entirely, found by adaptive multi-match prefixes.

Shingles have one order everywhere, common ones last.  If two sets of a and b
shingles share at least o, then for any m the first a - o + m of the one and
b - o + m of the other share at least m.  So only the start of each set is looked
up.  Each text picks its m by the candidates that its start would meet: a longer
start that must match more often costs more lookups and fewer comparisons.

Equal sets count as one.  Texts are first compared with one partner each, the
least edited of those that share most of their start, until that finds hardly
anything new.  Then every pair in different groups whose starts match often enough
is compared, so no link between groups is missed and no group is expanded into pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest, xxh64_intdigest

from curvecast.llm.fingerprints import connected
from curvecast.llm.tables import saved

COMMON_SHINGLES = 1 << 20  # most frequent shingles whose frequency decides the order; the others are ordered by hash
MOST_MATCHES = 8
COMPARISON_COST = 50.0  # of two sets, against one row looked up
CHUNK = 1 << 20  # shingles counted at once
KNOWN_WORDS = 500_000
FILTER_BITS, PART_BITS = 1 << 26, 1 << 15  # Spark's bitmaps hold 2**15 bits


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = found = xxh64_intdigest(word, 42)
        return found


class Shingles:
    """Sets of shingles of so many words, as sorted 64-bit hashes; a shorter text is one shingle."""

    def __init__(self, words: int):
        self.words, self.hashes = words, WordHashes()

    def of(self, text: bytes | None) -> np.ndarray:
        parts = (text or b"").lower().split()
        if not parts:
            return np.zeros(0, np.uint64)
        if len(self.hashes) > KNOWN_WORDS:
            self.hashes.clear()
        one, width = np.fromiter(map(self.hashes.__getitem__, parts), np.uint64, len(parts)), min(self.words, len(parts))
        n = len(parts) - width + 1
        mixed = np.full(n, width, np.uint64)
        for i in range(width):
            mixed = (mixed ^ one[i:i + n]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(32)
        return np.unique(mixed)


def common_shingles(texts: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles, sorted, and the size class of each one's count, over all texts.

    Tasks leave out shingles that they meet once in about a million.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles, held, size = Shingles(words), [], 0

        def counted() -> pa.RecordBatch:
            found, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(found[n > 1].view(np.int64)), pa.array(n[n > 1])], ["shingle", "n"])

        for batch in batches:
            for text in batch["text"]:
                held.append(shingles.of(text.as_py()))
                size += len(held[-1])
                if size > CHUNK:
                    yield counted()
                    held, size = [], 0
        if held:
            yield counted()

    sums = texts.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    sums = saved(sums.where("n > 3").select("shingle", F.floor(F.log2("n")).cast("int").alias("size")), "common_shingles")
    least, left = 64, COMMON_SHINGLES
    for size, n in sorted(sums.groupBy("size").count().collect(), reverse=True):
        if n > left:
            break
        least, left = size, left - n
    table = sums.where(F.col("size") >= least).toPandas()  # at most COMMON_SHINGLES rows
    shingles = table["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], table["size"].to_numpy(np.int8)[order]


def least_shared(n: int, percent: int) -> int:
    """How many shingles a set of n shares at least with any set that it is linked with."""
    return -(-n * percent // 100)


def shared_by(n: Column, m: Column, percent: int) -> Column:
    """How many shingles linked sets of n and m share at least."""
    return F.ceil((n + m) * percent / F.lit(100 + percent)).cast("int")


def set_key(shingles: np.ndarray) -> bytes | None:
    return xxh3_128_digest(shingles.tobytes()) if len(shingles) else None


def with_ids_of(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """Rows of docs whose doc_id may stand in sets, and few others, by a table of FILTER_BITS bits."""
    at = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    parts = sets.select(at.alias("at")).groupBy(F.floor(F.col("at") / PART_BITS).alias("part")).agg(F.bitmap_construct_agg(F.col("at") % PART_BITS))
    bits = np.zeros((FILTER_BITS // PART_BITS, PART_BITS // 8), np.uint8)
    for part, its in parts.toLocalIterator():
        bits[part] = np.frombuffer(its, np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(bits.ravel())

    @F.pandas_udf("boolean")
    def marked(at: pd.Series) -> pd.Series:
        place = at.to_numpy()
        return pd.Series(shared.value[place >> 3] >> (place & 7) & 1 == 1)

    return docs.where(marked(at))


def whole_sets(docs: DataFrame, sets: DataFrame, words: int) -> DataFrame:
    """All shingles of sets (id, doc_id, key), taken from a document that holds them: id, shingles."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingles(words)
        for batch in batches:
            for i, key, text in zip(batch["id"], batch["key"], batch["text"]):
                its = shingles.of(text.as_py())
                if set_key(its) == key.as_py():  # another text may stand under the same doc_id
                    yield pa.RecordBatch.from_arrays([pa.array([i.as_py()]), pa.array([its.view(np.int64)])], ["id", "shingles"])

    texts = with_ids_of(docs, sets).join(sets, "doc_id").dropDuplicates(["doc_id", "id", "text"])
    return texts.select("id", "key", "text").mapInArrow(find, "id long, shingles array<long>")


def starts_of_sets(docs: DataFrame, words: int, percent: int, common: Broadcast) -> DataFrame:
    """Every row of docs as doc_id, n (size of its set), key (names the set, null if empty) and the start of the set in order."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles, (frequent, sizes) = Shingles(words), common.value
        for batch in batches:
            n, keys, starts = [], [], []
            for text in batch["text"]:
                its = shingles.of(text.as_py())
                length = min(len(its), len(its) - least_shared(len(its), percent) + MOST_MATCHES)
                n.append(len(its))
                keys.append(set_key(its))
                size = np.zeros(len(its), np.int8)
                if len(frequent):
                    at = np.minimum(np.searchsorted(frequent, its), len(frequent) - 1)
                    size[frequent[at] == its] = sizes[at[frequent[at] == its]]
                starts.append(its[np.argsort(size, kind="stable")[:length]].view(np.int64))
            ends = pa.array(np.cumsum([0, *map(len, starts)]), pa.int32())
            columns = [batch["doc_id"], pa.array(n, pa.int32()), pa.array(keys, pa.binary()), pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int64), *starts]))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "key", "start"])

    return docs.select("doc_id", "text").mapInArrow(cut, "doc_id long, n int, key binary, start array<long>")


def postings(sets: DataFrame, percent: int) -> DataFrame:
    """Places of shingles that several sets' starts hold: shingle, id, n, place, matches, edits.

    A start that must match m times holds m - 1 shingles more than one that must
    match once.  A set stays only if enough of its shingles are shared for every m.
    matches is the m it has picked, by the rows that partners of its own size would
    meet.  edits counts, below zero, what it shares.
    """
    n, times = F.col("n"), range(1, MOST_MATCHES + 1)
    least = F.ceil(n * percent / F.lit(100)).cast("int")
    places = sets.select("id", "n", F.posexplode("start").alias("place", "shingle"))
    held = places.groupBy("shingle").agg(F.count("*").alias("held")).where("held > 1")
    shared = saved(places.join(held, "shingle"), "shared_shingles")
    within = lambda overlap, m: F.col("place") < n - overlap + m
    sums = shared.groupBy("id").agg(
        F.first(least).alias("least"), (-F.count("*")).alias("edits"), F.array(*(F.count_if(within(least, m)) for m in times)).alias("found"),
        F.array(*(F.sum(F.when(within(shared_by(n, n, percent), m), F.col("held")).otherwise(0)) for m in times)).alias("met"))
    possible = [(F.col("found")[m - 1] >= m) | (F.col("least") < m) for m in times]
    costs = [F.when(F.col("least") >= m, F.struct((F.col("met")[m - 1] * (1 + COMPARISON_COST / m)).alias("cost"), F.lit(m).alias("matches"))) for m in times]
    picked = sums.where(reduce(Column.__and__, possible)).select("id", "least", "edits", F.array_min(F.array(*costs))["matches"].alias("matches"))
    return shared.join(picked, "id").where("place < n - least + matches").select("shingle", "id", "n", "place", "matches", "edits")


def linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of pairs (a, b) whose whole sets (id, shingles) overlap enough."""
    both = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a").join(
        sets.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b")
    shared = both.select("a", "b", F.size(F.array_intersect("x", "y")).alias("shared"), (F.size("x") + F.size("y")).alias("all"))
    return shared.where(100 * F.col("shared") >= percent * (F.col("all") - F.col("shared"))).select("a", "b")


def may_match(x: str, y: str, percent: int) -> Column:
    """Whether a shingle lies early enough in both sets for the matches that they must have."""
    n, m = F.col(f"{x}.n"), F.col(f"{y}.n")
    reach = F.least(f"{x}.matches", f"{y}.matches") - shared_by(n, m, percent)
    return (100 * F.least(n, m) >= percent * F.greatest(n, m)) & (F.col(f"{x}.place") < n + reach) & (F.col(f"{y}.place") < m + reach)


def in_groups(places: DataFrame, roots: DataFrame) -> DataFrame:
    """Places with root, which names the group that their set is in so far."""
    return places.join(roots, places.id == roots.node, "left").select(*places.columns, F.coalesce("root", "id").alias("root"))


def one_partner_each(placed: DataFrame, percent: int, turn: int) -> DataFrame:
    """For every set the partner from another group to try next: (a, b).

    Each shingle proposes its least edited set, and from the second turn on any other.
    """
    first = F.xxhash64("id", F.lit(turn)) if turn else F.col("edits").cast("long")
    proposed = placed.groupBy("shingle").agg(F.min(F.struct(first.alias("first"), "id", "n", "place", "matches", "root")).alias("p"), F.min("root").alias("low"), F.max("root").alias("high"))
    met = placed.alias("x").join(proposed.where("low < high").select("shingle", "p"), "shingle").where(
        (F.col("x.root") != F.col("p.root")) & may_match("x", "p", percent))
    return met.groupBy("id", F.col("p.id").alias("b")).agg(F.count("*").alias("times")).groupBy(F.col("id").alias("a")).agg(
        F.max(F.struct("times", "b"))["b"].alias("b"))


def all_partners(placed: DataFrame, percent: int) -> DataFrame:
    """Every pair (a, b) of different groups whose starts match as often as both have picked.

    Of a shingle's largest group, sets are only paired with those outside it.
    """
    largest = placed.groupBy("shingle", "root").agg(F.count("*").alias("held")).groupBy("shingle").agg(
        F.max(F.struct("held", "root"))["root"].alias("largest"), F.count("*").alias("groups")).where("groups > 1")
    rows = placed.join(largest, "shingle").withColumn("outside", F.col("root") != F.col("largest"))
    x, y = rows.where("outside").alias("x"), rows.alias("y")
    met = x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.root") != F.col("y.root"))
                 & (~F.col("y.outside") | (F.col("x.id") < F.col("y.id"))) & may_match("x", "y", percent))
    return met.groupBy(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).agg(
        F.count("*").alias("times"), F.max(F.least("x.matches", "y.matches")).alias("needed")).where("times >= needed").select("a", "b")


def similar_texts(docs: DataFrame, words: int = 4, percent: int = 85) -> DataFrame:
    """Every row of docs (doc_id, text) as doc_id, n_shingles and component_id, the smallest doc_id that links lead to.

    Two texts are linked if the shingles they share are at least percent of all
    that either holds.  Texts without words are linked with nothing, and so are
    rows without doc_id, whose component_id is null.  Repeated rows are one group.
    """
    docs = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    spark = docs.sparkSession
    common = spark.sparkContext.broadcast(common_shingles(docs, words))
    rows = saved(starts_of_sets(docs, words, percent, common), "set_starts")
    sets = rows.where("key is not null and doc_id is not null").groupBy("key").agg(
        F.min("doc_id").alias("first_id"), F.first("n").alias("n"), F.first("start").alias("start"))
    sets = saved(sets.withColumn("id", F.monotonically_increasing_id()), "shingle_sets")
    met = saved(postings(sets, percent), "shingle_postings")

    needed = sets.join(met.select("id").distinct(), "id", "left_semi").select("id", F.col("first_id").alias("doc_id"), "key")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    whole = whole_sets(docs, needed, words).repartition(partitions, "id").persist(StorageLevel.MEMORY_AND_DISK)
    whole.count()  # once it is there, joins leave it in place

    links, roots, counts = spark.createDataFrame([], "a long, b long"), spark.createDataFrame([], "node long, root long"), []
    while not counts or counts[-1] * 20 > counts[0]:
        found = saved(linked(one_partner_each(in_groups(met, roots), percent, len(counts)), whole, percent), "links")
        links = links.union(found)
        roots = connected(links)
        counts.append(found.count())
    roots = connected(links.union(linked(all_partners(in_groups(met, roots), percent), whole, percent)))
    whole.unpersist()
    grouped = sets.join(roots, sets.id == roots.node, "left").select("key", "first_id", F.coalesce("root", "id").alias("root"))
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(smallest, "root").select("key", "component_id")
    return rows.join(named, "key", "left").select("doc_id", F.col("n").cast("long").alias("n_shingles"), F.when(
        F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
