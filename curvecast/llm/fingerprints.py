"""Near-duplicate groups from 64-bit SimHash fingerprints of word shingles, linked by a general pigeonhole search.

The 64 bits are dealt into groups of correlated bits.  If two fingerprints
differ in at most d bits, then for thresholds t1..tm with sum(t + 1) = d + 1 they
differ in at most ti bits in some group i.  The number of groups and the
thresholds (-1: the group is not probed) are chosen by dynamic programming on
the probe rows and candidate pairs that the bits' frequencies predict.  Probing
then is an equi-join: every fingerprint looks up each way to flip at most ti
bits of group i, and the whole distance is checked on the pairs found.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curvecast.llm.tables import saved

BITS = 64
SEED = 42
# What a probe row costs against a candidate pair that only needs its bits counted.
PROBE_COST = 20.0


def fingerprint_bits(text: str | None, words: int) -> int:
    """SimHash of a text as an unsigned number: bit i is 1 if set in over half of the shingles' hashes.

    Words are runs without ASCII white space, A-Z lower-cased; fewer words than
    a shingle takes make one shingle, none give 0.
    """
    from xxhash import xxh64_intdigest

    parts = (text or "").encode().lower().split()
    if not parts:
        return 0
    joined, n = b" ".join(parts), max(1, len(parts) - words + 1)
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1
    starts = [0, *(ends[:n - 1] + 1).tolist()]
    hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, ends[min(words, len(parts)) - 1:].tolist())], "<u8")
    ones = np.zeros(BITS, np.int64)
    for i in range(0, n, 1 << 16):  # bounds the memory of very long texts
        ones += np.unpackbits(hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprint(text: Column, words: int) -> Column:
    """The fingerprint of a text column as a signed 64-bit number."""
    @F.pandas_udf("long")
    def bits(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint_bits(t, words) for t in texts], np.uint64).view(np.int64))

    return bits(text)


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints and how often each pair of bits is set together (64 x 64), over all rows."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n, both = 0, np.zeros((BITS, BITS))
        for batch in batches:
            bits = np.unpackbits(batch.fp.to_numpy(np.int64).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            n += len(bits)
            both += bits.T @ bits
        yield pd.DataFrame({"i": np.arange(BITS * BITS + 1), "n": np.append(both.ravel(), n).astype(np.int64)})

    sums = prints.select("fp").mapInPandas(count, "i int, n long").groupBy("i").agg(F.sum("n").alias("n")).collect()
    table = np.zeros(BITS * BITS + 1)
    for i, n in sums:  # one row for each pair of bits
        table[i] = n
    return int(table[-1]), table[:-1].reshape(BITS, BITS)


def group_bits(total: int, both: np.ndarray, groups: int) -> list[list[int]]:
    """Deal the bits into groups of equal size, each grown from its most correlated bits."""
    share = both / max(total, 1)
    one = np.diag(share)
    spread = np.sqrt(np.maximum(one * (1 - one), 1e-9))
    linked = np.abs((share - np.outer(one, one)) / np.outer(spread, spread))
    np.fill_diagonal(linked, 0)
    left, dealt = set(range(BITS)), []
    for g in range(groups):
        size = (len(left) + groups - g - 1) // (groups - g)
        group = [max(left, key=lambda b: (linked[b, sorted(left)].sum(), -b))]
        left -= {*group}
        while len(group) < size:
            group.append(max(left, key=lambda b: (linked[b, group].sum(), -b)))
            left -= {group[-1]}
        dealt.append(sorted(group))
    return dealt


def choose_thresholds(total: int, both: np.ndarray, most: int) -> list[tuple[list[int], int]]:
    """The cheapest groups of bits and thresholds that find every pair within most bits."""
    one = np.diag(both) / max(total, 1)
    differ = 2 * one * (1 - one)  # chance that two fingerprints differ in a bit
    total = max(total, 1)  # so that an empty table does not make all choices look free
    best, best_cost = [], np.inf
    for m in range(1, most + 2):
        groups = group_bits(total, both, m)
        costs = []
        for bits in groups:
            chance = np.zeros(most + 2)
            chance[0] = 1.0
            for b in bits:
                chance = chance * (1 - differ[b]) + np.append(0, chance[:-1]) * differ[b]
            flips = np.cumsum([len(list(combinations(range(len(bits)), k))) for k in range(most + 1)])
            costs.append([0.0, *(PROBE_COST * total * flips[t] + total * total / 2 * chance[:t + 1].sum() for t in range(most + 1))])
        # dearest[s]: the least cost of the groups so far whose thresholds + 1 add up to s, with the choice made
        reach = {0: (0.0, ())}
        for cost in costs:
            reach = {s: min((c + cost[k], (*ks, k)) for r, (c, ks) in reach.items() if 0 <= (k := s - r) <= most + 1)
                     for s in range(most + 2)}
        cost, ks = reach[most + 1]
        if cost < best_cost:
            best, best_cost = [(bits, k - 1) for bits, k in zip(groups, ks) if k], cost
    return best


def signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def link_fingerprints(prints: DataFrame, most: int) -> DataFrame:
    """Every pair (a, b) of different fingerprints within most bits; prints holds distinct values of fp."""
    total, both = bit_statistics(prints)
    probes, index = [], []
    for g, (bits, threshold) in enumerate(choose_thresholds(total, both, most)):
        whole = signed(sum(1 << b for b in bits))
        flips = [sum(1 << b for b in some) for k in range(threshold + 1) for some in combinations(bits, k)]
        # Of two fingerprints, the one with a 0 in the lowest bit that differs looks up the other.
        probes += [F.struct(F.lit(g).alias("g"), F.lit(signed(f)).alias("flip"), F.lit(signed(f & -f)).alias("lowest"), F.lit(whole).alias("whole")) for f in flips]
        index.append(F.struct(F.lit(g).alias("g"), F.lit(whole).alias("whole")))
    fp = F.col("fp")
    probe = prints.select(fp.alias("a"), F.explode(F.array(*probes)).alias("p")).where(F.col("a").bitwiseAND(F.col("p.lowest")) == 0).select(
        "a", F.col("p.flip").alias("flip"), F.col("p.g").alias("g"), F.col("a").bitwiseXOR(F.col("p.flip")).bitwiseAND(F.col("p.whole")).alias("part"))
    held = prints.select(fp.alias("b"), F.explode(F.array(*index)).alias("p")).select("b", F.col("p.g").alias("g"), F.col("b").bitwiseAND(F.col("p.whole")).alias("part"))
    near = (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= most) & ((F.col("flip") != 0) | (F.col("a") < F.col("b")))
    return probe.join(held, (probe.g == held.g) & (probe.part == held.part) & near).select("a", "b")


def connected(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node of its component (node, root), from pairs (a, b).

    Alternates two steps until nothing changes: every node's larger neighbours,
    then its smaller ones, are hung below its smallest neighbour.  The number of
    pairs never grows, and rounds grow with the logarithm of a component's size.
    """
    def below(pairs: DataFrame, keep: Column, itself: bool) -> DataFrame:
        least = pairs.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))
        hung = pairs.where(keep).join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v"))
        if itself:
            hung = hung.union(least.select("u", F.col("least").alias("v")))
        return hung.where("u <> v").distinct()

    pairs = saved(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct(), "links")
    before = None
    while True:
        state = tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if state == before or state[0] == 0:
            return pairs.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = state
        both = pairs.union(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = below(both, F.col("v") > F.col("u"), False)
        pairs = saved(below(larger, F.lit(True), True), "links")


def group_fingerprints(rows: DataFrame, most: int) -> DataFrame:
    """The group of every distinct fingerprint in rows (fp, doc_id): fp, root (names the group) and component_id.

    component_id is the smallest doc_id of the group's rows, null only if none has one.
    """
    prints = saved(rows.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct_fingerprints")
    roots = connected(link_fingerprints(prints, most))
    placed = prints.join(roots, prints.fp == roots.node, "left").select("fp", "first_id", F.coalesce("root", "fp").alias("root"))
    smallest = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return saved(placed.join(smallest, "root").select("fp", "root", "component_id"), "fingerprint_groups")


def near_duplicates(docs: DataFrame, words: int, most: int) -> DataFrame:
    """Every row of docs (doc_id, text) as doc_id, fp and component_id, the smallest doc_id of its group.

    Texts without words, null ones too, share fingerprint 0 and are linked like
    any other.  Repeated rows and equal texts fall into one group.
    """
    rows = saved(docs.select("doc_id", fingerprint(F.col("text"), words).alias("fp")), "fingerprints")
    return rows.join(group_fingerprints(rows, most), "fp").select("doc_id", "fp", "component_id")


def one_of_each_group(docs: DataFrame, words: int, most: int) -> DataFrame:
    """The rows of docs that stand for their group: that with the smallest doc_id, once if it is repeated.

    All columns stay as they are.
    """
    place = next(n for n in (f"place_{i}" for i in range(len(docs.columns) + 1)) if n not in docs.columns)
    # A place written with the rows tells repeated rows apart, however often they are read.
    placed = saved(docs.withColumn(place, F.monotonically_increasing_id()), "placed")
    rows = saved(placed.select("doc_id", F.col(place).alias("place"), fingerprint(F.col("text"), words).alias("fp")), "fingerprints")
    first = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "place")
    kept = rows.groupBy("fp").agg(F.min(first).alias("first")).join(group_fingerprints(rows, most), "fp").groupBy("root").agg(F.min("first").alias("first"))
    return placed.join(kept.select(F.col("first.place").alias(place)), place, "left_semi").select(docs.columns)
