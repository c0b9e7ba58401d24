"""Pairwise co-moments of many numeric columns per group, in one pass over the rows.

Correlation and covariance matrices need, for every pair of columns, the
count, the means and the centred sums of squares and products over the rows
where both columns are present.  Spark's `regr_*` and `covar_pop` aggregates
keep one running buffer per pair, so k columns cost k(k+1)/2 buffer updates
per row.  Here each partition computes every pair at once as small matrix
products in NumPy (rows x k by k x k), on values shifted by the first value of
each column so that a column constant in a group gives exact zeros.  The
per-partition results are merged per group with the pairwise update rule
Spark uses to merge these aggregation buffers (Chan, Golub and LeVeque), which
also keeps exact zeros exact.

Scale: rows are read once and never shuffled.  Each partition emits its groups'
matrices packed into arrays, a few hundred groups at a time, so its memory does
not grow with their number.  These are merged in two steps, first within slices
of the partitions, so that no task gathers all partitions' rows of a group: a
group holding a third of all rows costs no more than any other.  NaN counts as
missing, like NULL.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Per-pair statistics, each a k x k matrix: count of rows where both columns are present,
# mean of the row column and of the column column over those rows, co-moment, and the
# centred sums of squares of the row column and of the column column over those rows.
STATS = ("n", "mean_i", "mean_j", "c", "m2_i", "m2_j")
# Those that are kept and moved; the other two are transposes of the second and the last.
KEPT = ("n", "mean_i", "c", "m2_i")
GROUPS_HELD = 256


def block_stats(x: np.ndarray) -> tuple[np.ndarray, ...]:
    """Pairwise statistics of one block of rows (NaN = missing) as k x k matrices, in `KEPT` order."""
    present = ~np.isnan(x)
    m = present.astype(np.float64)
    k = x.shape[1]
    first = np.argmax(present, axis=0)
    shift = np.where(present.any(axis=0), x[first, np.arange(k)], 0.0)
    xs = np.where(present, x - shift, 0.0)
    n = m.T @ m
    sa = xs.T @ m
    qa = (xs * xs).T @ m
    p = xs.T @ xs
    safe = np.where(n > 0, n, 1.0)
    mean_a = shift[:, None] + np.where(n > 0, sa / safe, 0.0)
    c = p - np.where(n > 0, sa * sa.T / safe, 0.0)
    m2a = qa - np.where(n > 0, sa * sa / safe, 0.0)
    return n, mean_a, c, m2a


def merge_stats(a: Sequence[np.ndarray], b: Sequence[np.ndarray]) -> tuple[np.ndarray, ...]:
    """Combine the statistics of two disjoint row sets (elementwise over pairs)."""
    n1, mean1, c1, m1 = a
    n2, mean2, c2, m2 = b
    n = n1 + n2
    safe = np.where(n > 0, n, 1.0)
    w = np.where(n > 0, n2 / safe, 0.0)
    f = np.where(n > 0, n1 * n2 / safe, 0.0)
    d = np.where(n2 > 0, np.where(n1 > 0, mean2 - mean1, 0.0), 0.0)
    return n, np.where(n1 > 0, mean1 + d * w, mean2), c1 + c2 + d * d.T * f, m1 + m2 + d * d * f


def merged_groups(blocks: Iterator[tuple[tuple, tuple[np.ndarray, ...]]], held: int = GROUPS_HELD) -> Iterator[dict[tuple, tuple[np.ndarray, ...]]]:
    """Merged statistics by group, at most `held` groups at a time.

    A group comes once if its blocks follow each other, else maybe in several parts.
    """
    found: dict[tuple, tuple[np.ndarray, ...]] = {}
    for key, s in blocks:
        if key not in found and len(found) == held:
            yield found
            found = {}
        found[key] = merge_stats(found[key], s) if key in found else s
    if found:
        yield found


def _key_schema(df: DataFrame, keys: Sequence[str]) -> str:
    fields = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    return ", ".join(f"{k} {fields[k]}" for k in keys)


def pairwise_comoments(df: DataFrame, cols: Sequence[str], keys: Sequence[str], slices: int = 64) -> DataFrame:
    """Per group and column pair i <= j (0-based positions in `cols`): the statistics named in `STATS`.

    Every group that has a row gets every pair, with n = 0 where no row holds both columns.
    """
    cols, keys = list(cols), list(keys)
    if not keys:
        whole = df.withColumn("_whole", F.lit(0))
        return pairwise_comoments(whole, cols, ["_whole"], slices).drop("_whole")
    k = len(cols)

    def by_group(blocks: Iterator[tuple[tuple, tuple[np.ndarray, ...]]]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
        """Keys of some groups and their merged statistics (groups x statistics x k x k)."""
        for found in merged_groups(blocks):
            yield pd.DataFrame([*found], columns=keys, dtype=object), np.array([np.stack(s) for s in found.values()])

    def of_rows(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[tuple, tuple[np.ndarray, ...]]]:
        for pdf in batches:
            values = pdf[cols].to_numpy(dtype=np.float64, na_value=np.nan)
            for key, idx in pdf.groupby(keys, sort=False, dropna=False).indices.items():
                yield key if isinstance(key, tuple) else (key,), block_stats(values[idx])

    def of_packed(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[tuple, tuple[np.ndarray, ...]]]:
        for pdf in batches:
            for key, s in zip(pdf[keys].itertuples(index=False, name=None), pdf["stats"]):
                yield tuple(None if pd.isna(v) else v for v in key), tuple(s.reshape(len(KEPT), k, k))

    def pack(blocks: Iterator[tuple[tuple, tuple[np.ndarray, ...]]]) -> Iterator[pd.DataFrame]:
        for found, stats in by_group(blocks):
            yield found.assign(_slice=TaskContext.get().partitionId() % slices, stats=list(stats.reshape(len(found), -1)))

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        i, j = np.triu_indices(k)
        for found, stats in by_group(of_packed(batches)):
            n, mean, c, m2 = stats.swapaxes(0, 1)
            out = found.loc[found.index.repeat(len(i))].reset_index(drop=True).assign(i=np.tile(i, len(found)), j=np.tile(j, len(found)))
            pairs = (n[:, i, j], mean[:, i, j], mean[:, j, i], c[:, i, j], m2[:, i, j], m2[:, j, i])
            yield out.assign(**{name: values.ravel() for name, values in zip(STATS, pairs)})

    numeric = df.select(*keys, *[F.col(c).cast("double").alias(c) for c in cols])
    named = _key_schema(df, keys)
    packed = numeric.mapInPandas(lambda b: pack(of_rows(b)), f"{named}, _slice int, stats array<double>")
    sliced = packed.repartition(*keys, "_slice").sortWithinPartitions(*keys).mapInPandas(lambda b: pack(of_packed(b)), packed.schema)
    return sliced.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(unpack, f"{named}, i int, j int, " + ", ".join(f"{name} double" for name in STATS))
