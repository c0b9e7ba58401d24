"""Column profiles of a table, each computed in a fixed number of passes whatever the column count.

Exact quantiles come from a value-frequency table: the columns are unpivoted
to (column_name, value), counted per distinct value with map-side partial
aggregation, and order statistics are read off running counts over short
ranges of each column's distinct values.  The work after the first aggregate
scales with the number of distinct values, not rows, and no task sorts a whole
column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curvecast.operators.moments import pairwise_comoments


def long_values(df: DataFrame, cols: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """(keys..., column_name, value double) for the non-null values of the columns."""
    casted = df.select(*keys, *[F.col(c).cast("double").alias(c) for c in cols])
    return (casted.unpivot(list(keys), list(cols), "column_name", "value")
            .filter(F.col("value").isNotNull()))


def value_counts(df: DataFrame, cols: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """Frequency of each distinct non-null value per column (and group)."""
    return long_values(df, cols, keys).groupBy(*keys, "column_name", "value").agg(
        F.count(F.lit(1)).alias("freq"))


def value_ranges(counts: DataFrame, ranges: int = 32) -> DataFrame:
    """Split each column's distinct values into ranges of about equal size.

    One row per column and range: lo and hi (its smallest and largest value),
    below (how many rows lie under it), freq (how many lie in it) and n (all
    rows of the column).
    """
    cuts = counts.groupBy("column_name").agg(
        F.sum("freq").alias("n"), F.percentile_approx("value", [i / ranges for i in range(1, ranges)], 100 * ranges).alias("cuts"))
    # One short list per profiled column: bounded by the column count, safe to broadcast.
    placed = counts.join(F.broadcast(cuts), "column_name").withColumn("range", F.size(F.filter("cuts", lambda c: c < F.col("value"))))
    sizes = placed.groupBy("column_name", "n", "range").agg(
        F.min("value").alias("lo"), F.max("value").alias("hi"), F.sum("freq").alias("freq"))
    running = F.sum("freq").over(Window.partitionBy("column_name").orderBy("range").rowsBetween(Window.unboundedPreceding, 0))
    return sizes.select("column_name", "lo", "hi", "freq", (running - F.col("freq")).alias("below"), "n")


def exact_quantiles(counts: DataFrame, probs: Sequence[float], ranges: int = 32) -> DataFrame:
    """Linear-interpolation quantiles at (n - 1) p, with n and min / max, per column.

    Only the value ranges that hold a wanted rank are sorted, each on its own.
    """
    wanted = [f((F.col("n") - 1) * F.lit(p)) for p in probs for f in (F.floor, F.ceil)]
    held = value_ranges(counts, ranges).select(
        "*", F.min("lo").over(Window.partitionBy("column_name")).alias("min"), F.max("hi").over(Window.partitionBy("column_name")).alias("max"))
    held = held.where(F.exists(F.array(*wanted), lambda rank: (rank >= F.col("below")) & (rank < F.col("below") + F.col("freq"))))
    # At most two ranges per column and quantile, safe to broadcast.
    inside = counts.withColumnRenamed("freq", "times").join(F.broadcast(held), "column_name").where(F.col("value").between(F.col("lo"), F.col("hi")))
    w = Window.partitionBy("column_name", "lo").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    ranked = inside.withColumn("upto", F.col("below") + F.sum("times").over(w))
    at = [F.min(F.when(F.col("upto") > rank, F.col("value"))).alias(f"_{i}") for i, rank in enumerate(wanted)]
    found = ranked.groupBy("column_name", "n", "min", "max").agg(*at)
    quantiles = []
    for i, p in enumerate(probs):
        h = (F.col("n") - 1) * F.lit(p)
        lower, upper = F.col(f"_{2 * i}"), F.col(f"_{2 * i + 1}")
        quantiles.append((lower + (h - F.floor(h)) * (upper - lower)).alias(f"q{int(round(p * 100))}"))
    return found.select("column_name", "n", "min", "max", *quantiles)


def describe(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """count, mean, sample std, min, quartiles and max of each column over its non-null values."""
    long = long_values(df, cols)
    moments = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"))
    q = exact_quantiles(value_counts(df, cols), [0.25, 0.5, 0.75])
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return (names.join(moments, "column_name", "left").join(q, "column_name", "left")
            .select("column_name", F.coalesce("count", F.lit(0)).cast("long").alias("count"), "mean",
                    F.when(F.col("count") >= 2, F.col("std")).alias("std"),
                    "min", "q25", "q50", "q75", "max"))


def box_stats(df: DataFrame, cols: Sequence[str], whisker: float = 1.5) -> DataFrame:
    """Quartiles, whiskers at the last values within whisker * IQR, and outlier counts per column."""
    counts = value_counts(df, cols)
    q = exact_quantiles(counts, [0.25, 0.5, 0.75]).withColumn("iqr", F.col("q75") - F.col("q25"))
    fences = q.select("column_name", "q25", "q50", "q75",
                      (F.col("q25") - F.lit(whisker) * F.col("iqr")).alias("_lo"),
                      (F.col("q75") + F.lit(whisker) * F.col("iqr")).alias("_hi"))
    # One row per profiled column: bounded by the column count, safe to broadcast.
    joined = counts.join(F.broadcast(fences), "column_name")
    whiskers = joined.groupBy("column_name", "q25", "q50", "q75").agg(
        F.min(F.when(F.col("value") >= F.col("_lo"), F.col("value"))).alias("whisker_lo"),
        F.max(F.when(F.col("value") <= F.col("_hi"), F.col("value"))).alias("whisker_hi"))
    outside = (counts.join(F.broadcast(whiskers.select("column_name", "whisker_lo", "whisker_hi")), "column_name")
               .groupBy("column_name")
               .agg(F.sum(F.when((F.col("value") < F.col("whisker_lo")) | (F.col("value") > F.col("whisker_hi")),
                                 F.col("freq")).otherwise(F.lit(0))).alias("n_outliers")))
    return whiskers.join(outside, "column_name").select(
        "column_name", "q25", "q50", "q75", "whisker_lo", "whisker_hi",
        F.col("n_outliers").cast("long").alias("n_outliers"))


def histograms(df: DataFrame, cols: Sequence[str], bins: int = 30) -> DataFrame:
    """`bins` equal-width bins from min to max per column, the maximum in the last bin, empty bins kept."""
    counts = value_counts(df, cols)
    bounds = counts.groupBy("column_name").agg(F.min("value").alias("_min"), F.max("value").alias("_max")) \
        .withColumn("_width", (F.col("_max") - F.col("_min")) / F.lit(float(bins)))
    # One row per profiled column: bounded by the column count, safe to broadcast.
    joined = counts.join(F.broadcast(bounds), "column_name")
    b = F.when(F.col("_width") == 0, F.lit(1)).otherwise(
        F.least(F.floor((F.col("value") - F.col("_min")) / F.col("_width")) + 1, F.lit(bins)))
    filled = joined.withColumn("bin", b.cast("int")).groupBy("column_name", "bin").agg(F.sum("freq").alias("count"))
    grid = bounds.select("column_name", "_min", "_width",
                         F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (grid.join(filled, ["column_name", "bin"], "left")
            .select("column_name", "bin",
                    (F.col("_min") + (F.col("bin") - 1) * F.col("_width")).alias("lo"),
                    (F.col("_min") + F.col("bin") * F.col("_width")).alias("hi"),
                    F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def varying_columns(df: DataFrame, cols: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """(keys..., column_name) for the columns with more than one value in a group, a NULL counting as one value."""
    varies = [((F.min(c) != F.max(c)) | (F.count(c).between(F.lit(1), F.count(F.lit(1)) - 1))).alias(c) for c in cols]
    return df.groupBy(*keys).agg(*varies).unpivot(list(keys), list(cols), "column_name", "varies").where("varies").drop("varies")


def distinct_counts(df: DataFrame, cols: Sequence[str] | None = None, keys: Sequence[str] = ()) -> DataFrame:
    """Distinct values per column, a NULL counting as one value; constant when at most one."""
    cols = list(cols) if cols is not None else [c for c in df.columns if c not in keys]
    grouped = df.groupBy(*keys) if keys else df.groupBy()
    wide = grouped.agg(*[(F.count_distinct(c) + F.max(F.col(c).isNull().cast("long"))).alias(c) for c in cols])
    long = wide.unpivot(list(keys), cols, "column_name", "n_distinct")
    return long.select(*keys, "column_name", F.coalesce("n_distinct", F.lit(0)).cast("long").alias("n_distinct"),
                       (F.coalesce("n_distinct", F.lit(0)) <= 1).alias("constant"))


def column_info(df: DataFrame) -> DataFrame:
    """Per column, in table order: position, DDL type name, row count and non-null count (one pass)."""
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(c).alias(f"_nn{i}") for i, c in enumerate(df.columns)])
    info = F.array(*[F.struct(F.lit(i).alias("position"), F.lit(f.name).alias("column_name"),
                              F.lit(f.dataType.simpleString()).alias("data_type"),
                              F.col(f"_nn{i}").alias("n_non_null"))
                     for i, f in enumerate(df.schema.fields)])
    return counts.select(F.col("_rows").alias("n_rows"), F.inline(info)) \
        .select("position", "column_name", "data_type", "n_rows", "n_non_null")


def correlation_pairs(df: DataFrame, cols: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """Pearson correlation of every ordered pair of columns on pairwise-complete rows.

    The co-moments of all pairs come from one pass over the rows
    (`pairwise_comoments`); only one small row per group and pair is shuffled.
    NULL when fewer than two complete rows or either column has zero variance on them.
    """
    cols, keys = list(cols), list(keys)
    mom = pairwise_comoments(df, cols, keys)
    names = F.array(*[F.lit(c) for c in cols])
    corr = F.when((F.col("n") >= 2) & (F.col("m2_i") > 0) & (F.col("m2_j") > 0),
                  F.col("c") / F.sqrt(F.col("m2_i") * F.col("m2_j")))
    a = F.element_at(names, F.col("i") + 1)
    b = F.element_at(names, F.col("j") + 1)
    n = F.col("n").cast("long")
    # Both orders of a pair from the same row, so the co-moments are computed once.
    orders = F.array(F.struct(a.alias("col_a"), b.alias("col_b")),
                     F.when(F.col("i") != F.col("j"), F.struct(b.alias("col_a"), a.alias("col_b"))))
    return (mom.select(*keys, F.explode(orders).alias("_o"), corr.alias("corr"), n.alias("n_pairs"))
            .filter(F.col("_o").isNotNull())
            .select(*keys, "_o.col_a", "_o.col_b", "corr", "n_pairs"))
