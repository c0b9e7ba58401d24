"""Profiling jobs over the clean daily table: types, statistics, distributions, correlation and PCA.

Every profile runs a fixed number of Spark passes, whatever the number of
columns: columns are unpivoted into (column_name, value) or aggregated side by
side in one aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curvecast.operators import pca as PCA
from curvecast.operators import profiling as P
from curvecast.plans.sql_common import CLEAN_DAILY_CTE
from curvecast.plans.workspace import SourceTables
from curvecast.sources.presence import CLEAN_COLUMNS, NUMERIC_COLUMNS

KEYS = ["site_id", "zone_id"]


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SourceTables(spark, tables_dir).clean_daily.select(*CLEAN_COLUMNS)


def column_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type, row count and non-null count of every column of the clean daily table."""
    return P.column_info(_clean(spark, tables_dir))


def describe_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """count, mean, sample deviation, min, exact quartiles and max of every numeric column."""
    return P.describe(_clean(spark, tables_dir), NUMERIC_COLUMNS)


def _unpivot_sql(cols) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS value FROM clean WHERE {c} IS NOT NULL" for c in cols)


_LONG_CTE = CLEAN_DAILY_CTE + ",\nlong AS (\n" + _unpivot_sql(NUMERIC_COLUMNS) + "\n)"

DESCRIBE_COLUMNS_SQL = "WITH " + _LONG_CTE + """,
names AS (SELECT unnest(""" + str(NUMERIC_COLUMNS) + """) AS column_name),
d AS (
    SELECT column_name, count(*) AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
           quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
           max(value) AS max
    FROM long GROUP BY 1
)
SELECT names.column_name, coalesce(d.count, 0) AS count, d.mean, d.std, d.min, d.q25, d.q50, d.q75, d.max
FROM names LEFT JOIN d USING (column_name)
"""


def approx_describe(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per site, exact count and mean with sketch-based quartiles of total and bookings.

    The quartiles come from a mergeable quantile sketch (percentile_approx),
    so a site holding a large share of all rows costs one small sketch per
    task, not a sort.  With accuracy 10000 the rank error is at most n / 10000.
    """
    long = P.long_values(_clean(spark, tables_dir), ["total", "bookings"], ["site_id"])
    stats = long.groupBy("site_id", "column_name").agg(
        F.count(F.lit(1)).alias("count"), F.avg("value").alias("mean"),
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("_q"))
    sites = _site_columns(spark, tables_dir)
    return (sites.join(stats, ["site_id", "column_name"], "left")
            .select("site_id", "column_name", F.coalesce("count", F.lit(0)).cast("long").alias("count"), "mean",
                    F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75")))


def _site_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = _clean(spark, tables_dir)
    return clean.select("site_id", F.explode(F.array(F.lit("total"), F.lit("bookings"))).alias("column_name")) \
        .distinct()


def distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct values per column of the clean daily table, NULL counting as one, with constant flags."""
    return P.distinct_counts(_clean(spark, tables_dir))


DISTINCT_COUNTS_SQL = "WITH " + CLEAN_DAILY_CTE + """,
dc AS (SELECT """ + ",\n".join(
    f"count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) AS {c}" for c in CLEAN_COLUMNS) + """
    FROM clean)
SELECT column_name, CAST(n_distinct AS BIGINT) AS n_distinct, n_distinct <= 1 AS constant
FROM (UNPIVOT dc ON """ + ", ".join(CLEAN_COLUMNS) + """ INTO NAME column_name VALUE n_distinct)
"""


def drop_constant_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric values of the clean table in long form, without the columns constant within a site."""
    clean = _clean(spark, tables_dir)
    kept = P.varying_columns(clean, NUMERIC_COLUMNS, ["site_id"])
    long = (clean.select("site_id", "zone_id", "date", *[F.col(c).cast("double").alias(c) for c in NUMERIC_COLUMNS])
            .unpivot(["site_id", "zone_id", "date"], NUMERIC_COLUMNS, "column_name", "value"))
    return long.join(kept, ["site_id", "column_name"], "inner").select(
        "site_id", "zone_id", "date", "column_name", "value")


DROP_CONSTANT_COLUMNS_SQL = "WITH " + CLEAN_DAILY_CTE + """,
lc AS (""" + "\nUNION ALL\n".join(
    f"SELECT site_id, zone_id, date, '{c}' AS column_name, CAST({c} AS DOUBLE) AS value FROM clean"
    for c in NUMERIC_COLUMNS) + """),
kept AS (
    SELECT site_id, column_name FROM lc GROUP BY 1, 2
    HAVING count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) > 1
)
SELECT lc.site_id, lc.zone_id, lc.date, lc.column_name, lc.value FROM lc JOIN kept USING (site_id, column_name)
"""


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric columns, per site, on pairwise-complete rows."""
    return P.correlation_pairs(_clean(spark, tables_dir), NUMERIC_COLUMNS, ["site_id"])


def _corr_sql() -> str:
    parts = []
    for i, a in enumerate(NUMERIC_COLUMNS):
        for b in NUMERIC_COLUMNS:
            parts.append(
                f"SELECT site_id, '{a}' AS col_a, '{b}' AS col_b, regr_count(CAST({b} AS DOUBLE), CAST({a} AS DOUBLE)) AS n, "
                f"regr_sxy(CAST({b} AS DOUBLE), CAST({a} AS DOUBLE)) AS sxy, "
                f"regr_sxx(CAST({b} AS DOUBLE), CAST({a} AS DOUBLE)) AS sxx, "
                f"regr_syy(CAST({b} AS DOUBLE), CAST({a} AS DOUBLE)) AS syy FROM clean GROUP BY site_id")
    return "\nUNION ALL\n".join(parts)


_CORR_CTE = CLEAN_DAILY_CTE + ",\ncp AS (\n" + _corr_sql() + "\n),\ncm AS (" + """
    SELECT site_id, col_a, col_b,
           CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN sxy / sqrt(sxx * syy) END AS corr, n AS n_pairs
    FROM cp
)"""

CORRELATION_MATRIX_SQL = "WITH " + _CORR_CTE + "\nSELECT * FROM cm"


def target_correlation_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric columns ranked per site by signed correlation with the daily total."""
    cm = correlation_matrix(spark, tables_dir)
    w = Window.partitionBy("site_id").orderBy(F.col("corr").desc_nulls_last(), F.col("column_name").asc())
    return (cm.filter((F.col("col_b") == "total") & (F.col("col_a") != "total"))
            .select("site_id", F.col("col_a").alias("column_name"), "corr")
            .withColumn("rank", F.row_number().over(w).cast("int")))


TARGET_CORRELATION_RANKING_SQL = "WITH " + _CORR_CTE + """
SELECT site_id, col_a AS column_name, corr,
       CAST(row_number() OVER (PARTITION BY site_id ORDER BY corr DESC NULLS LAST, col_a ASC) AS INTEGER) AS rank
FROM cm WHERE col_b = 'total' AND col_a <> 'total'
"""


def histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Thirty equal-width bins from min to max of every numeric column."""
    return P.histograms(_clean(spark, tables_dir), NUMERIC_COLUMNS, 30)


HISTOGRAMS_SQL = "WITH " + _LONG_CTE + """,
b AS (SELECT column_name, min(value) AS mn, max(value) AS mx, (max(value) - min(value)) / 30.0 AS width
      FROM long GROUP BY 1),
binned AS (
    SELECT l.column_name,
           CASE WHEN b.width = 0 THEN 1 ELSE least(CAST(floor((l.value - b.mn) / b.width) AS INTEGER) + 1, 30) END AS bin
    FROM long l JOIN b USING (column_name)
),
c AS (SELECT column_name, bin, count(*) AS count FROM binned GROUP BY 1, 2),
g AS (SELECT column_name, mn, width, unnest(range(1, 31)) AS bin FROM b)
SELECT g.column_name, CAST(g.bin AS INTEGER) AS bin, g.mn + (g.bin - 1) * g.width AS lo, g.mn + g.bin * g.width AS hi,
       coalesce(c.count, 0) AS count
FROM g LEFT JOIN c ON c.column_name = g.column_name AND c.bin = g.bin
"""


def box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier counts of every numeric column."""
    return P.box_stats(_clean(spark, tables_dir), NUMERIC_COLUMNS, 1.5)


BOX_STATS_SQL = "WITH " + _LONG_CTE + """,
q AS (SELECT column_name, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
             quantile_cont(value, 0.75) AS q75 FROM long GROUP BY 1),
w AS (
    SELECT q.column_name, q.q25, q.q50, q.q75,
           min(l.value) FILTER (WHERE l.value >= q.q25 - 1.5 * (q.q75 - q.q25)) AS whisker_lo,
           max(l.value) FILTER (WHERE l.value <= q.q75 + 1.5 * (q.q75 - q.q25)) AS whisker_hi
    FROM long l JOIN q USING (column_name) GROUP BY 1, 2, 3, 4
)
SELECT w.column_name, q25, q50, q75, whisker_lo, whisker_hi,
       count(*) FILTER (WHERE l.value < whisker_lo OR l.value > whisker_hi) AS n_outliers
FROM w JOIN long l USING (column_name) GROUP BY 1, 2, 3, 4, 5, 6
"""


def reconcile_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site, how often the daily total differs from the sum of its four parts; failing rows written aside."""
    t = SourceTables(spark, tables_dir)
    clean = t.clean_daily
    parts = ["total", "d1", "d2", "d3", "d4"]
    complete = F.col("total").isNotNull()
    for p in parts[1:]:
        complete = complete & F.col(p).isNotNull()
    gap = F.col("total") - (F.col("d1") + F.col("d2") + F.col("d3") + F.col("d4"))
    checked = clean.withColumn("_complete", complete).withColumn("gap", F.when(complete, gap))
    t.write(checked.filter(F.col("gap") != 0).select(*KEYS, "date", *parts, "gap"), "total_mismatch_rows")
    return checked.groupBy("site_id").agg(
        F.count_if(F.col("_complete")).alias("n_checked"),
        F.count_if(F.col("gap") != 0).alias("n_mismatch"),
        F.max(F.abs("gap")).alias("max_abs_gap"),
        F.count_if(~F.col("_complete")).alias("n_incomplete"))


RECONCILE_TOTAL_SQL = "WITH " + CLEAN_DAILY_CTE + """,
g AS (SELECT site_id, total IS NOT NULL AND d1 IS NOT NULL AND d2 IS NOT NULL AND d3 IS NOT NULL AND d4 IS NOT NULL AS ok,
             total - (d1 + d2 + d3 + d4) AS gap FROM clean)
SELECT site_id, count(*) FILTER (WHERE ok) AS n_checked, count(*) FILTER (WHERE ok AND gap <> 0) AS n_mismatch,
       max(abs(gap)) FILTER (WHERE ok) AS max_abs_gap, count(*) FILTER (WHERE NOT ok) AS n_incomplete
FROM g GROUP BY 1
"""


def _components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PCA.principal_components(_clean(spark, tables_dir), NUMERIC_COLUMNS, ["site_id"])


def pca_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Explained-variance ratios of the principal components of each site's standardised numeric columns."""
    comp = _components(spark, tables_dir)
    w = Window.partitionBy("site_id").orderBy("component").rowsBetween(Window.unboundedPreceding, 0)
    return comp.select("site_id", "component", "ratio", F.sum("ratio").over(w).alias("cumulative"))


def pca_loadings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loadings of each standardised numeric column on the first two principal components, per site."""
    comp = _components(spark, tables_dir).filter(F.col("component") <= 2)
    names = F.array(*[F.lit(c) for c in NUMERIC_COLUMNS])
    return comp.select("site_id", "component", F.arrays_zip(names.alias("column_name"), F.col("vector").alias("loading"))
                       .alias("_z")) \
        .select("site_id", "component", F.inline("_z")) \
        .select("site_id", "column_name", "component", "loading")


def pca_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coordinates of each complete clean daily row on its site's first two principal components."""
    clean = _clean(spark, tables_dir)
    comp = PCA.principal_components(clean, NUMERIC_COLUMNS, ["site_id"])
    return PCA.project(clean, comp, NUMERIC_COLUMNS, ["site_id"], 2).select(*KEYS, "date", "pc1", "pc2")
