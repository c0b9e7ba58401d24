"""Weekly-curve jobs: complete weeks, curve filters, curve functions and weekly samples.

Every job starts from one row per series and ISO week with the latest export of
each day, which one shuffle of the exports puts together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curvecast.functions import curves as C
from curvecast.functions.basis import random_unit_bases, spline_projection
from curvecast.operators import samples as SM
from curvecast.operators import series as S
from curvecast.operators import weekly as W
from curvecast.plans.sql_common import CLEAN_DAILY_CTE, WEEKLY_CURVES_CTE
from curvecast.plans.workspace import SourceTables

KEYS = ["site_id", "zone_id"]
CURVE_COLS = ["total_curve", "temp_curve", "rain_curve", "bookings_curve"]


def _low_dropped(t: SourceTables) -> DataFrame:
    return W.drop_low_weeks(t.curves, "total_curve", 100)


# ---------------------------------------------------------------- weeks and filters

def weekly_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-day curves of total, temperature, rain and bookings of complete weeks, written."""
    t = SourceTables(spark, tables_dir)
    return t.persist(t.curves, "weekly_curves")


WEEKLY_CURVES_SQL = "WITH " + WEEKLY_CURVES_CTE + "SELECT * FROM curves"


def complete_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Working weeks of each zone with their day count and completeness."""
    return W.complete_weeks(SourceTables(spark, tables_dir).clean_daily)


COMPLETE_WEEKS_SQL = "WITH " + CLEAN_DAILY_CTE + """
SELECT site_id, zone_id, week_start, CAST(count(DISTINCT date) AS INTEGER) AS n_days,
       count(DISTINCT date) = 5 AS complete
FROM clean_wd GROUP BY 1, 2, 3
"""


def drop_low_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete weeks whose days all reach 100 people."""
    return _low_dropped(SourceTables(spark, tables_dir)).select(*KEYS, "week_start", "total_curve")


DROP_LOW_WEEKS_SQL = "WITH " + WEEKLY_CURVES_CTE + """
SELECT site_id, zone_id, week_start, total_curve FROM curves WHERE list_min(total_curve) >= 100
"""


def removed_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weeks removed by the completeness, missing-value and floor filters, with the reason."""
    return W.removed_weeks(SourceTables(spark, tables_dir).clean_daily)


REMOVED_WEEKS_SQL = "WITH " + WEEKLY_CURVES_CTE + """
SELECT site_id, zone_id, week_start,
       CASE WHEN n_days < 5 THEN 'incomplete'
            WHEN n_null > 0 THEN 'missing_value'
            WHEN list_min(total_curve) < 100 THEN 'below_floor' END AS reason
FROM week_rows
WHERE n_days < 5 OR n_null > 0 OR list_min(total_curve) < 100
"""


def mean_weekday_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean total per weekday over each zone's complete weeks whose days all reach 100."""
    low = _low_dropped(SourceTables(spark, tables_dir))
    long = low.select(*KEYS, F.posexplode("total_curve").alias("pos", "v"))
    return long.groupBy(*KEYS, F.col("pos").cast("int").alias("pos")).agg(
        F.avg("v").alias("mean_total"), F.count(F.lit(1)).alias("n_weeks"))


MEAN_WEEKDAY_CURVE_SQL = "WITH " + WEEKLY_CURVES_CTE + """,
low AS (SELECT * FROM curves WHERE list_min(total_curve) >= 100),
long AS (SELECT site_id, zone_id, unnest(range(5)) AS pos, unnest(total_curve) AS v FROM low)
SELECT site_id, zone_id, CAST(pos AS INTEGER) AS pos, avg(v) AS mean_total, count(*) AS n_weeks
FROM long GROUP BY 1, 2, 3
"""


def chunk_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blocks of five consecutive retained working days per zone, whatever their dates."""
    ix = S.time_index(W.working_days(SourceTables(spark, tables_dir).clean_daily))
    return W.chunk_curves(ix, "total", 5).select(*KEYS, "block", "first_date", "last_date", "total_curve")


CHUNK_CURVES_SQL = "WITH " + CLEAN_DAILY_CTE + """,
ix AS (SELECT *, row_number() OVER (PARTITION BY site_id, zone_id ORDER BY date) - 1 AS idx FROM clean_wd)
SELECT site_id, zone_id, CAST(idx // 5 AS INTEGER) AS block, min(date) AS first_date, max(date) AS last_date,
       list(CAST(total AS DOUBLE) ORDER BY idx) AS total_curve
FROM ix GROUP BY 1, 2, 3 HAVING count(*) = 5
"""


# ---------------------------------------------------------------- curve functions

def curve_norms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trapezoid inner product, L1 and L2 norms of each weekly total curve."""
    cv = SourceTables(spark, tables_dir).curves
    f = "total_curve"
    return cv.select(*KEYS, "week_start", C.inner_product(f, f).alias("inner"),
                     C.l1_norm(f).alias("l1"), C.l2_norm(f).alias("l2"))


_W = "[0.125, 0.25, 0.25, 0.25, 0.125]"

CURVE_NORMS_SQL = "WITH " + WEEKLY_CURVES_CTE + f"""
SELECT site_id, zone_id, week_start,
       list_sum(list_transform(range(1, 6), lambda j: {_W}[j] * total_curve[j] * total_curve[j])) AS inner,
       list_sum(list_transform(range(1, 6), lambda j: {_W}[j] * abs(total_curve[j]))) AS l1,
       sqrt(list_sum(list_transform(range(1, 6), lambda j: {_W}[j] * total_curve[j] * total_curve[j]))) AS l2
FROM curves
"""


def _unit_curves(t: SourceTables) -> DataFrame:
    return t.curves.select(*KEYS, "week_start", C.normalize_curve("total_curve").alias("unit_curve"))


def normalize_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each weekly total curve scaled to unit L2 norm; a zero curve stays zero."""
    return _unit_curves(SourceTables(spark, tables_dir))


_UNIT_CTE = WEEKLY_CURVES_CTE + f""",
unit AS (
    SELECT site_id, zone_id, week_start,
           list_transform(total_curve, lambda v: v / (sqrt(list_sum(list_transform(range(1, 6),
               lambda j: {_W}[j] * total_curve[j] * total_curve[j]))) + 1e-6)) AS unit_curve
    FROM curves
)
"""

NORMALIZE_CURVES_SQL = "WITH " + _UNIT_CTE + "SELECT * FROM unit"


def consecutive_week_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """|<u, v>| of each week's unit curve with the previous kept week's; the series mean is written aside."""
    t = SourceTables(spark, tables_dir)
    w = Window.partitionBy(*KEYS).orderBy("week_start")
    unit = _unit_curves(t)
    out = (unit.withColumn("prev_week_start", F.lag("week_start", 1).over(w))
           .withColumn("_prev", F.lag("unit_curve", 1).over(w))
           .filter(F.col("_prev").isNotNull())
           .select(*KEYS, "week_start", "prev_week_start",
                   F.abs(C.inner_product("unit_curve", "_prev")).alias("overlap")))
    out = t.persist(out, "consecutive_week_overlap")
    t.write(out.groupBy(*KEYS).agg(F.avg("overlap").alias("mean_overlap"),
                                   F.count(F.lit(1)).alias("n_pairs")), "mean_overlap_per_series")
    return out


CONSECUTIVE_WEEK_OVERLAP_SQL = "WITH " + _UNIT_CTE + f""",
p AS (
    SELECT *, lag(week_start) OVER (PARTITION BY site_id, zone_id ORDER BY week_start) AS prev_week_start,
           lag(unit_curve) OVER (PARTITION BY site_id, zone_id ORDER BY week_start) AS prev
    FROM unit
)
SELECT site_id, zone_id, week_start, prev_week_start,
       abs(list_sum(list_transform(range(1, 6), lambda j: {_W}[j] * unit_curve[j] * prev[j]))) AS overlap
FROM p WHERE prev IS NOT NULL
"""


def curve_roughness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid L2 norm of the second differences of each weekly total curve."""
    cv = SourceTables(spark, tables_dir).curves
    return cv.select(*KEYS, "week_start", C.roughness("total_curve").alias("roughness"))


CURVE_ROUGHNESS_SQL = "WITH " + WEEKLY_CURVES_CTE + """
SELECT site_id, zone_id, week_start,
       sqrt(power(total_curve[3] - 2 * total_curve[2] + total_curve[1], 2) / 8
          + power(total_curve[4] - 2 * total_curve[3] + total_curve[2], 2) / 4
          + power(total_curve[5] - 2 * total_curve[4] + total_curve[3], 2) / 8) AS roughness
FROM curves
"""


def rescale_covariates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Covariate curves on the model scale: temperature / 25, rain / 15, bookings / 100."""
    cv = SourceTables(spark, tables_dir).curves
    return cv.select(*KEYS, "week_start", C.divide_curve("temp_curve", 25.0).alias("temp_scaled"),
                     C.divide_curve("rain_curve", 15.0).alias("rain_scaled"),
                     C.divide_curve("bookings_curve", 100.0).alias("bookings_scaled"))


RESCALE_COVARIATES_SQL = "WITH " + WEEKLY_CURVES_CTE + """
SELECT site_id, zone_id, week_start, list_transform(temp_curve, lambda v: v / 25) AS temp_scaled,
       list_transform(rain_curve, lambda v: v / 15) AS rain_scaled,
       list_transform(bookings_curve, lambda v: v / 100) AS bookings_scaled
FROM curves
"""


def stack_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each week's curves as a 4 x 5 channel-by-day matrix and its 5 x 4 transpose."""
    cv = SourceTables(spark, tables_dir).curves
    return (cv.withColumn("channels", F.array(*CURVE_COLS))
            .withColumn("days", C.transpose("channels", 4, 5))
            .select(*KEYS, "week_start", "channels", "days"))


STACK_CHANNELS_SQL = "WITH " + WEEKLY_CURVES_CTE + """
SELECT site_id, zone_id, week_start, [total_curve, temp_curve, rain_curve, bookings_curve] AS channels,
       list_transform(range(1, 6), lambda d: [total_curve[d], temp_curve[d], rain_curve[d], bookings_curve[d]]) AS days
FROM curves
"""


def flatten_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each week's four curves as one 20-value feature vector."""
    cv = SourceTables(spark, tables_dir).curves
    return cv.select(*KEYS, "week_start", F.concat(*CURVE_COLS).alias("features"))


FLATTEN_CURVES_SQL = "WITH " + WEEKLY_CURVES_CTE + """
SELECT site_id, zone_id, week_start,
       list_concat(list_concat(total_curve, temp_curve), list_concat(rain_curve, bookings_curve)) AS features
FROM curves
"""


def spline_coefficients(spark: SparkSession, tables_dir: str, n_basis: int = 5) -> DataFrame:
    """Coefficients of each weekly total curve on cubic B-spline basis functions over the grid.

    The projection matrix is a literal n_basis x 5 table, applied row by row
    with plain arithmetic; with five functions the expansion interpolates.
    """
    proj = spline_projection(n_basis=n_basis)
    cv = SourceTables(spark, tables_dir).curves
    coefs = []
    for k in range(proj.shape[0]):
        e = None
        for j in range(proj.shape[1]):
            term = F.lit(float(proj[k, j])) * C.item("total_curve", j)
            e = term if e is None else e + term
        coefs.append(e)
    return cv.select(*KEYS, "week_start", "week_index", F.array(*coefs).alias("coefficients"))


# ---------------------------------------------------------------- samples and splits

def split_last_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each series' last eight complete weeks as test, earlier ones as training."""
    return S.split_last(SourceTables(spark, tables_dir).curves, 8).select(*KEYS, "week_start", "split")


SPLIT_LAST_WEEKS_SQL = "WITH " + WEEKLY_CURVES_CTE + """
SELECT site_id, zone_id, week_start,
       CASE WHEN row_number() OVER (PARTITION BY site_id, zone_id ORDER BY week_start DESC) <= 8
            THEN 'test' ELSE 'train' END AS split
FROM curves
"""


def weekly_curve_design(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next week's curve as target with 25 features from lagged totals and this week's covariates."""
    d = SM.curve_design(SourceTables(spark, tables_dir).curves, 8)
    return d.select(*KEYS, "week_start", "features", "target", "split")


WEEKLY_CURVE_DESIGN_SQL = "WITH " + WEEKLY_CURVES_CTE + """,
l AS (
    SELECT *, lag(total_curve, 1) OVER w AS t1, lag(total_curve, 2) OVER w AS t2,
           lag(temp_curve, 1) OVER w AS temp1, lag(rain_curve, 1) OVER w AS rain1,
           lag(bookings_curve, 1) OVER w AS book1
    FROM curves WINDOW w AS (PARTITION BY site_id, zone_id ORDER BY week_start)
)
SELECT site_id, zone_id, week_start,
       list_concat(list_concat(list_concat(t1, t2), list_concat(temp1, rain1)), book1) AS features,
       total_curve AS target,
       CASE WHEN row_number() OVER (PARTITION BY site_id, zone_id ORDER BY week_start DESC) <= 8
            THEN 'test' ELSE 'train' END AS split
FROM l WHERE week_index >= 3
"""


def mean_padded_lags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lag-1 and lag-2 total curves, leading gaps filled by the training mean curve."""
    out = SM.mean_padded_lags(SourceTables(spark, tables_dir).curves, 2)
    return out.select(*KEYS, "week_start", "lag1", "lag2")


MEAN_PADDED_LAGS_SQL = "WITH " + WEEKLY_CURVES_CTE + """,
mx AS (SELECT site_id, zone_id, max(week_start) AS last_week FROM curves GROUP BY 1, 2),
mc AS (
    SELECT c.site_id, c.zone_id,
           [avg(total_curve[1]), avg(total_curve[2]), avg(total_curve[3]), avg(total_curve[4]),
            avg(total_curve[5])] AS mean_curve
    FROM curves c JOIN mx USING (site_id, zone_id) WHERE c.week_start < mx.last_week GROUP BY 1, 2
)
SELECT c.site_id, c.zone_id, c.week_start,
       coalesce(lag(total_curve, 1) OVER w, mc.mean_curve) AS lag1,
       coalesce(lag(total_curve, 2) OVER w, mc.mean_curve) AS lag2
FROM curves c LEFT JOIN mc USING (site_id, zone_id)
WINDOW w AS (PARTITION BY c.site_id, c.zone_id ORDER BY c.week_start)
"""


def _staggered(t: SourceTables) -> DataFrame:
    return SM.staggered_samples(_low_dropped(t))


def staggered_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-week-ahead samples of 5 days x 4 channels from next week's total and this week's covariates."""
    return _staggered(SourceTables(spark, tables_dir)).select(*KEYS, "week_start", "x", "target")


_LOW_CTE = WEEKLY_CURVES_CTE + """,
low AS (
    SELECT *, row_number() OVER (PARTITION BY site_id, zone_id ORDER BY week_start) - 1 AS k
    FROM curves WHERE list_min(total_curve) >= 100
)
"""

STAGGERED_SAMPLES_SQL = "WITH " + _LOW_CTE + """,
l AS (
    SELECT *, lag(total_curve, 1) OVER w AS nxt, lag(temp_curve, 2) OVER w AS tp,
           lag(rain_curve, 2) OVER w AS rn, lag(bookings_curve, 2) OVER w AS bk
    FROM low WINDOW w AS (PARTITION BY site_id, zone_id ORDER BY week_start)
)
SELECT site_id, zone_id, week_start,
       list_transform(range(1, 6), lambda d: [nxt[d], tp[d] / 25, rn[d] / 15, bk[d]]) AS x,
       total_curve AS target
FROM l WHERE k >= 2
"""


def padded_history(spark: SparkSession, tables_dir: str, max_weeks: int = 44) -> DataFrame:
    """Samples of all earlier weeks' totals and scaled bookings, zero-padded to 88 channels."""
    out = SM.padded_history(_low_dropped(SourceTables(spark, tables_dir)), max_weeks)
    return out.select(*KEYS, "week_start", "x", "target")


PADDED_HISTORY_SQL = "WITH " + _LOW_CTE + """,
h AS (
    SELECT t.site_id, t.zone_id, t.week_start, t.total_curve AS target,
           list(s.total_curve ORDER BY s.k) FILTER (WHERE s.k IS NOT NULL) AS tot,
           list(s.bookings_curve ORDER BY s.k) FILTER (WHERE s.k IS NOT NULL) AS bk
    FROM low t LEFT JOIN low s
      ON s.site_id = t.site_id AND s.zone_id = t.zone_id AND s.k BETWEEN t.k - 46 AND t.k - 3
    WHERE t.k >= 2
    GROUP BY 1, 2, 3, 4
),
ch AS (
    SELECT site_id, zone_id, week_start, target,
           list_concat(
               flatten(list_transform(range(1, len(coalesce(tot, [])) + 1),
                       lambda i: [tot[i], list_transform(bk[i], lambda v: v / 100)])),
               list_transform(range(88 - 2 * len(coalesce(tot, []))), lambda z: [0.0, 0.0, 0.0, 0.0, 0.0])) AS chans
    FROM h
)
SELECT site_id, zone_id, week_start, list_transform(range(1, 6), lambda d: list_transform(chans, lambda c: c[d])) AS x, target
FROM ch
"""


def split_three_way(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staggered samples split into validation first, training in the middle and test last."""
    return S.split_three_way(_staggered(SourceTables(spark, tables_dir)), 2, 1).select(*KEYS, "week_start", "split")


SPLIT_THREE_WAY_SQL = "WITH " + _LOW_CTE + """,
smp AS (
    SELECT site_id, zone_id, week_start,
           row_number() OVER (PARTITION BY site_id, zone_id ORDER BY week_start) AS rn,
           count(*) OVER (PARTITION BY site_id, zone_id) AS n
    FROM low WHERE k >= 2
)
SELECT site_id, zone_id, week_start,
       CASE WHEN rn <= 2 THEN 'valid' WHEN rn > n - 1 THEN 'test' ELSE 'train' END AS split
FROM smp WHERE n >= 4
"""


def expanding_folds(spark: SparkSession, tables_dir: str, folds: int = 2) -> DataFrame:
    """Expanding-window backtest folds over each series' complete weeks."""
    out = SM.expanding_folds(SourceTables(spark, tables_dir).curves, folds)
    return out.select(*KEYS, "origin", "week_start", "role")


EXPANDING_FOLDS_SQL = "WITH " + WEEKLY_CURVES_CTE + """,
num AS (
    SELECT site_id, zone_id, week_start, row_number() OVER (PARTITION BY site_id, zone_id ORDER BY week_start) AS wn,
           count(*) OVER (PARTITION BY site_id, zone_id) AS n
    FROM curves
),
o AS (SELECT DISTINCT site_id, zone_id, n, unnest(range(n - 2, n)) AS origin FROM num)
SELECT num.site_id, num.zone_id, CAST(o.origin AS INTEGER) AS origin, num.week_start,
       CASE WHEN num.wn <= o.origin THEN 'train' ELSE 'test' END AS role
FROM num JOIN o USING (site_id, zone_id)
WHERE o.origin >= 1 AND num.wn <= o.origin + 1
"""


def next_week_naive_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next working week's curve of each zone by random walk and by drift."""
    return SM.next_week_naive_drift(SourceTables(spark, tables_dir).curves)


NEXT_WEEK_NAIVE_DRIFT_SQL = "WITH " + WEEKLY_CURVES_CTE + """,
long AS (SELECT site_id, zone_id, week_start, unnest(range(5)) AS pos, unnest(total_curve) AS x FROM curves),
a AS (
    SELECT site_id, zone_id, pos, arg_max(x, week_start) AS last, arg_min(x, week_start) AS first,
           count(*) AS n, max(week_start) AS lw
    FROM long GROUP BY 1, 2, 3
)
SELECT site_id, zone_id, CAST(lw + 7 AS DATE) AS target_week, CAST(pos AS INTEGER) AS pos, last AS naive,
       CASE WHEN n > 1 THEN last + (last - first) / (n - 1) END AS drift, CAST(n AS INTEGER) AS n_weeks
FROM a
"""


def basis_scores(spark: SparkSession, tables_dir: str, n_basis: int = 50, seed: int = 42) -> DataFrame:
    """Inner products of each staggered sample's four channel curves with 50 basis curves per channel.

    The basis is a seeded literal table of unit-norm curves (channels x bases x
    grid points); its size is fixed by the parameters, never by the data.
    The 200 scores per sample are the inputs of the basis network forecaster.
    """
    bases = random_unit_bases(4, n_basis, seed)
    smp = _staggered(SourceTables(spark, tables_dir))
    chans = C.transpose("x", 5, 4)
    smp = smp.withColumn("_ch", chans)
    scores = []
    for c in range(4):
        for k in range(n_basis):
            b = F.array(*[F.lit(float(v)) for v in bases[c, k]])
            scores.append(C.inner_product(F.col("_ch").getItem(c), b))
    return smp.select(*KEYS, "week_start", F.array(*scores).alias("scores"), "target")
