"""Backtests of the exact weekly forecasters: training mean curve, random walk, drift and their mean.

Forecasts are kept in long form, one row per series, method, fold and
forecast day, with the actual and the prediction.  Scores are grouped
aggregates of that table, so scoring is one pass with map-side combine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curvecast.operators import evaluate as E
from curvecast.operators import samples as SM
from curvecast.plans.sql_common import TOTAL_WEEKS_CTE
from curvecast.plans.workspace import SourceTables

KEYS = ["site_id", "zone_id"]


# ---------------------------------------------------------------- training-mean backtest

def weekday_mean_test_days(weeks: DataFrame, n_test: int = 8, min_weeks: int = 13) -> DataFrame:
    """Test days of the training-mean forecaster with their forecast, in long form.

    Each series' last n_test complete weeks are held out; the forecast of a
    weekday position is the mean total of the other weeks.  Series with fewer
    than min_weeks complete weeks give no rows.
    """
    whole = Window.partitionBy(*KEYS)
    desc = Window.partitionBy(*KEYS).orderBy(F.col("week_start").desc())
    ranked = (weeks.withColumn("_n", F.count(F.lit(1)).over(whole))
              .filter(F.col("_n") >= min_weeks)
              .withColumn("_rd", F.row_number().over(desc)))
    long = ranked.select(*KEYS, "week_start", "_rd", "_n",
                         F.posexplode("total_curve").alias("pos", "actual"))
    by_pos = Window.partitionBy(*KEYS, "pos")
    is_train = F.col("_rd") > n_test
    return (long.withColumn("mean_forecast", F.avg(F.when(is_train, F.col("actual"))).over(by_pos))
            .filter(~is_train)
            .select(*KEYS, "week_start", F.col("pos").cast("int").alias("pos"),
                    F.date_add("week_start", F.col("pos")).alias("date"), "actual", "mean_forecast",
                    (F.col("_n") - n_test).alias("n_train")))


def weekday_mean_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the training mean weekly curve against each zone's last eight complete weeks, per weekday."""
    days = weekday_mean_test_days(SourceTables(spark, tables_dir).total_weeks)
    e = F.col("mean_forecast") - F.col("actual")
    return (days.groupBy(*KEYS, "pos")
            .agg(F.first("mean_forecast").alias("mean_forecast"), *E.metric_aggs(e, F.col("actual")),
                 F.first("n_train").cast("long").alias("n_train"), F.count(F.lit(1)).alias("n_test"))
            .select(*KEYS, "pos", "mean_forecast", "mae", "rmse", "mape", "n_zero", "r2", "n_train", "n_test"))


_MEAN_TEST_CTE = TOTAL_WEEKS_CTE + """,
tw AS (
    SELECT *, row_number() OVER (PARTITION BY site_id, zone_id ORDER BY week_start DESC) AS rd
    FROM total_weeks WHERE n_weeks >= 13
),
long AS (
    SELECT site_id, zone_id, week_start, rd, n_weeks, unnest(range(5)) AS pos, unnest(total_curve) AS actual FROM tw
),
m AS (SELECT site_id, zone_id, pos, avg(actual) AS mean_forecast FROM long WHERE rd > 8 GROUP BY 1, 2, 3),
mt AS (
    SELECT l.site_id, l.zone_id, l.week_start, l.pos, l.actual, m.mean_forecast, l.n_weeks - 8 AS n_train,
           m.mean_forecast - l.actual AS e
    FROM long l JOIN m USING (site_id, zone_id, pos) WHERE l.rd <= 8
)
"""

WEEKDAY_MEAN_BACKTEST_SQL = "WITH " + _MEAN_TEST_CTE + """
SELECT site_id, zone_id, CAST(pos AS INTEGER) AS pos, mean_forecast, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse,
       100 * avg(CASE WHEN actual <> 0 THEN abs(e / actual) END) AS mape,
       count(*) FILTER (WHERE actual = 0) AS n_zero,
       CASE WHEN var_pop(actual) <> 0 THEN 1 - avg(e * e) / var_pop(actual) END AS r2,
       CAST(n_train AS BIGINT) AS n_train, count(*) AS n_test
FROM mt GROUP BY site_id, zone_id, pos, mean_forecast, n_train
"""


def curves_to_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training-mean forecast curves of the test weeks, back to one row per forecast day."""
    days = weekday_mean_test_days(SourceTables(spark, tables_dir).total_weeks)
    return days.select(*KEYS, "date", "pos", F.col("mean_forecast").alias("forecast"), "actual")


CURVES_TO_DAYS_SQL = "WITH " + _MEAN_TEST_CTE + """
SELECT site_id, zone_id, CAST(week_start + CAST(pos AS INTEGER) AS DATE) AS date, CAST(pos AS INTEGER) AS pos,
       mean_forecast AS forecast, actual
FROM mt
"""


def round_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecasts rounded to one decimal (half to even) and actuals truncated to whole people."""
    days = curves_to_days(spark, tables_dir)
    return days.select(*KEYS, "date", F.bround("forecast", 1).alias("rounded"),
                       F.col("actual").cast("long").alias("truncated"))


ROUND_CURVES_SQL = "WITH " + _MEAN_TEST_CTE + """
SELECT site_id, zone_id, CAST(week_start + CAST(pos AS INTEGER) AS DATE) AS date,
       round_even(mean_forecast, 1) AS rounded, CAST(trunc(actual) AS BIGINT) AS truncated
FROM mt
"""


# ---------------------------------------------------------------- random walk and drift

def naive_drift_forecasts(weeks: DataFrame, folds: int = 2) -> DataFrame:
    """Long-form random-walk and drift forecasts of the expanding folds over complete weeks."""
    return SM.naive_drift_folds(weeks, folds=folds, min_origin=2)


def naive_drift_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fold scores of random-walk and drift forecasts; the long forecast table is written."""
    t = SourceTables(spark, tables_dir)
    fc = t.persist(naive_drift_forecasts(t.total_weeks), "naive_drift_forecasts")
    e = F.col("prediction") - F.col("actual")
    return (fc.groupBy(*KEYS, "method", "origin", "test_week")
            .agg(*E.metric_aggs(e, F.col("actual")))
            .select(*KEYS, "method", F.col("origin").cast("int").alias("origin"), "test_week",
                    "mae", "rmse", "mape", "r2", F.col("origin").cast("int").alias("n_train")))


_NAIVE_DRIFT_PARTS = """,
f AS (
    SELECT t.site_id, t.zone_id, t.week_no - 1 AS origin, t.week_start AS test_week, t.total_curve AS a,
           p.total_curve AS p, fst.total_curve AS fi
    FROM total_weeks t
    JOIN total_weeks p ON p.site_id = t.site_id AND p.zone_id = t.zone_id AND p.week_no = t.week_no - 1
    JOIN total_weeks fst ON fst.site_id = t.site_id AND fst.zone_id = t.zone_id AND fst.week_no = 1
    WHERE t.week_no - 1 >= t.n_weeks - 2 AND t.week_no - 1 >= 2
),
fl AS (
    SELECT site_id, zone_id, origin, test_week, unnest(range(5)) AS pos, unnest(a) AS actual, unnest(p) AS pv,
           unnest(fi) AS fv
    FROM f
),
fc AS (
    SELECT site_id, zone_id, 'naive' AS method, origin, test_week, pos, actual, pv AS prediction FROM fl
    UNION ALL
    SELECT site_id, zone_id, 'drift' AS method, origin, test_week, pos, actual,
           pv + (pv - fv) / (origin - 1) AS prediction FROM fl
)
"""

_NAIVE_DRIFT_CTE = TOTAL_WEEKS_CTE + _NAIVE_DRIFT_PARTS

NAIVE_DRIFT_BACKTEST_SQL = "WITH " + _NAIVE_DRIFT_CTE + """
SELECT site_id, zone_id, method, CAST(origin AS INTEGER) AS origin, test_week,
       avg(abs(prediction - actual)) AS mae, sqrt(avg((prediction - actual) * (prediction - actual))) AS rmse,
       100 * avg(CASE WHEN actual <> 0 THEN abs((prediction - actual) / actual) END) AS mape,
       CASE WHEN var_pop(actual) <> 0
            THEN 1 - avg((prediction - actual) * (prediction - actual)) / var_pop(actual) END AS r2,
       CAST(origin AS INTEGER) AS n_train
FROM fc GROUP BY site_id, zone_id, method, origin, test_week
"""


def backtest_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain mean of each method's per-fold metrics, per series."""
    folds = naive_drift_backtest(spark, tables_dir)
    return E.summarize_folds(folds, [*KEYS, "method"])


BACKTEST_SUMMARY_SQL = "WITH folds AS (" + NAIVE_DRIFT_BACKTEST_SQL + """)
SELECT site_id, zone_id, method, avg(mae) AS mean_mae, avg(rmse) AS mean_rmse, avg(mape) AS mean_mape,
       avg(r2) AS mean_r2, count(*) AS n_folds
FROM folds GROUP BY 1, 2, 3
"""


def forecast_residuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each random-walk and drift backtest day with the observed total and prediction minus actual."""
    fc = naive_drift_forecasts(SourceTables(spark, tables_dir).total_weeks)
    return fc.select(*KEYS, "method", F.col("origin").cast("int").alias("origin"), "date", "actual", "prediction",
                     (F.col("prediction") - F.col("actual")).alias("residual"))


FORECAST_RESIDUALS_SQL = "WITH " + _NAIVE_DRIFT_CTE + """
SELECT site_id, zone_id, method, CAST(origin AS INTEGER) AS origin, CAST(test_week + CAST(pos AS INTEGER) AS DATE) AS date,
       actual, prediction, prediction - actual AS residual
FROM fc
"""


def ensemble_days(fc: DataFrame) -> DataFrame:
    """Unweighted mean of the methods' forecasts per series, fold and day where all methods forecast."""
    return (fc.groupBy(*KEYS, "origin", "date")
            .agg(F.avg("prediction").alias("ensemble"), F.first("actual").alias("actual"),
                 F.count_distinct("method").alias("_m"), F.first("n_train").alias("n_train"))
            .filter(F.col("_m") == 2).drop("_m"))


def ensemble_mean_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of the random-walk and drift forecasts per day, with its residual."""
    ens = ensemble_days(naive_drift_forecasts(SourceTables(spark, tables_dir).total_weeks))
    return ens.select(*KEYS, F.col("origin").cast("int").alias("origin"), "date", "ensemble", "actual",
                      (F.col("ensemble") - F.col("actual")).alias("residual"))


ENSEMBLE_MEAN_FORECAST_SQL = "WITH " + _NAIVE_DRIFT_CTE + """
SELECT site_id, zone_id, CAST(origin AS INTEGER) AS origin, CAST(test_week + CAST(pos AS INTEGER) AS DATE) AS date,
       avg(prediction) AS ensemble, any_value(actual) AS actual, avg(prediction) - any_value(actual) AS residual
FROM fc GROUP BY 1, 2, 3, 4 HAVING count(DISTINCT method) = 2
"""


def model_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per exact forecasting method, with error pooled over every series' test days."""
    weeks = SourceTables(spark, tables_dir).total_weeks
    mean_days = weekday_mean_test_days(weeks).select(
        F.lit("mean").alias("model"), *KEYS, F.lit(0).alias("origin"), "date",
        "actual", F.col("mean_forecast").alias("prediction"), F.col("n_train").cast("long").alias("n_train"))
    fc = naive_drift_forecasts(weeks)
    nd_days = fc.select(F.col("method").alias("model"), *KEYS, "origin", "date", "actual", "prediction",
                        F.col("n_train").cast("long").alias("n_train"))
    ens = ensemble_days(fc).select(F.lit("ensemble").alias("model"), *KEYS, "origin", "date", "actual",
                                   F.col("ensemble").alias("prediction"), F.col("n_train").cast("long").alias("n_train"))
    days = mean_days.unionByName(nd_days).unionByName(ens)
    scores = E.pooled_score(days, ["model"])
    sizes = (days.select("model", *KEYS, "origin", "n_train").distinct()
             .groupBy("model").agg(F.sum("n_train").alias("n_train")))
    return scores.join(sizes, "model").select("model", "mae", "rmse", "r2", "n_train", "n_test")


MODEL_LEADERBOARD_SQL = "WITH " + _MEAN_TEST_CTE + _NAIVE_DRIFT_PARTS + """,
days AS (
    SELECT 'mean' AS model, site_id, zone_id, 0 AS origin, week_start + CAST(pos AS INTEGER) AS date, actual,
           mean_forecast AS prediction, n_train FROM mt
    UNION ALL
    SELECT method, site_id, zone_id, origin, test_week + CAST(pos AS INTEGER), actual, prediction, origin FROM fc
    UNION ALL
    SELECT 'ensemble', site_id, zone_id, origin, test_week + CAST(pos AS INTEGER), any_value(actual), avg(prediction),
           any_value(origin)
    FROM fc GROUP BY site_id, zone_id, origin, test_week, pos
),
sz AS (SELECT model, sum(n_train) AS n_train FROM (SELECT DISTINCT model, site_id, zone_id, origin, n_train FROM days)
       GROUP BY 1)
SELECT d.model, avg(abs(prediction - actual)) AS mae, sqrt(avg((prediction - actual) * (prediction - actual))) AS rmse,
       1 - sum((prediction - actual) * (prediction - actual)) / (var_pop(actual) * count(actual)) AS r2,
       CAST(any_value(sz.n_train) AS BIGINT) AS n_train, count(*) AS n_test
FROM days d JOIN sz USING (model) GROUP BY d.model
"""
