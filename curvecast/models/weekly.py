"""Next-week curve forecast with one Huber regression per weekday position.

Samples come from the weekly design table (two lagged total curves and this
week's covariate curves, 25 features).  Features and targets are z-scored
within each series on its training samples, so one pooled, distributed MLlib
Huber regression per weekday position serves every series; predictions are
mapped back to people with each series' own statistics.

Fitted models are saved with the order of their features and every series'
statistics, so that a later run can load them and forecast without training rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curvecast.functions.curves import CURVE_LEN
from curvecast.operators.samples import curve_design
from curvecast.operators.weekly import weekly_curves

KEYS = ["site_id", "zone_id"]
DAYS = ["monday", "tuesday", "wednesday", "thursday", "friday"]
# Curves that a sample is made of, with how many weeks before the target each lies.
FEATURE_CURVES = [("total", 1), ("total", 2), ("temp", 1), ("rain", 1), ("bookings", 1)]
FEATURES = [f"{curve}_{weeks}_weeks_before_{day}" for curve, weeks in FEATURE_CURVES for day in DAYS]
N_FEATURES = len(FEATURES)


def huber_design(enriched: DataFrame, n_test: int = 8, min_samples: int = 13) -> DataFrame:
    """Weekly samples of series with at least min_samples samples, the last n_test of each as 'test'."""
    return sample_design(weekly_curves(enriched), n_test, min_samples)


def sample_design(curves: DataFrame, n_test: int = 8, min_samples: int = 13) -> DataFrame:
    """The samples of `huber_design` from weekly curves."""
    design = curve_design(curves, n_test)
    whole = Window.partitionBy(*KEYS)
    return design.withColumn("_n", F.count(F.lit(1)).over(whole)).filter(F.col("_n") >= min_samples).drop("_n")


def _position_stats(design: DataFrame, col: str, width: int, prefix: str) -> DataFrame:
    """Per series: mean and scale (population deviation, 1 when 0) of each array position over training rows."""
    train = design.filter(F.col("split") == "train")
    aggs = []
    for j in range(width):
        v = F.col(col)[j]
        sd = F.stddev_pop(v)
        aggs.append(F.avg(v).alias(f"_m{j}"))
        aggs.append(F.when(sd > 0, sd).otherwise(F.lit(1.0)).alias(f"_s{j}"))
    stats = train.groupBy(*KEYS).agg(*aggs)
    return stats.select(*KEYS, F.array(*[F.col(f"_m{j}") for j in range(width)]).alias(f"{prefix}_mean"),
                        F.array(*[F.col(f"_s{j}") for j in range(width)]).alias(f"{prefix}_scale"))


def standardized(design: DataFrame) -> DataFrame:
    fx = _position_stats(design, "features", N_FEATURES, "x")
    fy = _position_stats(design, "target", CURVE_LEN, "y")
    out = design.join(fx, KEYS).join(fy, KEYS)
    zx = F.array(*[(F.col("features")[j] - F.col("x_mean")[j]) / F.col("x_scale")[j] for j in range(N_FEATURES)])
    zy = F.array(*[(F.col("target")[j] - F.col("y_mean")[j]) / F.col("y_scale")[j] for j in range(CURVE_LEN)])
    return out.withColumn("zx", array_to_vector(zx)).withColumn("zy", zy)


def fit_positions(std: DataFrame, epsilon: float = 1.35, alpha: float = 1e-4, max_iter: int = 5000) -> list[LinearRegressionModel]:
    """One pooled Huber regression per weekday position.

    Only 'train' rows enter the fits.  The L2 penalty alpha applies to the
    summed loss, so MLlib's averaged loss gets alpha / n.
    """
    train = std.filter(F.col("split") == "train").persist()
    n = train.count()
    lr = LinearRegression(featuresCol="zx", labelCol="label", predictionCol="zpred", loss="huber",
                          epsilon=epsilon, regParam=alpha / max(n, 1), elasticNetParam=0.0,
                          standardization=False, fitIntercept=True, maxIter=max_iter)
    models = [lr.fit(train.withColumn("label", F.col("zy")[p])) for p in range(CURVE_LEN)]
    train.unpersist()
    return models


def fit_huber_per_position(std: DataFrame, epsilon: float = 1.35, alpha: float = 1e-4,
                           max_iter: int = 5000) -> tuple[DataFrame, DataFrame]:
    """(coefficient table, predictions in long form) of one pooled Huber regression per position."""
    spark = std.sparkSession
    coefs, preds = [], []
    for p, model in enumerate(fit_positions(std, epsilon, alpha, max_iter)):
        coefs.append((p, float(model.intercept), [float(c) for c in model.coefficients], float(model.scale)))
        scored = model.transform(std.withColumn("label", F.col("zy")[p]))
        preds.append(scored.select(*KEYS, "week_start", "split", F.lit(p).alias("pos"),
                                   F.col("target")[p].alias("actual"),
                                   (F.col("zpred") * F.col("y_scale")[p] + F.col("y_mean")[p]).alias("prediction")))
    coef_df = spark.createDataFrame(coefs, "pos int, intercept double, coefficients array<double>, scale double")
    out = preds[0]
    for d in preds[1:]:
        out = out.unionByName(d)
    return coef_df, out


@dataclass
class WeeklyModels:
    """Fitted models of all weekday positions, the order of their features, and each series' means and scales."""

    positions: list[LinearRegressionModel]
    features: list[str]
    scalers: DataFrame

    def save(self, path: str) -> None:
        """Write everything that a forecast needs under a new folder."""
        for p, model in enumerate(self.positions):
            model.write().save(f"{path}/position_{p}")
        names = self.scalers.sparkSession.createDataFrame(enumerate(self.features), "place int, feature string")
        names.write.parquet(f"{path}/features")
        self.scalers.write.parquet(f"{path}/scalers")

    def forecast(self, curves: DataFrame) -> DataFrame:
        """The week after each series' last one, per weekday position; series that the models do not know give no rows.

        Features are found by name, so the order in which they were fitted holds.
        """
        latest = latest_features(curves).join(self.scalers, KEYS)
        scaled = F.array(*((F.col("named")[name] - F.col("x_mean")[i]) / F.col("x_scale")[i] for i, name in enumerate(self.features)))
        latest = latest.withColumn("zx", array_to_vector(scaled))
        days = [model.transform(latest).select(
            *KEYS, F.lit(p).alias("pos"), "target_week", (F.col("zpred") * F.col("y_scale")[p] + F.col("y_mean")[p]).alias("prediction"))
            for p, model in enumerate(self.positions)]
        return reduce(DataFrame.unionByName, days)


def latest_features(curves: DataFrame) -> DataFrame:
    """Per series with two weeks or more, the named features (a map) of the week after its last one."""
    columns = sorted({f"{curve}_curve" for curve, _ in FEATURE_CURVES})
    recent = Window.partitionBy(*KEYS).orderBy(F.desc("week_start"))
    weeks = curves.withColumn("back", F.row_number().over(recent)).where("back <= 2").groupBy(*KEYS).agg(
        F.max("week_start").alias("last_week"), F.count("*").alias("n"),
        *(F.max(F.when(F.col("back") == back, F.col(c))).alias(f"{c}_{back}") for c in columns for back in (1, 2)))
    values = [v for curve, back in FEATURE_CURVES for v in (F.col(f"{curve}_curve_{back}")[d] for d in range(CURVE_LEN))]
    named = F.map_from_arrays(F.array(*map(F.lit, FEATURES)), F.array(*values))
    return weeks.where("n = 2").select(*KEYS, F.date_add("last_week", 7).alias("target_week"), named.alias("named"))


def fit(design: DataFrame, max_iter: int = 5000) -> WeeklyModels:
    """Fit all positions on the design's training samples."""
    scalers = _position_stats(design, "features", N_FEATURES, "x").join(_position_stats(design, "target", CURVE_LEN, "y"), KEYS)
    return WeeklyModels(fit_positions(standardized(design), max_iter=max_iter), FEATURES, scalers)


def load(spark: SparkSession, path: str) -> WeeklyModels:
    """Models that were saved under path."""
    names = [r.feature for r in spark.read.parquet(f"{path}/features").orderBy("place").collect()]
    positions = [LinearRegressionModel.load(f"{path}/position_{p}") for p in range(CURVE_LEN)]
    return WeeklyModels(positions, names, spark.read.parquet(f"{path}/scalers"))
