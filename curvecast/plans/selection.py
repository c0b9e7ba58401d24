"""Next-week forecasts: by the method that did best so far, and by saved models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curvecast.models import refits
from curvecast.models import weekly as models
from curvecast.operators import selection
from curvecast.operators.samples import curve_design
from curvecast.operators.weekly import weekly_curves
from curvecast.plans.sql_common import TOTAL_WEEKS_CTE
from curvecast.plans.workspace import SourceTables


def best_method_week_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each zone's next working week by the method with its lowest backtest error; every method's error is written."""
    t = SourceTables(spark, tables_dir)
    errors = t.persist(selection.method_errors(t.total_weeks), "method_errors")
    return selection.best_method_forecasts(errors)


BEST_METHOD_WEEK_FORECAST_SQL = "WITH " + TOTAL_WEEKS_CTE + """,
p AS (
    SELECT site_id, zone_id, week_no, n_weeks, week_start, unnest(range(5)) AS pos, unnest(total_curve) AS y FROM total_weeks WHERE n_weeks >= 3
),
origins AS (SELECT DISTINCT site_id, zone_id, n_weeks, o FROM p, (VALUES (0), (1), (2)) v(back), LATERAL (SELECT n_weeks - back AS o) WHERE o >= 2),
f AS (
    SELECT g.site_id, g.zone_id, g.n_weeks, g.o, p.pos, avg(p.y) AS mean, max(p.y) FILTER (WHERE p.week_no = g.o) AS naive,
           max(p.y) FILTER (WHERE p.week_no = g.o) + (max(p.y) FILTER (WHERE p.week_no = g.o) - max(p.y) FILTER (WHERE p.week_no = 1)) / (g.o - 1) AS drift
    FROM origins g JOIN p ON p.site_id = g.site_id AND p.zone_id = g.zone_id AND p.week_no <= g.o
    GROUP BY g.site_id, g.zone_id, g.n_weeks, g.o, p.pos
),
l AS (UNPIVOT f ON mean, naive, drift INTO NAME method VALUE forecast),
folds AS (
    SELECT l.site_id, l.zone_id, method, l.o, sqrt(avg((forecast - y) * (forecast - y))) AS rmse
    FROM l JOIN p ON p.site_id = l.site_id AND p.zone_id = l.zone_id AND p.week_no = l.o + 1 AND p.pos = l.pos GROUP BY ALL
),
e AS (SELECT site_id, zone_id, method, avg(rmse) AS mean_rmse FROM folds GROUP BY ALL),
best AS (
    SELECT *, row_number() OVER (PARTITION BY site_id, zone_id ORDER BY list_position(['mean', 'naive', 'drift'], method)) AS place
    FROM (SELECT *, min(mean_rmse) OVER (PARTITION BY site_id, zone_id) AS lowest FROM e) WHERE mean_rmse <= lowest + 1e-9
)
SELECT l.site_id, l.zone_id, l.pos, CAST(p.week_start + 7 AS DATE) AS target_week, l.method, b.mean_rmse, l.forecast, l.n_weeks
FROM best b JOIN l ON l.site_id = b.site_id AND l.zone_id = b.zone_id AND l.method = b.method AND l.o = l.n_weeks
JOIN p ON p.site_id = l.site_id AND p.zone_id = l.zone_id AND p.week_no = l.n_weeks AND p.pos = l.pos
WHERE b.place = 1
"""


def saved_model_week_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and save the weekly models, load them, and forecast each zone's coming week before and after.

    Later runs forecast from the saved folder alone: models.load(spark, path).forecast(curves).
    """
    t = SourceTables(spark, tables_dir)
    curves = t.persist(weekly_curves(t.enriched_daily), "weekly_curves")
    fitted = models.fit(t.persist(models.sample_design(curves), "weekly_huber_design"))
    path = t.output_path("weekly_models")
    fitted.save(path)
    before = fitted.forecast(curves).withColumnRenamed("prediction", "prediction_before_save")
    return models.load(spark, path).forecast(curves).join(before, ["site_id", "zone_id", "pos", "target_week"])


def covariate_value_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every week of each zone forecast by regressions on all weeks before it, with and without each covariate.

    The mean error of each zone and feature set is written: it tells which covariates help.
    """
    t = SourceTables(spark, tables_dir)
    found = t.persist(refits.forecast_every_week(curve_design(t.curves)), "covariate_value_forecasts")
    t.write(found.groupBy("site_id", "zone_id", "feature_set").agg(F.avg("rmse").alias("mean_rmse"), F.count("*").alias("n_weeks")),
            "covariate_value_errors")
    return found
