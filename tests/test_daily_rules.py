"""Rules of the daily tables and of the automatic forecasts, on small made-up series."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from curvecast.models import fpca
from curvecast.operators.weekly import CURVE_COLUMNS, week_summary
from curvecast.plans.workspace import SourceTables
from curvecast.session import work_path
from curvecast.sources import presence
from curvecast.sources.tables import PRESENCE_DAYS


def test_arima_order_does_not_depend_on_units():
    rng = np.random.default_rng(1)
    orders = []
    for _ in range(20):
        y = [0.0]
        for e in rng.normal(size=120):
            y.append(0.7 * y[-1] + e)
        y = np.array(y) + 10
        (small, order), (large, same) = fpca.arima_forecast(y), fpca.arima_forecast(1000 * y)
        assert same == order and large == pytest.approx(1000 * small)
        orders.append(order)
    assert sum(o.startswith("ARIMA(0,0,0)") for o in orders) == 0
    assert fpca.needs_difference(np.cumsum(rng.normal(size=200)) + np.arange(200))


@pytest.mark.parametrize("y", [[5.0], [5.0, 7.0], [5.0, 50.0, 5.0], [5.0, 50.0, 5.0, 50.0], [5.0, 50.0, 5.0, 50.0, 5.0]])
def test_short_series_get_moderate_forecasts(spark, y):
    row = fpca.ets_scores(spark.createDataFrame([(1, y)], "k int, y array<double>")).first()
    assert min(y) <= row.ets <= max(y) and row.ets_form == "ANN"
    assert min(y) <= fpca.arima_forecast(y)[0] <= max(y)


def test_a_changed_nested_file_is_noticed(spark):
    folder = work_path(spark, "test", "tables")
    part = f"{folder}/presence_days.parquet/month=1"
    spark.range(3).write.parquet(part)
    noted = lambda: SourceTables(spark, folder).note_sources(("presence_days",))
    before = noted()
    assert noted() == before
    tables = SourceTables(spark, folder)
    assert tables.written("rows", ("presence_days",)) is None
    read = spark.read.parquet(f"{folder}/presence_days.parquet")
    spark.range(4).write.mode("append").parquet(part)  # arrives after the tables were read and before the result is written
    tables.publish(read, "rows", ("presence_days",))
    assert noted() != before
    assert SourceTables(spark, folder).written("rows", ("presence_days",)) is None


def tied_exports(spark):
    """Made-up exports of few different values, so that ties reach every column."""
    rng = np.random.default_rng(3)
    pick = lambda *values: values[rng.integers(len(values))]
    value = {"long": lambda: pick(None, 1, 2), "int": lambda: pick(None, 0, 1), "double": lambda: pick(None, float("nan"), 1.5),
             "string": lambda: pick(None, "a", "b"), "timestamp": lambda: pick(dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2))}
    kinds = {f.name: {"bigint": "long"}.get(t := f.dataType.simpleString(), t) for f in PRESENCE_DAYS}
    fixed = {"site_id": lambda: 1, "zone_id": lambda: pick(1, 2), "date_text": lambda: f"{rng.integers(1, 29)}/1/2024"}
    return spark.createDataFrame([tuple(fixed.get(c, value[k])() for c, k in kinds.items()) for _ in range(600)], PRESENCE_DAYS)


def test_some_columns_of_the_clean_rows_equal_the_whole_choice(spark):
    raw = tied_exports(spark)
    whole = presence.clean_daily(raw)
    for wanted in (["total"], ["d4", "total"], ["rain", "bookings"]):
        some = presence.clean_daily(raw, columns=wanted)
        assert set(some.columns) == {*presence.DAILY_KEYS, *wanted}
        found, expected = (sorted(map(str, df.select(*presence.DAILY_KEYS, *wanted).collect())) for df in (some, whole))
        assert found == expected
    plan = presence.clean_daily(raw, columns=["total"])._jdf.queryExecution().optimizedPlan().toString()
    assert "weekday_name" not in plan.split("LogicalRDD")[0]


def test_weeks_of_the_latest_exports_take_one_shuffle(spark):
    raw = tied_exports(spark)
    for wanted in ([], ["total"], CURVE_COLUMNS):
        weeks = presence.latest_weeks(raw, wanted)
        found, expected = (sorted(map(str, df.collect())) for df in (weeks, week_summary(presence.clean_daily(raw), wanted)))
        assert found == expected and len(found) > 4
    assert presence.latest_weeks(raw, ["total"])._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def test_exports_are_not_sorted_before_they_move(spark):
    raw = tied_exports(spark)
    for latest in (presence.clean_daily(raw), presence.latest_weeks(raw, CURVE_COLUMNS)):
        plan = latest._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange") == 1 and "Sort" not in plan.split("Exchange")[1]
