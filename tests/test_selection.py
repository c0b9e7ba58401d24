"""Choosing forecasting methods, curves as known at their time, and saved weekly models, on small made-up series."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from curvecast.models import weekly
from curvecast.operators import selection
from curvecast.operators.known import backtest_series, point_in_time_curves
from curvecast.session import work_path
from curvecast.sources.tables import PRESENCE_DAYS

MONDAY = dt.date(2024, 1, 1)
KEYS = ["site_id", "zone_id"]


def curves(spark, levels: dict[int, list[float]]):
    rows = [(1, zone, MONDAY + dt.timedelta(7 * i), [v + d for d in range(5)]) for zone, values in levels.items() for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "site_id long, zone_id long, week_start date, total_curve array<double>")


def test_each_series_gets_its_best_method(spark):
    levels = {1: [100.0, 110.0, 120.0, 130.0], 2: [100.0, 0.0, 100.0, 50.0], 3: [5.0, 90.0, 100.0, 100.0], 4: [7.0] * 4, 5: [7.0, 7.0], 6: [1.0, 2.0, 3.0]}
    found = selection.best_method_forecasts(selection.method_errors(curves(spark, levels))).where("pos = 0").collect()
    assert {r.zone_id: (r.method, r.forecast) for r in found} == {
        1: ("drift", 140.0), 2: ("mean", 62.5), 3: ("naive", 100.0), 4: ("mean", 7.0), 6: ("drift", 4.0)}  # equal errors: the mean goes first
    assert {r.target_week for r in found if r.zone_id < 5} == {MONDAY + dt.timedelta(28)}


def test_later_exports_never_change_what_was_known(spark):
    def row(day: int, total: int | None, exported: str):
        base = dict.fromkeys(PRESENCE_DAYS.names)
        return tuple((base | {"site_id": 1, "zone_id": 1, "date_text": f"{day:02d}/01/2024", "total": total,
                              "exported_at": dt.datetime.fromisoformat(exported)}).values())

    in_time = [row(1, 10, "2024-01-02T01:00"), row(2, 20, "2024-01-03T01:00"), row(2, 21, "2024-01-07T23:59:59"), row(3, None, "2024-01-04T01:00"),
               row(6, 99, "2024-01-07T01:00")]
    late = [row(1, 11, "2024-01-08T00:00"), row(3, 30, "2024-02-01T00:00"), row(4, 40, "2024-01-09T00:00")]
    before = point_in_time_curves(spark.createDataFrame(in_time, PRESENCE_DAYS)).first()
    after = point_in_time_curves(spark.createDataFrame([*late, *in_time, *late], PRESENCE_DAYS)).first()
    assert before.known_curve == after.known_curve == [10, 21, None, None, None]
    assert after.final_curve == [11, 21, 30, 40, None]
    assert (after.n_known, after.n_final, after.n_late, after.n_changed) == (2, 4, 2, 1)


def test_saved_models_forecast_as_before(spark):
    rng = np.random.default_rng(3)
    rows = [(1, zone, MONDAY + dt.timedelta(7 * i), *(list(map(float, rng.uniform(50, 150, 5))) for _ in range(4)))
            for zone, weeks in ((1, 30), (2, 20), (3, 8)) for i in range(weeks)]
    table = spark.createDataFrame(rows, "site_id long, zone_id long, week_start date, total_curve array<double>, temp_curve array<double>, "
                                        "rain_curve array<double>, bookings_curve array<double>")
    fitted = weekly.fit(weekly.sample_design(table), max_iter=10)
    path = work_path(spark, "tests", "weekly_models")
    fitted.save(path)
    loaded = weekly.load(spark, path)
    forecast = lambda models, curves: {(r.zone_id, r.pos): (r.target_week, r.prediction) for r in models.forecast(curves).collect()}
    found = forecast(loaded, table)
    assert found == forecast(fitted, table) and len(found) == 10  # the short series was never fitted
    alone = forecast(loaded, table.where("zone_id = 2"))
    assert alone == {k: v for k, v in found.items() if k[0] == 2}
    # A forecast is the prediction of the sample that the week would become.
    grown = table.unionByName(table.where("zone_id = 1").orderBy(F.desc("week_start")).limit(1).withColumn("week_start", F.date_add("week_start", 7)))
    sample = weekly.sample_design(grown).where("zone_id = 1").orderBy(F.desc("week_start")).first()
    scaler, model = fitted.scalers.where("zone_id = 1").first(), fitted.positions[2]
    z = (np.array(sample.features) - scaler.x_mean) / scaler.x_scale
    assert found[1, 2][1] == pytest.approx((z @ model.coefficients.toArray() + model.intercept) * scaler.y_scale[2] + scaler.y_mean[2])


def test_backtests_use_only_what_had_arrived():
    rng = np.random.default_rng(8)
    monday = (MONDAY - dt.date(1970, 1, 1)).days
    rows = []
    for week in range(12):
        for day in range(5):
            for _ in range(rng.integers(0 if week % 5 == 3 else 1, 4)):  # some days are missing, some corrected, some late
                late = int(rng.choice([1, 2, 9, 30]))
                rows.append((monday + 7 * week + day, (monday + 7 * week + day + late) * 86_400_000_000, float(rng.choice([*range(100, 110), np.nan]))))
    rows += rows[:9]

    def history(until: int, before: float) -> list[list[float]]:
        latest = {}
        for day, at, total in sorted(rows, key=lambda r: (r[1], -1 if np.isnan(r[2]) else r[2])):
            if at < before:
                latest[day] = total
        weeks = [[latest.get(w + d, np.nan) for d in range(5)] for w in range(monday, until, 7)]
        return [w for w in weeks if not np.isnan(w).any()]

    found = {(f[0], f[1]): f for f in backtest_series(*map(np.array, zip(*rows)))}
    expected = 0
    for week in range(monday, monday + 84, 7):
        then, now = history(week, week * 86_400_000_000), history(week, np.inf)
        actual = history(week + 7, np.inf)[len(now):]
        if actual and min(len(then), len(now)) >= 2:
            expected += 3
            for method, curve in (("mean", np.mean(then, 0)), ("naive", then[-1]),
                                  ("drift", np.array(then[-1]) + (np.array(then[-1]) - then[0]) / (len(then) - 1))):
                f = found[week, method]
                assert np.allclose(f[2], curve) and np.array_equal(f[4], actual[0]) and f[7:] == (len(then), len(now))
    assert len(found) == expected > 0
