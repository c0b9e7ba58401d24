"""Hand-computed cases of the Column helpers and small operators, on rows built here."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from curvecast.functions import curves as C
from curvecast.functions import dates as D
from curvecast.operators import profiling as P
from curvecast.operators import weekly as W
from curvecast.operators.samples import next_week_naive_drift


def test_day_first_dates(spark):
    df = spark.createDataFrame([("05/09/2022",), ("5/9/2022",), ("31/02/2022",), ("x",), ("",), (None,),
                                ("2022-09-05",), ("5/9/22",)], "t string")
    got = [r[0] for r in df.select(D.parse_day_first("t")).collect()]
    d = dt.date(2022, 9, 5)
    assert got == [d, d, None, None, None, None, None, None]


def test_serial_dates(spark):
    df = spark.createDataFrame([(44809,)], "s long")
    assert df.select(D.serial_to_date("s")).first()[0] == dt.date(2022, 9, 5)


def test_week_keys(spark):
    df = spark.createDataFrame([(dt.date(2023, 1, 1),), (dt.date(1997, 1, 7),), (dt.date(1997, 1, 8),)], "d date")
    rows = df.select(D.week_label("d"), D.iso_week_key("d"), D.ordinal_week("d"), D.week_start("d")).collect()
    assert rows[0][0] == "2023 Sem 1" and rows[0][1] == "2022-52"
    assert [r[2] for r in rows[1:]] == [1, 2]
    assert [r[1] for r in rows[1:]] == ["1997-02", "1997-02"]
    assert rows[1][3] == dt.date(1997, 1, 6)


def test_week_sine(spark):
    df = spark.createDataFrame([(13,), (39,)], "w int")
    got = [r[0] for r in df.select(D.cyclic_sin("w")).collect()]
    assert got == pytest.approx([1.0, -1.0])


def test_weekday_names(spark):
    df = spark.createDataFrame([(dt.date(2022, 9, 5),), (dt.date(2022, 9, 10),)], "d date")
    assert [r[0] for r in df.select(D.weekday_name_fr("d")).collect()] == ["lundi", None]


def test_curve_norms(spark):
    df = spark.createDataFrame([([1.0, 2.0, 3.0, 4.0, 5.0], [0.0, 1.0, 4.0, 9.0, 16.0])], "f array<double>, g array<double>")
    r = df.select(C.inner_product("f", "f"), C.l1_norm("f"), C.l2_norm("f"), C.roughness("f"), C.roughness("g"),
                  C.normalize_curve(F.array(*[F.lit(0.0)] * 5))).first()
    assert r[0] == pytest.approx(10.5)
    assert r[1] == pytest.approx(3.0)
    assert r[2] == pytest.approx(3.240370, abs=1e-6)
    assert r[3] == pytest.approx(0.0)
    assert r[4] == pytest.approx(1.414214, abs=1e-6)
    assert r[5] == [0.0] * 5


def test_round_half_even(spark):
    df = spark.createDataFrame([([0.25, 0.75, 1.05, -0.25, 2.0],)], "f array<double>")
    assert df.select(C.round_half_even("f")).first()[0] == [0.2, 0.8, 1.0, -0.2, 2.0]


def _daily(spark, rows):
    return spark.createDataFrame(rows, "site_id long, zone_id long, date date, total long, temp double, "
                                       "rain double, bookings long")


def _week(start, totals, temp=10.0):
    return [(1, 1, start + dt.timedelta(days=i), t, temp, 0.0, 5) for i, t in enumerate(totals)]


def test_floor_filters(spark):
    monday = dt.date(2024, 1, 1)
    rows = _week(monday, [100, 150, 150, 150, 150]) + _week(monday + dt.timedelta(7), [99, 150, 150, 150, 150])
    daily = _daily(spark, rows)
    curves = W.weekly_curves(daily)
    kept = W.drop_low_weeks(curves).select("week_start").collect()
    assert [r[0] for r in kept] == [monday]
    above = W.days_above_floor(daily).count()
    assert above == 8


def test_week_with_missing_value_is_dropped(spark):
    monday = dt.date(2024, 1, 1)
    rows = _week(monday, [120] * 5)
    rows[2] = (1, 1, rows[2][2], 120, None, 0.0, 5)
    daily = _daily(spark, rows)
    assert W.weekly_curves(daily).count() == 0
    reasons = [r.reason for r in W.removed_weeks(daily).collect()]
    assert reasons == ["missing_value"]


def test_incomplete_week(spark):
    monday = dt.date(2024, 1, 1)
    daily = _daily(spark, _week(monday, [120] * 4))
    r = W.complete_weeks(daily).first()
    assert r.n_days == 4 and r.complete is False


def test_distinct_counts(spark):
    df = spark.createDataFrame([(1, 1), (1, 1), (1, None)], "a int, b int")
    got = {r.column_name: (r.n_distinct, r.constant) for r in P.distinct_counts(df).collect()}
    assert got == {"a": (1, True), "b": (2, False)}


def test_quartiles_and_whiskers(spark):
    df = spark.createDataFrame([(1,), (2,), (4,), (10,)], "v int")
    d = P.describe(df, ["v"]).first()
    assert (d.q25, d.q50, d.q75) == (1.75, 3.0, 5.5)
    b = P.box_stats(df, ["v"]).first()
    assert (b.whisker_lo, b.whisker_hi, b.n_outliers) == (1.0, 10.0, 0)


def test_naive_and_drift(spark):
    starts = [dt.date(2024, 1, 1) + dt.timedelta(7 * i) for i in range(4)]
    rows = [(1, 1, s, [float(v)] * 5) for s, v in zip(starts, [10, 12, 17, 19])]
    curves = spark.createDataFrame(rows, "site_id long, zone_id long, week_start date, total_curve array<double>")
    r = next_week_naive_drift(curves).filter("pos = 0").first()
    assert (r.naive, r.drift, r.n_weeks) == (19.0, 22.0, 4)
    assert r.target_week == dt.date(2024, 1, 29)
