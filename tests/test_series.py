"""Per-series window operators on small made-up panels."""

import datetime as dt

import pytest

from hazardlens.operators import series
from hazardlens.plans import series as jobs


def _panel(spark, values, key="a"):
    start = dt.date(2020, 1, 31)
    rows = []
    for i, v in enumerate(values):
        d = dt.date(start.year + (start.month + i - 1) // 12, (start.month + i - 1) % 12 + 1, 1)
        rows.append((key, d, v))
    return spark.createDataFrame(rows, "location_key string, date date, v double")


def test_interpolate_and_fill(spark):
    df = _panel(spark, [None, 1.0, None, None, 4.0, None]).unionByName(_panel(spark, [None, None], key="b"))
    got = series.interpolate_linear(df, ["v"]).orderBy("location_key", "date").collect()
    assert [r.v for r in got if r.location_key == "a"] == [None, 1.0, 2.0, 3.0, 4.0, 4.0]
    assert [r.v for r in got if r.location_key == "b"] == [None, None]
    filled = series.fill_forward_backward(series.interpolate_linear(df, ["v"]), ["v"])
    assert [r.v for r in filled.orderBy("location_key", "date").collect() if r.location_key == "a"][0] == 1.0


def test_lags_drop_incomplete_rows(spark):
    df = _panel(spark, [float(i) for i in range(10)])
    got = series.add_lags(df, ["v"]).orderBy("date").collect()
    assert len(got) == 7
    assert (got[0].v, got[0].v_lag_1, got[0].v_lag_2, got[0].v_lag_3) == (3.0, 2.0, 1.0, 0.0)


def test_lookback_windows(spark):
    df = _panel(spark, [float(i) for i in range(50)])
    got = series.lookback_windows(df, ["v"], "v", lookback=5).orderBy("date").collect()
    assert len(got) == 45
    assert got[0].x == [0.0, 1.0, 2.0, 3.0, 4.0] and got[0].y == 5.0


def test_split_counts(spark):
    df = _panel(spark, [float(i) for i in range(1810)])
    counts = {r.split: r["count"] for r in series.chronological_split(df).groupBy("split").count().collect()}
    assert counts == {"train": 1267, "validation": 271, "test": 272}


def test_moving_average(spark):
    df = _panel(spark, [float(i) for i in range(14)])
    got = series.moving_average(df, "v", window=12).orderBy("date").collect()
    assert got[0].prediction == pytest.approx(6.5)
    assert got[12].prediction == pytest.approx(5.5)


def test_seasonal_replay(spark):
    df = _panel(spark, [1.0, 2.0, 3.0])
    got = series.seasonal_replay(df, ["v"], steps=5, period=12).orderBy("step").collect()
    assert [r.v for r in got] == [1.0, 2.0, 3.0, 1.0, 2.0]
    assert got[0].date == dt.date(2020, 4, 30)


def test_resample_reads_its_rows_once(spark, small_dir):
    rows = [("a", dt.date(2020, 11, 5), 1.0), ("a", dt.date(2021, 2, 20), 3.0), (None, dt.date(2020, 1, 1), 5.0),
            (None, dt.date(2020, 3, 1), 5.0), ("b", None, 7.0)]
    got = series.resample_monthly(spark.createDataFrame(rows, "location_key string, date date, v double"), ["v"])
    assert sorted((r.location_key or "", r.date, r.v) for r in got.collect()) == [
        ("", dt.date(2020, 1, 31), None), ("", dt.date(2020, 2, 29), None), ("", dt.date(2020, 3, 31), None),
        ("a", dt.date(2020, 11, 30), 1.0), ("a", dt.date(2020, 12, 31), None), ("a", dt.date(2021, 1, 31), None),
        ("a", dt.date(2021, 2, 28), 3.0)]
    plan = jobs.resample_monthly(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parquet") == 1


def test_resample_keeps_inner_empty_months(spark):
    rows = [("a", dt.date(2020, 1, 5), 1.0), ("a", dt.date(2020, 1, 20), 3.0), ("a", dt.date(2020, 3, 1), 5.0)]
    df = spark.createDataFrame(rows, "location_key string, date date, v double")
    got = series.resample_monthly(df, ["v"]).orderBy("date").collect()
    assert [(r.date, r.v) for r in got] == [(dt.date(2020, 1, 31), 2.0), (dt.date(2020, 2, 29), None),
                                            (dt.date(2020, 3, 31), 5.0)]
