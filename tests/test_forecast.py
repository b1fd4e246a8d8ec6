"""Forecast post-processing on made-up series: intervals, allocation, horizons, stitching, burden."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hazardlens.operators import forecast as fc


def _forecast(spark):
    rows = [("a", h, dt.date(2025, h, 28), 0.5) for h in range(1, 13)] + [("b", 1, dt.date(2025, 1, 28), None)]
    return spark.createDataFrame(rows, "location_key string, step int, date date, p double")


def test_intervals_widen_and_clip(spark):
    got = {(r.location_key, r.step): r for r in fc.intervals(_forecast(spark), F.lit(10.0), F.lit(110.0)).collect()}
    a1, a12 = got[("a", 1)], got[("a", 12)]
    assert a1.value == pytest.approx(60.0)
    assert a1.upper - a1.value == pytest.approx(100 * 1.96 * 0.02 * 1.0)
    assert a12.upper - a12.value == pytest.approx(100 * 1.96 * 0.02 * 12 ** 0.5)
    assert got[("b", 1)].value is None and got[("b", 1)].lower is None


def test_allocation_ratios(spark):
    fut = spark.createDataFrame([("a", 1, 100.0), ("b", 1, 100.0), ("c", 1, 100.0)],
                                "location_key string, step int, value double")
    monthly = spark.createDataFrame([("a", 10, 5, 0, 2), ("a", 30, 15, 0, 6), ("b", 0, 4, 4, 4)],
                                    "location_key string, malaria_cases long, cholera_cases long, dengue_cases long, "
                                    "diarrheal_cases long")
    got = {(r.location_key, r.entity): r for r in fc.allocate(fut, monthly, ["cholera", "dengue"]).collect()}
    assert got[("a", "cholera")].value == pytest.approx(50.0)
    assert got[("a", "cholera")].lower == pytest.approx(42.5) and got[("a", "cholera")].upper == pytest.approx(57.5)
    assert got[("b", "dengue")].value == pytest.approx(100.0)     # malaria mean not positive: ratio 1
    assert got[("c", "dengue")].value == pytest.approx(10.0)      # no history: ratio 0.1


def test_horizons_and_stitching(spark):
    fut = fc.intervals(_forecast(spark).filter("location_key = 'a'"), F.lit(0.0), F.lit(1.0))
    last = spark.createDataFrame([("a", dt.date(2024, 12, 31))], "location_key string, _last date")
    counts = {r.horizon_days: r["count"] for r in fc.horizons(fut, last).groupBy("horizon_days").count().collect()}
    assert counts[7] == 1 and counts[30] == 1 and counts[90] == 3 and counts[365] == 12
    history = spark.createDataFrame([("a", dt.date(2024, m, 28), float(m)) for m in range(1, 13)],
                                    "location_key string, date date, v double")
    stitched = fc.stitch(history, fut, "v").collect()
    hist = [r for r in stitched if r.kind == "history"]
    assert len(hist) == 12 and len([r for r in stitched if r.kind == "forecast"]) == 12
    last_row = max(hist, key=lambda r: r.date)
    assert last_row.lower == last_row.upper == 12.0
    assert all(r.lower is None for r in hist if r.date != last_row.date)
