"""Replayed risk scores against the risk matrix of the rows that had arrived, date by date."""

import datetime as dt
import os

from pyspark.sql import functions as F

from hazardlens.plans import backtest, dashboard, inputs

TABLES = ("climate_readings", "case_reports", "disaster_events", "districts")


def arrived_by(spark, data_dir, folder, run_date):
    """A folder with only the rows that had arrived by the end of a day."""
    for name in TABLES:
        rows = inputs.raw(spark, data_dir, name)
        for column in ("received_at", "reported_at"):
            if column in rows.columns:
                rows = rows.filter(F.col(column) < F.lit(str(run_date + dt.timedelta(days=1))).cast("timestamp"))
        rows.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_each_run_equals_the_matrix_of_the_rows_arrived(spark, odd_dir, scratch_dir):
    found = backtest.backtest_risk_scores(spark, odd_dir).cache()
    dates = sorted(r.run_date for r in found.select("run_date").distinct().collect())
    span = inputs.raw(spark, odd_dir, "climate_readings").agg(F.min("obs_date"), F.max("obs_date")).first()
    assert dates[0].replace(day=1) == span[0].replace(day=1) and dates[-1] <= span[1] - dt.timedelta(days=30)
    assert all((d + dt.timedelta(days=1)).day == 1 for d in dates)
    assert (dates[-1] + dt.timedelta(days=62)) > span[1] - dt.timedelta(days=30)
    for n, run_date in enumerate((dates[0], dates[13], dates[60], dates[-1])):
        past = arrived_by(spark, odd_dir, os.path.join(scratch_dir, str(n)), run_date)
        columns = ["location_key", "hazard", "score", "risk_level", "confidence"]
        expected = dashboard.risk_matrix(spark, past).select(columns).collect()
        own = found.filter(F.col("run_date") == F.lit(run_date)).select(columns).collect()
        assert sorted(own) == sorted(expected)


def test_outcomes_count_the_days_after_the_run(spark, small_dir):
    rows = backtest.backtest_risk_scores(spark, small_dir).collect()
    health = inputs.daily_health(spark, small_dir).collect()
    events = inputs.disaster_events(spark, small_dir).collect()
    inside = lambda day, run: 1 <= (day - run).days <= 30
    assert any(r.outcome for r in rows if r.hazard == "floods") and any(r.outcome for r in rows if r.hazard == "malaria")
    for r in rows[::7]:
        if r.hazard in ("floods", "drought"):
            expected = sum(e.location_key == r.location_key and e.disaster_type == r.hazard.rstrip("s")
                           and inside(e.event_date, r.run_date) for e in events)
        else:
            own = [h[f"{r.hazard}_cases"] for h in health if h.location_key == r.location_key and inside(h.date, r.run_date)]
            expected = sum(own) if own else None
        assert r.outcome == expected
