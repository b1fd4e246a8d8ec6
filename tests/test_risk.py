"""Risk scoring: ramps, worked scores, decayed signals, drivers and rankings."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hazardlens.functions import band, down, up
from hazardlens.operators import risk

PROFILE_SCHEMA = ("location_key string, ordinal int, county_label string, climate_region string, lat double, "
                  "lng double, default_temperature double, default_humidity double, default_precipitation double, "
                  "default_wind_speed double, bias_malaria double, bias_cholera double, bias_dengue double, "
                  "bias_floods double, bias_drought double")


def test_ramps(spark):
    df = spark.createDataFrame([(x,) for x in [0.0, 20.0, 22.0, 26.0, 30.0, 34.0, 40.0]], "x double")
    got = df.select("x", band("x", 22, 30, 8).alias("b"), up("x", 22, 8).alias("u"),
                    down("x", 30, 8).alias("d")).orderBy("x").collect()
    b = [r.b for r in got]
    assert b == pytest.approx([0.0, 0.75, 1.0, 1.0, 1.0, 0.5, 0.0])
    assert [r.u for r in got] == pytest.approx([0.0, 0.75, 1.0, 1.0, 1.0, 1.0, 1.0])
    assert [r.d for r in got] == pytest.approx([1.0, 1.0, 1.0, 1.0, 1.0, 0.5, 0.0])


@pytest.mark.parametrize("climate,hazard,bias,horizon,exp_climate,exp_score,exp_level,exp_conf", [
    ((30.2, 49.0, 2.3, 5.1), "drought", 0.82, 30, 1.000, 0.883, "critical", 90.4),
    ((30.2, 49.0, 2.3, 5.1), "floods", 0.14, 90, 0.654, 0.320, "low", 69.3),
    ((28.1, 79.0, 9.8, 5.6), "cholera", 0.76, 14, 1.000, 0.820, "critical", 89.1),
    ((21.8, 64.0, 6.0, 4.4), "malaria", 0.39, 30, 0.990, 0.600, "medium", 80.4),
])
def test_worked_scores(spark, climate, hazard, bias, horizon, exp_climate, exp_score, exp_level, exp_conf):
    # A made-up profile whose only relevant bias is the one under test.
    biases = {h: 0.5 for h in risk.HAZARDS}
    biases[hazard] = bias
    profile = spark.createDataFrame([("p1", 0, "P1 County", "Test Region", 0.0, 0.0, *climate,
                                      *[biases[h] for h in risk.HAZARDS])], PROFILE_SCHEMA)
    request = spark.createDataFrame([(1, "p1", hazard, horizon)],
                                    "request_id long, location_key string, hazard string, horizon_days int") \
        .withColumn("context", F.lit(None).cast(
            "struct<temperature:double,humidity:double,precipitation:double,wind_speed:double,"
            "history_signal:double,hazard_signal:double>"))
    row = risk.score_requests(request, profile).first()
    assert row.climate == pytest.approx(exp_climate, abs=5e-4)
    assert row.score == pytest.approx(exp_score, abs=1e-9)
    assert row.risk_level == exp_level
    assert row.confidence == pytest.approx(exp_conf, abs=1e-9)
    assert len(row.drivers) == 3
    if hazard == "drought":
        assert row.drivers == ["climate suitability", "regional baseline", "historical burden"]


@pytest.mark.parametrize("events,expected", [
    ([(4.0, 75)], 0.294),
    ([(2.0, 0), (3.0, 75)], 0.605),
    ([(5.0, 0), (3.0, 75)], 1.0),
])
def test_decayed_signal(spark, events, expected):
    as_of = dt.date(2024, 6, 30)
    rows = [(i, as_of - dt.timedelta(days=ago), "c1", "flood", sev, True) for i, (sev, ago) in enumerate(events)]
    df = spark.createDataFrame(rows, "event_id long, event_date date, location_key string, disaster_type string, "
                                     "severity_score double, valid_severity boolean")
    got = risk.decayed_signal(df, F.lit(as_of)).first().signal
    assert got == pytest.approx(expected, abs=1e-9)


def test_decayed_signal_window_edges(spark):
    as_of = dt.date(2024, 6, 30)
    rows = [(1, as_of - dt.timedelta(days=180), "c1", "flood", 5.0, True),   # exactly 180 days old: counted
            (2, as_of - dt.timedelta(days=181), "c2", "flood", 5.0, True),   # too old
            (3, as_of + dt.timedelta(days=3), "c3", "flood", 5.0, True),     # after the anchor: full weight
            (4, as_of, "c4", "flood", 7.5, False)]                            # invalid severity
    df = spark.createDataFrame(rows, "event_id long, event_date date, location_key string, disaster_type string, "
                                     "severity_score double, valid_severity boolean")
    got = {r.location_key: r.signal for r in risk.decayed_signal(df, F.lit(as_of)).collect()}
    assert set(got) == {"c1", "c3"}
    assert got["c3"] == 1.0


def test_drivers_keep_component_order_on_ties(spark):
    df = spark.createDataFrame([("malaria", 0.5, 0.5, 0.5, 0.2)],
                               "hazard string, bias double, climate double, history double, hazard_signal double")
    row = risk.score_components(df).first()
    assert row.drivers == ["regional baseline", "climate suitability", "historical burden"]


def test_rankings_break_ties_by_ordinal_then_hazard(spark):
    profiles = spark.createDataFrame([("a", 1), ("b", 0)], "location_key string, ordinal int")
    scores = spark.createDataFrame(
        [("a", "dengue", 0.7, "high", 80.0), ("a", "malaria", 0.7, "high", 80.0),
         ("b", "cholera", 0.7, "high", 81.0), ("b", "floods", 0.9, "critical", 90.0),
         ("b", "drought", 0.1, "low", 60.0)],
        "location_key string, hazard string, score double, risk_level string, confidence double")
    top = risk.ranked_scores(scores, profiles, 6, True).orderBy("rank").collect()
    assert [(r.location_key, r.hazard) for r in top] == [("b", "floods"), ("b", "cholera"), ("a", "malaria"),
                                                         ("a", "dengue")]
    assert [r.rank for r in top] == [1, 2, 3, 4]
