"""Request normalisation, risk buckets, hazard sections and action plans on made-up rows."""

import pytest

from hazardlens.operators import actions

LEVELS = "location_key string, hazard string, hazard_order int, risk_level string, confidence double"
CATALOG = "hazard string, language string, level string, position int, action string"


def _catalog(spark):
    # Invented advice lines for the test.
    rows = []
    for h in ["malaria", "cholera", "dengue", "floods", "drought"]:
        for level, n in [("critical", 4), ("high", 4), ("medium", 4), ("low", 3)]:
            rows += [(h, "en", level, i, f"{h} {level} {i}") for i in range(n)]
    rows += [("general", "en", "routine_immediate", i, f"routine now {i}") for i in range(4)]
    rows += [("general", "en", "routine_weekly", i, f"routine week {i}") for i in range(3)]
    rows += [("general", "en", "ongoing", i, f"ongoing {i}") for i in range(4)]
    rows += [("general", "en", "contact", i, f"contact {i}") for i in range(4)]
    return spark.createDataFrame(rows, CATALOG)


def _levels(spark):
    rows = [("a", "malaria", 1, "critical", 90.0), ("a", "cholera", 2, "high", 85.0),
            ("a", "dengue", 3, "medium", 70.0), ("a", "floods", 4, "low", 60.0), ("a", "drought", 5, "unknown", 60.0),
            ("b", "malaria", 1, "low", 60.0), ("b", "cholera", 2, "low", 60.0)]
    return spark.createDataFrame(rows, LEVELS)


def test_action_plan_lists(spark):
    langs = spark.createDataFrame([("a", "en"), ("b", "en")], "location_key string, language string")
    got = {r.location_key: r for r in actions.action_plans(_levels(spark), _catalog(spark), langs).collect()}
    a = got["a"]
    assert a.immediate_actions == ["malaria critical 0", "malaria critical 1", "malaria critical 2",
                                   "cholera high 0", "cholera high 1"]
    assert len(a.weekly_actions) == 5 and a.weekly_actions[2:4] == ["dengue medium 0", "dengue medium 1"]
    assert a.ongoing_actions == [f"ongoing {i}" for i in range(4)]
    assert got["b"].immediate_actions == [f"routine now {i}" for i in range(4)]
    assert got["b"].weekly_actions == [f"routine week {i}" for i in range(3)]


def test_buckets_and_sections(spark):
    buckets = {r.location_key: r for r in actions.risk_buckets(_levels(spark)).collect()}
    assert buckets["a"].critical == ["malaria"] and buckets["a"].high == ["cholera"]
    assert buckets["a"].medium == ["dengue"]
    assert buckets["b"].critical == [] and buckets["b"].summary == actions.NO_RISK_LINE["en"]
    sections = {(r.location_key, r.hazard): r for r in
                actions.hazard_sections(_levels(spark), _catalog(spark)).collect()}
    assert sections[("a", "malaria")].actions == [f"malaria critical {i}" for i in range(4)]
    assert sections[("a", "drought")].actions == [f"drought low {i}" for i in range(3)]
    assert sections[("a", "floods")].category == "disaster"
