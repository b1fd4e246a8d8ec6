"""KNN imputation against brute force, and the spline against cubic polynomials."""

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest

from hazardlens.operators.forecast import spline_eval
from hazardlens.operators.impute import knn_impute

COLS = ["temperature", "humidity", "precipitation", "wind_speed"]


def _brute(pdf, k=5):
    X = pdf[COLS].to_numpy(float)
    present = ~np.isnan(X)
    out = X.copy()
    for i in range(len(X)):
        for c in np.where(~present[i])[0]:
            cand = [j for j in range(len(X)) if j != i and present[j, c] and (present[j] & present[i]).any()]
            scored = []
            for j in cand:
                shared = present[j] & present[i]
                d = np.sqrt(len(COLS) / shared.sum() * ((X[j, shared] - X[i, shared]) ** 2).sum())
                scored.append((d, pdf["date"].iloc[j], pdf["location_key"].iloc[j], X[j, c]))
            scored.sort(key=lambda s: s[:3])
            out[i, c] = np.mean([s[3] for s in scored[:k]]) if scored else np.nanmean(X[:, c])
    return out


@pytest.mark.parametrize("common", [False, True])
def test_knn_matches_brute_force(spark, common):
    rnd = random.Random(3)
    rows = []
    for i in range(160):
        vals = [round(rnd.gauss(25, 4), 1), round(rnd.gauss(65, 10), 0), rnd.choice([0.0, 0.0, 2.5, 7.0]),
                round(rnd.gauss(4, 1), 1)]
        for j in range(4):
            if rnd.random() < 0.12:
                vals[j] = None
        if common and i % 3:
            vals[:3] = [25.0, 65.0, 0.0]   # many donors with equal values
        if i == 7:
            vals = [900.0, None, 0.0, None]   # far from every donor
        if i == 5:
            vals = [None, None, None, 3.0]   # shares only one column with most donors
        rows.append((f"c{i % 4}", dt.date(2020, 1, 1) + dt.timedelta(days=i // 4), *vals))
    df = spark.createDataFrame(rows, "location_key string, date date, " + ", ".join(f"{c} double" for c in COLS))
    got = knn_impute(df, COLS, k=5).toPandas().sort_values(["date", "location_key"]).reset_index(drop=True)
    pdf = df.toPandas().sort_values(["date", "location_key"]).reset_index(drop=True)
    np.testing.assert_allclose(got[COLS].to_numpy(float), _brute(pdf), rtol=1e-12)


def test_spline_reproduces_cubic():
    x = np.array([0.0, 31.0, 59.0, 90.0, 120.0, 151.0, 181.0])
    def f(t):
        return 0.001 * t ** 3 - 0.2 * t ** 2 + 3 * t - 7

    xs = np.linspace(0, 181, 300)
    np.testing.assert_allclose(spline_eval(x, f(x), xs), f(xs), rtol=1e-9, atol=1e-7)


def test_spline_job_passes_short_series_through(spark):
    from hazardlens.operators.forecast import spline_resample
    rows = [("a", dt.date(2020, 1, 31), 1.0), ("a", dt.date(2020, 2, 29), 2.0), ("a", dt.date(2020, 2, 29), 4.0)]
    df = spark.createDataFrame(rows, "location_key string, date date, v double")
    got = spline_resample(df, "v").orderBy("point").collect()
    assert [(r.point, r.x_days, r.value) for r in got] == [(0, 0.0, 1.0), (1, 29.0, 3.0)]
