"""Curation of raw feeds checked against direct pandas computations on the odd sample."""

import math

import numpy as np
import pandas as pd
import pytest

from hazardlens.plans import inputs
from hazardlens.sources import curate
from hazardlens.sources.tables import table_path

MEASURES = ["temperature", "humidity", "precipitation", "wind_speed"]


def test_daily_climate_matches_pandas(spark, odd_dir):
    got = inputs.daily_climate(spark, odd_dir).toPandas().sort_values(["location_key", "date"])
    raw = pd.read_parquet(table_path(odd_dir, "climate_readings"))
    raw = raw.sort_values(["received_at", "reading_id"]).groupby(["station_id", "obs_date"]).tail(1)
    exp = (raw.groupby(["location_key", "obs_date"])
           .agg(**{m: (m, "mean") for m in MEASURES}, n_stations=("reading_id", "size")).reset_index()
           .rename(columns={"obs_date": "date"}).sort_values(["location_key", "date"]))
    assert len(got) == len(exp)
    for m in MEASURES:
        np.testing.assert_allclose(got[m].to_numpy(float), exp[m].to_numpy(float), rtol=1e-12, equal_nan=True)
    assert got["n_stations"].tolist() == exp["n_stations"].tolist()


def test_daily_climate_ignores_partitioning(spark, odd_dir):
    raw = inputs.raw(spark, odd_dir, "climate_readings")
    a = curate.daily_climate(raw.repartition(7)).orderBy("location_key", "date").collect()
    b = curate.daily_climate(raw.coalesce(1)).orderBy("location_key", "date").collect()
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x.location_key == y.location_key and x.date == y.date and x.n_stations == y.n_stations
        for m in MEASURES:
            assert (x[m] is None and y[m] is None) or math.isclose(x[m], y[m], rel_tol=1e-12)


def test_daily_health_matches_pandas(spark, odd_dir):
    got = inputs.daily_health(spark, odd_dir).toPandas().sort_values(["location_key", "date"])
    raw = pd.read_parquet(table_path(odd_dir, "case_reports")).drop_duplicates("record_id")
    raw = raw[raw["cases"] >= 0].copy()
    raw["d"] = raw["disease"].str.strip().str.lower()
    exp = raw.groupby(["location_key", "report_date"]).agg(cases=("cases", "sum"), deaths=("deaths", "sum"),
                                                           hosp=("hospitalizations", "sum")).reset_index()
    for d in ["malaria", "cholera", "dengue", "diarrheal"]:
        s = raw[raw["d"] == d].groupby(["location_key", "report_date"])["cases"].sum().rename(f"{d}_cases")
        exp = exp.merge(s, on=["location_key", "report_date"], how="left")
        exp[f"{d}_cases"] = exp[f"{d}_cases"].fillna(0)
    exp = exp.sort_values(["location_key", "report_date"])
    assert got["cases"].tolist() == exp["cases"].tolist()
    assert got["deaths"].tolist() == exp["deaths"].astype(int).tolist()
    assert got["hospitalizations"].tolist() == exp["hosp"].astype(int).tolist()
    for d in ["malaria", "cholera", "dengue", "diarrheal"]:
        assert got[f"{d}_cases"].tolist() == exp[f"{d}_cases"].astype(int).tolist()


def test_disaster_events_flags(spark, odd_dir):
    got = inputs.disaster_events(spark, odd_dir).toPandas()
    assert got["event_id"].is_unique
    assert set(got["disaster_type"]) <= {"flood", "drought", "heatwave", "landslide"}
    valid = got["severity_score"].between(1, 5) & got["severity_score"].notna()
    assert (got["valid_severity"] == valid).all()


@pytest.mark.parametrize("name", ["climate_readings", "case_reports"])
def test_declared_schemas_read(spark, small_dir, name):
    assert inputs.raw(spark, small_dir, name).count() > 0


def test_approx_quantiles_rank_error_within_one_percent(spark, odd_dir):
    from hazardlens.plans import profiling

    got = profiling.approx_measure_quantiles(spark, odd_dir).toPandas()
    raw = pd.read_parquet(table_path(odd_dir, "climate_readings")).drop_duplicates("reading_id")
    for r in got.itertuples(index=False):
        vals = np.sort(raw.loc[raw["location_key"] == r.location_key, r.measure].dropna().to_numpy())
        assert len(vals) == r.n
        for q, v in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            assert v in vals
            lo, hi = np.searchsorted(vals, v, "left"), np.searchsorted(vals, v, "right")
            target = q * len(vals)
            assert lo - 0.01 * len(vals) <= target <= hi + 0.01 * len(vals)


def test_station_coverage_matches_pandas(spark, odd_dir):
    from hazardlens.plans import profiling

    got = profiling.station_coverage(spark, odd_dir).toPandas().set_index(["station_id", "month"]).sort_index()
    raw = pd.read_parquet(table_path(odd_dir, "climate_readings"))
    raw["month"] = pd.to_datetime(raw["obs_date"]).dt.to_period("M").dt.to_timestamp().dt.date
    late = raw["received_at"] > (pd.to_datetime(raw["obs_date"]) + pd.Timedelta(days=8)).dt.tz_localize("UTC")
    raw["late"] = late.astype(int)
    raw["missing"] = raw[MEASURES].isna().sum(axis=1)
    for (station, month), grp in raw.groupby(["station_id", "month"]):
        row = got.loc[(station, month)]
        days = grp["obs_date"].nunique()
        assert row["days_reported"] == days
        span = (pd.to_datetime(grp["obs_date"]).max() - pd.to_datetime(grp["obs_date"]).min()).days + 1
        assert row["gap_days"] == span - days
        assert row["resent_rows"] == len(grp) - grp.groupby("obs_date")["reading_id"].nunique().sum()
        assert row["corrections"] == grp.groupby("obs_date")["reading_id"].nunique().sum() - days
        assert row["late_rows"] == grp["late"].sum()
        assert row["missing_values"] == grp["missing"].sum()
