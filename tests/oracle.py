"""Helpers to compare a Spark job with its reference SQL run in DuckDB over the same Parquet tables."""

import math
import os

import duckdb
import numpy as np
import pandas as pd

from hazardlens.plans.reference_sql import reference_sql

TABLES = ["districts", "place_aliases", "action_catalog", "climate_readings", "climate_docs", "case_reports",
          "disaster_events", "emergency_reports", "report_updates", "risk_requests", "indicator_pages"]


def run_reference(name: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(reference_sql(name)).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.ndarray, list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, np.generic):
        return v.item()
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    return v


def _equal(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_equal(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def assert_same(spark_df, ref: pd.DataFrame, keys, tol=1e-9):
    got = spark_df.toPandas()
    assert list(got.columns) == list(ref.columns), (list(got.columns), list(ref.columns))
    assert len(got) == len(ref), (len(got), len(ref))
    rows_a = sorted(([_norm(v) for v in r] for r in got.itertuples(index=False)),
                    key=lambda r: [str(r[got.columns.get_loc(k)]) for k in keys])
    rows_b = sorted(([_norm(v) for v in r] for r in ref.itertuples(index=False)),
                    key=lambda r: [str(r[ref.columns.get_loc(k)]) for k in keys])
    bad = [(a, b) for a, b in zip(rows_a, rows_b) if not _equal(a, b, tol)]
    assert not bad, bad[:3]
