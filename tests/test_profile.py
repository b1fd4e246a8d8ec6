"""Exact quartiles from a distributed sort against NumPy."""

import numpy as np
import pytest

from hazardlens.operators import profile


@pytest.mark.parametrize("n", [1, 2, 7, 40])
def test_describe_matches_numpy(spark, n):
    rng = np.random.default_rng(n)
    a, b = rng.normal(size=n), np.where(rng.random(n) < 0.6, 0.0, rng.integers(1, 5, n))
    rows = [(float(x), float(y), None) for x, y in zip(a, b)] + [(None, None, None)]
    df = spark.createDataFrame(rows, "a double, b double, none double").repartition(3)
    got = {r["column_name"]: r for r in profile.describe(df, ["a", "b", "none"]).collect()}
    for name, x in (("a", a), ("b", b)):
        assert got[name]["count"] == n
        np.testing.assert_allclose([got[name][p] for p in ("p25", "p50", "p75")], np.percentile(x, [25, 50, 75]), atol=1e-12)
    assert got["none"]["count"] == 0 and got["none"]["p50"] is None
