"""Forecast post-processing: intervals, disease allocation, horizons, chart series, splines.

All operators work per county on the forecast's few rows per series; the
only Python step is the spline, which runs per county in ``applyInPandas``
on that county's monthly points (a group bounded by the series length, not
by the data volume).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazardlens.session import ship_package

Z_95 = 1.96
DEFAULT_SIGMA = 0.02
ALLOCATION_BAND = (0.85, 1.15)
HORIZONS = (7, 30, 90, 365)


def scale_with(df: DataFrame, col: str, lo, hi) -> F.Column:
    rng = hi - lo
    return F.when(rng == 0, F.lit(0.0)).otherwise((F.col(col).cast("double") - lo) / rng)


def intervals(forecast: DataFrame, lo, hi, sigma: float = DEFAULT_SIGMA, step: str = "step",
              p: str = "p") -> DataFrame:
    """Bands p +- 1.96 sigma sqrt(h) clipped to [0, 1], then value and bands back in raw units."""
    half = F.lit(Z_95 * sigma) * F.sqrt(F.col(step).cast("double"))
    missing = F.col(p).isNull()
    lower = F.when(~missing, F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col(p) - half)))
    upper = F.when(~missing, F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col(p) + half)))
    rng = hi - lo
    return forecast.select(*[c for c in forecast.columns if c != p],
                           (F.col(p) * rng + lo).alias("value"), (lower * rng + lo).alias("lower"),
                           (upper * rng + lo).alias("upper"))


def allocate(forecast: DataFrame, monthly_health: DataFrame, entities: list[str], base: str = "malaria_cases",
             missing_ratio: float = 0.1) -> DataFrame:
    """Split a forecast into entity forecasts by each county's historical entity-to-base ratio.

    ratio = mean monthly entity / mean monthly base; 1 when the base mean is
    not positive; ``missing_ratio`` when the county has no history.
    """
    means = monthly_health.groupBy("location_key").agg(
        F.avg(base).alias("_base"), *[F.avg(f"{e}_cases").alias(f"_{e}") for e in entities])
    rows = F.array(*[F.struct(F.lit(e).alias("entity"),
                              F.when(F.col("_base") > 0, F.col(f"_{e}") / F.col("_base")).otherwise(F.lit(1.0))
                              .alias("_ratio")) for e in entities])
    ratios = means.select("location_key", F.inline(rows))
    keys = forecast.select("location_key").distinct()
    grid = keys.select("location_key", F.explode(F.array(*[F.lit(e) for e in entities])).alias("entity"))
    ratios = grid.join(ratios, ["location_key", "entity"], "left").withColumn(
        "_ratio", F.coalesce("_ratio", F.lit(missing_ratio)))
    lo, hi = ALLOCATION_BAND
    return (forecast.join(ratios, "location_key")
            .select("location_key", "step", "entity", (F.col("value") * F.col("_ratio")).alias("value"))
            .withColumn("lower", F.col("value") * lo).withColumn("upper", F.col("value") * hi))


def horizons(forecast: DataFrame, last_dates: DataFrame, horizon_days=HORIZONS) -> DataFrame:
    """Label forecast steps by horizon: steps dated within ``h`` days of the last actual (at least one)."""
    spark = forecast.sparkSession
    hz = spark.createDataFrame([(int(h),) for h in horizon_days], "horizon_days int")
    rows = forecast.join(last_dates, "location_key")
    within = (F.col("date") <= F.date_add(F.col("_last"), F.col("horizon_days"))) | (F.col("step") == 1)
    return (rows.join(F.broadcast(hz), within, "inner")
            .select("location_key", "horizon_days", "step", "date", "value", "lower", "upper"))


def stitch(history: DataFrame, forecast: DataFrame, value: str, span: int = 12) -> DataFrame:
    """The last ``span`` history rows then the forecast; bands start at the last actual."""
    w = Window.partitionBy("location_key").orderBy(F.col("date").desc())
    hist = (history.withColumn("_rd", F.row_number().over(w)).filter(F.col("_rd") <= span)
            .select("location_key", "date", F.lit("history").alias("kind"),
                    F.col(value).cast("double").alias("value"),
                    F.when(F.col("_rd") == 1, F.col(value).cast("double")).alias("lower"),
                    F.when(F.col("_rd") == 1, F.col(value).cast("double")).alias("upper")))
    fut = (forecast.join(hist.select("location_key", "date"), ["location_key", "date"], "left_anti")
           .select("location_key", "date", F.lit("forecast").alias("kind"), "value", "lower", "upper"))
    return hist.unionByName(fut)


def burden(history: DataFrame, forecast: DataFrame, days: int = 90) -> DataFrame:
    """Recent history (within ``days`` of the last date) and forecast burden, with recent mean temperature."""
    last = Window.partitionBy("location_key")
    recent = (history.withColumn("_last", F.max("date").over(last))
              .filter(F.col("date") > F.date_sub("_last", days)))
    temps = recent.groupBy("location_key").agg(F.avg("temperature").alias("recent_mean_temperature"))
    rows = (recent.select("location_key", "date", F.lit("history").alias("kind"),
                          F.col("cases").cast("double").alias("burden"))
            .unionByName(forecast.select("location_key", "date", F.lit("forecast").alias("kind"),
                                         F.col("value").alias("burden"))))
    return rows.join(temps, "location_key", "left")


def _not_a_knot_second_derivatives(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Second derivatives of the not-a-knot cubic spline (n >= 4) via a tridiagonal solve."""
    n = len(x)
    h = np.diff(x)
    r = 6.0 * (np.diff(y[1:]) / h[1:] - np.diff(y[:-1]) / h[:-1])  # rows i = 1..n-2
    m = n - 2
    a = np.zeros(m)
    b = np.zeros(m)
    c = np.zeros(m)
    for k in range(m):
        i = k + 1
        a[k], b[k], c[k] = h[i - 1], 2.0 * (h[i - 1] + h[i]), h[i]
    # not-a-knot at x_1: M_0 = ((h0 + h1) M_1 - h0 M_2) / h1
    h0, h1 = h[0], h[1]
    b[0] += a[0] * (h0 + h1) / h1
    c[0] -= a[0] * h0 / h1
    a[0] = 0.0
    # not-a-knot at x_{n-2}: M_{n-1} = ((hl + hp) M_{n-2} - hl M_{n-3}) / hp
    hp, hl = h[-2], h[-1]
    b[-1] += c[-1] * (hl + hp) / hp
    a[-1] -= c[-1] * hl / hp
    c[-1] = 0.0
    # Thomas algorithm
    for k in range(1, m):
        w = a[k] / b[k - 1]
        b[k] -= w * c[k - 1]
        r[k] -= w * r[k - 1]
    inner = np.zeros(m)
    inner[-1] = r[-1] / b[-1]
    for k in range(m - 2, -1, -1):
        inner[k] = (r[k] - c[k] * inner[k + 1]) / b[k]
    M = np.empty(n)
    M[1:-1] = inner
    M[0] = ((h0 + h1) * M[1] - h0 * M[2]) / h1
    M[-1] = ((hl + hp) * M[-2] - hl * M[-3]) / hp
    return M


def spline_eval(x: np.ndarray, y: np.ndarray, xs: np.ndarray) -> np.ndarray:
    """Evaluate the not-a-knot cubic spline through (x, y) at ``xs``."""
    M = _not_a_knot_second_derivatives(x, y)
    i = np.clip(np.searchsorted(x, xs, side="right") - 1, 0, len(x) - 2)
    x0, x1, y0, y1, m0, m1 = x[i], x[i + 1], y[i], y[i + 1], M[i], M[i + 1]
    h = x1 - x0
    return (m0 * (x1 - xs) ** 3 / (6 * h) + m1 * (xs - x0) ** 3 / (6 * h)
            + (y0 / h - m0 * h / 6) * (x1 - xs) + (y1 / h - m1 * h / 6) * (xs - x0))


SPLINE_SCHEMA = "location_key string, point int, x_days double, value double"


def _spline_group(points: int, min_points: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("x_days")
        x = pdf["x_days"].to_numpy(dtype=float)
        y = pdf["value"].to_numpy(dtype=float)
        key = pdf["location_key"].iloc[0]
        if len(x) < min_points:
            return pd.DataFrame({"location_key": key, "point": np.arange(len(x), dtype="int32"),
                                 "x_days": x, "value": y})
        xs = np.linspace(x[0], x[-1], points)
        return pd.DataFrame({"location_key": key, "point": np.arange(points, dtype="int32"),
                             "x_days": xs, "value": spline_eval(x, y, xs)})
    return run


def spline_resample(df: DataFrame, col: str, points: int = 300, min_points: int = 5, time: str = "date") -> DataFrame:
    """Per county, average duplicate dates and resample ``col`` with a not-a-knot cubic spline."""
    ship_package(df.sparkSession)
    first = Window.partitionBy("location_key")
    pts = (df.filter(F.col(col).isNotNull())
           .groupBy("location_key", time).agg(F.avg(F.col(col).cast("double")).alias("value"))
           .withColumn("x_days", F.datediff(F.col(time), F.min(time).over(first)).cast("double"))
           .select("location_key", "x_days", "value"))
    return pts.groupBy("location_key").applyInPandas(_spline_group(points, min_points), SPLINE_SCHEMA)
