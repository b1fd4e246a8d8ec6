"""Forecast jobs.

Until a trained sequence model is supplied, ``seasonal_naive_forecast``
stands in for the network's scaled malaria forecast by replaying each
county's last twelve months, so every post-processing job runs on observed
data.  ``recursive_forecast`` in ``plans.models`` produces the same shape from
a trained model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlens.operators import forecast as fc
from hazardlens.operators import series as series_ops
from hazardlens.plans import inputs, series

TARGET = "malaria_cases"
STEPS = 12


def _scaled_history(filled: DataFrame):
    stats = filled.agg(F.struct(F.min(TARGET).alias("lo"), F.max(TARGET).alias("hi"))).scalar()
    return stats["lo"], stats["hi"]


def _forecast(filled: DataFrame) -> tuple[DataFrame, F.Column, F.Column]:
    lo, hi = _scaled_history(filled)
    scaled = filled.withColumn("p", fc.scale_with(filled, TARGET, lo, hi))
    return series_ops.seasonal_replay(scaled, ["p"], steps=STEPS, period=12, step_base=1), lo, hi


def seasonal_naive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled malaria forecast per county for 12 months, replaying its last 12 months."""
    fut, _, _ = _forecast(series.filled_series(spark, data_dir))
    return fut


def _intervals(filled: DataFrame) -> DataFrame:
    fut, lo, hi = _forecast(filled)
    return fc.intervals(fut, lo, hi)


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast with widening bands, in case units."""
    return _intervals(series.filled_series(spark, data_dir))


def allocate_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cholera, dengue and diarrheal forecasts from the malaria forecast and historical ratios."""
    monthly = series.monthly_health(inputs.daily_health(spark, data_dir))
    return fc.allocate(_intervals(series.filled_series(spark, data_dir)), monthly, ["cholera", "dengue", "diarrheal"])


def forecast_horizons(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one forecast run labelled for 7, 30, 90 and 365-day horizons."""
    filled = series.filled_series(spark, data_dir)
    last = filled.groupBy("location_key").agg(F.max("date").alias("_last"))
    return fc.horizons(_intervals(filled), last)


def stitch_history(spark: SparkSession, data_dir: str) -> DataFrame:
    history = series.filled_series(spark, data_dir)
    return fc.stitch(history, _intervals(history), TARGET, span=STEPS)


def burden_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.burden(series.monthly_county_series(spark, data_dir), forecast_intervals(spark, data_dir), 90)


def spline_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.spline_resample(series.fill_forward_backward(spark, data_dir), TARGET, points=300)
