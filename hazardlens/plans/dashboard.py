"""The risk dashboard: observed data to per-county hazard scores, rankings and counts.

``location_metrics`` reads only the recent window of each feed (30 days of
climate and health, 180 days of disaster events before the latest climate
day), so its cost does not grow with history.  Everything after it works on
one row per county and hazard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlens.operators import risk
from hazardlens.plans import inputs


def decayed_hazard_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency-weighted disaster severity per county and type over the last 180 days."""
    as_of = inputs.climate_as_of(spark, data_dir)
    events = inputs.disaster_events(spark, data_dir, since=F.date_sub(as_of, risk.DISASTER_WINDOW_DAYS))
    return risk.decayed_signal(events, as_of)


def location_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per county: recent climate means and seven normalised hazard signals."""
    as_of = inputs.climate_as_of(spark, data_dir)
    since = F.date_sub(as_of, risk.RECENT_DAYS)
    recent_climate = inputs.daily_climate(spark, data_dir, since=since)
    recent_health = inputs.daily_health(spark, data_dir, since=since)
    signals = decayed_hazard_signal(spark, data_dir)
    return risk.location_metrics(recent_climate, recent_health, signals, inputs.districts(spark, data_dir))


def climate_suitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suitability of each county's recent climate for each hazard."""
    return risk.climate_suitability(location_metrics(spark, data_dir))


def risk_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: risk score, level, confidence and drivers per county and hazard."""
    return risk.risk_matrix(location_metrics(spark, data_dir), inputs.districts(spark, data_dir))


def top_threat_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most threatening hazard of each county."""
    return risk.top_threat(risk_matrix(spark, data_dir))


def risk_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six highest non-low scores."""
    return risk.ranked_scores(risk_matrix(spark, data_dir), inputs.districts(spark, data_dir), 6, True)


def top_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight highest scores at any level."""
    return risk.ranked_scores(risk_matrix(spark, data_dir), inputs.districts(spark, data_dir), 8, False)


def confidence_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.confidence_by_region(risk_matrix(spark, data_dir))


def risk_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.risk_kpis(risk_matrix(spark, data_dir))


def write_risk_matrix(spark: SparkSession, data_dir: str, path: str) -> None:
    """Write the scored matrix the dashboard reads, replacing the previous one."""
    risk_matrix(spark, data_dir).write.mode("overwrite").parquet(path)
