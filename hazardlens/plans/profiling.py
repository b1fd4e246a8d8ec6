"""Curated tables and their profiles: the inputs of every other job and their health checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlens.operators import profile
from hazardlens.plans import inputs
from hazardlens.sources import curate
from hazardlens.sources.tables import write_dataset

MEASURES = curate.MEASURES


def daily_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """One climate row per county and day from raw station readings."""
    return inputs.daily_climate(spark, data_dir)


def write_daily_climate(spark: SparkSession, data_dir: str, path: str) -> None:
    """Write the curated daily climate table, overwriting, partitioned by month."""
    df = daily_climate(spark, data_dir).withColumn("month", F.date_format("date", "yyyy-MM"))
    write_dataset(df.repartition("month"), path, partition_by=["month"])


def daily_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide health row per county and day."""
    return inputs.daily_health(spark, data_dir)


def write_daily_health(spark: SparkSession, data_dir: str, path: str) -> None:
    write_dataset(daily_health(spark, data_dir), path)


def load_disaster_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised disaster events with a severity validity flag."""
    return inputs.disaster_events(spark, data_dir)


def write_disaster_events(spark: SparkSession, data_dir: str, path: str) -> None:
    write_dataset(load_disaster_events(spark, data_dir), path)


def describe_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.describe(daily_climate(spark, data_dir), MEASURES + ["n_stations"])


def missing_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.missing_counts(inputs.raw(spark, data_dir, "climate_readings"))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.dataset_summary({
        "climate": daily_climate(spark, data_dir),
        "health": daily_health(spark, data_dir),
        "disasters": load_disaster_events(spark, data_dir).withColumnRenamed("event_date", "date"),
    })


def case_totals_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.totals_by_location(daily_health(spark, data_dir))


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p05, p50, p95 of raw measures per county (re-sends dropped, NaN as NULL)."""
    readings = curate.clean_readings(inputs.raw(spark, data_dir, "climate_readings")).dropDuplicates(["reading_id"])
    return profile.approx_quantiles(readings, ["location_key"], MEASURES)


def _monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.monthly_totals(daily_climate(spark, data_dir), daily_health(spark, data_dir),
                                  load_disaster_events(spark, data_dir))


def monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.monthly_series(_monthly(spark, data_dir))


def trend_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.trend_index(_monthly(spark, data_dir))


def disease_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.disease_breakdown(daily_health(spark, data_dir))


def climate_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.climate_snapshot(daily_climate(spark, data_dir))


def station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and month: reported days, gaps, re-sends, corrections, late rows and missing values."""
    return profile.station_coverage(inputs.raw(spark, data_dir, "climate_readings"))
