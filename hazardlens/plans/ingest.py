"""The ingest job: cleaned monthly climate aligned with health and disasters into the model panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlens.operators import clean, series as series_ops
from hazardlens.plans import inputs, series
from hazardlens.sources.tables import write_dataset

MEASURES = series.MEASURES
PANEL_COLUMNS = MEASURES + ["malaria_cases", "flood_event", "drought_event", "disaster_severity"]


def _scaled(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return clean.minmax_scale(series.knn_impute(spark, data_dir), MEASURES)


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imputed daily climate scaled to [0, 1] per measure."""
    rows, _ = _scaled(spark, data_dir)
    return rows


def minmax_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-measure min and max used by ``minmax_scale``, to store and reuse."""
    _, stats = _scaled(spark, data_dir)
    return stats


def clean_climate_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outlier filter, imputation, scaling and month-end means of daily climate."""
    rows, _ = _scaled(spark, data_dir)
    return series_ops.resample_monthly(rows, MEASURES)


def write_clean_climate(spark: SparkSession, data_dir: str, table_path: str, stats_path: str) -> None:
    """Write the cleaned monthly table and the scaling stats it was built with."""
    rows, stats = _scaled(spark, data_dir)
    rows = rows.checkpoint(eager=True)
    write_dataset(stats, stats_path)
    write_dataset(series_ops.resample_monthly(rows, MEASURES), table_path)


def monthly_disasters(events: DataFrame) -> DataFrame:
    """Per county and month end: flood and drought flags and the mean valid severity."""
    return (events.groupBy("location_key", F.last_day("event_date").alias("date"))
            .agg(F.max(F.when(F.col("disaster_type") == "flood", 1.0).otherwise(0.0)).alias("flood_event"),
                 F.max(F.when(F.col("disaster_type") == "drought", 1.0).otherwise(0.0)).alias("drought_event"),
                 F.avg(F.when(F.col("valid_severity"), F.col("severity_score"))).alias("disaster_severity")))


def build_monthly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned climate, monthly health and monthly disasters aligned per county and gap-filled."""
    climate = clean_climate_sources(spark, data_dir)
    health = series.monthly_health(inputs.daily_health(spark, data_dir)).select("location_key", "date",
                                                                                "malaria_cases")
    disasters = monthly_disasters(inputs.disaster_events(spark, data_dir))
    aligned = (climate.join(health, ["location_key", "date"], "full")
               .join(disasters, ["location_key", "date"], "full")
               .select("location_key", "date", *[F.col(c).cast("double").alias(c) for c in PANEL_COLUMNS]))
    filled = series_ops.fill_forward_backward(series_ops.interpolate_linear(aligned, PANEL_COLUMNS), PANEL_COLUMNS)
    return filled.select(F.col("location_key").alias("location"), "date", *PANEL_COLUMNS,
                         F.col("malaria_cases").alias("cases"))


def write_monthly_panel(spark: SparkSession, data_dir: str, path: str) -> None:
    """Write the model panel as Parquet, replacing the previous one."""
    write_dataset(build_monthly_panel(spark, data_dir), path)
