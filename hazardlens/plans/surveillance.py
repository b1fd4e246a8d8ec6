"""What case reports say once their delay and the disasters around them are taken into account."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hazardlens.operators import surveillance
from hazardlens.plans import inputs
from hazardlens.sources import curate


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case records without re-sends and impossible counts."""
    return (inputs.raw(spark, data_dir, "case_reports").dropDuplicates(["record_id"]).filter("cases >= 0")
            .withColumn("disease", curate.normalise_disease("disease")))


def nowcast_case_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly cases per county and disease as they will stand once late facility reports are in."""
    return surveillance.nowcast(_records(spark, data_dir))


def disease_after_disasters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly cases per disease before and after each type of disaster."""
    return surveillance.cases_around_events(_records(spark, data_dir), inputs.disaster_events(spark, data_dir))
