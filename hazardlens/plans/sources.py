"""Landed-file readers, constraint checks, the prediction log and incremental ingest."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlens.plans import dashboard, inputs
from hazardlens.session import checkpoint_root, run_folder
from hazardlens.sources import documents, incremental, prediction_log
from hazardlens.sources.tables import write_dataset


def read_climate_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.flatten_climate_docs(inputs.raw(spark, data_dir, "climate_docs"))


def write_climate_docs(spark: SparkSession, data_dir: str, path: str) -> None:
    write_dataset(read_climate_docs(spark, data_dir), path)


def read_indicator_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.unwrap_indicator_pages(inputs.raw(spark, data_dir, "indicator_pages"))


def _data_tag(data_dir: str) -> str:
    return hashlib.sha256(data_dir.encode()).hexdigest()[:12]


def log_risk_predictions(spark: SparkSession, data_dir: str, log_path: str | None = None,
                         run_time=None) -> DataFrame:
    """Append the current risk matrix to the prediction log and return this run's rows.

    The run time defaults to the latest reading's arrival time, so the same
    data logs under the same ids and a rerun appends nothing.
    """
    if log_path is None:
        log_path = f"{checkpoint_root(spark).rstrip('/')}/hazardlens/prediction_log-{_data_tag(data_dir)}"
    if run_time is None:
        run_time = inputs.raw(spark, data_dir, "climate_readings").agg(F.max("received_at")).scalar()
    rows = prediction_log.prediction_rows(dashboard.risk_matrix(spark, data_dir), run_time)
    return prediction_log.append_predictions(spark, rows, log_path)


def incremental_climate_merge(spark: SparkSession, data_dir: str, unit: str = "year") -> DataFrame:
    """Upsert the readings into a stored station-day table batch by batch and return the table.

    Batches follow the arrival time; ``unit`` sets their size (day, month or
    year).  This job replays the whole history into a new table, so it takes a
    year at a time; a feed merged as it arrives goes by day.  The final table
    is the same for any unit.
    """
    folder = run_folder(spark, "station-days")
    incremental.incremental_merge(spark, inputs.raw(spark, data_dir, "climate_readings"),
                                  f"{folder}/state", f"{folder}/committed", f"{folder}/staging", unit=unit)
    return incremental.read_state(spark, f"{folder}/state")
