"""Streaming jobs run to completion over a folder's tables, returning their final sink contents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hazardlens.operators import reports
from hazardlens.plans import inputs
from hazardlens.session import run_folder
from hazardlens.streaming import jobs


def stream_emergency_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    folders = jobs.StreamFolders(run_folder(spark, "emergency-intake"))
    jobs.emergency_intake(spark, data_dir, folders)
    return jobs.intake_result(spark, folders)


def stream_report_status(spark: SparkSession, data_dir: str) -> DataFrame:
    folders = jobs.StreamFolders(run_folder(spark, "report-status"))
    accepted = reports.validate_reports(inputs.raw(spark, data_dir, "emergency_reports")).filter("accepted")
    jobs.report_status(spark, data_dir, accepted, folders)
    return jobs.status_result(spark, accepted, folders)


def stream_risk_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    folders = jobs.StreamFolders(run_folder(spark, "risk-matrix"))
    jobs.risk_matrix(spark, data_dir, folders)
    return jobs.matrix_result(spark, folders)


def stream_daily_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    folders = jobs.StreamFolders(run_folder(spark, "daily-climate"))
    jobs.daily_climate(spark, data_dir, folders)
    return jobs.daily_climate_result(spark, folders)
