"""The emergency desk: validated intake, current report state, triage and search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlens.operators import align, incidents, report_index, reports
from hazardlens.plans import inputs
from hazardlens.session import checkpoint_root, path_exists
from hazardlens.sources.tables import fingerprint, table_path, write_dataset


def validate_emergency_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.validate_reports(inputs.raw(spark, data_dir, "emergency_reports"))


def write_validated_reports(spark: SparkSession, data_dir: str, accepted_path: str, rejected_path: str) -> None:
    """Write accepted reports and the quarantine (with every error) as two tables."""
    checked = validate_emergency_reports(spark, data_dir)
    write_dataset(checked.filter("accepted"), accepted_path)
    write_dataset(checked.filter(~F.col("accepted")), rejected_path)


def _accepted(spark, data_dir):
    return validate_emergency_reports(spark, data_dir).filter("accepted")


def apply_status_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    state, _ = reports.fold_status_updates(_accepted(spark, data_dir),
                                           inputs.raw(spark, data_dir, "report_updates"))
    return state


def rejected_status_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    _, rejected = reports.fold_status_updates(_accepted(spark, data_dir),
                                              inputs.raw(spark, data_dir, "report_updates"))
    return rejected


def write_report_state(spark: SparkSession, data_dir: str, state_path: str, rejected_path: str) -> None:
    """Replace the stored report state and the rejected-update table (a rerun rewrites both)."""
    state, rejected = reports.fold_status_updates(_accepted(spark, data_dir),
                                                  inputs.raw(spark, data_dir, "report_updates"))
    write_dataset(state, state_path)
    write_dataset(rejected, rejected_path)


def triage_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.triage_queue(apply_status_updates(spark, data_dir))


def report_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_kpis(apply_status_updates(spark, data_dir))


def search_reports(spark: SparkSession, data_dir: str, text: str = "river water",
                   severity: str = "high") -> DataFrame:
    """Reports matching the free-text terms and the severity facet, newest first."""
    return reports.search_reports(apply_status_updates(spark, data_dir),
                                  inputs.raw(spark, data_dir, "emergency_reports"), text, severity=severity)


def search_report_index(spark: SparkSession, data_dir: str, text: str = "river water", severity: str = "high") -> DataFrame:
    """The same search through a stored index, which is written anew only when the reports' table has changed."""
    version = fingerprint(spark, [table_path(data_dir, "emergency_reports")])
    path = f"{checkpoint_root(spark).rstrip('/')}/hazardlens/report-fragments/{version}"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        report_index.write_report_index(inputs.raw(spark, data_dir, "emergency_reports"), path)
    return report_index.search_index(apply_status_updates(spark, data_dir), spark.read.parquet(path), text, severity=severity)


def _located(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted reports with the county that their free text means."""
    return align.resolve_location(_accepted(spark, data_dir), "county", inputs.raw(spark, data_dir, "place_aliases"),
                                  inputs.districts(spark, data_dir))


def incident_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per incident, however many people reported it."""
    status = apply_status_updates(spark, data_dir).select("report_id", "status")
    return incidents.incidents(_located(spark, data_dir).drop("status").join(status, "report_id"))


def write_incident_register(spark: SparkSession, data_dir: str, path: str) -> None:
    write_dataset(incident_register(spark, data_dir), path)


def confirm_community_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports of floods, droughts and landslides beside the recorded event they fit, and which came first."""
    return incidents.confirm_reports(_located(spark, data_dir), inputs.disaster_events(spark, data_dir))
