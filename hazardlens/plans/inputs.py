"""Curated inputs shared by the jobs, built lazily from the raw tables of a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlens.sources import curate
from hazardlens.sources.tables import read_table


def raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def climate_as_of(spark: SparkSession, data_dir: str) -> Column:
    """Latest date of the daily climate table, as a literal.

    Every reading yields a daily row, so this is the latest obs_date of the
    raw feed: a one-column scan instead of the full curation.  It is fetched
    once (a single value) so that the recent-window filters built on it are
    literals, which Spark pushes into the Parquet scans to skip row groups
    and prunes partitions with, instead of reading the whole history.
    """
    latest = raw(spark, data_dir, "climate_readings").agg(F.max("obs_date")).first()[0]
    return F.lit(latest).cast("date")


def daily_climate(spark: SparkSession, data_dir: str, since: Column | None = None) -> DataFrame:
    """Daily climate per county; ``since`` limits it to dates on or after a day.

    The date filter is applied to raw readings before the curation, which is
    exact because a day's row only depends on that day's readings.
    """
    readings = raw(spark, data_dir, "climate_readings")
    if since is not None:
        readings = readings.filter(F.col("obs_date") >= since)
    return curate.daily_climate(readings)


def daily_health(spark: SparkSession, data_dir: str, since: Column | None = None) -> DataFrame:
    reports = raw(spark, data_dir, "case_reports")
    if since is not None:
        reports = reports.filter(F.col("report_date") >= since)
    return curate.daily_health(reports)


def disaster_events(spark: SparkSession, data_dir: str, since: Column | None = None) -> DataFrame:
    events = raw(spark, data_dir, "disaster_events")
    if since is not None:
        events = events.filter(F.col("event_date") >= since)
    return curate.disaster_events(events)


def districts(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw(spark, data_dir, "districts")
