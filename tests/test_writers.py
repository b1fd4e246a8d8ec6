"""Writers: curated tables land where asked, partitioned as promised, and reruns give the same table."""

import os

from pyspark.sql import functions as F

from hazardlens.plans import ingest, profiling, reports


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_daily_climate_written_by_month_and_rerun_is_identical(spark, small_dir, scratch_dir):
    path = os.path.join(scratch_dir, "daily_climate")
    profiling.write_daily_climate(spark, small_dir, path)
    first = spark.read.parquet(path)
    assert any(name.startswith("month=") for name in os.listdir(path))
    before = _rows(first.drop("month"))
    profiling.write_daily_climate(spark, small_dir, path)
    assert _rows(spark.read.parquet(path).drop("month")) == before
    assert len(before) == profiling.daily_climate(spark, small_dir).count()


def test_validated_reports_split_into_two_tables(spark, small_dir, scratch_dir):
    acc, rej = os.path.join(scratch_dir, "accepted"), os.path.join(scratch_dir, "rejected")
    reports.write_validated_reports(spark, small_dir, acc, rej)
    accepted, rejected = spark.read.parquet(acc), spark.read.parquet(rej)
    total = profiling.inputs.raw(spark, small_dir, "emergency_reports").count()
    assert accepted.count() + rejected.count() == total
    assert rejected.filter(F.size("errors") == 0).count() == 0


def test_monthly_panel_written(spark, small_dir, scratch_dir):
    path = os.path.join(scratch_dir, "panel")
    ingest.write_monthly_panel(spark, small_dir, path)
    panel = spark.read.parquet(path)
    assert panel.columns[:2] == ["location", "date"]
    assert panel.filter(F.col("cases") != F.col("malaria_cases")).count() == 0


def test_report_state_and_clean_climate_writers(spark, small_dir, scratch_dir):
    state_path, rejected_path = os.path.join(scratch_dir, "state"), os.path.join(scratch_dir, "rejected_updates")
    reports.write_report_state(spark, small_dir, state_path, rejected_path)
    first = _rows(spark.read.parquet(state_path))
    reports.write_report_state(spark, small_dir, state_path, rejected_path)
    assert _rows(spark.read.parquet(state_path)) == first
    table, stats = os.path.join(scratch_dir, "clean"), os.path.join(scratch_dir, "stats")
    ingest.write_clean_climate(spark, small_dir, table, stats)
    assert {r.column_name for r in spark.read.parquet(stats).collect()} == {
        "temperature", "humidity", "precipitation", "wind_speed"}
    scaled = spark.read.parquet(table)
    assert scaled.filter((F.col("temperature") < 0) | (F.col("temperature") > 1)).count() == 0
