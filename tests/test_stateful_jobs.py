"""Incremental merge, prediction log and streaming jobs: restarts, batching and exactly-once results."""

import os

import pytest
from pyspark.sql import functions as F

from hazardlens.operators import reports
from hazardlens.plans import inputs
from hazardlens.sources import curate, incremental, prediction_log
from hazardlens.streaming import jobs


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_incremental_merge_any_batching_and_restart(spark, small_dir, scratch_dir):
    readings = inputs.raw(spark, small_dir, "climate_readings")
    expected = _rows(curate.latest_station_readings(readings), ["station_id", "obs_date", "reading_id"])
    for unit in ("year", "month"):
        base = os.path.join(scratch_dir, unit)
        state, log, staging = (os.path.join(base, x) for x in ("state", "log", "staging"))
        first = incremental.incremental_merge(spark, readings, state, log, staging, unit=unit, stop_after=2)
        assert first == 2
        incremental.incremental_merge(spark, readings, state, log, staging, unit=unit)
        again = incremental.incremental_merge(spark, readings, state, log, staging, unit=unit)
        assert again == 0
        got = _rows(incremental.read_state(spark, state), ["station_id", "obs_date", "reading_id"])
        assert got == expected


def test_incremental_merge_survives_a_stop_during_the_swap(spark, scratch_dir, monkeypatch):
    rows = [(i, i % 3, "a", f"2024-01-{1 + i % 20:02d}", float(i), 50.0, 0.0, 1.0, "s", f"2024-02-{1 + i // 20:02d} 10:00:00")
            for i in range(60)]
    readings = spark.createDataFrame(rows, "reading_id long, station_id long, location_key string, d string, temperature double, "
                                     "humidity double, precipitation double, wind_speed double, source string, r string")
    readings = readings.withColumn("obs_date", F.to_date("d")).withColumn("received_at", F.to_timestamp("r")).drop("d", "r")
    state, log, staging = (f"file:{scratch_dir}/{x}" for x in ("state", "log", "staging"))
    assert incremental.incremental_merge(spark, readings, state, log, staging, stop_after=1) == 1
    swap = incremental._swap

    def cut_off(spark, staged, state_path):
        half = os.path.join(scratch_dir, "half")
        spark.read.parquet(staged).limit(3).write.parquet(half)
        swap(spark, half, state_path)
        raise InterruptedError

    monkeypatch.setattr(incremental, "_swap", cut_off)
    with pytest.raises(InterruptedError):
        incremental.incremental_merge(spark, readings, state, log, staging)
    monkeypatch.setattr(incremental, "_swap", swap)
    assert incremental.incremental_merge(spark, readings, state, log, staging) == 1
    columns = ["station_id", "obs_date", "reading_id"]
    expected = _rows(curate.latest_station_readings(readings), columns)
    assert _rows(incremental.read_state(spark, state), columns) == expected
    # Readings that arrive later on a day already merged are not lost.
    late = readings.filter("reading_id = 59").withColumn("reading_id", F.lit(99).cast("long"))
    assert incremental.incremental_merge(spark, readings.unionByName(late), state, log, staging) == 1
    assert 99 in {r["reading_id"] for r in incremental.read_state(spark, state).collect()}


def test_incremental_merge_reads_only_the_batch(spark, small_dir, capsys):
    readings = inputs.raw(spark, small_dir, "climate_readings")
    incremental.received_between(readings, "2020-01-01", "2020-01-02").explain("formatted")
    pushed = [line for line in capsys.readouterr().out.splitlines() if "PushedFilters" in line]
    assert pushed and all("GreaterThanOrEqual(received_at" in line and "LessThan(received_at" in line for line in pushed)


def test_prediction_log_skips_logged_ids(spark, scratch_dir):
    scores = spark.createDataFrame([("a", "malaria", "low", 60.0, 30), ("b", "floods", "high", 80.0, 30)],
                                   "location_key string, hazard string, risk_level string, confidence double, "
                                   "forecast_horizon_days int")
    path = os.path.join(scratch_dir, "log")
    rows = prediction_log.prediction_rows(scores, "2024-01-01 00:00:00")
    prediction_log.append_predictions(spark, rows, path)
    prediction_log.append_predictions(spark, rows, path)
    logged = spark.read.parquet(path)
    assert logged.count() == 2 and logged.select("prediction_id").distinct().count() == 2
    later = prediction_log.prediction_rows(scores, "2024-01-02 00:00:00")
    prediction_log.append_predictions(spark, later, path)
    assert spark.read.parquet(path).count() == 4


def test_stream_intake_equals_batch_validation_after_restart(spark, small_dir, scratch_dir):
    folders = jobs.StreamFolders(scratch_dir)
    jobs.emergency_intake(spark, small_dir, folders)
    jobs.emergency_intake(spark, small_dir, folders)  # a restart on the same folders adds nothing
    got = jobs.intake_result(spark, folders)
    batch = reports.validate_reports(inputs.raw(spark, small_dir, "emergency_reports"))
    cols = ["report_id", "accepted", "people_affected", "severity"]
    assert _rows(got, cols) == _rows(batch, cols)


def test_stream_status_equals_batch_fold(spark, small_dir, scratch_dir):
    accepted = reports.validate_reports(inputs.raw(spark, small_dir, "emergency_reports")).filter("accepted")
    folders = jobs.StreamFolders(scratch_dir)
    jobs.report_status(spark, small_dir, accepted, folders)
    got = jobs.status_result(spark, accepted, folders)
    state, rejected = reports.fold_status_updates(accepted, inputs.raw(spark, small_dir, "report_updates"))
    cols = ["report_id", "status", "admin_notes", "reviewed_at", "updated_at"]
    assert _rows(got, cols) == _rows(state, cols)
    assert _rows(spark.read.parquet(folders.path("rejected")), ["update_id"]) == _rows(rejected, ["update_id"])


def test_stream_daily_climate_excludes_late_readings(spark, small_dir, scratch_dir):
    folders = jobs.StreamFolders(scratch_dir)
    jobs.daily_climate(spark, small_dir, folders)
    got = jobs.daily_climate_result(spark, folders)
    on_time = inputs.raw(spark, small_dir, "climate_readings").filter(~jobs.is_too_late())
    expected = curate.daily_climate(on_time)
    cols = ["location_key", "date", "n_stations"]
    assert _rows(got, cols) == _rows(expected, cols)
    late = spark.read.parquet(folders.path("late"))
    assert late.filter(F.col("received_at") <= F.to_timestamp(F.date_add("obs_date", 8))).count() == 0


def test_stream_daily_climate_over_many_micro_batches(spark, odd_dir, scratch_dir):
    # The odd readings re-laid as a folder of files in arrival order, streamed one file per micro-batch.
    data_dir = os.path.join(scratch_dir, "arrivals")
    readings = inputs.raw(spark, odd_dir, "climate_readings")
    readings.repartitionByRange(6, "received_at").write.parquet(os.path.join(data_dir, "climate_readings.parquet"))
    folders = jobs.StreamFolders(os.path.join(scratch_dir, "stream"))
    jobs.daily_climate(spark, data_dir, folders, max_files=1)
    assert spark.read.parquet(folders.path("station_days")).select("batch_id").distinct().count() >= 2
    got = jobs.daily_climate_result(spark, folders)
    expected = curate.daily_climate(readings.filter(~jobs.is_too_late()))
    cols = ["location_key", "date", "n_stations", "temperature", "wind_speed"]
    a = sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in got.select(*cols).collect())
    b = sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in expected.select(*cols).collect())
    assert a == b
