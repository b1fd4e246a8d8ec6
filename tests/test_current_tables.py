"""Current tables kept by streams: many batches, restarts and stops at the worst moment."""

import os

import pytest
from pyspark.sql import functions as F

from hazardlens.operators import reports
from hazardlens.plans import dashboard, inputs
from hazardlens.streaming import jobs
from hazardlens.streaming.current import CurrentTable

ARRIVAL = {"climate_readings": "received_at", "case_reports": "received_at", "disaster_events": "reported_at"}


def add_files(spark, source, target, share):
    """Lay the rows that arrived in the given part of all ranks as files of a streamed folder."""
    for name, column in ARRIVAL.items():
        rows = inputs.raw(spark, source, name)
        low, high = rows.select(F.percentile_approx(F.unix_timestamp(column), [share[0], share[1]])).first()[0]
        at = F.unix_timestamp(column)
        part = rows.filter(((at > low) | F.lit(share[0] == 0)) & ((at <= high) | F.lit(share[1] == 1)))
        part.repartitionByRange(2, column).write.mode("append").parquet(os.path.join(target, f"{name}.parquet"))


def test_the_stored_matrix_equals_the_batch_matrix(spark, odd_dir, scratch_dir):
    data, folders = os.path.join(scratch_dir, "data"), jobs.StreamFolders(os.path.join(scratch_dir, "stream"))
    inputs.districts(spark, odd_dir).write.parquet(os.path.join(data, "districts.parquet"))
    add_files(spark, odd_dir, data, (0, 0.7))
    # Feeds may come in any order; the second run starts again with the files that arrived since.
    jobs.risk_matrix(spark, data, folders, max_files=1, feeds=("disaster_events", "climate_readings", "case_reports"))
    assert sorted(jobs.matrix_result(spark, folders).collect()) == sorted(dashboard.risk_matrix(spark, data).collect())
    add_files(spark, odd_dir, data, (0.7, 1))
    jobs.risk_matrix(spark, data, folders)
    got = jobs.matrix_result(spark, folders)
    expected = dashboard.risk_matrix(spark, odd_dir)
    assert got.columns == expected.columns
    assert sorted(got.collect()) == sorted(expected.collect())


def test_the_stored_status_is_current_for_every_report(spark, odd_dir, scratch_dir):
    accepted = reports.validate_reports(inputs.raw(spark, odd_dir, "emergency_reports")).filter("accepted")
    folders = jobs.StreamFolders(scratch_dir)
    jobs.report_status(spark, odd_dir, accepted, folders)
    columns = ["report_id", "status", "admin_notes", "reviewed_at", "updated_at"]
    stored = spark.read.parquet(folders.path("state")).select(columns)
    state, _ = reports.fold_status_updates(accepted, inputs.raw(spark, odd_dir, "report_updates"))
    key = lambda r: r.report_id
    assert sorted(stored.collect(), key=key) == sorted(state.select(columns).collect(), key=key)


def test_a_stop_while_partitions_are_replaced_loses_nothing(spark, scratch_dir, monkeypatch):
    schema = spark.createDataFrame([], "k int, v int, part int").schema
    table = CurrentTable(f"file:{scratch_dir}/table", schema, "part",
                         lambda rows: rows.groupBy("k", "part").agg(F.max("v").alias("v")))
    batch = lambda *rows: spark.createDataFrame([(k, v, k % 2) for k, v in rows], schema)
    assert table.read(spark).count() == 0
    table.merge(batch((1, 1), (2, 1), (3, 1)), "a-0")
    replace = CurrentTable._replace

    def cut_off(self, spark, staged):
        # As if the old partition had been removed and only some of the new rows written.
        half = f"file:{scratch_dir}/half"
        spark.read.schema(schema).parquet(staged).limit(1).write.parquet(half)
        replace(self, spark, half)
        raise InterruptedError

    monkeypatch.setattr(CurrentTable, "_replace", cut_off)
    with pytest.raises(InterruptedError):
        table.merge(batch((1, 5), (5, 5)), "a-1")
    monkeypatch.setattr(CurrentTable, "_replace", replace)
    table.merge(batch((3, 7)), "b-0")  # another feed goes on first
    table.merge(batch((1, 5), (5, 5)), "a-1")  # the batch is replayed
    table.merge(batch((1, 5), (5, 5)), "a-1")
    table.merge(batch(), "a-2")
    assert sorted(map(tuple, table.read(spark).select("k", "v").collect())) == [(1, 5), (2, 1), (3, 7), (5, 5)]
