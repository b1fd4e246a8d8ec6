"""Incremental upsert of arriving readings into a stored station-day table.

The stored table is partitioned by observation month.  Each batch touches
only the months its readings fall in: those months are merged with the batch
(latest received_at, then larger reading_id wins per station and day), staged
in full, noted in the log and only then swapped in through dynamic partition
overwrite.  A stop during the swap loses nothing: the next run finds the
noted batch unfinished and swaps its staged months in again.

A batch is the readings received in one day, month or year.  The log keeps
how many rows a batch had, so a batch that has grown since is merged again.
Merging the same readings twice keeps the same winners, so the result is the
same for any batching and equals a full recompute.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlens.session import path_exists
from hazardlens.sources.curate import MEASURES, clean_readings

STATE_COLUMNS = ["station_id", "obs_date", "reading_id", "location_key", *MEASURES, "source", "received_at"]
STATE_SCHEMA = ("station_id bigint, obs_date date, reading_id bigint, location_key string, temperature double, "
                "humidity double, precipitation double, wind_speed double, source string, "
                "received_at timestamp, month string")


LOG_SCHEMA = "batch string, rows bigint, staged string, swapped boolean"


def _latest(rows: DataFrame) -> DataFrame:
    latest = rows.groupBy("station_id", "obs_date").agg(
        F.max_by(F.struct(*STATE_COLUMNS[2:]), F.struct("received_at", "reading_id")).alias("r"))
    return latest.select("station_id", "obs_date", *[f"r.{c}" for c in STATE_COLUMNS[2:]]) \
        .withColumn("month", F.date_format("obs_date", "yyyy-MM"))


def _log(spark: SparkSession, log_path: str, batch: str, rows: int, staged: str | None, swapped: bool) -> None:
    (spark.range(1).select(F.lit(batch).alias("batch"), F.lit(rows).alias("rows"), F.lit(staged).alias("staged"),
                           F.lit(swapped).alias("swapped")).coalesce(1).write.mode("append").json(log_path))


def _swap(spark: SparkSession, staged: str, state_path: str) -> None:
    """Replace the stored months that ``staged`` holds."""
    (spark.read.schema(STATE_SCHEMA).parquet(staged).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(state_path))


def _resume(spark: SparkSession, state_path: str, log_path: str) -> dict[str, int]:
    """Finish a swap that a stop cut off; returns the merged batches with their row counts."""
    if not path_exists(spark, log_path):
        return {}
    entries = spark.read.schema(LOG_SCHEMA).json(log_path).collect()
    finished = {e["staged"] for e in entries if e["swapped"]}
    for e in entries:
        if e["staged"] not in finished:
            _swap(spark, e["staged"], state_path)
            _log(spark, log_path, e["batch"], e["rows"], e["staged"], True)
    merged: dict[str, int] = {}
    for e in entries:
        merged[e["batch"]] = max(e["rows"], merged.get(e["batch"], 0))
    return merged


def _stage(spark: SparkSession, state_path: str, batch: DataFrame, staging_root: str) -> str | None:
    """Write the months that ``batch`` touches, merged with it, to a new folder; None if it has no valid reading."""
    incoming = clean_readings(batch).select(*STATE_COLUMNS)
    months = [r["m"] for r in incoming.select(F.date_format("obs_date", "yyyy-MM").alias("m")).distinct().collect()]
    if not months:
        return None
    rows = incoming
    if path_exists(spark, state_path):
        stored = (spark.read.schema(STATE_SCHEMA).parquet(state_path)
                  .filter(F.col("month").isin(months)).select(*STATE_COLUMNS))
        rows = stored.unionByName(incoming)
    staged = f"{staging_root.rstrip('/')}/{uuid.uuid4().hex}"
    _latest(rows).write.parquet(staged)
    return staged


def received_between(readings: DataFrame, start: str | None, end: str | None) -> DataFrame:
    """Readings received from ``start`` up to ``end``, a range the Parquet scan can skip row groups with.

    Without a start, those that carry no arrival time.
    """
    if start is None:
        return readings.filter(F.col("received_at").isNull())
    return readings.filter((F.col("received_at") >= F.lit(start).cast("timestamp"))
                           & (F.col("received_at") < F.lit(end).cast("timestamp")))


def incremental_merge(spark: SparkSession, readings: DataFrame, state_path: str, log_path: str,
                      staging_root: str, unit: str = "day", stop_after: int | None = None) -> int:
    """Apply the readings batch by batch in arrival order; returns the number of batches applied.

    Batches already in ``log_path`` with all their rows are skipped, so a
    restart resumes where the previous run stopped.  Keep to one ``unit`` (day,
    month or year) per log.  ``stop_after`` stops after that many newly
    applied batches.
    """
    merged = _resume(spark, state_path, log_path)
    start = F.date_trunc(unit, "received_at")
    batches = (readings.groupBy(start.alias("start")).agg(F.count(F.lit(1)).alias("rows"))
               .select(F.col("start").cast("string").alias("start"), "rows",
                       (F.col("start") + F.expr(f"INTERVAL 1 {unit}")).cast("string").alias("end"))
               .orderBy("start").collect())
    applied = 0
    for b in batches:
        name = b["start"] or "no arrival time"
        if merged.get(name) == b["rows"]:
            continue
        if stop_after is not None and applied >= stop_after:
            break
        staged = _stage(spark, state_path, received_between(readings, b["start"], b["end"]), staging_root)
        if staged:
            _log(spark, log_path, name, b["rows"], staged, False)
            _swap(spark, staged, state_path)
        _log(spark, log_path, name, b["rows"], staged, True)
        applied += 1
    return applied


def read_state(spark: SparkSession, state_path: str) -> DataFrame:
    return spark.read.schema(STATE_SCHEMA).parquet(state_path).select(*STATE_COLUMNS)
