"""Append-only prediction log with stable ids.

Each scored row gets an id that is a SHA-256 digest of its location, hazard
and run time, so a rerun of the same run produces the same ids and the
append skips those already logged: the log stays free of duplicates across
stops and restarts without any locking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlens.session import checkpoint_root, path_exists

LOG_SCHEMA = ("prediction_id string, location string, created_at timestamp, disease_type string, "
              "risk_level string, confidence double, model_used string, forecast_horizon_days int")


def prediction_rows(scores: DataFrame, run_time, model_used: str = "hybrid") -> DataFrame:
    """Log rows for a scored matrix at ``run_time`` (a timestamp Column or literal string)."""
    ts = run_time if isinstance(run_time, F.Column) else F.lit(run_time).cast("timestamp")
    pid = F.sha2(F.concat_ws("|", F.col("location_key"), F.col("hazard"),
                             F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")), 256)
    return scores.select(pid.alias("prediction_id"), F.col("location_key").alias("location"),
                         ts.alias("created_at"), F.col("hazard").alias("disease_type"), "risk_level",
                         "confidence", F.lit(model_used).alias("model_used"),
                         F.col("forecast_horizon_days").cast("int").alias("forecast_horizon_days"))


def append_predictions(spark: SparkSession, rows: DataFrame, log_path: str) -> DataFrame:
    """Append ``rows`` whose ids are not yet in the log at ``log_path``; returns ``rows``.

    The rows are checkpointed first so the ids written and the rows returned
    come from one evaluation.  An id holds its run time, so only log rows of
    the same times are read; the scan skips the files of other runs.
    """
    checkpoint_root(spark)
    rows = rows.checkpoint(eager=True)
    if path_exists(spark, log_path):
        first, last = rows.agg(F.unix_micros(F.min("created_at")), F.unix_micros(F.max("created_at"))).first()
        logged = spark.read.schema(LOG_SCHEMA).parquet(log_path).filter(
            F.col("created_at").between(F.timestamp_micros(F.lit(first)), F.timestamp_micros(F.lit(last)))).select("prediction_id")
        new = rows.join(logged, "prediction_id", "left_anti")
    else:
        new = rows
    new.write.mode("append").parquet(log_path)
    return rows
