"""Past risk scores as they would have been, beside what happened next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlens.operators import replay, risk
from hazardlens.plans import inputs
from hazardlens.sources import curate

FOLLOW_UP_DAYS = 30
RUN = ("run_date",)


def _outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """By month end, county and hazard: cases or events in the days after it."""
    health = replay.following_days(inputs.daily_health(spark, data_dir), "date", FOLLOW_UP_DAYS)
    cases = (health.groupBy("run_date", "location_key")
             .agg(*[F.sum(f"{d}_cases").alias(d) for d in ("malaria", "cholera", "dengue")])
             .unpivot(["run_date", "location_key"], ["malaria", "cholera", "dengue"], "hazard", "outcome"))
    hazard = F.when(F.col("disaster_type") == "flood", "floods").when(F.col("disaster_type") == "drought", "drought")
    events = (replay.following_days(inputs.disaster_events(spark, data_dir), "event_date", FOLLOW_UP_DAYS)
              .withColumn("hazard", hazard).filter("hazard IS NOT NULL")
              .groupBy("run_date", "location_key", "hazard").agg(F.count("event_id").alias("outcome")))
    return cases.unionByName(events)


def backtest_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The risk score of every month end, from the rows that had arrived by then, and the 30 days after it.

    ``outcome`` is the number of cases of the disease (NULL without any report
    in those days) or of floods or droughts, whenever they were reported.
    """
    readings = inputs.raw(spark, data_dir, "climate_readings")
    profiles = inputs.districts(spark, data_dir)
    runs = replay.month_end_runs(readings, FOLLOW_UP_DAYS)
    if not runs:
        return spark.createDataFrame([], "run_date date, location_key string, hazard string, score double, "
                                         "risk_level string, confidence double, outcome bigint")
    kept = replay.replacements(
        curate.clean_readings(readings).select("station_id", "obs_date", "location_key", *curate.MEASURES, "received_at",
                                               "reading_id"),
        ["station_id", "obs_date"], ["received_at", "reading_id"])
    climate = curate.station_days_to_daily(
        replay.rows_of_runs(kept, runs, "obs_date", "received_at", risk.RECENT_DAYS), by=RUN)
    records = inputs.raw(spark, data_dir, "case_reports").dropDuplicates(["record_id"])
    health = curate.records_to_daily(
        replay.rows_of_runs(records, runs, "report_date", "received_at", risk.RECENT_DAYS), by=RUN)
    events = replay.rows_of_runs(inputs.disaster_events(spark, data_dir), runs, "event_date", "reported_at",
                                 risk.DISASTER_WINDOW_DAYS)
    signals = risk.decayed_signal(events, F.col("as_of"), by=RUN)
    every = profiles.withColumn("run_date", F.explode(F.array(*[F.lit(r.run_date) for r in runs])))
    scores = risk.risk_matrix(risk.location_metrics(climate, health, signals, every, by=RUN), profiles, by=RUN)
    known = F.when(F.col("hazard").isin("floods", "drought"), F.coalesce("outcome", F.lit(0))).otherwise(F.col("outcome"))
    return (scores.join(_outcomes(spark, data_dir), ["run_date", "location_key", "hazard"], "left")
            .select("run_date", "location_key", "hazard", "score", "risk_level", "confidence", known.alias("outcome")))
