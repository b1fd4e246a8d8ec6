"""Curation of the raw feeds into the tables every other job reads.

* ``daily_climate``   - one row per county and day from station readings.
* ``daily_health``    - one wide row per county and day from facility reports.
* ``disaster_events`` - normalised, de-duplicated events with a severity flag.

Each curation is a pair of aggregations whose second step runs on partial
aggregates, so only one shuffle carries full rows and no key (however hot a
county is) ever lands in a single task: the first step is keyed by station
and day or by record id, which are small groups by construction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlens.functions import nan_to_null, strip_ws

MEASURES = ["temperature", "humidity", "precipitation", "wind_speed"]
DISEASE_COLUMNS = ["malaria", "cholera", "dengue", "diarrheal"]


def clean_readings(readings: DataFrame) -> DataFrame:
    """Raw readings with NaN measures turned into NULL."""
    return readings.withColumns({m: nan_to_null(m) for m in MEASURES})


def latest_station_readings(readings: DataFrame, payload: list[str] | None = None) -> DataFrame:
    """One reading per station and day: the latest received_at, ties to the larger reading_id.

    Exact re-sends share reading_id and received_at, so they collapse here
    without a separate whole-row de-duplication.  NaN measures become NULL.
    ``payload`` limits the carried columns (the scan then reads only those).
    """
    payload = payload or ["reading_id", "location_key", *MEASURES, "source", "received_at"]
    cleaned = clean_readings(readings)
    latest = (cleaned.groupBy("station_id", "obs_date")
              .agg(F.max_by(F.struct(*payload), F.struct("received_at", "reading_id")).alias("r")))
    return latest.select("station_id", "obs_date", *[f"r.{c}" for c in payload])


def station_days_to_daily(station_days: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Average kept station readings into one row per county and day, separately for each value of the columns ``by``."""
    return (station_days.groupBy(*by, "location_key", F.col("obs_date").alias("date"))
            .agg(*[F.avg(m).alias(m) for m in MEASURES], F.count(F.lit(1)).alias("n_stations")))


def daily_climate(readings: DataFrame) -> DataFrame:
    """One climate row per county and day from raw station readings.

    Columns: location_key, date, temperature, humidity, precipitation,
    wind_speed (means of the day's kept station readings), n_stations.
    """
    return station_days_to_daily(latest_station_readings(readings, ["location_key", *MEASURES]))


def normalise_disease(c) -> F.Column:
    return F.lower(strip_ws(c))


def daily_health(case_reports: DataFrame) -> DataFrame:
    """One wide health row per county and day from facility case reports.

    Re-sent records (same record_id) count once and rows with negative cases
    are dropped.  ``cases`` sums every disease; the four named diseases get
    their own columns; facilities of the same county, day and disease add up.
    """
    return records_to_daily(case_reports.dropDuplicates(["record_id"]))


def records_to_daily(records: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """``daily_health`` of records without re-sends, separately for each value of the columns ``by``."""
    records = records.filter(F.col("cases") >= 0).withColumn("disease", normalise_disease("disease"))
    per_disease = {
        f"{d}_cases": F.sum(F.when(F.col("disease") == d, F.col("cases")).otherwise(F.lit(0)))
        for d in DISEASE_COLUMNS
    }
    return (records.groupBy(*by, "location_key", F.col("report_date").alias("date"))
            .agg(F.sum("cases").alias("cases"),
                 F.coalesce(F.sum("deaths"), F.lit(0)).alias("deaths"),
                 F.coalesce(F.sum("hospitalizations"), F.lit(0)).alias("hospitalizations"),
                 *[v.cast("bigint").alias(k) for k, v in per_disease.items()])
            .withColumns({c: F.col(c).cast("bigint") for c in ["cases", "deaths", "hospitalizations"]}))


def disaster_events(events: DataFrame) -> DataFrame:
    """Normalised disaster events: one row per event_id, type trimmed and lower-cased.

    ``valid_severity`` is true when the severity lies in [1, 5].
    """
    return (events.dropDuplicates(["event_id"])
            .withColumn("disaster_type", F.lower(strip_ws("disaster_type")))
            .withColumn("valid_severity",
                        F.coalesce(F.col("severity_score").between(1.0, 5.0), F.lit(False)))
            .select("event_id", "event_date", "location_key", "disaster_type", "severity_score",
                    "affected_population", "reported_at", "valid_severity"))
