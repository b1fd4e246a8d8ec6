"""Community reports grouped into incidents and checked against recorded disaster events.

Both jobs first reduce their input to one row per county, type and day.  What
follows then works on days, of which there are few, however many people report
one flood.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazardlens.operators.reports import SEVERITY_RANK

#: A report this long after the previous one still belongs to the same incident.
SAME_INCIDENT = "INTERVAL 24 HOURS"
#: Types that community reports and recorded disaster events share.
SHARED_TYPES = ["flood", "drought", "landslide"]
SEVERITIES = ["low", "medium", "high", "critical"]


def incidents(reports: DataFrame) -> DataFrame:
    """One row per incident of ``reports`` (validated, with location_key and current status).

    Reports of one county and type belong together as long as each follows the
    one before within 24 hours.  Those of one day always do, so days are
    summed up first and then chained.  A report without a county is an incident
    of its own.
    """
    severity = F.coalesce(*[F.when(F.col("severity") == name, rank) for name, rank in SEVERITY_RANK.items()], F.lit(0))
    rows = reports.select(
        "location_key", F.lower("emergency_type").alias("emergency_type"), F.struct("created_at", "report_id").alias("first"),
        F.col("created_at").alias("last_at"), F.lit(1).cast("bigint").alias("n_reports"), severity.alias("severity"),
        "people_affected", (F.col("status") != "resolved").alias("is_open"))

    def sum_up(of: DataFrame, *keys: str) -> DataFrame:
        return of.groupBy("location_key", "emergency_type", *keys).agg(
            F.min("first").alias("first"), F.max("last_at").alias("last_at"), F.sum("n_reports").alias("n_reports"),
            F.max("severity").alias("severity"), F.max("people_affected").alias("people_affected"),
            F.max("is_open").alias("is_open"))

    days = sum_up(rows.filter("location_key IS NOT NULL").withColumn("day", F.to_date("last_at")), "day")
    in_order = Window.partitionBy("location_key", "emergency_type").orderBy("day")
    opens = F.coalesce(F.col("first.created_at") > F.lag("last_at").over(in_order) + F.expr(SAME_INCIDENT), F.lit(True))
    chained = days.withColumn("opens", opens.cast("int")).withColumn("incident", F.sum("opens").over(in_order))
    found = sum_up(chained, "incident").drop("incident").unionByName(rows.filter("location_key IS NULL"))
    return found.select(
        F.col("first.report_id").alias("incident_id"), "location_key", "emergency_type",
        F.col("first.created_at").alias("first_at"), "last_at", "n_reports",
        F.element_at(F.array(*map(F.lit, SEVERITIES)), F.col("severity") + 1).alias("severity"), "people_affected", "is_open")


def confirm_reports(reports: DataFrame, events: DataFrame, most_days: int = 14) -> DataFrame:
    """The recorded event nearest in time to each report of a flood, drought or landslide, and how many are near.

    ``hours_ahead`` says how long before the event's record the community had
    reported.  Events are looked up by county, type and day: each is entered
    under all days within ``most_days`` of it.
    """
    near = F.explode(F.sequence(F.date_sub("event_date", most_days), F.date_add("event_date", most_days))).alias("day")
    by_day = (events.filter(F.col("disaster_type").isin(SHARED_TYPES))
              .groupBy("location_key", F.col("disaster_type").alias("emergency_type"), "event_date")
              .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("event_id", "reported_at")).alias("event"))
              .select("*", near).withColumn("days_apart", F.datediff("event_date", "day"))
              .groupBy("location_key", "emergency_type", "day")
              .agg(F.sum("n").alias("n"), F.min(F.struct(F.abs("days_apart"), "event_date", "event", "days_apart")).alias("best")))
    asked = (reports.select("report_id", "location_key", F.lower("emergency_type").alias("emergency_type"), "created_at",
                            F.to_date("created_at").alias("day"))
             .filter(F.col("emergency_type").isin(SHARED_TYPES)))
    ahead = (F.unix_micros("best.event.reported_at") - F.unix_micros("created_at")) / 3.6e9
    return asked.join(by_day, ["location_key", "emergency_type", "day"], "left").select(
        "report_id", "location_key", "emergency_type", F.coalesce("n", F.lit(0)).alias("n_events"),
        F.col("best.event.event_id").alias("event_id"), F.col("best.days_apart").alias("days_apart"), ahead.alias("hours_ahead"))
