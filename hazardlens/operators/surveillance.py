"""Case counts read with their reporting delay, and around disasters."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazardlens.operators.replay import month_number

DAYS_OF_WEEK = 7
WEEKS_BEFORE, WEEKS_AFTER = 4, 12


def nowcast(records: DataFrame) -> DataFrame:
    """Monthly cases per county and disease, raised by what is usually still to come.

    ``records`` are cleaned case records.  How much a disease's counts grow from
    one month of delay to the next is learned from the months that have already
    seen that delay.  Cases received after the last reported month only appear
    in ``arrived_later``.
    """
    now = records.agg(F.max(month_number("report_date"))).first()[0]
    month = month_number("report_date")
    counts = (records.groupBy("location_key", F.trunc("report_date", "month").alias("month"), "disease",
                              (F.lit(now) - month).alias("age"),
                              F.greatest(month_number("received_at") - month, F.lit(0)).alias("delay"))
              .agg(F.sum("cases").alias("cases")))
    # A month of age a has seen the steps from delay d to d + 1 for all d below a.
    steps = (counts.groupBy("disease", "age", "delay").agg(F.sum("cases").alias("cases")).filter("age > 0")
             .withColumn("step", F.explode(F.sequence(F.lit(0), F.col("age") - 1)))
             .groupBy("disease", "step").agg(F.sum(F.when(F.col("delay") <= F.col("step"), F.col("cases"))).alias("before"),
                                             F.sum(F.when(F.col("delay") <= F.col("step") + 1, F.col("cases"))).alias("after")))
    growth = F.when(F.col("before") > 0, F.col("after") / F.col("before")).otherwise(1.0)
    to_come = F.product(growth).over(Window.partitionBy("disease").orderBy(F.desc("step")))
    factors = steps.select("disease", F.col("step").alias("age"), to_come.alias("factor"))
    known = F.col("delay") <= F.col("age")
    totals = counts.groupBy("location_key", "month", "disease", "age").agg(
        F.coalesce(F.sum(F.when(known, F.col("cases"))), F.lit(0)).alias("reported"),
        F.coalesce(F.sum(F.when(~known, F.col("cases"))), F.lit(0)).alias("arrived_later"))
    return totals.join(factors, ["disease", "age"], "left").select(
        "location_key", "month", "disease", "reported",
        (F.col("reported") * F.coalesce("factor", F.lit(1.0))).alias("estimate"), "arrived_later")


def cases_around_events(records: DataFrame, events: DataFrame) -> DataFrame:
    """Mean weekly cases per disaster type and disease from 4 weeks before to 12 weeks after an event.

    An event counts in the weeks that lie wholly within the reported period, if
    its county reports at all; ``ratio`` compares with the mean of the weeks
    before.  Cases are summed for the week that starts on each day, so an event
    finds each of its weeks under one key.
    """
    # The diseases under surveillance are few; they travel with the two dates.
    span = records.agg(F.min("report_date"), F.max("report_date"), F.sort_array(F.collect_set("disease"))).first()
    first, last, diseases = F.lit(span[0]).cast("date"), F.lit(span[1]).cast("date"), span[2]
    starts = F.explode(F.sequence(F.date_sub("report_date", DAYS_OF_WEEK - 1), "report_date")).alias("start")
    weekly = (records.groupBy("location_key", "disease", "report_date").agg(F.sum("cases").alias("cases"))
              .select("location_key", "disease", "cases", starts)
              .groupBy("location_key", "disease", "start").agg(F.sum("cases").alias("cases")))
    weeks = F.explode(F.sequence(F.lit(-WEEKS_BEFORE), F.lit(WEEKS_AFTER))).alias("week")
    counting = (events.groupBy("disaster_type", "location_key", "event_date").agg(F.count(F.lit(1)).alias("n"))
                .join(records.select("location_key").distinct(), "location_key", "left_semi").select("*", weeks)
                .withColumn("start", F.date_add("event_date", F.col("week") * DAYS_OF_WEEK))
                .filter((F.col("start") >= first) & (F.date_add("start", DAYS_OF_WEEK - 1) <= last)))
    found = (counting.join(weekly, ["location_key", "start"]).groupBy("disaster_type", "week", "disease")
             .agg(F.sum(F.col("n") * F.col("cases")).alias("cases")))
    every = F.explode(F.array(*map(F.lit, diseases)).cast("array<string>")).alias("disease")
    means = (counting.groupBy("disaster_type", "week").agg(F.sum("n").alias("events")).select("*", every)
             .join(found, ["disaster_type", "week", "disease"], "left")
             .withColumn("mean_cases", F.coalesce("cases", F.lit(0)) / F.col("events")))
    before = F.avg(F.when(F.col("week") < 0, F.col("mean_cases"))).over(Window.partitionBy("disaster_type", "disease"))
    return means.withColumn("before", before).select(
        "disaster_type", "disease", "week", "events", "mean_cases",
        F.when(F.col("before") > 0, F.col("mean_cases") / F.col("before")).alias("ratio"))
