"""Which rows each of many past runs would have used, given when the rows arrived.

A run happens at the end of a month and sees what had arrived by then.  A row
belongs to the runs from its arrival until it is replaced or leaves the window
of recent days.  These runs follow one another, so each row is copied once per
run that used it, and all runs are computed together instead of one by one.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class Run(NamedTuple):
    month: int
    run_date: dt.date
    as_of: dt.date


def month_number(c) -> Column:
    """Months are numbered through all years, so that neighbours differ by one."""
    return F.year(c) * 12 + F.month(c)


def month_end_runs(readings: DataFrame, follow_up_days: int) -> list[Run]:
    """A run for every month end on which a reading had arrived and whose next ``follow_up_days`` lie in the data.

    ``as_of`` is the latest observed day among the readings that had arrived.
    There are twelve runs a year, whatever the number of readings.
    """
    months = (readings.groupBy(month_number("received_at").alias("month"))
              .agg(F.max("obs_date").alias("latest"), F.min("obs_date").alias("first")).orderBy("month").collect())
    if not months:
        return []
    start, end = min(m.first for m in months), max(m.latest for m in months)
    runs, as_of, left = [], None, list(months)
    month = start.year * 12 + start.month
    while True:
        run_date = dt.date((month) // 12, month % 12 + 1, 1) - dt.timedelta(days=1)
        if run_date + dt.timedelta(days=follow_up_days) > end:
            return runs
        while left and left[0].month <= month:
            latest = left.pop(0).latest
            as_of = latest if as_of is None else max(as_of, latest)
        if as_of is not None:
            runs.append(Run(month, run_date, as_of))
        month += 1


def replacements(readings: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Add ``replaced_at``: when the next row with the same ``keys`` arrived (the first of ``order``), else NULL."""
    return readings.withColumn("replaced_at", F.lead(order[0]).over(Window.partitionBy(*keys).orderBy(*order)))


def rows_of_runs(rows: DataFrame, runs: list[Run], day: str, arrived: str, window_days: int) -> DataFrame:
    """A copy of each row for every run that would have used it, with ``run_date`` and ``as_of``.

    That is every run after the row had ``arrived`` and before it was replaced
    (``replaced_at``, if there is such a column) whose window of recent days
    still holds ``day``.
    """
    spark = rows.sparkSession
    since = [r.as_of - dt.timedelta(days=window_days) for r in runs]
    # By day, the last run whose window reaches back to it; windows only move forward.
    reach, k = [], 0
    for n in range((since[-1] - since[0]).days):
        date = since[0] + dt.timedelta(days=n)
        while since[k + 1] <= date:
            k += 1
        reach.append((date, runs[k].month))
    reach = spark.createDataFrame(reach, f"{day} date, _reach int")
    calendar = spark.createDataFrame(runs, "_month int, run_date date, as_of date")
    last = F.when(F.col(day) >= F.lit(since[-1]), runs[-1].month).otherwise(F.col("_reach"))
    if "replaced_at" in rows.columns:
        last = F.least(last, month_number("replaced_at") - 1)
    first = F.greatest(month_number(arrived), F.lit(runs[0].month))
    return (rows.filter(F.col(day) >= F.lit(since[0])).join(F.broadcast(reach), day, "left")
            .withColumns({"_first": first, "_last": last}).filter("_first <= _last")
            .withColumn("_month", F.explode(F.sequence("_first", "_last")))
            .join(F.broadcast(calendar), "_month").drop("_month", "_reach", "_first", "_last"))


def following_days(rows: DataFrame, day: str, days: int = 30) -> DataFrame:
    """A copy of each row for every month end that it follows by 1 to ``days`` days (at most 31), as ``run_date``."""
    ends = F.array(*[F.last_day(F.add_months(day, -n)) for n in (1, 2)])
    return rows.withColumn("run_date", F.explode(ends)).filter(F.datediff(day, "run_date") <= days)
