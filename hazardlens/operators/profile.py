"""Profiling and dashboard aggregates over the curated daily tables.

All of these are aggregations with a partial step before the shuffle, or small
projections of them; none holds a whole column in one task.  The exact
quantiles of ``describe`` come from a distributed sort, ``approx_quantiles`` is
the cheaper alternative for very large inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hazardlens.functions import round_half_up
from hazardlens.operators.ordering import with_running_sums


def quartiles(df: DataFrame, cols: list[str]) -> DataFrame:
    """Exact quartiles (column_name, p25, p50, p75) of each column with a value, interpolated linearly.

    Equal values are counted before the sort, so a very common value is one row of it.
    """
    values = (df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
                                           for c in cols])))
              .filter(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))
    sums = with_running_sums(values, [F.col("column_name"), F.col("value")], ["n"])
    spans = sums.groupBy("column_name").agg(F.min(F.col("cum_n") - F.col("n")).alias("before"), F.sum("n").alias("total"))
    end = F.col("cum_n") - F.col("before")

    def quantile(q: float):
        exact = (F.col("total") - 1) * q
        lower = F.floor(exact)

        def holds(position):
            return (position >= end - F.col("n")) & (position < end)

        share = F.when(holds(lower), 1 - (exact - lower)).otherwise(0.0) + F.when(holds(lower + 1), exact - lower).otherwise(0.0)
        return F.sum(F.when(share > 0, F.col("value") * share))

    return sums.join(spans, "column_name").groupBy("column_name").agg(
        quantile(0.25).alias("p25"), quantile(0.5).alias("p50"), quantile(0.75).alias("p75"))


def describe(df: DataFrame, cols: list[str]) -> DataFrame:
    """Count, mean, sample deviation, min, exact linear quartiles and max per column."""
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs.append(F.struct(F.lit(c).alias("column_name"), F.count(x).alias("count"), F.avg(x).alias("mean"),
                             F.stddev_samp(x).alias("stddev"), F.min(x).alias("min"), F.max(x).alias("max")).alias(c))
    wide = df.agg(*aggs)
    return (wide.select(F.inline(F.array(*[F.col(c) for c in cols]))).join(quartiles(df, cols), "column_name", "left")
            .select("column_name", "count", "mean", "stddev", "min", "p25", "p50", "p75", "max"))


def missing_counts(df: DataFrame) -> DataFrame:
    """Missing values per column (NULL, plus NaN for floating columns); non-zero only."""
    aggs = []
    for f in df.schema.fields:
        c = F.col(f.name)
        miss = c.isNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            miss = miss | F.isnan(c)
        aggs.append(F.count_if(miss).alias(f.name))
    wide = df.agg(*aggs)
    long = wide.unpivot([], [f.name for f in df.schema.fields], "column_name", "missing")
    return long.filter(F.col("missing") > 0)


def dataset_summary(sources: dict[str, DataFrame], location_col: str = "location_key",
                    date_col: str = "date") -> DataFrame:
    """Rows, distinct locations and latest date per source, plus a 'total' row.

    Per-source counts are one aggregation over the union; the total's
    distinct locations come from the union of per-source distinct keys.
    """
    tagged = None
    for name, df in sources.items():
        part = df.select(F.lit(name).alias("source"), F.col(location_col).alias("_loc"),
                         F.col(date_col).alias("_date"))
        tagged = part if tagged is None else tagged.unionByName(part)
    per_source = tagged.groupBy("source").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct("_loc").alias("distinct_locations"),
        F.max("_date").alias("latest_date"))
    total = tagged.agg(F.lit("total").alias("source"), F.count(F.lit(1)).alias("row_count"),
                       F.count_distinct("_loc").alias("distinct_locations"),
                       F.max("_date").alias("latest_date"))
    return per_source.unionByName(total)


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson r for every ordered pair of columns on pairwise-complete rows, in one pass.

    NULL when fewer than 2 complete rows or a deviation is zero.
    """
    aggs = []
    pairs = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if j < i:
                continue
            xa, xb = F.col(a).cast("double"), F.col(b).cast("double")
            both = xa.isNotNull() & xb.isNotNull()
            ma, mb = F.when(both, xa), F.when(both, xb)
            key = f"_r_{i}_{j}"
            n = F.count(ma)
            r = F.when((n >= 2) & (F.stddev_pop(ma) > 0) & (F.stddev_pop(mb) > 0),
                       F.covar_pop(ma, mb) / (F.stddev_pop(ma) * F.stddev_pop(mb)))
            aggs.append(r.alias(key))
            pairs.append((a, b, key))
            if a != b:
                pairs.append((b, a, key))
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(k).alias("r"))
                     for a, b, k in pairs])
    return wide.select(F.inline(rows))


def totals_by_location(df: DataFrame, col: str = "cases", out: str = "total_cases") -> DataFrame:
    return df.groupBy("location_key").agg(F.sum(col).cast("bigint").alias(out))


def approx_quantiles(df: DataFrame, keys: list[str], measures: list[str],
                     probs: tuple[float, ...] = (0.05, 0.5, 0.95), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles per key and measure (rank error about 1/accuracy).

    Measures are unpivoted first so one ``percentile_approx`` sketch per
    (key, measure) group is built with partial aggregation before the
    shuffle; memory per group is bounded by ``accuracy``, never by the group
    size, so a hot key costs no more memory than a cold one.
    """
    long = (df.unpivot(keys, measures, "measure", "value")
            .filter(F.col("value").isNotNull()))
    return (long.groupBy(*keys, "measure")
            .agg(F.count("value").alias("n"),
                 F.percentile_approx("value", list(probs), accuracy).alias("_q"))
            .select(*keys, "measure", "n",
                    *[F.col("_q")[i].alias(f"p{int(round(p * 100)):02d}") for i, p in enumerate(probs)]))


def monthly_totals(climate: DataFrame, health: DataFrame, events: DataFrame) -> DataFrame:
    """Dashboard month series across all counties, zero-filled, unrounded.

    One row per month start from the first to the last month of ``climate``.
    """
    cm = (climate.groupBy(F.trunc("date", "month").alias("month"))
          .agg(F.avg("temperature").alias("temperature"), F.avg("precipitation").alias("rainfall")))
    span = climate.agg(F.min(F.trunc("date", "month")).alias("lo"), F.max(F.trunc("date", "month")).alias("hi"))
    months = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    hm = (health.groupBy(F.trunc("date", "month").alias("month"))
          .agg(*[F.sum(f"{d}_cases").alias(d) for d in ["malaria", "cholera", "dengue", "diarrheal"]]))
    em = (events.filter(F.col("valid_severity") & F.col("disaster_type").isin("flood", "drought"))
          .groupBy(F.trunc("event_date", "month").alias("month"))
          .agg(F.sum(F.when(F.col("disaster_type") == "flood", F.col("severity_score"))).alias("flood_severity"),
               F.sum(F.when(F.col("disaster_type") == "drought", F.col("severity_score"))).alias("drought_severity")))
    out = months.join(cm, "month", "left").join(hm, "month", "left").join(em, "month", "left")
    return out.select(
        "month",
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in ["temperature", "rainfall"]],
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ["malaria", "cholera", "dengue", "diarrheal"]],
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in ["flood_severity", "drought_severity"]])


def monthly_series(monthly: DataFrame) -> DataFrame:
    """Rounded dashboard month series (1 decimal for means and severities)."""
    return monthly.select(
        "month", round_half_up("temperature", 1).alias("temperature"), round_half_up("rainfall", 1).alias("rainfall"),
        "malaria", "cholera", "dengue", "diarrheal",
        round_half_up("flood_severity", 1).alias("flood_severity"),
        round_half_up("drought_severity", 1).alias("drought_severity"))


def trend_index(monthly: DataFrame) -> DataFrame:
    """Malaria, cholera and flood activity as a percentage of their peak month."""
    tops = {c: monthly.agg(F.max(c)).scalar() for c in ["malaria", "cholera", "flood_severity"]}

    def idx(c):
        return round_half_up(F.when(tops[c] > 0, F.col(c) * 100.0 / tops[c]).otherwise(F.lit(0.0)), 1)

    return monthly.select("month", idx("malaria").alias("malaria_index"),
                          idx("cholera").alias("cholera_index"), idx("flood_severity").alias("flood_index"))


def disease_breakdown(health: DataFrame) -> DataFrame:
    """All-time total of each of the four named diseases."""
    diseases = ["malaria", "cholera", "dengue", "diarrheal"]
    wide = health.agg(*[F.coalesce(F.sum(f"{d}_cases"), F.lit(0)).cast("bigint").alias(d) for d in diseases])
    return wide.unpivot([], diseases, "disease", "total")


def climate_snapshot(climate: DataFrame) -> DataFrame:
    """Latest-day means and the RMS gap of that day's temperatures to the all-time mean."""
    latest = climate.agg(F.max("date")).scalar()
    overall = climate.agg(F.avg("temperature")).scalar()
    day = climate.filter(F.col("date") == latest)
    return day.agg(
        F.max("date").alias("as_of"),
        *[round_half_up(F.avg(m), 1).alias(m) for m in ["temperature", "humidity", "precipitation", "wind_speed"]],
        round_half_up(F.sqrt(F.avg(F.pow(F.col("temperature") - overall, 2))), 3).alias("temperature_rms_anomaly"))


def station_coverage(readings: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Feed quality per station and month: days reported, gaps, re-sends, corrections, late and missing values.

    A first aggregation per station and day (small groups) counts the day's
    rows, distinct readings and late arrivals; the second rolls days up to
    months with partial aggregation, so a busy county never gathers in one
    task.  ``gap_days`` counts days of the month between the station's first
    and last reported day of that month that have no reading.
    """
    measures = ["temperature", "humidity", "precipitation", "wind_speed"]
    missing = sum((F.col(m).isNull() | F.isnan(m)).cast("int") for m in measures)
    day_end = F.to_timestamp(F.date_add(F.col("obs_date"), 1))
    late = F.col("received_at") > day_end + F.make_interval(days=F.lit(late_after_days))
    per_day = (readings.groupBy("station_id", "obs_date")
               .agg(F.first("location_key").alias("location_key"), F.count(F.lit(1)).alias("_rows"),
                    F.count_distinct("reading_id").alias("_readings"), F.count_if(late).alias("_late"),
                    F.sum(missing).alias("_missing")))
    month = F.trunc("obs_date", "month")
    return (per_day.groupBy("station_id", month.alias("month"))
            .agg(F.first("location_key").alias("location_key"),
                 F.count(F.lit(1)).alias("days_reported"),
                 (F.datediff(F.max("obs_date"), F.min("obs_date")) + 1 - F.count(F.lit(1))).alias("gap_days"),
                 F.sum(F.col("_rows") - F.col("_readings")).alias("resent_rows"),
                 F.sum(F.col("_readings") - 1).alias("corrections"),
                 F.sum("_late").alias("late_rows"),
                 F.sum("_missing").cast("bigint").alias("missing_values"))
            .select("station_id", "location_key", "month", "days_reported", "gap_days", "resent_rows",
                    "corrections", "late_rows", "missing_values"))
