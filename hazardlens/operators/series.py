"""Per-series window operators over panels keyed by ``keys`` and ordered by ``time``.

Every window is partitioned by the series keys, so series never mix and the
windows of one job share a single exchange.  Backward-looking fills use a
running frame over the reversed order instead of a frame that ends at
"unbounded following", which Spark would re-evaluate for every row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_KEYS = ["location_key"]


def _w(keys, time, desc=False):
    order = F.col(time).desc() if desc else F.col(time).asc()
    return Window.partitionBy(*keys).orderBy(order)


def _running(keys, time, desc=False):
    return _w(keys, time, desc).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def resample_monthly(df: DataFrame, cols: list[str], keys: list[str] | None = None, time: str = "date") -> DataFrame:
    """Month-end means per series from its first to last month; empty inner months are NULL.

    Each month also gives the empty months up to the next one, so ``df`` is
    read once.  Rows without a series have their months but no means.
    """
    keys = keys or DEFAULT_KEYS
    monthly = df.groupBy(*keys, F.last_day(time).alias(time)).agg(*[F.avg(c).alias(c) for c in cols])
    following = F.lead(time).over(_w(keys, time))
    first = F.trunc(time, "month")
    months = F.sequence(first, F.coalesce(F.add_months(F.trunc(following, "month"), -1), first), F.expr("INTERVAL 1 MONTH"))
    known = F.last_day("_m") == F.col(time)
    for k in keys:
        known = known & F.col(k).isNotNull()
    return (monthly.filter(F.col(time).isNotNull()).withColumn("_months", months).withColumn("_m", F.explode("_months"))
            .select(*keys, F.last_day("_m").alias(time), *[F.when(known, F.col(c)).alias(c) for c in cols]))


def interpolate_linear(df: DataFrame, cols: list[str], keys: list[str] | None = None,
                       time: str = "date") -> DataFrame:
    """Fill inner NULLs linearly by row position; trailing NULLs take the last value.

    Leading NULLs stay NULL.  Values are cast to double.
    """
    keys = keys or DEFAULT_KEYS
    fwd, bwd = _running(keys, time), _running(keys, time, desc=True)
    out = df.withColumn("_pos", F.row_number().over(_w(keys, time)))
    for c in cols:
        v = F.col(c).cast("double")
        out = out.withColumns({
            f"_pv_{c}": F.last(v, ignorenulls=True).over(fwd),
            f"_pp_{c}": F.last(F.when(v.isNotNull(), F.col("_pos")), ignorenulls=True).over(fwd),
            f"_nv_{c}": F.last(v, ignorenulls=True).over(bwd),
            f"_np_{c}": F.last(F.when(v.isNotNull(), F.col("_pos")), ignorenulls=True).over(bwd),
        })
    for c in cols:
        pv, pp, nv, np_ = (F.col(f"_{x}_{c}") for x in ["pv", "pp", "nv", "np"])
        inner = pv + (nv - pv) * (F.col("_pos") - pp) / (np_ - pp)
        out = out.withColumn(c, F.when(F.col(c).isNotNull(), F.col(c).cast("double"))
                             .when(pp.isNotNull() & np_.isNotNull(), inner)
                             .otherwise(pv))
    return out.drop("_pos", *[f"_{x}_{c}" for c in cols for x in ["pv", "pp", "nv", "np"]])


def fill_forward_backward(df: DataFrame, cols: list[str], keys: list[str] | None = None,
                          time: str = "date") -> DataFrame:
    """Carry the last earlier value forward, then the next later value backward."""
    keys = keys or DEFAULT_KEYS
    fwd, bwd = _running(keys, time), _running(keys, time, desc=True)
    return df.withColumns({
        c: F.coalesce(F.col(c), F.last(c, ignorenulls=True).over(fwd), F.last(c, ignorenulls=True).over(bwd))
        for c in cols})


def lag_columns(cols: list[str], lags=(1, 2, 3)) -> list[str]:
    return [f"{c}_lag_{n}" for n in lags for c in cols]


def add_lags(df: DataFrame, cols: list[str], lags=(1, 2, 3), keys: list[str] | None = None,
             time: str = "date") -> DataFrame:
    """Add ``{col}_lag_{n}`` (lag-major order) and drop rows with any NULL base or lag value."""
    keys = keys or DEFAULT_KEYS
    w = _w(keys, time)
    out = df.withColumns({f"{c}_lag_{n}": F.lag(c, n).over(w) for n in lags for c in cols})
    return out.na.drop(subset=cols + lag_columns(cols, lags))


def lookback_windows(df: DataFrame, features: list[str], target: str, lookback: int = 12,
                     keys: list[str] | None = None, time: str = "date") -> DataFrame:
    """Windows of the previous ``lookback`` rows' features (oldest first, flattened) and the current target.

    Rows holding any NULL in the features or target are dropped first; a
    series of n rows gives max(n - lookback, 0) windows.
    """
    keys = keys or DEFAULT_KEYS
    clean = df.na.drop(subset=features + [target])
    w = _w(keys, time).rowsBetween(-lookback, -1)
    rows = F.array(*[F.col(c).cast("double") for c in features])
    out = clean.withColumn("_hist", F.collect_list(F.struct(F.col(time).alias("t"), rows.alias("v"))).over(w))
    return (out.filter(F.size("_hist") == lookback)
            .select(*keys, time, F.flatten(F.transform(F.array_sort("_hist"), lambda e: e["v"])).alias("x"),
                    F.col(target).cast("double").alias("y")))


def moving_average(df: DataFrame, target: str, window: int = 12, keys: list[str] | None = None,
                   time: str = "date") -> DataFrame:
    """Mean of the previous ``window`` values when all are present, else the series mean."""
    keys = keys or DEFAULT_KEYS
    prev = _w(keys, time).rowsBetween(-window, -1)
    whole = Window.partitionBy(*keys)
    v = F.col(target).cast("double")
    return df.select(*keys, time, v.alias("actual"),
                     F.when(F.count(v).over(prev) == window, F.avg(v).over(prev))
                     .otherwise(F.avg(v).over(whole)).alias("prediction"))


def chronological_split(df: DataFrame, val: float = 0.15, test: float = 0.15, keys: list[str] | None = None,
                        time: str = "date") -> DataFrame:
    """Tag rows 'train', 'validation' or 'test' in time order per series.

    The holdout is the last ``m = ceil((val + test) * n)`` rows (float
    arithmetic, as a held-out fraction is usually computed); its last
    ``ceil(m * test / (val + test))`` rows are the test rows.
    """
    keys = keys or DEFAULT_KEYS
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    pos = F.row_number().over(_w(keys, time))
    holdout = val + test
    out = df.withColumn("_n", n).withColumn("_pos", pos)
    m = F.ceil(F.lit(holdout) * F.col("_n"))
    t = F.ceil(m * F.lit(test / holdout)) if not math.isclose(test, val) else F.ceil(m / 2.0)
    return (out.withColumn("_m", m).withColumn("_t", t)
            .withColumn("split", F.when(F.col("_pos") > F.col("_n") - F.col("_t"), "test")
                        .when(F.col("_pos") > F.col("_n") - F.col("_m"), "validation").otherwise("train"))
            .drop("_n", "_pos", "_m", "_t"))


def seasonal_replay(df: DataFrame, cols: list[str], steps: int = 12, period: int = 12,
                    keys: list[str] | None = None, time: str = "date", step_base: int = 0) -> DataFrame:
    """Future rows per series replaying its last ``min(period, n)`` rows in order.

    Step i (from ``step_base``) copies row ``(i - step_base) mod m`` of the
    last m rows, oldest first; its date is the month end ``i - step_base + 1``
    months after the series' last date.
    """
    keys = keys or DEFAULT_KEYS
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    tail = (df.withColumn("_rd", F.row_number().over(_w(keys, time, desc=True))).withColumn("_n", n)
            .filter(F.col("_rd") <= period)
            .withColumn("_m", F.least(F.lit(period), F.col("_n")))
            .withColumn("_slot", F.col("_m") - F.col("_rd")))
    heads = tail.filter(F.col("_rd") == 1).select(*keys, F.col(time).alias("_last"), "_m")
    grid = heads.select(*keys, "_last", "_m", F.explode(F.sequence(F.lit(0), F.lit(steps - 1))).alias("_i"))
    grid = grid.withColumn("_slot", F.pmod(F.col("_i"), F.col("_m")))
    out = grid.join(tail.select(*keys, "_slot", *cols), [*keys, "_slot"], "inner")
    return out.select(*keys, (F.col("_i") + step_base).cast("int").alias("step"),
                      F.last_day(F.add_months("_last", F.col("_i") + 1)).alias(time), *cols)
