"""Global ranks and running sums without funnelling rows through one task.

A window with ``orderBy`` and no ``partitionBy`` moves every row into a
single partition.  Here the rows are range-partitioned and sorted by Spark,
each partition is counted (or summed), the per-partition totals - one row per
partition, a bounded table - are turned into offsets, and every row adds its
partition's offset to its position inside the partition.  The sorted frame is
checkpointed to the session's shared checkpoint folder so both passes see the
same partitioning and a lost executor does not change it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazardlens.session import checkpoint_root


def _sorted_checkpoint(df: DataFrame, order: list[Column]) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return (df.orderBy(*order)
            .withColumn("_pid", F.spark_partition_id())
            .withColumn("_mid", F.monotonically_increasing_id())
            .checkpoint(eager=True))


def with_global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Add a 1-based position under ``order`` (which must break all ties)."""
    ranked = _sorted_checkpoint(df, order)
    parts = ranked.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    offsets = parts.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                              F.lit(0)))
    return (ranked.join(F.broadcast(offsets.select("_pid", "_first", "_offset")), "_pid")
            .withColumn(rank_col, (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("bigint"))
            .drop("_pid", "_mid", "_first", "_offset"))


def with_running_sums(df: DataFrame, order: list[Column], cols: list[str], prefix: str = "cum_") -> DataFrame:
    """Add inclusive running sums of ``cols`` under ``order`` (which must break all ties)."""
    ranked = _sorted_checkpoint(df, order)
    parts = ranked.groupBy("_pid").agg(*[F.sum(c).alias(f"_t_{c}") for c in cols])
    prior = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("_pid", *[F.coalesce(F.sum(f"_t_{c}").over(prior), F.lit(0)).alias(f"_o_{c}")
                                     for c in cols])
    inside = Window.partitionBy("_pid").orderBy("_mid").rowsBetween(Window.unboundedPreceding, 0)
    out = ranked.join(F.broadcast(offsets), "_pid")
    out = out.withColumns({f"{prefix}{c}": F.col(f"_o_{c}") + F.sum(c).over(inside) for c in cols})
    return out.drop("_pid", "_mid", *[f"_o_{c}" for c in cols])
