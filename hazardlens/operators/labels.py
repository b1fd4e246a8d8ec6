"""Outbreak labels, class counts, stratified folds and correlation-based selection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyspark.sql import Window

from hazardlens.operators.ordering import with_global_rank
from hazardlens.operators.profile import quartiles


def outbreak_labels(df: DataFrame, target: str, split_col: str = "split", fit_split: str = "train") -> DataFrame:
    """label = 1 when ``target`` is strictly above the median of the ``fit_split`` rows (NULL gives 0)."""
    median = quartiles(df.filter(F.col(split_col) == fit_split), [target]).agg(F.max("p50")).scalar()
    return df.withColumn("label", F.coalesce((F.col(target) > median).cast("int"), F.lit(0)))


def class_balance(df: DataFrame, label: str = "label", split_col: str = "split") -> DataFrame:
    return df.groupBy(split_col, label).agg(F.count(F.lit(1)).alias("n"))


def stratified_folds(df: DataFrame, keys: list[str], label: str = "label", k: int = 5, seed: int = 42) -> DataFrame:
    """Assign each row a fold 0..k-1 so that, within each label, fold sizes differ by at most 1.

    Rows are shuffled by a seeded hash of their keys, ranked within their
    label by a distributed global rank, and dealt round-robin; the result
    depends only on the seed and the keys.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in keys])
    ranked = with_global_rank(df.withColumn("_h", h), [F.col(label), F.col("_h"), *[F.col(c) for c in keys]],
                              "_r")
    first = ranked.groupBy(label).agg(F.min("_r").alias("_first"))
    return (ranked.join(first, label)
            .withColumn("fold", F.pmod(F.col("_r") - F.col("_first"), F.lit(k)).cast("int"))
            .drop("_h", "_r", "_first"))


def correlations_with(df: DataFrame, target: str, candidates: list[str]) -> DataFrame:
    """Pearson r of each candidate with ``target`` over pairwise-complete rows, in one pass."""
    y = F.col(target).cast("double")
    aggs = []
    for c in candidates:
        x = F.col(c).cast("double")
        both = x.isNotNull() & y.isNotNull()
        mx, my = F.when(both, x), F.when(both, y)
        r = F.when((F.count(mx) >= 2) & (F.stddev_pop(mx) > 0) & (F.stddev_pop(my) > 0),
                   F.covar_pop(mx, my) / (F.stddev_pop(mx) * F.stddev_pop(my)))
        aggs.append(F.struct(F.lit(c).alias("feature"), r.alias("r")).alias(c))
    return df.agg(*aggs).select(F.inline(F.array(*[F.col(c) for c in candidates])))


def select_by_correlation(df: DataFrame, target: str, candidates: list[str], threshold: float = 0.7) -> DataFrame:
    """Candidates with |Pearson r| to ``target`` above ``threshold``, strongest first (ties by name).

    The ranked table has at most one row per candidate column.
    """
    picked = correlations_with(df, target, candidates).filter(F.abs("r") > threshold)
    order = Window.orderBy(F.abs(F.col("r")).desc(), F.col("feature").asc())
    return picked.select("feature", "r", F.row_number().over(order).cast("int").alias("rank"))
