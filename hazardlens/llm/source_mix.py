"""Mix sources of documents to target sizes by entropy balancing.

Among all document rates that meet the word targets, the chosen ones stay as
close as possible to one, measured by relative entropy over words.  They have
the form ``exp(sum of the document's multipliers)``, and Newton's method finds
the multipliers.  Where each document has one target, that of its source, the
multipliers do not depend on one another, and Spark takes the Newton steps of
all sources side by side.  Where targets overlap, Spark sums words and rates
over the corpus in each iteration and the driver solves one small equation per
target.  Rates are then rounded to
copies so that what one document takes too much, smaller ones take less.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazardlens.llm.arrays import WORD
from hazardlens.llm.files import stored
from hazardlens.operators.ordering import with_global_rank
from hazardlens.session import ship_package


def share_out(sizes: np.ndarray, weights: np.ndarray, total: float, most: float) -> np.ndarray:
    """Split ``total`` by weight; no part exceeds ``most`` times its size, and what is over goes to the others by weight."""
    out, open_ = np.zeros(len(sizes)), sizes > 0
    while open_.any():
        out[open_] = (total - out[~open_].sum()) * weights[open_] / weights[open_].sum()
        over = open_ & (out > most * sizes)
        if not over.any():
            break
        out[over] = most * sizes[over]
        open_ &= ~over
    return out


def share_out_rows(sources: DataFrame, total: float, most: float) -> DataFrame:
    """Add ``target`` to ``sources`` (size, weight) as ``share_out`` would, for any number of rows.

    All sources that stay below their limit get the same part per weight.  It
    grows as others reach their limit, until no more do.
    """
    limit, part, reached = most * F.col("size"), 0.0, -1
    while True:
        over = limit <= part * F.col("weight")
        row = sources.agg(F.count_if(over).alias("n"), F.sum(F.when(over, limit).otherwise(0.0)).alias("full"),
                          F.sum(F.when(over, 0.0).otherwise(F.col("weight"))).alias("weight")).first()
        if row.n == reached or not row.weight:
            return sources.withColumn("target", F.least(limit, part * F.col("weight")) if row.weight else limit)
        reached, part = row.n, (total - row.full) / row.weight


def newton_rates(groups: DataFrame, iterations: int = 60) -> DataFrame:
    """Add ``rate`` to ``groups`` (words, target), the exponential of the multiplier that meets the target.

    The slope of ``words * exp(m)`` is its own value, so a Newton step is one
    less the target's part of it.  No step is longer than one.
    """
    step = lambda m: 1 - F.col("target") / (F.col("words") * F.exp(m))
    multiplier = F.aggregate(F.sequence(F.lit(1), F.lit(iterations)), F.lit(0.0),
                             lambda m, _: m - F.greatest(F.lit(-1.0), F.least(F.lit(1.0), step(m))))
    return groups.withColumn("rate", F.exp(multiplier))


def balance(cells: DataFrame, targets: dict[str, dict[int, float]], tolerance: float = 1e-9,
            iterations: int = 60) -> DataFrame:
    """Add ``rate`` to ``cells`` so that ``words * rate`` sums to every target.

    ``cells`` has ``words`` and, for each key of ``targets``, an integer
    column with the group each cell belongs to; all groups need a positive
    target.  With one kind of target each group is solved by itself.  With
    several the equation has one row per target, a few thousand at most, and
    targets that contradict each other raise an error.
    """
    spark = cells.sparkSession
    if len(targets) == 1 and all(targets.values()):
        (column, groups), = targets.items()
        table = spark.createDataFrame([(g, float(t)) for g, t in groups.items()], f"{column} int, target double")
        sums = cells.groupBy(column).agg(F.sum("words").alias("words"))
        return cells.join(newton_rates(sums.join(table, column)).select(column, "rate"), column)
    names = [(column, group) for column, groups in targets.items() for group in sorted(groups)]
    place = {name: k for k, name in enumerate(names)}
    wanted = np.array([targets[c][g] for c, g in names])
    at = np.zeros(len(names))

    def rated(multipliers: np.ndarray) -> DataFrame:
        out, log = cells, F.lit(0.0)
        for column in targets:
            table = spark.createDataFrame([(g, float(multipliers[place[c, g]])) for c, g in names if c == column],
                                          f"{column} int, _{column} double")
            out, log = out.join(table, column), log + F.col(f"_{column}")
        return out.withColumn("rate", F.exp(log)).drop(*(f"_{c}" for c in targets))

    if not names:
        return cells.withColumn("rate", F.lit(1.0))
    for _ in range(iterations):
        sums = rated(at).groupBy(*targets).agg(F.sum(F.col("words") * F.col("rate")).alias("w"))
        curve = np.zeros((len(names), len(names)))
        for row in sums.collect():
            own = [place[c, row[c]] for c in targets]
            curve[np.ix_(own, own)] += row["w"]
        excess = np.diag(curve) - wanted
        if np.abs(excess / wanted).max() < tolerance:
            return rated(at)
        # A step of more than one in a multiplier would leave the region where the curve is a good guide.
        step = np.linalg.lstsq(curve, excess, rcond=1e-12)[0]
        at = at - step / max(1.0, np.abs(step).max())
    raise ValueError("no document rates meet all targets together")


def _copies(group: pd.DataFrame) -> pd.DataFrame:
    """Copies for all documents of one size together, from the largest size down, carrying the rounding error on."""
    group = group.sort_values("size", ascending=False)
    taken, due, out = 0.0, 0.0, []
    for size, n, rate in zip(group["size"].tolist(), group["n"].tolist(), group["rate"].tolist()):
        due += size * n * rate
        least = int(np.floor(rate + 1e-6))
        most = least if abs(rate - least) < 1e-6 else least + 1
        copies = min(max(round((due - taken) / size), least * n), most * n) if size else n
        taken += copies * size
        out.append(copies)
    return group.assign(copies=out)[["position", "size", "n", "copies"]]


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: float = 3, slots: int = 1024) -> DataFrame:
    """How often the mix takes each document of ``docs`` (doc_id, text, source), as ``copies``, with the sizes behind it.

    The mix is as large as all documents together.  Sources in code point
    order, null last, weigh ``weights`` in turn.  Size is the number of words,
    0 for a null or empty text; such documents are taken once.  A source's
    rounding works on one row per distinct size, of which there are at most
    the square root of twice its words.
    """
    spark = docs.sparkSession
    ship_package(spark)
    sized = stored(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
                               .cast("bigint").alias("size")), "sizes")
    totals = with_global_rank(sized.groupBy("source").agg(F.sum("size").alias("size")), [F.asc_nulls_last("source")])
    turn = F.get(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("rank") - 1) % len(weights)).cast("int"))
    totals = stored(totals.withColumn("weight", F.when(F.col("size") > 0, turn).otherwise(0.0)), "sources")
    target = share_out_rows(totals, float(totals.agg(F.sum("size")).first()[0] or 0), most)
    sources = stored(target.select(F.col("rank").cast("int").alias("position"), F.col("source").alias("name"),
                                   F.col("size").alias("source_size"), "target"), "targets")
    placed = (sized.join(sources.select("position", "name"), F.col("source").eqNullSafe(F.col("name")))
              .select("doc_id", "position", "size", F.pmod(F.xxhash64("doc_id"), F.lit(slots)).alias("slot")))

    counts = stored(placed.groupBy("position", "size", "slot").agg(F.count(F.lit(1)).alias("in_slot")), "size-counts")
    classes = counts.groupBy("position", "size").agg(F.sum("in_slot").alias("n"))
    rates = newton_rates(sources.filter("source_size > 0").withColumn("words", F.col("source_size")))
    rounded = (classes.join(rates.select("position", "rate"), "position", "left").fillna(1.0, "rate")
               .groupBy("position").applyInPandas(_copies, "position int, size bigint, n bigint, copies bigint"))
    # Of the copies that are left after an equal number for all, each slot gets its share, then each document one or none.
    upto = F.sum("in_slot").over(Window.partitionBy("position", "size").orderBy("slot"))
    extra = F.col("copies") % F.col("n")
    dealt = (counts.join(rounded, ["position", "size"]).withColumn("upto", upto).select(
        "position", "size", "slot", F.floor(F.col("copies") / F.col("n")).alias("each"),
        (F.floor(extra * F.col("upto") / F.col("n")) - F.floor(extra * (F.col("upto") - F.col("in_slot")) / F.col("n")))
        .alias("extra")))
    turn = F.row_number().over(Window.partitionBy("position", "size", "slot").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id"))
    return (placed.withColumn("turn", turn).join(dealt, ["position", "size", "slot"])
            .withColumn("copies", F.col("each") + (F.col("turn") <= F.col("extra")).cast("bigint"))
            .join(sources, "position").select("doc_id", "size", "source_size", "target", "copies"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that the mix takes from each document."""
    mix = mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def take_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` with each row repeated as often as the mix takes it.

    Rows that share a doc_id, or have none, are each taken their mean number of times, rounded.
    """
    copies = (mix_sources(docs).groupBy(F.col("doc_id").alias("_mixed")).agg(F.round(F.avg("copies")).cast("int").alias("_copies"))
              .filter("_copies > 0"))
    return (docs.join(copies, F.col("doc_id").eqNullSafe(F.col("_mixed")))
            .withColumn("_copies", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*docs.columns))
