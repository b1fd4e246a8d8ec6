"""Classification metrics, ROC analysis and threshold tuning as single aggregations.

Rates along the ROC curve need a global order of scores; rows are first
grouped by distinct score (partial aggregation), and the running counts use
the partition-offset technique of ``operators.ordering``, never a window over
all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazardlens.operators.ordering import with_running_sums


def _div(num: Column, den: Column) -> Column:
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den)


def confusion_counts(label: Column, pred: Column) -> list[Column]:
    return [F.count_if((label == 1) & (pred == 1)).alias("tp"), F.count_if((label == 0) & (pred == 1)).alias("fp"),
            F.count_if((label == 1) & (pred == 0)).alias("fn"), F.count_if((label == 0) & (pred == 0)).alias("tn")]


def metrics_from_counts(tp: Column, fp: Column, fn: Column, tn: Column) -> dict[str, Column]:
    n = tp + fp + fn + tn
    return {
        "accuracy": _div(tp + tn, n),
        "precision": _div(tp, tp + fp),
        "recall": _div(tp, tp + fn),
        "f1": _div(2 * tp, 2 * tp + fp + fn),
    }


def classification_metrics(df: DataFrame, label: str = "label", pred: str = "prediction") -> DataFrame:
    """n, accuracy, precision, recall, F1 (0 on a zero denominator), MAE and RMSE of hard labels."""
    lab, prd = F.col(label), F.col(pred)
    err = (lab - prd).cast("double")
    agg = df.agg(*confusion_counts(lab, prd), F.count(F.lit(1)).alias("n"),
                 F.coalesce(F.avg(F.abs(err)), F.lit(0.0)).alias("mae"),
                 F.coalesce(F.sqrt(F.avg(err * err)), F.lit(0.0)).alias("rmse"))
    m = metrics_from_counts(*(F.col(c) for c in ["tp", "fp", "fn", "tn"]))
    return agg.select("n", *[v.alias(k) for k, v in m.items()], "mae", "rmse")


def confusion_matrix(df: DataFrame, label: str = "label", pred: str = "prediction") -> DataFrame:
    """Four rows (label, prediction, n) including empty cells."""
    lab, prd = F.col(label), F.col(pred)
    cells = [(a, b) for a in (0, 1) for b in (0, 1)]
    agg = df.agg(*[F.count_if((lab == a) & (prd == b)).alias(f"c{a}{b}") for a, b in cells])
    return agg.select(F.inline(F.array(*[
        F.struct(F.lit(a).alias("label"), F.lit(b).alias("prediction"), F.col(f"c{a}{b}").alias("n"))
        for a, b in cells])))


def error_distribution(df: DataFrame, label: str = "label", pred: str = "prediction") -> DataFrame:
    return (df.groupBy((F.col(label) - F.col(pred)).cast("int").alias("error"))
            .agg(F.count(F.lit(1)).alias("n")))


def _score_counts(df: DataFrame, label: str, prob: str) -> DataFrame:
    return (df.filter(F.col(prob).isNotNull())
            .groupBy(F.col(prob).alias("threshold"))
            .agg(F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")))


def roc_curve(df: DataFrame, label: str = "label", prob: str = "probability") -> DataFrame:
    """(threshold, fpr, tpr) at every distinct score; rates are NULL when a class is absent."""
    counts = _score_counts(df, label, prob)
    totals = counts.agg(F.struct(F.sum("pos").alias("p"), F.sum("neg").alias("n"))).scalar()
    cum = with_running_sums(counts, [F.col("threshold").desc()], ["pos", "neg"])
    return cum.select("threshold",
                      F.when(totals["n"] > 0, F.col("cum_neg") / totals["n"]).alias("fpr"),
                      F.when(totals["p"] > 0, F.col("cum_pos") / totals["p"]).alias("tpr"))


def roc_auc(df: DataFrame, label: str = "label", prob: str = "probability") -> DataFrame:
    """Share of (positive, negative) pairs ordered correctly, ties counting one half."""
    counts = _score_counts(df, label, prob)
    cum = with_running_sums(counts, [F.col("threshold").desc()], ["neg"])
    totals = counts.agg(F.struct(F.sum("pos").alias("p"), F.sum("neg").alias("n"))).scalar()
    below = totals["n"] - F.col("cum_neg")
    return cum.agg(F.sum(F.col("pos").cast("double") * below + 0.5 * F.col("pos") * F.col("neg")).alias("_w")).select(
        F.when((totals["p"] > 0) & (totals["n"] > 0), F.col("_w") / (totals["p"].cast("double") * totals["n"])).alias("auc"))


def sweep_thresholds(n: int = 20, lo: float = 0.1, span: float = 0.8) -> list[float]:
    """``lo + i * span / (n - 1)`` for i = 0 .. n - 1 (0.1 to 0.9 in twenty steps by default)."""
    return [lo + i * span / (n - 1) for i in range(n)]


def threshold_sweep(df: DataFrame, label: str = "label", prob: str = "probability",
                    thresholds: list[float] | None = None) -> DataFrame:
    """F1 at each threshold (predict 1 when prob >= t) in one pass; ``best`` marks the lowest best."""
    ts = thresholds or sweep_thresholds()
    lab, p = F.col(label), F.col(prob)
    aggs = []
    for i, t in enumerate(ts):
        hit = F.coalesce(p >= t, F.lit(False))
        aggs += [F.count_if((lab == 1) & hit).alias(f"tp{i}"), F.count_if((lab == 0) & hit).alias(f"fp{i}"),
                 F.count_if((lab == 1) & ~hit).alias(f"fn{i}")]
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(t).alias("threshold"),
                              _div(2 * F.col(f"tp{i}"), 2 * F.col(f"tp{i}") + F.col(f"fp{i}") + F.col(f"fn{i}"))
                              .alias("f1")) for i, t in enumerate(ts)])
    long = wide.select(F.inline(rows))
    best = Window.orderBy(F.col("f1").desc(), F.col("threshold").asc())
    return long.withColumn("best", F.row_number().over(best) == 1).select(
        F.col("i").cast("int").alias("i"), "threshold", "f1", "best")


def summary_row(df: DataFrame, name: str, pred: Column, prob: Column, target_f1: float,
                label: str = "label") -> DataFrame:
    """accuracy, precision, recall, f1, auc and meets_target for one scoring of ``df``."""
    scored = df.select(F.col(label).alias("label"), pred.cast("int").alias("prediction"),
                       prob.cast("double").alias("probability"))
    m = classification_metrics(scored)
    auc = roc_auc(scored).select(F.col("auc")).scalar()
    return m.select(F.lit(name).alias("model"), "accuracy", "precision", "recall", "f1", auc.alias("auc"),
                    (F.col("f1") >= target_f1).alias("meets_target"))


def highest_risk_rows(df: DataFrame, k: int = 1, prob: str = "probability",
                      ties: list[str] | None = None) -> DataFrame:
    """The ``k`` rows with the largest probability (ties by ``ties`` ascending)."""
    ties = ties or ["location_key", "date"]
    return df.filter(F.col(prob).isNotNull()).orderBy(F.col(prob).desc(), *[F.col(c).asc() for c in ties]).limit(k)
