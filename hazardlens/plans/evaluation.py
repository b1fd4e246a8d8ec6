"""Outbreak labels and the evaluation job.

Until a trained model is supplied, the evaluation jobs score county-months
with the malaria climate-suitability rule, so the whole evaluation chain -
metrics, ROC, threshold tuning on validation months and the summary against
an all-zero baseline - runs on observed data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlens.operators import evaluate, labels, series as series_ops
from hazardlens.operators.risk import suitability
from hazardlens.plans import series
from hazardlens.session import checkpoint_root
from hazardlens.sources.tables import write_dataset

TARGET_F1 = 0.85


def outbreak_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each county-month labelled an outbreak when malaria cases exceed the training median."""
    filled = series.fill_forward_backward(spark, data_dir)
    split = series_ops.chronological_split(filled)
    return labels.outbreak_labels(split, "malaria_cases").select("location_key", "date", "split",
                                                                 "malaria_cases", "label")


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.class_balance(outbreak_labels(spark, data_dir))


def scored_months(filled: DataFrame) -> DataFrame:
    """Rule-based outbreak probability (malaria suitability) of labelled county-months."""
    split = series_ops.chronological_split(filled)
    labelled = labels.outbreak_labels(split, "malaria_cases")
    t, h, p, w = (F.col(c) for c in ["temperature", "humidity", "precipitation", "wind_speed"])
    prob = suitability("malaria", t, h, p, w)
    return labelled.select("location_key", "date", "split", "label", prob.alias("probability"),
                           F.coalesce((prob >= 0.5).cast("int"), F.lit(0)).alias("prediction"))


def scored_test_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_months(series.fill_forward_backward(spark, data_dir))


def _scored(spark, data_dir):
    """Scored county-months, checkpointed once: the metric jobs below each read them several times."""
    checkpoint_root(spark)
    return scored_test_months(spark, data_dir).checkpoint(eager=True)


def _test(spark, data_dir):
    return _scored(spark, data_dir).filter(F.col("split") == "test")


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.classification_metrics(_test(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.confusion_matrix(_test(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.roc_curve(_test(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.roc_auc(_test(spark, data_dir))


def error_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.error_distribution(_test(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """F1 at twenty thresholds on validation months; the best threshold is tuned there, not on test."""
    val = _scored(spark, data_dir).filter(F.col("split") == "validation")
    return evaluate.threshold_sweep(val)


def evaluation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test metrics of the tuned rule against an all-zero baseline, and the F1 target check."""
    scored = _scored(spark, data_dir)
    best = evaluate.threshold_sweep(scored.filter(F.col("split") == "validation")).filter("best") \
        .select("threshold").scalar()
    test = scored.filter(F.col("split") == "test")
    model = evaluate.summary_row(test, "model", F.coalesce(F.col("probability") >= best, F.lit(False)),
                                 F.col("probability"), TARGET_F1)
    baseline = evaluate.summary_row(test, "baseline", F.lit(0), F.lit(0.5), TARGET_F1)
    return model.unionByName(baseline)


def write_evaluation_report(spark: SparkSession, data_dir: str, path: str) -> None:
    """Write the evaluation summary table, replacing the previous report."""
    write_dataset(evaluation_summary(spark, data_dir).coalesce(1), path)


def highest_risk_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.highest_risk_rows(scored_test_months(spark, data_dir)).select("location_key", "date",
                                                                                  "probability")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    train = outbreak_labels(spark, data_dir).filter(F.col("split") == "train")
    return labels.stratified_folds(train, ["location_key", "date"]).select("location_key", "date", "label",
                                                                           "fold")


def select_by_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    lagged = series.add_lag_features(spark, data_dir)
    candidates = [c for c in lagged.columns if c not in ("location_key", "date", "malaria_cases")]
    return labels.select_by_correlation(lagged, "malaria_cases", candidates, 0.7)
