"""Metrics, ROC analysis, threshold sweep, folds and global ordering on small made-up scores."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from hazardlens.operators import evaluate, labels
from hazardlens.operators.ordering import with_global_rank, with_running_sums


def _scored(spark, tp, fp, fn, tn):
    rows = [(1, 1)] * tp + [(0, 1)] * fp + [(1, 0)] * fn + [(0, 0)] * tn
    return spark.createDataFrame(rows, "label int, prediction int")


def test_metrics_from_published_counts(spark):
    m = evaluate.classification_metrics(_scored(spark, 9, 5, 22, 33)).first()
    assert m.n == 69
    assert m.accuracy == pytest.approx(0.6087, abs=1e-4)
    assert m.precision == pytest.approx(0.6429, abs=1e-4)
    assert m.recall == pytest.approx(0.2903, abs=1e-4)
    assert m.f1 == pytest.approx(0.4000, abs=1e-4)
    assert m.mae == pytest.approx(0.3913, abs=1e-4)
    assert m.rmse == pytest.approx(0.6255, abs=1e-4)


def test_metrics_on_empty_input(spark):
    m = evaluate.classification_metrics(_scored(spark, 0, 0, 0, 0)).first()
    assert (m.n, m.accuracy, m.f1, m.mae) == (0, 0.0, 0.0, 0.0)


def test_confusion_matrix_keeps_empty_cells(spark):
    got = {(r.label, r.prediction): r.n for r in evaluate.confusion_matrix(_scored(spark, 2, 0, 1, 0)).collect()}
    assert got == {(0, 0): 0, (0, 1): 0, (1, 0): 1, (1, 1): 2}


def _random_scores(spark, n=300, seed=7):
    rnd = random.Random(seed)
    rows = [(rnd.randint(0, 1), round(rnd.random(), 2)) for _ in range(n)]  # rounding makes ties
    return rows, spark.createDataFrame(rows, "label int, probability double").repartition(5)


def test_auc_matches_pair_count(spark):
    rows, df = _random_scores(spark)
    pos = [p for lab, p in rows if lab == 1]
    neg = [p for lab, p in rows if lab == 0]
    wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a, b in itertools.product(pos, neg))
    assert evaluate.roc_auc(df).first().auc == pytest.approx(wins / (len(pos) * len(neg)))


def test_auc_is_null_for_one_class(spark):
    df = spark.createDataFrame([(1, 0.2), (1, 0.9)], "label int, probability double")
    assert evaluate.roc_auc(df).first().auc is None


def test_roc_curve_rates(spark):
    rows, df = _random_scores(spark)
    pos = sum(1 for lab, _ in rows if lab == 1)
    neg = len(rows) - pos
    for r in evaluate.roc_curve(df).collect():
        assert r.tpr == pytest.approx(sum(1 for lab, p in rows if lab == 1 and p >= r.threshold) / pos)
        assert r.fpr == pytest.approx(sum(1 for lab, p in rows if lab == 0 and p >= r.threshold) / neg)


def test_threshold_sweep_marks_lowest_best(spark):
    df = spark.createDataFrame([(1, 0.95), (0, 0.05)], "label int, probability double")
    got = evaluate.threshold_sweep(df).orderBy("i").collect()
    assert len(got) == 20 and sum(r.best for r in got) == 1
    assert got[0].best and got[0].threshold == pytest.approx(0.1)
    assert got[19].threshold == pytest.approx(0.9)


def test_global_rank_and_running_sums(spark):
    df = spark.range(0, 1000).select(F.col("id"), (F.col("id") % 7).alias("g")).repartition(9)
    ranked = with_global_rank(df, [F.col("g").desc(), F.col("id").asc()]).collect()
    expected = sorted(range(1000), key=lambda i: (-(i % 7), i))
    assert [r.id for r in sorted(ranked, key=lambda r: r["rank"])] == expected
    sums = with_running_sums(df.select("id", F.lit(1).alias("one")), [F.col("id")], ["one"]).collect()
    assert all(r.cum_one == r.id + 1 for r in sums)


def test_stratified_folds_balance_and_determinism(spark):
    rows = [(f"c{i % 13}", i, 1 if i % 3 == 0 else 0) for i in range(401)]
    df = spark.createDataFrame(rows, "location_key string, t int, label int")
    a = labels.stratified_folds(df.repartition(3), ["location_key", "t"])
    b = labels.stratified_folds(df.coalesce(1), ["location_key", "t"])
    assert sorted(a.collect()) == sorted(b.collect())
    for lab in (0, 1):
        sizes = [r["count"] for r in a.filter(F.col("label") == lab).groupBy("fold").count().collect()]
        assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1


def test_outbreak_labels_use_training_median(spark):
    rows = [("a", i, "train" if i < 6 else "test", float(v)) for i, v in enumerate([1, 2, 3, 4, 5, 6, 100, 0])]
    df = spark.createDataFrame(rows, "location_key string, t int, split string, malaria_cases double")
    got = [r.label for r in labels.outbreak_labels(df, "malaria_cases").orderBy("t").collect()]
    assert got == [0, 0, 0, 1, 1, 1, 1, 0]
