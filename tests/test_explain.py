"""TreeSHAP against brute-force Shapley values on small hand-built trees."""

import itertools
import math

import numpy as np
import pytest

from hazardlens.operators import explain
from hazardlens.operators.explain import expected_value, global_importance, margin_shap, tree_shap


def _tree():
    # A depth-3 tree over 3 features that splits on feature 0 twice along one path.
    feature = np.array([0, 1, 0, -1, -1, 2, -1, -1, -1])
    threshold = np.array([0.5, 0.3, 0.2, 0, 0, 0.7, 0, 0, 0])
    left = np.array([1, 2, 3, -1, -1, 7, -1, -1, -1])
    right = np.array([5, 6, 4, -1, -1, 8, -1, -1, -1])
    value = np.array([0, 0, 0, 1.0, -2.0, 0, 3.0, 0.5, -1.5])
    cover = np.array([100, 60, 35, 20, 15, 40, 25, 30, 10], dtype=float)
    return {"feature": feature, "threshold": threshold, "left": left, "right": right, "value": value,
            "cover": cover, "weight": 1.0}


def _cond_expectation(tree, x, subset, node=0):
    if tree["left"][node] < 0:
        return tree["value"][node]
    f = tree["feature"][node]
    lc, rc = tree["left"][node], tree["right"][node]
    if f in subset:
        child = lc if x[f] <= tree["threshold"][node] else rc
        return _cond_expectation(tree, x, subset, child)
    c = tree["cover"]
    return (c[lc] * _cond_expectation(tree, x, subset, lc) + c[rc] * _cond_expectation(tree, x, subset, rc)) / c[node]


def _brute(tree, x, n):
    phi = np.zeros(n)
    for i in range(n):
        others = [j for j in range(n) if j != i]
        for size in range(n):
            for s in itertools.combinations(others, size):
                w = math.factorial(size) * math.factorial(n - size - 1) / math.factorial(n)
                phi[i] += w * (_cond_expectation(tree, x, set(s) | {i}) - _cond_expectation(tree, x, set(s)))
    return phi


@pytest.mark.parametrize("seed", [0, 1, 2])
def test_tree_shap_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    x = rng.random((12, 3))
    tree = _tree()
    got = tree_shap(tree, x)
    for r in range(len(x)):
        np.testing.assert_allclose(got[r], _brute(tree, x[r], 3), atol=1e-12)


def test_values_add_up_to_margin():
    rng = np.random.default_rng(5)
    x = rng.random((20, 3))
    t1, t2 = _tree(), dict(_tree(), weight=0.1)
    phi, base = margin_shap([t1, t2], x)
    assert base == pytest.approx(1.1 * expected_value(t1))
    for r in range(len(x)):
        margin = sum(t["weight"] * _cond_expectation(t, x[r], {0, 1, 2}) for t in (t1, t2))
        assert phi[r].sum() + base == pytest.approx(margin)


def test_spark_shap_adds_up_to_mllib_margin(spark):
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.functions import array_to_vector, vector_to_array
    from pyspark.sql import functions as F

    from hazardlens.operators.explain import shap_values

    rng = np.random.default_rng(11)
    rows = [(i, [float(v) for v in rng.random(4)]) for i in range(200)]
    df = spark.createDataFrame(rows, "id long, features array<double>")
    df = df.withColumn("label", (F.col("features")[0] + F.col("features")[2] > 1.0).cast("double"))
    model = GBTClassifier(maxIter=8, maxDepth=3, seed=42).fit(df.withColumn("features", array_to_vector("features")))
    shap = shap_values(df, model, "features", ["id"]).toPandas().set_index("id")
    raw = model.transform(df.withColumn("features", array_to_vector("features"))) \
        .select("id", vector_to_array("rawPrediction")[1].alias("m")).toPandas().set_index("id")
    np.testing.assert_allclose(shap["margin"].loc[raw.index], raw["m"], atol=1e-9)
    sums = shap["shap"].apply(lambda a: float(np.sum(a))) + shap["base"]
    np.testing.assert_allclose(sums.loc[raw.index], raw["m"], atol=1e-9)


def test_local_surrogates_name_the_deciding_feature(spark, monkeypatch):
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.functions import array_to_vector, vector_to_array
    from pyspark.sql import functions as F

    from hazardlens.operators.explain import local_explanations, margins, tree_tables

    rng = np.random.default_rng(7)
    # The last feature is constant, so three of its quartile bins are empty.
    rows = [(f"r{i}", [float(v) for v in rng.random(3)] + [1.0]) for i in range(300)]
    df = spark.createDataFrame(rows, "id string, features array<double>")
    vectors = df.withColumn("label", (F.col("features")[1] > 0.5).cast("double")).withColumn(
        "features", array_to_vector("features"))
    model = GBTClassifier(maxIter=5, maxDepth=2, seed=42).fit(vectors)
    raw = model.transform(vectors).select(vector_to_array("rawPrediction")[1].alias("m")).toPandas()["m"]
    np.testing.assert_allclose(margins(tree_tables(model), np.array([r[1] for r in rows])), raw, atol=1e-9)
    names = ["a", "decides", "c", "constant"]
    some = df.filter(F.col("features")[1] > 0.8).limit(5).orderBy("id").checkpoint()
    out = local_explanations(some, df, model, "features", "id", names)
    first = out.filter("rank = 1").collect()
    assert len(first) == 5 and all(r["feature"] == "decides" and r["weight"] > 0.05 for r in first)
    assert sorted(out.collect()) == sorted(local_explanations(some, df, model, "features", "id", names).collect())
    assert out.filter("feature = 'constant'").agg(F.max(F.abs("weight"))).first()[0] < 1e-9
    # Rows from one partition are explained by several tasks, with the same result.
    monkeypatch.setattr(explain, "ROWS_PER_TASK", 2)
    spread = local_explanations(some.coalesce(1), df, model, "features", "id", names)
    assert spread.select(F.spark_partition_id()).distinct().count() > 1
    assert sorted(spread.collect()) == sorted(out.collect())


def test_global_importance_ranks_mean_absolute_values(spark):
    table = spark.createDataFrame([([1.0, -3.0, 2.0],), ([-1.0, 1.0, 2.0],)], "shap array<double>")
    found = {r.feature: (r.mean_abs_shap, r["rank"]) for r in global_importance(table, ["a", "c", "b"]).collect()}
    assert found == {"b": (2.0, 1), "c": (2.0, 2), "a": (1.0, 3)}
