"""Model building blocks: logistic optimum, network gradients, SMOTE rows, exact neighbours."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from hazardlens.operators import ml
from hazardlens.plans import models


def test_logistic_matches_newton_solution(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(120, 2)) * [3.0, 10.0] + [25.0, 60.0]
    y = (x[:, 0] + rng.normal(size=120) * 2 > 25).astype(int)
    df = spark.createDataFrame([(i, float(a), float(b), int(c)) for i, ((a, b), c) in enumerate(zip(x, y))],
                               "id long, t double, h double, label int")
    got = ml.logistic_baseline(df, ["t", "h"]).orderBy("id").toPandas()["probability"].to_numpy()
    # Newton's method on 0.5 |w|^2 (intercept free) plus the summed log loss.
    X = np.hstack([np.ones((len(x), 1)), x])
    w = np.zeros(3)
    penalty = np.diag([0.0, 1.0, 1.0])
    for _ in range(100):
        p = 1 / (1 + np.exp(-X @ w))
        grad = X.T @ (p - y) + penalty @ w
        hess = X.T @ (X * (p * (1 - p))[:, None]) + penalty
        w -= np.linalg.solve(hess, grad)
    np.testing.assert_allclose(got, 1 / (1 + np.exp(-X @ w)), atol=1e-5)


def test_mlp_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    params = ml.MLPParams([5, 4, 3, 1], seed=1)
    x, y = rng.normal(size=(7, 5)), rng.normal(size=7)
    loss, grads = ml.mlp_gradients(params.unpack(), x, y)
    flat_grad = np.concatenate([g.ravel() for g in grads])
    eps = 1e-6
    for i in rng.choice(params.flat.size, 12, replace=False):
        up, dn = params.flat.copy(), params.flat.copy()
        up[i] += eps
        dn[i] -= eps
        numeric = (ml.mlp_gradients(params.unpack(up), x, y)[0] - ml.mlp_gradients(params.unpack(dn), x, y)[0]) / (2 * eps)
        assert flat_grad[i] == pytest.approx(numeric, rel=1e-4, abs=1e-7)


def test_nearest_neighbours_exact(spark):
    rng = np.random.default_rng(2)
    pts = rng.normal(size=(90, 5)).round(1)
    df = spark.createDataFrame([(i, [float(v) for v in p]) for i, p in enumerate(pts)], "id long, v array<double>")
    got = ml.nearest_neighbours(df, "id", "v", k=3).toPandas()
    for i in range(len(pts)):
        d = np.sqrt(((pts - pts[i]) ** 2).sum(axis=1))
        d[i] = np.inf
        order = sorted(range(len(pts)), key=lambda j: (d[j], j))[:3]
        mine = got[got["id"] == i].sort_values("nb_rank")["nb_id"].tolist()
        assert mine == order


def test_smote_parity_segments_and_determinism(spark):
    rng = np.random.default_rng(3)
    rows = [(f"r{i}", int(i < 12), [float(v) for v in rng.normal(size=3)]) for i in range(50)]
    df = spark.createDataFrame(rows, "row_id string, label int, features array<double>")
    out = ml.smote(df, "row_id", "features", "label", k=3, seed=42)
    counts = {(r.label, r.synthetic): r["count"] for r in out.groupBy("label", "synthetic").count().collect()}
    assert counts[(1, False)] + counts[(1, True)] == counts[(0, False)] == 38
    minority = np.array([r[2] for r in rows if r[1] == 1])
    for r in out.filter("synthetic").collect():
        s = np.array(r.features)
        ok = False
        for a in minority:
            for b in minority:
                dv = b - a
                if np.allclose(dv, 0):
                    continue
                u = np.dot(s - a, dv) / np.dot(dv, dv)
                if -1e-9 <= u <= 1 + 1e-9 and np.allclose(a + u * dv, s, atol=1e-9):
                    ok = True
                    break
            if ok:
                break
        assert ok
    again = ml.smote(df.repartition(4), "row_id", "features", "label", k=3, seed=42)
    def key(rws):
        return sorted((r.label, r.synthetic, tuple(round(v, 12) for v in r.features)) for r in rws)

    assert key(out.collect()) == key(again.collect())
    assert out.filter(F.col("label") == 0).filter("synthetic").count() == 0


def test_grid_search_picks_best_mean_f1(spark):
    rng = np.random.default_rng(9)
    rows = []
    for i in range(120):
        x = rng.normal(size=3)
        rows.append((f"r{i}", int(x[0] + 0.3 * rng.normal() > 0.6), [float(v) for v in x]))
    df = spark.createDataFrame(rows, "row_id string, label int, features array<double>")
    grid = ml.boosted_tree_grid(depths=(1, 3), trees=(3,), rates=(0.1,), row_samples=(1.0,), column_samples=("all",))
    assert len(ml.boosted_tree_grid()) == 162
    table, model = ml.grid_search(df, "row_id", "features", "label", grid, folds=3)
    got = table.orderBy("setting").collect()
    assert len(got) == 2 and sum(r.best for r in got) == 1
    best = max(got, key=lambda r: (r.mean_f1, -r.setting))
    assert best.best and len(best.fold_f1) == 3
    assert model.getMaxDepth() == best.depth


def test_rolled_forecast_feeds_predictions_back(spark):
    params = ml.MLPParams([4, 3, 1], seed=3)
    model = {"sizes": params.sizes, "weights": np.asarray(params.flat).tolist(), "x_mean": [0.0] * 4, "x_std": [1.0] * 4,
             "y_mean": 0.0, "y_std": 10.0}
    df = spark.createDataFrame([([1.0, 2.0, 3.0, 4.0], [[1.0], [1.0]])], "x array<double>, future array<array<double>>")
    free = ml.mlp_roll(df, model, -1e9, 1e9).first()["values"]
    clipped = ml.mlp_roll(df, model, free[0] + 1, free[0] + 2).first()["values"]
    by_hand = ml.mlp_predict(spark.createDataFrame([([3.0, 4.0, 1.0, free[0]],)], "x array<double>"), model).first()
    assert abs(free[1] - by_hand["prediction"]) < 1e-9
    assert clipped[0] == free[0] + 1


def test_baseline_drops_months_without_cases(spark, odd_dir, monkeypatch):
    rows = [("a", f"2020-{m:02d}-28", float(m), 1.0, 1.0, 1.0, float(m)) for m in range(1, 11)]
    rows += [("b", f"2020-{m:02d}-28", float(m), 1.0, 1.0, 1.0, None) for m in range(1, 11)]
    filled = spark.createDataFrame(rows, "location_key string, date string, " + ", ".join(
        f"{c} double" for c in [*models.CLIMATE, models.TARGET])).withColumn("date", F.to_date("date"))
    monkeypatch.setattr(models, "_filled", lambda spark, data_dir: filled)
    assert {r["location_key"] for r in models.logistic_baseline(spark, odd_dir).collect()} == {"a"}


def test_saved_bundle_gives_the_trained_probabilities(spark, small_dir, scratch_dir, monkeypatch):
    monkeypatch.setattr(models, "CLASSIFIER", {"trees": 4, "depth": 2, "rate": 0.1, "seed": 42})
    fitted = []
    fit = models._fit_classifier
    monkeypatch.setattr(models, "_fit_classifier", lambda rows, tuned: fitted.append((fit(rows, tuned), rows)) or fitted[0][0])
    summary = models.train_outbreak_model(spark, small_dir, scratch_dir).first()
    model, rows = fitted[0]
    assert set(models.DISASTERS) <= set(models.load_bundle(spark, scratch_dir)[1]["features"])
    assert summary["n_features"] == len(rows.first()["features"])
    trained = {(r["location_key"], r["date"]): r["probability"] for r in ml.outbreak_probability(model, rows).collect()}
    again = {(r["location_key"], r["date"]): r["probability"]
             for r in models.predict_outbreaks(spark, small_dir, scratch_dir).collect()}
    assert trained.keys() == again.keys() and trained
    assert all(abs(trained[k] - again[k]) < 1e-9 for k in trained)


def test_fitting_trees_makes_the_rows_once(spark):
    made = spark.sparkContext.accumulator(0)

    @F.udf("int")
    def counted(label):
        made.add(1)
        return label

    rows = spark.createDataFrame([([float(k), float(k % 7)], int(k % 7 > 3)) for k in range(60)],
                                 "features array<double>, label int")
    ml.fit_boosted_trees(rows.withColumn("label", counted("label")), trees=3, depth=2)
    assert made.value == 60


def test_tuned_classifier_is_the_start_of_one_fit(spark, monkeypatch):
    rng = np.random.default_rng(6)
    rows = [(f"c{k % 4}", dt.date(2020, 1, 1) + dt.timedelta(days=k), "validation" if k % 5 == 0 else "train",
             int(x[0] + 0.5 * x[1] > 0.4), x.tolist()) for k, x in enumerate(rng.normal(size=(200, 3)))]
    stacked = spark.createDataFrame(rows, "location_key string, date date, split string, label int, features array<double>")
    fits, fit = [], ml.fit_boosted_trees
    monkeypatch.setattr(models, "CLASSIFIER", {"trees": 6, "depth": 2, "rate": 0.1, "seed": 42})
    monkeypatch.setattr(ml, "fit_boosted_trees", lambda *args, **settings: fits.append((args, settings)) or fit(*args, **settings))
    monkeypatch.setattr(ml, "best_tree_count", lambda model, later: 2)
    tuned = models._fit_classifier(stacked, tuned=True)
    (args, settings), = fits
    shorter = fit(*args, **{**settings, "trees": 2})
    assert tuned.getNumTrees == 2 and list(tuned.treeWeights) == list(shorter.treeWeights)
    got, wanted = [[r["probability"] for r in ml.outbreak_probability(m, stacked).orderBy("date").collect()]
                   for m in (tuned, shorter)]
    assert np.allclose(got, wanted, atol=1e-9)


def test_training_for_a_forecast_reads_the_raw_tables_once(spark, small_dir, monkeypatch):
    read, given = [], []
    filled = models._filled
    monkeypatch.setattr(models, "_filled", lambda *args: read.append(filled(*args)) or read[-1])
    monkeypatch.setattr(models, "path_exists", lambda spark, path: False)
    monkeypatch.setattr(models, "load_bundle", lambda spark, path: (None, {"network": None}))
    monkeypatch.setattr(ml, "mlp_roll", lambda rows, *_: rows.selectExpr("location_key", "dates", "array(0D) AS values"))
    monkeypatch.setattr(models, "train_outbreak_model",
                        lambda spark, data_dir, path, filled: given.append(filled) or spark.range(1))
    models.recursive_forecast(spark, small_dir)
    assert len(read) == 1 and given == read


def test_neighbours_are_exact_over_many_blocks(spark):
    rng = np.random.default_rng(5)
    points = np.concatenate([rng.normal(c, 1, (40, 3)) for c in (0, 30, 60)] + [np.zeros((30, 3))])
    table = spark.createDataFrame([(k, p.tolist()) for k, p in enumerate(points)], "id long, x array<double>")
    found = ml.nearest_neighbours(table, "id", "x", 3, wanted=table.filter("id % 2 = 0"), block_rows=8).collect()
    got = {(r.id, r.nb_rank): r.nb_id for r in found}
    for k in range(0, len(points), 2):
        away = np.sqrt(((points - points[k]) ** 2).sum(axis=1))
        order = [j for j in np.lexsort([np.arange(len(points)), away]) if j != k][:3]
        assert [got.pop((k, rank)) for rank in (1, 2, 3)] == order
    assert not got


def test_network_learns_a_sum(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(600, 3))
    table = spark.createDataFrame([(k, r.tolist(), float(r[0] + r[1])) for k, r in enumerate(x)],
                                  "id long, x array<double>, y double").repartition(2)
    model = ml.train_mlp(table, hidden=(16,), max_epochs=60)
    rows = ml.mlp_predict(table, model).collect()
    assert np.mean([(r.prediction - r.y) ** 2 for r in rows]) < 0.1
    # The weights do not depend on how rows are dealt.
    few, many = [ml.train_mlp(table.repartition(n), hidden=(16,), max_epochs=15) for n in (1, 8)]
    assert np.allclose(few["weights"], many["weights"], atol=1e-6)


def test_minimise_finds_the_lowest_point():
    def evaluate(p):
        return (1 - p[0]) ** 2 + 100 * (p[1] - p[0] ** 2) ** 2, np.array(
            [-2 * (1 - p[0]) - 400 * p[0] * (p[1] - p[0] ** 2), 200 * (p[1] - p[0] ** 2)])

    *_, (point, seen) = ml.minimise(evaluate, np.array([-1.2, 1.0]), 100)
    assert np.allclose(point, 1.0, atol=1e-4) and seen[0] < 1e-8


def test_verified_forecasts_know_only_the_months_before(spark, odd_dir, monkeypatch):
    months = [dt.date(2018 + m // 12, m % 12 + 1, 28) for m in range(43)]
    values = np.random.default_rng(4).uniform(0, 10, size=(43, 5))
    filled = spark.createDataFrame([("a", d, *map(float, v)) for d, v in zip(months, values)],
                                   "location_key string, date date, " + ", ".join(f"{c} double" for c in [*models.CLIMATE, models.TARGET]))
    params = ml.MLPParams([60, 4, 1], seed=5)
    network = {"sizes": params.sizes, "weights": params.flat.tolist(), "x_mean": [0.0] * 60, "x_std": [10.0] * 60,
               "y_mean": 5.0, "y_std": 3.0}
    monkeypatch.setattr(models, "_filled", lambda spark, data_dir: filled)
    monkeypatch.setattr(ml, "train_mlp", lambda windows: network)
    found = {(r.origin, r.step): r for r in models.verify_case_forecasts(spark, odd_dir).collect()}
    split = {r.date: r.split for r in models.series_ops.chronological_split(filled).collect()}
    train = [v[4] for d, v in zip(months, values) if split[d] == "train" and d >= months[3]]
    lo, hi = min(train), max(train)
    first = max(k for k, d in enumerate(months) if split[d] == "validation")
    for k in range(first, 42):
        window = values[k - 11:k + 1].copy()
        for step in range(1, min(12, 42 - k) + 1):
            guess = ml.mlp_forward(params.unpack(), window.reshape(1, -1) / 10)[-1][0, 0] * 3 + 5
            guess = min(max(guess, lo), hi)
            window = np.vstack([window[1:], [*values[k - 12 + step, :4], guess]])
            r, half = found.pop((months[k], step)), 1.96 * 0.02 * step ** 0.5 * (hi - lo)
            assert abs(r.forecast - guess) < 1e-9 and r.date == months[k + step] and r.actual == values[k + step, 4]
            assert abs(r.lower - max(guess - half, lo)) < 1e-9 and abs(r.upper - min(guess + half, hi)) < 1e-9
            assert r.inside == (r.lower <= r.actual <= r.upper)
    assert not found


def test_elimination_keeps_the_deciding_feature(spark):
    rng = np.random.default_rng(2)
    rows = [(*map(float, r), float(r[1] > 0)) for r in rng.normal(size=(200, 3))]
    found = ml.select_by_rfe(spark.createDataFrame(rows, "a double, b double, c double, y double"), "y", ["a", "b", "c"],
                             keep=1, trees=2).collect()
    assert [r.feature for r in found if r.kept] == ["b"] and sorted(r.step_removed or 0 for r in found) == [0, 1, 2]
