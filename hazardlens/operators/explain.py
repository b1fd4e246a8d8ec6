"""Explanations of the boosted-tree outbreak classifier: TreeSHAP values and local surrogates.

* ``shap_values``: exact path-dependent TreeSHAP (Lundberg et al., 2018) of
  the model's margin.  The trees - a bounded model structure read from the
  model's saved Parquet - are broadcast; each partition evaluates the
  recursion vectorised over its rows with NumPy.  For every row the values
  plus the base value add up to the margin (MLlib's probability is
  ``1 / (1 + exp(-2 margin))``).
* ``local_explanations``: LIME-style surrogates (Ribeiro et al., 2016) for
  many rows at once.  Each explained row draws its perturbations from the
  statistics of the background's quartile bins, scores them with the broadcast
  trees and fits a weighted ridge regression, all within the row's own task.
  Only the explained rows move, to spread them over tasks.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazardlens.session import run_folder, ship_package

#: Rows that one task explains by local surrogates.
ROWS_PER_TASK = 100


# --------------------------------------------------------------------------- tree structure

def tree_tables(model) -> list[dict]:
    """The model's trees as arrays (feature, threshold, left, right, value, cover) plus weights."""
    spark = SparkSession.getActiveSession()
    path = run_folder(spark, "model-structure")
    model.write().overwrite().save(path)
    nodes = (spark.read.parquet(f"{path}/data")
             .select("treeID", "nodeData.id", "nodeData.prediction", "nodeData.impurityStats",
                     "nodeData.leftChild", "nodeData.rightChild", "nodeData.split.featureIndex",
                     "nodeData.split.leftCategoriesOrThreshold").toPandas())
    weights = list(model.treeWeights)
    trees = []
    for tid, grp in nodes.groupby("treeID"):
        grp = grp.sort_values("id")
        n = int(grp["id"].max()) + 1
        feat = np.full(n, -1, dtype=int)
        thr = np.zeros(n)
        left = np.full(n, -1, dtype=int)
        right = np.full(n, -1, dtype=int)
        value = np.zeros(n)
        cover = np.zeros(n)
        for r in grp.itertuples(index=False):
            i = int(r.id)
            value[i] = r.prediction
            cover[i] = float(r.impurityStats[0])
            if r.leftChild >= 0:
                feat[i] = int(r.featureIndex)
                thr[i] = float(r.leftCategoriesOrThreshold[0])
                left[i], right[i] = int(r.leftChild), int(r.rightChild)
        trees.append({"feature": feat, "threshold": thr, "left": left, "right": right, "value": value,
                      "cover": cover, "weight": float(weights[int(tid)])})
    return trees


def expected_value(tree: dict) -> float:
    leaves = tree["left"] < 0
    return float(np.sum(tree["value"][leaves] * tree["cover"][leaves]) / tree["cover"][0])


# --------------------------------------------------------------------------- TreeSHAP, vectorised over rows

def _extend(path, pz, po, pi):
    """path: list of (d, z, o[rows], w[rows]); returns a new extended path."""
    n_rows = po.shape[0] if isinstance(po, np.ndarray) else path[0][3].shape[0]
    depth = len(path)
    new = [(d, z, o, w.copy()) for d, z, o, w in path]
    po_arr = po if isinstance(po, np.ndarray) else np.full(n_rows, float(po))
    new.append((pi, pz, po_arr, np.ones(n_rows) if depth == 0 else np.zeros(n_rows)))
    for i in range(depth - 1, -1, -1):
        d1, z1, o1, w1 = new[i + 1]
        d0, z0, o0, w0 = new[i]
        new[i + 1] = (d1, z1, o1, w1 + po_arr * w0 * (i + 1) / (depth + 1))
        new[i] = (d0, z0, o0, pz * w0 * (depth - i) / (depth + 1))
    return new


def _unwind(path, i):
    depth = len(path) - 1
    _, zi, oi, _ = path[i]
    n = path[depth][3].copy()
    ws = [p[3].copy() for p in path]
    for j in range(depth - 1, -1, -1):
        nonzero = oi != 0
        tmp = ws[j].copy()
        with np.errstate(divide="ignore", invalid="ignore"):
            a = np.where(nonzero, n * (depth + 1) / ((j + 1) * np.where(nonzero, oi, 1.0)), 0.0)
            n_next = np.where(nonzero, tmp - a * zi * (depth - j) / (depth + 1), n)
            b = tmp * (depth + 1) / (zi * (depth - j)) if zi != 0 else np.zeros_like(tmp)
        ws[j] = np.where(nonzero, a, b)
        n = n_next
    out = []
    for j in range(depth):
        src = j if j < i else j + 1
        d, z, o, _ = path[src]
        out.append((d, z, o, ws[j]))
    return out


def _unwound_sum(path, i):
    depth = len(path) - 1
    _, zi, oi, _ = path[i]
    n = path[depth][3].copy()
    total = np.zeros_like(n)
    nonzero = oi != 0
    for j in range(depth - 1, -1, -1):
        with np.errstate(divide="ignore", invalid="ignore"):
            tmp = np.where(nonzero, n / ((j + 1) * np.where(nonzero, oi, 1.0)), 0.0)
            total_nz = total + tmp
            n = np.where(nonzero, path[j][3] - tmp * zi * (depth - j), n)
            zero_part = (path[j][3] / zi) / (depth - j) if zi != 0 else np.zeros_like(total)
        total = np.where(nonzero, total_nz, total + zero_part)
    return total * (depth + 1)


def tree_shap(tree: dict, x: np.ndarray) -> np.ndarray:
    """Exact path-dependent SHAP values of one tree for all rows of ``x``."""
    n_rows, n_feat = x.shape
    phi = np.zeros((n_rows, n_feat))
    feat, thr, left, right = tree["feature"], tree["threshold"], tree["left"], tree["right"]
    value, cover = tree["value"], tree["cover"]

    def recurse(j, path, pz, po, pi):
        path = _extend(path, pz, po, pi)
        if left[j] < 0:
            for i in range(1, len(path)):
                w = _unwound_sum(path, i)
                d, z, o, _ = path[i]
                phi[:, d] += w * (o - z) * value[j]
            return
        go_left = x[:, feat[j]] <= thr[j]
        iz, io = 1.0, np.ones(n_rows)
        k = next((idx for idx in range(1, len(path)) if path[idx][0] == feat[j]), None)
        if k is not None:
            iz, io = path[k][1], path[k][2]
            path = _unwind(path, k)
        for child, hot in ((left[j], go_left), (right[j], ~go_left)):
            recurse(child, path, iz * cover[child] / cover[j], io * hot.astype(float), feat[j])

    recurse(0, [], 1.0, np.ones(n_rows), -1)
    return phi


def margin_shap(trees: list[dict], x: np.ndarray) -> tuple[np.ndarray, float]:
    """SHAP values of the weighted sum of trees (the margin) and the base value."""
    phi = np.zeros_like(x, dtype=float)
    base = 0.0
    for t in trees:
        phi += t["weight"] * tree_shap(t, x)
        base += t["weight"] * expected_value(t)
    return phi, base


def shap_values(df: DataFrame, model, features_col: str, keys: list[str]) -> DataFrame:
    """Per row: keys, ``shap`` (one value per feature), ``base`` and ``margin`` of the model."""
    spark = df.sparkSession
    ship_package(spark)
    trees = tree_tables(model)
    bc = spark.sparkContext.broadcast(trees)
    schema = ", ".join(f"{k} {t}" for k, t in df.select(*keys).dtypes) + \
        ", shap array<double>, base double, margin double"

    def run(batches):
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = np.vstack(pdf[features_col].to_numpy()).astype(float)
            phi, base = margin_shap(bc.value, x)
            out = pdf[keys].copy()
            out["shap"] = list(phi)
            out["base"] = base
            out["margin"] = phi.sum(axis=1) + base
            yield out

    rows = df.select(*keys, F.col(features_col).cast("array<double>").alias(features_col))
    return rows.mapInPandas(run, schema)


def global_importance(shap: DataFrame, feature_names: list[str]) -> DataFrame:
    """Mean absolute SHAP value per feature, ranked (ties by feature name)."""
    names = F.array(*[F.lit(n) for n in feature_names])
    long = shap.select(F.posexplode("shap").alias("i", "v")).groupBy("i").agg(
        F.avg(F.abs("v")).alias("mean_abs_shap"))
    ranked = long.select(F.element_at(names, F.col("i") + 1).alias("feature"), "mean_abs_shap")
    order = Window.orderBy(F.col("mean_abs_shap").desc(), F.col("feature"))
    return ranked.withColumn("rank", F.row_number().over(order).cast("int"))


# --------------------------------------------------------------------------- local surrogates

def margins(trees: list[dict], x: np.ndarray) -> np.ndarray:
    """The model's margin for every row of ``x``."""
    total = np.zeros(len(x))
    for t in trees:
        at = np.zeros(len(x), dtype=int)
        inner = np.flatnonzero(t["left"][at] >= 0)
        while len(inner):
            node = at[inner]
            at[inner] = np.where(x[inner, t["feature"][node]] <= t["threshold"][node], t["left"][node], t["right"][node])
            inner = inner[t["left"][at[inner]] >= 0]
        total += t["weight"] * t["value"][at]
    return total


def quartile_bins(background: DataFrame, features_col: str, n_features: int) -> tuple[np.ndarray, np.ndarray]:
    """Quartile cuts (feature, 3) and the mean, deviation, min and max of each bin (feature, 4 bins, 4).

    A bin without background rows, as ties can leave, holds NaN.
    """
    values = background.select(F.posexplode(F.col(features_col).cast("array<double>")).alias("i", "v"))
    cuts = np.zeros((n_features, 3))
    for r in values.groupBy("i").agg(F.percentile_approx("v", [0.25, 0.5, 0.75], 10000).alias("q")).collect():
        cuts[r["i"]] = r["q"]
    cut = F.element_at(F.array(*[F.array(*map(F.lit, c)) for c in cuts.tolist()]), F.col("i") + 1)
    which = sum((F.col("v") > cut[k]).cast("int") for k in range(3))
    stats = np.full((n_features, 4, 4), np.nan)
    for r in values.groupBy("i", which.alias("b")).agg(F.avg("v"), F.stddev_pop("v"), F.min("v"), F.max("v")).collect():
        stats[r["i"], r["b"]] = r[2:]
    return cuts, stats


def surrogate_weights(x: np.ndarray, trees: list[dict], cuts: np.ndarray, stats: np.ndarray, samples: int,
                      rng: np.random.Generator, ridge: float = 1.0) -> np.ndarray:
    """Weight of "in the same quartile bin as ``x``" per feature in a local linear model of the probability."""
    n = len(x)
    own = (x[:, None] > cuts).sum(axis=1)
    filled = ~np.isnan(stats[:, :, 0])
    features = np.arange(n)
    # The k-th bin that holds background rows, k drawn evenly; a feature without any keeps its value.
    order = np.argsort(~filled, axis=1, kind="stable")
    drawn = order[features, (rng.random((samples, n)) * np.maximum(filled.sum(axis=1), 1)).astype(int)]
    mean, deviation, low, high = np.moveaxis(stats[features, drawn], -1, 0)
    values = np.clip(mean + deviation * rng.standard_normal((samples, n)), low, high)
    values = np.where(np.isnan(values), x, values)
    same = ((drawn == own) | ~filled.any(axis=1)).astype(float)
    values[0], same[0] = x, 1.0
    y = 1 / (1 + np.exp(-2 * margins(trees, values)))
    w = np.exp(-(1 - same).sum(axis=1) / (0.75 ** 2 * n))
    z = (same - np.average(same, axis=0, weights=w)) * np.sqrt(w)[:, None]
    return np.linalg.solve(z.T @ z + ridge * np.eye(n), z.T @ ((y - np.average(y, weights=w)) * np.sqrt(w)))


def local_explanations(rows: DataFrame, background: DataFrame, model, features_col: str, row_id: str,
                       feature_names: list[str], samples: int = 5000, top: int = 10, seed: int = 42) -> DataFrame:
    """Top ``top`` surrogate weights per explained row: (row_id, rank, feature, weight).

    Each row gets ``samples`` perturbations, the first being the row itself,
    from a generator seeded by ``seed`` and the row's id, so reruns agree.
    Rows are dealt evenly over tasks first: each is small but takes long, and
    a small table may come in a single partition.
    """
    spark = rows.sparkSession
    ship_package(spark)
    cuts, stats = quartile_bins(background, features_col, len(feature_names))
    trees = spark.sparkContext.broadcast(tree_tables(model))

    def run(batches):
        for pdf in batches:
            for rid, row_seed, x in zip(pdf[row_id], pdf["_seed"], pdf[features_col]):
                weights = surrogate_weights(np.asarray(x, float), trees.value, cuts, stats, samples,
                                            np.random.default_rng(row_seed))
                best = np.argsort(-np.abs(weights), kind="stable")[:top]
                yield pd.DataFrame({row_id: rid, "rank": np.arange(1, len(best) + 1, dtype="int32"),
                                    "feature": [feature_names[i] for i in best], "weight": weights[best]})

    explained = rows.select(row_id, F.abs(F.xxhash64(F.lit(seed), row_id) % (1 << 62)).alias("_seed"),
                            F.col(features_col).cast("array<double>").alias(features_col))
    dealt = explained.repartition(max(1, math.ceil(rows.count() / ROWS_PER_TASK)))
    return dealt.mapInPandas(run, f"{row_id} {dict(rows.dtypes)[row_id]}, rank int, feature string, weight double")
