"""Outbreak models: logistic baseline, SMOTE oversampling, the sequence network and boosted trees.

* The logistic baseline and the boosted trees are MLlib estimators.
* SMOTE finds the nearest minority neighbours of the rows it starts from by
  comparing blocks of rows around pivots, without those that the triangle
  inequality rules out, then makes synthetic rows with seeded hashes of row
  ids.
* The sequence network (an MLP with layers 64 and 32) is trained by
  parameter averaging: every partition runs a few Adam epochs on each batch
  of its shard from the current weights, Spark averages the weights for the
  next round, and the best weights on a 10% validation slice are kept (early
  stopping).  Only the averages - a few thousand numbers - reach the driver.
"""

from __future__ import annotations

import json
import math

import numpy as np
import pandas as pd
from pyspark import SparkContext
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier, LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazardlens.operators.ordering import with_global_rank
from hazardlens.session import checkpoint_root, ship_package


# --------------------------------------------------------------------------- logistic baseline

def logistic_baseline(df: DataFrame, features: list[str], label: str = "label", max_iter: int = 1000) -> DataFrame:
    """Fit L2 logistic regression (0.5 |w|^2 plus summed log loss, intercept unpenalised); score every row.

    MLlib minimises the mean log loss plus ``regParam * 0.5 |w|^2``, so
    ``regParam = 1 / n`` gives the same optimum.  A one-class input predicts
    that class.
    """
    data = df.withColumn("features", array_to_vector(F.array(*[F.col(c).cast("double") for c in features]))) \
        .withColumn("_y", F.col(label).cast("double"))
    stats = data.agg(F.count(F.lit(1)).alias("n"), F.min("_y").alias("lo"), F.max("_y").alias("hi")).first()
    n = max(int(stats["n"]), 1)
    if stats["lo"] is not None and stats["lo"] == stats["hi"]:
        const = float(stats["lo"])
        return data.select(*[c for c in df.columns], F.lit(const).alias("probability"),
                           F.lit(int(const)).alias("prediction"))
    model = LogisticRegression(featuresCol="features", labelCol="_y", regParam=1.0 / n, elasticNetParam=0.0,
                               standardization=False, fitIntercept=True, maxIter=max_iter, tol=1e-10).fit(data)
    scored = model.transform(data)
    p1 = vector_to_array("probability")[1]
    return scored.select(*df.columns, p1.alias("probability"), (p1 >= 0.5).cast("int").alias("prediction"))


# --------------------------------------------------------------------------- SMOTE

def _unit_hash(seed: int, *cols) -> F.Column:
    """A deterministic number in [0, 1) from a seed and row ids."""
    return F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(1 << 30)).cast("double") / float(1 << 30)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distance of every row of ``a`` to every row of ``b``."""
    total = np.zeros((len(a), len(b)))
    for one, other in zip(a.T, b.T):
        total += (one[:, None] - other) ** 2
    return np.sqrt(total)


def _asked_cells(pivots: np.ndarray, radius: np.ndarray, sizes: np.ndarray, k: int) -> np.ndarray:
    """Whether cell j can hold one of the ``k`` nearest rows of any row in cell i, as a matrix (i, j).

    Cells hold ``sizes`` rows within ``radius`` of their pivot.  The k + 1 rows
    of the cells that are surely closest bound the distance to look within.
    """
    between, around = _distances(pivots, pivots), radius[:, None] + radius
    farthest = between + around
    order = np.argsort(farthest, axis=1)
    enough = np.argmax(np.cumsum(sizes[order], axis=1) >= min(k + 1, sizes.sum()), axis=1)
    bound = np.take_along_axis(farthest, order, axis=1)[np.arange(len(pivots)), enough]
    return between - around <= bound[:, None] * (1 + 1e-9) + 1e-9


def nearest_neighbours(rows: DataFrame, id_col: str, vec_col: str, k: int = 3, wanted: DataFrame | None = None,
                       block_rows: int = 2000, max_pivots: int = 1024) -> DataFrame:
    """Exact k nearest other rows (Euclidean) as (id, nb_id, dist, nb_rank), for all rows or the ids in ``wanted``.

    Every row belongs to the cell of its nearest pivot, one of at most
    ``max_pivots`` rows, and large cells are dealt into blocks of about
    ``block_rows``.  A block is compared with those of all cells that can hold
    a near row.  Of rows with equal vectors only the first k + 1 can be among
    the nearest, so repeated vectors do not make a cell grow.
    """
    spark = rows.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    id_type = dict(rows.dtypes)[id_col]
    base = rows.select(F.col(id_col).alias("id"), F.col(vec_col).cast("array<double>").alias("x")).checkpoint(eager=True)
    chosen = base.orderBy(F.xxhash64("id"), "id").limit(min(max_pivots, math.ceil(base.count() / block_rows))).collect()
    if not chosen:
        return spark.createDataFrame([], f"{id_col} {id_type}, nb_id {id_type}, dist double, nb_rank int")
    pivots = np.array([r["x"] for r in chosen])

    @F.pandas_udf("cell int, away double")
    def nearest_pivot(x: pd.Series) -> pd.DataFrame:
        away = _distances(np.vstack(x.to_numpy()), pivots)
        return pd.DataFrame({"cell": away.argmin(axis=1), "away": away.min(axis=1)})

    placed = base.withColumn("at", nearest_pivot("x")).select("id", "x", "at.cell", "at.away").checkpoint(eager=True)
    same = Window.partitionBy("x").orderBy("id")
    others = (placed.withColumn("nth", F.row_number().over(same)).filter(F.col("nth") <= k + 1)
              .select("id", "x", "cell").checkpoint(eager=True))
    asking = placed.select("id", "x", "cell")
    if wanted is not None:
        asking = asking.join(wanted.select(F.col(id_col).alias("id")), "id", "left_semi")

    radius, n_asking, n_others = np.zeros((3, len(pivots)))
    for r in placed.groupBy("cell").agg(F.max("away").alias("away"), F.count("id").alias("n")).collect():
        radius[r["cell"]], n_asking[r["cell"]] = r["away"], r["n"]
    for r in others.groupBy("cell").agg(F.count("id").alias("n")).collect():
        n_others[r["cell"]] = r["n"]
    asked = _asked_cells(pivots, radius, n_others, k)
    parts = [np.ceil(n / block_rows).astype(int).tolist() for n in (n_asking, n_others)]

    def dealt(side: DataFrame, own: int) -> DataFrame:
        """Rows of one side, once for each block of the other side that they meet."""
        meets = asked if own == 0 else asked.T
        cells = spark.createDataFrame(
            [(i, parts[own][i], [(j, part) for j in np.flatnonzero(meets[i]).tolist() for part in range(parts[1 - own][j])])
             for i in range(len(pivots))], "cell int, parts int, blocks array<struct<cell:int,part:int>>")
        pair = side.join(cells, "cell").select(
            "id", "x", "cell", F.pmod(F.xxhash64("id"), "parts").cast("int").alias("part"), F.explode("blocks").alias("met"))
        here, there = (keys[:2], keys[2:]) if own == 0 else (keys[2:], keys[:2])
        # New column identities, as both sides come from one table.
        return pair.select(F.col("id").alias("id"), F.col("x").alias("x"),
                           F.col("cell").alias(here[0]), F.col("part").alias(here[1]),
                           F.col("met.cell").alias(there[0]), F.col("met.part").alias(there[1]))

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame({"id": left["id"][:0], "nb_id": right["id"][:0], "dist": np.zeros(0)})
        right = right.sort_values("id")
        ids, near = left["id"].to_numpy(), right["id"].to_numpy()
        away = _distances(np.vstack(left["x"].to_numpy()), np.vstack(right["x"].to_numpy()))
        away[ids[:, None] == near] = np.inf
        best = np.argsort(away, axis=1, kind="stable")[:, :k]
        found = pd.DataFrame({"id": np.repeat(ids, best.shape[1]), "nb_id": near[best.ravel()],
                              "dist": np.take_along_axis(away, best, axis=1).ravel()})
        return found[np.isfinite(found["dist"])]

    keys = ["cell", "part", "other_cell", "other_part"]
    found = dealt(asking, 0).groupBy(*keys).cogroup(dealt(others, 1).groupBy(*keys)).applyInPandas(
        compare, f"id {id_type}, nb_id {id_type}, dist double")
    order = Window.partitionBy("id").orderBy("dist", "nb_id")
    return (found.withColumn("nb_rank", F.row_number().over(order)).filter(F.col("nb_rank") <= k)
            .withColumnRenamed("id", id_col))


def smote(df: DataFrame, id_col: str, features: str, label: str = "label", k: int = 3, seed: int = 42) -> DataFrame:
    """Grow the minority class to parity with rows ``x + u (y - x)`` between near minority neighbours.

    Returns every original row (synthetic false) plus the synthetic rows.
    Synthetic row s starts from minority row ``s mod m`` (minority rows in a
    seeded hash order), takes one of its ``k`` nearest minority neighbours
    and one ``u`` in [0, 1], both drawn from seeded hashes of s; the same
    seed gives the same rows.  With fewer than 2 minority rows nothing is
    added.
    """
    counts = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    originals = df.select(F.lit(False).alias("synthetic"), F.col(label).cast("int").alias("label"),
                          F.col(features).alias("features"))
    if len(counts) < 2:
        return originals
    minority = min(counts, key=lambda c: (counts[c], c))
    m, need = counts[minority], max(counts.values()) - counts[minority]
    if m < 2 or need == 0:
        return originals
    kk = min(k, m - 1)
    minor = df.filter(F.col(label) == minority).select(F.col(id_col).alias("_id"), F.col(features).alias("_x"))
    ranked = with_global_rank(minor.withColumn("_h", F.xxhash64(F.lit(seed), F.col("_id"))),
                              [F.col("_h"), F.col("_id")], "_r")
    # Row with rank r (1-based) seeds synthetic indices s = r - 1, r - 1 + m, ...
    per_row = ranked.withColumn("_copies", F.floor((F.lit(need) - F.col("_r")) / m).cast("int") + 1) \
        .filter(F.col("_copies") > 0)
    nbrs = nearest_neighbours(minor, "_id", "_x", kk, wanted=per_row)
    seeds = per_row.select("_id", "_x", F.explode(F.sequence(F.lit(0), F.col("_copies") - 1)).alias("_j"),
                           "_r").withColumn("_s", F.col("_r") - 1 + F.col("_j") * m)
    seeds = seeds.withColumn("nb_rank", (F.pmod(F.xxhash64(F.lit(seed + 1), F.col("_s")), F.lit(kk)) + 1)
                             .cast("int")) \
        .withColumn("_u", _unit_hash(seed + 2, F.col("_s")))
    nb_vec = minor.select(F.col("_id").alias("nb_id"), F.col("_x").alias("_y"))
    synth = (seeds.join(nbrs.select(F.col("_id"), "nb_id", "nb_rank"), ["_id", "nb_rank"])
             .join(nb_vec, "nb_id")
             .select(F.lit(True).alias("synthetic"), F.lit(int(minority)).alias("label"),
                     F.zip_with("_x", "_y", lambda a, b: a + F.col("_u") * (b - a)).alias("features")))
    return originals.unionByName(synth)


# --------------------------------------------------------------------------- sequence network (MLP)

class MLPParams:
    """Weights of a ReLU MLP regressor, flattened for transport."""

    def __init__(self, sizes: list[int], flat: np.ndarray | None = None, seed: int = 42):
        self.sizes = sizes
        shapes = self.shapes()
        if flat is None:
            rng = np.random.default_rng(seed)
            parts = []
            for fan_in, fan_out in zip(sizes[:-1], sizes[1:]):
                parts.append(rng.normal(0.0, math.sqrt(2.0 / fan_in), size=(fan_in, fan_out)).ravel())
                parts.append(np.zeros(fan_out))
            flat = np.concatenate(parts)
        self.flat = np.asarray(flat, dtype=float)
        assert self.flat.size == sum(int(np.prod(s)) for s in shapes)

    def shapes(self):
        out = []
        for fan_in, fan_out in zip(self.sizes[:-1], self.sizes[1:]):
            out += [(fan_in, fan_out), (fan_out,)]
        return out

    def unpack(self, flat=None):
        flat = self.flat if flat is None else flat
        arrays, i = [], 0
        for s in self.shapes():
            n = int(np.prod(s))
            arrays.append(flat[i:i + n].reshape(s))
            i += n
        return arrays


def mlp_forward(arrays, x: np.ndarray):
    acts = [x]
    h = x
    layers = len(arrays) // 2
    for li in range(layers):
        z = h @ arrays[2 * li] + arrays[2 * li + 1]
        h = np.maximum(z, 0.0) if li < layers - 1 else z
        acts.append(h)
    return acts


def mlp_gradients(arrays, x: np.ndarray, y: np.ndarray):
    """Mean squared error and its gradient for one batch."""
    acts = mlp_forward(arrays, x)
    pred = acts[-1][:, 0]
    err = pred - y
    loss = float(np.mean(err ** 2))
    grads = [None] * len(arrays)
    delta = (2.0 / len(y)) * err[:, None]
    layers = len(arrays) // 2
    for li in range(layers - 1, -1, -1):
        grads[2 * li] = acts[li].T @ delta
        grads[2 * li + 1] = delta.sum(axis=0)
        if li > 0:
            delta = (delta @ arrays[2 * li].T) * (acts[li] > 0)
    return loss, grads


def minimise(evaluate, start: np.ndarray, max_steps: int, memory: int = 10):
    """Limited-memory BFGS: yield (point, what ``evaluate`` says of it) after each step that lowers the loss.

    ``evaluate`` takes a point and returns its loss, its gradient and anything
    else the caller wants back.  A step is halved until the loss falls enough.
    """
    point, past = start, []
    seen = evaluate(point)
    for _ in range(max_steps):
        loss, slope = seen[:2]
        way, weights = slope.copy(), []
        for s, y in reversed(past):
            weights.append((s @ way) / (s @ y))
            way -= weights[-1] * y
        way *= (past[-1][0] @ past[-1][1]) / (past[-1][1] @ past[-1][1]) if past else 1.0 / max(1.0, float(np.linalg.norm(slope)))
        for (s, y), weight in zip(past, reversed(weights)):
            way += s * (weight - (y @ way) / (s @ y))
        fall, length = float(slope @ way), 1.0
        while fall > 0 and length > 1e-6:
            tried = evaluate(point - length * way)
            if tried[0] <= loss - 1e-4 * length * fall:
                break
            length /= 2
        else:
            return
        s, y = -length * way, tried[1] - slope
        if s @ y > 1e-10 * (y @ y):
            past = [*past, (s, y)][-memory:]
        point, seen = point + s, tried
        yield point, seen


def _as_matrix(pdf: pd.DataFrame, stats: dict) -> tuple[np.ndarray, np.ndarray]:
    x = np.vstack(pdf["x"].to_numpy()) if len(pdf) else np.zeros((0, stats["width"]))
    x = (x - stats["x_mean"]) / stats["x_std"]
    y = (pdf["y"].to_numpy(dtype=float) - stats["y_mean"]) / stats["y_std"] if "y" in pdf else None
    return x, y


def train_mlp(windows: DataFrame, hidden=(64, 32), max_epochs: int = 200, patience_epochs: int = 10,
              val_fraction: float = 0.1, seed: int = 42) -> dict:
    """Train the MLP regressor on (x array, y) windows; returns the model dict.

    Each step uses the gradient of all windows, summed over the partitions by
    Spark, so the result does not depend on how the rows are dealt.  A seeded
    hash of each window's keys holds out ``val_fraction`` of the windows;
    training stops when their loss has not improved for ``patience_epochs``
    steps or after ``max_epochs``, and the best weights are kept.
    """
    spark = windows.sparkSession
    ship_package(spark)
    held = _unit_hash(seed, *[F.col(c) for c in windows.columns if c not in ("x", "y")]) < val_fraction
    rows = windows.select("x", "y", held.alias("held")).checkpoint(eager=True)
    width = len(rows.select("x").first()["x"])
    moments = rows.filter("NOT held").select(F.posexplode("x").alias("i", "v")).groupBy("i").agg(
        F.avg("v").alias("m"), F.stddev_pop("v").alias("s")).orderBy("i").collect()
    target = rows.filter("NOT held").agg(F.avg("y").alias("m"), F.stddev_pop("y").alias("s"), F.count("y").alias("n")).first()
    stats = {"width": width,
             "x_mean": np.array([r["m"] for r in moments]),
             "x_std": np.array([r["s"] if r["s"] else 1.0 for r in moments]),
             "y_mean": float(target["m"] or 0.0), "y_std": float(target["s"] or 1.0) or 1.0}
    params = MLPParams([width, *hidden, 1], seed=seed)

    def evaluate(flat: np.ndarray):
        """Mean squared error of the training windows, its gradient, and the error of those held out."""
        weights = spark.sparkContext.broadcast(flat)

        def sums(batches):
            total, arrays = np.zeros(flat.size + 3), MLPParams(params.sizes, weights.value).unpack()
            for pdf in batches:
                known, kept = pdf[~pdf["held"]], pdf[pdf["held"]]
                if len(known):
                    loss, grads = mlp_gradients(arrays, *_as_matrix(known, stats))
                    total[:-2] += len(known) * np.concatenate([*(g.ravel() for g in grads), [loss]])
                if len(kept):
                    x, y = _as_matrix(kept, stats)
                    total[-2:] += float(np.sum((mlp_forward(arrays, x)[-1][:, 0] - y) ** 2)), len(kept)
            yield pd.DataFrame({"sums": [total]})

        found = (rows.mapInPandas(sums, "sums array<double>").select(F.posexplode("sums").alias("i", "v"))
                 .groupBy("i").agg(F.sum("v").alias("v")).toPandas().sort_values("i")["v"].to_numpy())
        weights.destroy()
        return found[-3] / target["n"], found[:-3] / target["n"], found[-2] / found[-1] if found[-1] else 0.0

    best, best_loss, since, history = params.flat, float("inf"), 0, []
    for flat, (_, _, loss) in minimise(evaluate, params.flat, max_epochs):
        history.append((len(history) + 1, float(loss)))
        if loss < best_loss - 1e-12:
            best, best_loss, since = flat, float(loss), 0
        else:
            since += 1
            if since >= patience_epochs:
                break
    return {"sizes": params.sizes, "weights": np.asarray(best).tolist(), "x_mean": stats["x_mean"].tolist(),
            "x_std": stats["x_std"].tolist(), "y_mean": stats["y_mean"], "y_std": stats["y_std"],
            "epochs": len(history), "val_loss": best_loss, "history": history}


def mlp_predict(df: DataFrame, model: dict, x_col: str = "x", out: str = "prediction") -> DataFrame:
    """Add the network's prediction for each window (Arrow-batched pandas UDF)."""
    ship_package(df.sparkSession)
    payload = json.dumps({k: model[k] for k in ("sizes", "weights", "x_mean", "x_std", "y_mean", "y_std")})

    @F.pandas_udf("double")
    def predict(x: pd.Series) -> pd.Series:
        mdl = json.loads(payload)
        if len(x) == 0:
            return pd.Series([], dtype=float)
        mat = (np.vstack(x.to_numpy()) - np.asarray(mdl["x_mean"])) / np.asarray(mdl["x_std"])
        arrays = MLPParams(mdl["sizes"], np.asarray(mdl["weights"])).unpack()
        pred = mlp_forward(arrays, mat)[-1][:, 0]
        return pd.Series(pred * mdl["y_std"] + mdl["y_mean"])

    return df.withColumn(out, predict(F.col(x_col)))


def mlp_roll(df: DataFrame, model: dict, low: float, high: float) -> DataFrame:
    """Add ``values``, the network's predictions for as many steps as ``future`` has rows.

    ``x`` is the last known window and each row of ``future`` holds the known
    features of one coming step.  A window row ends with the target, so each
    prediction, clipped to ``low`` and ``high``, is part of the next window.
    """
    ship_package(df.sparkSession)
    payload = json.dumps({k: model[k] for k in ("sizes", "weights", "x_mean", "x_std", "y_mean", "y_std")})

    @F.pandas_udf("array<double>")
    def roll(x: pd.Series, future: pd.Series) -> pd.Series:
        mdl, out = json.loads(payload), []
        arrays = MLPParams(mdl["sizes"], np.asarray(mdl["weights"])).unpack()
        for window, steps in zip(x, future):
            window, values = np.asarray(window, float), []
            for known in steps:
                scaled = (window - np.asarray(mdl["x_mean"])) / np.asarray(mdl["x_std"])
                value = float(mlp_forward(arrays, scaled[None, :])[-1][0, 0] * mdl["y_std"] + mdl["y_mean"])
                values.append(min(max(value, low), high))
                window = np.concatenate([window[len(known) + 1:], known, values[-1:]])
            out.append(values)
        return pd.Series(out)

    return df.withColumn("values", roll(F.col("x"), F.col("future")))


# --------------------------------------------------------------------------- boosted trees

def fit_boosted_trees(train: DataFrame, features_col: str = "features", label: str = "label",
                      trees: int = 200, depth: int = 5, rate: float = 0.1, seed: int = 42,
                      subsample: float = 1.0, feature_subset: str = "all"):
    """MLlib gradient-boosted trees with log loss.

    Every tree takes several jobs, so the rows are made once and checkpointed
    before the first.
    """
    checkpoint_root(train.sparkSession)
    data = train.select(features_col, F.col(label).cast("double").alias("_label"))
    if dict(data.dtypes)[features_col].startswith("array"):
        data = data.withColumn(features_col, array_to_vector(features_col))
    data = data.checkpoint(eager=True)
    return GBTClassifier(featuresCol=features_col, labelCol="_label", maxIter=trees, maxDepth=depth,
                         stepSize=rate, seed=seed, subsamplingRate=subsample,
                         featureSubsetStrategy=feature_subset, lossType="logistic").fit(data)


def best_tree_count(model, df: DataFrame, features_col: str = "features", label: str = "label") -> int:
    """How many of the model's trees, from the first on, give the smallest log loss on ``df``."""
    data = df.select(F.col(label).cast("double").alias("_label"), array_to_vector(features_col).alias(features_col))
    losses = model.evaluateEachIteration(data)
    return 1 + int(np.argmin(losses))


def first_trees(model: GBTClassificationModel, count: int) -> GBTClassificationModel:
    """The model with only its first ``count`` trees.

    Boosting never changes an earlier tree, so this is what a fit of ``count``
    trees on the same rows gives.
    """
    context, fitted = SparkContext.getOrCreate(), model._java_obj
    count = min(count, model.getNumTrees)
    trees = context._gateway.new_array(context._jvm.org.apache.spark.ml.regression.DecisionTreeRegressionModel, count)
    weights = context._gateway.new_array(context._jvm.double, count)
    for i in range(count):
        trees[i], weights[i] = fitted.trees()[i], fitted.treeWeights()[i]
    kept = GBTClassificationModel(context._jvm.org.apache.spark.ml.classification.GBTClassificationModel(
        fitted.uid(), trees, weights))
    return kept.setFeaturesCol(model.getFeaturesCol())


def outbreak_probability(model, df: DataFrame, features_col: str = "features") -> DataFrame:
    data = df
    if dict(df.dtypes)[features_col].startswith("array"):
        data = df.withColumn(features_col, array_to_vector(features_col))
    return model.transform(data).withColumn("probability", vector_to_array("probability")[1]) \
        .drop("rawPrediction", "prediction")


# --------------------------------------------------------------------------- recursive feature elimination

def select_by_rfe(df: DataFrame, target: str, candidates: list[str], keep: int = 10, trees: int = 100,
                  rate: float = 0.1, seed: int = 42) -> DataFrame:
    """Recursive feature elimination with boosted regression trees.

    Fits ``trees`` trees on the remaining candidates, drops the one with the
    smallest importance (ties: the later candidate), and repeats until
    ``keep`` remain.  Returns (feature, step_removed, importance_at_removal)
    for every candidate; kept features have step_removed NULL and their last
    importance.  The training rows are checkpointed once and reused by every
    fit.
    """
    from pyspark.ml.regression import GBTRegressor

    spark = df.sparkSession
    checkpoint_root(spark)
    data = df.select(*[F.col(c).cast("double").alias(c) for c in candidates],
                     F.col(target).cast("double").alias("_y")).na.drop().checkpoint(eager=True)
    remaining = list(candidates)
    removed: list[tuple[str, int | None, float]] = []
    importances: list[float] = []
    step = 0
    while True:
        vec = data.select(array_to_vector(F.array(*[F.col(c) for c in remaining])).alias("features"), "_y")
        model = GBTRegressor(featuresCol="features", labelCol="_y", maxIter=trees, stepSize=rate,
                             seed=seed).fit(vec)
        importances = model.featureImportances.toArray().tolist()
        if len(remaining) <= keep:
            break
        step += 1
        weakest = min(range(len(remaining)), key=lambda i: (importances[i], -i))
        removed.append((remaining[weakest], step, importances[weakest]))
        remaining.pop(weakest)
    rows = removed + [(name, None, imp) for name, imp in zip(remaining, importances)]
    return spark.createDataFrame(rows, "feature string, step_removed int, importance double") \
        .withColumn("kept", F.col("step_removed").isNull())


# --------------------------------------------------------------------------- cross-validated search

def boosted_tree_grid(depths=(4, 7, 10), trees=(150, 250, 350), rates=(0.01, 0.05, 0.1),
                      row_samples=(0.8, 0.9), column_samples=(0.7, 0.8, 0.9)) -> list[dict]:
    """Every combination of the settings (162 by default), in a fixed order."""
    import itertools

    return [{"depth": d, "trees": t, "rate": r, "subsample": s, "feature_subset": str(c)}
            for d, t, r, s, c in itertools.product(depths, trees, rates, row_samples, column_samples)]


def grid_search(train: DataFrame, id_col: str, features_col: str, label: str, grid: list[dict], folds: int = 5,
                seed: int = 42, smote_k: int = 3, threshold: float = 0.5):
    """Cross-validated search for the boosted-tree setting with the best mean positive-class F1.

    Folds are stratified by label; the minority class of each training fold
    is oversampled with SMOTE inside the fold, so synthetic rows never leak
    into the fold that scores them.  The best setting (first on ties) is
    refitted on all training rows, again oversampled.  Returns the per-setting
    scores as a DataFrame and the refitted model.  ``features_col`` holds
    arrays of doubles.
    """
    from hazardlens.operators.evaluate import classification_metrics
    from hazardlens.operators.labels import stratified_folds

    spark = train.sparkSession
    checkpoint_root(spark)
    folded = stratified_folds(train, [id_col], label, k=folds, seed=seed).checkpoint(eager=True)
    results = []
    for idx, setting in enumerate(grid):
        scores = []
        for f in range(folds):
            fit_rows = folded.filter(F.col("fold") != f)
            held = folded.filter(F.col("fold") == f)
            balanced = smote(fit_rows, id_col, features_col, label, k=smote_k, seed=seed)
            model = fit_boosted_trees(balanced, "features", "label", trees=setting["trees"],
                                      depth=setting["depth"], rate=setting["rate"], seed=seed,
                                      subsample=setting["subsample"], feature_subset=setting["feature_subset"])
            scored = outbreak_probability(model, held.select(F.col(features_col).alias("features"),
                                                             F.col(label).alias("label")))
            m = classification_metrics(scored.withColumn("prediction", (F.col("probability") >= threshold)
                                                         .cast("int"))).first()
            scores.append(m["f1"])
        results.append((idx, setting["depth"], setting["trees"], float(setting["rate"]), float(setting["subsample"]),
                        setting["feature_subset"], float(np.mean(scores)), [float(s) for s in scores]))
    best = max(results, key=lambda r: (r[6], -r[0]))
    setting = grid[best[0]]
    model = fit_boosted_trees(smote(folded, id_col, features_col, label, k=smote_k, seed=seed), "features", "label",
                              trees=setting["trees"], depth=setting["depth"], rate=setting["rate"], seed=seed,
                              subsample=setting["subsample"], feature_subset=setting["feature_subset"])
    table = spark.createDataFrame(results, "setting int, depth int, trees int, rate double, subsample double, "
                                           "feature_subset string, mean_f1 double, fold_f1 array<double>")
    return table.withColumn("best", F.col("setting") == best[0]), model
