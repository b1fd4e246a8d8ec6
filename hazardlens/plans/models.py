"""Outbreak models on the monthly county panel: baselines, oversampling, the network, the classifier.

Labels come from ``plans.evaluation.outbreak_labels`` (training median) and
the split from ``chronological_split``; models fit on training months only.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pyspark.ml.functions import vector_to_array

from hazardlens.operators import evaluate, explain, forecast, labels, ml
from hazardlens.operators import series as series_ops
from hazardlens.plans import ingest, inputs, series
from hazardlens.session import checkpoint_root, path_exists, run_folder
from hazardlens.sources.tables import fingerprint, table_path, write_dataset

CLIMATE = series.MEASURES
TARGET = "malaria_cases"
LOOKBACK = 12
DISASTERS = ["flood_event", "drought_event", "disaster_severity"]
CLASSIFIER = {"trees": 200, "depth": 5, "rate": 0.1, "seed": 42}


def _filled(spark, data_dir):
    """The filled monthly series, read once per job (several model steps read it)."""
    return series.filled_series(spark, data_dir)


def _labelled(filled):
    split = series_ops.chronological_split(filled)
    return labels.outbreak_labels(split, TARGET)


def logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression of the outbreak label on the four raw climate measures, every row scored."""
    rows = _labelled(_filled(spark, data_dir)).na.drop(subset=CLIMATE + [TARGET, "label"])
    scored = ml.logistic_baseline(rows, CLIMATE, "label")
    return scored.select("location_key", "date", "probability", "prediction")


def evaluate_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moving-average error on test months and in-sample accuracy and F1 of the logistic baseline."""
    filled = _filled(spark, data_dir)
    split = series_ops.chronological_split(filled).select("location_key", "date", "split")
    ma = series_ops.moving_average(filled, TARGET, 12).join(split, ["location_key", "date"])
    ma_mae = ma.filter(F.col("split") == "test").agg(F.avg(F.abs(F.col("actual") - F.col("prediction")))).scalar()
    rows = _labelled(filled).na.drop(subset=CLIMATE + [TARGET, "label"])
    scored = ml.logistic_baseline(rows, CLIMATE, "label")
    m = evaluate.classification_metrics(scored)
    return m.select(ma_mae.alias("ma_mae"), F.col("accuracy").alias("logistic_accuracy"),
                    F.col("f1").alias("logistic_f1"))


def _lag_features(lagged: DataFrame) -> list[str]:
    return [c for c in lagged.columns if c not in ("location_key", "date", TARGET)]


def _lagged(filled):
    return series_ops.add_lags(filled, series.SERIES_COLUMNS)


def _train_lagged(filled):
    lagged = _lagged(filled)
    feats = _lag_features(lagged)
    lab = _labelled(filled).select("location_key", "date", "split", "label")
    rows = lagged.join(lab, ["location_key", "date"])
    return rows, feats


def smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows plus synthetic minority rows up to class parity (k = 3, seed 42)."""
    rows, feats = _train_lagged(_filled(spark, data_dir))
    train = rows.filter(F.col("split") == "train").select(
        F.concat_ws("|", "location_key", F.col("date").cast("string")).alias("row_id"), "label",
        F.array(*[F.col(c).cast("double") for c in feats]).alias("features"))
    return ml.smote(train, "row_id", "features", "label", k=3, seed=42)


def _windows(filled):
    """Windows of climate and past cases, the cases last in each month."""
    return series_ops.lookback_windows(filled, CLIMATE + [TARGET], TARGET, LOOKBACK)


def _train_network(filled, windows=None):
    windows = windows if windows is not None else _windows(filled)
    split = series_ops.chronological_split(filled).select("location_key", "date", "split")
    train = windows.join(split, ["location_key", "date"]).filter(F.col("split") == "train").drop("split")
    return ml.train_mlp(train)


def sequence_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the (64, 32) network on training windows; next-month malaria prediction for every window."""
    filled = _filled(spark, data_dir)
    windows = _windows(filled)
    model = _train_network(filled, windows)
    return ml.mlp_predict(windows, model).select("location_key", "date", "y", "prediction")


def _disasters(spark, data_dir):
    return ingest.monthly_disasters(inputs.disaster_events(spark, data_dir))


def _stacked(filled, model=None, disasters=None):
    """Lagged features, the month's disasters if given (0 where none struck) and the network's prediction."""
    windows = _windows(filled)
    model = model or _train_network(filled, windows)
    preds = ml.mlp_predict(windows, model).select("location_key", "date", F.col("prediction").alias("_seq"))
    rows, feats = _train_lagged(filled)
    if disasters is not None:
        rows = rows.join(disasters, ["location_key", "date"], "left").fillna(0.0, DISASTERS)
        feats = feats + DISASTERS
    stacked = rows.join(preds, ["location_key", "date"]).select(
        "location_key", "date", "split", "label",
        F.array(*[F.col(c).cast("double") for c in feats], F.col("_seq")).alias("features"))
    return stacked, model


def stack_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lagged features with the network's prediction appended (rows without a window drop out)."""
    stacked, _ = _stacked(_filled(spark, data_dir))
    return stacked


def _fit_classifier(stacked: DataFrame, tuned: bool = False):
    """Boosted trees on oversampled training months; ``tuned`` lets validation months choose how many trees."""
    train = stacked.filter(F.col("split") == "train").select(
        F.concat_ws("|", "location_key", F.col("date").cast("string")).alias("row_id"), "label", "features")
    balanced = ml.smote(train, "row_id", "features", "label", k=3, seed=42)
    model = ml.fit_boosted_trees(balanced, "features", "label", **CLASSIFIER)
    later = stacked.filter((F.col("split") == "validation") & F.col("label").isNotNull())
    if not tuned or later.isEmpty():
        return model
    return ml.first_trees(model, ml.best_tree_count(model, later))


def outbreak_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees (200 trees, depth 5, rate 0.1, seed 42) on oversampled training rows; all rows scored."""
    stacked, _ = _stacked(_filled(spark, data_dir))
    stacked = stacked.checkpoint(eager=True)
    model = _fit_classifier(stacked)
    scored = ml.outbreak_probability(model, stacked)
    return scored.select("location_key", "date", "split", "label", "probability",
                         (F.col("probability") >= 0.5).cast("int").alias("prediction"))


def train_outbreak_model(spark: SparkSession, data_dir: str, bundle_path: str | None = None,
                         filled: DataFrame | None = None) -> DataFrame:
    """Train the network and the classifier, tune trees and threshold on validation months, save a bundle.

    The bundle folder holds the MLlib classifier, the network weights and
    scaling, the feature list, the lookback and the threshold.  ``filled`` is
    the monthly series of ``data_dir`` if the caller has it.  Returns one row
    describing the saved bundle.
    """
    bundle_path = bundle_path or run_folder(spark, "outbreak-bundle")
    filled = filled if filled is not None else _filled(spark, data_dir)
    stacked, network = _stacked(filled, disasters=_disasters(spark, data_dir))
    stacked = stacked.checkpoint(eager=True)
    model = _fit_classifier(stacked, tuned=True)
    scored = ml.outbreak_probability(model, stacked).checkpoint(eager=True)
    sweep = evaluate.threshold_sweep(scored.filter(F.col("split") == "validation"))
    threshold = sweep.filter("best").select("threshold").first()
    threshold = float(threshold[0]) if threshold else 0.5
    model.write().overwrite().save(f"{bundle_path}/classifier")
    meta = {"network": network, "lookback": LOOKBACK, "threshold": threshold, "target": TARGET,
            "features": _lag_features(_lagged(filled)) + DISASTERS + ["sequence_prediction"]}
    spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("overwrite") \
        .text(f"{bundle_path}/meta")
    test = scored.filter(F.col("split") == "test").withColumn(
        "prediction", (F.col("probability") >= threshold).cast("int"))
    return evaluate.classification_metrics(test).select(
        F.lit(bundle_path).alias("bundle_path"), F.lit(threshold).alias("threshold"),
        F.lit(len(meta["features"])).alias("n_features"), F.lit(network["epochs"]).alias("network_epochs"),
        F.col("n").alias("test_rows"), F.col("f1").alias("test_f1"), F.col("accuracy").alias("test_accuracy"))


def shared_bundle(spark: SparkSession, data_dir: str, filled: DataFrame | None = None) -> str:
    """The saved bundle for the current contents of ``data_dir``, trained once and then reused.

    Bundles live under the shared checkpoint folder, keyed by a fingerprint of
    the input tables and the settings, so scoring and explanation jobs load the model that the
    training job saved instead of retraining; new input data gets a new bundle.
    A job that has the monthly series passes it as ``filled``, so that training
    does not read the raw tables again.
    """
    inputs_used = [table_path(data_dir, t) for t in ("climate_readings", "case_reports", "disaster_events")]
    features = [*CLIMATE, TARGET, *series.SERIES_COLUMNS, *DISASTERS, "tuned trees", "summed gradients"]
    settings = hashlib.sha256(json.dumps([CLASSIFIER, LOOKBACK, features]).encode()).hexdigest()[:12]
    path = f"{checkpoint_root(spark).rstrip('/')}/hazardlens/bundles/{fingerprint(spark, inputs_used)}-{settings}"
    if not path_exists(spark, f"{path}/meta"):
        train_outbreak_model(spark, data_dir, path, filled).collect()
    return path


def load_bundle(spark: SparkSession, bundle_path: str):
    from pyspark.ml.classification import GBTClassificationModel
    meta = json.loads(spark.read.text(f"{bundle_path}/meta").first()[0])
    return GBTClassificationModel.load(f"{bundle_path}/classifier"), meta


def predict_outbreaks(spark: SparkSession, data_dir: str, bundle_path: str | None = None) -> DataFrame:
    """Score panel rows with a saved bundle (the shared bundle of ``data_dir`` when none is given)."""
    filled = _filled(spark, data_dir)
    model, meta = load_bundle(spark, bundle_path or shared_bundle(spark, data_dir, filled))
    stacked, _ = _stacked(filled, meta["network"], _disasters(spark, data_dir))
    scored = ml.outbreak_probability(model, stacked)
    return scored.select("location_key", "date", "probability",
                         (F.col("probability") >= meta["threshold"]).alias("outbreak"))


def recursive_forecast(spark: SparkSession, data_dir: str, steps: int = 12, bundle_path: str | None = None) -> DataFrame:
    """Multi-step malaria forecast per county from the saved network.

    The first window holds the last 12 months of climate and cases.  Each
    prediction, clipped to the observed range, enters the next window together
    with the climate of the same month a year before.
    """
    filled = _filled(spark, data_dir)
    _, meta = load_bundle(spark, bundle_path or shared_bundle(spark, data_dir, filled))
    filled = filled.na.drop(subset=CLIMATE + [TARGET])
    bounds = filled.agg(F.min(TARGET).alias("lo"), F.max(TARGET).alias("hi")).first()

    def in_order(rows: DataFrame, columns: list[str], name: str) -> DataFrame:
        values = F.array(*[F.col(c).cast("double") for c in columns])
        return rows.groupBy("location_key").agg(F.array_sort(F.collect_list(F.struct("date", values.alias("v")))).alias(name))

    newest = F.row_number().over(Window.partitionBy("location_key").orderBy(F.col("date").desc()))
    last = in_order(filled.withColumn("_n", newest).filter(F.col("_n") <= LOOKBACK), CLIMATE + [TARGET], "past")
    coming = in_order(series_ops.seasonal_replay(filled, CLIMATE, steps=steps, period=12, step_base=1), CLIMATE, "coming")
    rows = last.filter(F.size("past") == LOOKBACK).join(coming, "location_key").select(
        "location_key", F.flatten(F.transform("past", lambda e: e["v"])).alias("x"),
        F.transform("coming", lambda e: e["v"]).alias("future"), F.transform("coming", lambda e: e["date"]).alias("dates"))
    rolled = ml.mlp_roll(rows, meta["network"], float(bounds["lo"] or 0.0), float(bounds["hi"] or 0.0))
    return (rolled.select("location_key", F.posexplode(F.arrays_zip("dates", "values")).alias("step", "e"))
            .select("location_key", (F.col("step") + 1).alias("step"), F.col("e.dates").alias("date"), F.col("e.values").alias("value")))


def verify_case_forecasts(spark: SparkSession, data_dir: str, steps: int = 12) -> DataFrame:
    """The malaria forecast from every month since the end of validation, beside what came.

    The network only knows training months, and a forecast only the months up
    to its origin: the climate to come is that of the same months a year before.
    """
    filled = _filled(spark, data_dir)
    split = series_ops.chronological_split(filled).select("location_key", "date", "split")
    rows = _lagged(filled).select("location_key", "date", *CLIMATE, TARGET).join(split, ["location_key", "date"])
    train = rows.filter("split = 'train'")
    bounds = train.agg(F.min(TARGET).alias("lo"), F.max(TARGET).alias("hi")).first()
    if bounds["lo"] is None:
        return _verified(rows.select("location_key", F.col("date").alias("origin"), F.lit(0).alias("step"), "date",
                                     F.lit(0.0).alias("forecast"), F.col(TARGET).alias("actual")).limit(0), 0.0, 0.0)
    network = ml.train_mlp(series_ops.lookback_windows(train, CLIMATE + [TARGET], TARGET, LOOKBACK))
    lo, hi = float(bounds["lo"]), float(bounds["hi"])
    county = Window.partitionBy("location_key").orderBy("date")
    month = F.struct(F.array(*[F.col(c).cast("double") for c in CLIMATE]).alias("climate"), F.col(TARGET).cast("double").alias("cases"))
    placed = rows.withColumns({
        "place": F.row_number().over(county), "past": F.collect_list(month).over(county.rowsBetween(1 - LOOKBACK, 0)),
        "next_split": F.lead("split").over(county)})
    last_known = (F.col("split") == "validation") & F.coalesce(F.col("next_split") != "validation", F.lit(True))
    origins = placed.filter(((F.col("split") == "test") | last_known) & (F.size("past") == LOOKBACK)).select(
        "location_key", F.col("date").alias("origin"), "place",
        F.flatten(F.transform("past", lambda m: F.concat(m["climate"], F.array(m["cases"])))).alias("x"),
        F.transform(F.sequence(F.lit(0), F.lit(steps - 1)), lambda k: F.get("past", k % LOOKBACK)["climate"]).alias("future"))
    rolled = ml.mlp_roll(origins, network, lo, hi).select(
        "location_key", "origin", "place", F.posexplode("values").alias("before", "forecast")).select(
        "location_key", "origin", (F.col("before") + 1).alias("step"), (F.col("place") + F.col("before") + 1).alias("place"), "forecast")
    actual = placed.select("location_key", "place", "date", F.col(TARGET).cast("double").alias("actual"))
    return _verified(rolled.join(actual, ["location_key", "place"]), lo, hi)


def _verified(forecasts: DataFrame, lo: float, hi: float) -> DataFrame:
    """Add the forecast's band and whether it held."""
    half = F.sqrt("step") * (forecast.Z_95 * forecast.DEFAULT_SIGMA * (hi - lo))
    banded = forecasts.withColumns({"lower": F.greatest(F.col("forecast") - half, F.lit(lo)),
                                    "upper": F.least(F.col("forecast") + half, F.lit(hi))})
    return banded.select("location_key", "origin", "step", "date", "forecast", "lower", "upper", "actual",
                         F.col("actual").between(F.col("lower"), F.col("upper")).alias("inside"))


def write_forecast_errors(spark: SparkSession, data_dir: str, path: str) -> None:
    """Write the mean absolute error and the share of bands that held, per step."""
    errors = verify_case_forecasts(spark, data_dir).groupBy("step").agg(
        F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("mean_error"),
        F.avg(F.col("inside").cast("double")).alias("coverage"))
    write_dataset(errors, path)


def _trained_classifier(spark, data_dir):
    filled = _filled(spark, data_dir)
    model, meta = load_bundle(spark, shared_bundle(spark, data_dir, filled))
    stacked, _ = _stacked(filled, meta["network"], _disasters(spark, data_dir))
    return stacked.checkpoint(eager=True), model, meta["features"]


def shap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """TreeSHAP value of every feature for every stacked county-month, with base value and margin."""
    stacked, model, names = _trained_classifier(spark, data_dir)
    shap = explain.shap_values(stacked, model, "features", ["location_key", "date"])
    name_arr = F.array(*[F.lit(n) for n in names])
    return shap.select("location_key", "date", F.posexplode("shap").alias("i", "shap_value"), "base", "margin") \
        .select("location_key", "date", F.element_at(name_arr, F.col("i") + 1).alias("feature"), "shap_value",
                F.col("base").alias("base_value"), "margin")


def global_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features ranked by mean absolute TreeSHAP value over all stacked county-months."""
    stacked, model, names = _trained_classifier(spark, data_dir)
    shap = explain.shap_values(stacked, model, "features", ["location_key", "date"])
    return explain.global_importance(shap, names).select("rank", "feature", "mean_abs_shap")


def local_explanations(spark: SparkSession, data_dir: str, min_probability: float = 0.5) -> DataFrame:
    """Top-ten surrogate weights for every county-month the classifier puts at or above ``min_probability``."""
    stacked, model, names = _trained_classifier(spark, data_dir)
    scored = ml.outbreak_probability(model, stacked)
    high = scored.filter(F.col("probability") >= min_probability).select(
        F.concat_ws("|", "location_key", F.col("date").cast("string")).alias("row_id"),
        vector_to_array("features").alias("features"))
    background = stacked.filter(F.col("split") == "train").select("features")
    out = explain.local_explanations(high, background, model, "features", "row_id", names)
    return out.select(F.split("row_id", r"\|")[0].alias("location_key"),
                      F.to_date(F.split("row_id", r"\|")[1]).alias("date"), "rank", "feature", "weight")


def select_by_rfe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursive feature elimination (100 trees, rate 0.1) over the lagged features down to ten."""
    lagged = _lagged(_filled(spark, data_dir))
    return ml.select_by_rfe(lagged, TARGET, _lag_features(lagged), keep=10, trees=100, rate=0.1)


def grid_search_classifier(spark: SparkSession, data_dir: str, grid: list[dict] | None = None,
                           folds: int = 5) -> DataFrame:
    """Cross-validated boosted-tree search (162 settings by default) on oversampled training folds.

    Returns one row per setting with its mean and per-fold F1 and the best
    setting flagged; the best setting is refitted on all training rows.
    The full grid is 810 fits of 150-350 trees, which is hours of MLlib work
    on a small cluster; pass a smaller ``grid`` for a quick search.
    """
    stacked, _ = _stacked(_filled(spark, data_dir))
    train = stacked.filter(F.col("split") == "train").select(
        F.concat_ws("|", "location_key", F.col("date").cast("string")).alias("row_id"), "label", "features")
    table, _ = ml.grid_search(train, "row_id", "features", "label", grid or ml.boosted_tree_grid(), folds=folds)
    return table
