"""A text quality classifier that needs trusted good texts but no bad ones.

Positive-unlabelled learning: the trusted texts are positives, and a sample of
the corpus is a mixture of positives and negatives.  The share of positives in
the whole corpus is estimated first.  The classifier then minimises the
non-negative unbiased risk: the risk on positives, weighted by that share, plus
the corpus's risk as negatives less what its positives contribute to it, which
is kept from falling below zero.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlens.llm.text_features import (
    SIZE, LinearModel, descend, first_by_hash, from_texts, probabilities, sample_features)

#: The third of all documents whose labels are kept for measuring.
HELD_OUT = "crc32(cast(doc_id AS string)) % 3 = 1"


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _thresholds(positive: np.ndarray, least: float = 0.05) -> np.ndarray:
    """Thresholds that leave all, and down to ``least``, of the positives' scores above them."""
    return np.quantile(positive, np.linspace(0, 1 - least, 100))


def _share_of_positives(positive: np.ndarray, above: np.ndarray, n: int) -> float:
    """The share of positives among ``n`` rows, of which ``above`` score over each threshold.

    Above any threshold, the rows hold at least the positives' share of the
    mixture.  The smallest ratio of the two tails bounds that share from above;
    a margin for chance keeps small tails from deciding.
    """
    p = 1 - np.searchsorted(np.sort(positive), _thresholds(positive)) / len(positive)
    u = above / n
    best = np.argmin((u + np.sqrt(1 / len(positive)) + np.sqrt(1 / n)) / p)
    return float(np.clip(u[best] / p[best], 0.01, 0.99))


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of positives in the unlabelled scores, from scores not used for fitting."""
    above = len(unlabelled) - np.searchsorted(np.sort(unlabelled), _thresholds(positive))
    return _share_of_positives(positive, above, len(unlabelled))


def fit(x: np.ndarray, trusted: np.ndarray, prior: float, penalty: float = 0.005) -> LinearModel:
    """Fit on feature rows of which ``trusted`` are positive and the others a mixture with a share ``prior`` of positives."""
    n_p, n_u = max(trusted.sum(), 1), max((~trusted).sum(), 1)

    def risk(z: np.ndarray) -> np.ndarray:
        as_positive, as_negative = _sigmoid(z) - 1, _sigmoid(z)
        loss = np.logaddexp(0, z)
        negative = loss[~trusted].sum() / n_u - prior * loss[trusted].sum() / n_p
        sign = 1.0 if negative >= 0 else -1.0
        return np.where(trusted, prior / n_p * ((as_positive if sign > 0 else 0) - sign * as_negative),
                        sign * as_negative / n_u)

    return LinearModel(*descend(x, risk, penalty))


def corpus_prior(docs: DataFrame, x: np.ndarray, trusted: np.ndarray) -> float:
    """The share of positives among all ``docs``.

    A plain classifier of trusted against other rows is fitted on half of
    ``x``.  The trusted rows of the other half give the thresholds, and every
    document is scored to count how many lie above each.
    """
    half = np.arange(len(x)) % 2 == 0
    if not all(part.any() for part in (trusted[half], trusted[~half], ~trusted[half])):
        return 0.5
    model = LinearModel(*descend(x[half], lambda z: (_sigmoid(z) - trusted[half]) / np.where(
        trusted[half], trusted[half].sum(), (~trusted[half]).sum()), 0.01))
    positive = _sigmoid(x[~half & trusted] @ model.weights + model.intercept)
    cuts = _thresholds(positive)
    passed = np.zeros(len(cuts) + 1)
    for row in (from_texts(docs, [], lambda texts: [np.searchsorted(cuts, probabilities(texts, model), "right")], "passed bigint")
                .groupBy("passed").agg(F.count("passed").alias("n")).collect()):
        passed[row.passed] = row.n
    return _share_of_positives(positive, np.cumsum(passed[::-1])[::-1][1:], passed.sum())


def train(docs: DataFrame, trusted: DataFrame, max_trusted: int = 3000, max_others: int = 5000) -> LinearModel:
    """Fit on at most ``max_trusted`` documents listed in ``trusted`` and ``max_others`` of ``docs``.

    The share of good texts is estimated from all of ``docs``.
    """
    rows = first_by_hash(trusted.select("doc_id", F.lit(1).alias("trusted")), max_trusted).unionByName(
        first_by_hash(docs.select("doc_id", F.lit(0).alias("trusted")), max_others))
    x, mark = sample_features(docs, rows, "trusted")
    known = mark == 1
    if known.all() or not known.any():
        return LinearModel(np.zeros(SIZE), 3.0 if known.any() else 0.0)
    return fit(x, known, corpus_prior(docs, x, known))


def score(docs: DataFrame, model: LinearModel, keep: list[str]) -> DataFrame:
    """``score``, the probability that a document is good, beside the columns ``keep`` of ``docs``.

    Every row gets a score.  A null or empty text has no n-grams and gets the
    score of the shortest possible text.
    """
    return from_texts(docs, keep, lambda texts: [probabilities(texts, model)], "score double")


def _trained(spark: SparkSession, docs: DataFrame, data_dir: str) -> LinearModel:
    good = spark.read.parquet(f"{data_dir}/labels.parquet").filter(f"quality = 1 AND NOT ({HELD_OUT})")
    return train(docs, good)


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt without the labels of the held-out third."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return score(docs, _trained(spark, docs, data_dir), ["doc_id"]).select(
        "doc_id", F.expr(HELD_OUT).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that score at least one half."""
    marked = docs.select(F.struct(*docs.columns).alias("_row"))
    return score(marked, _trained(spark, docs, data_dir), ["_row"]).filter("score >= 0.5").select("_row.*")
