"""Quality rules: fixed limits on counts of a text, and a calibrated n-gram classifier with a fixed threshold.

The counts are of whole texts.  Words are runs of anything but ASCII white
space.  The classifier is a logistic regression over hashed word and character
n-grams, fitted on labelled documents and calibrated on others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlens.llm.arrays import SPACE, mix, pieces, split_words, text_buffer
from hazardlens.llm.text_features import (
    SIZE, LinearModel, descend, first_by_hash, from_texts, probabilities, sample_features)

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
WINDOW = 8


def _within(mask: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """How many marks fall between neighbouring edges."""
    return np.diff(np.concatenate([[0], np.cumsum(mask)])[edges])


def _repeated(keys: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Which keys occur at least twice with the same owner."""
    both = mix(keys + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(both)
    same = both[order][1:] == both[order][:-1]
    out = np.zeros(len(keys), bool)
    out[order[1:][same]] = out[order[:-1][same]] = True
    return out


def repeated_words(codes: np.ndarray, starts: np.ndarray, width: int = WINDOW) -> np.ndarray:
    """By text, the words inside windows of ``width`` (a power of two) words that occur twice or more in the text."""
    keys, owner = mix(codes.astype(np.uint64) + np.uint64(1)), np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    if len(keys) < width:
        return np.zeros(len(starts) - 1, np.int64)
    step = 1
    while step < width:
        keys = mix(keys[:-step] * np.uint64(3) + mix(keys[step:]))
        step *= 2
    inside = np.flatnonzero(owner[:len(keys)] == owner[width - 1:])
    begin = inside[_repeated(keys[inside], owner[inside])]
    change = np.zeros(len(codes) + 1, np.int64)
    np.add.at(change, begin, 1)
    np.add.at(change, begin + width, -1)
    return _within(np.cumsum(change[:-1]) > 0, starts)


def repeated_lines(data: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """By text, the lines that have a word and equal an earlier line."""
    breaks = np.flatnonzero(data == 10)
    cuts = np.unique(np.concatenate([edges, breaks, breaks + 1]))
    lines = np.asarray(pieces(data, cuts).indices).astype(np.int64)
    owner = np.searchsorted(edges, cuts[:-1], "right") - 1
    worded = _within(~SPACE[data], cuts) > 0
    distinct = np.unique(owner[worded] * (len(lines) + 1) + lines[worded]) // (len(lines) + 1)
    n = len(edges) - 1
    return np.bincount(owner[worded], minlength=n) - np.bincount(distinct, minlength=n)


def text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """The counts named in ``COUNTS`` for each text; a null or empty text has zeros."""
    data, edges = text_buffer(texts)
    words = split_words(texts)
    lines = repeated_lines(data, edges) if len(data) else np.zeros(len(texts), np.int64)
    return {"n_words": np.diff(words.starts), "word_chars": _within(~SPACE[data] & (data & 0xC0 != 0x80), edges),
            "n_symbols": _within(_SYMBOL[data], edges), "n_dup_lines": lines,
            "n_repeat_words": repeated_words(words.codes, words.starts)}


def fit(x: np.ndarray, good: np.ndarray, penalty: float = 0.005) -> LinearModel:
    """Logistic regression on three quarters of the rows, calibrated on the rest by a second one on its log odds."""
    if good.all() or not good.any():
        return LinearModel(np.zeros(SIZE), 3.0 if good.any() or not len(good) else -3.0)
    held = np.arange(len(x)) % 4 == 3
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    w, b = descend(x[~held], lambda z: (sigmoid(z) - good[~held]) / (~held).sum(), penalty)
    # Targets a little inside 0 and 1 keep the scale finite when the held-out rows are separated.
    odds, n = x[held] @ w + b, [np.sum(~good[held]), np.sum(good[held])]
    if not all(n):
        return LinearModel(w, b)
    target = np.where(good[held], (n[1] + 1) / (n[1] + 2), 1 / (n[0] + 2))
    a, c = descend(odds[:, None], lambda z: (sigmoid(z) - target) / held.sum(), 0.0, steps=500)
    return LinearModel(w, b, max(float(a[0]), 1e-3), c)


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 6000) -> LinearModel:
    """Fit on at most ``max_rows`` documents that have a ``quality`` of 0 or 1 in ``labels`` (doc_id, quality)."""
    known = labels.filter("quality IS NOT NULL").select("doc_id", "quality")
    x, quality = sample_features(docs, first_by_hash(known, max_rows), "quality")
    return fit(x, quality == 1)


def apply_rules(docs: DataFrame, model: LinearModel, keep: list[str], min_probability: float = 0.5,
                min_words: int = 20, max_repeat_percent: int = 30) -> DataFrame:
    """The counts of each text, whether they break a limit, its probability of being good and whether it is kept.

    Returns these beside the columns ``keep``, for every row of ``docs``.  A
    null or empty text has no words, so it breaks the first limit.
    """
    counted = from_texts(
        docs, keep, lambda texts: [*(x.astype(np.int64) for x in text_counts(texts).values()), probabilities(texts, model)],
        ", ".join(f"{c} bigint" for c in COUNTS) + ", probability double")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return counted.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("probability") >= min_probability))


def ruled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return apply_rules(docs, train(docs, spark.read.parquet(f"{data_dir}/labels.parquet")), ["doc_id"])


def keep_by_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that pass all rules, which are learnt from the whole table ``documents``, bad texts included."""
    marked = docs.select(F.struct(*docs.columns).alias("_row"))
    model = train(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"))
    return apply_rules(marked, model, ["_row"]).filter("kept").select("_row.*")
