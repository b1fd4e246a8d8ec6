"""Hashed n-gram frequencies of whole texts, and linear models over them.

A text is described by how often each of 4,096 buckets of n-grams occurs in
it: 2,048 for runs of three bytes, 1,024 for words and 1,024 for pairs of
words.  A word that repeats its predecessor counts only in a bucket of its
own, so one repeated word cannot stand for the whole text.  Frequencies of
short texts are damped, and three more features say by how much.  A linear
model then needs only the mean weight of a text's n-grams, so scoring never
builds the frequency table.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hazardlens.llm.arrays import SPACE, mix, split_words, text_buffer, text_slices, word_hashes
from hazardlens.session import ship_package

CHARS, WORDS, PAIRS = 2048, 1024, 1024
BUCKETS = CHARS + WORDS + PAIRS
SIZE = BUCKETS + 3
#: Bytes of text to describe at once; the arrays at work take many times as much in each task.
SLICE_BYTES = 4 << 20
#: By kind of n-gram, the number of occurrences at which a frequency is damped by half.
DAMPING = (100, 20, 20)
#: Least spread of a feature, which keeps rare buckets from getting large weights.
FLOOR = 3e-3


class LinearModel(NamedTuple):
    """Weights per bucket and an intercept; ``scale`` and ``shift`` turn the sum into calibrated log odds."""
    weights: np.ndarray
    intercept: float
    scale: float = 1.0
    shift: float = 0.0


def _ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """By kind of n-gram: the bucket of every occurrence, where each text's begin, and by how many to divide."""
    data, edges = text_buffer(texts)
    words = split_words(texts)
    hashes = mix(word_hashes(words.distinct))[words.codes]
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = hashes[1:] != hashes[:-1]
    fresh[words.starts[:-1][np.diff(words.starts) > 0]] = True

    wide = np.concatenate([data, np.zeros(2, np.uint8)]).astype(np.uint32)
    triple = (wide[:-2] << np.uint32(16)) | (wide[1:-1] << np.uint32(8)) | wide[2:]
    space = SPACE[data]
    first = ~space
    first[1:] &= space[:-1]
    first[edges[:-1][np.diff(edges) > 0]] = ~space[edges[:-1][np.diff(edges) > 0]]
    kept = np.concatenate([[True], fresh])[np.cumsum(first)]
    yield (((triple * np.uint32(2654435769)) >> np.uint32(21)).astype(np.int64)[kept],
           np.concatenate([[0], np.cumsum(kept)])[edges], np.diff(edges))

    yield ((CHARS + (hashes % np.uint64(WORDS)).astype(np.int64))[fresh],
           np.concatenate([[0], np.cumsum(fresh)])[words.starts], np.diff(words.starts))

    before = np.concatenate([np.zeros(min(1, len(hashes)), np.uint64), hashes[:-1]])
    pairs = CHARS + WORDS + 1 + (mix(before * np.uint64(3) + hashes) % np.uint64(PAIRS - 1)).astype(np.int64)
    yield np.where(fresh, pairs, CHARS + WORDS), words.starts, np.diff(words.starts)


def frequencies(texts: pa.Array) -> np.ndarray:
    """One row per text: the damped share of each bucket among the text's n-grams of that kind, then the damping."""
    out = np.zeros((len(texts), SIZE), np.float32)
    for kind, (buckets, starts, counts) in enumerate(_ngrams(texts)):
        rows = np.repeat(np.arange(len(texts)), np.diff(starts))
        found = np.bincount(rows * SIZE + buckets, minlength=len(texts) * SIZE).reshape(len(texts), SIZE)
        out += found / (counts + DAMPING[kind])[:, None]
        out[:, BUCKETS + kind] = DAMPING[kind] / (counts + DAMPING[kind])
    return out


def probabilities(texts: pa.Array, model: LinearModel) -> np.ndarray:
    """The model's probability of the positive class for each text."""
    total = np.full(len(texts), model.intercept)
    for kind, (buckets, starts, counts) in enumerate(_ngrams(texts)):
        sums = np.concatenate([[0.0], np.cumsum(model.weights[buckets])])
        total += ((sums[starts[1:]] - sums[starts[:-1]] + DAMPING[kind] * model.weights[BUCKETS + kind])
                  / (counts + DAMPING[kind]))
    return 1 / (1 + np.exp(-np.clip(model.scale * total + model.shift, -30, 30)))


def from_texts(docs: DataFrame, keep: list[str], compute, schema: str) -> DataFrame:
    """The columns ``keep`` of ``docs`` and those that ``compute`` makes from an Arrow array of their texts.

    ``schema`` names the new columns, which replace any of the same name.
    Every row stays, one by one, with its extra columns.  The texts are the
    column ``text``, or the field of that name where ``docs`` is only a column
    ``_row`` of whole rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    added = spark.createDataFrame([], schema).schema
    keep = [c for c in keep if c not in added.names]

    inside = docs.columns == ["_row"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("_row").field("text") if inside else batch.column("_text")
            first = 0
            for part in text_slices(pa.RecordBatch.from_arrays([texts], ["text"]), max_bytes=SLICE_BYTES):
                made = compute(part.column("text"))
                own = [batch.column(c).slice(first, part.num_rows) for c in keep]
                yield pa.RecordBatch.from_arrays([*own, *map(pa.array, made)], [*keep, *added.names])
                first += part.num_rows

    source = docs if inside else docs.select(*keep, F.col("text").alias("_text"))
    return source.mapInArrow(rows, StructType([source.schema[c] for c in keep] + added.fields))


def sample_features(docs: DataFrame, ids: DataFrame, extra: str) -> tuple[np.ndarray, np.ndarray]:
    """Frequencies of the documents listed in ``ids`` (a bounded sample) and their value of the column ``extra``.

    Whole texts are turned into frequencies on the executors; only those come to the driver.
    """
    ship_package(docs.sparkSession)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, max_bytes=1 << 20):
                for first in range(0, part.num_rows, 500):
                    few = part.slice(first, 500)
                    table = frequencies(few.column("text")).astype(np.float16)
                    yield pa.RecordBatch.from_arrays([pa.array([x.tobytes() for x in table], pa.binary()),
                                                      few.column("value")], ["x", "value"])

    found = (docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id")
             .select("text", F.col(extra).cast("int").alias("value")).mapInArrow(rows, "x binary, value int").toArrow())
    x, first = np.empty((found.num_rows, SIZE), np.float32), 0
    for part in found.column("x").chunks:
        for k, row in enumerate(part, first):
            x[k] = np.frombuffer(row.as_buffer(), np.float16)
        first += len(part)
    return x, found.column("value").to_numpy().astype(np.int64)


def first_by_hash(rows: DataFrame, n: int) -> DataFrame:
    """The ``n`` rows whose doc_id has the smallest hash: a repeatable random sample."""
    return rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)


def descend(x: np.ndarray, gradient, penalty: float, steps: int = 300, rate: float = 0.05) -> tuple[np.ndarray, float]:
    """Weights and intercept that minimise a loss over standardised columns by Adam, returned for the raw columns.

    ``gradient`` maps the current scores of all rows to the loss's derivative
    by each score.  The table ``x`` is standardised in place, so that the
    driver holds it only once.
    """
    mean = x.mean(axis=0)
    x -= mean
    spread = np.sqrt(np.einsum("ij,ij->j", x, x) / max(len(x), 1)) + FLOOR
    x /= spread
    w = np.zeros(x.shape[1] + 1, np.float32)
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        by_score = gradient(x @ w[:-1] + w[-1]).astype(np.float32)
        slope = np.append(by_score @ x + penalty * w[:-1], by_score.sum())
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope * slope
        w = w - rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8) * (1 - step / (steps + 1))
    raw = w[:-1] / spread
    return raw.astype(np.float64), float(w[-1] - raw @ mean)
