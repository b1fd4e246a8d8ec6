"""Exact links between vectors of one label whose cosine reaches a threshold.

Vectors are scaled to length one, so a cosine is a distance.  Rows of a label
are dealt into blocks and every pair of blocks is compared once.  Each block
is arranged as a cover tree: nested levels of balls whose radius halves.  Two
trees are walked together.  A pair of balls too far apart is dropped, a pair
so close that all its vectors link is counted as a whole, and only what is
left is opened or, in the end, compared vector by vector.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlens.llm.components import components
from hazardlens.llm.files import stored
from hazardlens.session import ship_package

SLACK = 1e-9


class Ball(NamedTuple):
    """The vectors ``first:last`` of a tree's order, all within ``radius`` of ``centre``."""
    first: int
    last: int
    centre: np.ndarray
    radius: float
    inner: tuple["Ball", ...]


def cover_tree(vectors: np.ndarray, radius: float = 1.0, leaf: int = 32) -> tuple[np.ndarray, Ball]:
    """An order of the vectors and the ball that holds them all; each level splits a ball into balls of half its radius.

    Centres of a level lie farther apart than its radius.  Balls of at most
    ``leaf`` vectors, and those with a radius below 0.01, are not split.
    """
    def split(rows: np.ndarray, first: int, radius: float) -> tuple[np.ndarray, Ball]:
        centre = vectors[rows[0]]
        reach = float(np.sqrt(np.maximum(2 - 2 * (vectors[rows] @ centre), 0)).max())
        if len(rows) <= leaf or reach < 0.01:
            return rows, Ball(first, first + len(rows), centre, reach, ())
        while radius >= reach:
            radius /= 2
        order, inner, left, at = [], [], rows, first
        bound = 1 - radius * radius / 2
        loose = []
        while len(left):
            near = vectors[left] @ vectors[left[0]] >= bound
            near[0] = True
            members, left = left[near], left[~near]
            if len(members) <= 2:
                loose.append(members)  # far from the rest: kept together, so that spread-out data gives few balls
                continue
            rows_, ball = split(members, at, radius / 2)
            order.append(rows_)
            inner.append(ball)
            at += len(members)
        if loose:
            rest = np.concatenate(loose)
            for k in range(0, len(rest), 512):
                few = rest[k:k + 512]
                far = float(np.sqrt(np.maximum(2 - 2 * (vectors[few] @ vectors[few[0]]), 0)).max())
                inner.append(Ball(at, at + len(few), vectors[few[0]], far, ()))
                order.append(few)
                at += len(few)
        return np.concatenate(order), Ball(first, at, centre, reach, tuple(inner))

    return split(np.arange(len(vectors)), 0, radius)


def _root(parent: np.ndarray, k: int) -> int:
    while parent[k] != k:
        parent[k] = parent[parent[k]]
        k = parent[k]
    return k


def linked(a: np.ndarray, b: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For unit vectors ``a`` and ``b``: links of each row of a, links of each row of b, and a representative per row.

    Rows of ``a`` then ``b`` have equal representatives if links between the
    two join them.
    """
    reach = np.sqrt(2 - 2 * cosine)
    order_a, tree_a = cover_tree(a)
    order_b, tree_b = cover_tree(b)
    a, b = a[order_a], b[order_b]
    links = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    parent = np.arange(len(a) + len(b))

    def join(rows_a: np.ndarray, rows_b: np.ndarray) -> None:
        for i, j in zip(rows_a.tolist(), rows_b.tolist()):
            x, y = _root(parent, i), _root(parent, len(a) + j)
            parent[max(x, y)] = min(x, y)

    todo = [(tree_a, tree_b)]
    while todo:
        one, two = todo.pop()
        apart = np.linalg.norm(one.centre - two.centre)
        if apart > reach + one.radius + two.radius + SLACK:
            continue
        here, there = slice(one.first, one.last), slice(two.first, two.last)
        if apart + one.radius + two.radius < reach - SLACK:
            links[0][here] += two.last - two.first
            links[1][there] += one.last - one.first
            join(np.arange(one.first, one.last), np.full(one.last - one.first, two.first))
            join(np.full(two.last - two.first, one.first), np.arange(two.first, two.last))
        elif one.inner and (one.radius >= two.radius or not two.inner):
            todo += [(x, two) for x in one.inner]
        elif two.inner:
            todo += [(one, x) for x in two.inner]
        else:
            close = a[here] @ b[there].T >= cosine
            links[0][here] += close.sum(axis=1)
            links[1][there] += close.sum(axis=0)
            # One link per row and column, and those that tie the rows together, are enough to know who belongs together.
            rows, columns = np.nonzero(close)
            join(rows + one.first, columns + two.first)
    roots = np.array([_root(parent, k) for k in range(len(parent))])
    place = np.concatenate([order_a, len(a) + order_b])
    out = np.empty(len(place), np.int64)
    out[place] = place[roots]
    counts = np.empty_like(links[0]), np.empty_like(links[1])
    counts[0][order_a], counts[1][order_b] = links
    return *counts, out


def link_vectors(vectors: DataFrame, cosine: float = 0.93, block_rows: int = 8192) -> DataFrame:
    """Links of each row of ``vectors`` (vec_id, embedding, label) with others of its label, and the group it belongs to.

    Returns vec_id, n_links, component_id (the smallest vec_id reachable) and
    kept (whether that is the vector itself).  Rows without an id or a label, and
    vectors that are null, all zero, or hold a null or a number that is not
    finite, link with nothing; so do vectors of different lengths.  Rows
    that repeat an id repeat its vector and label; they are one vector, and each
    of them reports its links.  The number of blocks of a label follows from its count, so a
    label of any size is spread over tasks of bounded size.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("v"))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(
        F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0), F.lit(False))
    valid = rows.filter(usable).dropDuplicates(["vec_id"]).withColumn("size", F.size("v"))
    blocks = valid.groupBy("label", "size").agg(F.ceil(F.count("vec_id") / block_rows).cast("int").alias("blocks"))
    # The row of block k goes to every pair of blocks that k is part of.
    dealt = (valid.join(blocks, ["label", "size"]).withColumn("own", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("vec_id", "label", "size", "v", "own", F.least("own", "other").alias("low"),
                     F.greatest("own", "other").alias("high")))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        unit = np.stack(group["v"].to_numpy())
        unit = unit / np.abs(unit).max(axis=1, keepdims=True)
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        ids, own = group["vec_id"].to_numpy(), group["own"].to_numpy()
        same = group["low"].iloc[0] == group["high"].iloc[0]
        one = np.flatnonzero(own == group["low"].iloc[0])
        two = one if same else np.flatnonzero(own == group["high"].iloc[0])
        if not len(one) or not len(two):
            return pd.DataFrame({"vec_id": ids[:0], "links": ids[:0], "joined": ids[:0]})
        here, there, root = linked(unit[one], unit[two], cosine)
        if same:  # each vector also met itself, which joins its two places
            return pd.DataFrame({"vec_id": ids[one], "links": here - 1, "joined": ids[one][root[:len(one)]]})
        both = np.concatenate([ids[one], ids[two]])
        return pd.DataFrame({"vec_id": both, "links": np.concatenate([here, there]), "joined": both[root]})

    found = stored(dealt.groupBy("label", "size", "low", "high").applyInPandas(
        compare, "vec_id bigint, links bigint, joined bigint"), "vector-links")
    groups = components(found.select(F.col("vec_id").alias("a"), F.col("joined").alias("b")))
    return (vectors.select("vec_id").join(found.groupBy("vec_id").agg(F.sum("links").alias("n")), "vec_id", "left")
            .join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
            .select("vec_id", F.coalesce("n", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def linked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all ``embeddings``."""
    return link_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
