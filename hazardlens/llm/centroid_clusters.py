"""Exact k-means over integer vectors, with distances ruled out by Ptolemy's inequality.

For any four points, the products of opposite sides bound the product of the
diagonals.  With two fixed pivots p and q, the distance from x to a centroid c
is therefore at least |d(x,p) d(c,q) - d(x,q) d(c,p)| / d(p,q).  Distances to
the pivots are computed once and stored beside the vectors, so most centroids
are ruled out without looking at a vector's components.  What is left is
compared in 64-bit integers, so the result does not depend on how the rows are
spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hazardlens.llm.files import stored
from hazardlens.session import ship_package

#: More than the relative error of a bound computed in doubles; bounds are lowered by it.
ROUNDING = 1e-13
#: Integer components stay below this, so that a squared distance fits in 64 bits.
LARGEST = 1 << 27


def _matrix(column: pa.Array) -> np.ndarray:
    """The rows of a list column, all of one length, as a table."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), len(values) // max(len(column), 1))


def squared(x: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Squared distance of each row to ``centre`` (one row, or one for each row of ``x``)."""
    apart = x.astype(np.int64) - centre
    return np.einsum("ij,ij->i", apart, apart)


def pivot_distances(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.stack([squared(x, p) for p in pivots], axis=1).astype(np.float64))


def lower_bounds(near: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """By row and centroid, a squared distance that the true one is never below.

    ``near`` holds the rows' distances to the pivots, which are taken in pairs:
    the first with the second, the third with the fourth and so on.
    """
    own = pivot_distances(centroids, pivots)
    best = np.zeros((len(near), len(centroids)))
    for p in range(0, len(pivots) - 1, 2):
        apart = np.sqrt(float(squared(pivots[p:p + 1], pivots[p + 1])[0]))
        if apart:
            one, two = near[:, p, None] * own[:, p + 1], near[:, p + 1, None] * own[:, p]
            np.maximum(best, (np.abs(one - two) - ROUNDING * (one + two)) / apart, out=best)
    return best * best * (1 - ROUNDING)


def nearest(x: np.ndarray, near: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each row's nearest centroid, the smaller one of equals, and its squared distance."""
    bound = lower_bounds(near, centroids, pivots)
    cluster = bound.argmin(axis=1)
    first, best = cluster.copy(), squared(x, centroids[cluster])
    for c, centre in enumerate(centroids):
        rows = np.flatnonzero((bound[:, c] <= best) & (first != c))
        distance = squared(x[rows], centre)
        closer = (distance < best[rows]) | ((distance == best[rows]) & (c < cluster[rows]))
        cluster[rows[closer]], best[rows[closer]] = c, distance[closer]
    return cluster, best


def whole_numbers(vectors: DataFrame, size: int, scale: int) -> DataFrame:
    """``vec_id`` and ``x``, the components times ``scale`` rounded down, of every vector that can be clustered.

    Vectors of another length than ``size`` are left out, and so are those
    that are null or hold a null, an infinite value or NaN.  The same goes for
    components so large that a squared distance would not fit in 64 bits.
    """
    usable = F.forall("embedding", lambda v: v.isNotNull() & (F.abs(v.cast("double") * scale) < LARGEST - 1))
    return vectors.filter((F.size("embedding") == size) & usable).select(
        "vec_id", F.transform("embedding", lambda v: F.floor(v.cast("double") * scale).cast("int")).alias("x"))


def cluster_vectors(vectors: DataFrame, start: Column, k: int = 8, rounds: int = 10, size: int = 64,
                    scale: int = 1024) -> tuple[DataFrame, np.ndarray]:
    """Cluster ``vectors`` (vec_id, embedding) around ``k`` centroids.

    The first centroids are the vectors with the smallest ``start``.  In each
    round every vector goes to its nearest centroid, and every centroid that
    has vectors moves to their mean, rounded down.  Returns vec_id, cluster and
    squared distance of each vector that ``whole_numbers`` keeps, and the final
    centroids.  Repeated rows count as often as they occur, a vector without an
    id is clustered like others, and fewer vectors than ``k`` give fewer
    centroids; without vectors there are none.  Other columns are left out.

    Only the ``k`` centroids and their sums come to the driver.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    kept = whole_numbers(vectors, size, scale)
    seeds = [r.x for r in kept.orderBy(start.asc_nulls_last(), "x").limit(k).collect()]
    fields = StructType([kept.schema["vec_id"], *StructType.fromDDL("cluster int, distance bigint")])
    centroids = pivots = np.array(seeds, np.int64).reshape(len(seeds), size)
    if not seeds:
        return spark.createDataFrame([], fields), centroids

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = pivot_distances(_matrix(batch.column("x")), pivots)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.FixedSizeListArray.from_arrays(near.ravel(), len(pivots)).cast(pa.list_(pa.float64()))],
                ["vec_id", "x", "near"])

    measured = stored(kept.mapInArrow(measure, StructType([*kept.schema, *StructType.fromDDL("near array<double>")])), "vectors")

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), size + 1), np.int64)  # the last column counts
        for batch in batches:
            x = _matrix(batch.column("x"))
            cluster, _ = nearest(x, _matrix(batch.column("near")), centroids, pivots)
            for c in range(len(centroids)):
                own = x[cluster == c]
                sums[c] += np.append(own.sum(axis=0, dtype=np.int64), len(own))
        at = np.indices(sums.shape).reshape(2, -1).astype(np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(at[0]), pa.array(at[1]), pa.array(sums.ravel())],
                                         ["cluster", "place", "total"])

    for _ in range(rounds):
        sums = np.zeros((len(centroids), size + 1), np.int64)
        for row in (measured.mapInArrow(totals, "cluster int, place int, total bigint")
                    .groupBy("cluster", "place").agg(F.sum("total").alias("total")).collect()):
            sums[row.cluster, row.place] = row.total
        count = sums[:, -1:]
        centroids = np.where(count > 0, sums[:, :-1] // np.maximum(count, 1), centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = nearest(_matrix(batch.column("x")), _matrix(batch.column("near")), centroids, pivots)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster.astype(np.int32)),
                                              pa.array(distance)], fields.names)

    return stored(measured.mapInArrow(assign, fields), "clusters"), centroids


def clustered_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every embedding, how tight its cluster and the whole clustering are, and a digest of its centroid."""
    order = F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")), 256)
    rows, centroids = cluster_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), order)
    digests = spark.createDataFrame(
        [(c, hashlib.sha256(",".join(map(str, x)).encode()).hexdigest()) for c, x in enumerate(centroids.tolist())],
        "cluster int, centroid_sha256 string")
    inertia = rows.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    # One row per centroid.
    by_cluster = digests.join(inertia, "cluster").withColumn("inertia", inertia.agg(F.sum("cluster_inertia")).scalar())
    return rows.join(F.broadcast(by_cluster), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
