"""Near-duplicate documents by similarity sketches, with every link confirmed on the full texts.

A document is the set of its word shingles.  Its sketch is made in rounds:
each round throws every shingle into a random place and a place keeps the
first, smallest value it gets.  After as many rounds as there are places, the
rounds fill one place each, so every place is filled even for a set of one.
Equal places of two sketches estimate the similarity with tight bounds, at a
cost that hardly grows with the size of the sketch.

Documents that agree on a whole band of places are compared on their sets.
Copies with equal sets are one node.  Each node is first compared with the
node it shares most bands with, which joins most groups.  Only bands whose
nodes are still in different groups are then compared all with all, in blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlens.llm.arrays import bounds, mix, shingle_hashes, split_words, text_slices, word_hashes
from hazardlens.llm.components import components
from hazardlens.llm.files import stored
from hazardlens.llm.text_features import from_texts
from hazardlens.session import ship_package

EMPTY = np.uint64(2 ** 64 - 1)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, ascending, and where each text's begin; case of A-Z is ignored."""
    words = split_words(pc.ascii_lower(texts))
    hashes, starts = shingle_hashes(word_hashes(words.distinct)[words.codes], words.starts, width)
    sets = [np.unique(hashes[a:b]) for a, b in zip(starts, starts[1:])]
    return (np.concatenate(sets) if sets else hashes), bounds(np.fromiter(map(len, sets), np.int64, len(sets)))


def sketches(values: np.ndarray, starts: np.ndarray, places: int) -> np.ndarray:
    """One sketch per set, a row of ``places`` values; an empty set's places stay ``EMPTY``."""
    counts = np.diff(starts)
    out = np.full((len(counts), places), EMPTY)
    flat = out.reshape(-1)
    owner = np.repeat(np.arange(len(counts)), counts)
    for round_ in range(2 * places):
        if not len(values):
            break
        hashed = mix(values + np.uint64((round_ + 1) * 0x9E3779B97F4A7C15 % 2 ** 64))
        place = (hashed % np.uint64(places)).astype(np.int64) if round_ < places else round_ - places
        np.minimum.at(flat, owner * places + place, (np.uint64(round_) << np.uint64(48)) | (hashed >> np.uint64(16)))
        rows = np.unique(owner)
        open_ = np.zeros(len(counts), bool)
        open_[rows] = (out[rows] == EMPTY).any(axis=1)
        if not open_[rows].all():
            left = open_[owner]
            values, owner = values[left], owner[left]
    return out


def band_count(similarity: float, rows: int, miss: float) -> int:
    """Bands of ``rows`` places so that a pair of this similarity agrees on none with probability ``miss`` at most."""
    return math.ceil(math.log(miss) / math.log1p(-similarity ** rows))


def _signatures(docs: DataFrame, width: int, rows: int, bands: int) -> DataFrame:
    def compute(texts: pa.Array) -> list:
        values, starts = shingle_sets(texts, width)
        sketch = sketches(values, starts, rows * bands).reshape(len(texts), bands, rows)
        keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), (len(texts), bands))
        for k in range(rows):
            keys = mix(keys * np.uint64(3) + sketch[:, :, k])
        sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values ^ np.uint64(salt)))]) for salt in (1, 2)]
        return [np.diff(starts), *((s[starts[1:]] - s[starts[:-1]]).view(np.int64) for s in sums),
                pa.ListArray.from_arrays(np.arange(0, keys.size + 1, bands, dtype=np.int32), keys.ravel().view(np.int64))]

    return from_texts(docs, ["doc_id"], compute, "n_shingles bigint, x bigint, y bigint, bands array<bigint>")


def _confirm(pairs: DataFrame, texts: DataFrame, width: int, percent: int, per_task: int = 2000) -> DataFrame:
    """The pairs (a, b) whose shingle sets overlap by at least ``percent`` percent of their union.

    The text of ``b`` is sent once to each run of up to about ``per_task`` partners.
    """
    runs = pairs.groupBy("b").agg(F.ceil(F.count("a") / per_task).alias("runs"))
    dealt = stored(pairs.join(runs, "b").select("a", "b", F.pmod(F.xxhash64("a"), "runs").alias("run")), "pairs")
    ends = (dealt.join(texts.toDF("a", "text"), "a").select("b", "run", F.lit(1).alias("side"), "a", "text").unionByName(
        dealt.select("b", "run").distinct().join(texts.toDF("b", "text"), "b")
        .select("b", "run", F.lit(0).alias("side"), F.col("b").alias("a"), "text")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one = np.zeros(0, np.uint64)
        for batch in batches:
            for part in text_slices(batch):
                values, starts = shingle_sets(part.column("text"), width)
                linked = np.zeros(part.num_rows, bool)
                for k, side in enumerate(part.column("side").to_pylist()):
                    other = values[starts[k]:starts[k + 1]]
                    if side == 0:
                        one = other
                        continue
                    at = np.searchsorted(one, other)
                    both = int((one[np.minimum(at, len(one) - 1)] == other).sum()) if len(one) else 0
                    linked[k] = 100 * both >= percent * (len(one) + len(other) - both) and both > 0
                yield part.select(["a", "b"]).filter(pa.array(linked))

    return ends.repartition("b", "run").sortWithinPartitions("b", "run", "side").mapInArrow(compare, "a bigint, b bigint")


def joined_sets(values: np.ndarray, starts: np.ndarray, percent: int, columns: int = 4096) -> np.ndarray:
    """For each set, the first of those it is joined to by links of at least ``percent`` percent similarity.

    Overlaps of all sets are matrix products over the shingles that two or more of them hold.
    """
    n, sizes = len(starts) - 1, np.diff(starts)
    _, code, times = np.unique(values, return_inverse=True, return_counts=True)
    wanted = times > 1
    column = np.cumsum(wanted)[code] - 1
    owner, kept = np.repeat(np.arange(n), sizes), wanted[code]
    column, owner = column[kept], owner[kept]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    both = np.zeros((n, n), np.float32)
    for first in range(0, int(wanted.sum()), columns):
        part = slice(*np.searchsorted(column, [first, first + columns]))
        holds = np.zeros((n, columns), np.float32)
        holds[owner[part], column[part] - first] = 1
        both += holds @ holds.T
    link = (100 * both >= percent * (sizes[:, None] + sizes[None, :] - both)) & (both > 0)
    joined = np.full(n, -1)
    for k in range(n):
        front = np.array([k]) if joined[k] < 0 else np.array([], int)
        while len(front):
            joined[front] = k
            front = np.flatnonzero(link[front].any(axis=0) & (joined < 0))
    return joined


def _compare_bands(placed: DataFrame, texts: DataFrame, width: int, percent: int, block: int = 500) -> DataFrame:
    """Links (a, b) that join different components among the nodes of each band of ``placed`` (band, id, component).

    Bands with the same nodes are compared once.  A large band is dealt into
    blocks and every pair of blocks is a task of its own; no pairs are listed.
    """
    spread = placed.groupBy("band").agg(F.count("id").alias("n"), F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("nodes"),
                                        F.min("component").alias("low"), F.max("component").alias("high"))
    once = spread.filter("low < high").groupBy("n", "nodes").agg(F.min("band").alias("band")).select(
        "band", F.ceil(F.col("n") / block).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), "blocks").cast("int")
    dealt = (placed.select("band", "id").join(once, "band").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("band", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "id"))

    def compare(group: pa.Table) -> pa.Table:
        ids = np.asarray(group.column("id").combine_chunks())
        joined = joined_sets(*shingle_sets(group.column("text").combine_chunks(), width), percent)
        linked = joined != np.arange(len(ids))
        return pa.table({"a": ids[linked], "b": ids[joined[linked]]})

    return (dealt.join(texts.toDF("id", "text"), "id").groupBy("band", "low", "high")
            .applyInArrow(compare, "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, rows: int = 7, miss: float = 1e-6) -> DataFrame:
    """Group documents (doc_id, text) linked by a similarity of ``percent`` or more.

    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable)
    and kept (whether that is the document itself) for every row.  A null or
    empty text has no shingles and is linked with nothing.  A text shorter
    than ``width`` words is one shingle.  Rows that repeat an id must repeat
    its text.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    marks = stored(_signatures(docs, width, rows, band_count(percent / 100, rows, miss)), "signatures")
    own = ["n_shingles", "x", "y"]
    copies = marks.filter("n_shingles > 0").groupBy(*own).agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands"))
    entries = stored(copies.select("id", F.explode("bands").alias("band")), "bands")
    shared = entries.groupBy("band").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last")
    members = stored(entries.join(shared.select("band", "first"), "band"), "shared-bands")
    texts = stored(docs.join(members.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi"), "texts")

    best = (members.filter("id <> first").groupBy("id", "first").count()
            .groupBy("id").agg(F.max_by("first", F.struct("count", -F.col("first"))).alias("b")))
    links = stored(_confirm(best.select(F.col("id").alias("a"), "b"), texts, width, percent), "confirmed")
    groups = stored(components(links), "groups")
    placed = members.select("band", "id").join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn(
        "component", F.coalesce("component", "id"))
    links = links.unionByName(stored(_compare_bands(placed, texts, width, percent), "confirmed"))
    groups = stored(components(links), "groups")
    return (marks.select("doc_id", *own).join(copies.select(*own, "id"), own, "left")
            .join(groups.withColumnRenamed("node", "id"), "id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def grouped_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies among all documents: three words a shingle, 85 percent alike."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), width=3, percent=85)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id.

    Of rows that repeat an id one stays.  Rows without an id are told apart by
    their text and come after all others.
    """
    # Ids of the corpus stay below those made from a text.  Texts move once, to the task of their id, where rows are left
    # out and repeated ids are found together.
    by_text = F.lit(1 << 62) + F.xxhash64("text").bitwiseAND(F.lit((1 << 61) - 1))
    named = docs.withColumn("_near_id", F.coalesce(F.col("doc_id").cast("bigint"), by_text))
    groups = stored(near_duplicates(named.select(F.col("_near_id").alias("doc_id"), "text")), "near-groups")
    copies = groups.filter("NOT kept").select(F.col("doc_id").alias("_near_id"))
    return named.join(copies, "_near_id", "left_anti").dropDuplicates(["_near_id"]).select(*docs.columns)
