"""Ranked search for words in documents, over a compressed index that is opened only where a hit can be.

Documents are indexed in shards of bounded size.  A shard holds, for each
term, its documents in blocks of up to 128, and beside every block the largest
number of occurrences and the shortest document in it.  These bound the score
that any document of the block can get from the term.

A query takes its terms by falling bound.  Once those still to come cannot
lift a new document among the best, only documents found so far are candidates
(MaxScore).  The bounds of the blocks that would hold a candidate then reject
most of them before any of these blocks is unpacked (Block-Max).  Every task
keeps the best documents of all its shards, so that later shards are held to
the score of earlier ones, and the lists of all tasks are merged at the end.

The index is a table with one row per block: shard, term, n_docs, n_terms
(occurrences), last (number of the last document), most (occurrences in one
document), least (terms of the shortest document) and data.  The row with an
empty term lists the shard's documents, shortest first.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazardlens.llm.arrays import bounds, pieces, text_buffer, text_slices
from hazardlens.llm.files import stored
from hazardlens.session import run_folder, ship_package

INDEX = ("shard bigint, term string, n_docs bigint, n_terms bigint, last bigint, most bigint, least bigint, data binary")
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BLOCK = 128
SHARD_BYTES = 8 << 20
_UPPER = np.isin(np.arange(256), range(65, 91))
#: Digits, letters and every byte of a character beyond ASCII.
_INSIDE = np.isin(np.arange(256), [*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)])


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers in seven bits a byte, the last byte below 128, and where each begins (and the last ends)."""
    sizes = 1 + sum((values >> np.int64(7 * k) > 0).astype(np.int64) for k in range(1, 9))
    at = bounds(sizes)
    place = np.arange(at[-1]) - np.repeat(at[:-1], sizes)
    more = place < np.repeat(sizes, sizes) - 1
    return ((np.repeat(values, sizes) >> 7 * place) & 127 | more * 128).astype(np.uint8), at


def unpack(data: np.ndarray) -> np.ndarray:
    """The numbers that ``pack`` turned into bytes."""
    ends = np.flatnonzero(data < 128)
    starts = np.concatenate([[0], ends[:-1] + 1])
    place = np.arange(len(data)) - np.repeat(starts, np.diff(ends, prepend=-1))
    return np.add.reduceat((data & 127).astype(np.int64) << 7 * place, starts)


def index_shard(ids: pa.Array, texts: pa.Array, shard: int) -> pa.RecordBatch:
    """The index rows of some documents."""
    data, edges = text_buffer(texts)
    inside = _INSIDE[data]
    new = np.empty(len(data) + 1, bool)
    new[1:-1] = inside[1:] != inside[:-1]
    new[edges] = True
    cuts = np.flatnonzero(new)
    words = pieces(data + (_UPPER[data] * np.uint8(32)), cuts)
    mine = inside[cuts[:-1]]
    owner = np.searchsorted(edges, cuts[:-1][mine], "right") - 1
    sizes = np.bincount(owner, minlength=len(texts))
    order = np.argsort(sizes, kind="stable")[np.count_nonzero(sizes == 0):]
    number = np.zeros(len(texts), np.int64)
    number[order] = np.arange(len(order))
    sizes = sizes[order]

    found, times = np.unique(np.asarray(words.indices)[mine].astype(np.int64) * max(len(order), 1) + number[owner],
                             return_counts=True)
    term, doc = np.divmod(found, max(len(order), 1))
    first = np.flatnonzero(np.diff(term, prepend=-1))
    within = np.arange(len(term)) - np.repeat(first, np.diff(first, append=len(term)))
    start = np.flatnonzero(within % BLOCK == 0)
    end = np.append(start[1:], len(term))[:len(start)]
    step = np.diff(doc, prepend=0)
    step[start] = doc[start]
    packed, at = pack(np.stack([step, times], axis=1).ravel())
    blocks = pa.Array.from_buffers(pa.large_binary(), len(start), [
        None, pa.py_buffer(at[2 * np.append(start, len(term))]), pa.py_buffer(packed)]).cast(pa.binary())
    total = lambda f, x: f.reduceat(x, start) if len(start) else x[:0]
    listing = np.stack([np.asarray(ids.take(pa.array(order))), sizes]).astype("<i8").tobytes()
    columns = [
        pa.array(np.full(len(start) + 1, shard)),
        pa.concat_arrays([pa.array([""]), words.dictionary.take(pa.array(term[start])).cast(pa.string())]),
        *(pa.array(np.append([one], rest).astype(np.int64)) for one, rest in (
            (len(order), end - start), (sizes.sum(), total(np.add, times)), (len(order) - 1, doc[end - 1]),
            (0, total(np.maximum, times)), (0, sizes[doc[start]]))),
        pa.concat_arrays([pa.array([listing], pa.binary()), blocks])]
    return pa.RecordBatch.from_arrays(columns, ["shard", "term", "n_docs", "n_terms", "last", "most", "least", "data"])


def build_index(docs: DataFrame) -> DataFrame:
    """Index the whole texts of ``docs`` (doc_id, text) and return the stored index table.

    Terms are runs of ASCII letters and digits and of all other characters
    beyond ASCII; only A to Z are lower-cased.  A document without terms (a
    null or empty text) cannot be found and does not count.  Neither does one
    without an id.  Rows that repeat an id are documents of their own.
    """
    ship_package(docs.sparkSession)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in text_slices(batch, max_bytes=SHARD_BYTES):
                yield index_shard(part.column("doc_id"), part.column("text"), shard)
                shard += 1

    return stored(docs.filter("doc_id IS NOT NULL").select(F.col("doc_id").cast("bigint"), "text")
                  .mapInArrow(rows, INDEX), "lexical-index")


class Scoring:
    """Scores in whole numbers from the number of documents and of terms in all of them."""

    def __init__(self, n_docs: int, n_terms: int):
        self.n_docs, self.n_terms = n_docs, n_terms

    def weight(self, holding: int) -> int:
        """How much a term counts that ``holding`` documents hold."""
        return math.floor(1000 * math.log((2 * self.n_docs + 2) / (2 * holding + 1)))

    def share(self, times: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """What ``times`` occurrences give a document of ``sizes`` terms, before the term's weight."""
        if len(sizes) and 50 * self.n_docs * int(sizes.max()) >= 1 << 63:
            sizes = sizes.astype(object)  # Python's numbers have no largest value
        length = 50 + (50 * sizes * self.n_docs // self.n_terms).astype(np.int64)
        return 1_000_000_000 * times // (1000 * times + 20 * length)


class Shard:
    """One shard's rows, sorted by term and block, ready to be searched."""

    def __init__(self, rows: pa.Table, weights: dict[str, int], scoring: Scoring):
        terms = rows.column("term").to_pylist()
        self.data = rows.column("data").combine_chunks()
        listing = np.frombuffer(self.data[0].as_py(), "<i8").reshape(2, -1)
        self.ids, self.sizes, self.scoring, self.weights = listing[0], listing[1], scoring, weights
        self.count, self.last, most, least = (rows.column(c).to_numpy() for c in ("n_docs", "last", "most", "least"))
        factor = np.array([weights.get(t, 0) for t in terms])
        self.most = scoring.share(np.maximum(most, 1), least) * factor
        first = [k for k, t in enumerate(terms) if k and t != terms[k - 1]]
        self.blocks = {terms[a]: (a, b) for a, b in zip(first, first[1:] + [len(terms)])}
        self.top = {t: int(self.most[a:b].max()) for t, (a, b) in self.blocks.items()}
        self.opened: dict[str, tuple[np.ndarray, np.ndarray]] = {}

    def _open(self, term: str, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The documents in some blocks of a term, and what the term adds to the score of each."""
        parts = [np.frombuffer(self.data[int(k)].as_buffer(), np.uint8) for k in blocks]
        values = unpack(np.concatenate(parts)).reshape(-1, 2)
        steps, times = values[:, 0], values[:, 1]
        # The first step of a block counts from zero, so what the blocks before it add up to is taken off.
        doc = np.cumsum(steps) - np.repeat(bounds(self.last[blocks])[:-1], self.count[blocks])
        return doc, self.weights[term] * self.scoring.share(times, self.sizes[doc])

    def whole(self, term: str) -> tuple[np.ndarray, np.ndarray]:
        if term not in self.opened:
            self.opened[term] = self._open(term, np.arange(*self.blocks[term]))
        return self.opened[term]

    def search(self, terms: list[str], k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the documents that can be among the ``k`` best, given that ``least`` is needed for that."""
        terms = sorted((t for t in terms if self.top.get(t)), key=lambda t: (-self.top[t], t))
        rest = np.cumsum([0] + [self.top[t] for t in reversed(terms)])[::-1]
        score = np.zeros(len(self.ids), np.int64)
        done = 0
        while done < len(terms) and rest[done] >= least:
            doc, gain = self.whole(terms[done])
            score[doc] += gain
            done += 1
            if len(score) > k:
                least = max(least, int(np.partition(score, -k)[-k]))
        left = np.flatnonzero((score > 0) & (score + rest[done] >= least))
        # What each candidate can still get from the block that would hold it, by term.
        possible = np.zeros((len(terms) - done, len(left)), np.int64)
        place = np.zeros_like(possible)
        for row, term in enumerate(terms[done:]):
            a, b = self.blocks[term]
            place[row] = a + np.searchsorted(self.last[a:b], left)
            possible[row] = np.where(place[row] < b, self.most[np.minimum(place[row], b - 1)], 0)
        bound = score[left] + possible.sum(axis=0)
        for row, term in enumerate(terms[done:]):
            kept = bound >= least
            left, bound, possible, place = left[kept], bound[kept], possible[:, kept], place[:, kept]
            if not len(left):
                break
            doc, gain = self.opened.get(term) or (
                self._open(term, np.unique(place[row][possible[row] > 0])) if possible[row].any() else (left[:0], left[:0]))
            at = np.minimum(np.searchsorted(doc, left), max(len(doc) - 1, 0))
            own = np.where(doc[at] == left, gain[at], 0) if len(doc) else 0
            score[left] += own
            bound += own - possible[row]
        left = left[score[left] >= max(least, 1)]
        return score[left], self.ids[left]


def _by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each shard, from batches in which they stand together."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        shards = np.asarray(batch.column("shard"))
        edges = [0, *(np.flatnonzero(np.diff(shards)) + 1).tolist(), len(shards)]
        for a, b in zip(edges, edges[1:]):
            if held and b > a and held[0].column("shard")[0].as_py() != shards[a]:
                yield pa.Table.from_batches(held)
                held = []
            if b > a:
                held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def _search_block(index: DataFrame, queries: list[tuple[object, list[str]]], item_type, k: int) -> DataFrame:
    """The ``k`` best documents for each of a bounded number of queries."""
    spark = index.sparkSession
    terms = spark.createDataFrame([(t,) for t in sorted({t for _, found in queries for t in found} | {""})], "term string")
    lists = index.join(F.broadcast(terms), "term")
    counts = {r.term: r for r in lists.groupBy("term").agg(F.sum("n_docs").alias("n"), F.sum("n_terms").alias("all")).collect()}
    total = counts.pop("", None)
    scoring = Scoring(total.n if total else 0, total["all"] if total else 0)
    weights = {t: scoring.weight(r.n) for t, r in counts.items()}

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]
        for rows in _by_shard(batches):
            shard = Shard(rows, weights, scoring)
            for q, (_, found) in enumerate(queries):
                score, ids = best[q]
                more, their = shard.search(found, k, int(score[-1]) if len(score) == k else 1)
                if len(more):
                    score, ids = np.concatenate([score, more]), np.concatenate([ids, their])
                    order = np.lexsort([ids, -score])[:k]
                    best[q] = score[order], ids[order]
        sizes = [len(score) for score, _ in best]
        yield pa.RecordBatch.from_arrays([
            pa.array(np.repeat(np.arange(len(best), dtype=np.int32), sizes)),
            pa.array(np.concatenate([ids for _, ids in best])), pa.array(np.concatenate([score for score, _ in best]))],
            ["query", "doc_id", "score"])

    hits = (lists.repartition("shard").sortWithinPartitions("shard", "term", "last")
            .mapInArrow(find, "query int, doc_id bigint, score bigint"))
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    names = spark.createDataFrame([(q, item) for q, (item, _) in enumerate(queries)], f"query int, item_id {item_type}")
    return (hits.withColumn("rank", rank).filter(F.col("rank") <= k).join(F.broadcast(names), "query")
            .select("item_id", "rank", "doc_id", "score"))


def search(index: DataFrame, queries: DataFrame, k: int = 50, block: int = 1000) -> DataFrame:
    """The ``k`` documents of ``index`` that score highest for each row of ``queries`` (item_id, text).

    Returns item_id, rank (from 1), doc_id and score, which is above 0; of
    equal scores the smaller doc_id comes first.  A query counts each of its
    terms once; one without terms, or whose terms no document holds, finds
    nothing.  Queries are taken ``block`` at a time, so any number of them can
    be asked.
    """
    spark = index.sparkSession
    ship_package(spark)
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    rows = (queries.select("item_id", F.array_distinct(F.regexp_extract_all(lowered, F.lit(TERM), 0)).alias("terms"))
            .filter("size(terms) > 0").toLocalIterator())
    item_type = queries.schema["item_id"].dataType.simpleString()
    path = f"{run_folder(spark, 'hits')}/rows"
    found = None
    while few := [(r.item_id, r.terms) for r in islice(rows, block)]:
        found = _search_block(index, few, item_type, k)
        found.write.mode("append").parquet(path)
    if found is None:
        return spark.createDataFrame([], f"item_id {item_type}, rank int, doc_id bigint, score bigint")
    return spark.read.schema(found.schema).parquet(path)


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty documents that match each benchmark item best."""
    index = build_index(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return search(index, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
