"""An index from text fragments to emergency reports, for searches that need not read every text.

The searched fields of a report form one lower-case text, with line breaks
between the fields.  The index holds, for every three characters that follow
one another, the reports and the places where they stand; the last two
characters of a text are held as shorter fragments.  A term stands in a report
where all its fragments stand at the right distances, so matches are exact
without the texts.  Reports are dealt evenly before they are indexed, however the
table is stored, and each task sorts its part by fragment.  Fragments, which
take far more room than the texts, never move: a search reads only the places
of each part that hold the fragments asked for.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlens.operators.ordering import with_global_rank
from hazardlens.operators.reports import SEARCH_FIELDS
from hazardlens.session import ship_package
from hazardlens.sources.tables import write_dataset

LENGTH = 3
#: Characters to index at once, which bounds the places in one row unless a single text is longer.
SLICE = 1 << 20
#: Reports in one part of a stored index.
PART_ROWS = 10_000


def _placed(ids: pa.Array, texts: list[str]) -> pa.RecordBatch:
    """Every fragment of ``texts`` with the ids of the texts that hold it and its places there, one pair per occurrence."""
    lengths = np.array([len(t) for t in texts])
    # One more than the code point, so that 0 stands for the end of the text; 21 bits hold any.
    chars = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.int64) + 1
    owner = np.repeat(np.arange(len(texts)), lengths)
    place = np.arange(len(chars)) - (np.cumsum(lengths) - lengths)[owner]
    key = np.zeros(len(chars), np.int64)
    for k in range(LENGTH):
        key = key << 21 | np.where(place + k < lengths[owner], np.roll(chars, -k), 0)
    order = np.argsort(key, kind="stable")
    first = np.flatnonzero(np.diff(key[order], prepend=-1))
    codes = [key[order[first]] >> 21 * k & (1 << 21) - 1 for k in reversed(range(LENGTH))]
    edges = pa.array(np.append(first, len(order)), pa.int32())
    return pa.RecordBatch.from_pydict({
        "fragment": pa.array(["".join(chr(c - 1) for c in one if c) for one in zip(*(c.tolist() for c in codes))], pa.string()),
        "report_ids": pa.ListArray.from_arrays(edges, ids.take(pa.array(owner[order]))),
        "places": pa.ListArray.from_arrays(edges, pa.array(place[order] + 1, pa.int32()))})


def fragments(raw: DataFrame) -> DataFrame:
    """The fragments of all reports: fragment, report_ids and places (from 1), the k-th place being in the k-th report.

    A fragment has a row for each slice of reports that holds it.  Missing fields count as empty.
    """
    ship_package(raw.sparkSession)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column("report_id"), batch.column("text").to_pylist()
            full = np.cumsum([len(t) for t in texts]) // SLICE
            edges = [0, *(np.flatnonzero(np.diff(full)) + 1).tolist(), len(texts)]
            for start, end in zip(edges, edges[1:]):
                if end > start:
                    yield _placed(ids[start:end], texts[start:end])

    text = F.lower(F.concat_ws("\n", *[F.coalesce(F.col(c), F.lit("")) for c in SEARCH_FIELDS]))
    return raw.select("report_id", text.alias("text")).mapInArrow(
        index, f"fragment string, report_ids array<{dict(raw.dtypes)['report_id']}>, places array<int>")


def write_report_index(raw: DataFrame, path: str) -> None:
    """Store the index of ``raw`` reports, each file sorted by fragment and made from about ``PART_ROWS`` reports."""
    dealt = raw.select("report_id", *SEARCH_FIELDS).repartition(max(1, math.ceil(raw.count() / PART_ROWS)))
    write_dataset(fragments(dealt).sortWithinPartitions("fragment"), path)


def reports_with(index: DataFrame, terms: list[str]) -> DataFrame:
    """The ids of the reports that hold every one of ``terms`` (lower case, at least one) in some field."""
    asked = []
    for number, term in enumerate(terms):
        # Fragments side by side, and one that ends with the term, cover all of its characters.
        starts = {*range(0, max(len(term) - LENGTH, 0), LENGTH), max(len(term) - LENGTH, 0)}
        asked += [(number, start, term[start:start + LENGTH], len(starts)) for start in sorted(starts)]
    whole = sorted({fragment for _, _, fragment, _ in asked if len(fragment) == LENGTH})
    wanted = F.col("fragment").isin(whole)
    for fragment in sorted({fragment for _, _, fragment, _ in asked if len(fragment) < LENGTH}):
        wanted = wanted | F.col("fragment").startswith(fragment)
    parts = F.array(*[F.struct(F.lit(number).alias("term"), F.lit(start).alias("start"), F.lit(fragment).alias("fragment"),
                               F.lit(needed).alias("needed")) for number, start, fragment, needed in asked])
    met = index.filter(wanted).select(F.explode(F.filter(parts, lambda p: F.col("fragment").startswith(p["fragment"]))).alias("part"),
                                      F.arrays_zip("report_ids", "places").alias("found"))
    at = met.select("part.term", "part.needed", "part.start", F.explode("found").alias("at")).select(
        "term", "needed", "start", "at.report_ids", "at.places").toDF("term", "needed", "start", "report_id", "place")
    # Rows that repeat a report repeat its fragments, so each part of a term counts once.
    held = at.groupBy("report_id", "term", "needed", (F.col("place") - F.col("start")).alias("begins")).agg(
        F.count_distinct("start").alias("n")).filter("n = needed")
    return held.groupBy("report_id").agg(F.count_distinct("term").alias("n")).filter(F.col("n") == len(terms)).select("report_id")


def search_index(state: DataFrame, index: DataFrame, text: str = "", **facets: str) -> DataFrame:
    """Reports of the current ``state`` whose fields hold every term of ``text`` (any case), newest first.

    ``facets`` filter columns of ``state`` exactly.  Without a term, all
    reports match.
    """
    rows = state
    for name, value in facets.items():
        rows = rows.filter(F.col(name) == value)
    terms = sorted(set(text.lower().split()))
    if terms:
        rows = rows.join(reports_with(index, terms), "report_id", "left_semi")
    ranked = with_global_rank(rows.select("report_id", "created_at"), [F.col("created_at").desc(), F.col("report_id").desc()])
    return ranked.select("rank", "report_id", "created_at")
