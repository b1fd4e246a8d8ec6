"""Token ids of documents packed into training sequences of a fixed length.

Each task packs the documents that it encodes, in one pass and without a
shuffle.  It keeps a fixed number of sequences open and puts each piece into
the one with the least free space that still holds it.  If none does, a new
sequence is opened, and the fullest open one is closed if there are too many.
Pieces of one slice of text are placed longest first, which leaves short ones
to fill the gaps.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hazardlens.llm.arrays import bounds, text_slices
from hazardlens.llm.word_encoding import SLICE_BYTES, encoder
from hazardlens.session import ship_package

#: Sequence numbers of one task; the task's own number comes before them.
NUMBERS = 1 << 36


class OpenSequences:
    """At most ``limit`` part-filled sequences of ``size`` tokens, found by their free space.

    Bit ``f`` of ``spaces`` is set while a sequence with ``f`` free places is open.
    """

    def __init__(self, size: int, limit: int):
        self.size, self.limit = size, limit
        self.by_space: list[list[int]] = [[] for _ in range(size + 1)]
        self.spaces = self.open = self.opened = 0

    def _take(self, space: int) -> int:
        found = self.by_space[space].pop()
        if not self.by_space[space]:
            self.spaces ^= 1 << space
        self.open -= 1
        return found

    def place(self, length: int) -> tuple[int, int]:
        """The sequence that takes a piece of ``length`` tokens, and the piece's offset in it."""
        fitting = self.spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            if self.open == self.limit:
                self._take((self.spaces & -self.spaces).bit_length() - 1)
            sequence, space = self.opened, self.size
            self.opened += 1
        left = space - length
        if left:
            self.by_space[left].append(sequence)
            self.spaces |= 1 << left
            self.open += 1
        return sequence, self.size - space


def cut_pieces(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pieces of at most ``size`` tokens of each document: the document's row, the first token in it and the length.

    Only documents longer than ``size`` are cut; all their pieces but the first are full.
    """
    counts = np.maximum(-(-lengths // size), 1)
    row = np.repeat(np.arange(len(lengths)), counts)
    number = np.arange(len(row)) - bounds(counts)[row]
    first = lengths - (counts - 1) * size
    return row, np.where(number > 0, first[row] + (number - 1) * size, 0), np.where(number > 0, size, first[row])


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, size: int = 1024, open_sequences: int = 4096) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into sequences of at most ``size`` tokens.

    ``tokenizer`` is a tokenizers file that every executor can open; ``end_id``
    follows each document.  Returns one row per piece: doc_id, piece (from 0),
    start (the document's tokens before it), length, ids (32-bit little-endian),
    sequence_id and offset.  The pieces of a sequence fill it from 0 without
    gaps.  A null or empty text is a piece that holds only ``end_id``; repeated
    rows and rows without an id are packed like others; an empty table gives no
    pieces.  Other columns are left out.

    A task leaves a few sequences part-filled, so small tables are packed best
    in few partitions.
    """
    ship_package(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    schema = StructType([docs.schema["doc_id"], *StructType.fromDDL(
        "piece int, start bigint, length bigint, ids binary, sequence_id bigint, offset bigint")])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = OpenSequences(size, open_sequences)
        before = TaskContext.get().partitionId() * NUMBERS
        for batch in batches:
            for part in text_slices(batch, max_bytes=SLICE_BYTES):
                ids, starts = encoder(tokenizer).encode(part.column("text"))
                ids = np.insert(ids, starts[1:], end_id).astype("<u4")
                starts = starts + np.arange(len(starts))
                row, start, length = cut_pieces(np.diff(starts), size)
                order = np.argsort(-length, kind="stable")
                place = np.empty((len(order), 2), np.int64)
                place[order] = [sequences.place(n) for n in length[order].tolist()]
                edges = bounds(length) * 4
                tokens = pa.Array.from_buffers(pa.large_binary(), len(row), [
                    None, pa.py_buffer(edges), pa.py_buffer(ids)]).cast(pa.binary())
                first = np.flatnonzero(np.diff(row, prepend=-1))
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id").take(pa.array(row)),
                    pa.array((np.arange(len(row)) - first[row]).astype(np.int32)), pa.array(start), pa.array(length),
                    tokens, pa.array(before + place[:, 0]), pa.array(place[:, 1])], schema.names)

    return docs.mapInArrow(pack, schema)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document stands in sequences of 1,024 tokens, and a checksum of its ids."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    packed = pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=2)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
