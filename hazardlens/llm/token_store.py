"""Token ids in compressed files that open any document on its own.

Documents are encoded in ascending id order into one file per range of ids.
Each document is its own zstandard frame, so a short read returns it; a
dictionary trained on a sample of id arrays, shared by all files, makes up
for the short frames.

File format: a header of 24 bytes (``TOKS``, version 1 and bytes per id as
16-bit numbers, the first 16 bytes of the dictionary's SHA-256), then the
frames.  Beside the files, ``dictionary`` holds the zstandard dictionary and
``index`` is a Parquet table with the file, offset and size of each document.
"""

from __future__ import annotations

import hashlib
import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazardlens.llm.arrays import text_slices
from hazardlens.llm.files import create, open_ranges, read_runs
from hazardlens.llm.word_encoding import SLICE_BYTES, encoder
from hazardlens.session import run_folder, ship_package

INDEX = ("doc_id bigint, part int, file string, offset bigint, n_bytes int, n_tokens bigint, "
         "start_in_part bigint")
MAGIC = b"TOKS"


def _train(spark: SparkSession, docs: DataFrame, tokenizer: str, dtype: str, sample: int, size: int) -> bytes:
    """A zstandard dictionary from the first 4,096 ids of ``sample`` documents, taken in the order of a hash."""
    import zstandard

    def ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, max_bytes=SLICE_BYTES):
                found, starts = encoder(tokenizer).encode(part.column("text"))
                yield pa.RecordBatch.from_arrays([pa.array(
                    [found[a:min(b, a + 4096)].astype(dtype).tobytes() for a, b in zip(starts, starts[1:])],
                    pa.binary())], ["ids"])

    chosen = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = [r.ids for r in docs.join(F.broadcast(chosen), "doc_id", "left_semi").select("text")
            .mapInArrow(ids, "ids binary").limit(sample).collect()]
    try:
        return zstandard.train_dictionary(size, [bytes(r) for r in rows if len(r) >= 8]).as_bytes()
    except zstandard.ZstdError:  # too few or too uniform samples to learn from
        return b""


def write_tokens(docs: DataFrame, tokenizer: str, folder: str, end_id: int | None = None, sample: int = 2000,
                 dictionary_bytes: int = 65_536) -> DataFrame:
    """Encode ``docs`` (doc_id, text) into files under ``folder`` and return their index.

    ``tokenizer`` is a tokenizers file that every executor can open.
    ``end_id`` is appended to each document.  A null text is empty, rows that
    repeat an id are stored one after the other, and an empty table gives an
    empty index.  A task that runs again writes a new file; the index names
    only files of tasks whose output Spark committed.
    """
    import zstandard
    from tokenizers import Tokenizer

    spark = docs.sparkSession
    ship_package(spark)
    largest = max(Tokenizer.from_file(tokenizer).get_vocab_size(), (end_id or 0) + 1)
    dtype = "<u2" if largest <= 1 << 16 else "<u4"
    docs = docs.select("doc_id", "text")
    shared = _train(spark, docs, tokenizer, dtype, sample, dictionary_bytes)
    header = MAGIC + struct.pack("<HH", 1, int(dtype[-1])) + hashlib.sha256(shared).digest()[:16]
    with create(f"{folder}/dictionary") as out:
        out.write(shared)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        name = f"tokens-{task.partitionId():05d}-{task.taskAttemptId()}"
        press = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(shared) if shared else None)
        offset, done, file = len(header), 0, None
        try:
            for batch in batches:
                for part in text_slices(batch, max_bytes=SLICE_BYTES):
                    if file is None:
                        file = create(f"{folder}/{name}")
                        file.write(header)
                    ids, starts = encoder(tokenizer).encode(part.column("text"))
                    ids, ending = ids.astype(dtype), np.array([] if end_id is None else [end_id], dtype).tobytes()
                    frames = [press.compress(ids[a:b].tobytes() + ending) for a, b in zip(starts, starts[1:])]
                    file.write(b"".join(frames))
                    sizes = np.fromiter(map(len, frames), np.int64, len(frames))
                    counts = np.diff(starts) + (end_id is not None)
                    yield pa.RecordBatch.from_arrays([
                        part.column("doc_id").cast(pa.int64()), pa.array([task.partitionId()] * len(frames), pa.int32()),
                        pa.array([name] * len(frames)), pa.array(offset + np.cumsum(sizes) - sizes),
                        pa.array(sizes.astype(np.int32)), pa.array(counts),
                        pa.array(done + np.cumsum(counts) - counts)],
                        ["doc_id", "part", "file", "offset", "n_bytes", "n_tokens", "start_in_part"])
                    offset, done = offset + int(sizes.sum()), done + int(counts.sum())
        finally:
            if file is not None:
                file.close()

    (docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(write, INDEX)
     .write.parquet(f"{folder}/index"))
    return spark.read.schema(INDEX).parquet(f"{folder}/index")


def read_tokens(spark: SparkSession, folder: str, digest, schema: str, index: DataFrame | None = None) -> DataFrame:
    """Apply ``digest`` to the stored ids of each document named in ``index`` (all documents by default).

    ``digest`` takes a NumPy array of ids and returns a tuple of the columns
    in ``schema``.  They follow doc_id, ``start`` (ids of all documents
    before it) and n_tokens.
    """
    import zstandard

    every = spark.read.schema(INDEX).parquet(f"{folder}/index")
    with open_ranges(f"{folder}/dictionary") as file:
        shared = file.read()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expand = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(shared) if shared else None)
        mark = hashlib.sha256(shared).digest()[:16]
        for batch in batches:
            files, found = np.asarray(batch.column("file")), []
            edges = np.flatnonzero(np.concatenate([[True], files[1:] != files[:-1], [True]])) if len(files) else []
            for first, last in zip(edges, edges[1:]):
                rows = batch.slice(first, last - first)
                with open_ranges(f"{folder}/{files[first]}") as file:
                    head = file.read_at(24, 0)
                    if head[:4] != MAGIC or head[8:] != mark:
                        raise ValueError(f"{files[first]} was not written with this dictionary")
                    dtype = f"<u{struct.unpack_from('<H', head, 6)[0]}"
                    found += [digest(np.frombuffer(expand.decompress(x), dtype)) for x in read_runs(
                        file, rows.column("offset").to_pylist(), rows.column("n_bytes").to_pylist())]
            columns = [batch.column(c) for c in ("doc_id", "part", "start_in_part", "n_tokens")]
            more = [pa.array([x[k] for x in found]) for k in range(len(names))]
            yield pa.RecordBatch.from_arrays(columns + more, ["doc_id", "part", "start_in_part", "n_tokens", *names])

    names = spark.createDataFrame([], schema).columns
    # One row per file, so the running sum is over few rows whatever the number of documents.
    parts = every.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    rows = (index if index is not None else every).select("doc_id", "part", "file", "offset", "n_bytes", "n_tokens",
                                                           "start_in_part")
    out = rows.mapInArrow(read, f"doc_id bigint, part int, start_in_part bigint, n_tokens bigint, {schema}")
    return out.join(before, "part").select("doc_id", (F.col("before") + F.col("start_in_part")).alias("start"),
                                           "n_tokens", *names)


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the token ids of ``documents`` and describe each document as the files give it back."""
    import zlib

    folder = run_folder(spark, "tokens")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    write_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), folder, end_id=2)
    return read_tokens(spark, folder, lambda ids: (zlib.crc32(ids.astype("<u4").tobytes()),), "ids_crc32 bigint")
