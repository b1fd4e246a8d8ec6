"""BPE encoding that encodes text shared between documents once.

A rolling hash over the last eight bytes picks where a text is cut, always at
the start of a word, so equal passages are cut alike wherever they stand.
Each distinct chunk of a batch is encoded once.  Where a tokenizer looks
across white space, the ids around each join are made anew from a window of
words that widens until two widths give the same ids.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from hazardlens.llm.arrays import SPACE, bounds, mix, pieces, take_runs, text_buffer, text_slices
from hazardlens.llm.word_encoding import SLICE_BYTES, TextEncoder, encoder
from hazardlens.session import ship_package

def cut_chunks(texts: pa.Array, mean_words: int = 32) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All chunks of the texts, in order, and where each text's chunks begin; together they are the texts, unchanged."""
    data, edges = text_buffer(texts)
    space = SPACE[data]
    words = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    words = words[words >= 8]
    window = np.zeros(len(words), np.uint64)
    for k in range(1, 9):
        window = (window << np.uint64(8)) | data[words - k]
    cuts = np.union1d(words[mix(window) % np.uint64(mean_words) == 0], edges)
    return pieces(data, cuts), np.searchsorted(cuts, edges)


def _words_around(left: str, right: str, n: int) -> tuple[str, str]:
    """The last ``n`` words of ``left`` and the first ``n`` of ``right``, with the white space between and beside them."""
    tail = left.rsplit(maxsplit=n)
    head = right.split(maxsplit=n)
    start = len(left) - len(left.rsplit(maxsplit=n)[0].rstrip()) if len(tail) > n else len(left)
    kept = left[len(left) - start:]
    rest = head[n] if len(head) > n else ""
    return kept, right[:len(right) - len(rest)].rstrip() if rest else right


def join_ids(encode, left: str, left_ids: list[int], right: str, right_ids: list[int]) -> list[int]:
    """Ids of ``left + right``, given those of its parts, re-encoding only words around the join.

    The window doubles until two widths agree on the whole result; at the
    latest it holds both texts.
    """
    last, n = None, 1
    while True:
        tail, head = _words_around(left, right, n)
        if len(tail) == len(left) and len(head) == len(right):
            return encode(left + right)
        a, b = encode(tail), encode(head)
        fits = left_ids[len(left_ids) - len(a):] == a and right_ids[:len(b)] == b
        joined = left_ids[:len(left_ids) - len(a)] + encode(tail + head) + right_ids[len(b):] if fits else None
        if joined is not None and joined == last:
            return joined
        last, n = joined, 2 * n


def encode_chunked(texts: pa.Array, coder: TextEncoder, mean_words: int = 32) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in one array and where each text's begin, with each distinct chunk encoded once."""
    coded, first = cut_chunks(texts, mean_words)
    codes = np.asarray(coded.indices)
    ids, starts = coder.encode(coded.dictionary.cast(pa.string()))
    lengths = np.diff(starts)
    if coder.by_word:  # a join at white space needs no repair
        return take_runs(ids, starts[:-1], lengths, codes), bounds(lengths[codes])[first]
    found = []
    strings = coded.dictionary.to_pylist()
    for a, b in zip(first, first[1:]):
        text, joined = "", []
        for code in codes[a:b]:
            own = ids[starts[code]:starts[code + 1]].tolist()
            joined = join_ids(coder._ids, text, joined, strings[code], own) if text else own
            text += strings[code]
        found.append(joined)
    return (np.fromiter((i for x in found for i in x), np.uint32),
            bounds(np.fromiter(map(len, found), np.int64, len(found))))


class TextDecoder:
    """Decodes ids as ``Tokenizer.decode(ids, skip_special_tokens=False)`` does."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        size = max(tokenizer.get_vocab(with_added_tokens=True).values()) + 1
        self.pieces = [(tokenizer.id_to_token(i) or "").encode() for i in range(size)]

    def decode(self, ids: np.ndarray) -> bytes:
        if self.tokenizer.decoder is None:
            return b" ".join(map(self.pieces.__getitem__, ids.tolist()))
        return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False).encode()


def round_trip(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Encode and decode every text of ``docs`` (doc_id, text): number of ids and digests of ids and decoded text.

    ``tokenizer`` is a tokenizers file that every executor can open.  A null
    text counts as empty, repeated rows are each encoded, other columns are
    left out.
    """
    ship_package(docs.sparkSession)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(tokenizer)
        decoder = TextDecoder(coder.tokenizer)
        decimal = [b"%d" % i for i in range(len(decoder.pieces))]
        for batch in batches:
            for part in text_slices(batch, max_bytes=SLICE_BYTES):
                ids, starts = encode_chunked(part.column("text"), coder)
                own = [ids[a:b] for a, b in zip(starts, starts[1:])]
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id").cast(pa.int64()), pa.array(np.diff(starts)),
                    pa.array([hashlib.sha256(b" ".join(map(decimal.__getitem__, x.tolist()))).hexdigest() for x in own]),
                    pa.array([hashlib.sha256(decoder.decode(x)).hexdigest() for x in own])],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(
        digests, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode all ``documents``."""
    return round_trip(spark.read.parquet(f"{data_dir}/documents.parquet"),
                      os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
