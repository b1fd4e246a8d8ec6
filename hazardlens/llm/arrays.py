"""Helpers for text columns inside Arrow batches: words, runs of values and stable hashes."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WORD = r"[^\x20\x09-\x0D]+"
#: By byte: whether it is ASCII white space.
SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


class Words(NamedTuple):
    """The words of several texts: text ``i`` holds ``codes[starts[i]:starts[i + 1]]``, positions in ``distinct``."""
    codes: np.ndarray
    starts: np.ndarray
    distinct: pa.Array


def split_words(texts: pa.Array) -> Words:
    """Split texts at ASCII white space; a null text has no words."""
    lists = pc.ascii_split_whitespace(texts.fill_null(""))
    values, offsets = lists.values, np.asarray(lists.offsets)
    filled = np.asarray(pc.binary_length(values)) > 0
    before = np.concatenate([[0], np.cumsum(filled)])
    encoded = values.filter(pa.array(filled)).dictionary_encode()
    return Words(np.asarray(encoded.indices), before[offsets], encoded.dictionary)


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the position where each begins (and the last ends); a null text is empty."""
    texts = pa.concat_arrays([texts.fill_null("")]).cast(pa.large_string())
    edges = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if not len(edges) or edges[-1] == edges[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[edges[0]:edges[-1]], edges - edges[0]


def pieces(data: np.ndarray, cuts: np.ndarray) -> pa.DictionaryArray:
    """The strings between neighbouring positions of a text buffer, without copying, each distinct one held once."""
    return pa.Array.from_buffers(pa.large_string(), len(cuts) - 1, [
        None, pa.py_buffer(np.ascontiguousarray(cuts, np.int64)), pa.py_buffer(data)]).dictionary_encode()


def text_slices(batch: pa.RecordBatch, column: str = "text", max_bytes: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``max_bytes``; a longer text is a slice of its own."""
    sizes = np.cumsum(np.asarray(pc.binary_length(batch.column(column)).fill_null(0), dtype=np.int64))
    first = 0
    while first < batch.num_rows:
        limit = max_bytes + (sizes[first - 1] if first else 0)
        last = max(first + 1, int(np.searchsorted(sizes, limit, "right")))
        yield batch.slice(first, last - first)
        first = last


def take_runs(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Concatenate the runs ``values[starts[k]:starts[k] + lengths[k]]`` for every ``k`` in ``order``."""
    sizes = lengths[order]
    ends = np.cumsum(sizes)
    if not len(ends) or not ends[-1]:
        return values[:0]
    return values[np.arange(ends[-1]) + np.repeat(starts[order] - (ends - sizes), sizes)]


def bounds(lengths: np.ndarray) -> np.ndarray:
    """Start of each run and the end of the last, for runs of the given lengths."""
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)


def word_hashes(distinct: pa.Array) -> np.ndarray:
    """A 64-bit hash of every string, equal on all machines."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, distinct.to_numpy(zero_copy_only=False).tolist()), np.uint64, len(distinct))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every input bit reaches every output bit."""
    x = values.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    x ^= x >> np.uint64(31)
    return x


def shingle_hashes(hashes: np.ndarray, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words and where each text's begin; a shorter text is one run of all its words."""
    lengths = np.diff(starts)
    counts = np.where(lengths >= width, lengths - width + 1, np.minimum(lengths, 1))
    begin = bounds(counts)
    at = np.repeat(starts[:-1] - begin[:-1], counts) + np.arange(begin[-1])
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    left = np.repeat(starts[1:], counts) - at
    out = np.zeros(len(at), np.uint64)
    for k in range(width):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + np.where(left > k, padded[at + k], np.uint64(k + 1)))
    return out, begin
