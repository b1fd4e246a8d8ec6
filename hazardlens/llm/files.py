"""Files in the folder all executors share: tables between steps, and binary files that tasks write and read."""

from __future__ import annotations

import re

from pyarrow import fs
from pyspark.sql import DataFrame

from hazardlens.session import run_folder


def _resolve(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def create(uri: str):
    """A new file for writing from start to end."""
    system, path = _resolve(uri)
    return system.open_output_stream(path, compression=None)


def open_ranges(uri: str):
    """A file for reading at any offset with ``read_at(size, offset)``."""
    system, path = _resolve(uri)
    return system.open_input_file(path)


def read_runs(file, offsets: list[int], sizes: list[int], max_bytes: int = 8 << 20):
    """Yield the bytes of each range; ranges that follow one another are fetched in one read of up to ``max_bytes``."""
    first = 0
    while first < len(offsets):
        last, end = first + 1, offsets[first] + sizes[first]
        while last < len(offsets) and offsets[last] == end and end + sizes[last] - offsets[first] <= max_bytes:
            end += sizes[last]
            last += 1
        data = file.read_at(end - offsets[first], offsets[first])
        for k in range(first, last):
            begin = offsets[k] - offsets[first]
            yield data[begin:begin + sizes[k]]
        first = last


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a table in the shared folder and read again, which cuts its lineage with one computation."""
    path = f"{run_folder(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
