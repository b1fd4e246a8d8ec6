"""Web archives with a two-level capture index.

Pages are written as WARC records, each its own gzip member, in the order of
their index keys: the host reversed, then the path, then the page id.  Index
lines are packed into compressed blocks, and each archive has a sparse
directory with the first key of each block.  A lookup finds the archive and
the block by binary search, reads that block and then only the bytes of the
records asked for.
"""

from __future__ import annotations

import base64
import bisect
import gzip
import hashlib
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlens.llm.arrays import text_slices
from hazardlens.llm.files import create, open_ranges, read_runs, stored
from hazardlens.session import run_folder, ship_package

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: What is read back of a record; a revisit has no payload of its own.
CAPTURE = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                     ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])
ARCHIVES = "first_key string, first_page bigint, name string"


def index_key(url: Column) -> Column:
    """The host of a URL in lower case with its labels reversed, ``)``, then port, path and query; null gives ``)``."""
    url, shape = F.coalesce(url, F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?([^/?#:]*)([^#]*)"
    host = F.reverse(F.split(F.lower(F.regexp_extract(url, shape, 1)), r"\."))
    return F.concat(F.array_join(host, ","), F.lit(")"), F.regexp_extract(url, shape, 2))


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int, url: str | None, payload: bytes, original: int, date: str) -> bytes:
    """One compressed WARC record: a response, or a revisit of the page ``original`` that holds the same payload."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    uri = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or f"urn:page:{page_id}")
    revisit = original != page_id
    kind = (f"WARC-Type: revisit\r\nWARC-Profile: {PROFILE}\r\nWARC-Refers-To: <urn:page:{original}>" if revisit
            else "WARC-Type: response")
    block = http if revisit else http + payload
    head = (f"WARC/1.1\r\n{kind}\r\nWARC-Record-ID: <urn:page:{page_id}>\r\nWARC-Date: {date}\r\nWARC-Target-URI: {uri}\r\n"
            f"WARC-Payload-Digest: sha1:{payload_digest(payload)}\r\nContent-Type: application/http; msgtype=response\r\n"
            f"Content-Length: {len(block)}\r\n\r\n")
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 6, mtime=0)


def parse(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload of a compressed record."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, dict(x.split(": ", 1) for x in http.decode().split("\r\n")[1:]), payload


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", block_lines: int = 1000) -> DataFrame:
    """Write ``pages`` (page_id, url, html) under ``folder``; returns one row per archive with its first key.

    Of pages with equal html, null counting as empty, the one with the largest
    id is stored as a response and the others as revisits of it.  ``date`` is
    the capture time of all records.  A page without an id is left out.  Rows
    that repeat a page_id repeat its html and are each stored.  Archives of tasks that had to run again are
    not listed.
    """
    ship_package(pages.sparkSession)
    pages = pages.filter("page_id IS NOT NULL")
    html = F.coalesce("html", F.lit(""))
    keyed = pages.select(index_key(F.col("url")).alias("key"), "page_id", "url", html.alias("text"), F.sha1(html).alias("sha1"))
    # Narrow rows say which page each one refers to; sorting puts them just before the pages, so only one shuffle moves html.
    narrow = keyed.select("key", "page_id", "sha1")
    original = narrow.groupBy("sha1").agg(F.max("page_id").alias("original"))
    decided = narrow.distinct().join(original, "sha1").select("key", "page_id", "original", F.lit(None).cast("string").alias("url"),
                                                   F.lit(None).cast("string").alias("text"))
    rows = (decided.unionByName(keyed.select("key", "page_id", F.lit(None).cast("bigint").alias("original"), "url", "text"))
            .repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id", F.col("original").isNull()))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        name, file, offset, lines, directory, known = f"{task.partitionId():05d}-{task.taskAttemptId()}", None, 0, [], [], None
        index, at = None, 0

        def close_block() -> None:
            nonlocal at
            block = gzip.compress("\n".join(json.dumps(x) for x in lines).encode(), 6, mtime=0)
            index.write(block)
            directory.append([*lines[0][:2], at, len(block)])
            at += len(block)
            lines.clear()

        for batch in batches:
            for part in text_slices(batch):
                for key, page, original_, url, text in zip(*(c.to_pylist() for c in part.columns)):
                    if original_ is not None:
                        known = original_
                        continue
                    if file is None:
                        file, index = create(f"{folder}/pages-{name}.warc.gz"), create(f"{folder}/index-{name}.gz")
                    data = record(page, url, text.encode(), known, date)
                    file.write(data)
                    lines.append([key, page, offset, len(data)])
                    offset += len(data)
                    if len(lines) == block_lines:
                        close_block()
        if file is not None:
            if lines:
                close_block()
            file.close()
            index.close()
            with create(f"{folder}/directory-{name}.json") as out:
                out.write(json.dumps(directory).encode())
            yield pa.RecordBatch.from_pydict({"first_key": [directory[0][0]], "first_page": pa.array([directory[0][1]], pa.int64()),
                                              "name": [name]})

    return stored(rows.mapInArrow(write, ARCHIVES), "archives")


class Archives:
    """Finds captures in the archives of one folder, keeping the last directory and block it read."""

    def __init__(self, folder: str, archives: list[tuple[str, int, str]]):
        self.folder, self.archives = folder, sorted(archives)
        self.name, self.directory, self.block, self.at = None, [], {}, None

    def find(self, key: str, page: int) -> tuple[str, int, int] | None:
        """Archive, offset and size of the capture of ``page`` under ``key``."""
        which = bisect.bisect_right(self.archives, (key, page, "~")) - 1
        if which < 0:
            return None
        name = self.archives[which][2]
        if name != self.name:
            with open_ranges(f"{self.folder}/directory-{name}.json") as file:
                self.name, self.directory, self.at = name, json.loads(file.read()), None
        number = bisect.bisect_right(self.directory, [key, page, float("inf")]) - 1
        if number < 0:
            return None
        if number != self.at:
            with open_ranges(f"{self.folder}/index-{name}.gz") as file:
                lines = gzip.decompress(file.read_at(self.directory[number][3], self.directory[number][2]))
            self.block = {(k, p): (o, n) for k, p, o, n in map(json.loads, lines.decode().split("\n"))}
            self.at = number
        found = self.block.get((key, page))
        return found and (name, *found)


def read_captures(wanted: DataFrame, folder: str, archives: DataFrame) -> DataFrame:
    """Read the captures of ``wanted`` (page_id, url) back; a page that is not in the archives gives no row.

    The list of archives has one row per file.  Sorting the requests lets each
    task read neighbouring blocks and records once.
    """
    ship_package(wanted.sparkSession)
    listed = [tuple(r) for r in archives.select("first_key", "first_page", "name").collect()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        captures = Archives(folder, listed)
        for batch in batches:
            runs: dict[str, list[tuple[int, int, int]]] = {}
            for key, page in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if found := captures.find(key, page):
                    runs.setdefault(found[0], []).append((*found[1:], page))
            out = []
            for name, ranges in runs.items():
                with open_ranges(f"{folder}/pages-{name}.warc.gz") as file:
                    data = read_runs(file, [x[0] for x in ranges], [x[1] for x in ranges])
                    for (_, _, page), member in zip(ranges, data):
                        fields, http, payload = parse(member)
                        stored_digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                        if fields["WARC-Type"] == "response" and payload_digest(payload) != stored_digest:
                            raise ValueError(f"the payload of page {page} is damaged")
                        refers = fields.get("WARC-Refers-To", "")
                        out.append((page, fields["WARC-Target-URI"], int(http["Content-Length"]), stored_digest,
                                    fields["WARC-Type"], int(refers[10:-1]) if refers else None,
                                    payload if refers == "" else None))
            yield pa.RecordBatch.from_pylist([dict(zip(CAPTURE.names, x)) for x in out], CAPTURE)

    asked = wanted.filter("page_id IS NOT NULL").select(index_key(F.col("url")).alias("key"), "page_id")
    return asked.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id").mapInArrow(
        read, "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, "
              "payload binary")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all ``pages`` and describe each as its record in the archives does."""
    pages, folder = spark.read.parquet(f"{data_dir}/pages.parquet"), run_folder(spark, "archives")
    archives = write_archives(pages, folder)
    return read_captures(pages, folder, archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
