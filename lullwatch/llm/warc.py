"""Web pages as WARC archives, and a reader that splits archives into byte ranges.

Archives hold one gzip member per record. A page whose content was stored
before becomes a ``revisit`` record, which names the earlier record instead of
repeating it.

A reader task gets a byte range of a file. It looks for the gzip magic number
and accepts a place only if the data there decode to a record's header. It
owns the records that start inside its range and reads the last one to its
end, so ranges of any size give every record exactly once.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lullwatch.llm.frames import read_table
from lullwatch.sources.sinks import checkpoint, fresh_dir

MIN_REVISIT = 100  # smaller payloads are always stored
RANGE_BYTES = 4 << 20  # bytes of an archive per reader task
READ_TASKS = 20_000  # tasks that read archives at most; each may get several ranges
READ_BYTES = 1 << 18
BATCH_ROWS = 64  # records handed on at a time
MAGIC = b"\x1f\x8b\x08"
VERSION = b"WARC/1.1\r\n"
DATE = "2000-01-01T00:00:00Z"  # the pages carry no time of capture
RECORDS = ("id long, type string, refers_to long, payload_bytes long, payload_digest string, payload binary")


def with_first_copies(pages: DataFrame) -> DataFrame:
    """``(id, url, payload, digest, first)``: ``first`` is the smallest id with this payload.

    Small payloads are their own first copy.
    """
    found = pages.withColumn("digest", F.sha2("payload", 256))
    first = found.where(F.length("payload") >= MIN_REVISIT).groupBy("digest") \
        .agg(F.min("id").alias("first"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    return found.join(first, "digest", "left").withColumn("first", F.coalesce("first", "id"))


def record(page: int | None, url: str | None, payload: bytes, digest: str, first: int | None) -> bytes:
    """One record as a gzip member. A revisit keeps the headers of the answer only."""
    kind = "response" if first == page else "revisit"
    answer = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = answer + payload if kind == "response" else answer
    headers = {
        "WARC-Type": kind, "WARC-Record-ID": f"<urn:page:{'' if page is None else page}>", "WARC-Date": DATE,
        "WARC-Target-URI": quote(url or "about:blank", safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha256:{digest}", "Content-Type": "application/http; msgtype=response",
        **({"WARC-Refers-To": f"<urn:page:{first}>",
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
           if kind == "revisit" else {}),
        "Content-Length": str(len(block))}
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items()).encode()
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(VERSION + head + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``(id, url, payload)`` rows to archives in ``folder``; returns ``(path, size)`` of each.

    Every task attempt writes a file of its own. The result, stored before it
    is returned, lists those of successful attempts; a file that a lost
    executor left behind isn't among them.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)
        files.create_dir(root)
        name, size = f"{uuid.uuid4().hex}.warc.gz", 0
        with files.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                for row in zip(*(column.to_pylist() for column in batch.columns)):
                    size += out.write(record(*row))
        yield pa.RecordBatch.from_pylist([{"path": f"{folder}/{name}", "size": size}])

    ready = with_first_copies(pages).select("id", "url", "payload", "digest", "first")
    return checkpoint(ready.mapInArrow(run, "path string, size long")).where("size > 0")


class _Bytes:
    """Bytes of an open file from ``start`` on, read as they are needed."""

    def __init__(self, file, start: int):
        self.file, self.start, self.data = file, start, b""
        file.seek(start)

    def more(self) -> bool:
        data = self.file.read(READ_BYTES)
        self.data += data
        return bool(data)

    def skip_to(self, position: int) -> None:
        self.data, self.start = self.data[position - self.start:], position


def _member(source: _Bytes) -> tuple[bytes, int] | None:
    """The record that starts at ``source.start`` and where it ends, or None if there is none."""
    unpacker, parts, used = zlib.decompressobj(31), [], 0
    try:
        while not unpacker.eof:
            if used == len(source.data) and not source.more():
                return None
            parts.append(unpacker.decompress(source.data[used:]))
            used = len(source.data)
            if sum(map(len, parts[:2])) >= len(VERSION) and not b"".join(parts[:2]).startswith(VERSION[:5]):
                return None
    except zlib.error:
        return None
    content = b"".join(parts)
    return (content, source.start + used - len(unpacker.unused_data)) if content.startswith(VERSION[:5]) else None


def records_in_range(file, start: int, end: int) -> Iterator[bytes]:
    """Unpacked records whose gzip members start in ``[start, end)``."""
    source = _Bytes(file, start)
    while source.start < end:
        found = source.data.find(MAGIC)
        if found < 0:
            source.skip_to(max(source.start, source.start + len(source.data) - len(MAGIC) + 1))
            if not source.more():
                return
        elif found:
            source.skip_to(source.start + found)
        elif member := _member(source):
            yield member[0]
            source.skip_to(member[1])
        else:
            source.skip_to(source.start + 1)


def parse(content: bytes) -> dict:
    """Fields of an unpacked record; a revisit has no payload, but knows its size and digest."""
    head, _, rest = content.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    answer, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = lambda name: int(number) if (number := fields.get(name, "").strip("<>").rpartition(":")[2]) else None
    stored = fields["WARC-Type"] == "response"
    return {"id": page("WARC-Record-ID"), "type": fields["WARC-Type"], "refers_to": page("WARC-Refers-To"),
            "payload_bytes": len(payload) if stored else int(answer.rpartition(b": ")[2]),
            "payload_digest": hashlib.sha256(payload).hexdigest() if stored
            else fields["WARC-Payload-Digest"].removeprefix("sha256:"),
            "payload": payload if stored else None}


def read_archives(archives: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The records of the archives ``(path, size)``, read in ranges of ``range_bytes``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(column.to_pylist() for column in batch.columns)):
                files, place = fs.FileSystem.from_uri(path)
                with files.open_input_file(place) as file:
                    found = map(parse, records_in_range(file, start, start + range_bytes))
                    while some := list(islice(found, BATCH_ROWS)):
                        yield pa.RecordBatch.from_pylist(some, schema=schema)

    schema = pa.schema([("id", pa.int64()), ("type", pa.string()), ("refers_to", pa.int64()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
    ranges = archives.select("path", F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1,
                                                          F.lit(range_bytes).cast("long"))).alias("start"))
    # With a number of its own, Spark doesn't merge these few small rows into one task.
    tasks = min(READ_TASKS, max(1, ranges.count()))
    return ranges.repartition(tasks, "path", "start").mapInArrow(run, RECORDS)


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Archive every page, read the archives back, and tell what each record holds.

    A NULL page is archived as an empty one. Rows with a NULL ``page_id`` get
    records without an id, and rows that repeat one get a record each.
    """
    pages = read_table(spark, tables, "pages").select(
        F.col("page_id").cast("long").alias("id"), "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    return read_archives(write_archives(pages, fresh_dir(spark, "warc"))).select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"), "refers_to")
