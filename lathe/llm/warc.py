"""Web pages as WARC archives, with repeated payloads stored once.

Pages first become a table of chunks: each row holds a record's identifier, the
chunk's number, at most ``CHUNK`` bytes, and the SHA-1 of the payload up to
there. A large payload is thus handled row by row and never copied whole, and its
last chunk names it. Each chunk is then written as a record of its own (a first
one and continuations with segment numbers), and reading streams the archive in
the same way. Among equal payloads of ``least`` bytes or more the page with the
largest id holds the payload; others are revisit records that refer to it.

Archives are gzip files written by Spark's text writer, on any file system:
a record ends with an empty line, whose last line feed is the writer's.

Defined results: a null payload is empty; ids are whole numbers or null, and a
null id never holds a payload for others; rows repeated whole are stored alike;
line breaks in addresses are percent-encoded; other columns are ignored.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lathe.llm.common import Scratch

CHUNK = 1 << 20
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
CHUNKS = "record long, number int, page_id long, url string, last boolean, size long, digest string, data binary"
RESULT = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _header(kind: str, name: str, length: int, *fields: str) -> bytes:
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{name}>", f"Content-Length: {length}", *fields]
    return ("\r\n".join(lines) + "\r\n\r\n").encode()


def chunk_record(page_id: int | None, url: str | None, number: int, last: bool, data: memoryview, size: int, digest: str, refers_to: int | None, date: str) -> bytes:
    """The record of a chunk, without its last line feed; ``size`` and ``digest`` are those of the whole payload."""
    name = "" if page_id is None else str(page_id)
    if number > 1:
        end = (f"WARC-Segment-Total-Length: {len(HTTP) + size}",) if last else ()
        fields = (f"WARC-Date: {date}", f"WARC-Segment-Number: {number}", f"WARC-Segment-Origin-ID: <urn:page:{name}>", *end)
        return b"".join((_header("continuation", f"{name}:{number}", len(data), *fields), data, b"\r\n\r"))
    address = re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", url or "")
    about = (f"WARC-Date: {date}", f"WARC-Target-URI: {address}", f"WARC-Payload-Digest: sha1:{digest}")
    if refers_to is not None:
        profile = "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        return _header("revisit", name, 0, *about, profile, f"WARC-Refers-To: <urn:page:{refers_to}>", f"X-Payload-Length: {size}") + b"\r\n\r"
    segment = () if last else ("WARC-Segment-Number: 1",)
    return b"".join((_header("response", name, len(HTTP) + len(data), *about, "Content-Type: application/http;msgtype=response", *segment), HTTP, data, b"\r\n\r"))


def chunk_table(pages: DataFrame) -> DataFrame:
    """One row per chunk of each page; ``size`` and ``digest`` cover the payload up to the chunk's end.

    Records are numbered anew each time, so store the table before using it twice.
    """
    arrow = to_arrow_schema(StructType.fromDDL(CHUNKS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            held, waiting = [], 0
            for record, page_id, url, html in zip(*(b.column(i).to_pylist() for i in range(3)), b.column(3)):
                payload, digest = memoryview(html.as_buffer()), hashlib.sha1()
                for number, at in enumerate(range(0, len(payload) or 1, CHUNK), 1):
                    data = payload[at : at + CHUNK]
                    digest.update(data)
                    size = at + len(data)
                    held.append((record, number, page_id, url, size == len(payload), size, digest.hexdigest(), data))
                    waiting += len(data)
                    if waiting > 8 * CHUNK:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), arrow)], schema=arrow)
                        held, waiting = [], 0
            if held:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), arrow)], schema=arrow)

    html = F.coalesce(pages["html"], F.lit(""))
    return pages.select(F.monotonically_increasing_id(), pages["page_id"].cast("long"), pages["url"], html).mapInArrow(run, CHUNKS)


def write_archives(pages: DataFrame, path: str, least: int = 1_000, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write ``pages`` (page_id, url, html) as gzip-compressed WARC files under ``path``."""
    scratch = Scratch(pages.sparkSession, "warc")
    chunks = scratch.store(chunk_table(pages), "chunks", compression="zstd")
    payloads = chunks.where("last").select("record", "page_id", "size", "digest")
    holders = payloads.where(F.col("size") >= least).groupBy("digest").agg(F.max("page_id").alias("holder"), F.count(F.lit(1)).alias("n"))
    holders = scratch.store(holders.where("n > 1 AND holder IS NOT NULL").drop("n"), "holders")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("holder")), F.col("holder"))
    payloads = payloads.join(holders, "digest", "left").select("record", "size", "digest", refers_to.alias("refers_to"))
    rows = chunks.drop("size", "digest").join(payloads, "record").where("refers_to IS NULL OR number = 1")
    # A record's chunks follow each other in one file.
    rows = rows.repartition("record").sortWithinPartitions("record", "number")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            held, waiting = [], 0
            page, url, number, last, size, digest, refers = (b.column(i).to_pylist() for i in range(7))
            for *about, data in zip(page, url, number, last, size, digest, refers, b.column(7)):
                held.append(chunk_record(*about[:4], memoryview(data.as_buffer()), *about[4:], date))
                waiting += len(held[-1])
                if waiting > 8 * CHUNK:
                    yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], ["record"])
                    held, waiting = [], 0
            if held:
                yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], ["record"])

    records = rows.select("page_id", "url", "number", "last", "size", "digest", "refers_to", "data").mapInArrow(run, "record binary")
    records.select(F.col("record").cast("string")).write.option("compression", "gzip").text(path)
    scratch.drop(chunks)


class Stream:
    """Reads gzip data by lines and by numbers of bytes, unpacking a little at a time."""

    def __init__(self, packed: memoryview):
        self.packed, self.at, self.unzip, self.ready = packed, 0, zlib.decompressobj(31), b""

    def _more(self) -> bool:
        if self.unzip.eof and (self.unzip.unused_data or self.at < len(self.packed)):
            self.at -= len(self.unzip.unused_data)
            self.unzip = zlib.decompressobj(31)
        data = self.unzip.unconsumed_tail
        if not data:
            data = self.packed[self.at : self.at + 65_536]
            self.at += len(data)
        out = self.unzip.decompress(data, CHUNK) if len(data) else b""
        self.ready += out
        return bool(len(data))

    def header(self) -> dict[str, str] | None:
        """The next record's fields, or None at the end."""
        while (end := self.ready.find(b"\r\n\r\n")) < 0:
            if not self._more():
                return None
        lines, self.ready = self.ready[:end].decode().split("\r\n"), self.ready[end + 4 :]
        if lines[0] != "WARC/1.1":
            raise ValueError(f"not a record: {lines[0][:80]}")
        return dict(line.split(": ", 1) for line in lines[1:])

    def take(self, n: int) -> Iterator[bytes]:
        """The next ``n`` bytes, in parts."""
        while n:
            if not self.ready and not self._more():
                raise ValueError("the archive ends within a record")
            part, self.ready = self.ready[:n], self.ready[n:]
            n -= len(part)
            yield part


def _page(uri: str) -> int | None:
    name = uri.strip("<>").split(":")[2]
    return int(name) if name else None


def archive_rows(packed: memoryview) -> Iterator[tuple]:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to) per page of an archive."""
    stream = Stream(packed)
    while fields := stream.header():
        kind, length = fields["WARC-Type"], int(fields["Content-Length"])
        if kind == "revisit":
            yield _page(fields["WARC-Record-ID"]), int(fields["X-Payload-Length"]), fields["WARC-Payload-Digest"][5:], kind, _page(fields["WARC-Refers-To"])
        else:
            if kind == "response":
                page, digest, size, named = _page(fields["WARC-Record-ID"]), hashlib.sha1(), 0, fields["WARC-Payload-Digest"][5:]
                length -= len(b"".join(stream.take(len(HTTP))))
            for part in stream.take(length):
                digest.update(part)
                size += len(part)
            if "WARC-Segment-Number" not in fields or "WARC-Segment-Total-Length" in fields:
                if digest.hexdigest() != named:
                    raise ValueError(f"the payload of page {page} does not match its digest")
                yield page, size, named, "response", None
        for _ in stream.take(4):
            pass


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per page, from the archives under ``path``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for content in b.column(0):
                if rows := list(archive_rows(memoryview(content.as_buffer()))):
                    kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, RESULT)
