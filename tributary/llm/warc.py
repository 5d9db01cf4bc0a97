"""WARC archives written and read as chunks, so that no payload is ever held whole by the writer or reader."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.session import written

CHUNK_BYTES = 1 << 20
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n\r\n"
CHUNK_SCHEMA = (
    "record_id string, chunk_no int, record_type string, refers_to string, uri string,"
    " bytes_so_far long, sha1_so_far string, last boolean, declared_digest string, payload binary"
)


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _head(fields: dict[str, object]) -> bytes:
    return b"WARC/1.1\r\n" + b"".join(f"{k}: {v}\r\n".encode() for k, v in fields.items() if v is not None) + b"\r\n"


def _uri(record_id: object) -> str | None:
    return None if record_id is None else f"<urn:record:{record_id}>"


def record_chunks(record_id: object, url: str | None, payload: memoryview, refers_to: object, date: str) -> Iterator[bytes]:
    """The WARC records of one page, each without its last line feed, in pieces of at most ``CHUNK_BYTES`` of payload.

    A payload over one chunk becomes a segmented record: a response followed by
    continuation records that name it and their segment number.  A revisit
    carries no payload.  The digest of the full payload is computed chunk by chunk.
    """
    sha1 = hashlib.sha1()
    parts = [payload[i : i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES)] or [payload]
    for part in parts:
        sha1.update(part)
    uri = "".join(url.split()) if url else None
    common = {
        "WARC-Record-ID": _uri("" if record_id is None else record_id),
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": f"sha1:{_base32(sha1.digest())}",
        "Payload-Length": len(payload),
    }
    if refers_to is not None:
        fields = {"WARC-Type": "revisit"} | common | {"WARC-Refers-To": _uri(refers_to)}
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        yield _head(fields | {"Content-Length": 0}) + b"\r\n\r"
        return
    for number, part in enumerate(parts, 1):
        fields = {"WARC-Type": "response"} | common
        lead = HTTP_HEAD
        if number > 1:
            fields = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": _uri(f"{record_id}/{number}"),
                "WARC-Segment-Origin-ID": common["WARC-Record-ID"],
                "WARC-Date": date,
            }
            lead = b""
        if len(parts) > 1:
            fields["WARC-Segment-Number"] = number
            if number == len(parts):
                fields["WARC-Segment-Total-Length"] = len(payload) + len(HTTP_HEAD)
        fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": len(lead) + len(part)}
        yield b"".join((_head(fields), lead, part, b"\r\n\r"))


def write_archives(pages: DataFrame, path: str, date: str = "2026-01-01T00:00:00Z", least_bytes: int = 0) -> None:
    """Write a WARC record for every row of ``pages`` (``page_id, url, html``) as gzip archives in the new folder ``path``.

    The payload is the page's html in UTF-8 (null: empty).  Of payloads of at
    least ``least_bytes`` that are equal, the one with the smallest ``page_id``
    is a response and the others are revisits that refer to it.  Spark's text
    writer stores the records, so ``path`` may lie in any store Spark can write.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    digests = written(pages.select("page_id", F.sha1(payload).alias("sha1"), F.octet_length(payload).alias("n")).where(F.col("n") >= least_bytes))
    first = written(digests.groupBy("sha1", "n").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("copies")).where("copies > 1"))
    revisits = written(digests.join(first, ["sha1", "n"]).where("page_id != refers_to").select("page_id", "refers_to").distinct())
    rows = pages.select("page_id", "url", payload.alias("payload")).join(revisits, "page_id", "left")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, size = [], 0
            for i in range(batch.num_rows):
                page, url, body, refers = (batch.column(c)[i] for c in ("page_id", "url", "payload", "refers_to"))
                for record in record_chunks(page.as_py(), url.as_py(), memoryview(body.as_buffer()), refers.as_py(), date):
                    held.append(record)
                    size += len(record)
                    if size > 8 * CHUNK_BYTES:
                        yield pa.record_batch([pa.array(held, pa.binary())], ["value"])
                        held, size = [], 0
            if held:
                yield pa.record_batch([pa.array(held, pa.binary())], ["value"])

    rows.mapInArrow(records, "value binary").select(F.col("value").cast("string")).write.text(path, compression="gzip", lineSep="\n")


class _Stream:
    """Reads a gzip archive held in ``data`` piece by piece."""

    def __init__(self, data: memoryview) -> None:
        self.data, self.at, self.buffer, self.unzip = data, 0, b"", zlib.decompressobj(31)

    def more(self) -> bool:
        while True:
            if self.unzip.eof:
                rest = self.unzip.unused_data
                if not rest and self.at >= len(self.data):
                    return False
                self.unzip = zlib.decompressobj(31)
            else:
                rest = self.unzip.unconsumed_tail
            if not rest:
                if self.at >= len(self.data):
                    return False
                rest = self.data[self.at : self.at + (1 << 16)]
                self.at += len(rest)
            if new := self.unzip.decompress(rest, CHUNK_BYTES):
                self.buffer += new
                return True

    def head(self) -> dict[str, str] | None:
        """The fields of the next record, or None at the end."""
        while (end := self.buffer.find(b"\r\n\r\n")) < 0:
            if not self.more():
                return None
        lines = self.buffer[:end].decode().split("\r\n")
        self.buffer = self.buffer[end + 4 :]
        return dict(line.split(": ", 1) for line in lines if ": " in line)

    def take(self, n: int) -> Iterator[bytes]:
        """The next ``n`` bytes in pieces."""
        while n:
            if not self.buffer and not self.more():
                raise ValueError("the archive ends inside a record")
            part = self.buffer[:n]
            self.buffer = self.buffer[n:]
            n -= len(part)
            yield part


def archive_chunks(data: memoryview) -> Iterator[tuple]:
    """A row of ``CHUNK_SCHEMA`` for each chunk of each record of one archive."""
    stream = _Stream(data)
    record: list = []
    while fields := stream.head():
        kind = fields["WARC-Type"]
        left = int(fields["Content-Length"])
        if kind != "continuation":
            name = fields["WARC-Record-ID"][len("<urn:record:") : -1]
            refers = fields.get("WARC-Refers-To")
            record = [name, kind, refers and refers[len("<urn:record:") : -1], fields.get("WARC-Target-URI")]
            digest, total = fields["WARC-Payload-Digest"].removeprefix("sha1:"), int(fields["Payload-Length"])
            sha1, done, number = hashlib.sha1(), 0, 0
            if kind == "revisit":
                yield (name, 0, kind, record[2], record[3], total, digest, True, digest, None)
            else:
                for _ in stream.take(len(HTTP_HEAD)):
                    pass
                left -= len(HTTP_HEAD)
        if kind != "revisit":
            chunk = b"".join(stream.take(left))
            sha1.update(chunk)
            done += len(chunk)
            yield (record[0], number, record[1], record[2], record[3], done, _base32(sha1.digest()), done == total, digest, chunk)
            number += 1
        for _ in stream.take(4):
            pass


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The chunk table of the archives in ``path``: a row for each record identifier and chunk number.

    ``bytes_so_far`` and ``sha1_so_far`` cover the payload up to the end of the
    chunk, so the row with ``last`` has those of the full payload;
    ``declared_digest`` is what the record's head states.  A revisit has one
    row, with the length and digest its head states.  ``payload`` holds the
    chunk's bytes, which joined in the order of ``chunk_no`` are the archived
    payload; it is null for revisits, and everywhere without ``payloads``.
    """

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in CHUNK_SCHEMA.split(",")]
        kinds = [pa.string(), pa.int32(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.bool_(), pa.string(), pa.binary()]
        for batch in batches:
            for content in batch.column("content"):
                rows, size = [], 0
                for *row, chunk in archive_chunks(memoryview(content.as_buffer())):
                    rows.append((*row, chunk if payloads else None))
                    size += len(chunk or b"") if payloads else 0
                    if len(rows) == 10_000 or size > 8 * CHUNK_BYTES:
                        yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                        rows, size = [], 0
                if rows:
                    yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(chunks, CHUNK_SCHEMA)


def archived_pages(pages: DataFrame, path: str) -> DataFrame:
    """Archive ``pages`` (``page_id, url, html``) in the new folder ``path`` and read the archives back.

    One row per page: ``page_id, payload_bytes, payload_digest`` (base-32
    SHA-1), both of the full payload, ``record_type`` and ``refers_to`` (the
    equal response of a revisit).  A record whose payload does not match its
    stated digest stops the job.  An empty table gives an empty result; other
    columns are ignored.
    """
    write_archives(pages, path)
    kind = pages.schema["page_id"].dataType
    rows = read_archives(pages.sparkSession, path, payloads=False).where("last")
    digest = F.when(F.col("sha1_so_far") == F.col("declared_digest"), F.col("sha1_so_far")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload of record "), F.col("record_id")))
    )
    return rows.select(
        F.nullif("record_id", F.lit("")).cast(kind).alias("page_id"),
        F.col("bytes_so_far").alias("payload_bytes"),
        digest.alias("payload_digest"),
        "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"),
    )
