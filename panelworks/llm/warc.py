"""Web archives: writing pages as WARC records and making whole-file gzip archives seekable.

An archive is a table of ``(archive, part, content)`` rows: its bytes, cut into
parts that fit a task's memory, kept wherever Spark keeps tables.  An archive
compressed as one gzip stream can only be read from its start.  ``normalised``
inflates that stream once and writes every record as a gzip member of its own;
``offset_index`` says where each one stands.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART_BYTES = 2**20
LEAST_REVISITED = 100
LEVEL = 3
_GZIP = 16 + zlib.MAX_WBITS
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit (``refers_to`` given) leaves the payload out but keeps its digest and length."""
    body = _HTTP if refers_to is not None else _HTTP + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + re.sub(r"[\r\n]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines += [f"WARC-Payload-Digest: sha256:{digest}", f"WARC-Payload-Length: {len(payload)}",
              "Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def headers(record_bytes: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields of a record (names in lower case) and its content block."""
    head, _, rest = record_bytes.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ": " in line)
    fields = {name.lower(): value for name, value in fields.items()}
    return fields, rest[: int(fields["content-length"])]


def records(parts: Iterable[bytes]) -> Iterator[bytes]:
    """The records of a gzip archive, given its bytes part by part; holds one record at a time."""
    inflate, data, at = zlib.decompressobj(_GZIP), bytearray(), 0
    for part in parts:
        while part:
            data += inflate.decompress(part)
            part = inflate.unused_data
            if inflate.eof:
                inflate = zlib.decompressobj(_GZIP)
            while (end := data.find(b"\r\n\r\n", at)) >= 0:
                length = int(re.search(rb"(?i)\r\ncontent-length: *(\d+)", data[at : end + 2])[1])
                if len(data) < end + 8 + length:
                    break
                yield bytes(data[at : end + 8 + length])
                at = end + 8 + length
            del data[:at]
            at = 0
    if data:
        raise ValueError("the archive ends within a record")


def archived(pages: DataFrame, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Archives of ``pages(page_id, url, html)``, each one gzip stream over the records of one partition.

    The payload is the html in UTF-8; null counts as empty.  Of pages with equal
    payloads of at least ``LEAST_REVISITED`` bytes the smallest id is a response
    and the others are revisits of it.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url",
                         F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("payload"))
    digests = pages.where(F.length("payload") >= LEAST_REVISITED).select("page_id", F.sha2("payload", 256).alias("digest"))
    firsts = digests.groupBy("digest").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last")).where("first < last")
    revisits = digests.join(firsts, "digest").where("page_id > first").select("page_id", F.col("first").alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, stream, part, data = TaskContext.get().partitionId(), zlib.compressobj(LEVEL, wbits=_GZIP), 0, b""

        def row() -> pa.RecordBatch:
            return pa.record_batch([pa.array([archive], pa.int64()), pa.array([part], pa.int64()), pa.array([data], pa.binary())],
                                   ["archive", "part", "content"])

        for batch in batches:
            for page_id, url, payload, refers_to in zip(*(column.to_pylist() for column in batch.columns)):
                digest = hashlib.sha256(payload).hexdigest()
                data += stream.compress(record(page_id, url, payload, digest, refers_to, date))
                if len(data) >= PART_BYTES:
                    yield row()
                    part, data = part + 1, b""
        data += stream.flush()
        yield row()

    return (pages.join(revisits.distinct(), "page_id", "left").select("page_id", "url", "payload", "refers_to")
            .mapInArrow(write, "archive long, part long, content binary"))


def normalised(archives: DataFrame) -> DataFrame:
    """``archives`` with a gzip member per record: ``(archive, offset, length, record_id, url, content)``.

    The members of an archive, joined by offset, are a valid archive file with
    the same records.
    """
    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple[int, bytes]]:
            for batch in batches:
                yield from zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())

        def packed(made: list[tuple]) -> pa.RecordBatch:
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.binary())
            return pa.record_batch([pa.array(c, kind) for c, kind in zip(zip(*made), kinds)],
                                   ["archive", "offset", "length", "record_id", "url", "content"])

        coming = rows()
        first = next(coming, None)
        while first is not None:
            archive, following = first[0], []

            def parts(first=first, archive=archive, following=following) -> Iterator[bytes]:
                yield first[1]
                for other, content in coming:
                    if other != archive:
                        following.append((other, content))
                        return
                    yield content

            made, offset, size = [], 0, 0
            for whole in records(parts()):
                fields, _ = headers(whole)
                stream = zlib.compressobj(LEVEL, wbits=_GZIP)
                member = stream.compress(whole) + stream.flush()
                made.append((archive, offset, len(member), fields.get("warc-record-id"), fields.get("warc-target-uri"), member))
                offset, size = offset + len(member), size + len(member)
                if size >= PART_BYTES:
                    yield packed(made)
                    made, size = [], 0
            if made:
                yield packed(made)
            first = following[0] if following else None

    return (archives.repartition("archive").sortWithinPartitions("archive", "part").select("archive", "content")
            .mapInArrow(rewrite, "archive long, offset long, length long, record_id string, url string, content binary"))


def offset_index(members: DataFrame) -> DataFrame:
    """The sidecar index of normalised archives: where each record stands."""
    return members.select("archive", "offset", "length", "record_id", "url")


def read_records(members: DataFrame) -> DataFrame:
    """The records of normalised archives, each read from its own member.

    ``(page_id, url, payload_bytes, payload_digest, record_type, refers_to,
    payload)``.  Length and digest of a response are taken from the payload read;
    a revisit has no payload of its own and states those of the one it refers to.
    """
    def number(urn: str | None) -> int | None:
        digits = re.search(r"\d+", urn or "")
        return int(digits[0]) if digits else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary())
        for batch in batches:
            rows = []
            for member in batch.column(0).to_pylist():
                fields, block = headers(zlib.decompress(member, _GZIP))
                kind, payload = fields["warc-type"], block.partition(b"\r\n\r\n")[2]
                if kind == "response":
                    size, digest = len(payload), hashlib.sha256(payload).hexdigest()
                else:
                    size, digest, payload = int(fields["warc-payload-length"]), fields["warc-payload-digest"][7:], None
                rows.append((number(fields["warc-record-id"]), fields.get("warc-target-uri"), size, digest, kind,
                             number(fields.get("warc-refers-to")), payload))
            yield pa.record_batch([pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)] if rows else
                                  [pa.array([], kind) for kind in kinds],
                                  ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"])

    return members.select("content").mapInArrow(
        read, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary")
