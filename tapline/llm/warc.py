"""Web archives as a Spark data source: reading and writing ``.warc.gz`` files.

Every record is its own gzip member.  The writer notes each member's length in
the gzip header (the ``sl`` field that archive tools use), so the reader can
unpack a record's header alone, and leap over the payload if the header is not
wanted.  Tasks write files of their own; only files that a finished task reported
are listed in the archive's manifest, and only those are read.
"""

from __future__ import annotations

import base64
import hashlib
import json
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, InputPartition, WriterCommitMessage

RECORDS = "record_id string, record_type string, url string, payload_digest string, payload_bytes long, refers_to string, payload binary"
MANIFEST = "_manifest.json"
#: A file is closed once it has so many bytes; a file is what one task reads.
FILE_BYTES = 256 << 20
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_MEMBER = struct.Struct("<4sIBBH2sHII")  # gzip header with an extra field of both lengths


def pack_member(record: bytes) -> bytes:
    """One gzip member that tells its packed and unpacked length."""
    packer = zlib.compressobj(4, zlib.DEFLATED, -15)
    body = packer.compress(record) + packer.flush()
    size = _MEMBER.size + len(body) + 8
    header = _MEMBER.pack(b"\x1f\x8b\x08\x04", 0, 0, 255, 12, b"sl", 8, size, len(record))
    return header + body + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(row: dict, date: str) -> bytes:
    payload = row["payload"] or b""
    revisit = row["refers_to"] is not None
    block = b"" if revisit else _HTTP + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{row['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": "".join((row["url"] or "").splitlines()),
        "WARC-Payload-Digest": f"sha1:{row['payload_digest'] or base32_sha1(payload)}",
        "X-Payload-Length": row["payload_bytes"] if revisit else len(payload),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    } | ({"WARC-Profile": REVISIT, "WARC-Refers-To": f"<{row['refers_to']}>"} if revisit else {})
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n" + header.encode() + b"\r\n" + block + b"\r\n\r\n"


@dataclass
class WrittenFiles(WriterCommitMessage):
    names: list[str]


class WarcWriter(DataSourceArrowWriter):
    """Writes rows of ``RECORDS``; those with ``refers_to`` become revisits without a payload."""

    def __init__(self, path: str, date: str):
        self.path, self.date = path, date

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFiles:
        system, root = fs.FileSystem.from_uri(self.path)
        system.create_dir(root)
        names, file = [], None
        for batch in iterator:
            for row in (row for at in range(0, batch.num_rows, 64) for row in batch.slice(at, 64).to_pylist()):
                if file is None or file.tell() >= FILE_BYTES:
                    if file is not None:
                        file.close()
                    names.append(f"part-{uuid.uuid4().hex}.warc.gz")  # an attempt never touches another's file
                    file = system.open_output_stream(f"{root}/{names[-1]}", compression=None)
                file.write(pack_member(_record(row, self.date)))
        if file is not None:
            file.close()
        return WrittenFiles(names)

    def commit(self, messages: list[WrittenFiles | None]) -> None:
        system, root = fs.FileSystem.from_uri(self.path)
        system.create_dir(root)
        with system.open_output_stream(f"{root}/{MANIFEST}", compression=None) as manifest:
            manifest.write(json.dumps(sorted(name for message in messages if message for name in message.names)).encode())


@dataclass
class ArchiveFile(InputPartition):
    path: str


class WarcReader(DataSourceReader):
    """Plans one partition per file; compares record headers before it unpacks payloads."""

    def __init__(self, path: str, payloads: bool):
        self.path, self.payloads = path, payloads
        self.wanted: dict[str, object] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Takes over comparisons of header columns with a value."""
        for one in filters:
            if isinstance(one, EqualTo) and one.attribute[0] not in ("payload", *self.wanted):
                self.wanted[one.attribute[0]] = one.value
            else:
                yield one

    def partitions(self) -> list[ArchiveFile]:
        system, root = fs.FileSystem.from_uri(self.path)
        with system.open_input_stream(f"{root}/{MANIFEST}", compression=None) as manifest:
            return [ArchiveFile(name) for name in json.loads(manifest.read())] or [ArchiveFile("")]

    def read(self, partition: ArchiveFile) -> Iterator[tuple]:
        if not partition.path:
            return
        system, root = fs.FileSystem.from_uri(self.path)
        with system.open_input_file(f"{root}/{partition.path}") as file:
            start, size = 0, file.size()
            while start < size:
                file.seek(start)
                magic, *_, field, _, packed, _ = _MEMBER.unpack(file.read(_MEMBER.size))
                if magic != b"\x1f\x8b\x08\x04" or field != b"sl":
                    raise ValueError(f"{partition.path} has a record without its length at byte {start}")
                yield from self._row(file, start, packed)
                start += packed

    def _row(self, file, start: int, packed: int) -> Iterator[tuple]:
        """The record as a row, if its header is wanted."""
        unpacker = zlib.decompressobj(-15)
        data, left = b"", packed - _MEMBER.size
        while b"\r\n\r\n" not in data and left:
            part = file.read(min(left, 1024))
            left -= len(part)
            data += unpacker.decompress(part)
        head, _, block = data.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        row = {
            "record_id": fields["WARC-Record-ID"][1:-1],
            "record_type": fields["WARC-Type"],
            "url": fields["WARC-Target-URI"],
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
            "payload_bytes": int(fields["X-Payload-Length"]),
            "refers_to": fields["WARC-Refers-To"][1:-1] if "WARC-Refers-To" in fields else None,
        }
        if any(row[name] != value for name, value in self.wanted.items()):
            return
        payload = None
        if self.payloads and row["record_type"] == "response":
            block += unpacker.decompress(file.read(left))
            payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
            if base32_sha1(payload) != row["payload_digest"]:
                raise ValueError(f"{row['record_id']} differs from its digest")
        yield (*row.values(), payload)


class WarcSource(DataSource):
    """``spark.read.format("warc")`` with ``path``, and ``payloads`` (``true``) to unpack them."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return RECORDS

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payloads", "true") == "true")

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"], self.options.get("date", "1970-01-01T00:00:00Z"))


def register(spark: SparkSession) -> None:
    """Make the format known to the session, with filters handed to it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def archive_records(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Rows of ``RECORDS`` for ``page_id``, ``url`` and ``html``; repeated payloads refer to their first page.

    Payloads from ``least_bytes`` on are stored once, with the page of the
    smallest id; equal ones on other pages become revisits.  A null page is an
    empty payload.  Rows without an id are all responses.  Only digests are
    compared across pages, and a payload travels at most once.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    hashed = pages.select("page_id", F.sha1(html).alias("sha1"), F.octet_length(html).cast("long").alias("bytes")).filter("page_id is not null")
    firsts = hashed.filter(F.col("bytes") >= least_bytes).groupBy("sha1", "bytes").agg(F.min("page_id").alias("first"), F.count("*").alias("pages")).filter("pages > 1")
    again = hashed.join(firsts, ["sha1", "bytes"]).filter("page_id != first").select("page_id", "first", "bytes", "sha1").dropDuplicates(["page_id"])
    urn = lambda column: F.concat(F.lit("urn:page:"), column.cast("string"))
    return pages.select("page_id", "url", html.alias("payload")).join(again, "page_id", "left").select(
        F.coalesce(urn(F.col("page_id")), F.lit("urn:page:")).alias("record_id"),
        F.when(F.col("first").isNull(), "response").otherwise("revisit").alias("record_type"),
        F.col("url").cast("string").alias("url"),
        _base32(F.col("sha1")).alias("payload_digest"),
        "bytes",
        urn(F.col("first")).alias("refers_to"),
        F.when(F.col("first").isNull(), F.col("payload")).alias("payload"),
    ).withColumnRenamed("bytes", "payload_bytes")


def _base32(hexadecimal):
    """A 160-bit hexadecimal number in base 32, five hexadecimal digits at a time; null stays null."""
    groups = [F.lpad(F.conv(F.substring(hexadecimal, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")
