"""Web pages in WARC archives packaged as ZIP files, read by byte ranges.

A package holds ``archive/data.warc`` and ``indexes/index.cdxj``, both stored
without ZIP compression, so any record is one range of the package. Records are
compressed one by one as gzip members. The reader finds its way from the end of
the file: end record, ZIP64 records where present, central directory, index.
"""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxlake.llm import files
from fxlake.llm.tables import materialise

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
BATCH_BYTES = 8 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class Member(NamedTuple):
    """A member of a package: where its bytes start, how many there are, and whether they are stored as they are."""

    start: int
    size: int
    stored: bool


def directory(source) -> dict[str, Member]:
    """The members of an open ZIP file, from its central directory; ZIP64 files included."""
    size = source.size()
    tail_at = max(0, size - 65_557)
    tail = source.read_at(size - tail_at, tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("no end record: not a ZIP file, or cut short")
    count, length, at = struct.unpack_from("<HII", tail, end + 10)
    if 0xFFFF == count or 0xFFFFFFFF in (length, at):
        (record,) = struct.unpack("<8xQ4x", source.read_at(20, tail_at + end - 20))
        count, length, at = struct.unpack("<32xQQQ", source.read_at(56, record))
    entries, members, position = source.read_at(length, at), {}, 0
    for _ in range(count):
        if entries[position:position + 4] != b"PK\x01\x02":
            raise ValueError("damaged central directory")
        method, packed, full, name, extra, comment, header = struct.unpack_from("<10xH8xIIHHH8xI", entries, position)
        position += 46
        title = entries[position:position + name].decode()
        wide = _zip64(entries[position + name:position + name + extra])
        # The ZIP64 field holds only the values that did not fit, in this order.
        full, packed, header = (wide.pop(0) if v == 0xFFFFFFFF else v for v in (full, packed, header))
        position += name + extra + comment
        own_name, own_extra = struct.unpack("<26xHH", source.read_at(30, header))
        members[title] = Member(header + 30 + own_name + own_extra, packed, method == 0)
    return members


def _zip64(extra: bytes) -> list[int]:
    at = 0
    while at + 4 <= len(extra):
        kind, size = struct.unpack_from("<HH", extra, at)
        if kind == 1:
            return list(struct.unpack_from(f"<{size // 8}Q", extra, at + 4))
        at += 4 + size
    return []


def record_bytes(page: int, url: str | None, payload: bytes, size: int, digest: str, original: int | None, date: str) -> bytes:
    """A response record, or a revisit record that keeps the HTTP head and leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    head = ["WARC/1.1", f"WARC-Type: {'response' if original is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page}>", f"WARC-Date: {date}",
            f"WARC-Target-URI: {quote(url or 'about:blank', safe=':/?#[]@!$&()*+,;=%~')}", f"WARC-Payload-Digest: sha256:{digest}",
            "Content-Type: application/http; msgtype=response"]
    if original is not None:
        head += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <urn:page:{original}>"]
        payload = b""
    head.append(f"Content-Length: {len(http) + len(payload)}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + http + payload + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """Headers and payload of one record; ``payload_bytes`` is the length of the full payload."""
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(headers["Content-Length"])].partition(b"\r\n\r\n")
    size = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
    return {"headers": headers, "payload": payload, "payload_bytes": size}


def write_packages(pages: DataFrame, page: str, url: str, html: str, folder: str, least: int = 100, package_bytes: int = 128 << 20) -> DataFrame:
    """Archive every page below ``folder``; returns ``path`` and ``records`` per package.

    Of pages with equal payloads of at least ``least`` bytes, the one with the
    smallest key is a response and the others revisit it. A null payload is empty;
    pages without a key are left out; repeated rows are archived as often as they occur.
    All records bear the time at which the run began.
    """
    content = F.coalesce(F.col(html).cast("binary"), F.lit(b""))
    keyed = pages.where(F.col(page).isNotNull()).select(
        F.col(page).cast("long").alias("page"), F.col(url).cast("string").alias("url"), content.alias("payload"),
        F.octet_length(content).cast("long").alias("size"), F.sha2(content, 256).alias("digest"))
    originals = keyed.where(F.col("size") >= least).groupBy("digest").agg(
        F.min("page").alias("original"), F.count("*").alias("times")).where("times > 1").drop("times")
    marked = keyed.join(originals, "digest", "left").select(
        "page", "url", F.when(F.coalesce(F.col("original") == F.col("page"), F.lit(True)), F.col("payload")).alias("payload"),
        "size", "digest", F.when(F.col("original") != F.col("page"), F.col("original")).alias("original"))

    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        package = None
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                package = package or Package(folder, date)
                package.add(*row)
                if package.at >= package_bytes:
                    yield package.close()
                    package = None
        if package:
            yield package.close()

    return materialise(marked.mapInArrow(write, "path string, records long"), "packages")


class Package:
    """One package being written."""

    def __init__(self, folder: str, date: str):
        self.path = f"{folder}/{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:12]}.wacz"
        self.out = files.create(self.path)
        self.zip = zipfile.ZipFile(self.out, "w", zipfile.ZIP_STORED)
        self.data = self.zip.open(DATA, "w", force_zip64=True)
        self.lines: list[str] = []
        self.date = date
        self.at = 0

    def add(self, page: int, url: str | None, payload: bytes | None, size: int, digest: str, original: int | None) -> None:
        packed = gzip.compress(record_bytes(page, url, payload or b"", size, digest, original, self.date), 4, mtime=0)
        self.data.write(packed)
        self.lines.append(f"{page} {json.dumps({'offset': self.at, 'length': len(packed)})}")
        self.at += len(packed)

    def close(self) -> pa.RecordBatch:
        self.data.close()
        self.zip.writestr(INDEX, "\n".join(self.lines))
        self.zip.close()
        self.out.close()
        return pa.RecordBatch.from_pylist([{"path": self.path, "records": len(self.lines)}])


def read_range(source, member: Member, offset: int, length: int) -> dict:
    """One record of an open package, by its place in the stored archive member."""
    if not member.stored:
        raise ValueError("the archive member is compressed as a whole; its records can't be read by range")
    return parse_record(gzip.decompress(source.read_at(length, member.start + offset)))


def read_packages(packages: DataFrame) -> DataFrame:
    """Every record: page, url, record_type, refers_to, payload (null: revisit), payload_bytes, payload_digest.

    The digest of a response is computed from the payload read and must equal
    the one in its header.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            with files.open_ranges(path) as source:
                members = directory(source)
                index = members[INDEX]
                rows, held = [], 0
                for line in source.read_at(index.size, index.start).decode().splitlines():
                    place = json.loads(line.partition(" ")[2])
                    rows.append(describe(read_range(source, members[DATA], place["offset"], place["length"])))
                    held += len(rows[-1]["payload"] or b"")
                    if held > BATCH_BYTES or len(rows) >= 10_000:
                        yield pa.RecordBatch.from_pylist(rows, SCHEMA)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, SCHEMA)

    return packages.select("path").repartition(max(1, packages.count())).mapInArrow(
        read, "page long, url string, record_type string, refers_to long, payload binary, payload_bytes long, payload_digest string")


SCHEMA = pa.schema([("page", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                    ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])


def describe(record: dict) -> dict:
    headers, revisit = record["headers"], record["headers"]["WARC-Type"] == "revisit"
    digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
    if not revisit and hashlib.sha256(record["payload"]).hexdigest() != digest:
        raise ValueError(f"{headers['WARC-Record-ID']}: the payload does not match its digest")
    page = lambda name: int(headers[name].strip("<>").rpartition(":")[2])
    return {"page": page("WARC-Record-ID"), "url": headers["WARC-Target-URI"], "record_type": headers["WARC-Type"],
            "refers_to": page("WARC-Refers-To") if revisit else None, "payload": None if revisit else record["payload"],
            "payload_bytes": record["payload_bytes"], "payload_digest": digest}
