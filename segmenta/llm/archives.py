"""Web archives (WARC) packaged as ZIP files, written and read in place.

A package holds `archive/data.warc.gz`, one gzip member for each record, and `indexes/index.cdx`,
which says where each record starts. Both are stored uncompressed by the ZIP, so a record can be
read by its byte range: the end of the file leads to the central directory, that to the members,
the index to the records. Nothing is extracted.

Files are opened through pyarrow's file systems, so folders may be local, on S3, GCS or HDFS.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from io import TextIOWrapper
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmenta.llm.scratch import saved
from segmenta.session import scratch_path

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.cdx"
#: Bytes of records after which a task starts another package, and that a reader takes at once.
PACKAGE_BYTES, RANGE_BYTES = 1 << 30, 4 << 20
STEP = 1 << 14
#: Compressed bytes of records that one task reads back, about.
TASK_BYTES = 8 << 20
#: ZIP structures: end of central directory, its ZIP64 locator and record, directory entry, local header.
END, LOCATOR, END64, ENTRY, LOCAL = b"PK\x05\x06", b"PK\x06\x07", b"PK\x06\x06", b"PK\x01\x02", b"PK\x03\x04"
NO_PAGE = 1 << 64


def open_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a URI as Spark writes it."""
    if uri.startswith("file:/") and not uri.startswith("file:///"):
        uri = "file://" + uri[len("file:") :]
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


# -- writing


def _record_id(page: int | None) -> str:
    return f"<urn:uuid:{uuid.UUID(int=NO_PAGE if page is None else page & (NO_PAGE - 1))}>"


def _page(record_id: str) -> int | None:
    number = uuid.UUID(record_id[len("<urn:uuid:") : -1]).int
    return None if number == NO_PAGE else number - NO_PAGE * (number >= 1 << 63)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit record without the payload if `refers_to` is given."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": _record_id(page), "WARC-Date": date,
            "WARC-Target-URI": " ".join((url or "").split()), "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}"}
    if refers_to is not None:
        head |= {"WARC-Refers-To": _record_id(refers_to), "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    block = http if refers_to is not None else http + payload
    head |= {"Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in head.items()), "\r\n"]).encode() + block + b"\r\n\r\n"


def _write(folder: str, date: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        row = next(rows, None)
        while row is not None:
            # A name of its own, so that a repeated task never touches a file of another attempt.
            uri = f"{folder}/{uuid.uuid4().hex}.wacz"
            system, path = open_uri(uri)
            system.create_dir(path.rpartition("/")[0])
            with system.open_output_stream(path) as file, zipfile.ZipFile(file, "w", zipfile.ZIP_STORED) as package:
                index, place = [], 0
                with package.open(zipfile.ZipInfo(RECORDS), "w", force_zip64=True) as records:
                    while row is not None and place < PACKAGE_BYTES:
                        data = gzip.compress(warc_record(row["page"], row["url"], row["payload"] or b"", row["refers_to"], date), 1, mtime=0)
                        index.append((place, len(data)))
                        place += records.write(data)
                        row = next(rows, None)
                with package.open(zipfile.ZipInfo(INDEX), "w", force_zip64=True) as member, TextIOWrapper(member, "utf-8") as lines:
                    lines.writelines(json.dumps({"offset": a, "length": n}) + "\n" for a, n in index)
            yield pa.RecordBatch.from_arrays([pa.array([uri]), pa.array([len(index)])], ["package", "records"])

    return write


def write_packages(pages: DataFrame, folder: str, least_bytes: int = 0, id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Write one record for each page into packages below `folder`; returns package, records.

    The payload is the page's text in UTF-8, empty for null. Of pages with equal payloads of at
    least `least_bytes` bytes, those with the largest id are response records, and the others are
    revisits that refer to it. A null id counts as the smallest.
    """
    payload = F.coalesce(F.encode(html, "UTF-8"), F.lit(b""))
    rows = pages.select(F.col(id).cast("long").alias("page"), F.col(url).alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    newest = rows.groupBy("digest").agg(F.max("page").alias("newest"))
    older = (F.length("payload") >= least_bytes) & ~F.col("newest").eqNullSafe(F.col("page"))
    linked = rows.join(newest, "digest").select("page", "url", "payload", F.when(older, F.col("newest")).alias("refers_to"))
    date = dt.datetime.now(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    return saved(linked.mapInArrow(_write(folder, date), "package string, records long"), "packages")


# -- reading


@dataclass(frozen=True)
class Member:
    """A file in a package: where its bytes start, how many there are, and 0 if they are stored as they are."""

    name: str
    start: int
    length: int
    method: int


def _at(file: BinaryIO, place: int, length: int) -> bytes:
    file.seek(place)
    return file.read(length)


def members(file: BinaryIO, size: int) -> list[Member]:
    """The members of a ZIP file, from its central directory, ZIP64 fields included."""
    low = max(0, size - 65_557)  # the end record and the longest comment
    tail = _at(file, low, size - low)
    end = tail.rfind(END)
    if end < 0:
        raise ValueError("not a ZIP file: it has no end of central directory")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    if end >= 20 and tail[end - 20 : end - 16] == LOCATOR:
        record = _at(file, struct.unpack_from("<Q", tail, end - 12)[0], 56)
        if record[:4] != END64:
            raise ValueError("damaged ZIP file: the ZIP64 end record is missing")
        count, length, start = struct.unpack_from("<QQQ", record, 32)
    directory, at, found = _at(file, start, length), 0, []
    for _ in range(count):
        if directory[at : at + 4] != ENTRY:
            raise ValueError("damaged ZIP file: bad directory entry")
        method, packed, full = *struct.unpack_from("<H", directory, at + 10), *struct.unpack_from("<II", directory, at + 20)
        name_length, extra_length, comment = struct.unpack_from("<HHH", directory, at + 28)
        header = struct.unpack_from("<I", directory, at + 42)[0]
        name = directory[at + 46 : at + 46 + name_length].decode()
        extra = directory[at + 46 + name_length : at + 46 + name_length + extra_length]
        while len(extra) >= 4:
            kind, length = struct.unpack_from("<HH", extra)
            if kind == 1:  # ZIP64: 8-byte values of the fields that are full, in this order
                wide = iter(struct.unpack_from(f"<{length // 8}Q", extra, 4))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                header = next(wide) if header == 0xFFFFFFFF else header
            extra = extra[4 + length :]
        local = _at(file, header, 30)
        if local[:4] != LOCAL:
            raise ValueError(f"damaged ZIP file: {name} has no header")
        found.append(Member(name, header + 30 + sum(struct.unpack_from("<HH", local, 26)), packed, method))
        at += 46 + name_length + extra_length + comment
    return found


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Byte ranges of whole records, up to RANGE_BYTES each, from the packages' indexes."""
    for batch in batches:
        for uri in batch["package"].to_pylist():
            system, path = open_uri(uri)
            with system.open_input_file(path) as file:
                found = {m.name: m for m in members(file, file.size())}
                data, index = found[RECORDS], found[INDEX]
                if data.method or index.method:
                    raise ValueError(f"{uri}: its archive is compressed by the ZIP and can't be read in place")
                starts, lengths = [], []
                for line in _at(file, index.start, index.length).splitlines():
                    entry = json.loads(line)
                    start, length = data.start + entry["offset"], entry["length"]
                    if starts and starts[-1] + lengths[-1] == start and lengths[-1] + length <= RANGE_BYTES:
                        lengths[-1] += length
                    else:
                        starts.append(start)
                        lengths.append(length)
            yield pa.RecordBatch.from_arrays([pa.array([uri] * len(starts), pa.string()), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64())], ["package", "start", "length"])


def _headers(block: bytes) -> tuple[dict[str, str], bytes]:
    head, _, rest = block.partition(b"\r\n\r\n")
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}, rest


def parse_record(data: bytes) -> tuple:
    """page, url, payload bytes, digest, type, refers_to and payload (null for revisits) of one record."""
    warc, rest = _headers(data)
    http, payload = _headers(rest[: int(warc["content-length"])])
    revisit, digest = warc["warc-type"] == "revisit", warc["warc-payload-digest"].removeprefix("sha1:")
    if not revisit and payload_digest(payload) != digest:
        raise ValueError(f"{warc['warc-record-id']}: the payload doesn't match its digest")
    return (_page(warc["warc-record-id"]), warc["warc-target-uri"], int(http["content-length"]), digest, warc["warc-type"],
            _page(warc["warc-refers-to"]) if revisit else None, None if revisit else payload)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
    for batch in batches:
        for row in batch.to_pylist():
            system, path = open_uri(row["package"])
            with system.open_input_file(path) as file:
                data = _at(file, row["start"], row["length"])
            found = []
            place = 0
            while place < len(data):
                member = zlib.decompressobj(31)
                record, at = [], place
                while not member.eof:  # in steps, so that what is left isn't copied for every record
                    if at >= len(data):
                        raise ValueError(f"{row['package']}: a record is cut short")
                    record.append(member.decompress(data[at : at + STEP]))
                    at += STEP
                place = min(at, len(data)) - len(member.unused_data)
                found.append(parse_record(b"".join(record)))
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found, strict=True), kinds, strict=True)], names)


def read_packages(packages: DataFrame) -> DataFrame:
    """Every record of the packages named in column `package`, read by byte range.

    Returns page_id, url, payload_bytes, payload_digest (base32 SHA-1), record_type, refers_to and
    payload. Revisits have no payload of their own; their size and digest are those of the full one.
    """
    ranges = saved(packages.select("package").mapInArrow(_ranges, "package string, start long, length long"), "ranges")
    # The rows are tiny and what they stand for is not, so Spark can't tell how many tasks they need.
    tasks = 1 + int(ranges.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES
    schema = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
    return ranges.repartition(tasks, "package", "start").mapInArrow(_read, schema)


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The pages table, archived below the shared checkpoint folder and read back."""
    packages = write_packages(spark.read.parquet(f"{source_dir}/pages.parquet"), scratch_path(spark, "archives"))
    return read_packages(packages).drop("payload", "url")
