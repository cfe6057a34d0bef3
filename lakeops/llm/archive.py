"""Web records in ZIP packages: written once, then read by byte ranges without unpacking.

A package is a ZIP file whose members are stored as they are: ``archive/data.warc.gz`` holds WARC records, each a
gzip member of its own, and ``indexes/index.jsonl`` says where each record starts. A reader parses the package's
central directory (in its 64-bit form where there is one), finds the stored members and reads just the records it
wants. Packages live in any folder that all executors can reach by its URI.
"""

from __future__ import annotations

import base64
import hashlib
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from contextlib import closing
from datetime import datetime, timezone
from typing import BinaryIO, NamedTuple

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeops.llm.neardup import written
from lakeops.session import new_work_dir

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
PACKAGE_BYTES = 256_000_000
RANGE_BYTES = 8_000_000
LEAST_PAYLOAD = 0
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RESULT = "record_id string, record_type string, refers_to string, url string, payload_bytes long, payload_digest string"


class Member(NamedTuple):
    """A member of a ZIP file: where its local header is, how many bytes it holds, and 0 if they are stored as they are."""

    header: int
    size: int
    method: int


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(record: dict, written_at: str) -> bytes:
    """One WARC record as a gzip member; a record that refers to another leaves its payload out."""
    payload = (record["payload"] or "").encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if record["refers_to"] is not None else http + payload
    url = "".join(c if c > " " else f"%{ord(c):02X}" for c in record["url"] or "")
    fields = [("WARC-Type", "response" if record["refers_to"] is None else "revisit"), ("WARC-Record-ID", f"<{record['record_id']}>"), ("WARC-Date", written_at)]
    fields += [("WARC-Target-URI", url)] if url else []
    fields += [("WARC-Refers-To", f"<{record['refers_to']}>"), ("WARC-Profile", SAME_PAYLOAD)] if record["refers_to"] is not None else []
    fields += [("WARC-Payload-Digest", "sha1:" + payload_digest(payload)), ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    pack = zlib.compressobj(1, zlib.DEFLATED, 31)
    return pack.compress(head.encode() + block + b"\r\n\r\n") + pack.flush()


def parse_record(packed: bytes) -> dict:
    """The fields of one record; the length and digest of a whole payload are taken from the payload itself."""
    head, _, rest = zlib.decompress(packed, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    found = {
        "record_id": fields["WARC-Record-ID"][1:-1], "record_type": fields["WARC-Type"], "refers_to": None, "url": fields.get("WARC-Target-URI"),
        "payload_bytes": len(payload), "payload_digest": payload_digest(payload),
    }
    if found["record_type"] == "revisit":
        sent = dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])
        found |= {"refers_to": fields["WARC-Refers-To"][1:-1], "payload_bytes": int(sent["Content-Length"]), "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:")}
    return found


def read_directory(file: BinaryIO, size: int) -> dict[str, Member]:
    """Members of a ZIP file by name, from its central directory alone."""
    file.seek(max(0, size - 65_557))  # the end record with the longest comment
    tail = file.read()
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: it has no end record")
    count, length, start = struct.unpack_from("<10xHII", tail, end)
    if end >= 20 and tail[end - 20 : end - 16] == b"PK\x06\x07":  # a 64-bit end record stands elsewhere
        file.seek(struct.unpack_from("<8xQ", tail, end - 20)[0])
        count, length, start = struct.unpack("<32xQQQ", file.read(56))
    file.seek(start)
    entries, at, members = file.read(length), 0, {}
    for _ in range(count):
        method, packed, full, name, extra, comment, header = struct.unpack_from("<4x6xH8xIIHHH8xI", entries, at)
        more, to = at + 46 + name, at + 46 + name + extra
        while more + 4 <= to:
            kind, n = struct.unpack_from("<HH", entries, more)
            if kind == 1:  # 64-bit values, present only for fields that are full
                wide = iter(struct.unpack_from(f"<{n // 8}Q", entries, more + 4))
                full, packed, header = (next(wide) if x == 0xFFFFFFFF else x for x in (full, packed, header))
            more += 4 + n
        members[entries[at + 46 : at + 46 + name].decode()] = Member(header, packed, method)
        at = to + comment
    return members


def stored_range(file: BinaryIO, member: Member) -> tuple[int, int]:
    """Offset and length of a stored member's bytes in the package."""
    if member.method:
        raise ValueError("only stored members can be read by ranges")
    file.seek(member.header)
    name, extra = struct.unpack("<26xHH", file.read(30))
    return member.header + 30 + name + extra, member.size


def write_packages(pages: DataFrame, folder: str) -> DataFrame:
    """Write records (record_id, url, payload, refers_to) to ZIP packages in a folder; returns (path, records) rows.

    A package is complete once its row is returned. A task that runs again writes packages of new names, so keep
    the returned rows (as a table) and read only the packages they name.
    """
    written_at = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = pafs.FileSystem.from_uri(folder)
        records = (record for batch in batches for part in range(0, len(batch), 100) for record in batch[part : part + 100].to_pylist())
        record = next(records, None)
        while record is not None:
            name, index, at = f"{uuid.uuid4().hex}.zip", [], 0
            with closing(store.open_output_stream(f"{base}/{name}")) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
                with package.open(RECORDS, "w", force_zip64=True) as data:
                    while record is not None and at < PACKAGE_BYTES:
                        packed = record_bytes(record, written_at)
                        data.write(packed)
                        index.append(json.dumps({"record_id": record["record_id"], "offset": at, "length": len(packed)}))
                        at += len(packed)
                        record = next(records, None)
                package.writestr(INDEX, "\n".join(index))
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [len(index)]})

    return pages.select("record_id", "url", "payload", "refers_to").mapInArrow(write, "path string, records long")


def locate_records(packages: DataFrame) -> DataFrame:
    """Where each record is: path, record_id, offset and length in bytes of the package. Reads directories and indexes only."""

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            store, name = pafs.FileSystem.from_uri(path)
            with closing(store.open_input_file(name)) as file:
                members = read_directory(file, file.size())
                start, _ = stored_range(file, members[RECORDS])
                at, length = stored_range(file, members[INDEX])
                file.seek(at)
                rows = [json.loads(line) for line in file.read(length).decode().split("\n")]
            yield pa.RecordBatch.from_pydict({
                "path": [path] * len(rows), "record_id": [r["record_id"] for r in rows],
                "offset": [start + r["offset"] for r in rows], "length": [r["length"] for r in rows],
            })

    return packages.select("path").mapInArrow(locate, "path string, record_id string, offset long, length long")


def read_records(located: DataFrame) -> DataFrame:
    """Read located records by their byte ranges; neighbouring records go to one task.

    The number of tasks follows from the bytes to read, not from the few bytes that say where they are.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, file = None, None
        kind = pa.schema([(n, pa.int64() if t == "long" else pa.string()) for n, t in (x.split(" ") for x in RESULT.split(", "))])
        for batch in batches:
            found = []
            for path, offset, length in zip(*(batch[c].to_pylist() for c in ("path", "offset", "length"))):
                if path != opened:
                    if file:
                        file.close()
                    store, name = pafs.FileSystem.from_uri(path)
                    opened, file = path, store.open_input_file(name)
                file.seek(offset)
                found.append(parse_record(file.read(length)))
            yield pa.RecordBatch.from_pylist(found, kind)
        if file:
            file.close()

    length = located.agg(F.sum("length")).first()[0] or 0
    ranges = located.repartition(length // RANGE_BYTES + 2, "path", F.floor(F.col("offset") / RANGE_BYTES)).sortWithinPartitions("path", "offset")
    return ranges.select("path", "offset", "length").mapInArrow(read, RESULT)


def find_originals(rows: DataFrame, least_payload: int = LEAST_PAYLOAD) -> DataFrame:
    """(row, original) for rows whose payload of at least ``least_payload`` bytes another row has too.

    ``original`` is the row that stands for them all: the one with the smallest page_id, rows without an id coming last.
    """
    payload = F.coalesce("html", F.lit(""))
    sums = rows.select("row", "page_id", F.sha1(payload.cast("binary")).alias("digest"), F.octet_length(payload).alias("n")).where(F.col("n") >= least_payload)
    own = F.struct(F.col("page_id").isNull().alias("unnamed"), "page_id", "row")
    shared = sums.groupBy("digest").agg(F.min(own).alias("original"), F.count("*").alias("copies")).where("copies > 1")
    return sums.join(shared, "digest").where("row <> original.row").select("row", "original")


def record_name(page_id: str, row: str) -> Column:
    """The id of a page's record: its page_id (empty if null), then the number of its row, which tells apart rows of one id."""
    return F.concat(F.lit("urn:page:"), F.coalesce(F.col(page_id).cast("string"), F.lit("")), F.lit(":"), F.col(row).cast("string"))


def page_number(record_id: str) -> Column:
    """The page_id in the id of a record."""
    return F.nullif(F.split_part(record_id, F.lit(":"), F.lit(3)), F.lit("")).cast("bigint")


def archive_pages(spark: SparkSession, pages: DataFrame, least_payload: int = LEAST_PAYLOAD) -> DataFrame:
    """Write every page to packages in the shared work folder and return the table of packages.

    A null page counts as empty. Each row is a record of its own, also where rows share a page_id or have none.
    """
    work = new_work_dir(spark, "archive")
    rows = written(spark, pages.select(F.monotonically_increasing_id().alias("row"), "page_id", "url", "html"), f"{work}/rows")
    originals = written(spark, find_originals(rows, least_payload), f"{work}/originals")
    refers_to = F.when(F.col("original").isNotNull(), record_name("original.page_id", "original.row"))
    records = rows.join(originals, "row", "left").select(record_name("page_id", "row").alias("record_id"), "url", F.col("html").alias("payload"), refers_to.alias("refers_to"))
    store, base = pafs.FileSystem.from_uri(f"{work}/packages")
    store.create_dir(base)
    return written(spark, write_packages(records, f"{work}/packages"), f"{work}/manifest")


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archive the crawled pages and read every record back: one row for each page."""
    packages = archive_pages(spark, spark.read.parquet(f"{root}/pages.parquet"))
    located = written(spark, locate_records(packages), f"{new_work_dir(spark, 'archive')}/located")
    return read_records(located).select(page_number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page_number("refers_to").alias("refers_to"))
