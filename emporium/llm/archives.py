"""Web archives in ZIP packages, written and read in ranges.

A package is a ZIP file whose members are stored without further compression:
an archive of WARC records (each a gzip member of its own) and an index with a
line for every record.  A reader parses the package's central directory, in its
ZIP64 form too, finds the members' places in the file, and then reads only the
ranges of records that it wants.  Nothing is extracted.

Files are opened through ``pyarrow.fs``, so packages may lie on any shared
storage that it knows.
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

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.texts import read_table, slices
from emporium.session import work_folder

ARCHIVE, INDEX = "archive/pages.warc.gz", "indexes/index.cdxj"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Payloads of fewer bytes are stored again rather than pointed at.
REVISIT_BYTES = 0
# Neighbouring records that a task reads as one range.
RANGE_BYTES = 4 << 20
RECORD = "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload binary"


def digest(payload: bytes) -> str:
    """Bare upper-case base32 SHA-1, as archives label payloads."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def opened(path: str, write: bool = False) -> pa.NativeFile:
    system, inner = pyarrow.fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")
    if not write:
        return system.open_input_file(inner)
    system.create_dir(inner.rpartition("/")[0], recursive=True)
    return system.open_output_stream(inner)


def record_bytes(record_id: str, uri: str | None, payload: bytes, refers_to: str | None) -> bytes:
    """One gzipped WARC record; a revisit has the payload's digest but not the payload."""
    revisit = refers_to is not None
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Target-URI": " ".join((uri or "about:blank").split()),
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if revisit:
        fields |= {"WARC-Profile": IDENTICAL, "WARC-Refers-To": f"<{refers_to}>"}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    packer = zlib.compressobj(6, wbits=31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def write_packages(pages: DataFrame, folder: str) -> DataFrame:
    """Write one package for each partition of ``record_id, uri, payload, refers_to``.

    Returns the ``path`` and number of ``records`` of each package, once it is
    complete.  A task that runs again writes under another name, so packages of
    lost attempts are never listed.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, lines = f"{folder}/part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex[:12]}.wacz", []
        target = package = member = None
        at = 0
        for batch in slices(batches):
            if member is None and batch.num_rows:
                target = opened(path, write=True)
                package = zipfile.ZipFile(target, "w", zipfile.ZIP_STORED)
                member = package.open(ARCHIVE, "w", force_zip64=True)
            for row in batch.to_pylist():
                data = record_bytes(row["record_id"], row["uri"], row["payload"], row["refers_to"])
                member.write(data)
                lines.append(json.dumps({"id": row["record_id"], "offset": at, "length": len(data)}))
                at += len(data)
        if member is not None:
            member.close()
            with package.open(INDEX, "w", force_zip64=True) as index:
                index.write("\n".join(lines).encode())
            package.close()
            target.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [len(lines)]})

    return pages.select("record_id", "uri", "payload", "refers_to").mapInArrow(write, "path string, records long")


def members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Where the stored members of a ZIP file lie: name to (offset of the data, length)."""
    size = file.size()
    tail_at = max(0, size - 65_557)  # the longest comment and the end record
    tail = file.read_at(size - tail_at, tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: no end of central directory")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    if end >= 20 and tail[end - 20 : end - 16] == b"PK\x06\x07":
        (far,) = struct.unpack_from("<Q", tail, end - 12)
        count, length, start = struct.unpack("<QQQ", file.read_at(24, far + 32))
    directory, at, found = file.read_at(length, start), 0, {}
    for _ in range(count):
        method, packed, plain, name_size, extra_size, comment_size, place = struct.unpack_from("<10xH8xIIHHH8xI", directory, at)
        name = directory[at + 46 : at + 46 + name_size].decode()
        extra = directory[at + 46 + name_size : at + 46 + name_size + extra_size]
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:  # the ZIP64 field holds, in this order, those values that are all ones elsewhere
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                plain, packed, place = (next(wide) if v == 0xFFFFFFFF else v for v in (plain, packed, place))
            extra = extra[4 + n :]
        if method == 0:
            local = struct.unpack("<HH", file.read_at(4, place + 26))
            found[name] = place + 30 + sum(local), packed
        at += 46 + name_size + extra_size + comment_size
    return found


def record_ranges(file: pa.NativeFile, most: int = RANGE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of the file (offset, length) that hold whole records, from its indexes.

    An archive without an index is one range.
    """
    places = members(file)
    archives = [m for name, m in places.items() if name.startswith("archive/")]
    indexes = [m for name, m in places.items() if name.startswith("indexes/") and name.endswith(".cdxj")]
    if len(archives) != 1 or not indexes:
        yield from archives
        return
    begin, start, end = archives[0][0], 0, 0
    for at, length in indexes:
        for line in file.read_at(length, at).splitlines():
            entry = json.loads(line[line.index(b"{") :])
            if end > start and end - start + entry["length"] > most:
                yield begin + start, end - start
                start = end
            end = entry["offset"] + entry["length"]
    if end > start:
        yield begin + start, end - start


def parse_record(data: bytes) -> dict[str, str | bytes | None]:
    """The parts of one WARC record; the payload of a revisit is null."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = {k.lower(): v for k, _, v in (line.partition(": ") for line in head.decode().split("\r\n")[1:])}
    block = rest[: int(fields["content-length"])]
    revisit = fields["warc-type"] == "revisit"
    return {
        "record_id": fields["warc-record-id"].strip("<>"),
        "record_type": fields["warc-type"],
        "target_uri": fields.get("warc-target-uri"),
        "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
        "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
        "payload": None if revisit else block.partition(b"\r\n\r\n")[2],
    }


def records_in(file: pa.NativeFile, offset: int, length: int, step: int = 1 << 20) -> Iterator[dict[str, str | bytes | None]]:
    """The records of a range, of which at most one and a step of the file are in memory."""
    unpacker, parts, at = zlib.decompressobj(wbits=31), [], offset
    while at < offset + length:
        data = file.read_at(min(step, offset + length - at), at)
        at += len(data)
        while data:
            parts.append(unpacker.decompress(data))
            data = unpacker.unused_data
            if unpacker.eof:
                yield parse_record(b"".join(parts))
                unpacker, parts = zlib.decompressobj(wbits=31), []


def read_packages(packages: DataFrame) -> DataFrame:
    """All records of the packages whose ``path`` is listed, range by range."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                with opened(path) as file:
                    ranges = [{"path": path, "at": at, "length": length} for at, length in record_ranges(file)]
                yield pa.RecordBatch.from_pylist(ranges, pa.schema([("path", pa.string()), ("at", pa.int64()), ("length", pa.int64())]))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shape = pa.schema([(c.split()[0], pa.binary() if c.endswith("binary") else pa.string()) for c in RECORD.split(", ")])
        for batch in batches:
            for row in batch.to_pylist():
                with opened(row["path"]) as file:
                    some, size = [], 0
                    for record in records_in(file, row["at"], row["length"]):
                        some.append(record)
                        size += len(record["payload"] or b"")
                        if size > RANGE_BYTES:
                            yield pa.RecordBatch.from_pylist(some, shape)
                            some, size = [], 0
                    yield pa.RecordBatch.from_pylist(some, shape)

    ranges = packages.select("path").mapInArrow(find, "path string, at long, length long")
    # A range is a few bytes here but megabytes to read; a stated number keeps adaptive execution from merging the tasks.
    tasks = int(packages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return ranges.repartition(tasks, "path", "at").mapInArrow(read, RECORD)


def archive_pages(pages: DataFrame, folder: str, least: int = REVISIT_BYTES) -> DataFrame:
    """Archive ``page_id, url, html`` below ``folder``; returns the packages.

    Of pages with equal payloads of at least ``least`` bytes, the one with the
    smallest id is stored and the others refer to it.  A null html is an empty
    payload, a null id takes part but is never referred to, and rows that repeat
    the smallest id are all stored.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("id"), F.col("url").alias("uri"), F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload")).withColumn("same", F.sha2("payload", 256))
    first = rows.where(F.length("payload") >= least).groupBy("same").agg(F.min("id").alias("first"))
    name = lambda c: F.concat(F.lit("urn:page:"), F.col(c).cast("string"))
    rows = rows.join(first, "same", "left").withColumn("refers_to", F.when(~F.col("first").eqNullSafe(F.col("id")), name("first")))
    return write_packages(rows.withColumn("record_id", F.coalesce(name("id"), F.lit("urn:page:"))), folder)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back, and describe every record's full payload."""
    target = work_folder(spark, "archives")
    archive_pages(read_table(spark, folder, "pages"), f"{target}/packages").write.parquet(f"{target}/listing")
    records = read_packages(spark.read.parquet(f"{target}/listing"))
    number = lambda c: F.substring_index(c, ":", -1).try_cast("long")
    short = records.select(number(F.col("record_id")).alias("page_id"), number(F.col("refers_to")).alias("refers_to"), "record_type", "payload_digest", F.length("payload").cast("long").alias("bytes"))
    short.write.parquet(f"{target}/records")
    short = spark.read.parquet(f"{target}/records")
    stored = short.where("record_type = 'response' and page_id is not null").groupBy(F.col("page_id").alias("refers_to")).agg(F.max("bytes").alias("stored_bytes"))
    full = short.join(stored, "refers_to", "left")
    return full.select("page_id", F.coalesce("bytes", "stored_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to")
