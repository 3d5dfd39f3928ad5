"""Sharded WARC archives: a deterministic writer and a reader.

Records are sorted by page within ranges of pages, whose borders depend on the pages alone, so
the same input gives the same files. Each range begins a new file, as does a file that has
reached its compressed size. A file is written under a temporary name and moved when it is complete; it belongs
to the archive only once the manifest, a table of files, names it. Equal payloads are stored
once: later records refer to the first one.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import math
import uuid
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, functions as F

ROLL_BYTES = 256 << 20  # compressed size from which on a file is closed
READ_TASKS = 10_000  # most tasks that read an archive
LEAST_SHARED = 100  # bytes of payload from which on a repeat is stored as a reference
RECORD_DATE = "1970-01-01T00:00:00Z"  # the pages carry no capture time
RANGES = 32  # least number of page ranges, so that small archives are written in parallel too
RANGE_BORDERS = 20  # page_ids looked at per range to find its border
_ID = "<urn:x-page:{}:{}>"
MANIFEST = "file string, n_records long, n_bytes long"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def _open_filesystem(path: str) -> tuple[pafs.FileSystem, str]:
    if path.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + path[5:].lstrip("/")
    return pafs.FileSystem.from_uri(path) if "://" in path else (pafs.LocalFileSystem(), path)


def record_id(page_id: int | None, digest: str, number: int | str = 0) -> str:
    """Name of a record: its page and payload, and a number for further records that have both in common."""
    return _ID.format("" if page_id is None else page_id, f"{digest[:32]}.{number}" if number else digest[:32])


def format_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, number: int | str = 0) -> bytes:
    """One uncompressed record. A revisit keeps the response's headers, with the payload's length, and no payload."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", record_id(page_id, digest, number)),
        ("WARC-Date", RECORD_DATE),
        ("WARC-Target-URI", "".join(c for c in url or "" if c >= " ")),
        ("WARC-Payload-Digest", f"sha256:{digest}"),
    ]
    if refers_to is None:
        block += payload
    else:
        fields += [("WARC-Refers-To", record_id(refers_to, digest)), ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    fields += [
        ("WARC-Block-Digest", f"sha256:{hashlib.sha256(block).hexdigest()}"),
        ("Content-Type", "application/http;msgtype=response"), ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


class _RollingWriter:
    """Files of one range of pages, each record its own gzip member."""

    def __init__(self, folder: str, part: int, roll_bytes: int):
        self.files, self.root = _open_filesystem(folder)
        self.part, self.roll_bytes, self.count = part, roll_bytes, 0
        self.out = None

    def add(self, record: bytes) -> Iterator[tuple[str, int, int]]:
        if self.out is None:
            self.name = f"part-{self.part:06d}-{self.count:05d}.warc.gz"
            self.temporary = f"{self.root}/.{self.name}.{uuid.uuid4().hex}"
            self.out, self.records, self.size = self.files.open_output_stream(self.temporary, compression=None), 0, 0
            self.count += 1
        data = gzip.compress(record, 5, mtime=0)
        self.out.write(data)
        self.records += 1
        self.size += len(data)
        if self.size >= self.roll_bytes:
            yield self.close()

    def close(self) -> tuple[str, int, int]:
        self.out.close()
        self.files.move(self.temporary, f"{self.root}/{self.name}")
        self.out = None
        return self.name, self.records, self.size


def _write(batches: Iterator[pa.RecordBatch], folder: str, roll_bytes: int) -> Iterator[pa.RecordBatch]:
    """Rows sorted by page; those that say which payload refers to which page come before the page's own."""
    writer = None
    done: list[tuple[str, int, int]] = []
    page, known, seen, nameless = None, {}, Counter(), 0
    for batch in batches:
        for part, page_id, own, url, html, digest, refers_to in zip(*map(_values, batch.columns)):
            if writer is None:
                writer = _RollingWriter(folder, part, roll_bytes)
            if page_id != page:
                page, known, seen = page_id, {}, Counter()
            if not own:
                known[digest] = refers_to
                continue
            payload = (html or "").encode()
            digest = hashlib.sha256(payload).hexdigest()
            if page_id is None:
                nameless += 1
                number = f"{part}-{nameless}"
            else:
                number = seen[digest]
                seen[digest] += 1
            done.extend(writer.add(format_record(page_id, url, payload, digest, known.get(digest), number)))
    if writer is not None and writer.out is not None:
        done.append(writer.close())
    yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in done], t) for k, t in enumerate((pa.string(), pa.int64(), pa.int64()))], ["file", "n_records", "n_bytes"])


def with_ranges(rows: DataFrame, pages: DataFrame, roll_bytes: int) -> tuple[int, DataFrame]:
    """Number of page ranges, and the rows with theirs as ``part``; rows without a page_id are dealt by url.

    The borders come from page_ids chosen by a hash, so they depend on nothing but the pages.
    """
    size = pages.agg(F.sum(F.octet_length("html"))).first()[0] or 0
    ranges = max(RANGES, size // (4 * roll_bytes))
    by_hash = pages.where("page_id is not null").select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(ranges * RANGE_BORDERS)
    borders = sorted({float(r[0]) for r in by_hash.collect()})[RANGE_BORDERS::RANGE_BORDERS]
    splits = [-math.inf, *(borders or [0.0]), math.inf]
    found = Bucketizer(splits=splits, inputCol="place", outputCol="range", handleInvalid="keep").transform(rows.withColumn("place", F.col("page_id").cast("double")))
    part = F.when(F.col("page_id").isNull(), F.pmod(F.xxhash64("url"), F.lit(ranges))).otherwise(F.col("range")).cast("int")
    return ranges, found.select(part.alias("part"), *rows.columns)


def _values(column: pa.Array) -> Iterator:
    return (x.as_py() for x in column)


def write_archive(spark: SparkSession, pages: DataFrame, folder: str, roll_bytes: int = ROLL_BYTES) -> DataFrame:
    """Write a record for every row of pages (page_id, url, html) into a new folder; returns the manifest.

    The payload is the html in UTF-8 (NULL: empty). Of equal payloads of at least
    LEAST_SHARED bytes, the rows with the smallest page_id are responses and the others
    revisits; rows with a NULL page_id are always responses. Other columns are ignored.
    """
    pages = pages.select(F.col("page_id").cast("long"), "url", "html")
    payload = F.coalesce("html", F.lit(""))
    digests = pages.where(F.octet_length(payload) >= LEAST_SHARED).select("page_id", F.sha2(payload, 256).alias("digest"))
    first = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last")).where("last > refers_to")
    references = digests.join(first, "digest").where("page_id > refers_to").distinct()
    nothing = F.lit(None).cast("string")
    rows = references.select("page_id", F.lit(False).alias("own"), nothing.alias("url"), nothing.alias("html"), "digest", "refers_to").union(
        pages.select("page_id", F.lit(True), "url", "html", nothing, F.lit(None).cast("long")))
    files, root = _open_filesystem(folder)
    files.create_dir(root, recursive=True)
    ranges, ranged = with_ranges(rows, pages, roll_bytes)
    manifest = (
        ranged.repartitionById(ranges, "part").sortWithinPartitions("page_id", "own", "url", "html")
        .mapInArrow(lambda it: _write(it, folder, roll_bytes), MANIFEST))
    manifest.write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def parse_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Named fields and block of each record of an uncompressed archive."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a record: {line[:40]!r}")
        fields = {}
        while (line := stream.readline().strip(b"\r\n")):
            name, _, value = line.decode().partition(": ")
            fields[name] = value
        block = stream.read(int(fields["Content-Length"]))
        stream.read(4)
        yield fields, block


def _page(identifier: str | None) -> int | None:
    number = identifier.split(":")[2] if identifier else ""
    return int(number) if number else None


def _read(batches: Iterator[pa.RecordBatch], folder: str, with_payload: bool) -> Iterator[pa.RecordBatch]:
    names = [f.split()[0] for f in RECORDS.split(", ")]
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    files, root = _open_filesystem(folder)
    for batch in batches:
        for name in batch.column("file").to_pylist():
            rows: list[tuple] = []
            held = 0
            with files.open_input_stream(f"{root}/{name}", compression=None, buffer_size=1 << 20) as raw, gzip.GzipFile(fileobj=raw) as packed:
                for fields, block in parse_records(io.BufferedReader(packed, 1 << 20)):
                    if f"sha256:{hashlib.sha256(block).hexdigest()}" != fields["WARC-Block-Digest"]:
                        raise ValueError(f"damaged record {fields['WARC-Record-ID']} in {name}")
                    head, _, payload = block.partition(b"\r\n\r\n")
                    size = int(head.rpartition(b"Content-Length: ")[2])
                    kind = fields["WARC-Type"]
                    rows.append((
                        _page(fields["WARC-Record-ID"]), fields["WARC-Target-URI"], kind, _page(fields.get("WARC-Refers-To")), size,
                        fields["WARC-Payload-Digest"].removeprefix("sha256:"), payload if with_payload and kind == "response" else None))
                    held += len(payload) if with_payload else 200
                    if held > 8 << 20:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                        rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def read_archive(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """Records of all files that the manifest names. Damaged blocks raise an error.

    payload_bytes and payload_digest always describe the full payload; payload itself is
    NULL for revisits, whose payload is that of the record in refers_to.
    """
    manifest = read_manifest(spark, folder).select("file")
    tasks = min(max(manifest.count(), 1), READ_TASKS)  # a given number, as small rows would be put together in one task
    return manifest.repartition(tasks, "file").mapInArrow(lambda it: _read(it, folder, with_payload), RECORDS)


def archive_report(spark: SparkSession, pages: DataFrame, folder: str) -> DataFrame:
    """Write the pages to a new archive and list its records as read back."""
    write_archive(spark, pages, folder)
    return read_archive(spark, folder, with_payload=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
