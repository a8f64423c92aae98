"""Reads and writes WARC web archives as a Spark data source, and archives pages without storing a payload twice."""

from __future__ import annotations

import gzip
import io
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, WriterCommitMessage,
)

SCHEMA = (
    "record_id string, record_type string, target_uri string, date string, content_type string, payload_digest string, "
    "refers_to string, payload_bytes bigint, payload binary"
)
#: Columns that come from a header field of their own.
FIELDS = {
    "record_id": b"warc-record-id", "record_type": b"warc-type", "target_uri": b"warc-target-uri", "date": b"warc-date",
    "content_type": b"content-type", "payload_digest": b"warc-payload-digest", "refers_to": b"warc-refers-to",
}
_ARROW = pa.schema([*((name, pa.string()) for name in FIELDS), ("payload_bytes", pa.int64()), ("payload", pa.binary())])
PARTITION_BYTES = 128 << 20
_HTTP = b"application/http"


@dataclass
class Files(InputPartition):
    paths: list[str]


@dataclass
class Written(WriterCommitMessage):
    path: str | None


def _headers(stream) -> dict[bytes, bytes] | None:
    """The fields up to the next empty line, names in lower case; None at the end of the file."""
    line = stream.readline()
    while line in (b"\r\n", b"\n"):
        line = stream.readline()
    if not line:
        return None
    found, name = {}, b""
    for line in iter(stream.readline, b""):
        line = line.rstrip(b"\r\n")
        if not line:
            break
        if line[:1] in b" \t" and name:  # a folded line
            found[name] += b" " + line.strip()
        else:
            name, _, value = line.partition(b":")
            name = name.strip().lower()
            found[name] = value.strip()
    return found


class WarcReader(DataSourceReader):
    """Plans files as partitions and reads only the headers of records that a filter on header columns rules out."""

    def __init__(self, options: dict[str, str]):
        self.path = options["path"]
        self.payloads = options.get("payloads", "true").lower() == "true"
        self.wanted: dict[str, set[str]] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for one in filters:
            values = {one.value} if isinstance(one, EqualTo) else set(one.value) if isinstance(one, In) else None
            if values is None or len(one.attribute) != 1 or one.attribute[0] not in FIELDS:
                yield one  # Spark applies it
            else:
                name = one.attribute[0]
                self.wanted[name] = self.wanted.get(name, values) & values

    def partitions(self) -> list[InputPartition]:
        store, path = fs.FileSystem.from_uri(self.path)
        files = [f for f in store.get_file_info(fs.FileSelector(path)) if f.is_file and re.search(r"^[^_.].*\.warc(\.gz)?$", f.base_name)]
        groups, size = [Files([])], 0
        for file in sorted(files, key=lambda f: f.path):
            if groups[-1].paths and size + file.size > PARTITION_BYTES:
                groups.append(Files([]))
                size = 0
            groups[-1].paths.append(file.path)
            size += file.size
        return groups

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(self.path)
        rows, size = [], 0
        for path in partition.paths:
            with store.open_input_file(path) as file:
                stream = io.BufferedReader(file, 1 << 20)
                for row in self.records(gzip.open(stream) if path.endswith(".gz") else stream):
                    rows.append(row)
                    size += len(row["payload"] or b"")
                    if len(rows) >= 10_000 or size > 16 << 20:
                        yield pa.RecordBatch.from_pylist(rows, _ARROW)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, _ARROW)

    def records(self, stream) -> Iterator[dict]:
        while (headers := _headers(stream)) is not None:
            row = {name: (headers[key].decode("utf-8", "replace") if key in headers else None) for name, key in FIELDS.items()}
            left = int(headers.get(b"content-length", b"0"))
            if all(row[name] in values for name, values in self.wanted.items()):
                row["payload_bytes"] = left
                if (row["content_type"] or "").startswith(_HTTP.decode()) and left:
                    before = stream.tell()
                    http = _headers(stream) or {}
                    left -= stream.tell() - before
                    row["payload_bytes"] = int(http.get(b"content-length", left))
                revisit = row["record_type"] == "revisit"
                if self.payloads and not revisit:
                    row["payload"] = stream.read(left)
                    left = 0
                else:
                    row["payload"] = None
                yield row
            stream.seek(left, io.SEEK_CUR)


class WarcWriter(DataSourceArrowWriter):
    """Writes one archive for each task; the files get their final names when all tasks are done."""

    def __init__(self, options: dict[str, str]):
        self.path = options["path"]
        self.gzip = options.get("compression", "none") == "gzip"
        self.job = uuid.uuid4().hex[:12]
        fs.FileSystem.from_uri(self.path)[0].create_dir(fs.FileSystem.from_uri(self.path)[1], recursive=True)

    def write(self, batches: Iterator[pa.RecordBatch]) -> Written:
        store, folder = fs.FileSystem.from_uri(self.path)
        task = TaskContext.get()
        path, file = f"{folder}/_{self.job}-{task.partitionId():05d}-{task.taskAttemptId()}.warc" + ".gz" * self.gzip, None
        for batch in batches:
            for row in batch.to_pylist():
                file = file or store.open_output_stream(path, compression=None)
                record = warc_record(row)
                file.write(gzip.compress(record) if self.gzip else record)
        if file is None:
            return Written(None)
        file.close()
        return Written(path)

    def commit(self, messages: list[Written | None]) -> None:
        store, _ = fs.FileSystem.from_uri(self.path)
        for message in messages:
            if message and message.path:
                folder, _, name = message.path.rpartition("/")
                store.move(message.path, f"{folder}/{name[1:]}")

    def abort(self, messages: list[Written | None]) -> None:
        store, _ = fs.FileSystem.from_uri(self.path)
        for message in messages:
            if message and message.path:
                store.delete_file(message.path)


def _field(value: str) -> bytes:
    """A header value on one line: control characters are percent-encoded."""
    return re.sub(rb"[\x00-\x1f\x7f]", lambda m: b"%%%02X" % m[0][0], value.encode("utf-8", "replace"))


def warc_record(row: dict) -> bytes:
    """One record of an HTTP response; a revisit keeps the response's headers and leaves its payload out."""
    payload = row["payload"] or b""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % row["payload_bytes"]
    block = http if row["record_type"] == "revisit" else http + payload
    lines = [b"WARC/1.1"]
    for name, title in (
        ("record_type", b"WARC-Type"), ("record_id", b"WARC-Record-ID"), ("date", b"WARC-Date"), ("target_uri", b"WARC-Target-URI"),
        ("payload_digest", b"WARC-Payload-Digest"), ("refers_to", b"WARC-Refers-To"),
    ):
        if row.get(name) is not None:
            lines.append(title + b": " + _field(row[name]))
    if row["record_type"] == "revisit":
        lines.append(b"WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    lines += [b"Content-Type: " + _HTTP + b"; msgtype=response", b"Content-Length: %d" % len(block)]
    return b"\r\n".join(lines) + b"\r\n\r\n" + block + b"\r\n\r\n"


class WarcSource(DataSource):
    """``format("warc")``: options ``path``, ``payloads`` (false reads headers only) and ``compression`` (gzip or none)."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options)

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to; write to a new folder instead")
        return WarcWriter(self.options)


def read_warc(spark: SparkSession, path: str, *, payloads: bool = True) -> DataFrame:
    """The records of all archives in ``path``; turns on Spark's setting that hands filters to Python sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").option("payloads", str(payloads).lower()).load(path)


def _urn(page: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page, F.lit(">"))


def _page_of(urn: str) -> Column:
    return F.regexp_extract(urn, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")


def archive_pages(pages: DataFrame, path: str, *, page_id: str = "page_id", url: str = "url", html: str = "html", least: int = 100, compression: str = "none") -> None:
    """Writes a record for each page; of equal payloads of ``least`` bytes or more, only the smallest id's is stored.

    The others become revisits of it.  A null page is an empty payload, a null address is left out; repeated rows
    with one id are a record each, and all with the smallest id are responses.
    """
    spark = pages.sparkSession
    spark.dataSource.register(WarcSource)
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    rows = pages.select(F.col(page_id).cast("long").alias("id"), F.col(url).cast("string").alias("target_uri"), payload.alias("payload"))
    rows = rows.withColumn("payload_bytes", F.octet_length("payload").cast("long")).withColumn("digest", F.sha2("payload", 256))
    stored = (
        rows.where(F.col("payload_bytes") >= least).groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
        .where("copies > 1").select("digest", "first")
    )
    revisit = F.col("first") != F.col("id")
    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    records = rows.join(stored, "digest", "left").select(
        _urn(F.coalesce(F.col("id").cast("string"), F.lit(""))).alias("record_id"), F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        "target_uri", F.lit(now).alias("date"), F.lit(None).cast("string").alias("content_type"),
        F.concat(F.lit("sha256:"), "digest").alias("payload_digest"), F.when(revisit, _urn(F.col("first").cast("string"))).alias("refers_to"),
        "payload_bytes", F.when(~F.coalesce(revisit, F.lit(False)), F.col("payload")).alias("payload"),
    )
    records.write.format("warc").mode("append").option("compression", compression).save(path)


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to) of archived pages, digests of stored payloads taken anew."""
    return read_warc(spark, path).select(
        _page_of("record_id").alias("page_id"), "payload_bytes",
        F.coalesce(F.sha2("payload", 256), F.substring_index("payload_digest", ":", -1)).alias("payload_digest"), "record_type",
        _page_of("refers_to").alias("refers_to"),
    )
