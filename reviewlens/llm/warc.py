"""WARC archives as a Spark data source of chunked records.

A record travels as rows of at most one chunk of payload, numbered within the
record and carrying the digest of the payload so far. Neither writing nor
reading ever holds a whole record, however large it is, and the last row of a
record has the digest of all of it. ``spark.dataSource.register(WarcDataSource)``
makes the format ``warc`` available.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage

from reviewlens.session import ship_package

CHUNK_BYTES = 1 << 20
BATCH_BYTES = 8 << 20

#: A row per chunk. payload_bytes and payload_digest are those that the record declares of its whole payload;
#: read_bytes and digest are those of the payload up to and including this chunk, and NULL when writing.
CHUNK_SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, payload_bytes long, "
                "payload_digest string, chunk int, is_last boolean, data binary, read_bytes long, digest string")
ARROW_SCHEMA = pa.schema([
    ("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()), ("refers_to", pa.string()),
    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("chunk", pa.int32()), ("is_last", pa.bool_()),
    ("data", pa.binary()), ("read_bytes", pa.int64()), ("digest", pa.string())])


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI that every executor reaches, and the path in it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path)


def base32_sha1(payload: Column) -> Column:
    """Upper-case base32 SHA-1 of a binary column: each 10 hexadecimal digits become 8 of base 32."""
    digits = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digits, 1 + 10 * k, 10), 16, 32), 8, "0") for k in range(4)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


@dataclass
class Written(WriterCommitMessage):
    file: str | None


class WarcWriter(DataSourceArrowWriter):
    """One archive per task, a gzip member per record.

    Tasks write under ``_attempts``; only the files of tasks that counted are
    moved into the folder, so a task that ran twice leaves one archive.
    """

    def __init__(self, path: str, date: str):
        self.path, self.date = path, date

    def head(self, r: dict) -> bytes:
        http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
                f"Content-Length: {r['payload_bytes']}\r\n\r\n").encode()
        length = len(http) + (r["payload_bytes"] if r["record_type"] == "response" else 0)
        lines = ["WARC/1.1", f"WARC-Type: {r['record_type']}", f"WARC-Record-ID: <{r['record_id']}>",
                 f"WARC-Date: {self.date}", "Content-Type: application/http; msgtype=response",
                 f"WARC-Payload-Digest: sha1:{r['payload_digest']}", f"Content-Length: {length}"]
        if r["target_uri"]:
            lines.append("WARC-Target-URI: " + r["target_uri"].replace("\r", "").replace("\n", ""))
        if r["record_type"] == "revisit":
            lines += [f"WARC-Refers-To: <{r['refers_to']}>",
                      "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
        return "\r\n".join(lines).encode() + b"\r\n\r\n" + http

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        files, folder = open_folder(self.path)
        name, out, member = f"{uuid.uuid4().hex}.warc.gz", None, None
        for batch in iterator:
            for k in range(batch.num_rows):
                r = {c: batch.column(c)[k].as_py() for c in batch.schema.names if c not in ("read_bytes", "digest")}
                if out is None:
                    files.create_dir(f"{folder}/_attempts")
                    out = files.open_output_stream(f"{folder}/_attempts/{name}", compression=None)
                if r["chunk"] == 0:
                    member = gzip.GzipFile(fileobj=out, mode="wb", compresslevel=3, mtime=0)
                    member.write(self.head(r))
                if r["record_type"] == "response":
                    member.write(r["data"] or b"")
                if r["is_last"]:
                    member.write(b"\r\n\r\n")
                    member.close()
        if out is not None:
            out.close()
        return Written(name if out is not None else None)

    def commit(self, messages: list[Written | None]) -> None:
        files, folder = open_folder(self.path)
        files.create_dir(folder)
        for m in messages:
            if m and m.file:
                files.move(f"{folder}/_attempts/{m.file}", f"{folder}/{m.file}")


@dataclass
class Archive(InputPartition):
    file: str


class WarcReader(DataSourceReader):
    """A partition per archive, and rows of at most ``chunk_bytes`` of payload each."""

    def __init__(self, path: str, with_data: bool, chunk_bytes: int):
        self.path, self.with_data, self.chunk_bytes = path, with_data, chunk_bytes

    def partitions(self) -> list[Archive]:
        files, folder = open_folder(self.path)
        found = files.get_file_info(fs.FileSelector(folder, allow_not_found=True))
        return [Archive(x.path) for x in found if x.path.endswith(".warc.gz")] or [Archive("")]

    def read(self, partition: Archive) -> Iterator[pa.RecordBatch]:
        if not partition.file:
            return
        files, _ = open_folder(self.path)
        rows, held = [], 0
        with files.open_input_stream(partition.file, compression=None) as raw, gzip.open(raw, "rb") as stream:
            for row in self.chunks(stream):
                held += len(row["data"] or b"") + 500
                rows.append(row)
                if held >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, ARROW_SCHEMA)
                    rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, ARROW_SCHEMA)

    @staticmethod
    def fields(stream: gzip.GzipFile) -> tuple[dict[str, str], int]:
        """Header fields up to the empty line, and the bytes that they took."""
        found, size = {}, 0
        while line := stream.readline():
            size += len(line)
            if line == b"\r\n":
                break
            name, _, value = line.decode("utf-8", "replace").partition(":")
            found[name.strip().lower()] = value.strip()
        return found, size

    def chunks(self, stream: gzip.GzipFile) -> Iterator[dict]:
        while version := stream.readline():
            if version == b"\r\n":  # between records
                continue
            head, _ = self.fields(stream)
            http, left = {}, int(head["content-length"])
            # Captured pages begin with the server's own header; warcinfo, request and other records are data as a whole.
            if head["warc-type"] in ("response", "revisit") and left and "http" in head.get("content-type", "http"):
                http, http_bytes = self.fields(stream)
                left -= http_bytes
            payload_bytes = http.get("content-length", "") if http else str(left)
            if not payload_bytes.isdigit():
                payload_bytes = None if head["warc-type"] == "revisit" else left
            digest, done, chunk = hashlib.sha1(), 0, 0
            while True:
                data = stream.read(min(left, self.chunk_bytes))
                if len(data) < min(left, self.chunk_bytes):
                    raise ValueError(f"record {head.get('warc-record-id')} is cut short")
                left -= len(data)
                done += len(data)
                digest.update(data)
                yield {"record_id": head.get("warc-record-id", "").strip("<>") or None, "record_type": head["warc-type"],
                       "target_uri": head.get("warc-target-uri"), "refers_to": head.get("warc-refers-to", "").strip("<>") or None,
                       "payload_bytes": payload_bytes if payload_bytes is None else int(payload_bytes),
                       "payload_digest": head.get("warc-payload-digest", "").removeprefix("sha1:") or None, "chunk": chunk,
                       "is_last": not left, "data": data if self.with_data else None, "read_bytes": done,
                       "digest": base64.b32encode(digest.digest()).decode()}
                chunk += 1
                if not left:
                    break


class WarcDataSource(DataSource):
    """Format ``warc``. Options: path; date (of the records written); data=false to read digests only; chunkBytes."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return CHUNK_SCHEMA

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"], self.options.get("date", "1970-01-01T00:00:00Z"))

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("data", "true") != "false",
                          int(self.options.get("chunkBytes", CHUNK_BYTES)))


def plan_revisits(captures: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Record headers for ``captures`` (id, target_uri, payload): the newest of equal payloads is the response.

    The capture with the largest id keeps the payload, and the others of at
    least ``least_bytes`` refer to it. NULL payloads are empty ones. Rows that
    share the largest id are all responses; a NULL id is never the largest.
    """
    measured = captures.withColumn("payload", F.coalesce("payload", F.lit(b""))).select(
        "*", F.octet_length("payload").cast("long").alias("payload_bytes"), base32_sha1(F.col("payload")).alias("payload_digest"))
    newest = measured.groupBy("payload_digest", "payload_bytes").agg(F.max("id").alias("newest"))
    revisits = (F.col("newest").isNotNull() & ~F.col("id").eqNullSafe(F.col("newest"))
                & (F.col("payload_bytes") >= least_bytes))
    return (measured.join(newest.hint("shuffle_hash"), ["payload_digest", "payload_bytes"])
            .withColumn("record_type", F.when(revisits, "revisit").otherwise("response"))
            .withColumn("refers_to", F.when(revisits, F.col("newest"))).drop("newest"))


def chunked(records: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The rows of ``CHUNK_SCHEMA`` for records with a payload column, the chunks of each one after another."""
    size = F.when(F.col("record_type") == "response", F.col("payload_bytes")).otherwise(0)
    last = F.greatest(F.ceil(size / chunk_bytes) - 1, F.lit(0)).cast("int")
    return (records.withColumn("_last", last).withColumn("chunk", F.explode(F.sequence(F.lit(0), "_last")))
            .select("record_id", "record_type", "target_uri", "refers_to", "payload_bytes", "payload_digest", "chunk",
                    (F.col("chunk") == F.col("_last")).alias("is_last"),
                    F.when(size > 0, F.substring("payload", F.col("chunk") * chunk_bytes + 1, F.lit(chunk_bytes))).alias("data"),
                    F.lit(None).cast("long").alias("read_bytes"), F.lit(None).cast("string").alias("digest")))


def write_archives(chunks: DataFrame, path: str) -> None:
    _register(chunks.sparkSession)
    chunks.write.format("warc").mode("append").save(path)


def read_archives(spark: SparkSession, path: str, with_data: bool = True) -> DataFrame:
    _register(spark)
    return spark.read.format("warc").option("data", str(with_data).lower()).load(path)


def _register(spark: SparkSession) -> None:
    ship_package(spark)
    spark.dataSource.register(WarcDataSource)
