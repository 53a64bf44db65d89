"""Web archives (WARC 1.1) as a Spark data source, and an archive writer that stores equal payloads once.

``spark.read.format("warc").load(folder)`` plans one partition per group of
files. Filters on the record type and on the indexed headers reach the reader,
which parses the headers of a record first and steps over the payload of any
record that the filters refuse. Files are opened through Arrow's file systems,
so local, HDFS and object-store paths work from every executor.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from typing import Any, BinaryIO

import pyarrow as pa
import pyarrow.dataset
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull

from ringload.session import fresh_dir, table_path

SCHEMA = (
    "record_type string, record_id string, target_uri string, date string, payload_digest string, refers_to string, "
    "payload_length long, headers map<string,string>, payload binary"
)
_HEADER_OF = {
    "record_type": "warc-type", "record_id": "warc-record-id", "target_uri": "warc-target-uri", "date": "warc-date",
    "payload_digest": "warc-payload-digest", "refers_to": "warc-refers-to",
}
_BATCH_BYTES = 8 << 20
_BATCH_RECORDS = 5000


class FileGroup(InputPartition):
    """Archive files that one task reads."""

    def __init__(self, paths: list[str]):
        super().__init__(0)
        self.paths = paths


def _headers(stream: BinaryIO) -> dict[str, str]:
    """Header lines up to the blank one, by lower-case name; continuation lines are joined."""
    found: dict[str, str] = {}
    name = ""
    while (line := stream.readline()).strip():
        text = line.decode("utf-8", "replace").rstrip("\r\n")
        if text[:1] in " \t" and name:
            found[name] += " " + text.strip()
        else:
            name, _, value = text.partition(":")
            name = name.strip().lower()
            found[name] = value.strip()
    return found


def records(stream: BinaryIO, wanted: dict[str, set[str]], with_payload: bool = True) -> Iterator[tuple]:
    """Rows of :data:`SCHEMA` from an uncompressed archive stream.

    ``wanted`` maps header names to accepted values; other records are stepped
    over without reading their block. A stream that ends within a record, or
    holds something else where a record should begin, is an error.
    """
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record begins with {line[:40]!r}")
        head = _headers(stream)
        length = int(head.get("content-length", 0))
        if any(head.get(name) not in values for name, values in wanted.items()):
            stream.seek(length, 1)
            continue
        end = stream.tell() + length
        size = length
        if head.get("content-type", "").startswith("application/http"):
            stream.readline()  # status or request line
            http = _headers(stream)
            size = int(http.get("content-length", end - stream.tell()))
        payload = None
        if with_payload and head.get("warc-type") != "revisit":
            left = end - stream.tell()
            payload = stream.read(left)
            if len(payload) < left:
                raise ValueError(f"record {head.get('warc-record-id')} is cut off")
        stream.seek(end)
        yield (*(head.get(name) for name in _HEADER_OF.values()), size, head, payload)


class WarcReader(DataSourceReader):
    """Plans groups of files and reads their records, headers first."""

    def __init__(self, options: dict[str, str]):
        self.path, self.group = options["path"], int(options.get("groupBytes", 64 << 20))
        self.payload = options.get("payload", "true").lower() == "true"
        self.manifest = options.get("manifest", "")
        self.wanted: dict[str, set[str]] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Take over equality tests on header columns; Spark keeps the rest."""
        for one in filters:
            name = _HEADER_OF.get(one.attribute[0]) if isinstance(one, (EqualTo, In, IsNotNull)) and len(one.attribute) == 1 else None
            values = {one.value} if isinstance(one, EqualTo) else set(one.value) if isinstance(one, In) else None
            if name and values is not None:
                self.wanted[name] = self.wanted.get(name, values) & values
            else:
                yield one

    def partitions(self) -> list[InputPartition]:
        store, root = _located(self.path)
        if self.manifest:
            other, listed = _located(self.manifest)
            paths = pyarrow.dataset.dataset(listed, filesystem=other, format="parquet").to_table(columns=["path"])["path"].to_pylist()
            files = store.get_file_info(paths)
        elif store.get_file_info(root).type == pyarrow.fs.FileType.Directory:
            files = store.get_file_info(pyarrow.fs.FileSelector(root, recursive=True))
        else:
            files = [store.get_file_info(root)]
        groups, size = [[]], 0
        for file in sorted((f for f in files if f.path.endswith((".warc", ".warc.gz"))), key=lambda f: f.path):
            if groups[-1] and size + file.size > self.group:
                groups, size = [*groups, []], 0
            groups[-1].append(file.path)
            size += file.size
        return [FileGroup(paths) for paths in groups]

    def read(self, partition: FileGroup) -> Iterator[pa.RecordBatch]:
        store, _ = _located(self.path)
        schema = pa.schema([
            *((name, pa.string()) for name in _HEADER_OF), ("payload_length", pa.int64()),
            ("headers", pa.map_(pa.string(), pa.string())), ("payload", pa.binary()),
        ])
        rows: list[tuple] = []
        size = 0
        for path in partition.paths:
            with _opened(store, path) as stream:
                for row in records(stream, self.wanted, self.payload):
                    rows.append((*row[:-2], list(row[-2].items()), row[-1]))
                    size += len(row[-1] or b"")
                    if size >= _BATCH_BYTES or len(rows) >= _BATCH_RECORDS:
                        yield _batch(rows, schema)
                        rows, size = [], 0
        if rows:
            yield _batch(rows, schema)


def _opened(store: pyarrow.fs.FileSystem, path: str) -> BinaryIO:
    stream = io.BufferedReader(store.open_input_file(path), 1 << 20)
    return io.BufferedReader(gzip.GzipFile(fileobj=stream), 1 << 20) if path.endswith(".gz") else stream


def _located(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """File system and path of a folder as Spark names it (``file:/x`` included)."""
    return pyarrow.fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path))


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)


class WarcSource(DataSource):
    """The ``warc`` format. Options: ``payload`` (false leaves payloads unread), ``manifest`` and ``groupBytes`` (input per task)."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: Any) -> WarcReader:
        return WarcReader(dict(self.options))


def read_warc(spark: SparkSession, path: str, payload: bool = True, manifest: str = "") -> DataFrame:
    """Records of an archive file or of all archives under a folder, as :data:`SCHEMA`.

    ``manifest`` names a Parquet table that :func:`write_warc` returned; then
    only the files it lists are read, and none that a lost task left behind.

    Turns on the session's switch for filters in Python sources, without which
    Spark refuses a reader that takes filters.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").option("payload", str(payload).lower()).option("manifest", manifest).load(path)


def _record(kind: str, row: dict[str, Any], payload: bytes) -> bytes:
    """One archive record around an HTTP response; a revisit has the response's headers without its body."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if kind == "response" else b"")
    uri = (row["uri"] or "").replace("\r", "%0D").replace("\n", "%0A")
    head = [
        "WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: {row['record_id']}", f"WARC-Target-URI: {uri}", "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Payload-Digest: sha1:{hashlib.sha1(payload).hexdigest()}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    if kind == "revisit":
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: {row['refers_to']}"]
    return "\r\n".join([*head, "", ""]).encode() + block + b"\r\n\r\n"


def write_warc(pages: DataFrame, folder: str, least_shared: int = 1000, file_bytes: int = 256 << 20) -> DataFrame:
    """Archive ``(id, uri, body)`` rows under ``folder``; returns the files written, ``(path, records)``.

    Of rows with equal bodies of at least ``least_shared`` bytes, the one with
    the largest id becomes a response and the others revisits that refer to
    it; smaller bodies are always responses. Each record is compressed apart. Null bodies are empty. A record's
    identifier is ``<urn:page:ID>``. Tasks roll files at ``file_bytes`` and
    name them at random; only files in the returned list are complete, so an
    attempt that failed halfway is left out of it. Other columns are ignored.
    """
    body = F.encode(F.coalesce("body", F.lit("")), "UTF-8")
    rows = pages.select("id", "uri", body.alias("body")).withColumn("digest", F.sha1("body"))
    shared = (
        rows.where(F.octet_length("body") >= least_shared).groupBy("digest")
        .agg(F.max("id").alias("original"), F.min("id").alias("least")).where("least < original").drop("least")
    )
    name = lambda column: F.concat(F.lit("<urn:page:"), F.col(column).cast("string"), F.lit(">"))
    marked = rows.join(shared.hint("shuffle_hash"), "digest", "left").select(
        name("id").alias("record_id"), "uri", "body", F.when(F.col("id") < F.col("original"), name("original")).alias("refers_to")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _located(folder)
        store.create_dir(root, recursive=True)
        out, path, count, done = None, "", 0, []
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    path, count = f"{root}/{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(path, compression=None)
                out.write(gzip.compress(_record("revisit" if row["refers_to"] else "response", row, row["body"]), 6, mtime=0))
                count += 1
                if out.tell() >= file_bytes:
                    out.close()
                    done.append((path, count))
                    out = None
        if out is not None:
            out.close()
            done.append((path, count))
        yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in done], kind) for i, kind in enumerate((pa.string(), pa.int64()))], ["path", "records"])

    return marked.mapInArrow(run, "path string, records long")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and describe every record."""
    pages = spark.read.parquet(table_path(sf_dir, "pages")).select(F.col("page_id").alias("id"), F.col("url").alias("uri"), F.col("html").alias("body"))
    folder, files = fresh_dir(spark, "archive"), fresh_dir(spark, "archive-files")
    write_warc(pages, folder).write.parquet(files)
    page = lambda column: F.regexp_extract(column, r"^<urn:page:(-?\d+)>$", 1).cast("long")
    found = read_warc(spark, folder, manifest=files)
    # What was read speaks for itself where there is a payload; a revisit has only its headers.
    return found.select(
        page("record_id").alias("page_id"), F.coalesce(F.octet_length("payload").cast("long"), "payload_length").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), F.regexp_replace("payload_digest", "^sha1:", "")).alias("payload_digest"), "record_type",
        F.when(F.col("record_type") == "revisit", page("refers_to")).alias("refers_to"),
    )
