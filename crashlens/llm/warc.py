"""WARC archives as a Spark data source, `warc`, for reading and writing.

Reading plans one partition for each archive file. A record's headers are read
first; filters on them are applied there, and the payload of an unwanted record is
skipped, not read.

Archives with and without gzip are read, with records of all types. Those that this
module writes are HTTP responses, and revisits, which have only the headers and name the
record with the same payload.
"""

from __future__ import annotations

import gzip
import io
import posixpath
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull, IsNull, StringStartsWith, WriterCommitMessage

from crashlens.llm.words import mark_bits, stored

SCHEMA = "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary"
#: The header that holds each column on which records can be filtered before their payloads are read.
HEADERS = {"record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri", "refers_to": "warc-refers-to", "payload_digest": "warc-payload-digest"}
BATCH_BYTES = 8 << 20
#: Shorter payloads are stored each time; a revisit record would hardly be smaller.
LEAST_SHARED_BYTES = 1000
ARCHIVE_BYTES = 256 << 20
COMPRESSION = 4
#: Payloads that occur twice are marked in a table of so many bits, by which most others are told without a join.
TABLE_BITS = 1 << 23


def _archive_batches(file: io.BufferedIOBase, wanted: Iterable[Filter], payloads: bool) -> Iterator[pa.RecordBatch]:
    kind = pa.schema([(f.split()[0], {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[f.split()[1]]) for f in SCHEMA.split(", ")])
    rows, size = [], 0
    while (headers := _read_headers(file)) is not None:
        values = {c: headers.get(h) for c, h in HEADERS.items()}
        end = file.tell() + int(headers.get("content-length", 0))
        if all(_passes(f, values[f.attribute[0]]) for f in wanted):
            # Of HTTP messages the payload is what follows their own headers; a revisit has these only, if anything.
            http = _read_headers(file, end) if headers.get("content-type", "").startswith("application/http") else None
            revisit, length = values["record_type"] == "revisit", end - file.tell()
            stored = payloads and not revisit
            rows.append((*values.values(), int((http or {}).get("content-length", length)) if revisit else length, file.read(length) if stored else None))
            size += length if stored else 0
        file.seek(end)
        if size >= BATCH_BYTES or len(rows) >= 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), kind)], schema=kind)
            rows, size = [], 0
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), kind)], schema=kind)


def _read_headers(file: io.BufferedIOBase, end: int | None = None) -> dict[str, str] | None:
    """The header lines up to the next blank one or `end`, by lower-case name; None at the end of the file.

    Blank lines before them and the first line, which has no name, are left out.
    """
    found = {}
    while (line := file.readline()) and not line.strip():
        pass
    if not line:
        return None
    while (end is None or file.tell() < end) and (line := file.readline().strip()):
        name, _, value = line.decode(errors="replace").partition(":")
        value = value.strip()
        found[name.lower()] = value[1:-1] if value[:1] == "<" else value.removeprefix("sha1:")
    return found


def _passes(test: Filter, value: str | None) -> bool:
    match test:
        case EqualTo():
            return value is not None and value == test.value
        case In():
            return value is not None and value in test.value
        case StringStartsWith():
            return value is not None and value.startswith(test.value)
        case IsNull():
            return value is None
        case _:
            return value is not None


@dataclass
class ArchiveFile(InputPartition):
    """One archive to read."""

    path: str


class WarcReader(DataSourceReader):
    """Reads the archives of a folder. Option `payloads` false leaves all payloads out."""

    def __init__(self, options: dict) -> None:
        self.path, self.payloads, self.wanted = options["path"], options.get("payloads", "true").lower() != "false", []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Keeps the filters that headers can answer; Spark applies the others."""
        for f in filters:
            if isinstance(f, (EqualTo, In, StringStartsWith, IsNull, IsNotNull)) and len(f.attribute) == 1 and f.attribute[0] in HEADERS:
                self.wanted.append(f)
            else:
                yield f

    def partitions(self) -> list[ArchiveFile]:
        """One partition for each archive."""
        store, folder = fs.FileSystem.from_uri(self.path)
        return [ArchiveFile(f.path) for f in store.get_file_info(fs.FileSelector(folder)) if f.path.endswith((".warc", ".warc.gz"))] or [ArchiveFile("")]

    def read(self, partition: ArchiveFile) -> Iterator[pa.RecordBatch]:
        """The wanted records of one archive."""
        if partition.path:
            store, _ = fs.FileSystem.from_uri(self.path)
            with io.BufferedReader(store.open_input_file(partition.path), 1 << 20) as file:
                records = gzip.GzipFile(fileobj=file) if partition.path.endswith(".gz") else file
                yield from _archive_batches(records, self.wanted, self.payloads)


@dataclass
class Written(WriterCommitMessage):
    """The archives that a task has finished."""

    names: list[str]


class WarcWriter(DataSourceArrowWriter):
    """Writes compressed archives of about ARCHIVE_BYTES, which appear in the folder when all tasks are done."""

    def __init__(self, options: dict) -> None:
        self.path, self.started = options["path"], f"_unfinished-{uuid.uuid4()}"
        self.date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        store, folder = fs.FileSystem.from_uri(self.path)
        store.create_dir(posixpath.join(folder, self.started))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        """Writes this task's records under names that no other attempt has."""
        store, folder = fs.FileSystem.from_uri(self.path)
        names, file = [], None
        for batch in iterator:
            for row in batch.to_pylist():
                if file is None:
                    names.append(f"{uuid.uuid4()}.warc.gz")
                    file = store.open_output_stream(posixpath.join(folder, self.started, names[-1]), compression=None, buffer_size=1 << 20)
                # Each record is compressed by itself, so that one can be read without those before it.
                file.write(gzip.compress(self._record(row), COMPRESSION))
                if file.tell() >= ARCHIVE_BYTES:
                    file.close()
                    file = None
        if file is not None:
            file.close()
        return Written(names)

    def _record(self, row: dict) -> bytes:
        stored = row["payload"] if row["record_type"] == "response" else b""
        http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n".encode()
        lines = [
            f"WARC-Type: {row['record_type']}",
            f"WARC-Record-ID: <{row['record_id']}>",
            f"WARC-Date: {self.date}",
            f"WARC-Payload-Digest: sha1:{row['payload_digest']}",
            f"Content-Type: application/http; msgtype=response\r\nContent-Length: {len(http) + len(stored)}",
        ]
        # A line break within a value would end it, so such a value is not a URI and is left out.
        if (uri := row["target_uri"]) is not None and not {"\r", "\n"} & {*uri}:
            lines.append(f"WARC-Target-URI: {uri}")
        if row["refers_to"] is not None:
            lines.append(f"WARC-Refers-To: <{row['refers_to']}>\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        return b"".join((b"WARC/1.1\r\n", "\r\n".join(lines).encode(), b"\r\n\r\n", http, stored, b"\r\n\r\n"))

    def commit(self, messages: list[Written | None]) -> None:
        """Moves the finished archives into the folder, and removes what failed attempts left."""
        store, folder = fs.FileSystem.from_uri(self.path)
        for m in messages:
            for name in m.names if m is not None else ():
                store.move(posixpath.join(folder, self.started, name), posixpath.join(folder, name))
        store.delete_dir(posixpath.join(folder, self.started))

    def abort(self, messages: list[Written | None]) -> None:
        """Removes all that this write has made."""
        store, folder = fs.FileSystem.from_uri(self.path)
        store.delete_dir(posixpath.join(folder, self.started))


class WarcSource(DataSource):
    """`spark.read.format("warc").load(folder)` and `df.write.format("warc").mode("append").save(folder)`."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options)

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to a folder; write with mode append")
        return WarcWriter(self.options)


def write_pages(pages: DataFrame, folder: str) -> None:
    """One record for each row of pages (page_id, url, html), in archives in `folder`.

    Of equal payloads of 1000 bytes or more, the one with the largest page_id is
    stored; the others become revisits of it. A null html is an empty payload.
    Equal payloads are found by their digests alone. All pages whose digest is not
    marked as occurring twice are written where they are read, so their payloads are
    never shuffled; nor are the others, while the table of what occurs twice is small
    enough for Spark to broadcast.
    """
    pages.sparkSession.dataSource.register(WarcSource)
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    own = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("payload_digest"), F.octet_length(payload).cast("long").alias("payload_bytes"))
    twins = own.where(F.col("payload_bytes") >= LEAST_SHARED_BYTES).groupBy("payload_digest").agg(F.max("page_id").alias("stored"), F.count("*").alias("pages")).where("pages > 1")
    twins = stored(twins.select("payload_digest", "stored", F.xxhash64("payload_digest").alias("mark")))
    table = mark_bits(twins, "mark", TABLE_BITS)

    @F.arrow_udf("boolean")
    def marked(marks: pa.Array) -> pa.Array:
        return pa.array(table[marks.to_numpy() & (TABLE_BITS - 1)])

    own = own.withColumn("marked", marked(F.xxhash64("payload_digest")))
    joined = own.where("marked").join(twins.drop("mark"), "payload_digest", "left").unionByName(own.where("NOT marked").withColumn("stored", F.lit(None).cast("long")))
    again = F.coalesce(F.col("page_id") != F.col("stored"), F.lit(False))
    name = lambda page: F.concat(F.lit("urn:page:"), F.coalesce(page.cast("string"), F.lit("")))
    records = joined.select(
        name(F.col("page_id")).alias("record_id"),
        F.when(again, "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"),
        F.when(again, name(F.col("stored"))).alias("refers_to"),
        "payload_digest",
        "payload_bytes",
        F.when(~again, F.col("payload")).alias("payload"),
    )
    records.write.format("warc").mode("append").save(folder)


def read_archives(spark: SparkSession, folder: str, *, payloads: bool = True) -> DataFrame:
    """All records of the archives in a folder (SCHEMA).

    Switches `spark.sql.python.filterPushdown.enabled` on in the session, without
    which Spark refuses a source that takes filters.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").option("payloads", str(payloads)).load(folder)
