"""Write web pages to WARC archives and read them back as a table of chunks."""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.llm.shared import new_path, stored, text_or_empty
from matchlens.sources.tables import read_table

CHUNK_CHARS = 1 << 20
CHUNK_BYTES = 1 << 20
ARCHIVE_BYTES = 1 << 30
REVISIT_BYTES = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

MANIFEST = "path string, records long, bytes long"
CHUNKS = pa.schema([
    ("record_id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()), ("uri", pa.string()),
    ("chunk_no", pa.int32()), ("data", pa.binary()), ("payload_bytes", pa.int64()), ("digest", pa.string()),
    ("last", pa.bool_())])
CHUNK_COLUMNS = ("record_id string, record_type string, refers_to string, uri string, chunk_no int, data binary, "
                 "payload_bytes long, digest string, last boolean")


def _escaped(value: str) -> str:
    return re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", value)


def _heads(row: dict, date: str) -> tuple[bytes, bytes]:
    """The WARC header and, for its block, the HTTP header that tells the payload's length."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {row['n_bytes']}\r\n\r\n").encode()
    revisit = row["refers_to"] is not None
    fields = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", f"<urn:page:{row['record_id'] or ''}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", None if row["uri"] is None else _escaped(row["uri"])),
        ("WARC-Payload-Digest", f"sha256:{row['digest']}"),
        ("WARC-Refers-To", f"<urn:page:{row['refers_to']}>" if revisit else None),
        ("WARC-Profile", REVISIT_PROFILE if revisit else None),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(http) + (0 if revisit else row["n_bytes"]))),
    ]
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in fields if v is not None), "\r\n"]).encode(), http


def write_archives(chunks: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write records to gzipped WARC files below `folder` and return their list (path, records, bytes).

    `chunks` has record_id, uri, digest (hex SHA-256), n_bytes, refers_to (null for
    a response), chunk_no and data (string); the chunks of a record follow each
    other in one partition. A task holds one chunk at a time. It begins a new file
    after `archive_bytes`. Files of a failed attempt are never listed.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        out = member = None
        name, records = "", 0
        done: list[tuple[str, int, int]] = []

        def end_record() -> None:
            if member:
                member.write(b"\r\n\r\n")
                member.close()

        for batch in batches:
            for k in range(batch.num_rows):
                row = {c: batch.column(c)[k].as_py() for c in batch.schema.names}
                if row["chunk_no"] == 0:
                    end_record()
                    if out and out.tell() >= archive_bytes:
                        done.append((name, records, out.tell()))
                        out.close()
                        out = None
                    if not out:
                        name, records = f"{uuid.uuid4().hex}.warc.gz", 0
                        out = store.open_output_stream(f"{root}/{name}", compression=None)
                    member = gzip.GzipFile(fileobj=out, mode="wb", compresslevel=1, mtime=0)
                    records += 1
                    for head in _heads(row, date):
                        member.write(head)
                if row["refers_to"] is None:
                    member.write(row["data"].encode())
        end_record()
        if out:
            done.append((name, records, out.tell()))
            out.close()
        yield pa.RecordBatch.from_pydict({
            "path": pa.array([f"{folder}/{d[0]}" for d in done], pa.string()),
            "records": pa.array([d[1] for d in done], pa.int64()), "bytes": pa.array([d[2] for d in done], pa.int64())})

    return stored(chunks.mapInArrow(write, MANIFEST), "archive-list")


def _fields(stream: io.BufferedReader) -> dict[str, str]:
    """Header lines up to the blank one, by lower-case name."""
    found = {}
    while (line := stream.readline().strip()):
        name, _, value = line.decode().partition(":")
        found[name.lower()] = value.strip()
    return found


def read_records(stream: io.BufferedReader, chunk_bytes: int = CHUNK_BYTES) -> Iterator[dict]:
    """The chunks of each record in an uncompressed stream, with the digest of the payload so far."""
    page = re.compile(r"<urn:page:(.*)>")
    while (version := stream.readline()):
        if not version.startswith(b"WARC/"):
            raise ValueError(f"no WARC record begins here: {version[:40]!r}")
        head = _fields(stream)
        start = io.BytesIO()
        left = int(head["content-length"])
        while (line := stream.readline()):
            start.write(line)
            left -= len(line)
            if line == b"\r\n":
                break
        start.seek(0)
        http = _fields(start)
        chunk = {
            "record_id": page.fullmatch(head["warc-record-id"])[1] or None, "record_type": head["warc-type"],
            "refers_to": page.fullmatch(head["warc-refers-to"])[1] if "warc-refers-to" in head else None,
            "uri": head.get("warc-target-uri"), "payload_bytes": int(http["content-length"])}
        declared, digest, number = head["warc-payload-digest"].removeprefix("sha256:"), hashlib.sha256(), 0
        while True:
            data = stream.read(min(chunk_bytes, left))
            left -= len(data)
            digest.update(data)
            if left and not data:
                raise ValueError(f"record {chunk['record_id']} is cut off")
            so_far = declared if chunk["record_type"] == "revisit" else digest.hexdigest()
            yield chunk | {"chunk_no": number, "data": data, "digest": so_far, "last": not left}
            number += 1
            if not left:
                break
        if so_far != declared:
            raise ValueError(f"record {chunk['record_id']} doesn't have the digest that its header states")
        stream.read(4)


def read_archives(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The chunked record table of the listed archives: one row per record and chunk number.

    `digest` is the payload's SHA-256 up to and with this chunk, so the row marked
    `last` has that of the whole payload. A revisit has one row without data and
    the digest and length of the payload that it repeats. However large a record
    is, a task holds a few chunks.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                store, name = fs.FileSystem.from_uri(path)
                rows, size = [], 0
                with store.open_input_stream(name, compression=None) as raw, gzip.GzipFile(fileobj=raw) as plain:
                    for row in read_records(io.BufferedReader(plain, chunk_bytes), chunk_bytes):
                        rows.append(row)
                        size += len(row["data"])
                        if size >= 4 * chunk_bytes or len(rows) >= 10_000:
                            yield pa.RecordBatch.from_pylist(rows, CHUNKS)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, CHUNKS)

    spread = archives.sparkSession.sparkContext.defaultParallelism
    return archives.select("path").repartition(max(spread, archives.count()), "path").mapInArrow(read, CHUNK_COLUMNS)


def page_records(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
                 html_column: str = "html", chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """Rows for `write_archives`: pages as chunks, with repeats pointing to the page that they repeat.

    Of equal payloads of at least REVISIT_BYTES bytes the page with the smallest id
    is the response, the others revisit it; rows that repeat that id are responses
    too. A null html is an empty payload. Without an id a page is always a
    response and never revisited.
    """
    html = text_or_empty(html_column)
    pages = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("uri"), html.alias("html"),
                         F.octet_length(html).cast("long").alias("n_bytes"), F.sha2(html, 256).alias("digest"))
    repeated = stored(pages.where(F.col("n_bytes") >= REVISIT_BYTES).groupBy("digest").agg(
        F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "repeated-payloads")
    starts = F.sequence(F.lit(1), F.greatest(F.length("html"), F.lit(1)), F.lit(chunk_chars))
    refers = F.when(F.col("id") != F.col("first"), F.col("first").cast("string"))
    known = pages.join(repeated, "digest", "left").withColumn("refers_to", refers)
    return known.select(
        F.col("id").cast("string").alias("record_id"), "uri", "digest", "n_bytes", "refers_to", "html",
        F.posexplode(F.when(F.col("refers_to").isNull(), starts).otherwise(F.array(F.lit(1)))).alias("chunk_no", "at")
    ).withColumn("data", F.when(F.col("refers_to").isNull(), F.substring("html", F.col("at"), F.lit(chunk_chars)))
                 ).drop("html", "at")


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and report payload and record type of each page."""
    archives = write_archives(page_records(read_table(spark, base_dir, "pages")), new_path(spark, "warc"))
    return read_archives(archives).where("last").select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"),
        "record_type", F.col("refers_to").cast("long").alias("refers_to"))
