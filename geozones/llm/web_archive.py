"""WARC archives of web pages with a two-level capture index.

Pages are written as gzipped WARC records, and equal payloads only once.  The index
sorts all captures by reversed host and path into compressed blocks; each index file
ends in a sparse directory of its blocks.  A lookup searches the list of files, then a
directory, then one block, and reads just the byte ranges of the records it needs.

Files are written by tasks under names of their own and counted only through the rows
that a finished task returns, so a repeated or lost task leaves nothing behind but an
unused file.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import struct
import uuid
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote, urlsplit

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geozones.session import materialise, new_work_dir

#: Payloads shorter than this are stored again rather than referred to.
LEAST_SHARED_BYTES = 100
#: Captures per compressed index block.
BLOCK_CAPTURES = 1024
#: Bytes of records after which a task starts its next archive.
ARCHIVE_BYTES = 1 << 30


def url_key(url: str | None) -> str:
    """Sort key that keeps a domain's hosts together: reversed host, then path and query.

    A missing URL has an empty key; one that can't be split is its own key.
    """
    if not url:
        return ""
    try:
        parts = urlsplit(url.strip())
        host = (parts.hostname or "").lower()
    except ValueError:
        return url
    return ",".join(reversed(host.split("."))) + ")" + (parts.path or "/") + ("?" + parts.query if parts.query else "")


def record_bytes(page_id: object, url: str | None, payload: bytes, size: int, digest: str, refers_to: object) -> bytes:
    """One gzipped WARC record: a response with its payload, or a revisit that names the page holding it."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Target-URI: {quote(url or '', safe=':/?#[]@!$&()*+,;=%~')}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if revisit:
        head += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: <urn:page:{refers_to}>",
        ]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def parse_record(data: bytes) -> tuple[dict[str, str], int, bytes]:
    """WARC headers, payload size as served and payload (empty for a revisit) of one gzipped record."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(headers["Content-Length"])].partition(b"\r\n\r\n")
    return headers, int(http.rsplit(b"Content-Length: ", 1)[1]), payload


def _store(folder: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a folder given as a URI or as a plain path."""
    return pafs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")


def plan_records(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """id, url, payload, size, digest, refers_to: what each page's record will hold.

    Of equal payloads of at least 100 bytes the smallest id holds the payload and the
    others refer to it.  A null payload is empty.
    """
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    rows = pages.select(
        F.col(id_col).alias("id"),
        F.col(url_col).cast("string").alias("url"),
        payload.alias("payload"),
        F.octet_length(payload).cast("long").alias("size"),
        F.sha2(payload, 256).alias("digest"),
    )
    shared = (
        rows.where(F.col("size") >= LEAST_SHARED_BYTES)
        .groupBy("digest")
        .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .drop("n")
    )
    return rows.join(shared, "digest", "left").withColumn("refers_to", F.expr("nullif(first, id)")).drop("first")


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write the planned records below `folder`; returns key, id, path, offset, length of every capture."""
    kind = records.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _store(folder)
        out, name, at = None, "", 0
        try:
            for batch in batches:
                rows = []
                for r in zip(*(batch.column(c) for c in ("id", "url", "payload", "size", "digest", "refers_to")), strict=True):
                    page_id, url, payload, size, digest, refers_to = (x.as_py() for x in r)
                    data = record_bytes(page_id, url, payload, size, digest, refers_to)
                    if out is None or at >= ARCHIVE_BYTES:
                        if out is not None:
                            out.close()
                        name, at = f"{base}/{uuid.uuid4().hex}.warc.gz", 0
                        out = store.open_output_stream(name, compression=None)
                    out.write(data)
                    rows.append((url_key(url), name, at, len(data)))
                    at += len(data)
                key, path, offset, length = zip(*rows, strict=True) if rows else ((), (), (), ())
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(key, pa.string()),
                        batch.column("id"),
                        pa.array(path, pa.string()),
                        pa.array(offset, pa.int64()),
                        pa.array(length, pa.int64()),
                    ],
                    names=["key", "id", "path", "offset", "length"],
                )
        finally:
            if out is not None:
                out.close()

    store, base = _store(folder)
    store.create_dir(base, recursive=True)
    return materialise(records.mapInArrow(run, f"key string, id {kind}, path string, offset bigint, length bigint"))


@dataclass
class CaptureIndex:
    """Where the index files are and the first key of each, in order."""

    folder: str
    first_keys: list[str]
    files: list[str]
    id_type: str

    def find(self, keys: Iterator[str]) -> Iterator[tuple[str, list]]:
        """(key, [id, path, offset, length]) of every capture of the given keys.

        Keys in ascending order read each directory and block once.
        """
        store, _ = _store(self.folder)
        directory, block = ("", [], []), (None, [], [])
        for key in keys:
            # A key can start within the file, or block, before the first one that begins with it.
            k = max(0, bisect_left(self.first_keys, key) - 1)
            while k < len(self.files) and self.first_keys[k] <= key:
                if directory[0] != self.files[k]:
                    directory = (self.files[k], *_read_directory(store, self.files[k]))
                _, firsts, places = directory
                b = max(0, bisect_left(firsts, key) - 1)
                while b < len(firsts) and firsts[b] <= key:
                    if block[0] != (k, b):
                        captures = json.loads(zlib.decompress(_read_range(store, self.files[k], *places[b])))
                        block = ((k, b), [c[0] for c in captures], captures)
                    at = bisect_left(block[1], key)
                    while at < len(block[1]) and block[1][at] == key:
                        yield key, block[2][at][1:]
                        at += 1
                    b += 1
                k += 1


def _read_range(store: pafs.FileSystem, path: str, offset: int, length: int) -> bytes:
    with store.open_input_file(path) as f:
        return f.read_at(length, offset)


def _read_directory(store: pafs.FileSystem, path: str) -> tuple[list[str], list[tuple[int, int]]]:
    with store.open_input_file(path) as f:
        size = f.size()
        (length,) = struct.unpack("<q", f.read_at(8, size - 8))
        rows = json.loads(zlib.decompress(f.read_at(length, size - 8 - length)))
    return [r[0] for r in rows], [(r[1], r[2]) for r in rows]


def build_index(captures: DataFrame, folder: str) -> CaptureIndex:
    """Sort the captures into index files below `folder`.

    Ranges are cut on key and id, so captures of one much-visited URL spread over
    several files.  The driver gets one row per file.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _store(folder)
        name, at, rows, directory, out = f"{base}/{uuid.uuid4().hex}.idx", 0, [], [], None

        def flush() -> None:
            nonlocal at, rows
            if rows:
                data = zlib.compress(json.dumps(rows).encode())
                out.write(data)
                directory.append((rows[0][0], at, len(data)))
                at, rows = at + len(data), []

        for batch in batches:
            if out is None and batch.num_rows:
                out = store.open_output_stream(name, compression=None)
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                rows.append(row)
                if len(rows) == BLOCK_CAPTURES:
                    flush()
        if out is not None:
            flush()
            data = zlib.compress(json.dumps(directory).encode())
            out.write(data + struct.pack("<q", len(data)))
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([directory[0][0]]), pa.array([name])], names=["first_key", "file"])

    store, base = _store(folder)
    store.create_dir(base, recursive=True)
    ordered = captures.select("key", "id", "path", "offset", "length").repartitionByRange("key", "id")
    files = ordered.sortWithinPartitions("key", "id").mapInArrow(run, "first_key string, file string").collect()
    files = sorted((f["first_key"], k, f["file"]) for k, f in enumerate(files))
    return CaptureIndex(folder, [f[0] for f in files], [f[2] for f in files], captures.schema["id"].dataType.simpleString())


def look_up(keys: DataFrame, index: CaptureIndex) -> DataFrame:
    """key, id, path, offset, length: the captures of each distinct key of the `key` column."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(key, *capture) for key, capture in index.find(batch.column("key").to_pylist())]
            yield pa.RecordBatch.from_pylist(
                [dict(zip(schema.names, row, strict=True)) for row in found], schema=schema
            )

    from pyspark.sql.pandas.types import to_arrow_type

    id_type = to_arrow_type(keys.sparkSession.createDataFrame([], f"id {index.id_type}").schema["id"].dataType)
    schema = pa.schema(
        [("key", pa.string()), ("id", id_type), ("path", pa.string()), ("offset", pa.int64()), ("length", pa.int64())]
    )
    ordered = keys.select(F.coalesce("key", F.lit("")).alias("key")).distinct().repartitionByRange("key").sortWithinPartitions("key")
    return ordered.mapInArrow(run, f"key string, id {index.id_type}, path string, offset bigint, length bigint")


def read_records(captures: DataFrame, folder: str) -> DataFrame:
    """id, payload_bytes, payload_digest, record_type, refers_to, intact: each capture's record, read by its range.

    `intact` says that a stored payload still has the digest in its record.
    """
    kind = captures.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = _store(folder)
        name, file = None, None
        for batch in batches:
            rows = []
            for path, offset, length in zip(*(batch.column(c).to_pylist() for c in ("path", "offset", "length")), strict=True):
                if path != name:
                    name, file = path, store.open_input_file(path)
                headers, size, payload = parse_record(file.read_at(length, offset))
                digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
                response = headers["WARC-Type"] == "response"
                refers = headers.get("WARC-Refers-To", "").removeprefix("<urn:page:").removesuffix(">")
                intact = not response or hashlib.sha256(payload).hexdigest() == digest
                rows.append((size, digest, headers["WARC-Type"], refers or None, intact))
            size, digest, type_, refers, intact = zip(*rows, strict=True) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array(size, pa.int64()),
                    pa.array(digest, pa.string()),
                    pa.array(type_, pa.string()),
                    pa.array(refers, pa.string()),
                    pa.array(intact, pa.bool_()),
                ],
                names=["id", "payload_bytes", "payload_digest", "record_type", "refers_to", "intact"],
            )

    near = captures.repartitionByRange("path", "offset").sortWithinPartitions("path", "offset")
    return near.mapInArrow(
        run,
        f"id {kind}, payload_bytes bigint, payload_digest string, record_type string, refers_to string, intact boolean",
    ).withColumn("refers_to", F.col("refers_to").cast(kind))


def archive_and_read(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Archive all pages in the cluster's shared folder, index them, and read every record back through the index.

    One row per input row, repeated and null ids included; an empty table gives none.
    """
    folder = new_work_dir(pages.sparkSession, "web-archive")
    captures = write_archives(plan_records(pages, id_col, url_col, html_col), f"{folder}/warc")
    index = build_index(captures, f"{folder}/index")
    return read_records(look_up(captures.select("key"), index), folder).withColumnRenamed("id", id_col)
