"""Write web pages as WARC archives, and read archives back in splits.

Writing: every page becomes one record in a gzip member of its own.  Pages with equal payloads are
stored once, as the response with the smallest key; the others become revisit records that name
it and keep digest and length.

Reading: an archive is cut into byte ranges, and each range is one task's.  The task scans its
range for the first bytes of a gzip member.  Such bytes also occur inside compressed data, so a
candidate only counts if it unpacks to a WARC header.  A record belongs to the range in which it
starts, and the task reads past the end of its range to finish it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenvec.llm.arrow import stored
from lumenvec.session import new_run_dir, ship_library
from lumenvec.sources.tables import table_path

#: An archive is closed once it holds so many bytes.
ARCHIVE_BYTES = 256 << 20
#: Length of the byte ranges that tasks scan.
RANGE_BYTES = 8 << 20
MIN_REVISIT_BYTES = 0
#: Ranges get a task each up to this number; beyond it, tasks read several ranges.
MAX_TASKS = 100_000
_MAGIC = b"\x1f\x8b\x08"
_READ = 1 << 20


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI or of a local path, and the path on it."""
    path = re.sub("^s3[an]://", "s3://", path)  # Hadoop's names of the same store
    return fs.FileSystem.from_uri(path if "://" in path or not path.startswith("file:") else "file://" + path[5:])


def record(key: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One page as a gzip member that holds a WARC record with an HTTP response."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http + (payload if refers_to is None else b"")
    name = lambda k: f"<urn:page:{'' if k is None else k}>"
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": name(key),
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or ""),
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Payload-Digest": f"sha1:{digest}",
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": name(refers_to), "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": len(body)}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + body + b"\r\n\r\n") + packer.flush()


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Write all pages to new archives in ``folder``; returns their ``path`` and ``bytes``.

    Only the archives in the result are complete: a task that was stopped and tried again leaves
    its unfinished file behind under another name.  Run this once and keep the result.
    """
    ship_library(pages.sparkSession)
    text = F.coalesce(F.col(html).cast("string"), F.lit(""))
    rows = pages.select(F.col(key).cast("long").alias("id"), F.col(url).cast("string").alias("url"), text.alias("html"), F.unhex(F.sha1(text)).alias("sha"))

    # Few payloads repeat.  Only their digests, not the pages, are grouped and joined.
    large = rows.where((F.octet_length("html") >= MIN_REVISIT_BYTES) & F.col("id").isNotNull()).select("sha", "id")
    first = large.groupBy("sha").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = large.join(first, "sha").where("id > first").distinct()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compress before the shuffle: both forms of a record are small then."""
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                part = batch.slice(i, 256).to_pylist()
                payloads = [(r, r["html"].encode()) for r in part]
                members = [record(r["id"], r["url"], p, base64.b32encode(r["sha"]).decode(), None) for r, p in payloads]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r["id"] for r in part], pa.int64()), pa.array([r["sha"] for r in part], pa.binary()), pa.array(members, pa.binary())],
                    names=["id", "sha", "member"],
                )

    packed = rows.mapInArrow(pack, "id long, sha binary, member binary")
    named = packed.join(revisits, ["id", "sha"], "left").select("id", "member", "first")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_store(folder)
        store.create_dir(base, recursive=True)
        out, size, name = None, 0, ""
        done: list[tuple[str, int]] = []
        for batch in batches:
            for key_, member, first_ in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                if out is None:
                    name, size = f"part-{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{base}/{name}", compression=None)
                if first_ is not None:
                    member = _as_revisit(member, key_, first_)
                out.write(member)
                size += len(member)
                if size >= ARCHIVE_BYTES:
                    out.close()
                    done.append((f"{folder}/{name}", size))
                    out = None
        if out is not None:
            out.close()
            done.append((f"{folder}/{name}", size))
        yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.string()), pa.array([d[1] for d in done], pa.int64())], names=["path", "bytes"])

    return stored(named.mapInArrow(write, "path string, bytes long"))


def _as_revisit(member: bytes, key: int, refers_to: int) -> bytes:
    fields, _, payload = parse(zlib.decompress(member, 31))
    return record(key, fields["warc-target-uri"], payload, fields["warc-payload-digest"].removeprefix("sha1:"), refers_to)


def parse(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC fields, HTTP fields (names in lower case) and payload of one unpacked record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    as_fields = lambda h: {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in h.decode("utf-8", "replace").split("\r\n")[1:])}
    fields = as_fields(head)
    http, _, payload = rest[: int(fields["content-length"])].partition(b"\r\n\r\n")
    return fields, as_fields(http), payload


def records_in_range(store: fs.FileSystem, path: str, begin: int, end: int) -> Iterator[bytes]:
    """The unpacked WARC records that start at ``begin`` or later, but before ``end``."""
    with store.open_input_file(path) as file:
        length = file.size()
        base, window = begin, b""  # ``window`` holds the file's bytes from ``base`` on
        at = begin
        while at < end:
            if at - base > len(window) - len(_MAGIC) + 1 or not window:
                base = at
                file.seek(base)
                window = file.read(_READ)
            found = window.find(_MAGIC, at - base)
            if found < 0:
                at = base + max(1, len(window) - len(_MAGIC) + 1)
                if base + len(window) >= length:
                    return
                base, window = at, b""
                continue
            at = base + found
            if at >= end:
                return
            data, used = _unpack(file, at, window[found:])
            at += used if data is not None else 1
            if data is not None:
                yield data


def _unpack(file: pa.NativeFile, at: int, chunk: bytes) -> tuple[bytes | None, int]:
    """The WARC record in the gzip member at ``at`` and the member's length, or None."""
    unpacker, out, read = zlib.decompressobj(31), [], 0
    try:
        while True:
            read += len(chunk)
            out.append(unpacker.decompress(chunk))
            if not b"WARC/".startswith(out[0][:5]) and out[0]:
                return None, 0
            if unpacker.eof:
                data = b"".join(out)
                return (data, read - len(unpacker.unused_data)) if data.startswith(b"WARC/") else (None, 0)
            file.seek(at + read)
            chunk = file.read(_READ)
            if not chunk:
                return None, 0
    except zlib.error:
        return None, 0


def read_archives(archives: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """All records of the archives, given by ``path`` and ``bytes``.

    Returns ``page_id``, ``url``, ``payload_bytes`` and ``payload_digest`` of the full payload,
    ``record_type``, ``refers_to`` and ``payload`` (NULL for revisits).
    """
    ship_library(archives.sparkSession)
    ranges = archives.where("bytes > 0").select(
        "path", F.explode(F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(range_bytes).cast("long"))).alias("begin")
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = lambda name: int(name.removeprefix("<urn:page:").removesuffix(">") or -1) if name else None
        for batch in batches:
            for row in batch.to_pylist():
                store, path = open_store(row["path"])
                rows, held = [], 0
                for data in records_in_range(store, path, row["begin"], row["begin"] + range_bytes):
                    fields, http, payload = parse(data)
                    kind = fields["warc-type"]
                    has = kind == "response"
                    if has and payload_digest(payload) != fields["warc-payload-digest"].removeprefix("sha1:"):
                        raise ValueError(f"{row['path']}: the payload of {fields['warc-record-id']} does not match its digest")
                    own = None if fields["warc-record-id"] == "<urn:page:>" else number(fields["warc-record-id"])
                    rows.append((own, fields["warc-target-uri"], int(http["content-length"]), fields["warc-payload-digest"].removeprefix("sha1:"), kind, number(fields.get("warc-refers-to")), payload if has else None))
                    held += len(payload)
                    if held >= 4 * _READ:
                        yield _batch(rows)
                        rows, held = [], 0
                yield _batch(rows)

    tasks = max(1, min(ranges.count(), MAX_TASKS))
    return ranges.repartition(tasks).mapInArrow(read, ", ".join(f"{f.name} {_SQL[f.type]}" for f in _SCHEMA))


_SCHEMA = pa.schema({"page_id": pa.int64(), "url": pa.string(), "payload_bytes": pa.int64(), "payload_digest": pa.string(), "record_type": pa.string(), "refers_to": pa.int64(), "payload": pa.binary()})
_SQL = {pa.int64(): "long", pa.string(): "string", pa.binary(): "binary"}


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [()] * len(_SCHEMA)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _SCHEMA, strict=True)], schema=_SCHEMA)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the whole ``pages`` table to archives and list the records read back from them.

    Defined results: a NULL page has an empty payload; a page without key is always a response;
    repeated rows become records each; an empty table gives an empty result.
    """
    archives = write_archives(spark.read.parquet(table_path(folder, "pages")), new_run_dir(spark, "warc"))
    return read_archives(archives).drop("payload", "url")
