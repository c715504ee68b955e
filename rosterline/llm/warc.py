"""Web archives (WARC 1.1): writing pages with repeated payloads stored once, and reading archives sequentially.

Archives are ``.warc.gz`` files with one gzip member per record, so a reader
can start at any record and other tools can use them. Tasks open files through
``pyarrow.fs``, so a folder may be on any file system that it and Spark know.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNK = 1 << 20
RECORDS = ("record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
           "payload_bytes long, payload binary, verified boolean")


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, written: str) -> bytes:
    """One page as a gzip member: a response with its payload, or a revisit that names the response holding it.

    A revisit keeps the HTTP header, whose Content-Length tells the payload's length.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": written,
        "WARC-Target-URI": quote(url, safe="%/:=&?~#+!$,;'@()*[]") if url is not None else None,
        "WARC-Refers-To": f"<urn:page:{refers_to}>" if refers_to is not None else None,
        "WARC-Profile": REVISIT_PROFILE if refers_to is not None else None,
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    squeeze = zlib.compressobj(6, zlib.DEFLATED, 31)
    return squeeze.compress(f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n") + squeeze.flush()


class ArchiveError(ValueError):
    """An archive that is cut short or not framed as its headers say."""


def read_records(stream: BinaryIO, name: str = "archive") -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields, block) of every record of one archive, in order.

    Holds one record and one chunk of compressed data at a time. Each gzip
    member is decompressed as it arrives and must hold exactly one record, as
    long as its Content-Length says.
    """
    data, number = stream.read(CHUNK), 0
    while data:
        member, held = zlib.decompressobj(31), bytearray()
        while not member.eof:
            if not data:
                raise ArchiveError(f"{name}: record {number} is cut short")
            held += member.decompress(data)
            data = member.unused_data if member.eof else stream.read(CHUNK)
        data = data or stream.read(CHUNK)
        at = held.find(b"\r\n\r\n")
        lines = held[:max(at, 0)].decode("utf-8", "replace").split("\r\n")
        fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
        end = at + 4 + int(fields.get("content-length", -1))
        if at < 0 or not lines[0].startswith("WARC/") or bytes(held[end:]) != b"\r\n\r\n":
            raise ArchiveError(f"{name}: record {number} is not framed as its header says")
        yield fields, bytes(held[at + 4:end])
        number += 1


def _row(fields: dict[str, str], block: bytes) -> tuple:
    """A record as a row of ``RECORDS``; ``verified`` is whether its digests fit what it holds."""
    http, _, payload = block.partition(b"\r\n\r\n")
    revisit = fields.get("warc-type") == "revisit"
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    length = next((int(v) for k, _, v in (x.partition(b":") for x in http.split(b"\r\n")) if k.lower() == b"content-length"),
                  len(payload))
    verified = fields.get("warc-block-digest", "").removeprefix("sha1:") == sha1_base32(block) and (
        revisit or (digest == sha1_base32(payload) and length == len(payload)))
    return (fields.get("warc-record-id"), fields.get("warc-type"), fields.get("warc-target-uri"),
            fields.get("warc-refers-to"), digest, length, None if revisit else payload, verified)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the ``.warc.gz`` files in a folder, one file per task at a time; columns as in ``RECORDS``.

    A folder without archives gives no rows. A damaged archive fails with an
    ``ArchiveError``; a record whose digest does not fit has ``verified`` false.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").schema(
        "path string, modificationTime timestamp, length long, content binary").load(folder).select("path"))
    schema = pa.schema([(n, {"string": pa.string(), "long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_()}[t])
                        for n, t in (x.split() for x in RECORDS.split(", "))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for b in batches for p in b.column("path").to_pylist()):
            system, name = fs.FileSystem.from_uri(path)
            rows, held = [], 0
            with system.open_input_stream(name, compression=None) as stream:
                for fields, block in read_records(stream, path):
                    rows.append(_row(fields, block))
                    held += len(block)
                    if held > 16 * CHUNK:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                        rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return files.mapInArrow(run, RECORDS)


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, written: dt.datetime | None = None) -> None:
    """Write a record for every page (page_id, url, html) into new archives in ``folder``.

    The payload is the html in UTF-8; NULL is empty. Of pages with equal
    payloads of at least ``least_bytes``, the one with the largest id is the
    response and the others revisit it; a NULL id is never referred to. Every
    row is a record of its own, also where ids repeat. A task
    writes one file and renames it when complete, so a task that runs again
    replaces its own file.
    """
    html = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    stamp = (written or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    prints = pages.select("page_id", F.sha2(html, 256).alias("digest"), F.octet_length(html).alias("n")).where(
        F.col("n") >= least_bytes)
    groups = prints.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = prints.drop("n").join(groups, "digest").where("page_id <> refers_to").select("page_id", "digest", "refers_to").distinct()
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), html.alias("payload"), F.sha2(html, 256).alias("digest")).join(
        revisits, ["page_id", "digest"], "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        final = f"{root}/pages-{TaskContext.get().partitionId():05d}.warc.gz"
        partial, count = f"{final}.{uuid.uuid4().hex}.partial", 0
        with system.open_output_stream(partial, compression=None) as out:
            for b in batches:
                columns = (b.column(c).to_pylist() for c in ("page_id", "url", "payload", "refers_to"))
                for page_id, url, payload, refers_to in zip(*columns, strict=True):
                    out.write(record(page_id, url, payload, refers_to, stamp))
                    count += 1
        system.move(partial, final)
        yield pa.RecordBatch.from_arrays([pa.array([final]), pa.array([count])], names=["file", "records"])

    rows.mapInArrow(run, "file string, records long").write.format("noop").mode("overwrite").save()
