"""WARC archives: written from a table of payloads and read back as a stream.

Every record is its own gzip member, so a reader can start at any record and
never holds more than one block. Repeated payloads are written once; later
copies become ``revisit`` records that name the first one.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.text import text_bytes
from tallyloom.session import fresh_dir
from tallyloom.sources.tables import read_table

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = (
    "record_id string, target_uri string, record_type string, payload_bytes long, payload_digest string, "
    "refers_to string, payload binary, verified boolean"
)


def digest(data: bytes) -> str:
    """Upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def format_record(record_id: str, uri: str | None, payload: bytes, payload_digest: str, refers_to: str | None, date: str) -> bytes:
    """One WARC/1.1 record with an HTTP response block, not yet compressed.

    A revisit keeps the HTTP headers and leaves the payload out; its
    Content-Length header still tells the payload's size.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    head = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<urn:record:{quote(record_id)}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(uri or "about:blank", safe="/:?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": f"sha1:{payload_digest}",
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to:
        head |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<urn:record:{quote(refers_to)}>"}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def file_system(location: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI or local folder, and the path on it."""
    return fs.FileSystem.from_uri(location) if re.match(r"\w+:", location) else (fs.LocalFileSystem(), location)


def gzip_member(data: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def members(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """The unpacked gzip members of a stream, one at a time."""
    unpack, parts = zlib.decompressobj(31), []
    for chunk in chunks:
        while chunk:
            parts.append(unpack.decompress(chunk))
            if not unpack.eof:
                break
            yield b"".join(parts)
            chunk, unpack, parts = unpack.unused_data, zlib.decompressobj(31), []
    # Even a beginning that unpacks to nothing belongs to a lost record.
    if parts:
        raise ValueError("the archive ends inside a record")


def parse_record(record: bytes) -> dict:
    """Header fields and payload of one record, framed by Content-Length and
    checked against its block and payload digests."""
    head, _, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    length = int(fields["Content-Length"])
    if not version.startswith("WARC/") or rest[length:] != b"\r\n\r\n":
        raise ValueError("a record's length doesn't match its Content-Length")
    block = rest[:length]
    http, _, payload = block.partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    size = int(re.search(rb"(?i)\r\ncontent-length: (\d+)", http)[1])
    claimed = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    whole = revisit or (len(payload) == size and digest(payload) == claimed)
    return {
        "record_id": fields["WARC-Record-ID"],
        "target_uri": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "payload_bytes": size,
        "payload_digest": claimed,
        "refers_to": fields.get("WARC-Refers-To"),
        "payload": None if revisit else payload,
        "verified": whole and digest(block) == fields["WARC-Block-Digest"].removeprefix("sha1:"),
    }


def write_archives(pages: DataFrame, out_dir: str, date: str = "2024-01-01T00:00:00Z", min_revisit_bytes: int = 0) -> DataFrame:
    """Write one record per row of ``pages`` (``id``, ``uri``, ``payload``
    binary) and return the table of finished archives (``path``, ``records``).

    Of equal payloads of at least ``min_revisit_bytes`` the smallest id (in the
    order of its type, nulls last) is the response; others revisit it. Each task
    writes its own file under a name of its own, and the returned table, itself
    written below ``out_dir``, lists only files of tasks that finished: files of
    lost or repeated tasks are never read. ``out_dir`` must be reachable from
    every executor through pyarrow's file systems.
    """
    keyed = pages.withColumn("__digest", F.sha1("payload"))
    first = keyed.filter(F.length("payload") >= min_revisit_bytes).groupBy("__digest").agg(F.min("id").alias("__first"))
    rows = keyed.join(first.hint("shuffle_hash"), "__digest", "left").select(
        F.col("id").cast("string").alias("id"), F.col("uri").cast("string").alias("uri"), "payload",
        F.when(~F.col("id").eqNullSafe(F.col("__first")), F.col("__first").cast("string")).alias("refers_to"),
    )

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = file_system(out_dir)
        path, count = f"{base}/archives/{uuid.uuid4().hex}.warc.gz", 0
        store.create_dir(f"{base}/archives", recursive=True)
        with store.open_output_stream(path, compression=None) as out:
            for frame in frames:
                for row in frame.itertuples(index=False):
                    out.write(gzip_member(format_record(row.id or "", row.uri, row.payload, digest(row.payload), row.refers_to, date)))
                    count += 1
        yield pd.DataFrame({"path": [path], "records": [count]})

    listing = f"{out_dir}/finished"
    rows.mapInPandas(write, "path string, records long").write.parquet(listing)
    return pages.sparkSession.read.parquet(listing)


def read_archives(archives: DataFrame, location: str) -> DataFrame:
    """The records of all ``archives`` (``path``, ``records``), with ``location``
    naming their file system (any URI or folder on it).

    Each archive is read once from start to end; memory holds one record and a
    small batch. ``verified`` is false where a digest or the payload's length
    doesn't fit; a broken frame, a cut archive or one without as many records as
    ``records`` says (unless that is null) is an error.
    """

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, _ = file_system(location)
        for frame in frames:
            for path, expected in zip(frame["path"], frame["records"]):
                with store.open_input_stream(path, compression=None) as stream:
                    batch, size, count = [], 0, 0
                    for record in members(iter(lambda: stream.read(1 << 20), b"")):
                        count += 1
                        batch.append(parse_record(record))
                        size += len(record)
                        if size > 8 << 20:
                            yield pd.DataFrame(batch)
                            batch, size = [], 0
                    if pd.notna(expected) and count != expected:
                        raise ValueError(f"{path} has {count} records instead of {expected}")
                    if batch:
                        yield pd.DataFrame(batch)

    tasks = max(1, archives.count())
    return archives.select("path", "records").repartitionByRange(tasks, "path").mapInPandas(read, RECORDS)


def record_key(column: str) -> Column:
    """The id inside a record URN; null for a row that had none."""
    return F.nullif(F.url_decode(F.regexp_extract(column, "^<urn:record:(.*)>$", 1)), F.lit(""))


def run_archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to WARC archives and list the records read back."""
    pages = read_table(spark, data_dir, "pages").select(
        F.col("page_id").alias("id"), F.col("url").alias("uri"), text_bytes("html").alias("payload")
    )
    out_dir = fresh_dir(spark, "warc")
    records = read_archives(write_archives(pages, out_dir), out_dir)
    return records.select(
        record_key("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.when(F.col("refers_to").isNotNull(), record_key("refers_to").cast("long")).alias("refers_to"),
        "target_uri", "verified",
    )
