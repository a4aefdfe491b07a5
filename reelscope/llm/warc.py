"""WARC archives: write web captures, and read archives back record by record.

Archives are ordinary files with one gzip member per record, so any WARC tool
reads them. Each task streams its own files through `pyarrow.fs`, which takes
local and object-store locations alike. A file counts only once its task has
reported it, so a retried or lost task leaves no half archive behind.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote, urlparse
from urllib.request import url2pathname
from uuid import uuid4

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, functions as F

from reelscope.llm.tables import stored
from reelscope.workspace import join_path

READ_BYTES = 1 << 20
ROLL_BYTES = 1 << 30
_RECORD = (
    "record_id string, record_type string, target_uri string, refers_to string, payload_bytes long, payload_digest string, payload binary"
)


def _filesystem(path: str) -> tuple[fs.FileSystem, str]:
    parsed = urlparse(path)
    if parsed.scheme in ("", "file"):
        return fs.LocalFileSystem(), url2pathname(parsed.path) if parsed.scheme else path
    return fs.FileSystem.from_uri(path)


def digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1, the customary WARC digest."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(record_id: str, uri: str | None, date: str, payload: bytes, refers_to: str | None) -> bytes:
    """One gzip member holding a response, or a revisit that repeats only the response's HTTP header."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(uri or "about:blank", safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to:
        fields["WARC-Refers-To"] = f"<{refers_to}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", compresslevel=6, mtime=0)


def _members(file: BinaryIO) -> Iterator[bytes]:
    """The contents of each gzip member; the file is read and inflated bit by bit."""
    inflater, parts, data = zlib.decompressobj(wbits=31), [], file.read(READ_BYTES)
    while data:
        parts.append(inflater.decompress(data))
        if inflater.eof:
            yield b"".join(parts)
            data = inflater.unused_data or file.read(READ_BYTES)
            inflater, parts = zlib.decompressobj(wbits=31), []
        else:
            data = file.read(READ_BYTES)
    if parts:
        raise ValueError("the archive ends within a record")


def _header(data: bytes) -> tuple[dict[str, str], int]:
    """Header fields after the first line, by lower-case name, and where the content starts."""
    end = data.index(b"\r\n\r\n")
    lines = data[:end].decode("utf-8").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}, end + 4


def read_records(file: BinaryIO) -> Iterator[tuple]:
    """Every record of an archive in order; raises ValueError where a length or a digest doesn't hold."""
    for data in _members(file):
        fields, start = _header(data)
        end = start + int(fields["content-length"])
        block = data[start:end]
        name, kind = fields["warc-record-id"].strip("<>"), fields["warc-type"]
        if not data.startswith(b"WARC/") or data[end:] != b"\r\n\r\n":
            raise ValueError(f"record {name} doesn't have the length it states")
        if "sha1:" + digest(block) != fields["warc-block-digest"]:
            raise ValueError(f"the block of record {name} doesn't match its digest")
        http, body = _header(block)
        payload = None if kind == "revisit" else block[body:]
        if payload is not None and "sha1:" + digest(payload) != fields["warc-payload-digest"]:
            raise ValueError(f"the payload of record {name} doesn't match its digest")
        refers_to = fields.get("warc-refers-to", "").strip("<>") or None
        stated = fields["warc-payload-digest"].removeprefix("sha1:")
        yield name, kind, fields["warc-target-uri"], refers_to, int(http["content-length"]), stated, payload


def write_archives(
    pages: DataFrame, folder: str, id_col: str = "page_id", uri_col: str = "url", payload_col: str = "html",
    *, min_revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Write one record per row into archives below `folder` and return their list (path, records).

    Record ids are `urn:row:<id>`. Among rows with equal payloads of at least
    `min_revisit_bytes` bytes, those with the smallest id are responses and all
    others revisit it; a row that repeats the smallest id is a response too.
    Null payloads are empty, a null URI is `about:blank`, and a row without an id
    revisits a payload that another row has. An empty table writes no archive.
    Other columns are left out.
    """
    scheme = "" if "://" in folder or not folder.startswith("file:") else "file:"
    folder = folder.removeprefix(scheme) if scheme else folder
    rows = pages.select(
        F.col(id_col).alias("id"), F.col(uri_col).alias("uri"),
        F.coalesce(F.encode(F.col(payload_col), "utf-8"), F.lit(b"")).alias("payload"),
    ).withColumn("digest", F.unhex(F.sha1("payload")))
    # Only payloads that occur again, written first: most often few enough to go to the pages, and else Spark can split a very common one.
    first = rows.where(F.octet_length("payload") >= min_revisit_bytes).groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    first = stored(first.where("copies > 1").select("digest", "first"), "repeated-payloads")
    later = F.when(F.col("first").isNotNull() & (F.col("id").isNull() | (F.col("id") > F.col("first"))), F.col("first"))
    rows = rows.join(first, "digest", "left").select("id", "uri", "payload", later.alias("refers_to"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base = _filesystem(folder)
        filesystem.create_dir(base, recursive=True)
        file, written, records, path = None, 0, 0, ""
        for batch in batches:
            ids = batch["id"].astype("Int64").astype(object)
            earlier = batch["refers_to"].astype("Int64").astype(object)
            for key, uri, payload, to in zip(ids, batch["uri"], batch["payload"], earlier):
                if file is None:
                    path = f"{base.rstrip('/')}/{uuid4().hex}.warc.gz"
                    file, written, records = filesystem.open_output_stream(path, compression=None), 0, 0
                name = "urn:row:" + ("" if pd.isna(key) else str(key))
                data = record_bytes(name, uri, date, payload, None if pd.isna(to) else f"urn:row:{to}")
                file.write(data)
                written, records = written + len(data), records + 1
                if written >= ROLL_BYTES:
                    file.close()
                    file = None
                    yield pd.DataFrame({"path": [path], "records": [records]})
        if file is not None:
            file.close()
            yield pd.DataFrame({"path": [path], "records": [records]})

    found = stored(rows.mapInPandas(write, "path string, records long"), "archive-list")
    location = folder.partition("://")[0] + "://" if "://" in folder and not folder.startswith("file:") else ""
    return found.withColumn("path", F.concat(F.lit(location), "path"))


def read_archives(archives: DataFrame) -> DataFrame:
    """Read the archives listed in `archives` (path) into one row per record, each file as one stream.

    Returns record_id, record_type, target_uri, refers_to, payload_bytes,
    payload_digest and payload (null for a revisit). A damaged record fails the read.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [c.split()[0] for c in _RECORD.split(", ")]
        for batch in batches:
            for path in batch["path"]:
                filesystem, inside = _filesystem(path)
                with filesystem.open_input_stream(inside, compression=None) as file:
                    held, size = [], 0
                    for record in read_records(file):
                        held.append(record)
                        size += record[4]
                        if size > 8 * READ_BYTES or len(held) >= 10_000:
                            yield pd.DataFrame(held, columns=columns)
                            held, size = [], 0
                    if held:
                        yield pd.DataFrame(held, columns=columns)

    files = max(1, archives.count())
    return archives.select("path").repartition(files).mapInPandas(read, _RECORD)


def archive_folder(run_dir: str) -> str:
    return join_path(run_dir, "archives")
