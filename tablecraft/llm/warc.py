"""WARC archives written from pages, and read back as a table of payload chunks.

Pages with the same large payload are stored once; the others are revisit
records that refer to it.  Archives are read as a stream: a payload becomes rows
of record and chunk number that carry the length and digest so far, so no
record is ever held whole.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import posixpath
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm.common import new_folder, stored
from tablecraft.session import ship_package
from tablecraft.sources.tables import read_table

CHUNK = 1 << 20
# Smaller payloads are always stored.
LEAST_SHARED_BYTES = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNKS = ("page_id long, record_type string, refers_to long, chunk_no long, chunk binary, "
          "bytes_so_far long, digest_so_far string, last boolean")


def _filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or address, and the path in it."""
    if "://" in path and not path.startswith("file:"):
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), re.sub("^file:/*", "/", path)


def _record_id(page_id: int | None) -> str:
    return "<urn:page:none>" if pd.isna(page_id) else f"<urn:page:{int(page_id)}>"


def _page_id(record_id: str) -> int | None:
    number = record_id.strip("<>").rpartition(":")[2]
    return None if number == "none" else int(number)


def write_record(out: BinaryIO, page: object, date: str, chunk: int = CHUNK) -> None:
    """One record in a gzip member of its own; the payload goes out in slices."""
    payload = memoryview((page.html or "").encode())
    revisit = not pd.isna(page.refers_to)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _record_id(page.page_id),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20]+", "%20", page.url or "about:blank"),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(page.digest)).decode(),
    }
    if revisit:
        head |= {"WARC-Refers-To": _record_id(page.refers_to), "WARC-Profile": REVISIT_PROFILE}
    head |= {"Content-Type": "application/http; msgtype=response",
             "Content-Length": str(len(http) + (0 if revisit else len(payload)))}
    with gzip.GzipFile(fileobj=out, mode="wb", compresslevel=1, mtime=0) as member:
        member.write(("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()) + "\r\n").encode() + http)
        for at in range(0, 0 if revisit else len(payload), chunk):
            member.write(payload[at:at + chunk])
        member.write(b"\r\n\r\n")


def _head(lines: BinaryIO) -> tuple[dict[str, str], int]:
    """Header fields up to the empty line, lower-case names, and their length in bytes."""
    fields, size = {}, 0
    while line := lines.readline():
        size += len(line)
        if line == b"\r\n":
            break
        name, _, value = line.decode().partition(":")
        fields[name.lower()] = value.strip()
    return fields, size


def read_chunks(archive: BinaryIO, chunk: int = CHUNK) -> Iterator[tuple]:
    """The rows of ``CHUNKS`` of an archive, in order; an empty payload gives one empty chunk."""
    while archive.readline():  # the version line
        fields, _ = _head(archive)
        http, size = _head(archive)
        left, kind = int(fields["content-length"]) - size, fields["warc-type"]
        page_id = _page_id(fields["warc-record-id"])
        if kind == "revisit":
            digest = base64.b32decode(fields["warc-payload-digest"].partition(":")[2]).hex()
            yield page_id, kind, _page_id(fields["warc-refers-to"]), 0, b"", int(http["content-length"]), digest, True
        else:
            sha, number, done = hashlib.sha1(), 0, 0
            while left or not number:
                data = archive.read(min(chunk, left))
                if left and not data:
                    raise EOFError(f"record of page {page_id} is cut off")
                left -= len(data)
                done += len(data)
                sha.update(data)
                yield page_id, kind, None, number, data, done, sha.hexdigest(), not left
                number += 1
        archive.read(4)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (``page_id, url, html``) as ``.warc.gz`` files below ``folder``; returns their paths.

    Of pages with equal payloads of ``LEAST_SHARED_BYTES`` or more the one with
    the largest ``page_id`` holds the payload.  Null html is an empty payload.
    Rows that repeat a page are all stored.  Every attempt of a task writes a
    file of its own, and only files of finished tasks are returned.
    """
    ship_package(pages.sparkSession)
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", "html", F.sha1(html).alias("digest"), F.octet_length(html).alias("size"))
    shared = (rows.where(F.col("size") >= LEAST_SHARED_BYTES).groupBy("digest", "size")
              .agg(F.max("page_id").alias("holder"), F.count("*").alias("n")).where("n > 1").drop("n"))
    rows = rows.join(shared, ["digest", "size"], "left").select(
        "page_id", "url", "html", "digest", F.expr("if(page_id <=> holder, null, holder)").alias("refers_to"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = _filesystem(folder)
        path, out = posixpath.join(root, f"{uuid.uuid4().hex}.warc.gz"), None
        for batch in batches:
            if out is None:
                files.create_dir(root, recursive=True)
                out = files.open_output_stream(path, compression=None)
            for page in batch.astype({"page_id": "Int64", "refers_to": "Int64"}).itertuples():
                write_record(out, page, date)
        if out is not None:
            out.close()
            yield pd.DataFrame({"file": [posixpath.join(folder, posixpath.basename(path))]})

    return stored(rows.mapInPandas(write, "file string"), "warc-files")


def read_archives(files: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """The payload chunks (``CHUNKS``) of the archives whose paths are in column ``file``."""
    ship_package(files.sparkSession)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [field.split()[0] for field in CHUNKS.split(", ")]
        for batch in batches:
            for file in batch["file"]:
                where, path = _filesystem(file)
                with where.open_input_stream(path, compression=None) as raw, gzip.GzipFile(fileobj=raw) as archive:
                    rows, held = [], 0
                    for row in read_chunks(archive, chunk):
                        rows.append(row)
                        held += len(row[4]) + 200
                        if held > 8 * CHUNK:
                            yield pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})
                            rows, held = [], 0
                    yield pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})

    return files.repartition(max(1, files.count())).mapInPandas(read, CHUNKS)


def archive_index(pages: DataFrame, folder: str) -> DataFrame:
    """Write the pages, read the archives back, and give one row per record.

    ``page_id, payload_bytes, payload_digest`` (SHA-1 of the full payload),
    ``record_type, refers_to``.
    """
    return read_archives(write_archives(pages, folder)).where("last").select(
        "page_id", F.col("bytes_so_far").alias("payload_bytes"), F.col("digest_so_far").alias("payload_digest"),
        "record_type", "refers_to")


def page_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all stored pages below the shared folder and list the records."""
    return archive_index(read_table(spark, base_dir, "pages"), new_folder(spark, "warc"))
