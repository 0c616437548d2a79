"""Write pages to WARC archives and read archives into DataFrames, on any filesystem that Spark supports."""

from __future__ import annotations

import hashlib
import io
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from typing import BinaryIO
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabweave.execution import run_concurrently, materialize
from tabweave.llm.joins import materialize_lookup
from tabweave.llm.tasks import map_partition_rows, batch_by_size
from tabweave.llm.warc_format import (
    GZIP_WINDOW,
    build_record,
    format_digest,
    read_records,
)
from tabweave.sources import files

BYTES_PER_CHUNK = 1 << 20
CHUNKS_PER_ARCHIVE = 32
STREAM_BUFFER_BYTES = 8 << 20

# Maps Hadoop URI schemes to their Arrow equivalents.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORD_SCHEMA = (
    "file string, offset bigint, length bigint, headers map<string, string>, http_headers string, payload binary,"
    " error string"
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    date: datetime | None = None,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to ``.warc.gz`` files in a new directory.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is written as a response
    and the others as revisits of it. ``Page-ID``, ``Refers-To-Page-ID`` and ``Payload-Length`` are custom headers added
    by this library. Null HTML becomes an empty payload, and a null URL becomes the record's own URN. A row without an
    id is always a response, duplicate rows are all written, other columns are ignored, and an empty DataFrame produces
    no records.

    Spark commits each task's files only once, so executor loss leaves no partial or duplicate archives.
    """
    spark = pages.sparkSession
    pages = pages.select(
        "page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    )
    with_revisits = pages.join(
        materialize_lookup(_find_revisits(pages, min_revisit_bytes)), "page_id", "left"
    )
    stamp = (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    chunks = map_partition_rows(
        with_revisits, partial(_build_chunks, uuid.uuid4(), stamp), "chunk binary"
    )
    # Text is the only format whose writer adds no framing, apart from a separator after each row.
    options = {
        "lineSep": "\0",
        "compression": "none",
        "maxRecordsPerFile": CHUNKS_PER_ARCHIVE,
    }
    chunks.select(F.col("chunk").cast("string")).write.options(**options).text(
        output_dir
    )
    part_files = [
        f"{output_dir}/{name}"
        for name in files.children(spark, output_dir)
        if name.endswith(".txt")
    ]
    run_concurrently(
        spark,
        [
            partial(files.rename, spark, path, path.removesuffix("txt") + "warc.gz")
            for path in part_files
        ],
    )


def open_uri(uri: str) -> BinaryIO:
    """Open a buffered, seekable file on any filesystem that Arrow supports, using credentials from the environment."""
    scheme, _, location = uri.partition(":")
    # Spark lists paths without percent-encoding.
    filesystem, path = FileSystem.from_uri(
        f"{ARROW_SCHEMES.get(scheme, scheme)}:{quote(location, safe='/:@')}"
    )
    return io.BufferedReader(filesystem.open_input_file(path), STREAM_BUFFER_BYTES)


def read_archives(
    spark: SparkSession, path: str, opener: Callable[[str], BinaryIO] | None = None
) -> DataFrame:
    """Read the ``.warc.gz`` files under a path into one row per record, verifying lengths and digests.

    The columns are ``file``, the fields of ``warc_format.Record``, ``record_type`` and ``url``. A corrupt record yields
    a row with an ``error`` instead of failing the job. Each archive is read sequentially by one task, with no shuffle.

    By default Spark loads each archive whole, which works on any filesystem it supports but fails above 2 GB. For the
    gigabyte-sized files of public crawls, pass an ``opener`` such as ``open_uri``, which opens a URI as a seekable file
    on an executor; all archives are then streamed. Part files that ``write_archives`` has committed but not yet renamed
    are also read.
    """
    archives = spark.read.load(
        path,
        "binaryFile",
        pathGlobFilter="{*.warc.gz,part-*.txt}",
        recursiveFileLookup=True,
    )
    projected = (
        archives.select("path") if opener else archives.select("path", "content")
    )
    records = map_partition_rows(
        projected, partial(_read_archive_records, opener), _RECORD_SCHEMA
    )
    return records.selectExpr(
        "*", "headers['warc-type'] AS record_type", "headers['warc-target-uri'] AS url"
    )


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Find pages that duplicate the payload of a page with a smaller id.

    Payloads are compared by SHA-256, because SHA-1 collisions can be forged.
    """
    eligible = pages.filter(
        F.col("page_id").isNotNull() & (F.length("payload") >= min_bytes)
    )
    digests = materialize(
        eligible.select("page_id", F.unhex(F.sha2("payload", 256)).alias("digest"))
    )
    originals = digests.groupBy("digest").agg(
        F.min("page_id").alias("refers_to"), F.max("page_id").alias("last")
    )
    return (
        digests.join(
            materialize_lookup(originals.filter("refers_to != last")), "digest"
        )
        .filter("page_id != refers_to")
        .groupBy("page_id")
        .agg(F.min(F.struct("refers_to", "digest")).alias("original"))
        .select("page_id", "original.*")
    )


def _build_chunks(
    crawl: uuid.UUID, stamp: str, pages: Iterable[dict]
) -> Iterator[dict]:
    """Yield concatenated gzip members without the trailing zero byte, which the writer restores as the row separator."""
    for members in batch_by_size(
        (_build_page_record(crawl, stamp, **page) for page in pages),
        len,
        BYTES_PER_CHUNK,
    ):
        # A member ends with its little-endian size, so only one of 16 MB or more needs an empty member to end in zero.
        chunk = b"".join(
            [
                *members,
                zlib.compress(b"", wbits=GZIP_WINDOW) if members[-1][-1] else b"",
            ]
        )
        yield {"chunk": chunk[:-1]}


def _build_page_record(
    crawl: uuid.UUID,
    stamp: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    refers_to: int | None,
    digest: bytes | None,
) -> bytes:
    is_revisit = refers_to is not None and digest == hashlib.sha256(payload).digest()
    record_id = (
        uuid.uuid4() if page_id is None else uuid.uuid5(crawl, str(page_id))
    ).urn
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": stamp,
        "WARC-Target-URI": url or record_id,
        "WARC-Payload-Digest": format_digest(hashlib.sha1(payload).digest()),
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
        "Payload-Length": len(payload),
    }
    if is_revisit:
        headers["WARC-Profile"] = REVISIT_PROFILE
        headers["WARC-Refers-To"] = f"<{uuid.uuid5(crawl, str(refers_to)).urn}>"
        headers["Refers-To-Page-ID"] = refers_to
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return build_record(
        headers, http_headers.encode() + (b"" if is_revisit else payload)
    )


def _read_archive_records(
    opener: Callable[[str], BinaryIO] | None, archives: Iterable[dict]
) -> Iterator[dict]:
    for archive in archives:
        with (
            opener(archive["path"]) if opener else io.BytesIO(archive["content"])
        ) as stream:
            yield from (
                {"file": archive["path"], **record._asdict()}
                for record in read_records(stream)
            )
