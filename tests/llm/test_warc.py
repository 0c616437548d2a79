"""Tests for reading and writing WARC archives. All pages and corrupted archives are synthetic."""

import base64
import gzip
import hashlib
import io
import random
from urllib.parse import urlparse

import pytest

from tabweave.execution import session_options
from tabweave.llm import warc, warc_format
from tabweave.llm.warc import read_archives, write_archives
from tabweave.llm.warc_format import build_record, read_records
from tabweave.sources.tables import create_small_table
from tests.llm.corpora import add_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"
BLOCKS = [
    b"",
    b"\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    random.Random(0).randbytes(70_000),
]
VALID_RECORD = build_record({"WARC-Type": "resource"}, b"sound")


def mutate_record(old, new):
    return gzip.compress(gzip.decompress(VALID_RECORD).replace(old, new), mtime=0)


@pytest.mark.parametrize("read_bytes", [1, 7, 1 << 14])
def test_records_are_length_delimited_and_addressable_by_offset(
    monkeypatch, read_bytes
):
    monkeypatch.setattr(warc_format, "READ_BYTES", read_bytes)
    members = [build_record({"WARC-Type": "resource"}, block) for block in BLOCKS]
    archive = b"".join(members)
    records = list(read_records(io.BytesIO(archive)))
    assert [(record.payload, record.error) for record in records] == [
        (block, None) for block in BLOCKS
    ]
    assert [archive[record.offset :][: record.length] for record in records] == members


@pytest.mark.parametrize(
    "damaged, error",
    [
        (mutate_record(b"sound", b"wrong"), "block digest"),
        (mutate_record(b"Length: 5", b"Length: 4"), "Content-Length"),
        (mutate_record(b"Length: 5", b"Length: 99999999999"), "Content-Length"),
        (mutate_record(b"Length: 5", b"Length: five"), "Content-Length"),
        (mutate_record(b"sha1:", b"sha0:"), "unknown algorithm"),
        (
            build_record({"WARC-Payload-Digest": "sha1:AAAA"}, b"sound"),
            "payload digest",
        ),
        (VALID_RECORD[:-8] + bytes(8), "incorrect"),
        (VALID_RECORD[:40], ""),
        (b"not gzip at all", "header"),
    ],
    ids=range(9),
)
def test_corrupt_record_is_reported_and_reading_continues(damaged, error):
    first, middle, last = read_records(
        io.BytesIO(VALID_RECORD + damaged + VALID_RECORD)
    )
    assert first.error is last.error is None and error in middle.error
    assert (middle.offset, middle.length) == (len(VALID_RECORD), len(damaged))


def test_truncated_archive():
    assert [
        record.error
        for record in read_records(io.BytesIO(VALID_RECORD + VALID_RECORD[:-3]))
    ] == [
        None,
        "the archive ends within a record",
    ]


def test_reads_record_from_third_party_writer():
    block = b"HTTP/1.0 200 OK\r\n\r\nbody"
    header = (
        f"WARC/1.0\r\ncontent-type: application/http;\r\n msgtype=response\r\nCONTENT-LENGTH:{len(block)}\r\n"
        f"WARC-Payload-Digest: SHA-256:{hashlib.sha256(b'body').hexdigest()}\r\n\r\n"
    )
    (record,) = read_records(
        io.BytesIO(gzip.compress(header.encode() + block + b"\r\n\r\n"))
    )
    assert record[3:] == ("HTTP/1.0 200 OK", b"body", None)


def test_edge_case_pages_round_trip(spark, tmp_path, monkeypatch, without_broadcasts):
    monkeypatch.setattr(warc, "BYTES_PER_CHUNK", 2000)
    monkeypatch.setattr(warc, "CHUNKS_PER_ARCHIVE", 8)
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "u\r\nWARC-Type: forged", "é\0\r\n\r\n"),
        (4, "u", "x" * (17 << 20)),
    ]
    rows += [
        (None, "u", "hot"),
        (10, "u", "hot"),
        *((page_id, "u", "hot") for page_id in range(10, 300)),
    ]
    folder = str(tmp_path / "archives")
    write_archives(
        add_conflicting_columns(
            create_small_table(spark, rows, PAGES_SCHEMA).repartition(3),
            "payload",
            "digest",
        ),
        folder,
    )

    records = read_archives(spark, folder).collect()
    assert len(records) == len(rows) and not any(record.error for record in records)
    payloads = {str(page_id): (page or "").encode() for page_id, _, page in rows}
    for record in records:
        page_id = record.headers.get("page-id", "None")
        original_id = {
            "2": "1",
            **{str(duplicate_id): "10" for duplicate_id in range(11, 300)},
        }.get(page_id)
        assert record.headers.get("refers-to-page-id") == original_id
        assert record.record_type == ("revisit" if original_id else "response")
        assert record.payload == (b"" if original_id else payloads[page_id])
        assert (
            base64.b32decode(record.headers["warc-payload-digest"][5:])
            == hashlib.sha1(payloads[page_id]).digest()
        )

    archives = list((tmp_path / "archives").glob("*.warc.gz"))
    assert len(archives) > 3
    assert sum(
        gzip.decompress(path.read_bytes()).count(b"WARC/1.1\r\n") for path in archives
    ) == len(rows)
    streamed_df = read_archives(
        spark, folder, opener=lambda uri: open(urlparse(uri).path, "rb")
    )
    assert sorted(streamed_df.select("file", "offset").collect()) == sorted(
        record[:2] for record in records
    )


def test_opener_streams_archives_without_loading_whole_files(spark, tmp_path):
    large_archive = (
        b"".join(build_record({"WARC-Type": "resource"}, block) for block in BLOCKS)
        + VALID_RECORD[:40]
        + VALID_RECORD
    )
    (tmp_path / "large 100% #1.warc.gz").write_bytes(large_archive)
    (tmp_path / "small.warc.gz").write_bytes(VALID_RECORD)
    loaded_records = (
        read_archives(spark, str(tmp_path)).orderBy("file", "offset").collect()
    )
    assert [record.payload for record in loaded_records] == [
        *BLOCKS,
        None,
        b"sound",
        b"sound",
    ]

    with session_options(
        spark, {"spark.sql.sources.binaryFile.maxLength": len(VALID_RECORD)}
    ):
        streamed_df = read_archives(spark, str(tmp_path), opener=warc.open_uri)
        assert streamed_df.orderBy("file", "offset").collect() == loaded_records


def test_interruption_before_archive_rename_loses_no_records(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(warc.files, "rename", lambda *_: None)
    write_archives(
        create_small_table(spark, [(1, "u", "a"), (2, "v", "b")], PAGES_SCHEMA),
        folder := str(tmp_path / "archives"),
    )
    assert sorted(
        record.payload for record in read_archives(spark, folder).collect()
    ) == [b"a", b"b"]


def test_small_payloads_are_not_written_as_revisit_records(spark, tmp_path):
    pages_df = create_small_table(
        spark,
        [
            (page_id, "u", page)
            for page_id, page in enumerate(["ab", "ab", "abc", "abc"])
        ],
        PAGES_SCHEMA,
    )
    write_archives(pages_df, folder := str(tmp_path / "archives"), min_revisit_bytes=3)
    revisits = read_archives(spark, folder).filter("record_type = 'revisit'").collect()
    assert [row.headers["page-id"] for row in revisits] == ["3"]


def test_empty_table(spark, tmp_path):
    write_archives(
        create_small_table(spark, [], PAGES_SCHEMA),
        folder := str(tmp_path / "archives"),
    )
    assert read_archives(spark, folder).count() == 0
