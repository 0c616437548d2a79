"""Serialize and sequentially parse WARC (ISO 28500) records, stored as one gzip member per record."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_WINDOW = 16 + zlib.MAX_WBITS
BLANK_LINE = b"\r\n\r\n"
READ_BYTES = 1 << 14
MAX_HEADER_BYTES = 1 << 24

_CONTROL = re.compile(r"[\x00-\x1f\x7f]")
_HEADER_CONTINUATION = re.compile(r"\r\n[ \t]+")


class Record(NamedTuple):
    """A WARC record with the ``offset`` and ``length`` of its gzip member. Header names are lowercased.

    ``payload`` is the message body for an HTTP record and the whole block for any other record. ``error`` is None if
    the record is valid, and otherwise describes the problem.
    """

    offset: int
    length: int
    headers: dict[str, str]
    http_headers: str | None
    payload: bytes | None
    error: str | None


class _CorruptRecordError(Exception):
    pass


def format_digest(sha1: bytes) -> str:
    """Format a SHA-1 digest as a WARC header value."""
    return "sha1:" + base64.b32encode(sha1).decode()


def build_record(
    headers: Mapping[str, object], block: bytes, compression_level: int = 4
) -> bytes:
    """Serialize a record as one gzip member, adding its content length and block digest.

    Headers whose value is None are omitted. Control characters are percent-encoded to prevent header injection.
    """
    headers = {
        **headers,
        "WARC-Block-Digest": format_digest(hashlib.sha1(block).digest()),
    }
    lines = [
        f"{name}: {_CONTROL.sub(lambda match: quote(match[0]), str(value))}"
        for name, value in headers.items()
        if value is not None
    ]
    header_bytes = "\r\n".join(
        ["WARC/1.1", *lines, f"Content-Length: {len(block)}"]
    ).encode()
    return zlib.compress(
        b"".join([header_bytes, BLANK_LINE, block, BLANK_LINE]),
        compression_level,
        GZIP_WINDOW,
    )


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Read an archive sequentially, holding one record in memory at a time. Empty gzip members are skipped.

    Corrupt data yields one record with an ``error``, and reading resumes at the next gzip member.
    """
    reader = _GzipMemberReader(stream)
    while reader.begin():
        start = reader.position
        try:
            if not (first_chunk := reader.inflate(READ_BYTES)):
                continue
            headers, block = _read_header_and_block(reader, bytearray(first_chunk))
        except (_CorruptRecordError, zlib.error) as exc:
            reader.resume_after(start)
            yield Record(start, reader.position - start, {}, None, None, str(exc))
            continue
        http_headers, payload = None, block
        if headers.get("content-type", "").startswith("application/http"):
            header_bytes, _, payload = block.partition(BLANK_LINE)
            http_headers = header_bytes.decode("latin-1")
        error = _get_digest_error(headers, block, payload)
        yield Record(
            start, reader.position - start, headers, http_headers, payload, error
        )


def _read_header_and_block(
    reader: _GzipMemberReader, data: bytearray
) -> tuple[dict[str, str], bytes]:
    """Decompress the header, then the declared Content-Length. An oversized member is never fully decompressed."""
    while (
        header_end := data.find(
            BLANK_LINE, max(len(data) - READ_BYTES - len(BLANK_LINE), 0)
        )
    ) < 0:
        if len(data) > MAX_HEADER_BYTES or not (chunk := reader.inflate(READ_BYTES)):
            raise _CorruptRecordError("the record's header does not end")
        data += chunk
    version, *lines = _HEADER_CONTINUATION.sub(
        " ", data[:header_end].decode(errors="replace")
    ).split("\r\n")
    headers = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    content_length = headers.get("content-length", "")
    if not version.startswith("WARC/") or not re.fullmatch(
        r"[0-9]{1,18}", content_length
    ):
        raise _CorruptRecordError("the record has no WARC version or no Content-Length")
    start = header_end + len(BLANK_LINE)
    end = start + int(content_length)
    while len(data) <= end + len(BLANK_LINE) and (
        chunk := reader.inflate(64 * READ_BYTES)
    ):
        data += chunk
    if data[end:] != BLANK_LINE:
        raise _CorruptRecordError("the block is not as long as Content-Length says")
    return headers, bytes(data[start:end])


def _get_digest_error(
    headers: Mapping[str, str], block: bytes, payload: bytes
) -> str | None:
    # Revisit and truncated records declare the digest of a payload that they do not fully contain.
    has_full_payload = (
        headers.get("warc-type") != "revisit" and "warc-truncated" not in headers
    )
    for part, content in [("block", block), *[("payload", payload)] * has_full_payload]:
        if declared_digest := headers.get(f"warc-{part}-digest"):
            algorithm, _, value = declared_digest.partition(":")
            try:
                digest = hashlib.new(
                    algorithm.lower().replace("-", ""), content
                ).digest()
            except (ValueError, TypeError):
                return f"the {part} digest has an unknown algorithm"
            if value.upper().rstrip("=") not in (
                digest.hex().upper(),
                base64.b32encode(digest).decode().rstrip("="),
            ):
                return f"the {part} digest does not match"
    return None


class _GzipMemberReader:
    """Incrementally decompresses the consecutive gzip members of a stream."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._pending = b""
        self._read_to = 0
        self._inflater = zlib.decompressobj(GZIP_WINDOW)

    @property
    def position(self) -> int:
        return self._read_to - len(self._pending)

    def begin(self) -> bool:
        """Start reading the next member. Return False at the end of the stream."""
        self._inflater = zlib.decompressobj(GZIP_WINDOW)
        return bool(self._pending) or self._fill()

    def inflate(self, max_bytes: int) -> bytes:
        """Decompress up to ``max_bytes``. Return empty bytes once the member has ended and its checksum is verified."""
        while not self._inflater.eof:
            had_input = bool(self._pending) or self._fill()
            data = self._inflater.decompress(self._pending, max_bytes)
            self._pending = (
                self._inflater.unused_data
                if self._inflater.eof
                else self._inflater.unconsumed_tail
            )
            if data:
                return data
            if not had_input and not self._inflater.eof:
                raise _CorruptRecordError("the archive ends within a record")
        return b""

    def resume_after(self, start: int) -> None:
        """Seek to the first gzip header after ``start``, since reading a corrupt member may have overrun later ones."""
        self._stream.seek(start + 1)
        self._pending, self._read_to = b"", start + 1
        while (magic_index := self._pending.find(GZIP_MAGIC)) < 0:
            self._pending = self._pending[1 - len(GZIP_MAGIC) :]
            if not self._fill():
                magic_index = len(self._pending)
                break
        self._pending = self._pending[magic_index:]

    def _fill(self) -> bool:
        chunk = self._stream.read(READ_BYTES)
        self._pending += chunk
        self._read_to += len(chunk)
        return bool(chunk)
