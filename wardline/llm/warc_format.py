"""Read and write the WARC 1.1 format (ISO 28500) in chunks, without loading whole records into memory."""

import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

# Longer headers are treated as corrupt instead of being read into memory.
_MAX_HEADER_BYTES = 16 * 1024 * 1024
_GZIP_MEMBER = 16 + zlib.MAX_WBITS
_END_OF_RECORD = b"\r\n\r\n"


class RecordChunk(NamedTuple):
    """A chunk of a record's payload. Every record has at least one, and only the first has the WARC and HTTP headers.

    ``running_sha256`` is the payload digest up to the end of this chunk, so the last chunk holds the full digest.
    """

    record_id: str
    chunk_number: int
    is_last: bool
    payload_bytes: int
    headers: list[tuple[str, str]] | None
    http_header: bytes | None
    data: bytes
    running_sha256: str | None = None


class WarcWriter:
    """Writes chunks to a stream, compressing each record as a separate gzip member."""

    def __init__(self, stream: BinaryIO, level: int):
        self._stream, self._level = stream, level
        self._expected: tuple[str, int] | None = None

    @property
    def between_records(self) -> bool:
        """Whether every started record has been fully written."""
        return self._expected is None

    def write(self, chunk: RecordChunk) -> None:
        """Append a chunk. Raises ``ValueError`` if a record's chunks are incomplete or out of order."""
        if (chunk.record_id, chunk.chunk_number) != (
            self._expected or (chunk.record_id, 0)
        ):
            raise ValueError(
                f"chunk {chunk.chunk_number} of {chunk.record_id} is out of order"
            )
        if chunk.chunk_number == 0:
            self._member, self._missing = (
                zlib.compressobj(self._level, wbits=_GZIP_MEMBER),
                chunk.payload_bytes,
            )
            self._stream.write(self._member.compress(_build_record_header(chunk)))
        self._stream.write(self._member.compress(chunk.data))
        self._missing -= len(chunk.data)
        self._expected = (
            None if chunk.is_last else (chunk.record_id, chunk.chunk_number + 1)
        )
        if chunk.is_last:
            if self._missing:
                raise ValueError(f"{chunk.record_id} does not have its declared length")
            self._stream.write(
                self._member.compress(_END_OF_RECORD) + self._member.flush()
            )


def read_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[RecordChunk]:
    """Yield the chunks of every record in an uncompressed stream.

    Raises ``ValueError`` if a record is malformed or truncated, or its payload does not match a declared SHA-256 digest.
    """
    while version := stream.readline(_MAX_HEADER_BYTES):
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"a record starts with {version[:20]!r}")
        headers = _fields(_read_header_block(stream, _MAX_HEADER_BYTES))
        header_map = {name.lower(): value for name, value in headers}
        if (
            "warc-record-id" not in header_map
            or not header_map.get("content-length", "").isdecimal()
        ):
            raise ValueError("a record lacks its id or its length")
        record_id = header_map["warc-record-id"]
        content_length = int(header_map["content-length"])
        is_http = header_map.get("content-type", "").startswith("application/http")
        http_header = (
            _read_header_block(stream, min(content_length, _MAX_HEADER_BYTES))
            if is_http
            else b""
        )
        other_headers = [
            field
            for field in headers
            if field[0].lower() not in ("warc-record-id", "content-length")
        ]

        size = content_length - len(http_header)
        digest = hashlib.sha256()
        for index, offset in enumerate(range(0, max(size, 1), chunk_bytes)):
            read_size = min(chunk_bytes, size - offset)
            if len(data := stream.read(read_size)) < read_size:
                raise ValueError(f"{record_id} is cut off")
            digest.update(data)
            chunk_headers = (None, None) if index else (other_headers, http_header)
            yield RecordChunk(
                record_id,
                index,
                offset + read_size == size,
                size,
                *chunk_headers,
                data,
                digest.hexdigest(),
            )
        declared_digest = re.fullmatch(
            "sha256:([0-9a-f]{64})", header_map.get("warc-payload-digest", "")
        )
        if (
            declared_digest
            and header_map.get("warc-type") != "revisit"
            and declared_digest[1] != digest.hexdigest()
        ):
            raise ValueError(f"{record_id} does not have its declared digest")


def _build_record_header(chunk: RecordChunk) -> bytes:
    http_header = chunk.http_header or b""
    content_length = len(http_header) + chunk.payload_bytes
    fields = [
        ("WARC-Record-ID", chunk.record_id),
        *chunk.headers,
        ("Content-Length", str(content_length)),
    ]
    # Percent-encode line breaks in values such as URLs to prevent header injection.
    lines = (
        re.sub("[\r\n]", lambda match: quote(match[0]), f"{name}: {value}")
        for name, value in fields
    )
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + http_header


def _read_header_block(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read up to and including the first empty line, consuming at most ``max_bytes``.

    Raises ``ValueError`` if the header is still unterminated after ``_MAX_HEADER_BYTES``.
    """
    block = bytearray()
    while line := stream.readline(max_bytes - len(block)):
        block += line
        if line in (b"\r\n", b"\n"):
            return bytes(block)
    if len(block) >= _MAX_HEADER_BYTES:
        raise ValueError(f"a header is longer than {_MAX_HEADER_BYTES} bytes")
    return bytes(block)


def _fields(block: bytes) -> list[tuple[str, str]]:
    """Parse a header block into name-value pairs, unfolding continuation lines and joining repeated fields' values."""
    fields: dict[str, str] = {}
    for line in re.sub(r"\r?\n[ \t]+", " ", block.decode(errors="replace")).split("\n"):
        name, colon, value = line.partition(":")
        if colon:
            value = value.strip(" \t\r")
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return list(fields.items())
