"""Parse and serialise individual WARC records."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO, NamedTuple

RECORD_END = b"\r\n\r\n"

_GZIP_MAGIC = b"\x1f\x8b"
_VERSION_PREFIX = b"WARC/"
_READ_BYTES = 1 << 24
_DIGESTS = ("md5", "sha1", "sha256", "sha512")


class Headers:
    """Header fields with case-insensitive lookup. Preserves order, case and duplicate names."""

    def __init__(self, lines: Iterable[bytes]) -> None:
        self.fields: list[tuple[str, str]] = []
        for line in lines:
            text = line.decode(errors="replace")
            if text[:1] in " \t" and self.fields:
                name, value = self.fields.pop()
                self.fields.append((name, f"{value} {text.strip()}".strip()))
            elif ":" in text:
                name, _, value = text.partition(":")
                self.fields.append((name.strip(), value.strip()))
        self._by_name = {name.lower(): value for name, value in reversed(self.fields)}

    def get(self, name: str) -> str | None:
        """Return the first value for `name`, or None if the header is missing."""
        return self._by_name.get(name.lower())


class Record(NamedTuple):
    """A WARC record, or a parse error (`problem`), at `offset` in the uncompressed archive."""

    offset: int
    headers: Headers
    block: bytes
    problem: str | None = None


def parse_records(content: bytes) -> Iterator[Record]:
    """Yield an archive's records, resuming at the next WARC version line after malformed data."""
    stream: BinaryIO = io.BytesIO(content)
    if content.startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    offset, in_corrupt_region = 0, False
    try:
        while line := stream.readline():
            if line.startswith(_VERSION_PREFIX):
                record = _read_record(stream, offset)
                in_corrupt_region = record.problem is not None
                yield record
            elif line.strip() and not in_corrupt_region:
                in_corrupt_region = True
                yield Record(offset, Headers([]), b"", "bytes outside any record")
            offset = stream.tell()
    except (EOFError, OSError, zlib.error):
        yield Record(offset, Headers([]), b"", "damaged compression")


def serialise(fields: Iterable[tuple[str, str | None]], block: bytes) -> bytes:
    """Serialise a record with its digest and length, omitting None fields and `RECORD_END`."""
    fields = [
        *fields,
        ("WARC-Block-Digest", compute_digest(block)),
        ("Content-Length", str(len(block))),
    ]
    lines = (
        f"{name}: {value}".replace("\r", " ")
        for name, value in fields
        if value is not None
    )
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block


def compute_digest(data: bytes) -> str:
    """Return the digest of `data` in the conventional WARC format, `sha1:<base32>`."""
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def is_digest_mismatch(expected: str | None, data: bytes) -> bool:
    """Return True if `expected` (base32 or hex) uses a known algorithm but doesn't match `data`."""
    algorithm, _, value = (expected or "").lower().partition(":")
    if algorithm.replace("-", "") not in _DIGESTS:
        return False
    actual = hashlib.new(algorithm.replace("-", ""), data).digest()
    if value == actual.hex():
        return False
    return value.rstrip("=") != base64.b32encode(actual).decode().lower().rstrip("=")


def _read_record(stream: BinaryIO, offset: int) -> Record:
    lines = []
    while line := stream.readline().rstrip(b"\r\n"):
        lines.append(line)
    headers = Headers(lines)
    content_length = headers.get("Content-Length") or ""
    if not content_length.isdecimal() or len(content_length) > 18:
        return Record(offset, headers, b"", "no valid length")
    # Read in chunks so memory use is bounded by the actual data, even if Content-Length is wrong.
    chunks, remaining = [], int(content_length)
    while remaining and (chunk := stream.read(min(remaining, _READ_BYTES))):
        chunks.append(chunk)
        remaining -= len(chunk)
    return Record(
        offset, headers, b"".join(chunks), "record cut short" if remaining else None
    )
