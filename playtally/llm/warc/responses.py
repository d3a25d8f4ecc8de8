"""Parse archived HTTP responses and extract their headers, page text and links."""

from __future__ import annotations

import html
import re
import zlib
from typing import NamedTuple

from playtally.llm.warc.records import Headers

# Guard against zip bombs: payloads that decompress beyond this size are reported as errors.
_MAX_DECOMPRESSED_BYTES = 1 << 27
_HTML_TYPES = ("text/html", "application/xhtml+xml", "")
_BLOCK_TAGS = frozenset(
    "address article aside blockquote br dd div dl dt figcaption figure footer form h1 h2 h3 h4 h5"
    " h6 header hr li main nav ol option p pre section table td th title tr ul".split()
)

_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
_STATUS_PATTERN = re.compile(rb"HTTP/[\d.]+ +(\d{3})")
_CHUNK_SIZE_PATTERN = re.compile(rb"\s*([0-9a-fA-F]{1,15})[^\n]*\n")
_CHARSET_PATTERN = re.compile(rb"charset\s*=\s*[\"']?([\w-]+)", re.IGNORECASE)
# Every alternative can also terminate at end of input, which avoids rescanning unclosed markup.
_MARKUP_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|template)\b.*?(?:</\1\s*>|\Z)"
    r"|[/!?]?([a-z][^\s/>]*)([^>=]*(?:=\s*(?:\"[^\"]*\"|'[^']*')?[^>=]*)*)>?)",
    re.IGNORECASE | re.DOTALL,
)
_LINK_PATTERN = re.compile(
    r"\s(?:href|src)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE
)


class Response(NamedTuple):
    """An HTTP response with its raw, undecoded `payload`."""

    status: int
    headers: Headers
    payload: bytes


class Page(NamedTuple):
    """A page's visible `text` (one line per block element), `title` and (tag, URL) `links`."""

    text: str
    title: str | None
    links: list[tuple[str, str]]


def parse_response(block: bytes) -> Response:
    """Raises ValueError if `block` is not an HTTP response."""
    if not (status_match := _STATUS_PATTERN.match(block)):
        raise ValueError("not an HTTP response")
    head, payload = (*_HEADER_END_PATTERN.split(block, maxsplit=1), b"")[:2]
    return Response(int(status_match[1]), Headers(head.splitlines()[1:]), payload)


def extract_page(response: Response) -> Page | None:
    """Return the page, or None for a non-text payload. Raise ValueError if decompression fails."""
    content_type = response.headers.get("Content-Type") or ""
    media_type = content_type.partition(";")[0].strip().lower()
    if media_type not in _HTML_TYPES and not media_type.startswith("text/"):
        return None
    body = _decompress(
        dechunk_payload(response),
        response.headers.get("Content-Encoding") or "identity",
    )
    charset_match = _CHARSET_PATTERN.search(
        content_type.encode()
    ) or _CHARSET_PATTERN.search(body, endpos=1024)
    try:
        text = body.decode(
            charset_match[1].decode() if charset_match else "utf-8", "replace"
        )
    except (LookupError, UnicodeError):
        text = body.decode("utf-8", "replace")
    text = text.removeprefix("\ufeff")
    return _parse_html(text) if media_type in _HTML_TYPES else Page(text, None, [])


def dechunk_payload(response: Response) -> bytes:
    """Decode chunked transfer encoding, allowing for crawlers that dechunk but keep the header."""
    if "chunked" not in (response.headers.get("Transfer-Encoding") or "").lower():
        return response.payload
    chunks, offset = [], 0
    while (match := _CHUNK_SIZE_PATTERN.match(response.payload, offset)) and (
        size := int(match[1], 16)
    ):
        offset = match.end() + size
        chunks.append(response.payload[match.end() : offset])
    return b"".join(chunks) if match else response.payload


def _decompress(body: bytes, encoding: str) -> bytes:
    if encoding.lower() == "identity" or not body:
        return body
    if encoding.lower() not in ("gzip", "x-gzip", "deflate"):
        raise ValueError("unknown content encoding")
    # Auto-detect a gzip or zlib header first, then fall back to raw deflate.
    for window_bits in (32 + zlib.MAX_WBITS, -zlib.MAX_WBITS):
        decompressor = zlib.decompressobj(window_bits)
        try:
            decompressed = decompressor.decompress(body, _MAX_DECOMPRESSED_BYTES)
        except zlib.error:
            continue
        if decompressor.eof:
            return decompressed
    raise ValueError("payload cannot be inflated")


def _parse_html(markup: str) -> Page:
    parts = _MARKUP_PATTERN.split(markup)
    texts, title, links = [parts[0]], None, []
    for tag, attributes, trailing_text in zip(parts[2::4], parts[3::4], parts[4::4]):
        tag = tag and tag.lower()
        if tag in _BLOCK_TAGS:
            texts.append("\n")
            if tag == "title" and title is None:
                title = " ".join(html.unescape(trailing_text).split())
        elif attributes and (link_match := _LINK_PATTERN.search(attributes)):
            links.append((tag, html.unescape(link_match[link_match.lastindex])))
        texts.append(trailing_text)
    lines = map(str.strip, html.unescape("".join(texts)).split("\n"))
    return Page("\n".join(filter(None, lines)), title, links)
