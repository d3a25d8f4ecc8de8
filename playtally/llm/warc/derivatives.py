"""Derive a metadata record and a plain-text conversion record from each archived response.

Both reference the response by record ID, target URI and date, and carry its declared digests. The
metadata record also includes all of the response's WARC and HTTP headers, and links to the
conversion record through `WARC-Concurrent-To`. IDs and dates are derived from the source, so task
retries and reruns produce identical bytes. Archives are processed independently, with no shuffle.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from playtally.llm.common.batches import MICRO_BATCH_BYTES, Batches
from playtally.llm.warc.records import (
    Record,
    is_digest_mismatch,
    compute_digest,
    parse_records,
    serialise,
)
from playtally.llm.warc.responses import (
    Page,
    Response,
    extract_page,
    parse_response,
    dechunk_payload,
)

_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "target_uri": pa.string(),
        "refers_to": pa.string(),
        "source_digest": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "problem": pa.string(),
        "record": pa.binary(),
    }
)


def build_derivatives(archives: DataFrame) -> DataFrame:
    """Build the derived records for every response in `archives`.

    The input has `archive` (name) and `content` columns. Each output row has the response's
    `archive`, uncompressed `offset`, `target_uri`, record ID (`refers_to`) and declared payload
    digest (`source_digest`), plus the new `record` with its `record_type` and `record_id`.
    Non-response records are skipped.

    Non-text payloads produce metadata only, empty payloads produce an empty conversion, and long
    payloads are never truncated. A response that fails digest validation or cannot be decoded
    produces metadata only, with `problem` set. Archive corruption produces a row with a `problem`
    and no record. Missing headers become nulls, null or empty archives produce no rows, and
    duplicate archives produce duplicate rows.
    """
    typed_df = archives.select(
        F.col("archive").cast("string"), F.col("content").cast("binary")
    )
    return typed_df.mapInArrow(_derive_records, from_arrow_schema(_SCHEMA))


def _derive_records(batches: Batches) -> Batches:
    buffered_rows, estimated_bytes = [], 0
    for batch in batches:
        for archive, content in zip(batch["archive"].to_pylist(), batch["content"]):
            for source in parse_records(content.as_py() or b""):
                buffered_rows.extend(_build_derivative_rows(archive, source))
                estimated_bytes += len(source.block) + 1024
                if estimated_bytes >= MICRO_BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffered_rows, _SCHEMA)
                    buffered_rows, estimated_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffered_rows, _SCHEMA)


def _build_derivative_rows(
    archive: str | None, source: Record
) -> Iterator[dict[str, Any]]:
    base_row = {
        "archive": archive,
        "offset": source.offset,
        "target_uri": source.headers.get("WARC-Target-URI"),
        "refers_to": source.headers.get("WARC-Record-ID"),
        "source_digest": source.headers.get("WARC-Payload-Digest"),
        "problem": source.problem,
    }
    if source.problem:
        yield base_row
        return
    if (source.headers.get("WARC-Type") or "").lower() != "response":
        return

    response = page = conversion_id = None
    try:
        response = parse_response(source.block)
        _check_digests(source, response)
        page = extract_page(response)
    except ValueError as error:
        base_row["problem"] = str(error)
    if page is not None:
        text = page.text.encode(errors="replace")
        conversion = _build_derived_record(
            source, "conversion", "text/plain; charset=utf-8", text
        )
        conversion_id = conversion["record_id"]
        yield base_row | conversion
    metadata_json = _build_metadata_json(source, response, page, base_row["problem"])
    yield base_row | _build_derived_record(
        source, "metadata", "application/json", metadata_json, conversion_id
    )


def _check_digests(source: Record, response: Response) -> None:
    if is_digest_mismatch(source.headers.get("WARC-Block-Digest"), source.block):
        raise ValueError("block digest does not match")
    # Crawlers differ on whether the payload digest covers chunk framing, so accept either form.
    expected = source.headers.get("WARC-Payload-Digest")
    if is_digest_mismatch(expected, response.payload) and is_digest_mismatch(
        expected, dechunk_payload(response)
    ):
        raise ValueError("payload digest does not match")


def _build_metadata_json(
    source: Record, response: Response | None, page: Page | None, problem: str | None
) -> bytes:
    metadata: dict[str, Any] = {
        "warc_headers": source.headers.fields,
        "problem": problem,
    }
    if response is not None:
        metadata |= {
            "http_status": response.status,
            "http_headers": response.headers.fields,
            "payload_bytes": len(response.payload),
        }
    if page is not None:
        metadata |= {"title": page.title, "links": page.links}
    return json.dumps(metadata).encode()


def _build_derived_record(
    source: Record,
    record_type: str,
    content_type: str,
    block: bytes,
    concurrent_to: str | None = None,
) -> dict[str, Any]:
    get_header = source.headers.get
    source_key = (
        get_header("WARC-Record-ID")
        or f"{source.headers.fields} {compute_digest(source.block)}"
    )
    record_id = f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{source_key}#{record_type}').urn}>"
    fields = [
        ("WARC-Type", record_type),
        ("WARC-Record-ID", record_id),
        ("WARC-Date", get_header("WARC-Date")),
        ("WARC-Target-URI", get_header("WARC-Target-URI")),
        ("WARC-Refers-To", get_header("WARC-Record-ID")),
        ("WARC-Concurrent-To", concurrent_to),
        ("Source-Block-Digest", get_header("WARC-Block-Digest")),
        ("Source-Payload-Digest", get_header("WARC-Payload-Digest")),
        ("Content-Type", content_type),
    ]
    return {
        "record_type": record_type,
        "record_id": record_id,
        "record": serialise(fields, block),
    }
