"""Read and write Huffman-encoded token IDs on any file system that Spark can write to.

    <path>/manifest.json   code length per token ID, block size and shard start offsets
    <path>/segments/       one Parquet file per shard, sorted by ascending `doc_id`

Each row is a segment: the encoded `payload` of consecutive documents, their `doc_ids` and
`lengths`, the bit offset of each block (`checkpoints`), the payload's `crc32`, and the segment's
token `offset` within its `shard`. Parquet is only a container, used so that Spark's commit
protocol handles failed and retried tasks. The manifest is written last as a completion marker.
"""

from __future__ import annotations

import json
import zlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.llm.common.arrays import list_offsets
from playtally.llm.common.batches import (
    Batches,
    pack_lists,
    split_batches,
    unpack_lists,
)
from playtally.llm.common.staging import materialize, temp_workspace
from playtally.llm.token_files.huffman import HuffmanCode, code_lengths
from playtally.storage.files import Location

_FORMAT = "canonical-huffman-1"
_SEGMENT_SCHEMA = (
    "shard long, offset long, doc_ids array<long>, lengths array<long>, checkpoints array<long>,"
    " crc32 long, payload binary"
)
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


def write_token_files(
    tokens: DataFrame,
    path: str,
    *,
    longest_code: int = 20,
    block_ids: int = 256,
    segment_bytes: int = 1 << 19,
) -> None:
    """Write the output of `tokenize` to `path`, which must not already contain token files.

    A single Huffman code is built from the global token counts. Rows are sorted by `doc_id`, nulls
    first, with ties broken by the checksum of `ids`. Duplicate rows are kept, documents are never
    truncated, and empty input produces files that read back as an empty DataFrame.
    """
    spark = tokens.sparkSession
    root = Location(spark, path)
    with temp_workspace(spark) as workspace:
        tokens = materialize(tokens.select("doc_id", "ids", "id_bytes"), workspace)
        lengths = code_lengths(_count_token_ids(tokens), longest_code)
        (
            tokens.orderBy("doc_id", F.crc32("ids"))
            .mapInArrow(
                partial(_encode, lengths, block_ids, segment_bytes), _SEGMENT_SCHEMA
            )
            .write.parquet((root / "segments").uri)
        )
    token_count = F.aggregate(
        "lengths", F.lit(0).cast("long"), lambda total, length: total + length
    )
    shard_totals = (
        _read_segments(root).groupBy("shard").agg(F.sum(token_count)).toArrow()
    )
    shard_sizes = _to_dense_array(shard_totals)
    manifest = {
        "format": _FORMAT,
        "block_ids": block_ids,
        "shard_starts": list_offsets(shard_sizes).tolist(),
        "code_lengths": lengths.tolist(),
    }
    (root / "manifest.json").create_text(json.dumps(manifest))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document with `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    Token IDs are packed as 32-bit little-endian integers. Fails if the files are incomplete,
    corrupt or in an unknown format.
    """
    root = Location(spark, path)
    manifest = json.loads((root / "manifest.json").read_text())
    if manifest["format"] != _FORMAT:
        raise ValueError(f"{path} is in the unknown format {manifest['format']}")
    lengths = np.array(manifest["code_lengths"], np.uint8)
    shard_starts = manifest["shard_starts"]
    decode = partial(_decode, lengths, manifest["block_ids"], shard_starts)
    return _read_segments(root).mapInArrow(decode, _DOCUMENT_SCHEMA)


def _read_segments(root: Location) -> DataFrame:
    return root.read_parquet(["segments"], _SEGMENT_SCHEMA)


def _unpack_token_ids(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return unpack_lists(batch["ids"], f"<u{batch['id_bytes'][0]}")


def _count_token_ids(tokens: DataFrame) -> np.ndarray:
    """Count occurrences of each token ID. The collected result is bounded by vocabulary size."""

    def count_partition(batches: Batches) -> Batches:
        totals = np.zeros(0, np.int64)
        for batch in split_batches(batches, "ids"):
            counts = np.bincount(_unpack_token_ids(batch)[0], minlength=len(totals))
            counts[: len(totals)] += totals
            totals = counts
        yield pa.record_batch(
            {"id": np.flatnonzero(totals), "count": totals[totals > 0]}
        )

    partial_counts = tokens.drop("doc_id").mapInArrow(
        count_partition, "id long, count long"
    )
    return _to_dense_array(partial_counts.groupBy("id").sum("count").toArrow())


def _to_dense_array(table: pa.Table) -> np.ndarray:
    """Convert an (index, value) table to a dense array, filling missing indices with zero."""
    indices, values = (column.to_numpy() for column in table.columns)
    dense = np.zeros(indices.max(initial=-1) + 1, np.int64)
    dense[indices] = values
    return dense


def _encode(
    lengths: np.ndarray, block_ids: int, segment_bytes: int, batches: Batches
) -> Batches:
    codec, offset = HuffmanCode(lengths), 0
    for batch in split_batches(batches, "ids", segment_bytes):
        ids, counts = _unpack_token_ids(batch)
        payload, checkpoints = codec.encode(ids, block_ids)
        yield pa.record_batch(
            {
                "shard": [TaskContext.get().partitionId()],
                "offset": [offset],
                "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
                "lengths": [counts],
                "checkpoints": [checkpoints],
                "crc32": [zlib.crc32(payload)],
                "payload": [payload],
            }
        )
        offset += len(ids)


def _decode(
    lengths: np.ndarray, block_ids: int, shard_starts: list[int], batches: Batches
) -> Batches:
    codec = HuffmanCode(lengths)
    for batch in batches:
        for shard, offset, doc_ids, counts, checkpoints, crc32, payload in zip(
            *batch.columns
        ):
            if zlib.crc32(payload.as_buffer()) != crc32.as_py():
                raise ValueError(
                    f"the segment at id {offset} of shard {shard} is damaged"
                )
            counts = counts.values.to_numpy()
            starts = list_offsets(counts)
            ids = codec.decode(
                payload.as_py(), checkpoints.values.to_numpy(), block_ids
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.values,
                    "start": shard_starts[shard.as_py()] + offset.as_py() + starts[:-1],
                    "n_tokens": counts,
                    "ids": pack_lists(
                        ids.astype("<u4", order="C").ravel()[: starts[-1]], counts
                    ),
                }
            )
