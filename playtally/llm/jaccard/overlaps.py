"""Compute exact set overlaps using vertical partitioning.

The global n-gram ordering is split into fragments. Partial overlaps are counted independently for
each fragment, and a second shuffle sums them per pair (Rong et al., "Fast and scalable distributed
set similarity joins for big data analytics", ICDE 2017). Pairs are processed in tiles, each of
which compares one block of sets with another block or with itself. Blocks bound the number of sets
per task, and fragments bound how much of each set a task holds, regardless of the set's size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.llm.common.arrays import (
    distinct,
    list_offsets,
    list_parent_indices,
    concat_ranges,
)
from playtally.llm.common.batches import (
    Batches,
    Rows,
    pack_single_row,
    coalesce_batches,
    pack_lists,
    split_batches,
    iter_sorted_groups,
    unpack_lists,
)
from playtally.llm.common.tiles import find_tile_components, split_tile, with_tiles

_TILE_KEYS = ("neighbourhood", "low_block", "high_block")
_SHINGLES_PER_CHUNK = 4096
# Sentinel overlap that stays negative after the other fragments' counts are added.
_ALREADY_COUNTED = np.iinfo(np.int32).min


def spanning_links(seats: DataFrame, percent: int) -> DataFrame:
    """Return links `a`-`b` spanning the connected components of similar sets per `neighbourhood`.

    Each row of `seats` assigns a set (`doc_id`, `fingerprint`, `n_shingles`, `shingles`) to a
    `block` of a `neighbourhood`. The set is compared with blocks `first_partner` to `last_partner`
    using that neighbourhood's number of `fragments`. Each tile emits at most one link per set.
    """
    build_links = partial(_sum_fragment_overlaps, partial(_build_links, percent))
    return _partition_overlaps_by_tile(seats).mapInArrow(
        build_links, "neighbourhood long, a long, b long"
    )


def counted_links(seats: DataFrame, percent: int) -> DataFrame:
    """Return a spanning link `a`-`b`, `fingerprint` and `links` count per tile and linked set.

    `seats` must also have `copies`, the weight of a link to the set, and `earlier`, the set's
    preceding neighbourhoods. A pair sharing several neighbourhoods is counted only in the first.
    """
    return _partition_overlaps_by_tile(seats, "copies", "earlier").mapInArrow(
        partial(_sum_fragment_overlaps, partial(_count_links, percent)),
        "a long, b long, fingerprint binary, links long",
    )


def _partition_overlaps_by_tile(seats: DataFrame, *counting_cols: str) -> DataFrame:
    segments = seats.select(
        *("neighbourhood", "block", "first_partner", "last_partner", "fragments"),
        *("doc_id", "fingerprint", "n_shingles", *counting_cols, "shingles"),
    )
    segments = segments.mapInArrow(
        _split_into_fragments, f"{segments.schema.toDDL()}, fragment long"
    )
    segments = (
        with_tiles(segments, F.col("first_partner"), F.col("last_partner"))
        .drop("first_partner", "last_partner", "fragments")
        .repartition(*_TILE_KEYS, "fragment")
        .sortWithinPartitions(*_TILE_KEYS, "fragment", "block", "doc_id", "fingerprint")
    )
    partial_overlaps = (
        segments if counting_cols else segments.drop("fingerprint")
    ).mapInArrow(
        _count_fragment_overlaps,
        "neighbourhood long, low_block long, high_block long, fragment long,"
        " sets binary, overlaps binary",
    )
    return partial_overlaps.repartition(*_TILE_KEYS).sortWithinPartitions(
        *_TILE_KEYS, "fragment"
    )


def _split_into_fragments(batches: Batches) -> Batches:
    """Yield one row per set and fragment, even if empty, so every fragment lists the same sets."""
    for batch in split_batches(batches, "shingles"):
        shingles, sizes = unpack_lists(batch["shingles"], np.uint64)
        fragments = batch["fragments"].to_numpy()
        hash_prefixes = (shingles >> np.uint64(32)).astype(np.int64)
        segment_indices = np.repeat(list_offsets(fragments)[:-1], sizes)
        segment_indices += (hash_prefixes * np.repeat(fragments, sizes)) >> 32
        segments = pack_lists(
            shingles, np.bincount(segment_indices, minlength=fragments.sum())
        )
        yield (
            batch.drop_columns("shingles")
            .take(list_parent_indices(fragments))
            .append_column("shingles", segments)
            .append_column(
                "fragment", pa.array(concat_ranges(np.zeros_like(fragments), fragments))
            )
        )


def _count_fragment_overlaps(batches: Batches) -> Batches:
    return coalesce_batches(
        map(
            _compute_partial_overlaps,
            iter_sorted_groups(batches, (*_TILE_KEYS, "fragment")),
        )
    )


def _compute_partial_overlaps(rows: Rows) -> Rows:
    """Count the n-grams that each pair in a tile shares within one fragment."""
    left, right = split_tile(rows["block"])
    overlaps = _count_shared_values(
        *unpack_lists(rows["shingles"], np.uint64), left, right
    )
    set_metadata = np.stack([rows["block"], rows["doc_id"], rows["n_shingles"]])
    is_first_fragment = rows["fragment"][0] == 0
    if is_first_fragment and "copies" in rows:
        fingerprint_halves = (
            unpack_lists(rows["fingerprint"], np.int64)[0].reshape(-1, 2).T
        )
        set_metadata = np.vstack([set_metadata, rows["copies"], fingerprint_halves])
        n_earlier = np.fromiter(map(len, rows["earlier"]), np.int64)
        n_shared_earlier = _count_shared_values(
            np.concatenate(rows["earlier"]), n_earlier, left, right
        )
        overlaps[n_shared_earlier > 0] = _ALREADY_COUNTED
    return {key: rows[key][:1] for key in (*_TILE_KEYS, "fragment")} | {
        "sets": pack_single_row(
            set_metadata if is_first_fragment else set_metadata[:0]
        ),
        "overlaps": pack_single_row(overlaps),
    }


def _count_shared_values(
    values: np.ndarray, sizes: np.ndarray, left: slice, right: slice
) -> np.ndarray:
    """Return the intersection size for every pair of a left list and a right list."""
    _, _, value_indices = distinct(values)
    is_shared = np.bincount(value_indices) > 1
    columns = np.where(is_shared, np.cumsum(is_shared) - 1, -1)[value_indices]
    list_indices = list_parent_indices(sizes)
    n_shared = is_shared.sum()

    overlaps = np.zeros((len(sizes[left]), len(sizes[right])), np.int32)
    for start in range(0, n_shared, _SHINGLES_PER_CHUNK):
        incidence = np.zeros(
            (len(sizes), min(_SHINGLES_PER_CHUNK, n_shared - start)), np.float32
        )
        in_chunk = (columns >= start) & (columns < start + _SHINGLES_PER_CHUNK)
        incidence[list_indices[in_chunk], columns[in_chunk] - start] = 1
        overlaps += (incidence[left] @ incidence[right].T).astype(np.int32)
    return overlaps


def _sum_fragment_overlaps(
    links_of: Callable[[Iterator[Rows]], Rows], batches: Batches
) -> Batches:
    fragments = iter_sorted_groups(batches, (*_TILE_KEYS, "fragment"))
    tiles = groupby(fragments, lambda rows: [rows[key][0] for key in _TILE_KEYS])
    return coalesce_batches(links_of(tile) for _, tile in tiles)


def _find_similar_pairs(
    percent: int, fragments: Iterator[Rows], n_columns: int
) -> tuple[Rows, np.ndarray, np.ndarray]:
    """Return a tile's first fragment, its set metadata and a boolean matrix of similar pairs."""
    first_fragment = next(fragments)
    overlaps = np.frombuffer(first_fragment["overlaps"][0], np.int32).astype(np.int64)
    for fragment in fragments:
        overlaps += np.frombuffer(fragment["overlaps"][0], np.int32)

    set_metadata = np.frombuffer(first_fragment["sets"][0], np.int64).reshape(
        n_columns, -1
    )
    blocks, _, sizes = set_metadata[:3]
    left, right = split_tile(blocks)
    overlaps = overlaps.reshape(left.stop, -1)
    union_sizes = sizes[left, None] + sizes[right] - overlaps
    return first_fragment, set_metadata, 100 * overlaps >= percent * union_sizes


def _build_links(percent: int, fragments: Iterator[Rows]) -> Rows:
    first_fragment, (blocks, ids, _), is_similar = _find_similar_pairs(
        percent, fragments, n_columns=3
    )
    roots = find_tile_components(is_similar, split_tile(blocks)[1])
    non_roots = np.flatnonzero(roots != np.arange(len(ids)))
    neighbourhood = first_fragment["neighbourhood"].repeat(len(non_roots))
    return {
        "neighbourhood": neighbourhood,
        "a": ids[roots[non_roots]],
        "b": ids[non_roots],
    }


def _count_links(percent: int, fragments: Iterator[Rows]) -> Rows:
    first_fragment, (blocks, ids, _, copies, *fingerprint_halves), is_similar = (
        _find_similar_pairs(percent, fragments, n_columns=6)
    )
    left, right = split_tile(blocks)
    if left == right:
        # A block with an empty partner is compared with itself here; count it only in its own tile.
        is_similar = np.triu(is_similar, 1) & (
            first_fragment["low_block"][0] == first_fragment["high_block"][0]
        )
    link_counts = np.zeros(len(ids), np.int64)
    link_counts[left] += is_similar @ copies[right]
    link_counts[right] += copies[left] @ is_similar
    fingerprints = pack_lists(
        np.column_stack(fingerprint_halves).ravel(), np.full(len(ids), 2)
    ).to_numpy(False)
    root_ids = ids[find_tile_components(is_similar, right)]
    columns = {
        "a": root_ids,
        "b": ids,
        "fingerprint": fingerprints,
        "links": link_counts,
    }
    return {name: values[link_counts > 0] for name, values in columns.items()}
