"""Tiled pairwise comparison within large groups, where each tile is a pair of row blocks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.llm.common.clusters import find_local_components


def with_tiles(df: DataFrame, first_block: Column, last_block: Column) -> DataFrame:
    """Replicate each row per block paired with its `block`, adding `low_block` and `high_block`."""
    exploded = df.withColumn("partner", F.explode(F.sequence(first_block, last_block)))
    tile_cols = {
        "low_block": F.least("block", "partner"),
        "high_block": F.greatest("block", "partner"),
    }
    return exploded.withColumns(tile_cols).drop("partner")


def split_tile(blocks: np.ndarray) -> tuple[slice, slice]:
    """Return row slices for a sorted tile's low and high blocks, which may be the same block."""
    low_end = int(np.searchsorted(blocks, blocks[0], "right"))
    return slice(0, low_end), slice(low_end % len(blocks), len(blocks))


def find_tile_components(adjacency: np.ndarray, right: slice) -> np.ndarray:
    """Return each row's smallest connected row index, given the tile's left-by-right `adjacency`."""
    src, dst = np.nonzero(adjacency)
    return find_local_components(right.stop, src, dst + right.start)
