"""Cluster near-duplicate vectors using multi-index hashing and exact reranking.

Each substring of a vector's binary code is the key for one hash table (Norouzi, Punjani and Fleet,
CVPR 2012). With m tables, any two codes within a Hamming distance of m - 1 share a bucket. Only the
codes are indexed, and substring length grows with the vector count, so most vectors land in
singleton buckets and are pruned. The rest are reranked using their original embeddings.

Large buckets are split into blocks, and block pairs (tiles) are compared in separate tasks. Each
task returns neighbour counts and one edge per vector instead of every matching pair.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.llm.common.batches import (
    Batches,
    Rows,
    to_list_array,
    coalesce_batches,
    iter_sorted_groups,
)
from playtally.llm.common.clusters import find_connected_components
from playtally.llm.common.staging import materialize, temp_workspace
from playtally.llm.common.tiles import find_tile_components, split_tile, with_tiles
from playtally.llm.embeddings.quantisation import (
    Quantiser,
    to_unit_vectors,
    fit_quantiser,
)
from playtally.operators.skew import salted_join
from playtally.storage.files import Location

_TILE_KEYS = ("bucket", "low_block", "high_block")
# Each hash table has 2**_SPARE_BITS times as many buckets as there are vectors to distinguish.
_SPARE_BITS = 4


def near_duplicate_vectors(
    embeddings: DataFrame,
    *,
    cosine: float = 0.98,
    recall: float = 0.999,
    sample_size: int = 4096,
    block_vectors: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Link rows with the same `label` whose `embedding` cosine similarity is at least `cosine`.

    Returns one row per input row: `vec_id`, `n_links` (the number of other rows linked directly),
    `component_id` (the smallest id in its connected component) and `kept` (whether that id is its
    own). Pairs below the threshold are never linked; pairs exactly at it are found with probability
    of about `recall`. The quantiser is fitted on a hash-based sample of at most `sample_size`
    vectors, but all vectors are indexed.

    A row is never linked if its id or label is null, or if its vector is null, empty, all zeros or
    contains a null or non-finite value. Rows with a null id get a null component and are kept.
    Vectors of different dimensions are never linked. Duplicate rows count towards each other's
    `n_links`, and vectors that share an id form a single graph node. Empty input returns no rows.
    """
    if not 0 < cosine < 1:
        raise ValueError("the cosine must lie between 0 and 1")
    hashed = _with_scope_and_hash(embeddings)
    with temp_workspace(embeddings.sparkSession) as workspace:
        vectors = materialize(
            hashed.filter(F.isnotnull("vector"))
            .groupBy("vector", "scope")
            .agg(
                F.min("vec_id").alias("node"),
                F.count("*").alias("copies"),
                F.first("embedding").alias("embedding"),
            ),
            workspace,
        )
        quantiser = _fit_on_sample(
            vectors, sample_size, cosine=cosine, recall=recall, seed=seed
        )
        matches = materialize(
            _retrieve_neighbours(vectors, quantiser, cosine, block_vectors, workspace),
            workspace,
        )

        degrees = matches.groupBy("vector").agg(F.sum("links").alias("links"))
        link_counts = vectors.join(degrees, "vector", "left").selectExpr(
            "vector", "node", "copies - 1 + coalesce(links, 0) AS n_links"
        )
        members = salted_join(
            hashed.select("vec_id", "vector"), link_counts, ["vector"], "left"
        )
        members = materialize(members, workspace)
        edges = members.selectExpr("vec_id AS a", "node AS b").union(
            matches.select("node", "first")
        )
        components = find_connected_components(edges).withColumnRenamed(
            "node", "vec_id"
        )

        component_id = F.when(F.isnotnull("node"), F.col("component_id"))
        component_id = F.coalesce(component_id, "vec_id")
        return materialize(
            members.join(components, "vec_id", "left").select(
                "vec_id",
                F.coalesce("n_links", F.lit(0)).alias("n_links"),
                component_id.alias("component_id"),
                component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
            )
        )


def _with_scope_and_hash(embeddings: DataFrame) -> DataFrame:
    """Add the blocking key `scope` and the 96-bit content hash `vector` (null for invalid rows)."""
    is_finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    is_valid = is_finite & F.exists("embedding", lambda x: x != 0)
    is_valid &= F.isnotnull("vec_id") & F.isnotnull("label")
    hash_cols = ("label", "embedding")
    content_hash = F.struct(
        F.xxhash64(*hash_cols).alias("high"), F.hash(*hash_cols).alias("low")
    )
    return embeddings.select(
        F.col("vec_id").cast("long"),
        "embedding",
        F.xxhash64("label", F.array_size("embedding")).alias("scope"),
        F.when(is_valid, content_hash.cast("string")).alias("vector"),
    )


def _fit_on_sample(vectors: DataFrame, sample_size: int, **options: float) -> Quantiser:
    scope_sizes = vectors.groupBy("scope").count()
    total, max_scope_size = scope_sizes.agg(F.sum("count"), F.max("count")).first()
    sample_key = F.xxhash64("vector")
    # Prefilter so that each task does not send a full `sample_size` rows to the final merge.
    candidates = vectors.filter(
        sample_key / 2.0**64 + 0.5 <= (2 * sample_size + 64) / (total or 1)
    )
    sample = (
        candidates.orderBy(sample_key)
        .limit(sample_size)
        .select("embedding")
        .toArrow()[0]
        .to_numpy()
    )
    if not len(sample):
        sample = np.ones((1, 1))
    dimension = np.bincount([len(vector) for vector in sample]).argmax()
    bits = (max_scope_size or 1).bit_length() + _SPARE_BITS
    return fit_quantiser(to_unit_vectors(sample, dimension), bits=bits, **options)


def _retrieve_neighbours(
    vectors: DataFrame,
    quantiser: Quantiser,
    cosine: float,
    block_vectors: int,
    workspace: Location,
) -> DataFrame:
    """Compare vectors that share a bucket, returning one row per tile and matched `vector`.

    Each row has the vector's `node`, its neighbour count within the tile (`links`) and the first
    node of its connected component within the tile (`first`).
    """

    @F.arrow_udf("array<long>")
    def encode_substrings(embeddings: pa.Array) -> pa.Array:
        unit_vectors = to_unit_vectors(
            embeddings.to_numpy(False), len(quantiser.centre)
        )
        codes = quantiser.substrings(unit_vectors)
        return to_list_array(codes.ravel(), np.full(len(codes), codes.shape[1]))

    encoded = materialize(
        vectors.withColumn("code", encode_substrings("embedding")), workspace
    )
    entries = encoded.select(
        "vector", "scope", F.posexplode("code").alias("table", "substring")
    )
    entries = entries.selectExpr(
        "vector", "table", "xxhash64(scope, table, substring) AS bucket"
    )
    shared_buckets = entries.groupBy("bucket").count().filter("count > 1")
    shared_buckets = shared_buckets.select(
        "bucket", F.ceil(F.col("count") / block_vectors).alias("blocks")
    )
    vector_buckets = (
        salted_join(entries, shared_buckets, ["bucket"])
        .groupBy("vector")
        .agg(F.collect_list(F.struct("table", "bucket", "blocks")).alias("buckets"))
    )
    assignments = encoded.join(vector_buckets, "vector").select(
        *encoded.columns, F.inline("buckets")
    )
    assignments = assignments.withColumn(
        "block", F.pmod(F.xxhash64("vector"), "blocks")
    )
    return (
        with_tiles(assignments, F.lit(0), F.col("blocks") - 1)
        .drop("scope", "blocks")
        .repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS, "block", "node")
        .mapInArrow(
            partial(_rerank, cosine), "vector string, node long, links long, first long"
        )
    )


def _rerank(cosine: float, batches: Batches) -> Batches:
    return coalesce_batches(
        _rerank_tile(cosine, tile) for tile in iter_sorted_groups(batches, _TILE_KEYS)
    )


def _rerank_tile(cosine: float, tile: Rows) -> Rows:
    left, right = split_tile(tile["block"])
    unit_vectors = to_unit_vectors(tile["embedding"], len(tile["embedding"][0]))
    adjacency = unit_vectors[left] @ unit_vectors[right].T >= cosine
    if left == right:
        adjacency = np.triu(adjacency, 1) & (
            tile["low_block"][0] == tile["high_block"][0]
        )
    # To avoid double counting, keep a pair only in the first table where it shares a bucket.
    if adjacency.any():
        for earlier_substrings in np.stack(tile["code"]).T[: tile["table"][0]]:
            adjacency &= earlier_substrings[left, None] != earlier_substrings[right]

    degrees = np.zeros(len(unit_vectors), np.int64)
    degrees[left] += adjacency @ tile["copies"][right]
    degrees[right] += tile["copies"][left] @ adjacency
    roots = tile["node"][find_tile_components(adjacency, right)]
    columns = {
        "vector": tile["vector"],
        "node": tile["node"],
        "links": degrees,
        "first": roots,
    }
    return {name: values[degrees > 0] for name, values in columns.items()}
