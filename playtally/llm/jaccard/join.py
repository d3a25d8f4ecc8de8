"""Cluster documents by the Jaccard similarity of their word n-grams, with no false negatives.

Identical sets are deduplicated. The distinct sets are grouped into neighbourhoods so that every
similar pair shares one, and intersection sizes are computed fragment by fragment. An oversized
neighbourhood is first compared only against a pivot, its member with the highest typicality.
Members that match the pivot are already connected through it and need no pairwise comparison, so a
large cluster of near-duplicates of one text takes linear time. Comparing all pairs in such a
neighbourhood is only required when counting links.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.llm.common.bundles import BUNDLE_BYTES, Bundles
from playtally.llm.common.clusters import find_connected_components
from playtally.llm.common.documents import doc_key
from playtally.llm.common.staging import materialize, temp_workspace
from playtally.llm.jaccard.candidates import build_profiles
from playtally.llm.jaccard.overlaps import counted_links, spanning_links
from playtally.operators.skew import salted_join
from playtally.storage.files import Location

_SET_KEYS = ["doc_id", "fingerprint"]
_PIVOT_BLOCK = -1
_MIN_FRAGMENTS = 2


def similar_documents(
    documents: DataFrame,
    *,
    shingle_words: int = 5,
    percent: int = 80,
    count_links: bool = False,
    block_sets: int = 512,
    segment_shingles: int = 256,
    bundle_bytes: int = BUNDLE_BYTES,
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least `percent`.

    A shingle is `shingle_words` consecutive words of `text`, ASCII-lowercased and hashed to 64
    bits. Returns one row per document: `doc_id`, `n_shingles`, `component_id` (the smallest id in
    its connected component) and `kept` (whether that id is its own). The last three parameters
    tune performance and never affect results. Below 70 percent the join is still exact, but the
    candidate filter prunes few pairs.

    `count_links` adds `n_links`, the exact number of other output rows similar to each row. This
    takes quadratic time within a cluster of distinct near-duplicates, with bounded task sizes.

    A text with fewer than `shingle_words` words is a single shingle, and texts are never truncated.
    Null or blank texts have no shingles and are never linked. Rows with a null id are never linked,
    get a null component and are kept. Texts that share an id form a single graph node with all of
    their links. Rows with the same id and text produce one row. Empty input returns no rows.
    """
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "a shingle has at least one word, and a similarity is 1 to 100 percent"
        )
    with temp_workspace(documents.sparkSession) as workspace:
        profiles = materialize(
            build_profiles(Bundles(documents, bundle_bytes), shingle_words, percent),
            workspace,
        )
        candidates = profiles.filter(F.size("leaders") > 0)
        sets = materialize(_deduplicate_sets(candidates), workspace)
        duplicate_links = salted_join(
            candidates.selectExpr("fingerprint", "doc_id AS b"),
            sets.selectExpr("fingerprint", "doc_id AS a"),
            ["fingerprint"],
        )
        comparator = _BlockComparator(
            candidates, percent, block_sets, segment_shingles, workspace
        )
        members = materialize(_assign_neighbourhoods(sets), workspace)
        if count_links:
            links = comparator.counted_links(members, sets)
            profiles = _with_link_counts(profiles, sets, links)
        else:
            links = comparator.links(members)
        components = find_connected_components(
            duplicate_links.select("a", "b").union(links.select("a", "b"))
        )

        component_id = F.coalesce("component_id", "doc_id")
        return materialize(
            profiles.join(
                components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
            ).select(
                "doc_id",
                "n_shingles",
                *(["n_links"] if count_links else []),
                component_id.alias("component_id"),
                component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
            )
        )


def drop_near_duplicates(documents: DataFrame, **options: int) -> DataFrame:
    """Return the rows that `similar_documents` keeps with these `options`, preserving all columns.

    Rows with the same id and text are deduplicated.
    """
    dropped_ids = materialize(
        similar_documents(documents, **options).filter("NOT kept").select("doc_id")
    )
    kept_docs = documents.join(
        dropped_ids, documents["doc_id"] == dropped_ids["doc_id"], "left_anti"
    )
    if documents.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return kept_docs
    keyed_docs = kept_docs.select(
        doc_key(kept_docs).alias("doc_key"), F.struct("*").alias("row")
    )
    return keyed_docs.dropDuplicates(["doc_key"]).select("row.*")


def _deduplicate_sets(candidates: DataFrame) -> DataFrame:
    """Return one row per distinct set, with its smallest `doc_id` and its row count (`copies`).

    The other columns are functionally dependent on the set.
    """
    grouped = candidates.groupBy("fingerprint", "n_shingles", "leaders")
    return grouped.agg(
        F.min("doc_id").alias("doc_id"),
        F.max("typicality").alias("typicality"),
        F.count("*").alias("copies"),
    )


def _with_link_counts(rows: DataFrame, sets: DataFrame, links: DataFrame) -> DataFrame:
    """Add `n_links`, the number of other rows with an identical or similar shingle set."""
    totals = (
        links.select("fingerprint", "links")
        .union(sets.selectExpr("fingerprint", "copies - 1"))
        .groupBy("fingerprint")
        .agg(F.sum("links").alias("links"))
    )
    rows = salted_join(
        rows.select(*_SET_KEYS, "n_shingles"), totals, ["fingerprint"], "left"
    )
    return rows.withColumn(
        "n_links", F.expr("if(doc_id IS NULL, 0, coalesce(links, 0))")
    )


def _assign_neighbourhoods(sets: DataFrame) -> DataFrame:
    """Return one row per set and `neighbourhood`.

    Grouping a large cluster by leader produces many overlapping groups. Relabelling each group
    with its leader's own smallest leader merges them, and a single hop avoids unbounded chaining.
    """
    set_leaders = sets.select(
        *_SET_KEYS, "n_shingles", "typicality", F.explode("leaders").alias("leader")
    )
    parent_leaders = sets.groupBy(F.col("doc_id").alias("leader")).agg(
        F.min(F.array_min("leaders")).alias("senior")
    )
    return (
        salted_join(set_leaders, parent_leaders, ["leader"], "left")
        .withColumn("neighbourhood", F.coalesce("senior", "leader"))
        .drop("leader", "senior")
        .distinct()
    )


class _BlockComparator:
    """Assigns neighbourhood members to blocks and compares pairs of blocks."""

    def __init__(
        self,
        candidates: DataFrame,
        percent: int,
        block_sets: int,
        segment_shingles: int,
        workspace: Location,
    ) -> None:
        self._shingles = candidates.select(*_SET_KEYS, "shingles")
        self._percent = percent
        self._block_sets = block_sets
        self._segment_shingles = segment_shingles
        self._work = workspace

    def links(self, members: DataFrame) -> DataFrame:
        members = self._with_shingles(members)
        oversized = members.filter(F.col("size") > self._block_sets)
        if oversized.isEmpty():
            return self._compare(self._all_against_all(members))

        pivot_links = self._compare(self._against_pivot(oversized))
        assignments = self._all_against_all(
            members.filter(F.col("size") <= self._block_sets)
        )
        assignments = assignments.unionByName(
            self._around_core(oversized, pivot_links).select(*assignments.columns)
        )
        return pivot_links.unionByName(self._compare(assignments))

    def counted_links(self, members: DataFrame, sets: DataFrame) -> DataFrame:
        memberships = members.groupBy(*_SET_KEYS).agg(
            F.collect_set("neighbourhood").alias("homes")
        )
        members = members.join(
            memberships.join(sets.select(*_SET_KEYS, "copies"), _SET_KEYS), _SET_KEYS
        )
        earlier = F.filter("homes", lambda other_id: other_id < F.col("neighbourhood"))
        members = self._with_shingles(
            members.withColumn("earlier", earlier).drop("homes")
        )
        n_blocks = self._blocks(F.col("size"))
        assignments = _with_block_assignment(
            members, block=_hash_to_block(n_blocks), first=F.lit(0), last=n_blocks - 1
        )
        return materialize(counted_links(assignments, self._percent), self._work)

    def _with_shingles(self, members: DataFrame) -> DataFrame:
        n_fragments = F.ceil(F.max("n_shingles") / self._segment_shingles)
        neighbourhoods = members.groupBy("neighbourhood").agg(
            F.count("*").alias("size"),
            F.greatest(n_fragments, F.lit(_MIN_FRAGMENTS)).alias("fragments"),
            F.max(F.struct("typicality", "fingerprint"))["fingerprint"].alias("pivot"),
        )
        members = salted_join(
            members, neighbourhoods.filter("size > 1"), ["neighbourhood"]
        )
        # Texts with the same id that differ only in case or whitespace would fan out the join.
        members = members.join(self._shingles, _SET_KEYS).dropDuplicates(
            [*_SET_KEYS, "neighbourhood"]
        )
        return materialize(members, self._work)

    def _compare(self, assignments: DataFrame) -> DataFrame:
        return materialize(spanning_links(assignments, self._percent), self._work)

    def _all_against_all(self, members: DataFrame) -> DataFrame:
        return _with_block_assignment(
            members, block=F.lit(0), first=F.lit(0), last=F.lit(0)
        )

    def _against_pivot(self, members: DataFrame) -> DataFrame:
        is_pivot = F.col("fingerprint") == F.col("pivot")
        n_blocks = self._blocks(F.col("size"))
        return _with_block_assignment(
            members,
            block=F.when(is_pivot, _PIVOT_BLOCK).otherwise(_hash_to_block(n_blocks)),
            first=F.when(is_pivot, 0).otherwise(_PIVOT_BLOCK),
            last=F.when(is_pivot, n_blocks - 1).otherwise(_PIVOT_BLOCK),
        )

    def _around_core(self, members: DataFrame, pivot_links: DataFrame) -> DataFrame:
        """Assign blocks so that core members are compared only with non-core members.

        The core (the pivot and the members linked to it) occupies the lowest-numbered blocks.
        """
        core = pivot_links.selectExpr(
            "neighbourhood", "b AS doc_id", "true AS linked"
        ).distinct()
        in_core = F.col("linked").isNotNull() | (F.col("fingerprint") == F.col("pivot"))
        members = members.join(core, ["neighbourhood", "doc_id"], "left")
        members = materialize(members.withColumn("in_core", in_core), self._work)
        block_counts = members.groupBy("neighbourhood").agg(
            self._blocks(F.count_if("in_core")).alias("core_blocks"),
            self._blocks(F.count_if(~F.col("in_core"))).alias("other_blocks"),
        )
        core_blocks = F.col("core_blocks")
        other_blocks = F.col("other_blocks")
        return _with_block_assignment(
            salted_join(
                members, block_counts.filter(other_blocks > 0), ["neighbourhood"]
            ),
            block=F.when(F.col("in_core"), _hash_to_block(core_blocks)).otherwise(
                core_blocks + _hash_to_block(other_blocks)
            ),
            first=F.when(F.col("in_core"), core_blocks).otherwise(0),
            last=core_blocks + other_blocks - 1,
        )

    def _blocks(self, sets: Column) -> Column:
        return F.ceil(sets / self._block_sets)


def _hash_to_block(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("fingerprint"), n_blocks)


def _with_block_assignment(
    members: DataFrame, *, block: Column, first: Column, last: Column
) -> DataFrame:
    assignment = {"block": block, "first_partner": first, "last_partner": last}
    return members.withColumns(
        {name: column.cast("long") for name, column in assignment.items()}
    )
