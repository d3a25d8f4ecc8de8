"""Finding benchmark items in training text, even where some of their words were replaced.

A spaced seed hashes the tokens under the ones of a mask and ignores those under its zeros (Ma,
Tromp and Li, "PatternHunter", Bioinformatics 2002). Seeds of the benchmark are joined with the
seeds at every position of every document, and the tokens around each hit are then compared. An
item too short for every mask has one contiguous seed, of its own length.

The documents are searched in one scan and never shuffled. The benchmark's seeds are counted, and
broadcast if they are few enough. Otherwise a Bloom filter of bounded size stands in for them, and
only the tokens around the positions that pass it are shuffled to meet the seeds.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.llm.common.documents import doc_key, select_id_and_text
from playtally.llm.common.staging import materialize, temp_workspace
from playtally.operators.skew import grid_join

log = logging.getLogger(__name__)

_TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# A row of the Bloom filter has this many cells of 64 bits. A seed sets four bits of one cell.
_CELLS_PER_ROW = 16


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class MatchConfig:
    """Two texts overlap where `window` aligned tokens agree but for `substitutions` of them.

    The `masks` must leave no such overlap without a seed hit, which is checked here.
    `broadcast_rows` bounds the broadcast, at about 200 bytes a row, and never changes the result.
    A row is one seed, or a part of the Bloom filter that is selective for up to about 100 seeds.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("101110111", "1101111001", "1110010111")
    broadcast_rows: int = 500_000

    def __post_init__(self) -> None:
        if self.broadcast_rows < 1:
            raise ValueError("a broadcast has at least one row")
        placements = [
            {shift + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        if any(mask[0] != "1" or mask[-1] != "1" for mask in self.masks):
            raise ValueError("a mask begins and ends with a 1")
        for replaced in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(replaced) for placement in placements):
                raise ValueError(
                    f"the masks miss substitutions at the positions {replaced}"
                )

    @property
    def shortest_mask(self) -> int:
        """The fewest tokens in which a seed fits."""
        return min(map(len, self.masks))

    @property
    def lead(self) -> int:
        """How many tokens before a seed a window around it can start."""
        return self.window - self.shortest_mask


def find_benchmark_overlaps(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Where documents (`doc_id`, `text`) overlap items of `benchmark` (`item_id`, `text`).

    Tokens are runs of letters and digits in lower case, so punctuation and spacing do not
    matter. Returns per document and item `doc_key`, `doc_id`, `item_id`, the tokens from
    `first_token` up to `end_token` that its verified seeds span, and `best_match`, the most
    tokens that agree in a window. Items that read alike around a hit are all named.

    An item too short for a window must occur whole, even if it is a single token. Only a text
    without tokens matches nothing, and a warning says how many such items there are. Texts of any
    length are read whole.
    """
    rows = select_id_and_text(documents)
    benchmark = benchmark.select("item_id", F.col("text").cast("string"))
    masks = (*matching.masks, *_build_short_item_masks(benchmark, matching))
    probes = _extract_seeds(rows.withColumn("doc_key", doc_key(rows)), matching, masks)
    with temp_workspace(documents.sparkSession) as work:
        contexts = materialize(
            _extract_benchmark_seeds(benchmark, matching, masks), work
        )
        seeds = materialize(contexts.drop("item_id").distinct(), work)
        n_seeds = seeds.count()
        if n_seeds <= matching.broadcast_rows:
            hits = _with_seed_context(probes.join(F.broadcast(seeds), "seed"), matching)
        else:
            filter_rows = min(
                math.ceil(n_seeds / _CELLS_PER_ROW), matching.broadcast_rows
            )
            likely = _with_seed_context(
                apply_bloom_filter(probes, seeds, filter_rows), matching
            )
            likely = materialize(
                likely.select("doc_key", "doc_id", "position", "seed", "found"), work
            )
            hits = grid_join(likely, seeds, ["seed"])
        hits, holders = _verify_hits(hits, matching), contexts.select(
            "context", "item_id"
        )
        if holders.count() <= matching.broadcast_rows:
            return materialize(
                _aggregate_spans(hits.join(F.broadcast(holders), "context"))
            )
        return materialize(
            _aggregate_spans(grid_join(materialize(hits, work), holders, ["context"]))
        )


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Per input row `doc_id`, `contaminated`, and the sorted `item_ids` that its text overlaps.

    See `benchmark_overlaps`. Ids may be null or repeated: each row is judged by its own text. An
    item without an id contaminates, but is not listed. An empty benchmark flags nothing.
    """
    items = (
        find_benchmark_overlaps(documents, benchmark, matching)
        .groupBy("doc_key")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    rows = select_id_and_text(documents)
    return (
        rows.select("doc_id", doc_key(rows).alias("doc_key"))
        .join(items, "doc_key", "left")
        .select(
            "doc_id",
            F.isnotnull("item_ids").alias("contaminated"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
        )
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """The rows, with all their columns, that `flag_contaminated` does not flag."""
    found = find_benchmark_overlaps(documents, benchmark, matching).select("doc_key")
    return documents.join(found, doc_key(documents) == found["doc_key"], "left_anti")


def apply_bloom_filter(
    probes: DataFrame, seeds: DataFrame, filter_rows: int
) -> DataFrame:
    """All `probes` whose 64-bit hash `seed` is among the `seeds`, and by chance a few others.

    What is broadcast is a blocked Bloom filter of at most `filter_rows` rows.
    """
    places = [f"int(shiftright(seed, {shift}) & 63)" for shift in (0, 6, 12, 18)]
    bits = F.expr(" | ".join(f"shiftleft(1L, {place})" for place in places))
    cell = F.pmod(F.shiftright("seed", 24), F.lit(_CELLS_PER_ROW)).cast("int")
    row = F.pmod(F.shiftright("seed", 32), F.lit(filter_rows)).alias("filter_row")
    cells = [
        F.bit_or(F.when(cell == n, bits).otherwise(0)) for n in range(_CELLS_PER_ROW)
    ]
    bloom = seeds.groupBy(row).agg(F.array(*cells).alias("cells"))
    return (
        probes.select("*", row)
        .join(F.broadcast(bloom), "filter_row")
        .filter(F.get("cells", cell).bitwiseAND(bits) == bits)
        .select(*probes.columns)
    )


def _tokenize() -> Column:
    return F.regexp_extract_all(F.lower("text"), F.lit(_TOKEN_PATTERN), 0)


def _build_short_item_masks(benchmark: DataFrame, matching: MatchConfig) -> list[str]:
    """A mask without gaps for each length of item in which no other mask fits."""
    length = F.coalesce(F.array_size(_tokenize()), F.lit(0)).alias("length")
    short = benchmark.select(length).filter(F.col("length") < matching.shortest_mask)
    items = dict(short.groupBy("length").count().collect())
    if unsearchable := items.pop(0, 0):
        log.warning(
            "%d benchmark items have no tokens and cannot be searched for", unsearchable
        )
    return ["1" * size for size in sorted(items)]


def _extract_seeds(
    texts: DataFrame, matching: MatchConfig, masks: tuple[str, ...]
) -> DataFrame:
    """A row per `position` and `mask`. Generated code passes `tokens` on without copying it.

    `tokens` begins with nulls, which agree with nothing, so that every seed has a full lead.
    """
    hashes = F.transform(_tokenize(), lambda token: F.xxhash64(token))
    tokens = F.concat(F.array_repeat(F.lit(None).cast("long"), matching.lead), hashes)
    last = F.greatest(
        F.array_size("tokens") - (matching.lead + min(map(len, masks))), F.lit(0)
    )
    start = F.col("position") + matching.lead
    seeds = [
        F.xxhash64(
            F.lit(number),
            *(F.get("tokens", F.col("start") + at) for at in _mask_offsets(mask)),
        )
        for number, mask in enumerate(masks)
    ]
    return (
        texts.withColumn("tokens", tokens)
        .withColumn("position", F.explode(F.sequence(F.lit(0), last)))
        .withColumn("start", start)
        .select("*", F.posexplode(F.array(*seeds)).alias("mask", "seed"))
    )


def _seed_context(matching: MatchConfig) -> Column:
    """All tokens that a window around the row's seed can hold."""
    return F.slice("tokens", F.col("position") + 1, matching.lead + matching.window)


def _extract_benchmark_seeds(
    benchmark: DataFrame, matching: MatchConfig, masks: tuple[str, ...]
) -> DataFrame:
    """Each item's seeds with the tokens `around` them. Those that read alike share a `context`."""
    length = F.array_size("tokens") - matching.lead
    return (
        _extract_seeds(benchmark, matching, masks)
        .withColumn("span", F.get(F.lit([len(mask) for mask in masks]), "mask"))
        .filter(F.col("position") + F.col("span") <= length)
        .filter((F.col("span") >= matching.shortest_mask) | (F.col("span") == length))
        .select(
            "item_id",
            "seed",
            "span",
            _seed_context(matching).alias("around"),
            F.least(length, F.lit(matching.window - matching.substitutions)).alias(
                "needed"
            ),
        )
        # A hash skips nulls, so it takes the size to tell how many of them lead.
        .withColumn(
            "context", F.xxhash64("seed", "around", F.array_size("around"), "needed")
        )
        .distinct()
    )


def _with_seed_context(probes: DataFrame, matching: MatchConfig) -> DataFrame:
    # The explode keeps later comparisons out of the join, which thus stays small compiled code.
    return probes.withColumn("found", F.explode(F.array(_seed_context(matching))))


def _verify_hits(hits: DataFrame, matching: MatchConfig) -> DataFrame:
    """The seed hits that lie in a window with enough agreeing tokens."""
    agree = F.zip_with("found", "around", lambda ours, theirs: ours == theirs)
    matches = [
        F.array_size(
            F.filter(F.slice(agree, start + 1, matching.window), lambda same: same)
        )
        for start in range(matching.lead + 1)
    ]
    return (
        hits.withColumn("best_match", F.array_max(F.array(*matches)))
        .filter("best_match >= needed")
        .withColumns(
            {"first_token": F.col("position"), "end_token": F.expr("position + span")}
        )
        .select(
            "doc_key", "doc_id", "context", "first_token", "end_token", "best_match"
        )
    )


def _aggregate_spans(hits: DataFrame) -> DataFrame:
    return hits.groupBy("doc_key", "doc_id", "item_id").agg(
        F.min("first_token").alias("first_token"),
        F.max("end_token").alias("end_token"),
        F.max("best_match").alias("best_match"),
    )
