"""Removes boilerplate lines that appear on many sites, such as cookie notices and share buttons.

Lines are identified by distinct site count rather than raw frequency, since a single site can
repeat its own text any number of times. HyperLogLog sketches estimate the count for every line in
one aggregation, and only lines with an estimate near the threshold are counted exactly.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.llm.common.documents import doc_key, select_id_and_text
from playtally.llm.common.staging import materialize, temp_workspace
from playtally.operators.skew import salted_join

# Estimates within this many standard errors of the threshold are verified with an exact count.
_MARGIN_STANDARD_ERRORS = 6
_TRIM_CHARS = " \t\x0b\x0c\r"


def remove_boilerplate(
    documents: DataFrame,
    *,
    site: str = "source",
    min_sites: int = 10,
    sketch_bits: int = 10,
    most_listed: int = 50_000,
) -> DataFrame:
    """Remove from `text` every line that occurs on at least `min_sites` distinct values of `site`.

    Text is split on line feeds, and lines are compared by 64-bit hash after trimming whitespace.
    Returns a row per input row: `doc_id`, `site`, `n_lines`, `n_removed` and the remaining `text`.
    Each sketch has 2**`sketch_bits` registers; smaller sketches require more exact counts.

    If there are at most `most_listed` boilerplate lines, their hashes are sent to every task to
    avoid shuffling the text. Otherwise, documents are joined with the line numbers to remove.
    Both strategies produce the same result.

    Blank lines are always kept. Null text stays null and has zero lines, empty text has one, and
    long text is never truncated. All null sites count as one site. IDs may be null or duplicated,
    and duplicate rows do not increase the site count. Empty input produces empty output.
    """
    docs = select_id_and_text(documents, F.col(site).alias("site"))
    docs = docs.withColumn("doc_key", doc_key(docs))
    with temp_workspace(documents.sparkSession) as work_dir:
        lines = materialize(_hash_lines(docs), work_dir)
        boilerplate = materialize(
            find_cross_site_lines(lines, min_sites, sketch_bits), work_dir
        )
        if boilerplate.count() <= most_listed:
            cleaned = _remove_lines_by_lookup(
                docs, [row.line for row in boilerplate.collect()]
            )
        else:
            cleaned = _remove_lines_by_join(
                docs, salted_join(lines.drop("site"), boilerplate, ["line"])
            )

    n_lines, n_kept = (
        F.coalesce(F.array_size(name), F.lit(0)) for name in ("lines", "kept")
    )
    return cleaned.select(
        "doc_id",
        "site",
        n_lines.cast("long").alias("n_lines"),
        (n_lines - n_kept).cast("long").alias("n_removed"),
        F.array_join("kept", "\n").alias("text"),
    )


def find_cross_site_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Find lines that occur on at least `min_sites` distinct values of `site`.

    Returns `line`, its site count `sites`, and an `exact` flag that is false for estimates.
    Sketches are built map-side and merged after the shuffle, so even a line that appears on
    every page costs only one small sketch per task.
    """
    margin = _MARGIN_STANDARD_ERRORS * 1.04 / math.sqrt(2**sketch_bits)
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits))
    candidates = materialize(
        lines.groupBy("line")
        .agg(estimate.alias("sites"))
        .filter(F.col("sites") >= math.floor(min_sites * (1 - margin)))
    )
    is_near_threshold = F.col("sites") <= math.ceil(min_sites * (1 + margin))
    exact_counts = (
        salted_join(
            lines, candidates.filter(is_near_threshold).select("line"), ["line"]
        )
        .groupBy("line")
        .agg(F.count_distinct("site").alias("sites"))
        .filter(F.col("sites") >= min_sites)
    )
    approx_counts = candidates.filter(~is_near_threshold).withColumn(
        "exact", F.lit(False)
    )
    return approx_counts.unionByName(exact_counts.withColumn("exact", F.lit(True)))


def _split_lines() -> Column:
    return F.split("text", "\n")


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(_TRIM_CHARS))


def _hash_lines(docs: DataFrame) -> DataFrame:
    trimmed_line = _trim_line(F.col("line"))
    return (
        docs.select(
            "doc_key", "site", F.posexplode(_split_lines()).alias("number", "line")
        )
        .filter(trimmed_line != "")
        .withColumns({"line": F.xxhash64(trimmed_line), "site": F.xxhash64("site")})
    )


def _remove_lines_by_lookup(docs: DataFrame, hashes: list[int]) -> DataFrame:
    kept_lines = F.filter(
        "lines", lambda line: ~F.xxhash64(_trim_line(line)).isin(hashes)
    )
    return docs.withColumn("lines", _split_lines()).withColumn("kept", kept_lines)


def _remove_lines_by_join(docs: DataFrame, lines_to_remove: DataFrame) -> DataFrame:
    indices_to_remove = materialize(
        lines_to_remove.groupBy("doc_key").agg(F.collect_set("number").alias("numbers"))
    )
    kept_indices_sql = (
        "array_except(sequence(0, array_size(lines) - 1), coalesce(numbers, array()))"
    )
    return (
        docs.join(indices_to_remove, "doc_key", "left")
        .withColumn("lines", _split_lines())
        .withColumn(
            "kept", F.expr(f"transform({kept_indices_sql}, number -> lines[number])")
        )
    )
