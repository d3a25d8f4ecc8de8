"""Identify documents whose IDs may be null or duplicated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def select_id_and_text(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select `doc_id` as a bigint, `text` as a string, and any `extra_cols`."""
    return documents.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), *extra_cols
    )


def doc_key(documents: DataFrame) -> Column:
    """Build a non-null composite join key shared by rows with the same ID and text.

    Using both columns avoids join skew when many rows share only a text or only an ID.
    """
    doc_id = documents["doc_id"].cast("long")
    text = documents["text"].cast("string")
    text_hash = F.xxhash64(doc_id.isNull(), text.isNull(), text)
    return F.struct(F.coalesce(doc_id, F.lit(0)).alias("id"), text_hash.alias("hash"))
