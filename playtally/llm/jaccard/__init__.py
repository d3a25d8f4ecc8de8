"""Exact Jaccard similarity self-join on document word n-grams, using vertical partitioning."""

from playtally.llm.jaccard.join import drop_near_duplicates, similar_documents

__all__ = ["drop_near_duplicates", "similar_documents"]
