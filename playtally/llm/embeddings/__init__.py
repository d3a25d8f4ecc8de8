"""Near-duplicate detection for embeddings using learned binary codes."""

from playtally.llm.embeddings.dedup import near_duplicate_vectors

__all__ = ["near_duplicate_vectors"]
