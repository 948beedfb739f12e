"""Near-duplicate detection for embeddings using a robust-pruned nearest-neighbour graph."""

from quayside.llm.embeddings.dedup import IndexSettings, embedding_duplicates

__all__ = ["IndexSettings", "embedding_duplicates"]
