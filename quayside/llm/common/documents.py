"""Helpers for keying and sampling documents and joining results back to the source rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

# This composite key distinguishes documents with null or duplicate ids, and avoids skew by
# spreading duplicate texts across partitions.
DOC_KEY_COLUMNS = ["id_hash", "text_hash"]
DOC_KEY_SCHEMA = "id_hash long, text_hash long"


def select_keyed_text(docs: DataFrame) -> DataFrame:
    """Select doc_id, DOC_KEY_COLUMNS and text, replacing null text with an empty string."""
    return docs.select(
        _doc_id().alias("doc_id"), *_doc_key_exprs(), _text().alias("text")
    )


def pack_documents(docs: DataFrame) -> DataFrame:
    """Add DOC_KEY_COLUMNS and nest the input columns in a `row` struct to avoid name collisions."""
    return docs.select(*_doc_key_exprs(), struct("*").alias("row"))


def unpack_documents(df: DataFrame) -> DataFrame:
    """Restore the original columns nested by `pack_documents`."""
    return df.select("row.*")


def uniform(*columns: Column | str, seed: int) -> Column:
    """Hash the columns to a uniform value in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 11) / float(1 << 53)


def sample_by_hash(
    df: DataFrame, key_columns: Sequence[str], limit: int, seed: int = 0
) -> DataFrame:
    """Sample up to `limit` rows by hashing `key_columns`. Smaller inputs are returned in full."""
    sample_key = uniform(*key_columns, seed=seed)
    oversample_size = 1.1 * limit + 100
    return (
        df.filter(sample_key < oversample_size / max(df.count(), 1))
        .orderBy(sample_key)
        .limit(limit)
    )


def _doc_id() -> Column:
    return col("doc_id").cast("long")


def _text() -> Column:
    return coalesce(col("text"), lit(""))


def _doc_key_exprs() -> list[Column]:
    return [xxhash64(_doc_id()).alias("id_hash"), xxhash64(_text()).alias("text_hash")]
