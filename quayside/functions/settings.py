"""Predicates for interpreting manually edited control table values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from quayside.functions.columns import quoted


def is_active() -> Column:
    """Match rows whose is_active is exactly 'Y'. Use on stored rows, before applying defaults."""
    return expr("is_active = 'Y'")


def is_set(name: str) -> Column:
    """Check that a column is not null, empty or the string 'null' (case-insensitive)."""
    return expr(f"coalesce(lower({quoted(name)}) NOT IN ('', 'null'), false)")
