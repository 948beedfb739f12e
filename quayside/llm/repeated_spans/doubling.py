"""Prefix doubling with discarding.

Equal prefixes are only counted and joined, never collected into a list, so any number of documents
can share a passage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    lead,
    lit,
    monotonically_increasing_id,
    when,
)

from quayside.frames import union_all
from quayside.llm.common.documents import DOC_KEY_COLUMNS
from quayside.llm.common.workspace import Workspace, coalesce_by_row_count

# Up to this many suffixes, the rank table takes a few megabytes at most.
_MAX_BROADCAST_SUFFIXES = 100_000


def compute_initial_ranks(phrases: DataFrame, workspace: Workspace) -> DataFrame:
    """Rank suffixes by their first phrase, discard unique ones and pair the rest at offset 1.

    `uses` is the phrase's occurrence count. Suffixes of duplicate rows are deduplicated, and
    `copies` records how many rows each one represents.
    """
    n_phrases = phrases.count()
    ranked = _rerank(
        phrases.withColumn("copies", lit(1)), ["name"], n_phrases, workspace
    )
    grouped = ranked.repartition(*DOC_KEY_COLUMNS).groupBy(
        ranked.drop("copies").columns
    )
    deduplicated = grouped.agg(F.sum("copies").alias("copies"))
    return workspace.table(
        coalesce_by_row_count(_pair_suffixes(deduplicated, 1), n_phrases // 4)
    )


def run_prefix_doubling(
    suffixes: DataFrame, length: int, workspace: Workspace
) -> DataFrame:
    """Return the merged spans (start, stop) of all repeated prefixes of at least `length` bytes."""
    meets_min_length = col("stop") - col("start") >= length
    span_dfs, offset = [], 1
    while True:
        span_dfs.append(
            suffixes.filter(meets_min_length).select(*DOC_KEY_COLUMNS, "start", "stop")
        )
        active = suffixes.filter(~meets_min_length & col("tail").isNotNull())
        if not (n_active := active.count()):
            return _merge_spans(union_all(span_dfs))
        pair_columns = [
            col("tail_stop").alias("stop"),
            col("rank").alias("head"),
            "tail",
        ]
        pairs = active.select(
            *DOC_KEY_COLUMNS, "number", "copies", "start", *pair_columns
        )
        offset *= 2
        ranked = _rerank(pairs, ["head", "tail"], n_active, workspace).drop("uses")
        suffixes = workspace.table(
            coalesce_by_row_count(_pair_suffixes(ranked, offset), n_active)
        )


def _rerank(
    suffixes: DataFrame, keys: list[str], n_suffixes: int, workspace: Workspace
) -> DataFrame:
    """Replace the `keys` columns with their rank in sorted order, dropping unique suffixes."""
    duplicate_keys = (
        suffixes.groupBy(keys)
        .agg(F.sum("copies").alias("uses"))
        .filter(col("uses") > 1)
    )
    sorted_keys = coalesce_by_row_count(duplicate_keys.orderBy(keys), n_suffixes // 4)
    # Materialize to keep the ranks stable and let adaptive execution split a skewed rank.
    ranks = workspace.table(
        sorted_keys.withColumn("rank", monotonically_increasing_id())
    )
    if n_suffixes <= _MAX_BROADCAST_SUFFIXES:
        ranks = broadcast(ranks)
    return suffixes.join(ranks, keys).drop(*keys)


def _pair_suffixes(suffixes: DataFrame, offset: int) -> DataFrame:
    """Add the rank (`tail`) and stop (`tail_stop`) of the suffix `offset` phrases ahead.

    `tail` is null if that suffix, or any in between, has been discarded.
    """
    doc_window = Window.partitionBy(*DOC_KEY_COLUMNS).orderBy("number")
    number, rank, stop = (
        lead(name, offset).over(doc_window) for name in ("number", "rank", "stop")
    )
    tail = when(number == col("number") + offset, rank)
    return suffixes.withColumns({"tail": tail, "tail_stop": stop})


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    doc_window = Window.partitionBy(*DOC_KEY_COLUMNS).orderBy("start")
    prev_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("after_gap", col("start") > prev_max_stop)
        .withColumn("island", count_if("after_gap").over(doc_window))
        .groupBy(*DOC_KEY_COLUMNS, "island")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .drop("island")
    )
