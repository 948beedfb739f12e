"""Boilerplate removal using a suffix array over each host's pages.

The token streams of a host's pages are concatenated and their suffixes sorted, which groups the
pages that share an n-gram. N-grams shared by many distinct pages are treated as the host's template
and removed; the text between them is kept. Adverts and comments vary from page to page and cannot
be detected by repetition, so they are then filtered out using the markup.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    floor,
    greatest,
    least,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract,
    size,
    struct,
    when,
    xxhash64,
)

from quayside.llm.common.arrays import (
    window_coverage_mask,
    row_hashes,
    runs,
    segment_sums,
)
from quayside.llm.common.words import EncodedWords, split_batches_by_text_size
from quayside.llm.common.workspace import Workspace, stored
from quayside.llm.extraction.blocks import ARTICLE
from quayside.llm.extraction.streams import (
    PageTokenStream,
    compute_content_hashes,
    count_pages_per_ngram,
)

_MIN_PAGES_PER_SHARD = 32
# This many hosts, page hashes or n-gram hashes take at most a few tens of megabytes.
_MAX_BROADCAST_VALUES = 1_000_000
_NGRAM_COUNT_SCHEMA = "scope long, run long, pages long"
# N-grams are counted both per host and per section of a host.
_SCOPES = ("host", "section")


@dataclass(frozen=True)
class Repeats:
    """Template thresholds: an n-gram of length `tokens` on `share` of a host's distinct pages.

    Articles quote and copy each other, so inside an article the thresholds are `article_share` and
    twice `min_pages`. An article that is mostly repeated is treated as a copy and kept intact.

    Outside articles, `share` can also be met within a section: the host's pages with the same
    top-level directory, or with none. A directory may hold only a few versions of one story, so
    this also requires twice `min_pages`.
    """

    tokens: int = 8
    share: float = 0.5
    article_share: float = 0.9
    min_pages: int = 3


def extract_main_text(
    pages: DataFrame, config: Repeats = Repeats(), shard_bytes: int = 1 << 19
) -> DataFrame:
    """Return page_id, url, main text and n_repeated_tokens for each (page_id, url, html) row.

    Blocks are joined with a single space. Pages of a host with the same content are counted once,
    so copies and duplicate rows keep their text. Distinct pages are split into shards of about
    `shard_bytes` of HTML, and each shard's suffix array yields candidate n-grams. Candidates are
    then counted over all distinct pages, so the result does not depend on the sharding. Null html
    produces empty text. Pages whose url has no host share no template.
    """
    host = lower(regexp_extract("url", r"://([^/?#]*)", 1))
    top_dir = regexp_extract("url", r"://[^/?#]*(?:/([^/?#]*)/)?", 1)
    scoped_df = pages.select(
        col("page_id").cast("long"),
        "url",
        coalesce("html", lit("")).cast("binary").alias("text"),
        when(host != "", xxhash64(host)).alias("host"),
        when(host != "", xxhash64(host, top_dir)).alias("section"),
    )
    with Workspace(pages.sparkSession, "templates") as workspace:
        distinct_df = _deduplicate_pages(
            scoped_df.dropna(subset="host"), 2 * config.min_pages, workspace
        )
        total_bytes = F.sum(octet_length("text") + 100).alias("bytes")
        sizes_df = workspace.table(
            distinct_df.groupBy(*_SCOPES).agg(count("*").alias("total"), total_bytes)
        )
        thresholds_df = workspace.table(_compute_scope_thresholds(sizes_df, config))
        candidates_df = _find_candidate_ngrams(
            _shard_pages(distinct_df, sizes_df, shard_bytes),
            thresholds_df,
            config,
            workspace,
        )
        templates_df = stored(
            _detect_templates(
                distinct_df, candidates_df, thresholds_df, config, workspace
            )
        )
    return _join_ngram_lists(scoped_df, templates_df).mapInArrow(
        partial(_extract_batch_content, length=config.tokens),
        "page_id long, url string, text string, n_repeated_tokens long",
    )


def _deduplicate_pages(
    df: DataFrame, min_section_pages: int, workspace: Workspace
) -> DataFrame:
    """Deduplicate pages by section and content, keeping the one with the lowest markup hash.

    `host` is null if the content is already counted for the host in another section. `section` is
    null if it has fewer than `min_section_pages` distinct pages. Content is compared by hash, and
    duplicates are collapsed before the shuffle.
    """
    df = df.select(*_SCOPES, xxhash64("text").alias("markup"), "text")
    hashes_df = df.mapInArrow(
        _add_content_hashes, "host long, section long, markup long, content long"
    )
    variants_df = workspace.table(hashes_df.groupBy(hashes_df.columns).count())
    join_keys = ["markup", "section"]
    content_stats_df = variants_df.groupBy("host", "content").agg(
        F.min(struct(*join_keys)).alias("lowest"), F.sum("count").alias("copies")
    )
    duplicates_df = workspace.table(
        variants_df.join(
            workspace.table(content_stats_df.filter("copies > 1")), ["host", "content"]
        )
    )
    canonical_df = duplicates_df.groupBy("section", "content").agg(
        F.min("markup").alias("markup"),
        F.max(when(struct(*join_keys) == col("lowest"), col("host"))).alias("host"),
    )
    canonical_df = workspace.table(canonical_df.drop("content"))
    n_duplicates = duplicates_df.count()
    unique_df = df.join(
        _broadcast_if_small(duplicates_df.select(join_keys), n_duplicates),
        join_keys,
        "anti",
    )
    deduplicated_df = (
        df.drop("host")
        .join(_broadcast_if_small(canonical_df, n_duplicates), join_keys)
        .dropDuplicates(join_keys)
    )

    sections_df = variants_df.groupBy("section").agg(
        count_distinct("content").alias("contents")
    )
    large_sections_df = workspace.table(
        sections_df.filter(col("contents") >= min_section_pages)
    )
    pages = unique_df.unionByName(deduplicated_df).join(
        _broadcast_if_small(large_sections_df, large_sections_df.count()),
        "section",
        "left",
    )
    section = when(col("contents").isNotNull(), col("section")).alias("section")
    return pages.select("host", section, "text").dropna(how="all", subset=_SCOPES)


def _add_content_hashes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_text_size(batches):
        yield batch.drop_columns("text").append_column(
            "content", compute_content_hashes(batch["text"])
        )


def _compute_scope_thresholds(sizes_df: DataFrame, config: Repeats) -> DataFrame:
    """Return each scope's distinct page count (`total`) and minimum template pages (`fewest`)."""

    def aggregate_scope(scope: str, min_pages: int) -> DataFrame:
        by_scope = sizes_df.dropna(subset=scope).groupBy(col(scope).alias("scope"))
        return by_scope.agg(
            F.sum("total").alias("total"), lit(min_pages).alias("fewest")
        )

    return aggregate_scope("host", config.min_pages).union(
        aggregate_scope("section", 2 * config.min_pages)
    )


def _shard_pages(pages: DataFrame, sizes_df: DataFrame, shard_bytes: int) -> DataFrame:
    n_shards = least(
        ceil(col("bytes") / shard_bytes), floor(col("total") / _MIN_PAGES_PER_SHARD)
    )
    scope_key = xxhash64(*_SCOPES).alias("scopes")
    shard_counts_df = sizes_df.select(scope_key, n_shards.alias("shards")).filter(
        "shards > 1"
    )
    joined_df = pages.select("*", scope_key).join(
        _broadcast_if_small(shard_counts_df, shard_counts_df.count()), "scopes", "left"
    )
    shard = pmod(xxhash64("text"), coalesce("shards", lit(1))).alias("shard")
    return joined_df.select(*_SCOPES, shard, "text")


def _find_candidate_ngrams(
    sharded_df: DataFrame,
    thresholds_df: DataFrame,
    config: Repeats,
    workspace: Workspace,
) -> DataFrame:
    """Return candidate n-grams (`runs`) per scope, a superset of those meeting `config.share`.

    Each shard prunes n-grams below half the threshold. However the pages are sharded, an n-gram's
    pruned counts sum to less than half the threshold, so a template n-gram keeps the other half.
    """
    half_share = config.share / 2
    partial_counts_df = sharded_df.groupBy(*_SCOPES, "shard").applyInArrow(
        lambda shard: _find_frequent_ngrams(shard, config.tokens, half_share),
        _NGRAM_COUNT_SCHEMA,
    )
    candidates_df = _aggregate_ngram_counts(
        partial_counts_df, thresholds_df, workspace
    ).filter(col("pages") >= half_share * col("total"))
    candidates_df = workspace.table(candidates_df.filter("total >= fewest"))
    return workspace.table(
        candidates_df.groupBy("scope").agg(collect_list("run").alias("runs"))
    )


def _find_frequent_ngrams(shard: pa.Table, length: int, min_share: float) -> pa.Table:
    """Return per-scope page counts for the n-grams on at least `min_share` of the shard's pages."""
    stream = PageTokenStream(shard["text"])
    page_counts = count_pages_per_ngram(stream.tokens, stream.pages, length)
    is_frequent = (page_counts >= min_share * len(shard)) & stream.within_page(length)
    ngram_hashes, first_indices = np.unique(
        stream.run_hashes(length)[is_frequent], return_index=True
    )
    scopes = [shard[name][0].as_py() for name in _SCOPES if shard[name][0].is_valid]
    return pa.table(
        {
            "scope": np.repeat(scopes, len(ngram_hashes)),
            "run": np.tile(ngram_hashes, len(scopes)),
            "pages": np.tile(page_counts[is_frequent][first_indices], len(scopes)),
        }
    )


def _detect_templates(
    pages: DataFrame,
    candidates_df: DataFrame,
    thresholds_df: DataFrame,
    config: Repeats,
    workspace: Workspace,
) -> DataFrame:
    """Return each scope's template n-gram hashes as `runs` and `article_runs`.

    Each n-gram occurs on a minimum share of the pages, so the list size is bounded by the mean
    number of tokens per page divided by that share.
    """
    joined_df = _join_ngram_lists(pages, candidates_df).dropna(
        how="all", subset=["host_runs", "section_runs"]
    )
    counts_df = joined_df.mapInArrow(
        partial(_count_ngram_pages, length=config.tokens), _NGRAM_COUNT_SCHEMA
    )

    def meets_threshold(min_share: float, min_pages: Column) -> Column:
        return col("pages") >= greatest(min_share * col("total"), min_pages)

    article_ngram = when(
        meets_threshold(config.article_share, 2 * col("fewest")), col("run")
    )
    frequent_df = _aggregate_ngram_counts(counts_df, thresholds_df, workspace).filter(
        meets_threshold(config.share, col("fewest"))
    )
    aggregations = (
        collect_list("run").alias("runs"),
        collect_list(article_ngram).alias("article_runs"),
    )
    return workspace.table(frequent_df).groupBy("scope").agg(*aggregations)


def _count_ngram_pages(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Count the pages containing each candidate n-gram, per batch and scope."""
    for batch in split_batches_by_text_size(batches):
        stream = PageTokenStream(batch["text"])
        page_ngram_keys = np.sort(row_hashes(stream.pages, stream.run_hashes(length)))
        for scope in _SCOPES:
            page_indices, candidates = _flatten_lists(batch[f"{scope}_runs"])
            candidate_keys = row_hashes(page_indices, candidates)
            is_match = (
                page_ngram_keys.take(
                    np.searchsorted(page_ngram_keys, candidate_keys), mode="clip"
                )
                == candidate_keys
            )
            matches = pa.table(
                {
                    "scope": batch[scope].take(page_indices[is_match]),
                    "run": candidates[is_match],
                }
            )
            by_ngram = matches.group_by(["scope", "run"], use_threads=False)
            counts = by_ngram.aggregate([([], "count_all")])
            yield from counts.rename_columns(["scope", "run", "pages"]).to_batches()


def _aggregate_ngram_counts(
    counts_df: DataFrame, thresholds_df: DataFrame, workspace: Workspace
) -> DataFrame:
    # Materialise first so that adaptive query execution can split a skewed host in the join.
    ngram_counts_df = workspace.table(
        counts_df.groupBy("scope", "run").agg(F.sum("pages").alias("pages"))
    )
    return ngram_counts_df.join(thresholds_df, "scope")


def _join_ngram_lists(pages: DataFrame, ngram_lists_df: DataFrame) -> DataFrame:
    """Left-join each page to all of its host's n-gram lists and to its section's `runs`."""
    n_ngrams = ngram_lists_df.agg(F.sum(size("runs"))).first()[0] or 0
    host_ngrams_df = ngram_lists_df.withColumnsRenamed(
        {"scope": "host", "runs": "host_runs"}
    )
    section_ngrams_df = ngram_lists_df.selectExpr(
        "scope AS section", "runs AS section_runs"
    )
    pages = pages.join(_broadcast_if_small(host_ngrams_df, n_ngrams), "host", "left")
    return pages.join(
        _broadcast_if_small(section_ngrams_df, n_ngrams), "section", "left"
    )


def _broadcast_if_small(df: DataFrame, n_values: int) -> DataFrame:
    return broadcast(df) if n_values <= _MAX_BROADCAST_VALUES else df


def _flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and value of every list element."""
    row_indices = np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()
    )
    return row_indices, lists.flatten().to_numpy()


def _extract_batch_content(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_text_size(batches):
        stream = PageTokenStream(batch["text"])
        word_counts = stream.page_words
        templates = [
            batch[name] for name in ("host_runs", "section_runs", "article_runs")
        ]
        host_mask, section_mask, article_repeat_mask = _iter_template_masks(
            stream, templates, length
        )
        in_article = np.repeat(stream.roles == ARTICLE, stream.words.counts)
        is_copy = 2 * segment_sums(
            article_repeat_mask & in_article, word_counts
        ) > segment_sums(in_article, word_counts)
        removal_mask = np.where(
            in_article,
            article_repeat_mask & ~np.repeat(is_copy, word_counts),
            host_mask | section_mask,
        )
        removal_mask = _trim_boundary_matches(removal_mask, stream.words, length)
        yield (
            batch.select(["page_id", "url"])
            .append_column("text", pa.array(stream.contents(removal_mask), pa.string()))
            .append_column(
                "n_repeated_tokens", pa.array(segment_sums(removal_mask, word_counts))
            )
        )


def _iter_template_masks(
    stream: PageTokenStream, templates: list[pa.ListArray], length: int
) -> Iterator[np.ndarray]:
    """Yield one mask per template, marking the words covered by their page's template n-grams."""
    page_ngram_keys = row_hashes(stream.pages, stream.run_hashes(length))
    for template in templates:
        template_keys = pa.array(row_hashes(*_flatten_lists(template)))
        yield window_coverage_mask(
            np.asarray(pc.is_in(page_ngram_keys, template_keys)), length
        )[stream.word_places]


def _trim_boundary_matches(
    removal_mask: np.ndarray, words: EncodedWords, length: int
) -> np.ndarray:
    """Unmask short spans where a match extends into blocks that happen to share a prefix."""
    block_indices = words.owners()
    span_starts, span_lengths = runs(2 * block_indices + removal_mask)
    return removal_mask & np.repeat(
        span_lengths >= np.minimum(length, words.counts[block_indices[span_starts]]),
        span_lengths,
    )
