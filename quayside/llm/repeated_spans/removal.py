"""Find and remove repeated spans in a corpus."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    octet_length,
    size,
    sort_array,
    when,
)

from quayside.llm.common.documents import (
    DOC_KEY_COLUMNS,
    select_keyed_text,
    unpack_documents,
    pack_documents,
)
from quayside.llm.common.workspace import Workspace, stored
from quayside.llm.repeated_spans.doubling import (
    run_prefix_doubling,
    compute_initial_ranks,
)
from quayside.llm.repeated_spans.edges import find_exact_spans
from quayside.llm.repeated_spans.passages import find_passage_spans
from quayside.llm.repeated_spans.phrases import PhraseParams, split_into_phrases


def find_repeats(
    docs: DataFrame, min_length: int = 400, min_words: int | None = None
) -> DataFrame:
    """Return each row's doc_id, n_bytes, removed `spans` (start, stop) and retained bytes (`kept`).

    A byte of the UTF-8 text is removed if it lies in a substring of `min_length` bytes that also
    occurs at another position, in the same document or another. Every occurrence is removed, so
    duplicate texts and duplicate rows lose all their content. Null and empty texts have no bytes,
    and texts shorter than `min_length` are unchanged.

    If `min_words` is set, an extra `passages` column holds the byte ranges (start, stop) covered by
    repeated sequences of that many words. It does not affect `spans` or `kept`.
    """
    content = col("text").cast("binary")
    df = _with_spans(select_keyed_text(docs), docs, min_length)
    if min_words:
        df = _with_passages(df, docs, min_words)
    return df.select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        "spans",
        arrow_udf(_remove_spans_as_bytes, "binary")(content, "spans").alias("kept"),
        *(["passages"] if min_words else []),
    )


def remove_repeats(
    docs: DataFrame, min_length: int = 400, min_words: int | None = None
) -> DataFrame:
    """Remove the spans reported by `find_repeats` from each row's text.

    A character is removed entirely if any of its bytes is. Rows that lose all of their text are
    dropped; rows that were already null or empty are unchanged. If `min_words` is set, repeated
    sequences of that many words are also removed, regardless of byte length or whitespace.
    """
    text = col("row.text")
    has_no_spans = size("spans") == 0
    affected_content = when(~has_no_spans, text.cast("binary"))
    df = _with_spans(pack_documents(docs), docs, min_length)
    if min_words:
        df = _with_passages(df, docs, min_words)
        df = df.withColumn("spans", sort_array(concat("spans", "passages")))
    # Mark the UDF nondeterministic so Spark doesn't run it for both the filter and the projection.
    remove_spans_udf = arrow_udf(_remove_spans_as_text, "string").asNondeterministic()
    df = df.withColumn("kept", remove_spans_udf(affected_content, "spans"))
    new_text = when(has_no_spans, text).otherwise(col("kept"))
    retained = df.filter(has_no_spans | (col("kept") != ""))
    return unpack_documents(
        retained.select(col("row").withField("text", new_text).alias("row"))
    )


def _with_spans(df: DataFrame, docs: DataFrame, min_length: int) -> DataFrame:
    params = PhraseParams(min_length)
    corpus = select_keyed_text(docs).select(*DOC_KEY_COLUMNS, "text")
    with Workspace(docs.sparkSession, "repeats") as workspace:
        phrases = workspace.table(split_into_phrases(corpus, params))
        suffixes = compute_initial_ranks(phrases, workspace)
        workspace.drop(phrases)
        confirmed_spans = run_prefix_doubling(suffixes, min_length, workspace)
        spans = stored(
            find_exact_spans(corpus, suffixes, confirmed_spans, params, workspace)
        )
    return df.join(spans, DOC_KEY_COLUMNS, "left").withColumn(
        "spans", coalesce("spans", array())
    )


def _with_passages(df: DataFrame, docs: DataFrame, min_words: int) -> DataFrame:
    with Workspace(docs.sparkSession, "passages") as workspace:
        passages = stored(
            find_passage_spans(
                select_keyed_text(docs).select(*DOC_KEY_COLUMNS, "text"),
                min_words,
                workspace,
            )
        )
    df = df.join(passages, DOC_KEY_COLUMNS, "left")
    return df.withColumn("passages", coalesce("passages", array()))


def _iter_retained_segments(
    contents: pa.Array, spans: pa.Array
) -> Iterator[list[bytes]]:
    for content, removed_spans in zip(contents, spans.to_pylist()):
        text = content.as_py() or b""
        boundaries = [
            0,
            *(span[field] for span in removed_spans for field in ("start", "stop")),
            len(text),
        ]
        # Take the running maximum because spans may overlap.
        boundaries = list(accumulate(boundaries, max))
        yield [
            text[start:stop] for start, stop in zip(boundaries[::2], boundaries[1::2])
        ]


def _remove_spans_as_bytes(contents: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array(
        [b"".join(segments) for segments in _iter_retained_segments(contents, spans)],
        pa.binary(),
    )


def _remove_spans_as_text(contents: pa.Array, spans: pa.Array) -> pa.Array:
    retained = _iter_retained_segments(contents, spans)
    return pa.array(
        [
            "".join(segment.decode(errors="ignore") for segment in segments)
            for segments in retained
        ],
        "string",
    )
