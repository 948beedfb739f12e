"""Paginated REST API source. Responses are fetched on the executors or replayed from a log."""

from __future__ import annotations

import sys
import time
import warnings
from collections.abc import Callable, Iterator, Mapping
from functools import cache
from hashlib import sha256
from urllib.error import HTTPError
from urllib.request import Request, urlopen

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count_distinct,
    count_if,
    lit,
    min_by,
    sha2,
    translate,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from quayside.errors import LoadError
from quayside.frames import as_schema
from quayside.functions.columns import FILE_COL, POSITION_COL
from quayside.scratch import materialise, new_scratch_dir
from quayside.sources.files import SourceFolder
from quayside.sources.json import (
    infer_schema,
    is_single_json_object,
    extract_json_array,
    parse_page_records,
)

# Takes a URL and headers; returns the response body, or None if the page does not exist.
Fetch = Callable[[str, Mapping[str, str]], str | None]

_MAX_ATTEMPTS = 5
_TIMEOUT_SECONDS = 60
_MAX_PAGE_SENTINEL = 2**31 - 1

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def http_get(url: str, headers: Mapping[str, str]) -> str | None:
    """GET a page, retrying transient errors with exponential backoff. Return None on a 404."""
    request = Request(url)
    for name, value in headers.items():
        # Credentials must not follow a redirect to another host.
        request.add_unredirected_header(name, value)
    for attempt in range(1, _MAX_ATTEMPTS + 1):
        try:
            with urlopen(request, timeout=_TIMEOUT_SECONDS) as response:
                return response.read().decode("utf-8", "replace")
        except OSError as error:
            status = error.code if isinstance(error, HTTPError) else None
            if status == 404:
                break
            if attempt == _MAX_ATTEMPTS or not (
                status is None or status == 429 or status >= 500
            ):
                raise
            time.sleep(2**attempt)
    return None


def fetch_responses(
    spark: SparkSession,
    url: str,
    *,
    token: str | None = None,
    records_field: str = "data",
    connections: int = 1,
    fetch: Fetch = http_get,
) -> DataFrame:
    """Fetch `url?page=1`, `2` and so on, and return the responses for `parse_api_records`.

    The page count is unknown, so pages are fetched in batches that double in size, with at most
    `connections` concurrent requests, until a page is missing or invalid. Each batch is written to
    shared storage, so downstream actions and executor loss do not trigger repeat requests.

    Some APIs return an empty array for every page past the last. They are detected by probing a
    very high page number, which they do not report as missing. For these APIs only, a batch with no
    records ends pagination, with a warning, because the end is indistinguishable from a gap.
    """
    headers = {"Accept": "application/json"}
    if token:
        headers["Authorization"] = f"Bearer {token}"
    page_url = f"{url}{'&' if '?' in url else '?'}page="

    def fetch_pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for page_number in batch["id"]:
                body = fetch(f"{page_url}{page_number}", headers)
                yield pd.DataFrame({"page": [page_number], "body": [body]})

    def probe_sentinel_page(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _ in batches:
            try:
                is_missing = fetch(f"{page_url}{_MAX_PAGE_SENTINEL}", headers) is None
            except HTTPError:
                is_missing = False
            yield pd.DataFrame({"missing": [is_missing]})

    @cache
    def reports_missing_pages() -> bool:
        return (
            spark.range(1, numPartitions=1)
            .mapInPandas(probe_sentinel_page, "missing BOOLEAN")
            .first()[0]
        )

    body, page = col("body"), col("page")
    records = extract_json_array(body, records_field)
    scratch_dir = new_scratch_dir(spark, "pages")
    start_page = 1
    batch_size = 4 * connections
    last_page = 0
    has_more = True
    while has_more:
        page_numbers_df = spark.range(
            start_page, start_page + batch_size, numPartitions=connections
        )
        batch_df = page_numbers_df.mapInPandas(fetch_pages, "page BIGINT, body STRING")
        max_page, all_valid, non_empty_count, distinct_count = (
            materialise(batch_df, scratch_dir / f"wave={start_page}")
            .agg(
                F.max(when(body.isNotNull(), page)),
                count_if(_is_valid_response(body, records_field)) == batch_size,
                count_if(array_size(records) > 0),
                count_distinct(xxhash64(records)),
            )
            .first()
        )
        if non_empty_count and distinct_count == 1 and start_page > 1:
            raise LoadError(
                f"{url} gives no new readable page from page {start_page} on"
            )
        has_more = all_valid and (non_empty_count > 0 or reports_missing_pages())
        last_page = max_page or last_page
        if all_valid and not has_more:
            warnings.warn(
                f"{url} marks no end; left after the empty pages {start_page} to {last_page}"
            )
        start_page = start_page + batch_size
        batch_size = 2 * batch_size
    responses_df = spark.read.schema(batch_df.schema).parquet(scratch_dir.pattern)
    return responses_df.where(page <= last_page).select(
        page, lit(1).alias("response_no"), body
    )


def read_recorded_responses(
    recording: DataFrame, source_path: str, token: str
) -> DataFrame:
    """Return the responses to `source_path` from a request log, for `parse_api_records`.

    The log has the columns source_path, page, response_no, token, http_status and body. The body
    is set to null unless the response has status 200 and was recorded for this token.
    """
    # Compare hashes to keep the token out of query plans and error messages.
    token_matches = sha2("token", 256) == sha256(token.encode()).hexdigest()
    body = when(token_matches & (col("http_status") == 200), col("body")).alias("body")
    return recording.where(col("source_path") == source_path).select(
        "page", "response_no", body
    )


def parse_api_records(
    responses_df: DataFrame,
    records_field: str = "data",
    schema: StructType | str | None = None,
) -> DataFrame:
    """Parse responses (page, response_no, body) into records, with the page number in FILE_COL.

    Each page uses its first valid response: a single JSON object containing the records array. A
    page with no valid response raises LoadError, since a partial load would look complete.
    """
    valid_response_no = when(
        _is_valid_response(col("body"), records_field), col("response_no")
    )
    first_valid_df = materialise(
        responses_df.groupBy("page").agg(
            min_by("body", valid_response_no).alias("value")
        )
    )
    (failed_page,) = first_valid_df.where("value IS NULL").agg(F.min("page")).first()
    if failed_page is not None:
        raise LoadError(
            f"page {failed_page} has no answer with a list {records_field!r}"
        )
    pages = first_valid_df.selectExpr(
        "value", f"STRING(page) AS {FILE_COL}", f"page AS {POSITION_COL}"
    )
    resolved_schema = as_schema(schema) if schema else _infer_page_schema(pages)
    return parse_page_records(
        pages, records_field, resolved_schema, declared=bool(schema)
    )


def _is_valid_response(body: Column, records_field: str) -> Column:
    return (
        is_single_json_object(body)
        & extract_json_array(body, records_field).isNotNull()
    )


def _infer_page_schema(pages: DataFrame) -> StructType:
    """Infer the schema by staging valid pages as JSON Lines, since Spark infers only from files."""
    spark = pages.sparkSession
    valid_df = pages.where(is_single_json_object(col("value")))
    with new_scratch_dir(spark, "page-lines") as scratch_dir:
        valid_df.select(translate("value", "\r\n", "  ")).write.text(str(scratch_dir))
        return infer_schema(SourceFolder(spark, str(scratch_dir)), multi_line=False)
