"""Tests comparing skew-resistant operators with brute-force results, with and without hot keys."""

from datetime import datetime, timedelta
from itertools import combinations

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from quayside.operators.intervals import find_overlapping_pairs
from quayside.operators.merge import merge_in_ranges, merge_rows
from quayside.operators.ordered import (
    join_as_of,
    with_rank,
    with_running_aggregates,
    with_trailing_values,
)
from quayside.operators.reach import find_shortest_paths
from quayside.operators.skew import hot_key_condition, salted_left_join
from tests.compare import sort_rows, collect_sorted_tuples

START_TIME = datetime(2024, 3, 31, 1)

nullable_small_ints = st.none() | st.integers(0, 3)
# Run once with key 0 split into slices as a hot key, and once without slicing.
parametrize_slices = pytest.mark.parametrize(
    "slices", ["IF(key = 0, place DIV 3, NULL)", None]
)
keyed_values = st.lists(
    st.tuples(st.sampled_from([0, 0, 1, None]), nullable_small_ints), min_size=15
)
versions_by_key = st.dictionaries(
    st.tuples(nullable_small_ints, nullable_small_ints), nullable_small_ints
)


@pytest.mark.parametrize("stored_is_unique", [False, True])
@given(
    stored=st.lists(st.tuples(nullable_small_ints, nullable_small_ints), max_size=8),
    batch=st.dictionaries(st.integers(0, 4), nullable_small_ints),
)
def test_merge_updates_matched_rows_unless_target_is_newer(
    frame, stored, batch, stored_is_unique
):
    def sort_key(version):
        return -1 if version is None else version

    stored = list(dict(stored).items()) if stored_is_unique else stored
    expected = [(key, version, None, "new") for key, version in batch.items()]
    expected = [row for row in expected if row[0] not in dict(stored)]
    for key, version in stored:
        should_update = key in batch and sort_key(batch[key]) >= sort_key(version)
        expected.append(
            (key, batch[key], "old", "new")
            if should_update
            else (key, version, "old", None)
        )

    target_df = frame("id INT, version INT", *stored).withColumn("a", lit("old"))
    source_df = frame("id BIGINT, version INT", *batch.items()).withColumn(
        "b", lit("new")
    )
    merged_df = merge_rows(
        target_df,
        source_df,
        ["id"],
        order_by=["version"],
        stored_is_unique=stored_is_unique,
    )
    assert collect_sorted_tuples(merged_df) == sort_rows(expected)


@pytest.mark.parametrize("order_by", [(), ("version",)])
@pytest.mark.parametrize("nulls_match", [False, True])
@given(stored=versions_by_key, batch=versions_by_key)
@example(
    stored={(1, None): 1, (1, 1): 2, (1, 2): 1, (1, 3): None, (2, 2): 0},
    batch={(1, None): 1, (1, 1): 1, (1, 2): 1, (1, 3): None, (3, 3): 0},
)
def test_range_merge_matches_join_based_merge(
    frame, stored, batch, order_by, nulls_match
):
    def create_df(versions: dict, key_type: str, extra_column: str):
        rows = (
            (*key, version, position)
            for position, (key, version) in enumerate(versions.items())
        )
        return frame(
            f"id {key_type}, `line.no` INT, version INT, {extra_column} INT", *rows
        )

    target_df = create_df(stored, "INT", "a")
    source_df = create_df(batch, "BIGINT", "b")
    merge_keys = ["id", "line.no"]
    merge_options = {"order_by": order_by, "nulls_match": nulls_match}
    expected_df = merge_rows(
        target_df, source_df, merge_keys, **merge_options, stored_is_unique=True
    )
    merged_df = merge_in_ranges(target_df, source_df, merge_keys, 3, **merge_options)
    assert merged_df.dtypes == expected_df.dtypes and collect_sorted_tuples(
        merged_df
    ) == collect_sorted_tuples(expected_df)


@parametrize_slices
@given(rows=keyed_values, backwards=st.booleans())
def test_running_sums(frame, rows, backwards, slices):
    rows = [(position, *row) for position, row in enumerate(rows)]
    expected = []
    for position, key, _ in rows:
        window_rows = rows[position + 1 :] if backwards else rows[:position]
        values = [
            value
            for _, other_key, value in window_rows
            if other_key == key and value is not None
        ]
        expected.append((position, sum(values) if values else None))

    df = frame("place INT, key INT, n INT", *rows)
    aggregates = {"total": (F.sum, col("n"))}
    slice_expr = expr(slices) if slices else None
    result_df = with_running_aggregates(
        df, ["key"], ["place"], slice_expr, aggregates, backwards=backwards
    )
    assert collect_sorted_tuples(result_df, "place", "total") == expected


@parametrize_slices
@given(rows=keyed_values, count=st.sampled_from([1, 4]))
def test_trailing_values(frame, rows, count, slices):
    rows = [(position, *row) for position, row in enumerate(rows)]
    expected = []
    for position, key, n in rows:
        preceding_values = [
            value
            for _, other_key, value in reversed(rows[:position])
            if other_key == key
        ]
        expected.append((position, key, n, (preceding_values + [None] * count)[:count]))

    df = frame("place INT, key INT, n INT", *rows)
    slice_expr = expr(slices) if slices else None
    result_df = with_trailing_values(
        df, ["key"], ["place"], slice_expr, value="n", count=count, name="before"
    )
    assert collect_sorted_tuples(result_df) == expected


keyed_time_offsets = st.lists(
    st.tuples(st.integers(0, 1), st.sampled_from([0, 1, 10, 65, 3000])), max_size=9
)


@given(asked=keyed_time_offsets, changes=keyed_time_offsets)
def test_as_of_join_matches_latest_version_at_or_before_each_row(frame, asked, changes):
    asked, changes = (
        [
            (key, START_TIME + timedelta(minutes=minutes), index)
            for index, (key, minutes) in enumerate(offsets)
        ]
        for offsets in (asked, changes)
    )
    expected = [
        (
            id_,
            max(
                (
                    (ts, version)
                    for k, ts, version in changes
                    if k == key and ts <= as_of
                ),
                default=[None],
            )[-1],
        )
        for key, as_of, id_ in asked
    ]
    result_df = join_as_of(
        frame("key INT, at TIMESTAMP_NTZ, id INT", *asked),
        frame("key INT, since TIMESTAMP_NTZ, number INT", *changes),
        "key",
        at="at",
        version_order=["since", "number"],
        name="version",
    )
    assert collect_sorted_tuples(result_df, "id", "version.number") == expected


def test_rank_is_one_plus_count_of_smaller_values(frame):
    values = [None, None, -(2**63), 0, *[5] * 9, 6, 2**63 - 2, 2**63 - 1]
    ranked_df = with_rank(frame("n BIGINT", *zip(values)), "n", "rank", slices=4)
    assert collect_sorted_tuples(ranked_df) == [
        (value, values.index(value) + 1) for value in values
    ]


microseconds = st.sampled_from([-1, 0, 1, 31, 32, 10**6, 10**6 + 1, 10**9, 10**14])


@given(
    st.lists(st.tuples(st.sampled_from("aab"), microseconds, microseconds), min_size=10)
)
def test_overlapping_pairs(frame, intervals):
    expected = []
    sorted_intervals = sorted(
        (start, interval_id, key, end)
        for interval_id, (key, start, end) in enumerate(intervals)
    )
    for (_, left_id, left_key, left_end), (
        right_start,
        right_id,
        right_key,
        right_end,
    ) in combinations(sorted_intervals, 2):
        if left_key == right_key and right_start < min(left_end, right_end):
            expected.append(
                (
                    left_key,
                    left_id,
                    right_id,
                    (min(left_end, right_end) - right_start) / 1e6,
                )
            )

    rows = [
        (
            key,
            interval_id,
            *(START_TIME + timedelta(microseconds=offset) for offset in (start, end)),
        )
        for start, interval_id, key, end in sorted_intervals
    ]
    df = frame("key STRING, name INT, since TIMESTAMP_NTZ, until TIMESTAMP_NTZ", *rows)
    assert collect_sorted_tuples(
        find_overlapping_pairs(df, "key", "name", "since", "until")
    ) == sorted(expected)


def test_shortest_paths_in_cyclic_graph_with_shortcut(frame):
    edges = [*((node, node + 1) for node in range(8)), (8, 0), (2, 5), (2, 5), (9, 9)]
    distances = dict.fromkeys(edges, 1)
    for length in range(2, 10):
        distances = {
            (a, d): length for a, b in distances for c, d in edges if b == c
        } | distances
    result_df = find_shortest_paths(frame("upstream INT, downstream INT", *edges))
    assert collect_sorted_tuples(result_df) == sorted(
        (*pair, length) for pair, length in distances.items()
    )


@pytest.mark.parametrize(
    ("key", "is_hot"), [("id", False), ("IF(id < 700, NULL, id)", True)]
)
def test_salted_left_join_returns_each_row_once(spark, key, is_hot):
    df = spark.range(2000, numPartitions=4).selectExpr(f"{key} AS key")
    lookup_df = (
        df.distinct().filter("key IS NULL OR key < 1500").withColumn("found", lit(1))
    )
    assert (hot_key_condition(df, ["key"]) is not None) == is_hot
    match_counts_df = salted_left_join(df, lookup_df, "key").groupBy("found").count()
    assert collect_sorted_tuples(match_counts_df) == [(None, 500), (1, 1500)]
