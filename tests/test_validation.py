"""Tests for validation checks and the watermark filters applied before them."""

from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st

from quayside import Mark, validate
from quayside.errors import ConfigError
from quayside.frames import as_schema
from quayside.functions.columns import with_arrival_order
from quayside.operators.dedupe import collapse_duplicates
from quayside.operators.marks import filter_after_watermarks
from quayside.operators.schema import SchemaDrift
from quayside.operators.validation import ValidationMetrics
from tests.compare import collect_sorted_tuples

nullable_small_ints = st.none() | st.integers(0, 2)


@given(
    st.lists(
        st.tuples(nullable_small_ints, nullable_small_ints, nullable_small_ints),
        max_size=20,
    )
)
def test_keeps_latest_row_per_non_null_key_with_arrival_order_tiebreak(frame, rows):
    indexed_rows = [(*row, arrival) for arrival, row in enumerate(rows)]
    valid_rows = [row for row in indexed_rows if None not in row[:2]]
    sorted_rows = sorted(
        valid_rows, key=lambda row: (-1 if row[2] is None else row[2], row[3])
    )
    expected = sorted({row[:2]: row for row in sorted_rows}.values())

    source_df = with_arrival_order(
        frame("a INT, b INT, version INT, arrival INT", *indexed_rows[::-1]), "arrival"
    )
    result = validate(source_df, ["a", "b"], order_by=["version"])
    metrics = result.measure()
    assert collect_sorted_tuples(result.kept()) == expected
    assert (metrics.source_count, metrics.rejected_count) == (
        len(rows),
        len(rows) - len(valid_rows),
    )
    assert (
        metrics.final_count
        == len(expected)
        == len(valid_rows) - metrics.duplicate_count
    )


@pytest.mark.parametrize(
    ("keys", "stored", "status"),
    [
        (["", "", "a"], None, "passed"),
        (["a", None], None, "warning"),
        (["a"], "other STRING", "warning"),
        (["a"], "id STRING, lost INT", "passed"),
        ([None], None, "failed"),
        ([], None, "failed"),
    ],
)
def test_validation_status(frame, keys, stored, status):
    result = validate(
        frame("id STRING", *zip(keys)), ["id"], stored_schema=as_schema(stored)
    )
    assert result.measure().status == status
    assert result.is_empty() == (status == "failed")


def test_keeps_all_rows_when_no_key_is_configured(frame):
    result = validate(frame("id INT", (None,), (1,), (1,)))
    assert collect_sorted_tuples(result.kept()) == [(None,), (1,), (1,)]
    assert result.measure() == ValidationMetrics(source_count=3, final_count=3)


def test_metrics_are_observed_on_write_and_watermarks_use_only_retained_rows(
    frame, table
):
    df = frame(
        "id INT, n INT, tags MAP<STRING, INT>", (1, 90), (1, 9), (2, 10), (None, 99)
    )
    result = validate(df, ["ID"], marks=[Mark("n"), Mark("id", "7", slot=2)])
    valid_df, get_metrics = result.kept_and_counted()
    table.replace(valid_df)
    assert (
        get_metrics()
        == result.measure()
        == ValidationMetrics(4, 1, 1, 2, "warning", {1: "10", 2: "7"})
    )


def test_schema_drift_reports_added_removed_and_retyped_columns(frame):
    stored_schema = as_schema("gone INT, wider INT, same INT NOT NULL")
    drift = validate(
        frame("same INT, wider BIGINT, new INT"), stored_schema=stored_schema
    ).drift
    assert drift == SchemaDrift(added=("new",), removed=("gone",), retyped=("wider",))


def test_unknown_key_column_raises_config_error(frame):
    with pytest.raises(ConfigError, match="no column 'key'"):
        validate(frame("id INT"), ["key"])


@pytest.mark.parametrize(
    ("marks", "look_back", "expected"),
    [
        ([Mark("n", "9")], 0, [10, 11]),
        ([Mark("day", "2024-04-02")], 0, [11]),
        ([Mark("day", "2024-04-02")], 1, [9, 11]),
        ([Mark("day", "2024-04-02"), Mark("n", "9", slot=2)], 0, [10, 11]),
        ([Mark("day", "2024-02-30")], 0, [9, 10, 11]),
        ([Mark("day")], 0, [9, 10, 11]),
    ],
)
def test_watermarks_are_compared_using_column_type(frame, marks, look_back, expected):
    df = frame(
        "n INT, day DATE", (9, date(2024, 4, 2)), (10, None), (11, date(2024, 4, 3))
    )
    assert [
        n
        for (n,) in collect_sorted_tuples(
            filter_after_watermarks(df, marks, look_back), "n"
        )
    ] == expected


def test_collapse_duplicates_preserves_counts_when_reapplied(frame):
    deduplicated_df = collapse_duplicates(
        frame("id INT, seen INT", (None, 2), (None, 1), (1, 5)), "seen"
    )
    assert collect_sorted_tuples(collapse_duplicates(deduplicated_df, "seen")) == [
        (None, 1, 2),
        (1, 5, 1),
    ]
