"""Tests for reading Parquet directories."""

import pyarrow as pa
import pyarrow.parquet as pq

from quayside.sources.parquet import read_parquet
from tests.compare import collect_in_arrival_order


def test_merges_file_schemas_and_preserves_arrival_order(spark, tmp_path):
    pq.write_table(pa.table({"id": [2, 1], "old": ["a", "b"]}), tmp_path / "1.parquet")
    pq.write_table(pa.table({"new": [[0.5]], "id": [0]}), tmp_path / "2.parquet")

    df = read_parquet(spark, str(tmp_path))
    assert collect_in_arrival_order(df) == [
        (2, "a", None),
        (1, "b", None),
        (0, None, [0.5]),
    ]
    new_file_df = read_parquet(
        spark, str(tmp_path), "id BIGINT", frozenset({"2.parquet"})
    )
    assert collect_in_arrival_order(new_file_df) == [(0,)]
