"""Working space under `spark.checkpoint.dir`, which all executors see and which outlives them."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from quayside.errors import ConfigError
from quayside.paths import OwnedPath, SharedPath


def new_scratch_dir(spark: SparkSession, prefix: str) -> OwnedPath:
    """Return a new, unique path in the shared scratch storage."""
    return SharedPath(spark, _get_shared_root(spark)).new_child(f"{prefix}-")


def materialise(rows: DataFrame, folder: SharedPath | None = None) -> DataFrame:
    """Write `rows` to Parquet and read it back to truncate lineage and give Spark size statistics."""
    folder = folder or new_scratch_dir(rows.sparkSession, "rows")
    rows.write.parquet(str(folder))
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.pattern)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialise `rows` for the duration of a `with` block, then delete the scratch files."""
    with new_scratch_dir(rows.sparkSession, "staged") as folder:
        yield materialise(rows, folder)


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master != "local" and not sc.master.startswith("local["):
        raise ConfigError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="quayside-"))
    return sc.getCheckpointDir()
