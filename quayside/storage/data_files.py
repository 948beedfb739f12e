"""Read and write a table's Parquet data files.

Every write goes to its own directory, partitioned by date or by key range:
`__write=<id>/<date column>=<day>` or `__write=<id>/__range=<n>`. Each partition directory is called
a *part* and is immutable once written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, concat, lit
from pyspark.sql.types import DateType, StringType, StructField, StructType

from quayside.errors import ConfigError
from quayside.frames import empty
from quayside.functions.columns import named, quoted
from quayside.paths import OwnedPath, SharedPath
from quayside.storage.versions import Version

PART = "__part"
RANGE_COL = "__range"

_WRITE_COL = "__write"
# Spark's directory name for null partition values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def scan(data_dir: SharedPath, version: Version) -> DataFrame:
    """Read a table version, applying its schema to any files written with a narrower one."""
    if not version.parts:
        return empty(data_dir.spark, version.schema)
    return _read_version_files(data_dir, version).selectExpr(
        *map(quoted, version.schema.names)
    )


def scan_with_parts(data_dir: SharedPath, version: Version) -> DataFrame:
    """Read a non-empty table version, adding each row's part path as the PART column."""
    partition_col = version.partition_by or RANGE_COL
    dir_prefix = version.parts[0].split("/")[1].rpartition("=")[0]
    partition_value = coalesce(
        named(partition_col).cast("string"), lit(_NULL_PARTITION)
    )
    part = concat(
        lit(f"{_WRITE_COL}="), _WRITE_COL, lit(f"/{dir_prefix}="), partition_value
    )
    return _read_version_files(data_dir, version).withColumn(PART, part)


def write(
    data_dir: SharedPath, df: DataFrame, date_col: str | None
) -> tuple[OwnedPath, list[str]]:
    """Write `df` partitioned by `date_col`, falling back to RANGE_COL if present.

    Return the new write directory and the parts it contains.
    """
    if date_col and df.schema[date_col].dataType != DateType():
        raise ConfigError(f"only a date can partition a table, and {date_col} is none")
    write_dir = data_dir.new_child(f"{_WRITE_COL}=")
    if date_col or RANGE_COL in df.columns:
        df.write.parquet(str(write_dir), partitionBy=date_col or RANGE_COL)
    else:
        df.write.parquet(str(write_dir / f"{RANGE_COL}=0"))
    paths = (entry.path for entry in write_dir.children("*=*"))
    return write_dir, [path[path.rindex(f"{_WRITE_COL}=") :] for path in paths]


def day_of(part: str) -> str | None:
    """Return the date string from a date-partitioned part path, or None for the null partition."""
    day = part.rpartition("=")[2]
    return None if day == _NULL_PARTITION else day


def _read_version_files(data_dir: SharedPath, version: Version) -> DataFrame:
    internal_cols = [_WRITE_COL] if version.partition_by else [_WRITE_COL, RANGE_COL]
    schema = StructType(
        [*version.schema, *(StructField(n, StringType()) for n in internal_cols)]
    )
    reader = data_dir.spark.read.schema(schema).option("basePath", str(data_dir))
    return reader.parquet(*((data_dir / part).pattern for part in version.parts))
