"""Read a folder of Parquet files, or another control row's target table, as a source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quayside.sources.files import FileNames, SourceFolder
from quayside.storage.table import Table


def read_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    files: FileNames = None,
) -> DataFrame:
    """Read Parquet files, merging their schemas by name. Columns missing from a file are null.

    If the path holds one of the loader's target tables, read that table's current version.
    """
    table = Table(spark, path)
    if table.exists():
        return table.read()
    folder = SourceFolder(spark, path, files)
    reader = (
        spark.read.schema(schema) if schema else spark.read.option("mergeSchema", True)
    )
    return folder.rows(folder.load(reader.format("parquet")), row="_metadata.row_index")
