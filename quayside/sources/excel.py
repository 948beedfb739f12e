"""Read one sheet from every .xlsx workbook in a folder into a single DataFrame.

Executors only extract cells as text, one workbook at a time; the format limits a sheet to about a
million rows. Spark then maps the cells to header names and casts them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, islice
from typing import Any
from zipfile import BadZipFile

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, get, struct

from quayside.errors import NoValidRows
from quayside.functions.columns import FILE_COL, MALFORMED_COL, POSITION_COL
from quayside.functions.names import disambiguate_column_names
from quayside.scratch import materialise
from quayside.sources import workbook
from quayside.sources.files import FileNames, SourceFolder
from quayside.sources.text_types import ColumnTypes, make_column_aliases
from quayside.sources.workbook import read_sheet_rows

_ROWS_PER_BATCH = 10_000

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(workbook)


def read_excel(
    spark: SparkSession, path: str, *, files: FileNames = None, **options: Any
) -> DataFrame:
    """Read the workbooks in a folder and parse them with `parse_sheet_records`."""
    folder = SourceFolder(spark, path, files)
    reader = spark.read.format("binaryFile").option("pathGlobFilter", "[!~]*.xlsx")
    return parse_sheet_records(folder.rows(folder.load(reader)), **options)


def parse_sheet_records(
    workbooks: DataFrame,
    *,
    sheet_name: str | None = None,
    header: bool = True,
    types: ColumnTypes = ColumnTypes(),
    set_aside: bool = False,
) -> DataFrame:
    """Parse the named sheet, or the first by default, into records with FILE_COL and POSITION_COL.

    `workbooks` must have the columns FILE_COL and `content`. Each workbook uses its own header row,
    and types are resolved as for CSV. A workbook that is truncated or lacks the sheet fails the
    read, since a partial load would look complete. With `set_aside`, it produces one row with
    MALFORMED_COL set instead.
    """
    rows = materialise(_extract_cell_text(workbooks, sheet_name, header, set_aside))
    names = types.declared_names
    if not names:
        headers = (
            rows.groupBy("header")
            .agg(F.min("file").alias("file"))
            .orderBy("file")
            .collect()
        )
        names = list(dict.fromkeys(name for row in headers for name in row.header))
    if not names:
        raise NoValidRows("no workbook has a row")

    indices = ((array_position("header", name) - 1).cast("int") for name in names)
    text_df = rows.select(
        *(
            get("cells", index).alias(alias)
            for index, alias in zip(indices, make_column_aliases(names))
        ),
        col("file").alias(FILE_COL),
        struct("file", "row").alias(POSITION_COL),
        col("fault").alias(MALFORMED_COL),
    )
    values = zip(types.values(text_df, names), disambiguate_column_names(names))
    return text_df.select(
        *(value.alias(name) for value, name in values),
        FILE_COL,
        POSITION_COL,
        MALFORMED_COL,
    )


def _extract_cell_text(
    workbooks: DataFrame, sheet_name: str | None, header: bool, set_aside: bool
) -> DataFrame:
    """Return one row per sheet row, with its file, row index, column names and cell text."""

    def parse_workbook(file: str, content: bytes) -> Iterator[tuple]:
        rows = read_sheet_rows(content, sheet_name)
        try:
            first_row = next(rows, None)
        except (BadZipFile, KeyError) as error:
            if not set_aside:
                raise
            yield file, 0, [], [], str(error)
            return
        if first_row is not None:
            names = [
                cell if header and cell else f"_c{i}"
                for i, cell in enumerate(first_row)
            ]
            for row_index, cells in enumerate(
                rows if header else chain([first_row], rows)
            ):
                yield file, row_index, names, cells, None

    def parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            records = chain.from_iterable(
                map(parse_workbook, batch[FILE_COL], batch["content"])
            )
            while output_rows := list(islice(records, _ROWS_PER_BATCH)):
                yield pd.DataFrame(
                    output_rows, columns=["file", "row", "header", "cells", "fault"]
                )

    schema = "file STRING, row BIGINT, header ARRAY<STRING>, cells ARRAY<STRING>, fault STRING"
    # Workbooks are small but expensive to parse, so AQE must not coalesce their partitions.
    num_partitions = int(
        workbooks.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        workbooks.select(FILE_COL, "content")
        .repartition(num_partitions, FILE_COL)
        .mapInPandas(parse_batches, schema)
    )
