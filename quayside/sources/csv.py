"""Read a folder of delimited files into a single typed DataFrame.

A double-quoted field may contain the delimiter, line breaks and backslash-escaped quotes. An empty
unquoted field and the string `null` are read as null, `""` is an empty string, and all other
characters are preserved. Records end in LF or CRLF. Short records are padded with nulls, extra
fields are ignored, and empty lines are skipped. Parsing does not depend on file count or size.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, from_csv, inline, lit, when

from quayside.frames import empty, union_all
from quayside.functions.columns import FILE_COL, MALFORMED_COL, POSITION_COL, quoted
from quayside.functions.names import disambiguate_column_names
from quayside.scratch import materialise
from quayside.sources.csv_files import (
    SplitStrategy,
    FileGroup,
    group_files,
    read_records,
)
from quayside.sources.csv_records import RECORD, parse_column_names
from quayside.sources.files import FileNames, SourceFolder
from quayside.sources.text_types import ColumnTypes, make_column_aliases

_CORRUPT_RECORD = "__ragged"
# `from_csv` ends a record at this character, so occurrences in the data are escaped for parsing.
_END_OF_RECORD = "\uffff"
_ESCAPE_SEQUENCES = (("\ufdd0", "\ufdd0\ufdd1"), (_END_OF_RECORD, "\ufdd0\ufdd2"))


def read_csv(
    spark: SparkSession,
    path: str,
    *,
    delimiter: str = ",",
    header: bool = True,
    by_position: bool = False,
    first_columns_only: bool = False,
    types: ColumnTypes = ColumnTypes(),
    strict: bool = False,
    files: FileNames = None,
) -> DataFrame:
    r"""Read each file using its own header, adding FILE_COL and POSITION_COL.

    The output has the columns declared in `types`, if any. Otherwise it has the first file's
    columns, followed by any added in later files unless `first_columns_only` is set. Names must
    match exactly. With `by_position`, or without a header, fields are matched by position instead.
    A tab delimiter may be written as `\t`.

    Values that cannot be cast to their type become null. With `strict`, the raw text of such
    records, and of those with too few or too many fields, is also stored in MALFORMED_COL. Large
    files are split across tasks, even if they contain multiline records.
    """
    separator = delimiter.replace(r"\t", "\t")
    declared_names = types.declared_names
    folder = SourceFolder(spark, path, files)
    by_name = header and not by_position
    groups = group_files(folder, separator, by_header=by_name)
    if not groups:
        null_metadata = dict.fromkeys(
            [FILE_COL, MALFORMED_COL], lit(None).cast("string")
        )
        empty_df = (
            empty(spark, types.declared) if declared_names else spark.range(0).select()
        )
        return empty_df.withColumns(null_metadata)

    headers = [
        parse_column_names(group.first_record, separator, header) for group in groups
    ]
    if not by_name:
        headers = [declared_names or headers[0]] * len(groups)
    scans = [
        _scan(folder, group, make_column_aliases(names), separator, header, strict)
        for group, names in zip(groups, headers)
    ]
    column_maps = [_columns_by_name(scan, names) for scan, names in zip(scans, headers)]
    selected_maps = column_maps[:1] if first_columns_only else column_maps
    names = declared_names or list(
        dict.fromkeys(name for column_map in selected_maps for name in column_map)
    )
    raw_df = union_all(
        [_align_columns(*pair, names, strict) for pair in zip(scans, column_maps)]
    )
    return _cast_columns(raw_df, names, types, strict)


def _scan(
    folder: SourceFolder,
    group: FileGroup,
    aliases: Sequence[str],
    separator: str,
    header: bool,
    keep_raw: bool,
) -> DataFrame:
    """Read a file group's fields as strings, plus RECORD and _CORRUPT_RECORD if `keep_raw`."""
    options = {"sep": separator, "nullValue": "null", "mode": "PERMISSIVE"}
    if group.cut is SplitStrategy.LINES and not keep_raw:
        reader = folder.spark.read.format("csv").options(**options, header=header)
        return folder.rows(
            folder.scan(reader.schema(_text_schema(aliases)), group.paths)
        )
    records = read_records(folder, group.paths, group.cut, separator, header)
    if group.cut is not SplitStrategy.WHOLE:
        # Reassembling records needs a shuffle; avoid repeating it for type inference and the load.
        records = materialise(records)
    return _parse_fields(records, aliases, options)


def _parse_fields(
    records: DataFrame, aliases: Sequence[str], options: dict[str, str]
) -> DataFrame:
    """Parse each RECORD into fields. _CORRUPT_RECORD is null unless the field count is wrong."""

    def build_replace_sql(expr: str, replacements: Sequence[tuple[str, str]]) -> str:
        for old, new in replacements:
            expr = f"replace({expr}, '{old}', '{new}')"
        return expr

    # Prepend a dummy field so that the parser does not treat the first character specially.
    escaped_record = concat(
        lit(f"0{options['sep']}"), F.expr(build_replace_sql(RECORD, _ESCAPE_SEQUENCES))
    )
    parsed = from_csv(
        concat(escaped_record, lit(_END_OF_RECORD)),
        _text_schema(["__lead", *aliases, _CORRUPT_RECORD]),
        {**options, "columnNameOfCorruptRecord": _CORRUPT_RECORD},
    )
    unescape_pairs = [
        (escaped, original) for original, escaped in reversed(_ESCAPE_SEQUENCES)
    ]
    fields = (
        f"{build_replace_sql(alias, unescape_pairs)} AS {alias}" for alias in aliases
    )
    # The `inline` generator parses each record once; a plain struct would be reparsed on every use.
    parsed_df = records.select(inline(array(parsed)), "*")
    return parsed_df.selectExpr(*fields, _CORRUPT_RECORD, *map(quoted, records.columns))


def _text_schema(names: Sequence[str]) -> str:
    return ", ".join(f"{name} STRING" for name in names)


def _columns_by_name(scan: DataFrame, header: Sequence[str]) -> dict[str, str]:
    """Map each header name and directory partition column to its column in `scan`."""
    non_partition_cols = {
        *make_column_aliases(header),
        FILE_COL,
        POSITION_COL,
        RECORD,
        _CORRUPT_RECORD,
    }
    return dict(zip(header, make_column_aliases(header))) | {
        n: n for n in scan.columns if n not in non_partition_cols
    }


def _align_columns(
    scan: DataFrame, column_map: dict[str, str], names: Sequence[str], keep_raw: bool
) -> DataFrame:
    """Select `names` as strings under their positional aliases, using null for missing columns."""
    cast_exprs = (
        f"CAST({quoted(column_map[name]) if name in column_map else 'NULL'} AS STRING) AS {alias}"
        for name, alias in zip(names, make_column_aliases(names))
    )
    return scan.selectExpr(
        *cast_exprs,
        FILE_COL,
        POSITION_COL,
        *([RECORD, _CORRUPT_RECORD] if keep_raw else []),
    )


def _cast_columns(
    raw_df: DataFrame, names: Sequence[str], types: ColumnTypes, strict: bool
) -> DataFrame:
    typed_cols = types.values(raw_df, names, plain_numbers=strict)
    columns = [
        typed.alias(name)
        for typed, name in zip(typed_cols, disambiguate_column_names(names))
    ]
    columns += [FILE_COL, POSITION_COL]
    if strict:
        raw_cols = map(col, make_column_aliases(names))
        cast_failures = (
            raw.isNotNull() & typed.isNull() for raw, typed in zip(raw_cols, typed_cols)
        )
        is_malformed = reduce(or_, cast_failures, col(_CORRUPT_RECORD).isNotNull())
        columns.append(when(is_malformed, col(RECORD)).alias(MALFORMED_COL))
    return raw_df.select(*columns)
