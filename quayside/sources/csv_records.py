"""Find CSV record boundaries, using the same regex for files of any size.

Spark's multi-line reader supports only one line ending per file and reads each file in a single
task, because a task that starts mid-file cannot tell whether it is inside a quoted field. Instead,
small files are split into records directly, and large files are read as lines and reassembled:

1. Concatenate adjacent lines into chunks.
2. Compute each chunk's final quote state for both initial states (inside and outside quotes).
3. Resolve each chunk's actual initial state with a window over these results, one small row each.
4. Split each chunk into records, and merge the few records that span chunks.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    lag,
    last,
    left,
    length,
    lit,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    shiftright,
    size,
    sort_array,
    struct,
    when,
)

from quayside.functions.columns import FILE_COL, POSITION_COL, quoted

RECORD = "__record"

_CHUNK_KEY = ["__chunk", "__block", FILE_COL]
_LINES_PER_CHUNK_BITS = 12
_QUOTED_FIELD_PATTERN = r'"(?:[^"\\]++|\\.)*+"'


def records_from_files(files: DataFrame, delimiter: str, header: bool) -> DataFrame:
    """Extract records like `records_from_lines`, from a text scan with one row per file."""
    passthrough_cols = [
        quoted(name) for name in files.columns if name not in ("value", POSITION_COL)
    ]
    text = expr("IF(startswith(value, '\ufeff'), substring(value, 2), value)")
    terminated = concat(text, when(col("value").endswith("\n"), "").otherwise("\n"))
    records = files.select(
        *passthrough_cols,
        posexplode(_split_records(terminated, delimiter)).alias("__index", RECORD),
    )
    position = expr(f"struct({FILE_COL} AS file, 0L AS block, BIGINT(__index) AS row)")
    return records.filter(col("__index") >= int(header)).select(
        *passthrough_cols,
        _strip_line_ending(col(RECORD)).alias(RECORD),
        position.alias(POSITION_COL),
    )


def is_plain_line(line: Column, delimiter: str) -> Column:
    """Check whether a line is empty or one record that Spark's line-based CSV reader handles as is.

    That reader cannot join lines, splits on a lone CR and drops whitespace-only lines. With a
    multi-character delimiter, it also duplicates a trailing quote.
    """
    text = _strip_line_ending(concat(line, lit("\n")))
    separator = re.escape(delimiter)
    field = rf'(?:{_QUOTED_FIELD_PATTERN}|(?:(?!{separator})[^"])*+)'
    has_valid_quoting = text.rlike(rf"(?s)^{field}(?:{separator}{field})*+\z")
    is_whitespace = (text < "!") & text.rlike(r"^[\x00- ]+\z")
    duplicates_quote = lit(len(delimiter) > 1) & text.endswith('"')
    is_irregular = (
        text.contains("\r")
        | text.startswith("\ufeff")
        | is_whitespace
        | duplicates_quote
    )
    return ~is_irregular & (~text.contains('"') | has_valid_quoting)


def parse_column_names(first_record: str, delimiter: str, header: bool) -> list[str]:
    """Parse the header's column names, using _c0, _c1, etc. for missing, null or duplicate ones."""
    separator, names = re.escape(delimiter), []
    pattern = rf"(?s)({_QUOTED_FIELD_PATTERN})?(.*?){separator}"
    for index, (quoted_part, unquoted_part) in enumerate(
        re.findall(pattern, first_record + delimiter)
    ):
        name = re.sub(r'\\(["\\])', r"\1", quoted_part[1:-1]) + unquoted_part
        names.append(
            name if header and name not in ("", "null", *names) else f"_c{index}"
        )
    return names


def records_from_lines(lines: DataFrame, delimiter: str, header: bool) -> DataFrame:
    """Extract each record's raw text into RECORD from a text scan with FILE_COL and POSITION_COL.

    Both columns are preserved, along with any partition columns that Spark discovered.
    """
    partition_cols = [
        quoted(name)
        for name in lines.columns
        if name not in ("value", FILE_COL, POSITION_COL)
    ]
    chunks = _build_chunks(lines, partition_cols)
    chunks = chunks.join(_compute_quote_states(chunks, delimiter), _CHUNK_KEY)

    complete = _split_into_fragments(chunks, delimiter).filter(
        "NOT (__continues OR __is_open)"
    )
    fragments = _split_into_fragments(
        chunks.filter("__starts_inside OR __ends_inside"), delimiter
    )
    merged = _merge_fragments(
        fragments.filter("__continues OR __is_open"), partition_cols
    )
    records = complete.select(
        RECORD, POSITION_COL, "__is_first", FILE_COL, *partition_cols
    ).unionByName(merged)
    records = records.filter("NOT __is_first") if header else records
    return records.withColumn(RECORD, _strip_line_ending(col(RECORD))).drop(
        "__is_first"
    )


def _build_chunks(lines: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Concatenate lines into `__text` chunks of a few thousand LF-terminated lines each."""
    row = col(POSITION_COL)["row"]
    block = col(POSITION_COL)["block"]
    chunk_id = shiftright(row, _LINES_PER_CHUNK_BITS)
    return lines.groupBy(
        chunk_id.alias("__chunk"), block.alias("__block"), FILE_COL
    ).agg(
        _concat_ordered(concat("value", lit("\n")), order=row).alias("__text"),
        *(expr(f"first({name}) AS {name}") for name in partition_cols),
    )


def _compute_quote_states(chunks: DataFrame, delimiter: str) -> DataFrame:
    """Flag whether each chunk starts or ends inside quotes, and if only blank lines precede it.

    A chunk either preserves the quote state, flips it, or resets it to a fixed value. The state
    after a chunk is therefore the last reset value plus the number of flips since, modulo 2.
    """
    text = col("__text")
    transitions = chunks.select(
        *_CHUNK_KEY,
        (~_has_only_complete_records(text, delimiter)).alias("from_outside"),
        (~_has_only_complete_records(concat(lit('"'), text), delimiter)).alias(
            "from_inside"
        ),
        text.rlike(r"^(?:\r?\n)*+\z").alias("is_blank"),
    )
    file_window = Window.partitionBy(FILE_COL).orderBy("__block", "__chunk")
    flip_count = count_if(expr("from_outside AND NOT from_inside")).over(file_window)
    reset_offset = expr(
        "IF(from_outside = from_inside, INT(from_outside) - flips, NULL)"
    )
    last_reset_offset = coalesce(
        last(reset_offset, ignorenulls=True).over(file_window), lit(0)
    )
    return (
        transitions.withColumns(
            {"flips": flip_count, "all_blank": bool_and("is_blank").over(file_window)}
        )
        .withColumn(
            "__ends_inside", (last_reset_offset + col("flips")).bitwiseAND(1) == 1
        )
        .select(
            *_CHUNK_KEY,
            "__ends_inside",
            lag("__ends_inside", default=False)
            .over(file_window)
            .alias("__starts_inside"),
            lag("all_blank", default=True).over(file_window).alias("__starts_file"),
        )
    )


def _split_into_fragments(chunks: DataFrame, delimiter: str) -> DataFrame:
    """Split chunks into record fragments, flagging those whose record crosses a chunk boundary."""
    text = concat(when(col("__starts_inside"), '"').otherwise(""), "__text")
    return (
        chunks.withColumn("__pieces", _split_records(text, delimiter))
        .withColumn("__last", size("__pieces") - 1)
        .select("*", posexplode_outer("__pieces").alias("__index", RECORD))
        .filter(col(RECORD).isNotNull())
        .withColumns(
            {
                "__is_first": expr("__starts_file AND __index = 0"),
                "__continues": expr("__starts_inside AND __index = 0"),
                "__is_open": expr("__ends_inside AND __index = __last"),
                POSITION_COL: expr(f"""struct({FILE_COL} AS file, __block AS block,
                    shiftleft(__chunk, {_LINES_PER_CHUNK_BITS}) + __index AS row)"""),
            }
        )
    )


def _merge_fragments(fragments: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Reassemble records that span chunks. Each chunk contributes at most two fragments."""
    file_window = Window.partitionBy(FILE_COL).orderBy(POSITION_COL)
    without_added_quote = expr(f"IF(__continues, substring({RECORD}, 2), {RECORD})")
    return (
        fragments.withColumn(
            "__number", count_if(~col("__continues")).over(file_window)
        )
        .groupBy(FILE_COL, *partition_cols, "__number")
        .agg(
            _concat_ordered(without_added_quote, order=col(POSITION_COL)).alias(RECORD),
            F.min(POSITION_COL).alias(POSITION_COL),
            bool_or("__is_first").alias("__is_first"),
        )
        .drop("__number")
    )


def _split_records(text: Column, delimiter: str) -> Column:
    """Split text into records with line endings, plus any remainder with an unclosed quote."""
    record_or_remainder = rf"(?s)\G(?:\r?\n)*+({_record_pattern(delimiter)}|.++)"
    return regexp_extract_all(text, lit(record_or_remainder))


def _has_only_complete_records(text: Column, delimiter: str) -> Column:
    """Check that LF-terminated lines starting at a record boundary close every quoted field."""
    return ~text.contains('"') | text.rlike(
        rf"(?s)^(?:{_record_pattern(delimiter)})*+\z"
    )


def _record_pattern(delimiter: str) -> str:
    """Build the regex for one LF-terminated record. A quote opens a field only at its start."""
    separator = re.escape(delimiter)
    first_char = re.escape(delimiter[0])
    unquoted = rf"(?:[^{first_char}\n]++|(?!{separator}){first_char})*+"
    field = rf'(?:{_QUOTED_FIELD_PATTERN}|(?!")){unquoted}'
    return rf'(?>[^"\n]*+\n|{field}(?:{separator}{field})*+\n)'


def _concat_ordered(text: Column, order: Column) -> Column:
    """Return an aggregate expression that concatenates `text` values sorted by `order`."""
    parts = collect_list(struct(order.alias("order"), text.alias("text")))
    return array_join(sort_array(parts)["text"], "")


def _strip_line_ending(text: Column) -> Column:
    return left(text, length(text) - when(text.endswith("\r\n"), 2).otherwise(1))
