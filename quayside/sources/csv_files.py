"""Group the files of a CSV folder so that each group can be read in a single scan.

A scan applies one header to all its files, and splits either all of them across tasks or none.
Files are therefore grouped by their first record and their split strategy.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, min_by

from quayside.functions.columns import FILE_COL, POSITION_COL
from quayside.paths import PathEntry, SharedPath
from quayside.sources.csv_records import (
    RECORD,
    records_from_files,
    is_plain_line,
    records_from_lines,
)
from quayside.sources.files import FEW_FILES, SourceFolder

_PEEK_BYTES = 4096
_MAX_CONCURRENT_PEEKS = 8
_UNQUOTED_FIRST_LINE = re.compile(rb'(?:\xef\xbb\xbf)?+(?:\r?\n)*+([^"\n]+?)\r?\n')
_COMPRESSED_EXTENSIONS = (
    ".gz",
    ".gzip",
    ".bz2",
    ".deflate",
    ".lz4",
    ".snappy",
    ".zst",
    ".zstd",
)
_ASSUMED_COMPRESSION_RATIO = 16
# Reading a file whole keeps several copies of it in memory.
_WHOLE_FILES_PER_PARTITION = 8


class SplitStrategy(Enum):
    """How the files in a group are split across tasks."""

    WHOLE = auto()  # small enough to read in a single task
    LINES = auto()  # large, with one record per line
    STITCHED = auto()  # large, with multi-line records


@dataclass(frozen=True)
class FileGroup:
    """Files that can be read in one scan, sorted by name, with the first file's first record."""

    paths: Sequence[str]
    cut: SplitStrategy
    first_record: str


def group_files(
    folder: SourceFolder, delimiter: str, by_header: bool
) -> list[FileGroup]:
    """Group the files that contain at least one record, ordering groups by first file name."""
    strategies = _choose_split_strategies(folder, delimiter)
    first_records = _read_first_records(folder, strategies, delimiter)
    groups: dict[tuple, list[str]] = defaultdict(list)
    for path, record in sorted(first_records.items()):
        groups[record if by_header else None, strategies[path]].append(path)
    return [
        FileGroup(paths, strategy, first_records[paths[0]])
        for (_, strategy), paths in groups.items()
    ]


def read_records(
    folder: SourceFolder,
    paths: Sequence[str],
    strategy: SplitStrategy,
    delimiter: str,
    header: bool,
) -> DataFrame:
    """Read the raw text of each record into RECORD, with FILE_COL and POSITION_COL."""
    if strategy is SplitStrategy.WHOLE:
        return records_from_files(
            _read_text(folder, paths, wholetext=True), delimiter, header
        )
    return records_from_lines(
        _read_text(folder, paths, lineSep="\n"), delimiter, header
    )


def _read_text(
    folder: SourceFolder, paths: Sequence[str], **options: str | bool
) -> DataFrame:
    return folder.rows(
        folder.scan(folder.spark.read.format("text").options(**options), paths)
    )


def _choose_split_strategies(
    folder: SourceFolder, delimiter: str
) -> dict[str, SplitStrategy]:
    """Choose a split strategy for each file. Requires one full scan of the large files."""
    max_bytes = _get_max_partition_bytes(folder.spark) / _WHOLE_FILES_PER_PARTITION
    strategies = {
        file.path: (
            SplitStrategy.LINES
            if _estimate_uncompressed_bytes(file) > max_bytes
            else SplitStrategy.WHOLE
        )
        for file in folder.chosen_files
    }
    if large_paths := [
        path for path, strategy in strategies.items() if strategy is SplitStrategy.LINES
    ]:
        lines = _read_text(folder, large_paths, lineSep="\n")
        irregular_files = (
            lines.filter(~is_plain_line(col("value"), delimiter))
            .select(FILE_COL)
            .distinct()
        )
        strategies |= {
            folder.path_of(name): SplitStrategy.STITCHED
            for (name,) in irregular_files.collect()
        }
    return strategies


def _read_first_records(
    folder: SourceFolder, strategies: Mapping[str, SplitStrategy], delimiter: str
) -> dict[str, str]:
    """Return each file's first record, if any. Runs a Spark job where peeking does not find it."""
    first_records = (
        _peek_first_lines(folder.spark, list(strategies))
        if len(strategies) <= FEW_FILES
        else {}
    )
    for strategy in SplitStrategy:
        if paths := [
            path
            for path in strategies
            if strategies[path] is strategy and path not in first_records
        ]:
            records = _read_leading_records(folder, paths, strategy, delimiter)
            first_rows = (
                records.groupBy(FILE_COL).agg(min_by(RECORD, POSITION_COL)).collect()
            )
            first_records |= {
                folder.path_of(name): record for name, record in first_rows
            }
    return first_records


def _read_leading_records(
    folder: SourceFolder, paths: Sequence[str], strategy: SplitStrategy, delimiter: str
) -> DataFrame:
    """Read a subset of each file's records that includes its first record."""
    if strategy is SplitStrategy.LINES:
        lines = _read_text(folder, paths).filter(
            f"{POSITION_COL}.block = 0 AND value <> ''"
        )
        return lines.withColumnRenamed("value", RECORD)
    records = read_records(folder, paths, strategy, delimiter, header=False)
    return (
        records.filter(f"{POSITION_COL}.row = 0")
        if strategy is SplitStrategy.WHOLE
        else records
    )


def _peek_first_lines(spark: SparkSession, paths: Sequence[str]) -> dict[str, str]:
    def match_first_line(path: str) -> re.Match | None:
        return _UNQUOTED_FIRST_LINE.match(
            SharedPath(spark, path).read_bytes(_PEEK_BYTES)
        )

    uncompressed_paths = [
        path for path in paths if not path.endswith(_COMPRESSED_EXTENSIONS)
    ]
    with ThreadPoolExecutor(_MAX_CONCURRENT_PEEKS) as pool:
        matches = zip(
            uncompressed_paths, pool.map(match_first_line, uncompressed_paths)
        )
        return {
            path: match[1].decode(errors="replace") for path, match in matches if match
        }


def _estimate_uncompressed_bytes(file: PathEntry) -> int:
    return file.size * (
        _ASSUMED_COMPRESSION_RATIO if file.name.endswith(_COMPRESSED_EXTENSIONS) else 1
    )


def _get_max_partition_bytes(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.files.maxPartitionBytes").lower()
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", setting).groups()
    return int(number) * 1024 ** ("kmgtp".index(unit) + 1 if unit else 0)
