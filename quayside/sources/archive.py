"""Restore archived landing files to storage.

An archive is a table with one row per line: folder, file_name, line_no and line_text.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    collect_list,
    shiftright,
    sort_array,
    struct,
)

from quayside.paths import PathEntry, SharedPath

_FILE_KEY = ["folder", "file_name"]
_LINES_PER_BLOCK_BITS = 12
_MAX_CONCURRENT_RENAMES = 8


def unpack_archive(lines: DataFrame, root: SharedPath) -> None:
    """Write each file to `root/folder/file_name`, with its lines in order and LF-terminated.

    A file can have only one writer, so lines are sorted and concatenated into blocks in parallel,
    and the writer only streams the blocks out. Spark cannot name its output files, so they are
    renamed afterwards. Existing files are never overwritten.
    """
    spark = lines.sparkSession

    def move_part_file(part_file: PathEntry) -> None:
        folder, name = (
            unquote(s.partition("=")[2]) for s in part_file.path.split("/")[-3:-1]
        )
        if ".." in f"{folder}/{name}".split("/"):
            raise ValueError(f"archived file {folder}/{name} would lie outside {root}")
        SharedPath(spark, part_file.path).move_to(root / folder / name)

    blocks = _build_text_blocks(lines).repartition(
        spark.sparkContext.defaultParallelism, *_FILE_KEY
    )
    sorted_blocks = blocks.sortWithinPartitions(*_FILE_KEY, "block").select(
        *_FILE_KEY, "text"
    )
    with root.new_child("_unpacking-") as staging_dir:
        writer = sorted_blocks.write.partitionBy(*_FILE_KEY).option(
            "maxRecordsPerFile", 0
        )
        writer.text(str(staging_dir), compression="none", lineSep="\n")
        with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
            list(pool.map(move_part_file, staging_dir.children("*/*/part-*")))


def _build_text_blocks(lines: DataFrame) -> DataFrame:
    """Concatenate each file's lines into one `text` per `block` of up to a few thousand lines."""
    block = shiftright("line_no", _LINES_PER_BLOCK_BITS).alias("block")
    sorted_lines = sort_array(collect_list(struct("line_no", "line_text")))["line_text"]
    return lines.groupBy(block, *_FILE_KEY).agg(
        array_join(sorted_lines, "\n").alias("text")
    )
