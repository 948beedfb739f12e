"""Checks on landing files, given as a DataFrame of folder, file_name, line_no and line_text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_xor,
    coalesce,
    col,
    count,
    expr,
    lit,
    min_by,
    octet_length,
    regexp_replace,
    shiftright,
    split,
    xxhash64,
)

from quayside.operators.ordered import with_running_aggregates
from quayside.scratch import materialise

_FILE_KEY = ["folder", "file_name"]
# Grouping key shared by files in a folder that contain the same lines in any order.
_LINE_SET_KEY = ["folder", "line_count", "byte_count", "line_hashes"]
_LINES_PER_SLICE_BITS = 14


def find_header_drift(lines: DataFrame) -> DataFrame:
    """Compare each CSV file's header with that of the first CSV file in its folder."""
    csv_lines = lines.filter(col("file_name").endswith(".csv"))
    # Filter on the highest header line number so that the text of later lines is never sorted.
    first_lines = csv_lines.groupBy(*_FILE_KEY).agg(F.min("line_no").alias("first"))
    headers = (
        csv_lines.filter(col("line_no") <= first_lines.agg(F.max("first")).scalar())
        .groupBy(*_FILE_KEY)
        .agg(regexp_replace(min_by("line_text", "line_no"), r"\r\z", "").alias("line"))
        .select(*_FILE_KEY, array_distinct(split("line", "[,|]")).alias("names"))
    )
    baselines = headers.groupBy("folder").agg(
        min_by("names", "file_name").alias("baseline")
    )
    return headers.join(baselines, "folder").selectExpr(
        *_FILE_KEY,
        "sort_array(array_except(names, baseline)) AS added",
        "sort_array(array_except(baseline, names)) AS removed",
        "filter(names, name -> array_contains(baseline, name))"
        " <> filter(baseline, name -> array_contains(names, name)) AS reordered",
    )


def build_file_inventory(lines: DataFrame) -> DataFrame:
    """List each file with its size and the earlier file in its folder that it duplicates, if any.

    Files are never reassembled and no text is shuffled. A single pass resolves files that have
    different lines, or identical lines and line numbers. Only the remaining files, which may be
    reordered or just numbered differently, are scanned again.
    """
    files = materialise(
        lines.groupBy(*_FILE_KEY).agg(
            count("*").alias("line_count"),
            F.sum(octet_length("line_text").cast("long") + 1).alias("byte_count"),
            bit_xor(xxhash64("line_text")).alias("line_hashes"),
            _fingerprint("line_no", "line_text").alias("fingerprint"),
        )
    )
    line_sets = files.groupBy(*_LINE_SET_KEY).agg(
        expr("min(fingerprint) < max(fingerprint) AS differ")
    )
    ambiguous_files = files.join(line_sets.filter("differ"), _LINE_SET_KEY, "left_semi")
    if not ambiguous_files.isEmpty():
        renumbered = _renumbered_fingerprints(
            lines.join(ambiguous_files, _FILE_KEY, "left_semi")
        )
        files = files.join(renumbered, _FILE_KEY, "left")
        files = files.withColumn("fingerprint", coalesce("renumbered", "fingerprint"))

    content_key = ["folder", "fingerprint"]
    originals = files.groupBy(*content_key).agg(F.min("file_name").alias("original"))
    return files.join(originals, content_key).selectExpr(
        *_FILE_KEY, "line_count", "byte_count", "nullif(original, file_name) AS copy_of"
    )


def _renumbered_fingerprints(lines: DataFrame) -> DataFrame:
    """Compute each file's fingerprint after renumbering its lines consecutively."""
    hashed = lines.selectExpr(
        *_FILE_KEY,
        "line_no",
        "xxhash64(1, line_text) AS low",
        "xxhash64(2, line_text) AS high",
    )
    slices = shiftright("line_no", _LINES_PER_SLICE_BITS)
    numbered = with_running_aggregates(
        hashed, _FILE_KEY, ["line_no"], slices, {"place": (F.sum, lit(1))}
    )
    return numbered.groupBy(*_FILE_KEY).agg(
        _fingerprint("place", "low", "high").alias("renumbered")
    )


def _fingerprint(*columns: str) -> Column:
    """Aggregate the given columns into a 128-bit hash that is independent of row order."""
    return array(*(bit_xor(xxhash64(lit(seed), *columns)) for seed in (1, 2)))
