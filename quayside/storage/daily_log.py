"""Append-only log partitioned by write date."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from datetime import date
from io import BytesIO
from typing import Any

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    input_file_name,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from quayside.frames import to_arrow_table, empty, from_records, union_all
from quayside.paths import SharedPath
from quayside.storage.data_files import day_of
from quayside.storage.table import Table

BATCH_DATE_COL = "batch_date"

_RECORDS_PER_FILE = 1_000_000


class DailyLog:
    """A plain Parquet dataset partitioned by BATCH_DATE_COL, readable by any tool or as a stream.

    Older partitions can be compacted into a separate table. `read` then loads those dates from the
    compacted table only, and no longer lists their small files.
    """

    def __init__(self, folder: SharedPath, schema: StructType):
        self.folder, self._schema = folder, schema
        self._folded = Table(folder.spark, str(folder / "_folded"))

    def put(self, day: date, name: str, records: Sequence[Mapping[str, Any]]) -> None:
        """Write a few records from the driver, committing them with a file rename.

        This lets runs write concurrently, even when no executors are available. A Spark job is
        needed only if the date has already been compacted.
        """
        if str(day) in self._folded_days():
            self.append(from_records(self.folder.spark, records, self._schema))
            return
        buffer = BytesIO()
        pq.write_table(
            to_arrow_table(records, self._schema).drop_columns(BATCH_DATE_COL), buffer
        )
        (self.folder / f"{BATCH_DATE_COL}={day}/{name}.parquet").create(
            buffer.getvalue()
        )

    def append(self, df: DataFrame) -> None:
        """Append records in bulk, such as logs from other sites."""
        is_late = col(BATCH_DATE_COL).cast("string").isin(*self._folded_days())
        df.filter(~is_late).write.parquet(
            str(self.folder), mode="append", partitionBy=BATCH_DATE_COL
        )
        if not df.filter(is_late).isEmpty():
            self._folded.append(df.filter(is_late))

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        """Read all records, or only the given dates without listing files in other partitions."""
        spark = self.folder.spark
        version = self._folded.version()
        compacted_days = set(map(day_of, version.parts))
        raw_days = self._plain_days()
        requested_days = compacted_days | raw_days if days is None else set(days)
        dfs = (
            [self._folded.read(version.number, days=requested_days)]
            if compacted_days
            else []
        )
        if paths := [
            (self.folder / f"{BATCH_DATE_COL}={day}").pattern
            for day in requested_days & raw_days - compacted_days
        ]:
            reader = spark.read.schema(self._schema).option(
                "basePath", str(self.folder)
            )
            dfs.append(reader.parquet(*paths))
        return union_all(dfs or [empty(spark, self._schema)])

    def fold(self) -> list[str]:
        """Compact small files in all but the latest date partition; return the compacted dates."""
        transaction = self._folded.draft()
        part_counts = Counter(map(day_of, transaction.version.parts))
        older_days = sorted(self._plain_days() | part_counts.keys())[:-1]
        if days_to_compact := [day for day in older_days if part_counts[day] != 1]:
            df = self.read(days_to_compact).withColumn(
                "__file", xxhash64(input_file_name())
            )
            file_count = ceil(count("*") / _RECORDS_PER_FILE).alias("__files")
            # Broadcast the target file counts (one row per date). Rows from the same input file
            # stay together, so compaction never increases a partition's file count.
            with_counts_df = df.join(
                broadcast(df.groupBy(BATCH_DATE_COL).agg(file_count)), BATCH_DATE_COL
            )
            repartitioned_df = with_counts_df.repartition(
                BATCH_DATE_COL, pmod("__file", "__files")
            )
            transaction.replace_days(
                repartitioned_df.select(self._schema.names),
                BATCH_DATE_COL,
                days_to_compact,
            ).publish()
        return days_to_compact

    def _plain_days(self) -> set[str]:
        return {
            day_of(entry.name) for entry in self.folder.children(f"{BATCH_DATE_COL}=*")
        }

    def _folded_days(self) -> set[str]:
        return set(map(day_of, self._folded.version().parts))
