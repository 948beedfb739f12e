"""Exactly-once streaming writes to a table."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quayside.paths import SharedPath
from quayside.storage.draft import TableTransaction
from quayside.storage.table import Table


def write_stream(
    stream: DataFrame,
    checkpoint: str,
    table: Table,
    stage_batch: Callable[[DataFrame], TableTransaction],
    *,
    output_mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Commit the transaction on `table` that `stage_batch` returns for each micro-batch.

    Each commit records the batch ID as an idempotency token, so a batch that Spark replays after
    a crash is skipped.
    """

    def commit_batch(batch_df: DataFrame, stream_id: str, batch_id: int) -> None:
        if table.version().receipts.get(stream_id) != batch_id:
            stage_batch(batch_df).publish({stream_id: batch_id})
        elif output_mode != "append":
            # A streaming aggregation commits its state only when its output is consumed.
            batch_df.write.format("noop").mode("append").save()

    return for_each_batch(
        stream, checkpoint, commit_batch, output_mode=output_mode, every=every
    )


def for_each_batch(
    stream: DataFrame,
    checkpoint: str,
    handler: Callable[[DataFrame, str, int], object],
    *,
    output_mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Call `handler(batch_df, stream_id, batch_id)` for each micro-batch.

    `every` is the trigger interval, such as '1 minute'; by default the query processes all
    available data and stops. The stream ID is stored in the checkpoint, so starting from a new
    checkpoint produces a new ID.
    """
    metadata_path = SharedPath(stream.sparkSession, checkpoint) / "metadata"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        handler(batch_df, json.loads(metadata_path.read_bytes())["id"], batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.outputMode(output_mode).trigger(**trigger)
    return (
        writer.option("checkpointLocation", checkpoint)
        .foreachBatch(process_batch)
        .start()
    )
