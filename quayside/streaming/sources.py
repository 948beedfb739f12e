"""File-based streaming sources."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from quayside.frames import clone_session
from quayside.functions.columns import FILE_COL, quoted
from quayside.scratch import new_scratch_dir
from quayside.sources.files import SourceFolder

_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def stream_landing_files(spark: SparkSession, path: str) -> DataFrame:
    """Stream FILE_COL for each new file in a directory. The batch readers parse the contents."""
    # By default, Spark ignores files more than a week older than the most recent one.
    reader = (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .option("maxFileAge", "36500d")
    )
    return SourceFolder(spark, path).rows(reader.load(path), row="0L").select(FILE_COL)


def create_stateful_session(spark: SparkSession) -> SparkSession:
    """Clone the session with a RocksDB state store and one shuffle partition per core.

    State is kept on disk instead of the heap, and each micro-batch checkpoints only its changes.
    Spark cannot coalesce state partitions, so a partition count tuned for large loads is too high.
    """
    session = clone_session(spark)
    session.conf.set(
        "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
    )
    session.conf.set("spark.sql.streaming.stateStore.providerClass", _ROCKSDB_PROVIDER)
    session.conf.set(
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", True
    )
    return session


def replay(
    df: DataFrame,
    start_query: Callable[[DataFrame, str], StreamingQuery],
    num_chunks: int = 3,
) -> None:
    """Backfill a streaming job from a stored table, in chunks of one micro-batch each.

    `start_query(stream, checkpoint)` is called once per chunk. The query processes the available
    data and stops, so every chunk after the first resumes from the checkpoint.
    """
    spark = df.sparkSession
    scratch_dir = new_scratch_dir(spark, "replay")
    chunk_expr = pmod(xxhash64(*map(quoted, df.columns)), lit(num_chunks))
    chunked_df = df.withColumn("__portion", chunk_expr)
    chunked_df.write.parquet(f"{scratch_dir}/waiting", partitionBy="__portion")
    for chunk_id in range(num_chunks):
        pending_dir = scratch_dir / f"waiting/__portion={chunk_id}"
        if pending_dir.exists():
            pending_dir.move_to(scratch_dir / f"arrived/{chunk_id}")
            stream = spark.readStream.schema(df.schema).parquet(
                f"{scratch_dir.pattern}/arrived/*"
            )
            start_query(stream, f"{scratch_dir}/checkpoint").awaitTermination()
