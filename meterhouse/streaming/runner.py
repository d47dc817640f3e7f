"""Shared Structured Streaming helpers for file sources and checkpointed queries."""

from __future__ import annotations

import json
from collections.abc import Callable
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from meterhouse.model import Table, to_ddl
from meterhouse.session import SHUFFLE_PARTITIONS, shuffle_partitions
from meterhouse.sources.files import HadoopFileSystem
from meterhouse.sources.scratch import scratch_scope
from meterhouse.sources.warehouse import Warehouse

BATCH_BYTES_SETTING = "spark.meterhouse.bytesPerBatch"
DEFAULT_BATCH_BYTES = 256 * 1024**3

# Starting a stream touches session-wide state, so only one thread may start a stream at a time.
_START_LOCK = Lock()


def file_stream(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that picks up every unprocessed file in size-limited micro-batches.

    By default Spark reads the entire backlog at once and skips files over a week older than the newest.
    """
    batch_bytes = spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES))
    return spark.readStream.options(
        maxFileAge="36500d", recursiveFileLookup="true", maxBytesPerTrigger=batch_bytes
    )


def read_path_stream(spark: SparkSession, inbox: str) -> DataFrame:
    """Stream the ``path`` of each file that arrives under ``inbox`` without reading its content."""
    schema = "path string, modificationTime timestamp, length long, content binary"
    return (
        file_stream(spark)
        .format("binaryFile")
        .schema(schema)
        .load(inbox)
        .select("path")
    )


def read_row_stream(spark: SparkSession, inbox: str, table: Table) -> DataFrame:
    """Stream rows from the Parquet files that arrive under ``inbox``, using the schema of ``table``."""
    return file_stream(spark).schema(to_ddl(table.stored_columns)).parquet(inbox)


def run_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
    output_mode: str = "append",
    every: str | None = None,
) -> None:
    """Run ``process_batch`` on all available data and stop, or keep triggering at ``every`` (e.g. '1 minute').

    The checkpoint is stored in the warehouse under ``name``, so the next run resumes from it. After a
    failure, the batch is replayed with the same commit label, so ``process_batch`` must be idempotent.
    Batch IDs restart if the checkpoint is lost, so the label also includes the checkpoint's query ID.
    """
    checkpoint_dir = f"{warehouse.folder}/_streams/{name}-{warehouse.generation}"

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = json.loads(
            HadoopFileSystem(warehouse.spark).read_text(f"{checkpoint_dir}/metadata")
        )["id"]
        with scratch_scope():
            process_batch(batch_df, f"{name}-{query_id}-{batch_id}")

    with _START_LOCK:
        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .option("checkpointLocation", checkpoint_dir)
            .foreachBatch(run_batch)
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        )
        query = (
            writer.start()
            if output_mode == "append"
            else _start_with_capped_state_stores(warehouse.spark, writer)
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _start_with_capped_state_stores(
    spark: SparkSession, writer: DataStreamWriter
) -> StreamingQuery:
    """Start a streaming aggregation with at most one state store per core.

    Spark creates one state store per shuffle partition and commits all of them in every micro-batch.
    The partition count is tuned for the fact table, while the state holds only aggregates. The query
    copies the session config on startup, so the original value can be restored immediately.
    """
    original_partitions = shuffle_partitions(spark)
    spark.conf.set(
        SHUFFLE_PARTITIONS,
        min(original_partitions, spark.sparkContext.defaultParallelism),
    )
    try:
        return writer.start()
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, original_partitions)
