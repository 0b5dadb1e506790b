"""Helpers for starting, stopping and supervising streaming queries."""

import json
import time
from collections.abc import Callable, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.times import MILLISECOND, format_interval
from tillstream.session import (
    SHUFFLE_PARTITIONS_CONF,
    defer_interrupts,
    scoped_settings,
    get_shuffle_partitions,
    get_unset_defaults,
)
from tillstream.silver import WATERMARK_DELAY
from tillstream.sources.files import Folder
from tillstream.sources.tables import BatchId, Table, TableConflictError

Sink = Callable[[DataFrame, BatchId], None]

# For jobs that keep state per order, buyer or product. RocksDB stores state off-heap, and changelog
# checkpointing makes checkpoint cost scale with each micro-batch's changes rather than total state size.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Disable no-data micro-batches, so the watermark only advances when more orders arrive.
SKIP_EMPTY_BATCH_SETTINGS = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}

_FIRST_START_MARKER = "first-start"


class BatchStart(NamedTuple):
    """A micro-batch's start time and watermark, in epoch microseconds. The watermark is 0 if unset."""

    time: int
    watermark: int


@dataclass(frozen=True)
class RunConfig:
    """Checkpoint location and trigger settings for a streaming query.

    With a trigger `interval` (in microseconds), the query runs until stopped; 0 runs micro-batches
    back to back. Without one, it processes the available data and terminates. `after_batch` is
    called with the batch number after each micro-batch's output is written.
    """

    checkpoint: str
    interval: int | None = None
    after_batch: Callable[[int], None] | None = None

    def trigger(self) -> dict:
        if self.interval is None:
            return {"availableNow": True}
        return {"processingTime": format_interval(self.interval)}

    def batch_start(self, spark: SparkSession, batch_number: int) -> BatchStart:
        """Read a micro-batch's start time and watermark from the checkpoint's offset log.

        Spark writes these before running the batch and reuses them on retry.
        """
        if batch_number < 0:
            return BatchStart(0, 0)
        metadata = json.loads(
            Folder(spark, self.checkpoint)
            .read_text(f"offsets/{batch_number}")
            .split("\n")[1]
        )
        return BatchStart(
            metadata["batchTimestampMs"] * MILLISECOND,
            metadata["batchWatermarkMs"] * MILLISECOND,
        )

    def first_start(self, spark: SparkSession) -> int:
        """Return the query's first start time in epoch microseconds.

        The first call stores it in the checkpoint. If the query had already run by then, its start
        time is unknown and is stored as 0.
        """
        checkpoint_dir = Folder(spark, self.checkpoint)
        if not checkpoint_dir.exists(_FIRST_START_MARKER):
            checkpoint_dir.write_once(
                _FIRST_START_MARKER,
                str(0 if checkpoint_dir.names("offsets") else time.time_ns() // 1000),
            )
        return int(checkpoint_dir.read_note(_FIRST_START_MARKER))


def with_watermark(orders: DataFrame, delay: int = WATERMARK_DELAY) -> DataFrame:
    return orders.withWatermark("event_time", format_interval(delay))


def start(
    rows: DataFrame,
    sink: Sink,
    run: RunConfig,
    mode: str = "append",
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a query that writes each micro-batch of `rows` to `sink`. A retry calls `sink` again for that batch.

    `settings` apply to this query only and don't override values already set on the session.
    """
    spark = rows.sparkSession

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        if query_id is None:
            raise RuntimeError(
                "can't identify the stream; PySpark's pinned thread mode must be on"
            )
        sink(batch_df, BatchId(query_id, batch_number))
        if run.after_batch:
            run.after_batch(batch_number)

    writer = rows.writeStream.foreachBatch(process_batch).trigger(**run.trigger())
    # The checkpoint permanently fixes the number of state partitions; adaptive execution can't adjust it.
    defaults = {
        SHUFFLE_PARTITIONS_CONF: str(get_shuffle_partitions(spark)),
        **(settings or {}),
    }
    with scoped_settings(spark, get_unset_defaults(spark, defaults)):
        return writer.start(outputMode=mode, checkpointLocation=run.checkpoint)


def make_upsert_sink(
    table: Table, key_columns: Sequence[str], time_column: str | None = None
) -> Sink:
    """Return a sink for update-mode queries that upserts changed rows into `table` by `key_columns`."""
    return lambda batch_df, batch_id: table.upsert(
        batch_df, key_columns, time_column, batch_id
    )


def compact_every(num_batches: int, *tables: Table) -> Callable[[int], None]:
    """Return an `after_batch` hook that compacts small files every `num_batches` batches; 0 disables it."""

    def compact_if_due(batch_number: int) -> None:
        if num_batches and (batch_number + 1) % num_batches == 0:
            for table in tables:
                # A conflict means a concurrent writer has just rewritten the table.
                with suppress(TableConflictError):
                    table.compact()

    return compact_if_due


def await_all(*queries: StreamingQuery) -> None:
    """Wait for bounded queries to terminate. If one fails, stop the rest."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        stop_all(queries)


def supervise(queries: Sequence[StreamingQuery], poll_seconds: float = 0.2) -> None:
    """Block until any query terminates or the process is interrupted, then stop all `queries`.

    Query failures propagate to the caller. Other queries in the session are not monitored or stopped.
    """
    try:
        with suppress(KeyboardInterrupt), defer_interrupts() as interrupted:
            while not interrupted.is_set() and not any(
                query.awaitTermination(poll_seconds) for query in queries
            ):
                pass
    finally:
        stop_all(queries)


def stop_all(queries: Sequence[StreamingQuery]) -> None:
    for query in queries:
        query.stop()
