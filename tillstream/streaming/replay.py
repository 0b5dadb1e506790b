"""Replay a topic's retained records through a streaming job into a new table."""

from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillstream.functions.times import HOUR, period_index
from tillstream.session import (
    SHUFFLE_PARTITIONS_CONF,
    scoped_settings,
    get_shuffle_partitions,
)
from tillstream.sources.parquet_table import ParquetTable
from tillstream.sources.tables import Table
from tillstream.sources.topics import FolderTopic, Topic
from tillstream.sources.workspace import new_workspace
from tillstream.streaming.runner import SKIP_EMPTY_BATCH_SETTINGS, RunConfig, await_all

# Any of this package's `start_*` functions: (records, run, table, **options).
Job = Callable[..., StreamingQuery]

BLOCK_DURATION = 4 * HOUR


def limit_state_partitions(spark: SparkSession, topic: Topic) -> AbstractContextManager:
    """Return a context manager that caps new queries' state partitions at the useful parallelism of `topic`.

    Every partition writes files in every micro-batch. Intended for bounded runs over existing records.
    """
    return scoped_settings(
        spark,
        {
            SHUFFLE_PARTITIONS_CONF: str(
                topic.useful_tasks(get_shuffle_partitions(spark))
            )
        },
    )


def catch_up(topic: Topic, job: Job, schema: StructType, **options) -> Table:
    """Run `job` over all retained records at once, so that none is late, and return its output table."""
    records = topic.stream()
    spark = records.sparkSession
    workspace = new_workspace(spark, "catch-up")
    table = ParquetTable(spark, workspace / "table", schema)
    with limit_state_partitions(spark, topic):
        query = job(records, RunConfig(workspace / "checkpoint"), table, **options)
    await_all(query)
    return table


def replay_in_blocks(
    topic: Topic,
    job: Job,
    schema: StructType,
    *,
    block_length: int = BLOCK_DURATION,
    close_windows: bool = False,
    watch: Callable[[Table], None] = lambda table: None,
    **options,
) -> Table:
    """Run `job` with one micro-batch per non-empty block of broker time, oldest first.

    `close_windows` adds a final empty micro-batch so that an append-mode job emits the windows closed
    by the last block. The `watch` callback receives the output table just before and after the job
    starts and stops, and while each block is in progress.
    """
    records = topic.read()
    spark = records.sparkSession
    workspace = new_workspace(spark, "replay")
    table = ParquetTable(spark, workspace / "table", schema)
    replay_topic = FolderTopic.create(spark, workspace / "topic")
    staged_batches = replay_topic.stage(
        records, period_index("timestamp", block_length)
    )
    watch(table)
    # Disable no-data micro-batches; otherwise timing would determine which orders are late.
    with limit_state_partitions(spark, topic), scoped_settings(
        spark, SKIP_EMPTY_BATCH_SETTINGS
    ):
        query = job(
            replay_topic.stream(),
            RunConfig(workspace / "checkpoint", interval=0),
            table,
            **options,
        )
    try:
        watch(table)
        for staged_batch in staged_batches.values():
            replay_topic.release(staged_batch)
            watch(table)
            query.processAllAvailable()
        if close_windows:
            replay_topic.deliver(records.filter(F.lit(False)))
            query.processAllAvailable()
        watch(table)
    finally:
        query.stop()
    watch(table)
    return table
