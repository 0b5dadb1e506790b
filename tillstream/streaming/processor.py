"""Order stream processor that feeds the bronze table, silver table and a live preview from one topic."""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.times import HOUR, SECOND
from tillstream.sources.tables import Table
from tillstream.sources.topics import Topic
from tillstream.sources.workspace import new_workspace
from tillstream.streaming.ingest import start_bronze
from tillstream.streaming.runner import (
    RunConfig,
    compact_every,
    await_all,
    stop_all,
    supervise,
)
from tillstream.streaming.windows import start_preview, start_silver

TABLE_TRIGGER = 10 * SECOND
PREVIEW_TRIGGER = 15 * SECOND

# A busy live stream compacts its table once an hour.
BATCHES_PER_COMPACTION = HOUR // TABLE_TRIGGER


def start_processor(
    spark: SparkSession,
    topic: Topic,
    bronze: Table,
    silver: Table,
    checkpoints: str,
    *,
    live: bool = True,
    skip_backlog: bool = True,
    through_bronze: bool = False,
    batches_per_compaction: int = BATCHES_PER_COMPACTION,
    preview: Table | None = None,
) -> list[StreamingQuery]:
    """Start the bronze, silver and preview queries. If one fails to start, stop the others.

    Bronze and silver have separate checkpoint directories under `checkpoints`, so they can be rebuilt
    independently. The preview always uses a new checkpoint. If `live` is set, the queries run until
    stopped; otherwise they process the available data and terminate. `skip_backlog` only applies to
    the first start.

    By default each query reads the topic. With `through_bronze`, silver and the preview read the bronze
    table instead. This adds one trigger of latency, but the topic is read and decoded once rather than
    three times, and the tables stay consistent when offsets are lost. Do not change this option after
    the first start.

    Records lost to retention don't stop the processor; `quality.offset_gaps` reports them.
    """
    topic = topic.tolerating_loss()

    def build_run_config(name: str, table: Table) -> RunConfig:
        compaction_hook = compact_every(batches_per_compaction, table)
        return RunConfig(
            f"{checkpoints}/{name}", TABLE_TRIGGER if live else None, compaction_hook
        )

    def read_topic(run: RunConfig) -> DataFrame:
        return topic.stream_from_end(run.checkpoint) if skip_backlog else topic.stream()

    bronze_run = build_run_config("bronze", bronze)
    silver_run = build_run_config("silver", silver)
    preview_run = RunConfig(
        new_workspace(spark, "preview").location, PREVIEW_TRIGGER if live else None
    )
    if through_bronze:
        silver_source = bronze.stream()
        preview_source = bronze.stream(
            bronze.latest_version() + 1 if skip_backlog else 0
        )
    else:
        silver_source = read_topic(silver_run)
        preview_source = read_topic(preview_run)

    queries = [start_bronze(read_topic(bronze_run), bronze_run, bronze)]
    with ExitStack() as on_failure:
        on_failure.callback(stop_all, queries)
        if through_bronze and not live:
            # An availableNow query only reads data present when it starts, so bronze must finish first.
            await_all(*queries)
        queries.append(start_silver(silver_source, silver_run, silver))
        queries.append(start_preview(preview_source, preview_run, preview))
        on_failure.pop_all()
    return queries


def run_processor(
    spark: SparkSession,
    topic: Topic,
    bronze: Table,
    silver: Table,
    checkpoints: str,
    *,
    live: bool = True,
    **options,
) -> None:
    """Start the processor and block until it finishes.

    If `live` is set, it finishes when any query terminates or the user interrupts.
    """
    queries = start_processor(
        spark, topic, bronze, silver, checkpoints, live=live, **options
    )
    if live:
        supervise(queries)
    else:
        await_all(*queries)
