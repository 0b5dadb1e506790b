"""Run the bronze and silver streaming queries alongside the dashboard."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql.streaming import StreamingQuery

from tillstream.analytics.dashboard import Dashboard
from tillstream.sources.tables import Table
from tillstream.sources.topics import Topic
from tillstream.streaming.ingest import start_bronze
from tillstream.streaming.processor import BATCHES_PER_COMPACTION, TABLE_TRIGGER
from tillstream.streaming.runner import RunConfig, compact_every
from tillstream.streaming.windows import start_silver


@contextmanager
def table_streams(
    topic: Topic,
    bronze: Table,
    silver: Table,
    checkpoints: str,
    interval: int = TABLE_TRIGGER,
) -> Iterator[list[StreamingQuery]]:
    """Stream the full topic into bronze and silver with separate checkpoints, stopping both queries on exit."""
    with ExitStack() as stack:
        queries = []
        for name, start_query, table in (
            ("bronze", start_bronze, bronze),
            ("silver", start_silver, silver),
        ):
            run = RunConfig(
                f"{checkpoints}/{name}",
                interval,
                compact_every(BATCHES_PER_COMPACTION, table),
            )
            queries.append(start_query(topic.stream(), run, table))
            stack.callback(queries[-1].stop)
        yield queries


def refresh_while_running(
    queries: list[StreamingQuery], refreshes: Iterator[Dashboard]
) -> Iterator[Dashboard]:
    """Yield dashboard refreshes until any query terminates. Failures propagate so stale data isn't shown as live."""
    while not any(query.awaitTermination(0.001) for query in queries):
        yield next(refreshes)
