"""Silver stream with per-batch progress metrics, for detecting a stalled watermark or growing state."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.money import sum_or_zero
from tillstream.functions.times import MILLISECOND, floor_time, shift_time
from tillstream.operators.frames import materialize, union_all
from tillstream.schemas import SILVER_SCHEMA, build_schema
from tillstream.silver import WINDOW_DURATION, aggregate_revenue_windows
from tillstream.sources.tables import BatchId, Table
from tillstream.streaming.runner import (
    SKIP_EMPTY_BATCH_SETTINGS,
    RunConfig,
    start,
    with_watermark,
)
from tillstream.wire import decode_orders, classify_records

# Record outcomes in order of precedence. Each record is counted under the first match.
OUTCOMES = ("rejected_records", "untimed_orders", "late_orders", "counted_orders")

PROGRESS_SCHEMA = build_schema(
    delivery="integer",
    records="long",
    **dict.fromkeys(OUTCOMES, "long"),
    watermark="timestamp",
    written_windows="long",
    open_windows="long",
    duration_ms="long",
)
WINDOW_COUNTS_SCHEMA = build_schema(
    delivery="integer",
    outcome="string",
    window_end="timestamp",
    category="string",
    records="long",
)


def start_logged_silver(
    records: DataFrame, run: RunConfig, log: Table, silver: Table, tallies: Table
) -> StreamingQuery:
    """Like `start_silver`, but also append a `PROGRESS_SCHEMA` row to `log` for each non-empty micro-batch.

    Spark's built-in progress metrics count dropped windows rather than orders, and are lost on restart.
    `tallies` receives the same counts per window (`WINDOW_COUNTS_SCHEMA`), showing where orders were dropped.
    """
    closed_windows = aggregate_revenue_windows(with_watermark(decode_orders(records)))
    classified_records = classify_records(records).select(
        F.isnotnull("rejected").alias("rejected"),
        shift_time(floor_time("event_time", WINDOW_DURATION), WINDOW_DURATION).alias(
            "window_end"
        ),
        "category",
    )
    rejected, untimed, late, counted = OUTCOMES
    is_window = F.isnull("rejected")
    window_end = F.col("window_end")

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        batch_starts = [
            run.batch_start(batch_df.sparkSession, batch_id.number - lag)
            for lag in (0, 1)
        ]
        # Spark closes windows using this batch's watermark, but drops late orders using the previous batch's.
        watermark, late_cutoff = (
            F.timestamp_micros(F.lit(metadata.watermark or None))
            for metadata in batch_starts
        )
        batch_df = materialize(
            batch_df.groupBy(batch_df.columns).agg(F.count("*").alias("records"))
        )
        silver.append(batch_df.filter(is_window).select(*SILVER_SCHEMA.names), batch_id)

        outcome = (
            F.when(F.col("rejected"), rejected)
            .when(window_end.isNull(), untimed)
            .when(window_end <= late_cutoff, late)
        )
        labels = {
            "delivery": F.lit(batch_id.number),
            "outcome": outcome.otherwise(counted),
        }
        window_counts = batch_df.filter(~is_window).withColumns(labels)
        tallies.append(window_counts.select(*WINDOW_COUNTS_SCHEMA.names), batch_id)

        open_counts = tallies.read().filter(
            (F.col("outcome") == counted)
            & F.coalesce(window_end > watermark, F.lit(True))
        )
        metrics = {
            "delivery": F.lit(batch_id.number),
            "records": sum_or_zero("records"),
            **{
                name: sum_or_zero(F.when(F.col("outcome") == name, F.col("records")))
                for name in OUTCOMES
            },
            "watermark": watermark,
            "written_windows": batch_df.filter(is_window).groupBy().count().scalar(),
            "open_windows": open_counts.select(window_end, "category")
            .distinct()
            .groupBy()
            .count()
            .scalar(),
            "duration_ms": F.greatest(
                F.unix_millis(F.current_timestamp())
                - batch_starts[0].time // MILLISECOND,
                F.lit(0),
            ),
        }
        progress_df = window_counts.agg(
            *(metric.alias(name) for name, metric in metrics.items())
        )
        log.append(progress_df.filter(F.col("records") > 0), batch_id)

    return start(
        union_all([closed_windows, classified_records]),
        write_batch,
        run,
        settings=SKIP_EMPTY_BATCH_SETTINGS,
    )
