"""Stateful streaming jobs that track order status changes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.times import (
    HOUR,
    format_interval,
    period_index,
    period_start,
    shift_time,
)
from tillstream.operators.frames import materialize_with_metrics
from tillstream.operators.ranking import top_rows_per_group
from tillstream.schemas import CONFIRMED, PENDING, SHIPPED, STATUSES, build_schema
from tillstream.silver import WATERMARK_DELAY
from tillstream.sources.files import Folder
from tillstream.sources.tables import BatchId, Table, partition_by_hash
from tillstream.streaming.runner import (
    ROCKSDB_STATE_SETTINGS,
    RunConfig,
    start,
    with_watermark,
)
from tillstream.wire import ensure_decoded_orders

ORDER_STATE_SCHEMA = build_schema(
    order_id="string",
    user_id="string",
    product="string",
    category="string",
    amount="double",
    quantity="integer",
    status="string",
    event_time="timestamp",
    event_count="long",
)
SHIPMENT_SCHEMA = build_schema(
    order_id="string", confirmed_at="timestamp", shipped_at="timestamp", wait_us="long"
)
STUCK_ORDER_SCHEMA = build_schema(
    order_id="string", pending_at="timestamp", deadline="timestamp"
)

ORDER_BUCKETS = 16

_MILESTONES_PER_TASK = 1_000_000
_MILESTONES_SCHEMA = build_schema(
    order_id="string", pending_at="timestamp", progress_at="timestamp"
)


def start_order_state(
    source: DataFrame, run: RunConfig, table: Table
) -> StreamingQuery:
    """Append each order's latest state by event time as `ORDER_STATE_SCHEMA` rows, regardless of arrival order.

    Ties are resolved by the latest Kafka ingest time, then by partition and offset if `source` has them.
    Each trigger writes only changed orders. Read the table through `get_latest_order_states`, and run
    `compact_order_state` alongside the stream to remove superseded rows.
    """
    position_columns = [
        name for name in ("topic_partition", "topic_offset") if name in source.columns
    ]
    sort_columns = ["event_time", "kafka_ingest_time", *position_columns]
    value_columns = ["user_id", "product", "category", "amount", "quantity", "status"]
    states = (
        ensure_decoded_orders(source, keep=position_columns)
        .groupBy("order_id")
        .agg(
            F.max(F.struct(*sort_columns, *value_columns)).alias("newest"),
            F.count("*").alias("event_count"),
        )
        .select("order_id", "newest.*", "event_count")
        .select(*ORDER_STATE_SCHEMA.names)
    )
    return start(states, table.append, run, "update", ROCKSDB_STATE_SETTINGS)


def get_latest_order_states(states: DataFrame) -> DataFrame:
    """Return each order's latest stored state, identified by the highest event count."""
    return top_rows_per_group(states, "order_id", [F.desc("event_count")], 1).drop(
        "position"
    )


def compact_order_state(
    table: Table, bucket: int, buckets: int = ORDER_BUCKETS
) -> None:
    """Keep only the latest state per order in one hash bucket, leaving other buckets' files untouched."""
    table.rewrite(
        partition_by_hash("order_id", buckets), [str(bucket)], get_latest_order_states
    )


def start_shipment_matching(
    source: DataFrame, run: RunConfig, table: Table, longest_wait: int = 6 * HOUR
) -> StreamingQuery:
    """Append one `SHIPMENT_SCHEMA` row for each confirmation and each shipment within `longest_wait` after it.

    Shipments are grouped by order and `longest_wait` interval, with confirmations from that interval
    and the previous one. Aggregation deduplicates events before the only shuffle, binary search finds
    each shipment's confirmations, and Spark evicts a window's state once the watermark passes it.
    """
    event_micros = F.unix_micros("event_time")
    is_shipment = F.col("status") == SHIPPED
    window = F.window(
        "event_time", format_interval(2 * longest_wait), format_interval(longest_wait)
    )
    events_df = with_watermark(
        _filter_status_events(source, [CONFIRMED, SHIPPED])
    ).select(
        "order_id",
        "status",
        window,
        event_micros.alias("at"),
        F.unix_micros(F.current_timestamp()).alias("arrived"),
    )
    event = F.struct("at", "arrived")
    windowed_df = (
        events_df.filter(
            ~is_shipment | (F.col("at") >= F.unix_micros("window.start") + longest_wait)
        )
        .groupBy("order_id", "window")
        .agg(
            F.sort_array(F.collect_set(F.when(~is_shipment, event))).alias(
                "confirmations"
            ),
            F.sort_array(F.collect_set(F.when(is_shipment, event))).alias("shipments"),
            F.max("arrived").alias("now"),
        )
        .withColumns(
            {
                name: _deduplicate_by_event_time(F.col(name))
                for name in ("confirmations", "shipments")
            }
        )
    )

    def with_confirmation_range(shipment: Column) -> Column:
        start_index, end_index = (
            _count_events_before(F.col("confirmations"), shipment["at"] + offset)
            for offset in (-longest_wait, 1)
        )
        return F.struct(
            shipment.alias("shipped"),
            start_index.alias("first"),
            end_index.alias("end"),
        )

    matching_confirmations = F.slice(
        "confirmations", F.col("first") + 1, F.col("end") - F.col("first")
    )
    pairs_df = (
        windowed_df.select(
            "order_id",
            "now",
            "confirmations",
            F.inline(F.transform("shipments", with_confirmation_range)),
        )
        .withColumn("confirmed", F.explode(matching_confirmations))
        .filter(F.greatest("confirmed.arrived", "shipped.arrived") == F.col("now"))
    )
    confirmed_at = F.col("confirmed.at")
    shipped_at = F.col("shipped.at")
    shipments_df = pairs_df.select(
        "order_id",
        F.timestamp_micros(confirmed_at),
        F.timestamp_micros(shipped_at),
        shipped_at - confirmed_at,
    )
    return start(
        shipments_df.toDF(*SHIPMENT_SCHEMA.names),
        table.append,
        run,
        "update",
        ROCKSDB_STATE_SETTINGS,
    )


def start_stuck_order_alerts(
    source: DataFrame,
    run: RunConfig,
    alerts: Table,
    patience: int = HOUR,
    delay: int = WATERMARK_DELAY,
) -> StreamingQuery:
    """Append a `STUCK_ORDER_SCHEMA` row once the watermark passes a still-pending order's deadline.

    The state store keeps every order's earliest pending and non-pending event times, since progress
    counts even if it long predates the pending event. Late events are never dropped: an order that
    arrives after its deadline alerts immediately, and each order alerts at most once.

    Updated orders are also indexed by deadline hour in the checkpoint directory, and each micro-batch
    reads only the hours that the watermark crosses. Timers would require a Python call per order.
    """
    is_pending = F.col("status") == PENDING
    deadline = shift_time("pending_at", patience)
    milestones_df = (
        with_watermark(_filter_status_events(source, STATUSES), delay)
        .groupBy("order_id")
        .agg(
            F.min(F.when(is_pending, F.col("event_time"))).alias("pending_at"),
            F.min(F.when(~is_pending, F.col("event_time"))).alias("progress_at"),
            # An earlier pending event moves the deadline, but the old hour's partition still needs progress updates.
            F.collect_set(
                F.when(
                    is_pending, period_index(shift_time("event_time", patience), HOUR)
                )
            ).alias("hours"),
        )
    )

    def emit_overdue_alerts(updates_df: DataFrame, batch: BatchId) -> None:
        spark = updates_df.sparkSession
        previous_watermark, watermark = (
            run.batch_start(spark, batch.number - lag).watermark for lag in (1, 0)
        )
        index_dir = Folder(spark, f"{run.checkpoint}/agenda")
        first_hour = previous_watermark // HOUR
        current_hour = watermark // HOUR
        min_hour = F.least(F.min("hour"), F.lit(first_hour))
        updates_df, metrics = materialize_with_metrics(
            updates_df, first=min_hour, rows=F.count("*")
        )
        # A retry appends the same orders again, but the duplicates don't affect the result.
        upcoming_df = updates_df.filter(F.col("hour") >= current_hour).withColumn(
            "hour", F.lpad("hour", 9, "0")
        )
        upcoming_df.coalesce(metrics["rows"] // _MILESTONES_PER_TASK + 1).write.parquet(
            index_dir.location, "append", partitionBy="hour"
        )
        if not watermark:
            return
        indexed_df = spark.read.schema(_MILESTONES_SCHEMA).parquet(
            *index_dir.between(f"hour={first_hour:09d}", f"hour={current_hour:09d}")
        )
        in_hour_range = (
            F.regexp_extract("_metadata.file_path", r"(\d+)/[^/]+$", 1)
            .cast("long")
            .between(first_hour, current_hour)
        )
        overdue_df = (
            updates_df.select(*_MILESTONES_SCHEMA.names)
            .union(indexed_df.filter(in_hour_range).select(*_MILESTONES_SCHEMA.names))
            .groupBy("order_id")
            .agg(
                F.min("pending_at").alias("pending_at"),
                F.min("progress_at").alias("progress_at"),
            )
            .filter(
                (F.unix_micros(deadline) < watermark)
                & F.coalesce(F.col("progress_at") > deadline, F.lit(True))
            )
            .select("order_id", "pending_at", deadline.alias("deadline"))
        )
        is_recent = F.col("deadline") >= period_start(F.lit(metrics["first"]), HOUR)
        alerts.append(
            overdue_df.filter(is_recent).join(
                alerts.read().filter(is_recent), "order_id", "left_anti"
            ),
            batch,
        )

    hourly_df = milestones_df.select(
        *_MILESTONES_SCHEMA.names, F.explode("hours").alias("hour")
    )
    return start(hourly_df, emit_overdue_alerts, run, "update", ROCKSDB_STATE_SETTINGS)


def _deduplicate_by_event_time(events: Column) -> Column:
    """Keep the first arrival for each event time in a sorted array of (at, arrived) structs."""
    return F.filter(
        events,
        lambda event, index: ~event["at"].eqNullSafe(F.get(events, index - 1)["at"]),
    )


def _count_events_before(events: Column, cutoff: Column) -> Column:
    """Count the events earlier than `cutoff` in a sorted array, using binary search."""

    def advance(count: Column, bit: Column) -> Column:
        candidate = count + F.pow(F.lit(2), bit).cast("int")
        return F.when(F.get(events, candidate - 1)["at"] < cutoff, candidate).otherwise(
            count
        )

    return F.aggregate(
        F.sequence(F.floor(F.log2(F.size(events) + 1)), F.lit(0)), F.lit(0), advance
    )


def _filter_status_events(source: DataFrame, statuses: Sequence[str]) -> DataFrame:
    """Return events with one of the given statuses, a non-empty order ID and an event time."""
    return ensure_decoded_orders(source).filter(
        (F.col("order_id") != "")
        & F.col("status").isin(*statuses)
        & F.col("event_time").isNotNull()
    )
