"""Velocity alerts for buyers who place many distinct orders within a short time."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.times import MINUTE, floor_div, format_interval, shift_time
from tillstream.operators.bursts import (
    burst_instants,
    overlapping_periods,
    throttle_events,
)
from tillstream.operators.frames import materialize_with_metrics
from tillstream.schemas import build_schema
from tillstream.sources.tables import BatchId, Table
from tillstream.streaming.runner import (
    ROCKSDB_STATE_SETTINGS,
    SKIP_EMPTY_BATCH_SETTINGS,
    RunConfig,
    start,
)
from tillstream.wire import ensure_decoded_orders

VELOCITY_ALERT = build_schema(
    user_id="string", alert_time="timestamp", recent_orders="long"
)


@dataclass(frozen=True)
class VelocityRule:
    """Alert on `min_orders` distinct orders within `span`, with a cooldown of `quiet` between alerts.

    `memory` controls state retention: orders processed less than `memory` apart are evaluated
    together, regardless of their event times.
    """

    min_orders: int = 5
    span: int = MINUTE
    quiet: int = 10 * MINUTE
    memory: int = 30 * MINUTE


def start_velocity_alerts(
    source: DataFrame,
    run: RunConfig,
    alerts: Table,
    rule: VelocityRule = VelocityRule(),
) -> StreamingQuery:
    """Append `VELOCITY_ALERT` rows in the same micro-batch that completes a burst.

    State is keyed by buyer and time block, which spreads out hot keys and deduplicates resent orders
    before the shuffle. It expires by processing time, so no order is dropped as late and one producer's
    clock skew can't affect other buyers. Previous alerts are read back from the `alerts` table.
    """
    first_start = run.first_start(source.sparkSession)
    event_micros = F.unix_micros("event_time").alias("at")
    arrival_time = F.current_timestamp().alias("arrived")
    orders = (
        ensure_decoded_orders(source)
        .dropna(subset=["user_id", "event_time"])
        .select(
            F.col("user_id").alias("key"),
            F.col("order_id").alias("item"),
            event_micros,
            arrival_time,
        )
    )

    def write_alerts(events: DataFrame, batch_id: BatchId) -> None:
        events, bounds = materialize_with_metrics(
            events, first=F.min("at") - rule.quiet, last=F.max("at") + rule.quiet
        )
        if bounds["first"] is None:
            return
        in_range = F.col("alert_time").between(
            *(F.timestamp_micros(F.lit(bounds[name])) for name in ("first", "last"))
        )
        prior_alerts = (
            alerts.read()
            .filter(in_range)
            .select("user_id", F.unix_micros("alert_time"))
            .toDF("key", "at")
        )
        new_alerts = throttle_events(
            burst_instants(events, rule.span, rule.min_orders), prior_alerts, rule.quiet
        )
        alerts.append(
            new_alerts.select("key", F.timestamp_micros("at"), "items").toDF(
                *VELOCITY_ALERT.names
            ),
            batch_id,
        )

    events = _select_burst_candidates(
        _aggregate_order_blocks(orders, rule, first_start), rule, first_start
    )
    return start(
        events,
        write_alerts,
        run,
        "update",
        ROCKSDB_STATE_SETTINGS | SKIP_EMPTY_BATCH_SETTINGS,
    )


def _assign_arrival_windows(
    orders: DataFrame, retention: int, first_start: int
) -> DataFrame:
    """Return one row per order and open processing-time `window`.

    Windows last twice `retention` and slide by `retention`, starting at `first_start`. The older of two
    open windows groups new orders with those read before the newer one opened. At first there are no
    earlier orders, so the initial backlog is shuffled and stored for only one window.
    """
    first_window_start = F.timestamp_micros(F.lit(first_start))
    window = F.window(
        "arrived",
        *map(format_interval, (2 * retention, retention, first_start % retention))
    )
    return (
        # Clamp the arrival time so that every order gets a window even if the clock moves backwards.
        orders.withColumn("arrived", F.greatest("arrived", first_window_start))
        .withWatermark("arrived", format_interval(MINUTE))
        .select("*", window)
        .filter(F.col("window.start") >= first_window_start)
    )


def _aggregate_order_blocks(
    orders: DataFrame, rule: VelocityRule, first_start: int
) -> DataFrame:
    """Aggregate `orders` into state keyed by buyer, event-time block (two periods) and arrival window.

    An order is stored only in its own block. A burst containing it may extend into the nearest adjacent
    block, which only counts the order. That updates the adjacent block's row, so Spark emits both blocks.
    """
    event_micros = F.col("at")
    block = F.col("block")
    block_length = 2 * rule.span
    blocks_in_span = F.array(
        floor_div(event_micros - rule.span, block_length),
        floor_div(event_micros + rule.span, block_length),
    )

    def period_if_changed(period: Column) -> Column:
        last_arrival = F.max(
            F.when(F.array_contains("periods", period), F.col("arrived"))
        )
        return F.when(last_arrival >= F.current_timestamp(), period)

    return (
        _assign_arrival_windows(orders, rule.memory, first_start)
        .withColumn("periods", overlapping_periods(event_micros, rule.span))
        .withColumn("block", F.explode(blocks_in_span))
        .withColumn(
            "order",
            F.when(
                floor_div(event_micros, block_length) == block, F.struct("item", "at")
            ),
        )
        .groupBy("key", "block", "window")
        .agg(
            F.collect_set("order").alias("orders"),
            F.count("*").alias("orders_nearby"),
            # A block's orders can count toward bursts in its own two periods and in the next one.
            F.array(
                *(period_if_changed(2 * block + offset) for offset in range(3))
            ).alias("changed_periods"),
        )
    )


def _select_burst_candidates(
    blocks: DataFrame, rule: VelocityRule, first_start: int
) -> DataFrame:
    """Return orders that may belong to a burst, one row per order and period changed by the micro-batch."""
    # The older of two open windows is a superset of the newer one. The first window has no predecessor.
    in_first_window = F.unix_micros("window.start") == first_start
    in_older_window = in_first_window | (
        F.current_timestamp() >= shift_time("window.start", rule.memory)
    )
    periods = F.array_intersect(
        overlapping_periods(F.col("at"), rule.span), "changed_periods"
    )
    return (
        blocks.filter(in_older_window & (F.col("orders_nearby") >= rule.min_orders))
        .select("key", "changed_periods", F.inline("orders"))
        .select("key", F.explode(periods).alias("period"), "item", "at")
    )
