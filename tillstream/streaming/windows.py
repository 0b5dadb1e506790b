"""Streaming aggregations of orders over watermarked event-time windows.

Partial aggregation runs within each input partition before the shuffle, so a skewed
category, product or buyer adds one row per task to its window rather than one per order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.money import finite_sum, sum_or_zero
from tillstream.functions.sketches import distinct_sketch
from tillstream.functions.times import HOUR, MINUTE, format_interval
from tillstream.operators.ranking import top_rows_per_group
from tillstream.schemas import ORDER_EVENT_SCHEMA, SILVER_KEY, build_schema
from tillstream.silver import WINDOW_DURATION, aggregate_revenue_windows
from tillstream.sources.tables import BatchId, Table
from tillstream.streaming.runner import (
    ROCKSDB_STATE_SETTINGS,
    SKIP_EMPTY_BATCH_SETTINGS,
    RunConfig,
    start,
    make_upsert_sink,
    with_watermark,
)
from tillstream.wire import ensure_decoded_orders

PREVIEW_ROWS = 20

HOURLY_REVENUE = build_schema(
    hour_start="timestamp",
    category="string",
    total_revenue="double",
    order_count="long",
    active_minutes="long",
    peak_orders="long",
    peak_minute="timestamp",
)
TOP_PRODUCT = build_schema(
    window_start="timestamp",
    position="integer",
    product="string",
    orders="long",
    revenue="double",
)
SESSION = build_schema(
    user_id="string",
    session_start="timestamp",
    session_end="timestamp",
    orders="long",
    revenue="double",
    units="long",
)
HOURLY_REACH = build_schema(
    hour_start="timestamp", event_count="long", buyers="long", order_ids="long"
)


def start_silver(source: DataFrame, run: RunConfig, silver: Table) -> StreamingQuery:
    """Append each revenue window once the watermark closes it. Late orders for closed windows are dropped."""
    return start(
        aggregate_revenue_windows(with_watermark(ensure_decoded_orders(source))),
        silver.append,
        run,
    )


def start_silver_upserts(
    source: DataFrame, run: RunConfig, silver: Table
) -> StreamingQuery:
    """Upsert every window that a micro-batch changes, so that readers also see open windows."""
    windows = aggregate_revenue_windows(with_watermark(ensure_decoded_orders(source)))
    return start(
        windows, make_upsert_sink(silver, SILVER_KEY, "window_start"), run, "update"
    )


def start_preview(
    source: DataFrame, run: RunConfig, latest: Table | None = None
) -> StreamingQuery:
    """Print the most recent windows updated by each trigger, and upsert all updates into `latest` if given."""

    def preview_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        batch_df.persist()
        try:
            if latest is None:
                # Spark only commits aggregation state for partitions that are fully consumed.
                batch_df.count()
            else:
                latest.upsert(batch_df, SILVER_KEY, "window_start", batch_id)
            print(f"Windows changed by trigger {batch_id.number}")
            batch_df.orderBy(F.desc("window_start"), "category").show(
                PREVIEW_ROWS, truncate=False
            )
        finally:
            batch_df.unpersist()

    return start(
        aggregate_revenue_windows(with_watermark(ensure_decoded_orders(source))),
        preview_batch,
        run,
        "update",
        SKIP_EMPTY_BATCH_SETTINGS,
    )


def start_deduplicated_silver(
    source: DataFrame, run: RunConfig, silver: Table
) -> StreamingQuery:
    """Like `start_silver`, but deduplicate events on all payload fields first.

    Uses `groupBy` because streaming `dropDuplicates` would shuffle every duplicate of an event
    to one task. An event is evicted from state when the watermark closes its window.
    """
    minute_window = F.window("event_time", format_interval(WINDOW_DURATION))
    events = (
        with_watermark(ensure_decoded_orders(source))
        .groupBy(minute_window, *ORDER_EVENT_SCHEMA.names)
        .count()
    )
    deduplicated = events.select(
        F.window_time("window").alias("event_time"), "category", "amount", "quantity"
    )
    return start(
        aggregate_revenue_windows(deduplicated),
        silver.append,
        run,
        settings=ROCKSDB_STATE_SETTINGS,
    )


def start_sliding_revenue(
    source: DataFrame,
    run: RunConfig,
    table: Table,
    length: int = 5 * MINUTE,
    slide: int = MINUTE,
) -> StreamingQuery:
    """Append the silver metrics over sliding windows, for a smoother revenue series."""
    windows = aggregate_revenue_windows(
        with_watermark(ensure_decoded_orders(source)), length=length, slide=slide
    )
    return start(windows, table.append, run)


def start_hourly_rollup(
    source: DataFrame, run: RunConfig, table: Table
) -> StreamingQuery:
    """Append `HOURLY_REVENUE` rows, rolled up from closed one-minute windows within the same query."""
    minute_totals = (
        with_watermark(ensure_decoded_orders(source))
        .groupBy(F.window("event_time", format_interval(WINDOW_DURATION)), "category")
        .agg(F.sum("amount").alias("revenue"), F.count("*").alias("orders"))
        .withColumn("minute", F.col("window.start"))
    )
    peak_sort_key = F.struct("orders", -F.unix_micros("minute"))
    hourly_totals = minute_totals.groupBy(
        F.window("window", format_interval(HOUR)), "category"
    ).agg(
        F.sum("revenue").alias("total_revenue"),
        F.sum("orders").alias("order_count"),
        F.count("*").alias("active_minutes"),
        F.max("orders").alias("peak_orders"),
        F.max_by("minute", peak_sort_key).alias("peak_minute"),
    )
    output_df = hourly_totals.withColumn("hour_start", F.col("window.start")).select(
        *HOURLY_REVENUE.names
    )
    return start(output_df, table.append, run)


def start_top_products(
    source: DataFrame,
    run: RunConfig,
    table: Table,
    length: int = 10 * MINUTE,
    places: int = 3,
) -> StreamingQuery:
    """Append the top products by order count in each closed window as `TOP_PRODUCT` rows."""
    orders = ensure_decoded_orders(source).filter(F.col("product").isNotNull())
    sales = (
        with_watermark(orders)
        .groupBy(F.window("event_time", format_interval(length)), "product")
        .agg(F.count("*").alias("orders"), finite_sum("amount").alias("revenue"))
        .withColumn("window_start", F.col("window.start"))
    )

    def write_top_products(batch_df: DataFrame, batch_id: BatchId) -> None:
        # All rows for a window are emitted in the same micro-batch, so its ranking is complete.
        top_products = top_rows_per_group(
            batch_df, "window_start", [F.desc("orders"), F.asc("product")], places
        )
        table.append(top_products.select(*TOP_PRODUCT.names), batch_id)

    return start(sales, write_top_products, run, settings=ROCKSDB_STATE_SETTINGS)


def start_sessions(
    source: DataFrame, run: RunConfig, table: Table, gap: int = 30 * MINUTE
) -> StreamingQuery:
    """Append a `SESSION` row per closed session. A session groups a buyer's consecutive orders at most `gap` apart."""
    orders = ensure_decoded_orders(source).filter(F.col("user_id").isNotNull())
    sessions = (
        with_watermark(orders)
        .groupBy("user_id", F.session_window("event_time", format_interval(gap)))
        .agg(
            F.count("*").alias("orders"),
            finite_sum("amount").alias("revenue"),
            sum_or_zero("quantity").alias("units"),
        )
        .withColumns(
            {
                f"session_{bound}": F.col("session_window")[bound]
                for bound in ("start", "end")
            }
        )
    )
    # Merge sessions locally; otherwise every order for a hot key (e.g. a reseller) is shuffled to one task.
    local_merge_settings = {
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
    }
    return start(
        sessions.select(*SESSION.names),
        table.append,
        run,
        settings=ROCKSDB_STATE_SETTINGS | local_merge_settings,
    )


def start_hourly_reach(
    source: DataFrame, run: RunConfig, table: Table
) -> StreamingQuery:
    """Append hourly event counts and approximate distinct buyer and order counts as `HOURLY_REACH` rows.

    The state for each open window is two fixed-size HyperLogLog sketches and a count.
    """
    hourly_counts = (
        with_watermark(ensure_decoded_orders(source))
        .groupBy(F.window("event_time", format_interval(HOUR)))
        .agg(
            F.count("*").alias("event_count"),
            F.hll_sketch_estimate(distinct_sketch("user_id")).alias("buyers"),
            F.hll_sketch_estimate(distinct_sketch("order_id")).alias("order_ids"),
        )
        .withColumn("hour_start", F.col("window.start"))
    )
    return start(hourly_counts.select(*HOURLY_REACH.names), table.append, run)
