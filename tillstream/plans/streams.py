"""Stateful streaming plans, each run until all retained topic records are processed."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.plans._tables import make_table_factory
from tillstream.schemas import SILVER_SCHEMA
from tillstream.silver import detect_drift, aggregate_revenue_windows
from tillstream.sources.datasets import order_topic
from tillstream.streaming import lifecycle, progress, totals, velocity, windows
from tillstream.streaming.replay import catch_up, replay_in_blocks
from tillstream.wire import decode_orders


def silver_all_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all windows in batch mode, with no watermark, as a baseline for the streaming results."""
    return aggregate_revenue_windows(decode_orders(order_topic(spark, data_dir).read()))


def silver_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the silver stream in append mode and return the windows closed by the watermark."""
    return catch_up(
        order_topic(spark, data_dir), windows.start_silver, SILVER_SCHEMA
    ).read()


def silver_live_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the console preview and return the latest value of every window, including open ones."""
    return catch_up(
        order_topic(spark, data_dir), windows.start_preview, SILVER_SCHEMA
    ).read()


def silver_late_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver from four-hour replay blocks, dropping late orders that arrive behind the watermark."""
    topic = order_topic(spark, data_dir)
    return replay_in_blocks(
        topic, windows.start_silver, SILVER_SCHEMA, close_windows=True
    ).read()


def stream_progress_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver stream's input, dropped, output and state counts per four-hour replay block."""
    open_table = make_table_factory(spark, "logged")
    tables = {
        "silver": open_table("silver", SILVER_SCHEMA),
        "tallies": open_table("tallies", progress.WINDOW_COUNTS_SCHEMA),
    }
    topic = order_topic(spark, data_dir)
    return replay_in_blocks(
        topic, progress.start_logged_silver, progress.PROGRESS_SCHEMA, **tables
    ).read()


def silver_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the windows where silver, built from four-hour replay blocks, undercounts the topic's orders."""
    return detect_drift(
        silver_late_drop(spark, data_dir),
        decode_orders(order_topic(spark, data_dir).read()),
    )


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert silver from four-hour replay blocks, including open windows but dropping late orders."""
    return replay_in_blocks(
        order_topic(spark, data_dir), windows.start_silver_upserts, SILVER_SCHEMA
    ).read()


def stream_dedup_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closed silver windows computed from deduplicated events."""
    return catch_up(
        order_topic(spark, data_dir), windows.start_deduplicated_silver, SILVER_SCHEMA
    ).read()


def stream_sliding_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per category for closed five-minute windows that slide every minute."""
    return catch_up(
        order_topic(spark, data_dir), windows.start_sliding_revenue, SILVER_SCHEMA
    ).read()


def stream_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closed hourly windows per category, each with its peak minute."""
    topic = order_topic(spark, data_dir)
    return catch_up(topic, windows.start_hourly_rollup, windows.HOURLY_REVENUE).read()


def stream_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most ordered products in each closed ten-minute window."""
    topic = order_topic(spark, data_dir)
    return catch_up(topic, windows.start_top_products, windows.TOP_PRODUCT).read()


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closed session windows per buyer, using a 30-minute inactivity gap."""
    return catch_up(
        order_topic(spark, data_dir), windows.start_sessions, windows.SESSION
    ).read()


def stream_approx_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct buyer and order counts for each closed hourly window."""
    topic = order_topic(spark, data_dir)
    return catch_up(topic, windows.start_hourly_reach, windows.HOURLY_REACH).read()


def stream_running_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stream's final running totals by category and status."""
    topic = order_topic(spark, data_dir)
    return catch_up(
        topic, totals.start_running_totals, totals.RUNNING_TOTAL_SCHEMA
    ).read()


def stream_order_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest event for each order, tracked across four-hour replay blocks."""
    topic = order_topic(spark, data_dir)
    return lifecycle.get_latest_order_states(
        replay_in_blocks(
            topic, lifecycle.start_order_state, lifecycle.ORDER_STATE_SCHEMA
        ).read()
    )


def stream_confirm_ship_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join confirmations to the shipments that follow within six hours."""
    topic = order_topic(spark, data_dir)
    return catch_up(
        topic, lifecycle.start_shipment_matching, lifecycle.SHIPMENT_SCHEMA
    ).read()


def stream_stuck_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for orders that were neither confirmed nor shipped within an hour of being placed."""
    topic = order_topic(spark, data_dir)
    return catch_up(
        topic, lifecycle.start_stuck_order_alerts, lifecycle.STUCK_ORDER_SCHEMA
    ).read()


def stream_velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for buyers with five distinct orders in a minute, with a ten-minute cooldown."""
    topic = order_topic(spark, data_dir)
    return catch_up(
        topic, velocity.start_velocity_alerts, velocity.VELOCITY_ALERT
    ).read()
