"""The silver table: revenue per minute and category, and the batch jobs that backfill or repair it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.money import sum_or_zero
from tillstream.functions.times import MINUTE, format_interval, micros_between
from tillstream.operators.frames import materialize, union_all
from tillstream.operators.joins import null_safe_join_condition
from tillstream.schemas import SILVER_SCHEMA, SILVER_KEY
from tillstream.sources.tables import Table

WINDOW_DURATION = MINUTE

# How far event time must advance past a window's end before a stream closes the window.
WATERMARK_DELAY = 2 * MINUTE


def aggregate_revenue_windows(
    orders_df: DataFrame,
    *extra_aggs: Column,
    length: int = WINDOW_DURATION,
    slide: int | None = None,
) -> DataFrame:
    """Aggregate batch or streaming orders into silver rows, skipping orders with a null event time.

    `amount` is the order total, so it isn't multiplied by `quantity`. A NaN amount propagates
    to its window's monetary aggregates rather than silently understating them.
    """
    window = F.window(
        "event_time", format_interval(length), format_interval(slide or length)
    )
    aggregated_df = orders_df.groupBy(window, "category").agg(
        F.sum("amount").alias("total_revenue"),
        F.count("*").alias("order_count"),
        F.avg("amount").alias("avg_order_value"),
        F.max("amount").alias("max_order_value"),
        F.sum("quantity").alias("total_units_sold"),
        *extra_aggs,
    )
    window_bounds = [
        F.col("window")[bound].alias(f"window_{bound}") for bound in ("start", "end")
    ]
    return aggregated_df.select(*window_bounds, *aggregated_df.columns[1:])


def backfill(silver: Table, bronze_df: DataFrame) -> None:
    """Overwrite silver with windows computed from all of bronze, including late orders and open windows."""
    silver.overwrite(aggregate_revenue_windows(bronze_df), "window_start")


def is_delayed(max_delay: int = WATERMARK_DELAY) -> Column:
    """Return a predicate for orders that reached the broker more than `max_delay` after their event time."""
    return F.coalesce(
        micros_between("event_time", "kafka_ingest_time") > max_delay, F.lit(False)
    )


def filter_to_closed_windows(bronze_df: DataFrame, silver_df: DataFrame) -> DataFrame:
    """Return orders before the end of the latest silver window. Later windows are left for the stream to write."""
    return bronze_df.filter(
        F.col("event_time") < silver_df.agg(F.max("window_end")).scalar()
    )


def repair(
    silver: Table, bronze_df: DataFrame, max_delay: int = WATERMARK_DELAY
) -> DataFrame:
    """Upsert the windows that contain a delayed order, and return them as an audit record.

    The windows are recomputed from `bronze_df` rather than incremented, so the repair is idempotent.
    Only the affected dates are rewritten. `bronze_df` may be filtered to whole event dates to repair only
    those, and must be filtered with `filter_to_closed_windows` if a stream is still appending to silver.
    The result adds the columns `delayed_orders` and `action` ("inserted" or "updated").
    """
    affected_df = aggregate_revenue_windows(
        bronze_df, F.count_if(is_delayed(max_delay)).alias("delayed_orders")
    ).filter(F.col("delayed_orders") > 0)
    existing_df = silver.read().select(*SILVER_KEY, F.lit("updated").alias("action"))
    repaired_df = materialize(
        affected_df.join(
            existing_df,
            null_safe_join_condition(affected_df, existing_df, SILVER_KEY),
            "left",
        ).select(
            affected_df["*"], F.coalesce("action", F.lit("inserted")).alias("action")
        )
    )
    silver.upsert(repaired_df.select(*SILVER_SCHEMA.names), SILVER_KEY, "window_start")
    return repaired_df


def detect_drift(silver_df: DataFrame, bronze_df: DataFrame) -> DataFrame:
    """Return the windows whose order counts differ between silver and bronze, regardless of cause.

    `state` is "missing" (not in silver, which includes open windows), "short" or "excess". Counts are
    compared rather than revenue because floating-point sums depend on summation order.
    """
    actual_df = silver_df.select(
        *SILVER_KEY, F.col("order_count").alias("silver_orders")
    )
    expected_df = aggregate_revenue_windows(bronze_df).select(
        *SILVER_KEY, F.col("order_count").alias("bronze_orders")
    )
    silver_count = F.col("silver_orders")
    bronze_count = F.col("bronze_orders")
    drift_state = (
        F.when(silver_count == 0, "missing")
        .when(silver_count < bronze_count, "short")
        .otherwise("excess")
    )
    return (
        union_all([actual_df, expected_df])
        .groupBy(*SILVER_KEY)
        .agg(
            sum_or_zero(silver_count).alias("silver_orders"),
            sum_or_zero(bronze_count).alias("bronze_orders"),
        )
        .filter(silver_count != bronze_count)
        .withColumn("state", drift_state)
    )
