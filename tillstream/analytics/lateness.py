"""Analysis of ingestion lag and of late orders dropped by the silver stream's watermark.

Bronze records when each order reached the broker, so the stream's late-data filtering can be
reconstructed in batch: trigger N determines lateness from the event times seen through trigger N - 2.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.money import finite_or_null, finite_sum, sum_or_zero
from tillstream.functions.times import (
    DAY,
    HOUR,
    MILLISECOND,
    SECOND,
    floor_div,
    floor_time,
    micros_between,
    period_index,
    shift_time,
    utc_date,
)
from tillstream.operators.joins import join_dimension
from tillstream.operators.percentiles import exact_percentiles
from tillstream.silver import WATERMARK_DELAY, WINDOW_DURATION
from tillstream.streaming.processor import TABLE_TRIGGER

CANDIDATE_DELAY_SECONDS = (0, 30, 60, 120, 300, 600, 1800, 3600)
LAG_PERCENTS = (50, 95, 99)

_ORDER_OUTCOMES = ("untimed", "late", "silver", "open")


def with_horizon(
    bronze: DataFrame, trigger: int = TABLE_TRIGGER, clock: Column | str = "event_time"
) -> DataFrame:
    """Add `window_end` and `horizon`, the maximum `clock` value from which the row's watermark is derived.

    The running maximum is computed over one row per trigger, partitioned by day and carried forward across days.
    """
    orders = bronze.withColumn("slot", period_index("kafka_ingest_time", trigger))
    trigger_max = orders.groupBy("slot").agg(F.max(clock).alias("peak"))
    lookup_row = F.struct(
        "slot", F.lit(None).cast("timestamp").alias("peak"), F.lit(True).alias("asks")
    )
    update_row = F.struct(
        (F.col("slot") + 2).alias("slot"), "peak", F.lit(False).alias("asks")
    )
    timeline = trigger_max.select(F.inline(F.array(lookup_row, update_row))).withColumn(
        "day", floor_div(F.col("slot") * trigger, DAY)
    )
    prior_days_window = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    daily_max = timeline.groupBy("day").agg(F.max("peak").alias("peak"))
    prior_days_max = daily_max.select(
        "day", F.max("peak").over(prior_days_window).alias("peak")
    )
    intraday_window = Window.partitionBy("day").orderBy(F.asc_nulls_first("slot"))
    horizons = (
        timeline.unionByName(prior_days_max, allowMissingColumns=True)
        .withColumn("horizon", F.max("peak").over(intraday_window))
        .filter("asks")
        .select("slot", "horizon")
    )
    window_end = shift_time(floor_time("event_time", WINDOW_DURATION), WINDOW_DURATION)
    return (
        join_dimension(orders, horizons, "slot")
        .drop("slot")
        .withColumn("window_end", window_end)
    )


def late_orders(bronze: DataFrame, delay: int = WATERMARK_DELAY) -> DataFrame:
    """Return the bronze orders that the live silver stream dropped as late, with the watermark in effect."""
    watermark = floor_time(shift_time("horizon", -delay), MILLISECOND).alias(
        "watermark"
    )
    late = with_horizon(bronze).filter(_is_window_closed("horizon", delay))
    return late.select(
        "order_id",
        "category",
        "amount",
        "event_time",
        "kafka_ingest_time",
        "window_end",
        watermark,
    )


def reconcile(bronze: DataFrame, delay: int = WATERMARK_DELAY) -> DataFrame:
    """Break down each category's bronze rows and revenue by outcome: no event time, late, in silver or open window."""
    max_event_time = bronze.agg(F.max("event_time")).scalar()
    outcome = (
        F.when(F.col("event_time").isNull(), "untimed")
        .when(_is_window_closed("horizon", delay), "late")
        .when(_is_window_closed(max_event_time, delay), "silver")
        .otherwise("open")
    )
    has_outcome = {name: F.col("fate") == name for name in _ORDER_OUTCOMES}
    return (
        with_horizon(bronze)
        .select("category", "amount", outcome.alias("fate"))
        .groupBy("category")
        .agg(
            F.count("*").alias("bronze_rows"),
            *(
                F.count_if(condition).alias(f"{name}_rows")
                for name, condition in has_outcome.items()
            ),
            finite_sum("amount").alias("bronze_revenue"),
            *(
                _revenue_if(condition).alias(f"{name}_revenue")
                for name, condition in has_outcome.items()
            ),
        )
    )


def delay_tradeoff(
    bronze: DataFrame, delay_seconds: Sequence[int] = CANDIDATE_DELAY_SECONDS
) -> DataFrame:
    """Compute the orders and revenue that silver would drop under each watermark delay, in a single pass."""
    is_dropped = {
        seconds: _is_window_closed("horizon", seconds * SECOND)
        for seconds in delay_seconds
    }
    windows = (
        with_horizon(bronze)
        .filter(F.col("event_time").isNotNull())
        .groupBy("window_end", "category")
        .agg(
            F.count("*").alias("orders"),
            *(
                F.count_if(condition).alias(f"orders_{seconds}")
                for seconds, condition in is_dropped.items()
            ),
            *(
                _revenue_if(condition).alias(f"revenue_{seconds}")
                for seconds, condition in is_dropped.items()
            ),
        )
    )
    delay_metrics = [
        F.struct(
            F.lit(seconds).alias("delay_seconds"),
            sum_or_zero(f"orders_{seconds}").alias("lost_orders"),
            sum_or_zero(f"revenue_{seconds}").alias("lost_revenue"),
            F.count_if(F.col(f"orders_{seconds}") > 0).alias("affected_windows"),
            F.try_divide(F.sum(f"orders_{seconds}"), F.sum("orders")).alias(
                "lost_share"
            ),
        )
        for seconds in is_dropped
    ]
    return windows.agg(F.array(*delay_metrics).alias("outcomes")).select(
        F.inline("outcomes")
    )


def clock_skew_losses(bronze: DataFrame, delay: int = WATERMARK_DELAY) -> DataFrame:
    """Summarize, per ingest date, the late orders dropped only because of other producers' clock skew.

    A single future-dated order advances the global watermark. A drop is avoidable if the order would
    have been accepted by a watermark that caps each event time at its broker timestamp.
    """
    is_future_dated = F.col("event_time") > F.col("kafka_ingest_time")
    capped_time = F.when(is_future_dated, F.col("kafka_ingest_time")).otherwise(
        F.col("event_time")
    )
    orders = with_horizon(
        with_horizon(bronze, clock=capped_time).withColumnRenamed(
            "horizon", "capped_horizon"
        )
    )
    is_dropped = _is_window_closed("horizon", delay)
    is_avoidable = is_dropped & ~_is_window_closed("capped_horizon", delay)
    return orders.groupBy(utc_date("kafka_ingest_time").alias("ingest_date")).agg(
        F.count_if(is_future_dated).alias("ahead_orders"),
        F.count_if(is_dropped).alias("lost_orders"),
        F.count_if(is_avoidable).alias("avoidable_orders"),
        _revenue_if(is_avoidable).alias("avoidable_revenue"),
    )


def lag_by_hour(bronze: DataFrame, slow_threshold: int = WATERMARK_DELAY) -> DataFrame:
    """Compute exact statistics on the lag from event time to broker time for each ingest hour.

    Elevated percentiles indicate an outage; negative lags indicate producers whose clocks run ahead.
    """
    lag = F.col("lag")
    lags = bronze.filter(F.col("event_time").isNotNull()).select(
        floor_time("kafka_ingest_time", HOUR).alias("hour_start"),
        micros_between("event_time", "kafka_ingest_time").alias("lag"),
    )
    counts = lags.groupBy("hour_start").agg(
        F.count("*").alias("orders"),
        F.count_if(lag < 0).alias("ahead_orders"),
        F.count_if(lag > slow_threshold).alias("slow_orders"),
        F.max(lag).alias("max_us"),
    )
    percentiles = [
        F.col(f"p{percent}").alias(f"p{percent}_us") for percent in LAG_PERCENTS
    ]
    hourly_stats = counts.join(
        exact_percentiles(lags, "hour_start", "lag", LAG_PERCENTS), "hour_start"
    )
    return hourly_stats.select(
        "hour_start", "orders", "ahead_orders", "slow_orders", *percentiles, "max_us"
    )


def _is_window_closed(event_time: Column | str, delay: int) -> Column:
    """Return whether the row's window ends at least `delay` before `event_time`."""
    return micros_between("window_end", event_time) >= delay


def _revenue_if(condition: Column) -> Column:
    return sum_or_zero(F.when(condition, finite_or_null("amount")))
