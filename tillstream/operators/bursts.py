"""Exact sliding-window distinct counts and rate limiting per key.

Both operators expect the columns `key` and `at`, an integer timestamp; durations use the unit of `at`.
"""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.times import floor_div
from tillstream.operators.frames import union_all


def overlapping_periods(event_time: Column, span: int) -> Column:
    """Return the indices of the two periods of length `span` whose sliding windows can include `event_time`."""
    return F.array(floor_div(event_time, span), floor_div(event_time, span) + 1)


def burst_instants(events: DataFrame, span: int, min_items: int) -> DataFrame:
    """Return the (key, at) of events whose sliding window has at least `min_items` distinct items.

    An `item` is active at time t if it has an event in (t - span, t]; `items` counts the active items.
    The input has one row per event and `period`, for each of its `overlapping_periods` to be evaluated.
    Within a period, an item is active until its last event from the previous period expires, and again
    from its first event onward. The count is therefore a running sum of at most three deltas per item,
    and each (key, period) is computed independently.
    """
    event_time = F.col("at")
    period_start = F.col("period") * span
    event_times = F.collect_set(F.when(event_time >= period_start, event_time))
    expires_at = F.max(F.when(event_time < period_start, event_time + span))
    item_activity = (
        events.repartition("key", "period")
        .groupBy("key", "period", "item")
        .agg(
            event_times.alias("times"),
            F.array_min(event_times).alias("arrives"),
            expires_at.alias("expires"),
        )
    )
    has_gap = F.coalesce(F.col("expires") < F.col("arrives"), F.lit(True))
    deltas = F.array(
        _count_delta(F.when(F.col("expires").isNotNull(), period_start), 1),
        _count_delta(F.when(has_gap, F.col("expires")), -1),
        _count_delta(F.when(has_gap, F.col("arrives")), 1),
    )
    # A zero delta leaves the count unchanged; it marks a timestamp at which to evaluate the count.
    query_points = F.transform("times", lambda time: _count_delta(time, 0))
    return (
        item_activity.select("key", "period", F.inline(F.concat(deltas, query_points)))
        .filter(event_time.isNotNull())
        .groupBy("key", "period", "at")
        .agg(
            F.sum("step").alias("change"), F.bool_or(F.col("step") == 0).alias("wanted")
        )
        .withColumn(
            "items",
            F.sum("change").over(Window.partitionBy("key", "period").orderBy("at")),
        )
        .filter(F.col("wanted") & (F.col("items") >= min_items))
        .select("key", "at", "items")
    )


def throttle_events(
    candidates: DataFrame, previously_emitted: DataFrame, min_gap: int
) -> DataFrame:
    """Scan each key's candidates in time order and emit those at least `min_gap` from any emitted event.

    `previously_emitted` holds past (key, at) output, which may fall before or after a candidate. Each decision
    depends on the previous one, so sorted candidates are scanned in one pass with constant memory.
    """
    cooldowns = previously_emitted.select(
        "key",
        (F.col("at") - min_gap + 1).alias("at"),
        (F.col("at") + min_gap).alias("barred_until"),
    )

    def throttle_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_key, next_allowed_at = None, -math.inf
        for batch in batches:
            emit_indices = []
            columns = (
                batch[name].to_pylist() for name in ("key", "at", "barred_until")
            )
            for row_index, (key, event_time, cooldown_end) in enumerate(
                zip(*columns, strict=True)
            ):
                if key != current_key:
                    current_key, next_allowed_at = key, -math.inf
                if cooldown_end is not None:
                    next_allowed_at = max(next_allowed_at, cooldown_end)
                elif event_time >= next_allowed_at:
                    emit_indices.append(row_index)
                    next_allowed_at = event_time + min_gap
            yield batch.drop_columns("barred_until").take(
                pa.array(emit_indices, pa.int64())
            )

    partitioned_df = union_all([candidates, cooldowns]).repartition("key")
    sorted_df = partitioned_df.sortWithinPartitions("key", "at", F.desc("barred_until"))
    return sorted_df.mapInArrow(throttle_partition, candidates.schema.toNullable())


def _count_delta(timestamp: Column, delta: int) -> Column:
    return F.struct(timestamp.alias("at"), F.lit(delta).alias("step"))
