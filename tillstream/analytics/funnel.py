"""Order status funnel: conversion counts and latency from pending to confirmed to shipped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.times import SECOND, micros_between, utc_date
from tillstream.operators.frames import materialize_with_metrics
from tillstream.operators.joins import join_dimension
from tillstream.schemas import CONFIRMED, PENDING, SHIPPED, STATUSES


def status_funnel(bronze: DataFrame) -> DataFrame:
    """Compute the order count at each funnel step and the average time between steps, per pending date."""
    return (
        order_milestones(bronze)
        .groupBy(utc_date(PENDING).alias("pending_date"))
        .agg(
            *(F.count(status).alias(f"{status}_orders") for status in STATUSES),
            (F.avg(micros_between(PENDING, CONFIRMED)) / SECOND).alias(
                "avg_confirm_seconds"
            ),
            (F.avg(micros_between(CONFIRMED, SHIPPED)) / SECOND).alias(
                "avg_ship_seconds"
            ),
        )
    )


def order_milestones(bronze: DataFrame) -> DataFrame:
    """For each order with a pending event, return each status's first timestamp at or after the previous step.

    For nearly all orders this is the minimum timestamp per status, which takes a single aggregation.
    Only orders whose minimum timestamps are out of sequence are joined back to the events.
    """
    events = bronze.filter(
        (F.col("order_id") != "")
        & F.col("status").isin(*STATUSES)
        & F.col("event_time").isNotNull()
    ).select("order_id", "status", "event_time")
    earliest_times = events.groupBy("order_id").agg(
        *(
            F.min(F.when(F.col("status") == status, F.col("event_time"))).alias(status)
            for status in STATUSES
        )
    )
    pending, confirmed, shipped = map(F.col, STATUSES)
    started = earliest_times.filter(pending.isNotNull()).withColumn(
        SHIPPED, F.when(confirmed.isNotNull(), shipped)
    )
    is_out_of_sequence = F.coalesce(
        (confirmed < pending) | (shipped < confirmed), F.lit(False)
    )
    orders, metrics = materialize_with_metrics(
        started, tangled=F.count_if(is_out_of_sequence)
    )
    if not metrics["tangled"]:
        return orders
    recomputed = orders.filter(is_out_of_sequence).select("order_id", PENDING)
    for prev_status, status in ((PENDING, CONFIRMED), (CONFIRMED, SHIPPED)):
        recomputed = _with_next_step(recomputed, events, prev_status, status)
    return orders.filter(~is_out_of_sequence).unionByName(recomputed)


def _with_next_step(
    orders: DataFrame, events: DataFrame, prev_status: str, status: str
) -> DataFrame:
    """Add a column for `status` holding its earliest event time at or after the order's `prev_status` time."""
    candidate_events = join_dimension(
        events.filter(F.col("status") == status), orders, "order_id"
    ).filter(F.col("event_time") >= F.col(prev_status))
    all_orders = candidate_events.unionByName(orders, allowMissingColumns=True)
    return all_orders.groupBy(*orders.columns).agg(F.min("event_time").alias(status))
