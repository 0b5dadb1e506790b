"""Order status history stored as validity periods (SCD Type 2) for point-in-time lookups."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.times import timestamp_lit
from tillstream.operators.frames import materialize
from tillstream.operators.joins import Dimension, join_dimension
from tillstream.operators.ordered import with_running_totals
from tillstream.schemas import build_schema
from tillstream.sources.tables import Table, partition_by_hash

STATUS_PERIOD_SCHEMA = build_schema(
    order_id="string", valid_from="timestamp", valid_to="timestamp", status="string"
)

HISTORY_BUCKETS = 16


def build_status_periods(events: DataFrame) -> DataFrame:
    """Collapse each order's consecutive events with the same status into `STATUS_PERIOD_SCHEMA` rows.

    The latest period is open-ended. Events missing an order ID, status or event time are ignored.
    Ties on event time are resolved by the latest Kafka ingest time, then by the greatest status.
    """
    latest_status = F.max(F.struct("kafka_ingest_time", "status"))["status"].alias(
        "status"
    )
    deduplicated_df = (
        _filter_valid_events(events)
        .groupBy("order_id", "event_time")
        .agg(latest_status)
    )
    statuses_df = materialize(
        deduplicated_df.select(
            "order_id", F.struct("event_time", "status").alias("step")
        )
    )
    is_change = ~F.col("step.status").eqNullSafe(F.col("previous.status"))
    changes_df = with_running_totals(statuses_df, "order_id", "step").filter(is_change)
    # In reverse time order, the previous row is the status change that ends the current period.
    starts_df = materialize(
        changes_df.select(
            "order_id", "step.*", (-F.unix_micros("step.event_time")).alias("reversed")
        )
    )
    periods = with_running_totals(starts_df, "order_id", "reversed")
    valid_to = F.timestamp_micros(-F.col("previous"))
    return periods.select("order_id", "event_time", valid_to, "status").toDF(
        *STATUS_PERIOD_SCHEMA.names
    )


def merge_events(
    history: Table,
    new_events: DataFrame,
    prior_events: DataFrame,
    num_buckets: int = HISTORY_BUCKETS,
) -> None:
    """Update the stored periods for orders in `new_events`, leaving other orders unchanged.

    A late event may split or shift any period, so affected orders are recomputed together with their
    `prior_events`, such as the full bronze table. The merge is idempotent.
    """
    new_events = materialize(_filter_valid_events(new_events))
    layout = partition_by_hash("order_id", num_buckets)
    affected_orders = Dimension.of(
        new_events.select("order_id").distinct(), parts=F.collect_set(F.expr(layout))
    )
    recomputed_df = build_status_periods(
        new_events.unionByName(
            join_dimension(
                _filter_valid_events(prior_events),
                affected_orders,
                "order_id",
                "left_semi",
            )
        )
    )

    def merge(target_df: DataFrame) -> DataFrame:
        return join_dimension(
            target_df, affected_orders, "order_id", "left_anti"
        ).unionByName(recomputed_df)

    history.rewrite(layout, affected_orders.measures["parts"], merge)


def get_statuses_as_of(periods: DataFrame, as_of: datetime) -> DataFrame:
    """Return each order's status at `as_of`, omitting orders that had no status yet."""
    has_ended = F.coalesce(F.col("valid_to") <= timestamp_lit(as_of), F.lit(False))
    return periods.filter(
        (F.col("valid_from") <= timestamp_lit(as_of)) & ~has_ended
    ).select("order_id", "status")


def _filter_valid_events(events: DataFrame) -> DataFrame:
    valid_df = events.filter(
        (F.col("order_id") != "") & F.isnotnull("status") & F.isnotnull("event_time")
    )
    return valid_df.select("order_id", "event_time", "kafka_ingest_time", "status")
