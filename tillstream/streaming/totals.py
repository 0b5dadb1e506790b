"""Incrementally updated all-time totals, so that dashboards don't need to rescan bronze."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.money import sum_or_zero, nan_to_null
from tillstream.schemas import build_schema
from tillstream.sources.tables import Table
from tillstream.streaming.runner import RunConfig, start, make_upsert_sink
from tillstream.wire import ensure_decoded_orders

RUNNING_TOTAL_SCHEMA = build_schema(
    category="string",
    status="string",
    orders="long",
    total_revenue="double",
    avg_order_value="double",
    total_units="long",
    last_event_time="timestamp",
)
_UPSERT_KEY = ["category", "status"]


def start_running_totals(
    source: DataFrame, run: RunConfig, table: Table
) -> StreamingQuery:
    """Upsert running totals per category and status as `RUNNING_TOTAL_SCHEMA` rows.

    No watermark is applied, so late orders and orders without an event time are included.
    """
    totals = (
        ensure_decoded_orders(source)
        .groupBy(*_UPSERT_KEY)
        .agg(
            F.count("*").alias("orders"),
            sum_or_zero(nan_to_null("amount")).alias("total_revenue"),
            F.avg(nan_to_null("amount")).alias("avg_order_value"),
            sum_or_zero("quantity").alias("total_units"),
            F.max("event_time").alias("last_event_time"),
        )
    )
    return start(totals, make_upsert_sink(table, _UPSERT_KEY), run, "update")
