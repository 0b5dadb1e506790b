"""Audits of late-arriving data and data quality."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.analytics import lateness, quality
from tillstream.sources.datasets import (
    bronze_orders,
    category_prices,
    order_topic,
    product_catalog,
)


def late_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze orders that the live silver stream dropped as late."""
    return lateness.late_orders(bronze_orders(spark, data_dir))


def bronze_silver_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile bronze and silver totals per category, breaking down the differences by cause."""
    return lateness.reconcile(bronze_orders(spark, data_dir))


def watermark_delay_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much data silver would drop at watermark delays from zero to one hour."""
    return lateness.delay_tradeoff(bronze_orders(spark, data_dir))


def fast_clock_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per day, the orders silver dropped only because other producers' clock skew advanced the watermark."""
    return lateness.clock_skew_losses(bronze_orders(spark, data_dir))


def ingest_lag_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly percentiles of the lag between order time and arrival at the broker."""
    return lateness.lag_by_hour(bronze_orders(spark, data_dir))


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types observed in the topic's payloads."""
    return quality.payload_profile(order_topic(spark, data_dir).read())


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset ranges missing from the topic."""
    return quality.offset_gaps(order_topic(spark, data_dir).read())


def topic_partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the record count, bytes and peak minute of each topic partition."""
    return quality.partition_load(order_topic(spark, data_dir).read())


def order_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored orders that violate each business rule."""
    catalog = product_catalog(spark, data_dir)
    prices = category_prices(spark, data_dir)
    return quality.rule_violations(bronze_orders(spark, data_dir), catalog, prices)


def resent_order_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much resent orders and duplicate order IDs inflate each category's metrics."""
    return quality.duplicate_impact(bronze_orders(spark, data_dir))
