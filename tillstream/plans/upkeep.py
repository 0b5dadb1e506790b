"""Table maintenance plans: versioning, concurrent reads, schema evolution, recovery and backfills."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream import bronze, status_history
from tillstream.analytics.dashboard import compute_kpis_by_version
from tillstream.functions.money import finite_or_null, sum_or_zero, nan_to_null
from tillstream.functions.times import utc_date
from tillstream.operators.frames import create_local_df
from tillstream.plans._tables import (
    make_table_factory,
    create_bronze_table,
    create_silver_table,
)
from tillstream.schemas import BRONZE_SCHEMA, EXTENDED_ORDER_EVENT_SCHEMA, build_schema
from tillstream.sources import datasets
from tillstream.sources.parquet_table import ParquetTable
from tillstream.sources.tables import Table
from tillstream.sources.workspace import new_workspace
from tillstream.streaming.ingest import start_bronze
from tillstream.streaming.replay import replay_in_blocks
from tillstream.streaming.runner import RunConfig, await_all
from tillstream.wire import decode_orders


def bronze_history(spark: SparkSession, data_dir: str, latest: int = 5) -> DataFrame:
    """Ingest the topic in four-hour blocks and return the latest entries in bronze's version history."""
    return replay_in_blocks(
        datasets.order_topic(spark, data_dir), start_bronze, BRONZE_SCHEMA
    ).history(latest)


def bronze_time_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic in four-hour blocks, then compute the KPIs for each table version."""
    table = replay_in_blocks(
        datasets.order_topic(spark, data_dir), start_bronze, BRONZE_SCHEMA
    )
    return compute_kpis_by_version(table)


def read_during_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll bronze before, during and after ingestion. Each poll sees only fully committed blocks."""
    poll_results = []

    def poll_table(table: Table) -> None:
        totals = (
            table.read().agg(F.count("*"), sum_or_zero(nan_to_null("amount"))).first()
        )
        poll_results.append((len(poll_results), *totals))

    replay_in_blocks(
        datasets.order_topic(spark, data_dir),
        start_bronze,
        BRONZE_SCHEMA,
        watch=poll_table,
    )
    return create_local_df(
        spark,
        poll_results,
        build_schema(poll="integer", total_orders="long", total_revenue="double"),
    )


def bronze_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add `channel` and `discount` to the bronze schema and summarize the new columns by ingest date."""
    workspace = new_workspace(spark, "widening")
    table = ParquetTable(spark, workspace / "bronze", BRONZE_SCHEMA)
    table.append(datasets.bronze_orders(spark, data_dir))
    records_df = datasets.order_topic(spark, data_dir).stream()
    await_all(
        start_bronze(
            records_df,
            RunConfig(workspace / "checkpoint"),
            table,
            EXTENDED_ORDER_EVENT_SCHEMA,
        )
    )
    return (
        table.read()
        .groupBy(utc_date("kafka_ingest_time").alias("ingest_date"), "channel")
        .agg(
            F.count("*").alias("orders"),
            F.count("discount").alias("discounts"),
            F.avg(finite_or_null("discount")).alias("avg_discount"),
        )
    )


def bronze_replay_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the retained topic records into the existing bronze table and return the inserted rows."""
    return bronze.merge_replay(
        create_bronze_table(spark, data_dir),
        datasets.order_topic(spark, data_dir).read(),
    )


def silver_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver from all of bronze and return the written table."""
    return create_silver_table(spark, data_dir).read()


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the status history table from bronze, merge in the topic's events and return its rows."""
    bronze_df = datasets.bronze_orders(spark, data_dir)
    history_table = make_table_factory(spark, "history")(
        "periods", status_history.STATUS_PERIOD_SCHEMA
    )
    history_table.overwrite(status_history.build_status_periods(bronze_df))
    status_history.merge_events(
        history_table,
        decode_orders(datasets.order_topic(spark, data_dir).read()),
        bronze_df,
    )
    return history_table.read()
