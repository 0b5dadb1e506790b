"""Plans for the report, the dashboard and their individual panels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.analytics import dashboard, report
from tillstream.analytics.dashboard import DEFAULT_RECENT_ORDERS, order_totals
from tillstream.functions.times import period_index
from tillstream.operators.frames import create_local_df, union_all
from tillstream.plans._tables import (
    make_table_factory,
    create_bronze_table,
    create_silver_table,
)
from tillstream.schemas import BRONZE_SCHEMA, SILVER_SCHEMA, build_schema
from tillstream.silver import aggregate_revenue_windows
from tillstream.sources.datasets import bronze_orders, order_topic
from tillstream.sources.topics import FolderTopic
from tillstream.sources.workspace import new_workspace
from tillstream.streaming.live import table_streams
from tillstream.streaming.replay import BLOCK_DURATION, limit_state_partitions

_DASHBOARD_METRIC_SCHEMA = build_schema(
    refresh="integer", panel="string", label="string", value="double"
)


def table_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print the report over stored bronze and silver tables, and return its sections."""
    return report.print_report(
        create_bronze_table(spark, data_dir), create_silver_table(spark, data_dir)
    )


def dashboard_refresh(
    spark: SparkSession, data_dir: str, recent_count: int = DEFAULT_RECENT_ORDERS
) -> DataFrame:
    """Refresh and export every dashboard panel, and return the tile and chart metrics."""
    panels = dashboard.build_dashboard(
        create_bronze_table(spark, data_dir),
        create_silver_table(spark, data_dir),
        recent_count,
    )
    return panels.export(make_table_factory(spark, "dashboard")).chart_series()


def live_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic in four-hour blocks, refresh the dashboard after each and return the metrics."""
    source_topic = order_topic(spark, data_dir)
    workspace = new_workspace(spark, "live")
    open_table = make_table_factory(spark, "live-tables")
    replay_topic = FolderTopic.create(spark, workspace / "topic")
    blocks = replay_topic.stage(
        source_topic.read(), period_index("timestamp", BLOCK_DURATION)
    )
    tables = open_table("bronze", BRONZE_SCHEMA), open_table("silver", SILVER_SCHEMA)
    dashboards = dashboard.iter_dashboards(*tables)
    metric_dfs = [create_local_df(spark, [], _DASHBOARD_METRIC_SCHEMA)]
    with limit_state_partitions(spark, source_topic), table_streams(
        replay_topic, *tables, workspace / "checkpoints", interval=0
    ) as queries:
        for refresh_number, block in enumerate(blocks.values(), start=1):
            replay_topic.release(block)
            for query in queries:
                query.processAllAvailable()
            metric_dfs.append(
                next(dashboards)
                .chart_series()
                .withColumn("refresh", F.lit(refresh_number))
            )
    return union_all(metric_dfs)


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four KPIs with their display strings, or zeros if the bronze table does not exist yet."""
    return dashboard.kpi_summary(
        order_totals(bronze_orders(spark, data_dir), "category")
    )


def order_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze row count."""
    return report.order_count(bronze_orders(spark, data_dir))


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per category from bronze, so late orders and open windows are included."""
    return dashboard.revenue_by_category(
        order_totals(bronze_orders(spark, data_dir), "category")
    )


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of rows in each status."""
    return dashboard.status_counts(
        order_totals(bronze_orders(spark, data_dir), "status")
    )


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of order amounts per category, using at most 30 shared bins."""
    orders_df = bronze_orders(spark, data_dir)
    return dashboard.amount_histogram(orders_df, order_totals(orders_df, "category"))


def recent_orders(
    spark: SparkSession, data_dir: str, count: int = DEFAULT_RECENT_ORDERS
) -> DataFrame:
    """Return the latest `count` orders by event time."""
    return dashboard.recent_orders(bronze_orders(spark, data_dir), count)


def revenue_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per minute from silver, in chronological order."""
    return dashboard.revenue_over_time(_compute_silver(spark, data_dir))


def silver_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up silver windows into all-time metrics per category."""
    return report.category_rollup(_compute_silver(spark, data_dir))


def latest_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 20 silver rows."""
    return report.latest_windows(_compute_silver(spark, data_dir))


def latest_windows_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 30 silver rows with monetary values formatted as dollar strings."""
    return dashboard.latest_windows_display(_compute_silver(spark, data_dir))


def latest_window_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest silver row for each category."""
    return report.latest_window_per_category(_compute_silver(spark, data_dir))


def _compute_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregate_revenue_windows(bronze_orders(spark, data_dir))
