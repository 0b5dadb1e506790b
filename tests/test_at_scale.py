"""Tests for large-cluster behavior: column pruning, non-broadcast joins, and task retries."""

import re

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.builders import make_order_event, make_records_df
from tests.comparison import assert_matches_sql, assert_same_rows, collect_rows
from tillstream.operators.joins import Dimension
from tillstream.operators.ranking import with_global_row_number
from tillstream.plans import get_all_plans, sql
from tillstream.schemas import BRONZE_SCHEMA, SILVER_SCHEMA
from tillstream.session import SHUFFLE_PARTITIONS_CONF, scoped_settings
from tillstream.sources.parquet_table import ParquetTable
from tillstream.sources.topics import FolderTopic
from tillstream.streaming.ingest import start_bronze
from tillstream.streaming.runner import RunConfig, await_all
from tillstream.streaming.windows import start_silver

COLUMNS_READ = {
    "order_count": set(),
    "kpi_summary": {"category", "amount"},
    "revenue_over_time": {"category", "amount", "event_time"},
    "cohort_retention": {"user_id", "amount", "event_time"},
    "watermark_delay_tradeoff": {
        "category",
        "amount",
        "kafka_ingest_time",
        "event_time",
    },
    "buyer_running_spend": {"order_id", "user_id", "amount", "event_time"},
    "topic_offset_gaps": {"topic_offset", "topic_partition", "timestamp"},
}

PLANS_WITH_LOOKUPS = [
    "amount_outliers",
    "bronze_replay_merge",
    "late_order_audit",
    "order_validation",
    "product_affinity_groups",
    "product_flow_rank",
    "product_pairs",
    "status_funnel",
    "stream_velocity_alerts",
]


def fail_first_attempt(df):
    """Return the same rows, but fail each task at the end of its first attempt to force a retry."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost the executor")

    return df.mapInArrow(yield_then_fail, df.schema)


@pytest.mark.parametrize("name", COLUMNS_READ)
def test_plan_prunes_columns_and_avoids_python_udfs(spark, small_shop, name, capsys):
    get_all_plans()[name](spark, small_shop).explain("formatted")
    physical_plan = capsys.readouterr().out
    scans = re.findall(r"ReadSchema: struct<(.*)>", physical_plan)
    assert scans and set(re.findall(r"(\w+):", ",".join(scans))) == COLUMNS_READ[name]
    assert not re.search("EvalPython|CartesianProduct|NestedLoop", physical_plan)


@pytest.mark.parametrize("name", PLANS_WITH_LOOKUPS)
def test_plan_matches_sql_without_broadcast_joins(
    spark, awkward_shop, without_broadcasts, name
):
    assert_matches_sql(
        get_all_plans()[name](spark, awkward_shop),
        sql.load_statements()[name],
        awkward_shop,
    )


def test_recent_orders_avoids_global_sort(spark, small_shop, capsys):
    get_all_plans()["recent_orders"](spark, small_shop).explain()
    physical_plan = capsys.readouterr().out
    assert "TakeOrderedAndProject" in physical_plan and "Exchange" not in physical_plan


def test_running_spend_matches_sql_with_many_shuffle_partitions(spark, awkward_shop):
    name = "buyer_running_spend"
    with scoped_settings(spark, {SHUFFLE_PARTITIONS_CONF: "20000"}):
        assert_matches_sql(
            get_all_plans()[name](spark, awkward_shop),
            sql.load_statements()[name],
            awkward_shop,
        )


def test_task_retries_do_not_affect_metrics_or_row_numbers(spark):
    numbers_df = fail_first_attempt(spark.range(1000, numPartitions=2))
    dimension = Dimension.of(numbers_df, total=F.sum("id"))
    assert (dimension.count, dimension.rows.count(), dimension.measures["total"]) == (
        1000,
        1000,
        sum(range(1000)),
    )
    assert collect_rows(with_global_row_number(numbers_df, [F.asc("id")])) == [
        (i, i + 1) for i in range(1000)
    ]


def test_task_retries_do_not_duplicate_orders_or_windows(spark, tmp_path):
    topic = FolderTopic.create(spark, str(tmp_path / "topic"))
    topic.deliver(
        make_records_df(
            spark,
            make_order_event(),
            make_order_event(),
            make_order_event(time="00:10"),
        )
    )
    bronze = ParquetTable(spark, str(tmp_path / "bronze"), BRONZE_SCHEMA)
    silver = ParquetTable(spark, str(tmp_path / "silver"), SILVER_SCHEMA)
    await_all(
        start_bronze(
            fail_first_attempt(topic.stream()),
            RunConfig(str(tmp_path / "ingesting")),
            bronze,
        )
    )
    await_all(
        start_silver(
            fail_first_attempt(bronze.stream()),
            RunConfig(str(tmp_path / "aggregating")),
            silver,
        )
    )
    assert bronze.read().count() == bronze.history().first().num_output_rows == 3
    assert_same_rows(silver.read().select("order_count"), [(2,)])
