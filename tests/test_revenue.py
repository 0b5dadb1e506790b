"""Check that the revenue cube computes exact distinct buyer counts without row expansion. All orders are synthetic."""

from collections.abc import Iterator
from itertools import combinations_with_replacement, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.builders import timestamp_at, make_bronze_df, order
from tests.comparison import assert_same_rows
from tillstream.analytics import revenue
from tillstream.functions.times import utc_date


def get_output_row_counts(executed_df: DataFrame) -> Iterator[int]:
    """Yield the numOutputRows metrics from the physical plan. The DataFrame must already have been collected."""
    stack = [executed_df._jdf.queryExecution().executedPlan().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        stack.extend(map(node.children().apply, range(node.children().size())))
        if node.metrics().contains("numOutputRows"):
            yield node.metrics().apply("numOutputRows").value()


def test_cube_avoids_row_expansion_with_many_buyers(spark):
    num_buyers = 5000
    bronze_df = spark.range(num_buyers).select(
        F.col("id").cast("string").alias("user_id"),
        F.timestamp_seconds(F.col("id") % 2 * 86_400).alias("event_time"),
        (F.col("id") % 3).cast("string").alias("category"),
        (F.col("id") % 5).cast("string").alias("status"),
        F.lit(2.0).alias("amount"),
    )
    cube_df = revenue.cube(bronze_df)
    assert (
        7,
        None,
        None,
        None,
        num_buyers,
        num_buyers,
        2.0 * num_buyers,
        2.0,
    ) in cube_df.collect()
    assert max(get_output_row_counts(cube_df)) == num_buyers


def test_cube_counts_distinct_buyers_in_every_grouping_set(spark):
    cells = list(
        product(
            [None, timestamp_at("23:59"), timestamp_at("00:00", day=1)],
            [None, "Home", "home"],
            [None, "", "pending"],
        )
    )
    histories = {
        str(i): pair for i, pair in enumerate(combinations_with_replacement(cells, 2))
    }
    histories |= {"reseller": cells * 2, None: cells}
    orders = [
        order(time=time, category=category, status=status, user_id=buyer)
        for buyer, history in histories.items()
        for time, category, status in history
    ]
    bronze_df = make_bronze_df(
        spark, *orders, order(category="Only guests", user_id=None)
    )
    expected_df = (
        bronze_df.withColumn("event_date", utc_date("event_time"))
        .cube("event_date", "category", "status")
        .agg(
            F.grouping_id().alias("rolled_up"),
            F.count("*").alias("orders"),
            F.count_distinct("user_id").alias("buyers"),
            F.sum("amount").alias("total_revenue"),
            F.avg("amount").alias("avg_order_value"),
        )
    )
    assert_same_rows(revenue.cube(bronze_df).select(expected_df.columns), expected_df)
