"""Tests that approximate aggregations stay within their stated error bounds."""

import bisect
import math
from collections import Counter, defaultdict
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.comparison import connect_duckdb, collect_rows
from tillstream.analytics import estimates
from tillstream.plans import insights, streams
from tillstream.plans.sql import expand_fragments


@pytest.fixture(params=["awkward_shop", "large_shop"])
def shop(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def orders(shop):
    return pq.read_table(f"{shop}/bronze_orders.parquet").to_pylist()


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_daily_and_weekly_buyer_counts_are_within_tolerance(spark, shop, orders):
    buyers = defaultdict(list)
    for row in orders:
        if None not in (row["user_id"], row["category"], row["event_time"]):
            buyers[row["event_time"].date(), row["category"]].append(row["user_id"])
    result = collect_rows(insights.approx_unique_buyers(spark, shop))
    assert sorted(row[:2] for row in result) == sorted(buyers)
    for day, category, count, day_buyers, week_buyers in result:
        week_user_ids = {
            user
            for days_ago in range(7)
            for user in buyers.get((day - timedelta(days_ago), category), ())
        }
        assert count == len(buyers[day, category])
        assert 1 <= day_buyers == approx_count(len(set(buyers[day, category])))
        assert 1 <= week_buyers == approx_count(len(week_user_ids))


def test_sketch_size_is_bounded_at_high_cardinality(spark):
    orders_df = spark.range(1_000_000).select(
        F.col("id").cast("string").alias("user_id"),
        F.lit("Home").alias("category"),
        F.now().alias("event_time"),
    )
    sketches_df = estimates.buyer_summaries(orders_df)
    assert len(sketches_df.first().buyers) < 17_000
    assert estimates.unique_buyers(sketches_df).first().week_buyers == approx_count(
        1_000_000
    )


def test_amount_quantiles_are_within_rank_error(spark, shop, orders):
    amounts = defaultdict(list)
    for row in orders:
        if (
            row["category"] is not None
            and row["amount"] is not None
            and math.isfinite(row["amount"])
        ):
            bisect.insort(amounts[row["category"]], row["amount"])
    result = collect_rows(insights.approx_amount_quantiles(spark, shop))
    assert len(result) == len(amounts) * len(estimates.QUANTILE_PERCENTS)
    for category, percent, count, amount in result:
        rank = count * percent / 100
        tolerance = count / 1000 + 1
        assert count == len(amounts[category])
        assert bisect.bisect_left(amounts[category], amount) <= rank + tolerance
        assert bisect.bisect_right(amounts[category], amount) >= rank - tolerance


def test_heavy_hitters_are_within_tolerance(spark, shop, orders):
    result = insights.approx_heavy_hitters(spark, shop).collect()
    for dimension in ("user_id", "product"):
        counts = Counter(row[dimension] for row in orders if row[dimension] is not None)
        total = counts.total()
        reported = {row.item: row for row in result if row.dimension == dimension}
        assert {
            item for item, count in counts.items() if count >= total / 100
        } <= reported.keys()
        for item, row in reported.items():
            assert counts[item] >= 0.009 * total
            assert (row.orders, row.total_orders) == (
                pytest.approx(counts[item], abs=total / 1000),
                total,
            )


def test_heavy_hitters_respect_threshold_with_many_rare_values(spark):
    permuted_id = F.col("id") * 7919 % 1_000_000
    buyer = (
        F.when(permuted_id < 10_000, "just in")
        .when(permuted_id < 18_999, "just out")
        .otherwise(permuted_id.cast("string"))
    )
    (heavy_hitter,) = estimates.heavy_hitters(
        spark.range(1_000_000).select(buyer.alias("user_id")), ["user_id"]
    ).collect()
    assert (heavy_hitter.item, heavy_hitter.orders) == (
        "just in",
        pytest.approx(10_000, abs=1000),
    )


def test_streaming_hourly_distinct_counts_are_within_tolerance(spark, shop):
    exact_sql = """
        WITH decoded AS ({{decoded_orders}})
        SELECT time_bucket(INTERVAL 1 HOUR, event_time) AS hour_start,
            count(*), count(DISTINCT user_id), count(DISTINCT order_id)
        FROM decoded
        WHERE hour_start + INTERVAL 62 MINUTE <= (SELECT max(event_time) FROM decoded)
        GROUP BY ALL
    """
    hourly_counts = sorted(
        collect_rows(
            connect_duckdb(shop).sql(expand_fragments(exact_sql)).to_arrow_table()
        )
    )
    expected = [
        (hour, num_events, approx_count(num_buyers), approx_count(num_orders))
        for hour, num_events, num_buyers, num_orders in hourly_counts
    ]
    assert sorted(collect_rows(streams.stream_approx_buyers(spark, shop))) == expected
