"""Single-pass approximate aggregations. Fixed-size sketches keep the shuffle from growing with the input."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.money import is_finite
from tillstream.functions.sketches import distinct_sketch
from tillstream.functions.times import utc_date
from tillstream.schemas import build_schema

BUYER_SUMMARY_SCHEMA = build_schema(
    event_date="date", category="string", orders="long", buyers="binary"
)

QUANTILE_PERCENTS = (1, 25, 50, 75, 95, 99)

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5_000
# With this many counters, the error in a frequent item's count is below 0.025% of all rows.
_TRACKED_ITEMS = 10_000
_COUNT_TOLERANCE = 0.0005
# Per-task sketches are first merged into this many groups, so that no single task merges them all.
_MERGE_GROUPS = 256


def buyer_summaries(bronze: DataFrame) -> DataFrame:
    """Compute the order count and an HLL sketch of buyers per date and category (`BUYER_SUMMARY_SCHEMA`)."""
    is_complete = (
        F.col("user_id").isNotNull()
        & F.col("category").isNotNull()
        & F.col("event_time").isNotNull()
    )
    return (
        bronze.filter(is_complete)
        .groupBy(utc_date("event_time").alias("event_date"), "category")
        .agg(F.count("*").alias("orders"), distinct_sketch("user_id").alias("buyers"))
    )


def unique_buyers(summaries: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day distinct buyers per category using only the `buyer_summaries` output."""
    trailing_week = (
        Window.partitionBy("category")
        .orderBy(F.unix_date("event_date"))
        .rangeBetween(-6, 0)
    )
    return summaries.select(
        "event_date",
        "category",
        "orders",
        F.hll_sketch_estimate("buyers").alias("day_buyers"),
        F.hll_sketch_estimate(F.hll_union_agg("buyers").over(trailing_week)).alias(
            "week_buyers"
        ),
    )


def amount_quantiles(
    bronze: DataFrame, percents: Sequence[int] = QUANTILE_PERCENTS
) -> DataFrame:
    """Estimate quantiles of each category's finite amounts, with a rank error of at most 0.02%."""
    quantiles = F.percentile_approx(
        "amount", [percent / 100 for percent in percents], _QUANTILE_ACCURACY
    )
    by_category = (
        bronze.filter(F.col("category").isNotNull() & is_finite("amount"))
        .groupBy("category")
        .agg(
            F.count("*").alias("orders"),
            F.lit(list(percents)).alias("percent"),
            quantiles.alias("amount"),
        )
    )
    exploded = by_category.select(
        "category", "orders", F.inline(F.arrays_zip("percent", "amount"))
    )
    return exploded.select("category", "percent", "orders", "amount")


def heavy_hitters(
    bronze: DataFrame,
    dimensions: Sequence[str] = ("user_id", "product"),
    min_share: float = 0.01,
) -> DataFrame:
    """Find values that make up at least `min_share` of the non-null rows of each string column in `dimensions`.

    There are no false negatives. Values up to 0.1 percentage points below `min_share` may also be returned.
    """
    if min_share < 2 * _COUNT_TOLERANCE:
        raise ValueError(f"min_share must be at least {2 * _COUNT_TOLERANCE}")
    threshold = min_share - _COUNT_TOLERANCE
    max_items_tracked = F.lit(_TRACKED_ITEMS)
    top_k = F.lit(math.ceil(2 / threshold))
    partial_sketches = (
        bronze.unpivot([], list(dimensions), "dimension", "item")
        .filter(F.col("item").isNotNull())
        .groupBy("dimension", F.pmod(F.spark_partition_id(), F.lit(_MERGE_GROUPS)))
        .agg(
            F.count("*").alias("rows"),
            F.call_function(
                "approx_top_k_accumulate", F.col("item"), max_items_tracked
            ).alias("summary"),
        )
    )
    merged_sketches = partial_sketches.groupBy("dimension").agg(
        F.sum("rows").alias("total_orders"),
        F.call_function(
            "approx_top_k_combine", F.col("summary"), max_items_tracked
        ).alias("summary"),
    )
    top_items = F.inline(
        F.call_function("approx_top_k_estimate", F.col("summary"), top_k)
    )
    return merged_sketches.select(
        "dimension", top_items.alias("item", "orders"), "total_orders"
    ).filter(F.col("orders") >= threshold * F.col("total_orders"))
