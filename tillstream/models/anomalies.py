"""Per-buyer anomaly scoring, used to select orders for manual review."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.money import finite_or_null
from tillstream.functions.times import MINUTE, period_index
from tillstream.operators.joins import Dimension, hot_keys, join_dimension

ORDER_RATE_WINDOW = 10 * MINUTE

# Weight of the global prior, in orders. Stabilizes the statistics of buyers with short histories.
_PRIOR_ORDERS = 5
# Variance floor for log values, so that a deviation from a constant history doesn't get an infinite score.
_MIN_VARIANCE = 0.01
# Score for invalid values: NaN, infinite, zero or negative.
_INVALID_VALUE_SCORE = 50.0

_NUMERIC_FEATURES = ("amount", "quantity")
_SCORED_FEATURES = (*_NUMERIC_FEATURES, "product", "pace")


def score_orders(bronze: DataFrame) -> DataFrame:
    """Return every bronze row with per-feature scores, their sum `anomaly_score` and the `main_reason`.

    Scores are surprisal in nats: about 0 for typical values, plus 1 for each factor of e drop in
    probability. The baseline is the buyer's other orders (leave-one-out, so an order can't bias its
    own score), smoothed with a global prior. Orders without a buyer use only the global prior, and
    missing values score 0. The orders are shuffled once by buyer, and once by product if there are
    too many products to broadcast.
    """
    orders = bronze.withColumns(
        {
            "log_amount": F.log(finite_or_null("amount")),
            "log_quantity": F.log("quantity"),
            "period": period_index("event_time", ORDER_RATE_WINDOW),
        }
    )
    is_hot_buyer, is_hot_period = hot_keys(
        orders.filter(F.isnotnull("user_id")), ["user_id"], ["user_id", "period"]
    )
    # Hot buyers' product counts are aggregated and joined with the global counts; all other buyers use an empty key.
    orders = orders.withColumns(
        {
            "busy_buyer": F.coalesce(
                F.when(is_hot_buyer, F.concat(F.lit("#"), "user_id")), F.lit("")
            ),
            "is_flood": is_hot_buyer & is_hot_period,
        }
    )
    enriched, global_stats = _with_product_stats(orders)
    enriched = _with_buyer_stats(enriched, orders)

    scores = {
        name: _numeric_anomaly_score(name, global_stats) for name in _NUMERIC_FEATURES
    }
    scores |= {
        "product": _product_anomaly_score(global_stats["orders"]),
        "pace": _order_rate_anomaly_score(),
    }
    scored = enriched.select(
        "order_id",
        "user_id",
        "product",
        "amount",
        "quantity",
        "event_time",
        *(F.zeroifnull(score).alias(f"{name}_score") for name, score in scores.items()),
    )
    score_cols = {name: F.col(f"{name}_score") for name in _SCORED_FEATURES}
    highest = F.greatest(
        *(
            F.struct(col.alias("score"), F.lit(name).alias("name"))
            for name, col in score_cols.items()
        )
    )
    return scored.withColumns(
        {
            "anomaly_score": sum(score_cols.values()),
            "main_reason": F.when(highest["score"] > 0, highest["name"]),
        }
    )


def _with_product_stats(orders: DataFrame) -> tuple[DataFrame, dict[str, float]]:
    """Add `product_orders` and, for hot buyers, `same_product`. Also return the global totals."""
    aggregates = {"orders": F.count("*"), **_moment_aggregates()}
    counts = orders.groupBy("product", "busy_buyer").agg(
        *(agg.alias(name) for name, agg in aggregates.items())
    )
    products = Dimension.of(
        counts.withColumn(
            "product_orders", F.sum("orders").over(Window.partitionBy("product"))
        ),
        **{name: F.sum(name) for name in aggregates},
    )
    same_product = F.when(F.col("busy_buyer") != "", F.col("orders")).alias(
        "same_product"
    )
    product_lookup = products.bounding(
        products.rows.select("product", "busy_buyer", "product_orders", same_product)
    )
    global_stats = {name: value or 0 for name, value in products.measures.items()}
    return (
        join_dimension(orders, product_lookup, ["product", "busy_buyer"], "left"),
        global_stats,
    )


def _with_buyer_stats(enriched: DataFrame, orders: DataFrame) -> DataFrame:
    """Add per-buyer statistics, `same_product` and `same_period`.

    Most buyers use window functions that share one partitioning. To limit skew, hot buyers are also
    partitioned by period, and their hot periods are salted. Statistics that span those partitions
    are pre-aggregated.
    """
    aggregates = {
        "buyer_orders": F.count("*"),
        "timed_orders": F.count("period"),
        "first_period": F.min("period"),
        "last_period": F.max("period"),
        **_moment_aggregates(),
    }
    is_hot_buyer = F.col("busy_buyer") != ""
    has_buyer = F.isnotnull("user_id")
    # Both aggregates are safe to broadcast: they have one row per hot key, and `hot_keys` caps the key count.
    hot_buyers = (
        orders.filter(is_hot_buyer)
        .groupBy("user_id")
        .agg(*(agg.alias(name) for name, agg in aggregates.items()))
    )
    same_period = F.count_distinct("order_id").alias("same_period")
    hot_periods = (
        orders.filter("is_flood").groupBy("user_id", "period").agg(same_period)
    )
    salt = F.xxhash64("order_id", "kafka_ingest_time", F.spark_partition_id())
    partition_key = F.when(~has_buyer | F.col("is_flood"), salt).when(
        is_hot_buyer, F.col("period")
    )

    window_stats = {
        name: agg.over(Window.partitionBy("user_id", "part"))
        for name, agg in aggregates.items()
    }
    window_stats["same_product"] = F.count("*").over(
        Window.partitionBy("user_id", "part", "product")
    )
    period_window = Window.partitionBy("user_id", "part", "period")
    window_stats["same_period"] = F.when(
        F.isnotnull("period"), F.max("nth_order").over(period_window)
    )
    return (
        enriched.withColumn("part", partition_key)
        .repartition("user_id", "part")
        .join(F.broadcast(hot_buyers), "user_id", "left")
        .join(F.broadcast(hot_periods), ["user_id", "period"], "left")
        .withColumn("nth_order", F.dense_rank().over(period_window.orderBy("order_id")))
        .withColumns(
            {
                name: F.when(has_buyer, F.coalesce(name, value))
                for name, value in window_stats.items()
            }
        )
    )


def _moment_aggregates() -> dict[str, Column]:
    moments = {}
    for name in _NUMERIC_FEATURES:
        value = F.col(f"log_{name}")
        aggregates = {
            "count": F.count(value),
            "sum": F.sum(value),
            "squares": F.sum(value * value),
        }
        moments |= {f"{name}_{stat}": agg for stat, agg in aggregates.items()}
    return moments


def _numeric_anomaly_score(name: str, global_stats: dict[str, float]) -> Column:
    """Return half the squared z-score of the log-transformed value."""
    value = F.col(f"log_{name}")
    global_count = max(global_stats[f"{name}_count"], 1)
    weight = F.zeroifnull(F.col(f"{name}_count") - 1) + _PRIOR_ORDERS

    def smoothed_moment(stat: str, row_value: Column) -> Column:
        leave_one_out_sum = F.zeroifnull(F.col(f"{name}_{stat}") - row_value)
        return (
            leave_one_out_sum
            + _PRIOR_ORDERS * global_stats[f"{name}_{stat}"] / global_count
        ) / weight

    mean = smoothed_moment("sum", value)
    variance = F.greatest(
        smoothed_moment("squares", value * value) - mean * mean, F.lit(_MIN_VARIANCE)
    )
    is_invalid = F.col(name).isNotNull() & value.isNull()
    return F.when(is_invalid, _INVALID_VALUE_SCORE).otherwise(
        F.pow(value - mean, 2) / (2 * variance)
    )


def _product_anomaly_score(total_orders: int) -> Column:
    """Return the log ratio of the product's global order share to its share for this buyer, floored at 0."""
    global_share = F.col("product_orders") / max(total_orders, 1)
    other_orders = F.zeroifnull(F.col("buyer_orders") - 1)
    other_same_product = F.zeroifnull(F.col("same_product") - 1)
    buyer_share = (other_same_product + _PRIOR_ORDERS * global_share) / (
        other_orders + _PRIOR_ORDERS
    )
    return F.greatest(F.log(global_share / buyer_share), F.lit(0.0))


def _order_rate_anomaly_score() -> Column:
    """Return half the Poisson deviance of the buyer's order count in this period, or null unless above expected."""
    observed = F.col("same_period")
    expected = 1 + (F.col("timed_orders") - observed) / (
        F.col("last_period") - F.col("first_period") + 1
    )
    return F.when(
        observed > expected,
        observed * F.log(observed / expected) - (observed - expected),
    )
