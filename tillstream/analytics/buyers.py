"""Buyer history, value and retention. Every bronze row with a user ID and an event time counts as an order."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.money import finite_or_null, finite_sum
from tillstream.functions.times import utc_date
from tillstream.operators.frames import materialize
from tillstream.operators.ordered import with_running_totals
from tillstream.operators.percentiles import exact_percentiles

_QUINTILES = (20, 40, 60, 80)


def filter_attributable_orders(bronze: DataFrame) -> DataFrame:
    """Return orders with a non-null `user_id` and `event_time`."""
    return bronze.filter(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())


def rfm_scores(bronze: DataFrame) -> DataFrame:
    """Score each buyer's recency, frequency and monetary value (RFM) from 1 to 5 relative to all buyers.

    A score is 1 plus the number of exact quintile cutoffs that the value exceeds, so ties get the same
    score and no global sort of the buyers is needed.
    """
    buyers = materialize(
        filter_attributable_orders(bronze)
        .groupBy("user_id")
        .agg(
            F.max("event_time").alias("last_order"),
            F.count("*").alias("orders"),
            F.round(finite_sum("amount"), 2).alias("spend"),
        )
    )
    metrics = {
        "r_score": F.unix_micros("last_order").cast("double"),
        "f_score": F.col("orders").cast("double"),
        "m_score": F.col("spend"),
    }
    values = buyers.withColumns(metrics).unpivot([], list(metrics), "score", "value")
    quintiles = {
        row[0]: row[1:]
        for row in exact_percentiles(values, "score", "value", _QUINTILES).collect()
    }

    def compute_score(name: str) -> Column:
        return sum(
            (
                (metrics[name] > cutoff).cast("int")
                for cutoff in quintiles.get(name, ())
            ),
            F.lit(1),
        )

    return buyers.withColumns({name: compute_score(name) for name in metrics})


def running_spend(bronze: DataFrame) -> DataFrame:
    """Return each order with its buyer's cumulative order count, cumulative spend and previous order time."""
    orders = filter_attributable_orders(bronze).select(
        "order_id", "user_id", "event_time", "amount"
    )
    history = with_running_totals(
        orders,
        "user_id",
        "event_time",
        orders_so_far=F.lit(1),
        spend_so_far=F.zeroifnull(finite_or_null("amount")),
    )
    return history.withColumnRenamed("previous", "previous_time")


def cohort_retention(bronze: DataFrame) -> DataFrame:
    """Compute daily active buyers, retention and revenue for cohorts defined by first order date.

    Orders are pre-aggregated to one row per buyer and date, so the size of a window partition is
    bounded by the number of dates.
    """
    active_days = (
        filter_attributable_orders(bronze)
        .groupBy("user_id", utc_date("event_time").alias("event_date"))
        .agg(finite_sum("amount").alias("revenue"))
        .withColumn(
            "cohort_date", F.min("event_date").over(Window.partitionBy("user_id"))
        )
    )
    cohort_days = active_days.groupBy(
        "cohort_date", F.datediff("event_date", "cohort_date").alias("days_since")
    ).agg(F.count("*").alias("buyers"), F.sum("revenue").alias("revenue"))
    return (
        # The whole cohort is active on its first date, so the maximum buyer count is the cohort size.
        cohort_days.withColumn(
            "cohort_size", F.max("buyers").over(Window.partitionBy("cohort_date"))
        )
        .withColumn("retention", F.col("buyers") / F.col("cohort_size"))
        .select(
            "cohort_date", "days_since", "buyers", "cohort_size", "retention", "revenue"
        )
    )
