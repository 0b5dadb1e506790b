"""Forecast hourly orders per category from overall daily and weekly seasonality."""

from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.times import HOUR, epoch_micros, period_index, period_start
from tillstream.operators.frames import array_literal, materialize_with_metrics

HOURS_PER_WEEK = 168

# Half-life of the exponential decay weights used to estimate a category's level.
_HALF_LIFE_HOURS = HOURS_PER_WEEK
# Hours above this multiple of their expected orders are treated as one-off spikes, not seasonality.
_SPIKE_FACTOR = 1.5


def forecast_demand(
    bronze: DataFrame,
    categories: DataFrame,
    cutoff: datetime,
    horizon_hours: int = HOURS_PER_WEEK,
) -> DataFrame:
    """Return hourly forecast and actual orders for each of `categories`, for `horizon_hours` from `cutoff`.

    The forecast is the expected total orders for that hour of the week times the category's recent
    share. Pooling seasonality across categories and weeks averages out the noise that a seasonal
    naive forecast would repeat. The model is trained on all orders before the cutoff, and only those.
    """
    cutoff_hour = epoch_micros(cutoff) // HOUR
    hour = F.col("hour")
    valid_categories = categories.select("category")
    counts, bounds = materialize_with_metrics(
        bronze.select(
            "category", (period_index("event_time", HOUR) - cutoff_hour).alias("hour")
        )
        .filter(hour < horizon_hours)
        .groupBy("category", "hour")
        .agg(F.count("*").alias("orders"))
        .join(valid_categories, "category", "left_semi"),
        first=F.min(F.when(hour < 0, hour)),
        last=F.max(F.when(hour < 0, hour)),
    )
    train_df = counts.filter(hour < 0)
    history = (
        range(bounds["first"], bounds["last"] + 1) if bounds["first"] else range(0)
    )
    weights = train_df.groupBy("category").agg(
        F.sum(F.col("orders") * _recency_weight(history)).alias("weight")
    )
    shares = weights.select(
        "category",
        (F.col("weight") / weights.agg(F.sum("weight")).scalar()).alias("share"),
    )
    expected = _lookup_by_hour_of_week(
        fit_weekly_profile(
            train_df.groupBy("hour").agg(F.sum("orders").alias("orders")), history
        )
    )
    return (
        valid_categories.join(shares, "category", "left")
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(horizon_hours - 1))))
        .join(counts, ["category", "hour"], "left")
        .select(
            "category",
            period_start(hour + cutoff_hour, HOUR).alias("hour_start"),
            F.zeroifnull("orders").alias("actual_orders"),
            (F.zeroifnull("share") * expected).alias("forecast_orders"),
        )
    )


def fit_weekly_profile(hourly_orders: DataFrame, history: range) -> np.ndarray:
    """Estimate total orders for each hour of the week from the `orders` per `hour` over `history`.

    The model is multiplicative: level x day of week x hour of day. It is fitted iteratively, replacing
    spikes with the previous iteration's fitted values. Spark aggregates by hour of the week, so at
    most one week of rows is collected regardless of history length.
    """
    if not history:
        return np.zeros(HOURS_PER_WEEK)
    # For each hour of the week, count its occurrences and sum their recency weights.
    min_age = (history[-1] - np.arange(HOURS_PER_WEEK)) % HOURS_PER_WEEK
    occurrences = -((min_age - len(history)) // HOURS_PER_WEEK)
    decay = 0.5 ** (HOURS_PER_WEEK / _HALF_LIFE_HOURS)
    recency_weights = (
        0.5 ** (min_age / _HALF_LIFE_HOURS) * (1 - decay**occurrences) / (1 - decay)
    )
    despiked = observed = F.col("orders")
    for _ in range(3):
        orders, weighted_orders = np.zeros((2, HOURS_PER_WEEK))
        totals = hourly_orders.groupBy(_hour_of_week()).agg(
            F.sum(despiked), F.sum(despiked * _recency_weight(history))
        )
        for hour, total, weighted_total in totals.collect():
            orders[hour], weighted_orders[hour] = total, weighted_total
        actual, uniform = orders.reshape(7, 24), (
            occurrences * orders.sum() / len(history)
        ).reshape(7, 24)
        seasonality = np.outer(
            *((actual.sum(axis) + 1) / (uniform.sum(axis) + 1) for axis in (1, 0))
        ).ravel()
        expected = seasonality * weighted_orders.sum() / (recency_weights @ seasonality)
        fitted = _lookup_by_hour_of_week(expected)
        despiked = F.when(
            observed > _SPIKE_FACTOR * fitted + 3 * F.sqrt(fitted) + 1, fitted
        ).otherwise(observed)
    return expected


def _recency_weight(history: range) -> Column:
    return F.pow(F.lit(0.5), (history.stop - 1 - F.col("hour")) / _HALF_LIFE_HOURS)


def _hour_of_week() -> Column:
    return F.pmod("hour", F.lit(HOURS_PER_WEEK)).cast("int")


def _lookup_by_hour_of_week(values: np.ndarray) -> Column:
    return F.get(array_literal(values.tolist(), "double"), _hour_of_week())
