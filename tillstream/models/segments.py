"""Buyer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.analytics.buyers import filter_attributable_orders
from tillstream.functions.money import finite_sum
from tillstream.functions.times import DAY, period_index
from tillstream.operators.frames import materialize_with_metrics

_SEED = 7


def segment_buyers(bronze: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return each buyer's order count, spend, days since last order and k-means segment.

    Order count and spend are log-transformed so that outliers such as resellers don't form their own
    cluster. All three features are standardized to give them equal weight.
    """
    # `idle_days` is a constant minus `last_day`, and standardization removes that constant.
    features = {
        "frequency": F.log1p("orders"),
        "value": F.log1p("spend"),
        "idleness": -F.col("last_day"),
    }
    buyers, stats = materialize_with_metrics(
        filter_attributable_orders(bronze)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("orders"),
            finite_sum(F.when(F.col("amount") > 0, F.col("amount"))).alias("spend"),
            F.max(period_index("event_time", DAY)).alias("last_day"),
        ),
        today=F.max("last_day"),
        **{f"{name}_mean": F.avg(feature) for name, feature in features.items()},
        **{
            f"{name}_spread": F.stddev_pop(feature)
            for name, feature in features.items()
        },
    )
    output_cols = [
        "user_id",
        "orders",
        "spend",
        (F.lit(stats["today"]) - F.col("last_day")).cast("int").alias("idle_days"),
    ]
    if not any(stats[f"{name}_spread"] for name in features):
        return buyers.select(*output_cols, F.lit(0).alias("segment"))

    def standardize(name: str) -> Column:
        stddev = stats[f"{name}_spread"]
        return (
            (features[name] - stats[f"{name}_mean"]) / stddev if stddev else F.lit(0.0)
        )

    features_df = buyers.withColumn(
        "features", array_to_vector(F.array(*map(standardize, features)))
    )
    model = KMeans(
        k=num_segments, seed=_SEED, maxIter=50, tol=0.01, predictionCol="segment"
    ).fit(features_df)
    return model.transform(features_df).select(*output_cols, "segment")
