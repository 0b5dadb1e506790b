"""Predict each buyer's short-term repurchase probability."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.analytics.buyers import filter_attributable_orders
from tillstream.functions.times import DAY, epoch_micros, floor_div
from tillstream.operators.frames import materialize_with_metrics

# Half-lives of the exponentially decayed activity features.
_HALF_LIVES_DAYS = (2, 7)


def predict_repurchase(
    bronze: DataFrame, cutoff: datetime, horizon_days: int = 7
) -> DataFrame:
    """Predict the `probability` of an order within the horizon for each buyer seen before `cutoff`.

    `returned` is the actual outcome and is not used by the model. The model is a logistic regression
    trained on features as of one horizon earlier, labelled by whether the buyer reordered by the cutoff.
    """
    day = F.col("day")
    product_hash = F.hash("product")
    daily_activity = (
        filter_attributable_orders(bronze)
        .select(
            "user_id",
            "product",
            floor_div(F.unix_micros("event_time") - epoch_micros(cutoff), DAY).alias(
                "day"
            ),
        )
        .filter(day < horizon_days)
        .groupBy("user_id", "day")
        .agg(
            F.count("*").alias("orders"),
            F.min(product_hash).alias("one"),
            F.max(product_hash).alias("other"),
        )
    )
    features = daily_activity.groupBy("user_id").agg(
        F.sum(F.when(day < 0, F.col("orders"))).alias("past_orders"),
        F.bool_or(day >= 0).alias("returned"),
        _build_buyer_features(0).alias("traits_now"),
        _build_buyer_features(-horizon_days).alias("traits_then"),
        F.when(
            F.min(day) < -horizon_days,
            F.bool_or(day.between(-horizon_days, -1)).cast("double"),
        ).alias("label"),
    )
    buyers, metrics = materialize_with_metrics(
        features.filter(F.col("past_orders") > 0),
        examples=F.count("label"),
        returns=F.count_if(F.col("label") == 1),
    )
    if 0 < metrics["returns"] < metrics["examples"]:
        train_df = buyers.filter(F.col("label").isNotNull())
        model = LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4).fit(
            train_df.select(
                "label", array_to_vector(F.col("traits_then")).alias("features")
            )
        )
        weights = model.coefficients.toArray().tolist()
        logit_terms = [
            F.col("traits_now")[index] * weight for index, weight in enumerate(weights)
        ]
        probability = 1 / (1 + F.exp(-sum(logit_terms, F.lit(model.intercept))))
    else:
        # With fewer than two classes to train on, fall back to the Laplace-smoothed base rate.
        probability = F.lit((metrics["returns"] + 1) / (metrics["examples"] + 2))
    return buyers.select(
        "user_id", "past_orders", "returned", probability.alias("probability")
    )


def _build_buyer_features(as_of_day: int) -> Column:
    """Return an aggregate expression for a buyer's features, using only daily activity before `as_of_day`.

    Activity decays exponentially, so that a longer history at prediction time doesn't shift the features.
    """

    def mask_future(value: Column) -> Column:
        return F.when(F.col("day") < as_of_day, value)

    age = mask_future(as_of_day - F.col("day"))
    decay_weights = [
        F.pow(F.lit(0.5), age / half_life) for half_life in _HALF_LIVES_DAYS
    ]
    return F.array(
        *(F.log1p(F.sum(weight)) for weight in decay_weights),
        *(F.log1p(F.sum(weight * F.col("orders"))) for weight in decay_weights),
        # Status updates to one order also count as active days, whereas a second product implies a second order.
        (F.min(mask_future(F.col("one"))) != F.max(mask_future(F.col("other")))).cast(
            "double"
        ),
        (F.min(age) == 1).cast("double"),
    )
