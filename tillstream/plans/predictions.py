"""Plans that train and apply models on the exported orders."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tillstream.models import (
    anomalies,
    demand,
    imputation,
    recommendations,
    repurchase,
    segments,
)
from tillstream.sources.datasets import bronze_orders, category_prices, product_catalog

# Backtests train on orders before this timestamp and are evaluated on the following week.
BACKTEST_CUTOFF = datetime(2025, 3, 24, tzinfo=timezone.utc)


def buyer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyers into five segments by frequency, spend and recency."""
    return segments.segment_buyers(bronze_orders(spark, data_dir))


def demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = BACKTEST_CUTOFF
) -> DataFrame:
    """Forecast hourly orders per category for the week after `cutoff`, alongside the actuals."""
    return demand.forecast_demand(
        bronze_orders(spark, data_dir), category_prices(spark, data_dir), cutoff
    )


def category_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing order categories and compare them with the catalog category where available."""
    imputed_df = imputation.impute_categories(
        bronze_orders(spark, data_dir), category_prices(spark, data_dir)
    )
    return imputation.compare_with_catalog(imputed_df, product_catalog(spark, data_dir))


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: datetime = BACKTEST_CUTOFF
) -> DataFrame:
    """For each buyer known at `cutoff`, recommend five products they had not yet ordered."""
    return recommendations.recommend_products(bronze_orders(spark, data_dir), cutoff)


def repeat_purchase_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = BACKTEST_CUTOFF
) -> DataFrame:
    """Predict each buyer's probability of ordering in the week after `cutoff`, alongside the actual outcome."""
    return repurchase.predict_repurchase(bronze_orders(spark, data_dir), cutoff)


def order_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each order's amount, quantity, product and velocity are for its buyer."""
    return anomalies.score_orders(bronze_orders(spark, data_dir))
