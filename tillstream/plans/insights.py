"""Revenue, buyer and product analytics computed from bronze."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.analytics import buyers, estimates, funnel, products, revenue
from tillstream.plans._tables import write_and_read_back
from tillstream.sources.datasets import bronze_orders


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the serving table of measures by date, category and status, and return it."""
    return write_and_read_back(
        revenue.cube(bronze_orders(spark, data_dir)), "revenue-cube"
    )


def revenue_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled revenue series with a 15-minute moving average and a daily running total."""
    return revenue.moving_average(bronze_orders(spark, data_dir))


def daily_category_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily revenue per category with the daily total, the previous day and the previous week."""
    return revenue.daily_growth(bronze_orders(spark, data_dir))


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose amount is far outside their category's interquartile range."""
    return revenue.detect_outliers(bronze_orders(spark, data_dir))


def order_spike_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive minutes with order counts over five times the preceding hour's baseline."""
    return revenue.detect_order_spikes(bronze_orders(spark, data_dir))


def status_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily funnel from pending to confirmed and shipped, with conversion times."""
    return funnel.status_funnel(bronze_orders(spark, data_dir))


def buyer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's recency, frequency and monetary (RFM) scores."""
    return buyers.rfm_scores(bronze_orders(spark, data_dir))


def buyer_running_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with its buyer's running metrics as of that order."""
    return buyers.running_spend(bronze_orders(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily retention for buyer cohorts grouped by first order date."""
    return buyers.cohort_retention(bronze_orders(spark, data_dir))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products in each category."""
    return products.top_products_by_category(bronze_orders(spark, data_dir))


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of products ordered by the same buyers, with their lift."""
    return products.associated_pairs(bronze_orders(spark, data_dir))


def product_affinity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of products connected by shared buyers."""
    return products.affinity_groups(bronze_orders(spark, data_dir))


def product_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by PageRank over the transitions between each buyer's consecutive orders."""
    return products.product_pagerank(bronze_orders(spark, data_dir))


def approx_unique_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a buyer sketch per date and category, then estimate daily and weekly distinct buyers from them."""
    sketches_df = write_and_read_back(
        estimates.buyer_summaries(bronze_orders(spark, data_dir)), "buyer-summaries"
    )
    return estimates.unique_buyers(sketches_df)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of order amounts per category."""
    return estimates.amount_quantiles(bronze_orders(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the buyers and products that each account for at least 1% of orders."""
    return estimates.heavy_hitters(bronze_orders(spark, data_dir))
