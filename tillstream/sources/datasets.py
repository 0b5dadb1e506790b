"""Readers for the exported datasets: one `<name>.parquet` file or directory per table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillstream import schemas
from tillstream.operators.frames import create_local_df
from tillstream.sources.files import Folder
from tillstream.sources.topics import FolderTopic


def location(data_dir: str, table_name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def has_bronze(spark: SparkSession, data_dir: str) -> bool:
    return Folder(spark, location(data_dir, "bronze_orders")).exists()


def order_topic(spark: SparkSession, data_dir: str) -> FolderTopic:
    """Open the order topic's retained records as a `FolderTopic`."""
    return FolderTopic(spark, location(data_dir, "order_topic"))


def bronze_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the decoded order events, or return an empty DataFrame if the bronze table does not exist yet."""
    if not has_bronze(spark, data_dir):
        return create_local_df(spark, [], schemas.BRONZE_SCHEMA)
    return spark.read.schema(schemas.BRONZE_SCHEMA).parquet(
        location(data_dir, "bronze_orders")
    )


def order_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the orders waiting to be published."""
    return spark.read.schema(schemas.OUTBOX_SCHEMA).parquet(
        location(data_dir, "order_outbox")
    )


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the product-to-category lookup table, with one row per product."""
    return spark.read.schema(schemas.PRODUCT_CATALOG_SCHEMA).parquet(
        location(data_dir, "product_catalog")
    )


def category_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the expected minimum and maximum order amounts, with one row per category."""
    return spark.read.schema(schemas.CATEGORY_PRICES_SCHEMA).parquet(
        location(data_dir, "category_prices")
    )
