"""Helpers that plans use to create tables in a new workspace."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillstream import silver
from tillstream.schemas import BRONZE_SCHEMA, SILVER_SCHEMA
from tillstream.sources import datasets
from tillstream.sources.parquet_table import ParquetTable
from tillstream.sources.tables import Table
from tillstream.sources.workspace import new_workspace


def make_table_factory(
    spark: SparkSession, label: str
) -> Callable[[str, StructType], ParquetTable]:
    """Return a factory that opens tables by name and schema in a single new workspace."""
    workspace = new_workspace(spark, label)
    return lambda name, schema: ParquetTable(spark, workspace / name, schema)


def create_bronze_table(spark: SparkSession, data_dir: str) -> Table:
    """Create a bronze table whose first version references the exported orders in place."""
    table = ParquetTable(spark, new_workspace(spark, "bronze").location, BRONZE_SCHEMA)
    if datasets.has_bronze(spark, data_dir):
        table.adopt(datasets.location(data_dir, "bronze_orders"))
    return table


def create_silver_table(spark: SparkSession, data_dir: str) -> Table:
    """Create a silver table backfilled from the exported orders."""
    table = ParquetTable(spark, new_workspace(spark, "silver").location, SILVER_SCHEMA)
    silver.backfill(table, datasets.bronze_orders(spark, data_dir))
    return table


def write_and_read_back(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to a new table and read it back."""
    spark = df.sparkSession
    table = ParquetTable(spark, new_workspace(spark, label).location, df.schema)
    table.overwrite(df)
    return table.read()
