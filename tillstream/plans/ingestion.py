"""Plans that publish orders to the topic and ingest them into bronze."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.bronze import merge_replay
from tillstream.functions.money import sum_or_zero
from tillstream.operators.frames import union_all
from tillstream.schemas import BRONZE_SCHEMA, SILVER_SCHEMA
from tillstream.sources import datasets
from tillstream.sources.parquet_table import ParquetTable
from tillstream.sources.topics import FolderTopic
from tillstream.sources.workspace import new_workspace
from tillstream.streaming import ingest
from tillstream.streaming.processor import run_processor
from tillstream.streaming.replay import catch_up, limit_state_partitions
from tillstream.streaming.runner import RunConfig, await_all
from tillstream.wire import decode_orders, encode_orders, repair_rejected_records


def order_stream_processor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the processor over the topic and compare its bronze, silver and preview outputs per category."""
    workspace = new_workspace(spark, "processor")
    bronze = ParquetTable(spark, workspace / "bronze", BRONZE_SCHEMA)
    silver = ParquetTable(spark, workspace / "silver", SILVER_SCHEMA)
    preview = ParquetTable(spark, workspace / "preview", SILVER_SCHEMA)
    topic = datasets.order_topic(spark, data_dir)
    options = {
        "live": False,
        "skip_backlog": False,
        "through_bronze": True,
        "preview": preview,
    }
    with limit_state_partitions(spark, topic):
        run_processor(
            spark, topic, bronze, silver, workspace / "checkpoints", **options
        )
    output_dfs = [
        bronze.read().select("category", F.lit(1).alias("in_bronze")),
        silver.read().select(
            "category", F.col("order_count").alias("in_silver"), "total_revenue"
        ),
        preview.read().select("category", F.col("order_count").alias("in_preview")),
    ]
    return (
        union_all(output_dfs)
        .groupBy("category")
        .agg(
            F.count("in_bronze").alias("bronze_rows"),
            F.count("in_silver").alias("silver_windows"),
            sum_or_zero("in_silver").alias("silver_orders"),
            F.sum("total_revenue").alias("silver_revenue"),
            F.count("in_preview").alias("preview_windows"),
            sum_or_zero("in_preview").alias("preview_orders"),
        )
    )


def parse_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the topic in batch mode as a dry run of ingestion."""
    return decode_orders(datasets.order_topic(spark, data_dir).read())


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a new bronze table and return its rows."""
    return catch_up(
        datasets.order_topic(spark, data_dir), ingest.start_bronze, BRONZE_SCHEMA
    ).read()


def payload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic and return the quarantined records."""
    _, quarantine = _ingest_with_quarantine(spark, data_dir)
    payload_size = F.octet_length("value").cast("long").alias("value_bytes")
    return quarantine.read().select(
        "topic_partition", "topic_offset", "timestamp", "reason", payload_size
    )


def quarantine_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic, repair the quarantined records and return the rows recovered into bronze."""
    bronze, quarantine = _ingest_with_quarantine(spark, data_dir)
    return merge_replay(bronze, repair_rejected_records(quarantine.read()))


def stream_catalog_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the order stream with the catalog category and a price range check."""
    return catch_up(
        datasets.order_topic(spark, data_dir),
        ingest.start_enrichment,
        ingest.ENRICHED_ORDER_SCHEMA,
        catalog=datasets.product_catalog(spark, data_dir),
        prices=datasets.category_prices(spark, data_dir),
    ).read()


def publish_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the outbox and return the records as strings, with their decoded amount and timestamp."""
    records_df = decode_orders(
        _publish_outbox_to_topic(spark, data_dir).read(), keep=["key", "value"]
    )
    return records_df.select(
        F.col("key").cast("string"),
        F.col("value").cast("string"),
        "amount",
        "timestamp",
    )


def publish_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the outbox, ingest those records and return the resulting bronze rows."""
    return catch_up(
        _publish_outbox_to_topic(spark, data_dir), ingest.start_bronze, BRONZE_SCHEMA
    ).read()


def _ingest_with_quarantine(
    spark: SparkSession, data_dir: str
) -> tuple[ParquetTable, ParquetTable]:
    workspace = new_workspace(spark, "quarantine")
    bronze = ParquetTable(spark, workspace / "bronze", BRONZE_SCHEMA)
    quarantine = ParquetTable(spark, workspace / "quarantine", ingest.QUARANTINE_SCHEMA)
    records_df = datasets.order_topic(spark, data_dir).stream()
    await_all(
        ingest.start_bronze_with_quarantine(
            records_df, RunConfig(workspace / "checkpoint"), bronze, quarantine
        )
    )
    return bronze, quarantine


def _publish_outbox_to_topic(spark: SparkSession, data_dir: str) -> FolderTopic:
    topic = FolderTopic.create(spark, new_workspace(spark, "topic").location)
    topic.publish(encode_orders(datasets.order_outbox(spark, data_dir)))
    return topic
