"""Row-level streaming ingestion of orders into the bronze, quarantine and enriched tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillstream.functions.money import nan_to_null
from tillstream.operators.joins import join_dimension
from tillstream.schemas import ORDER_EVENT_SCHEMA, TOPIC_RECORD_SCHEMA, build_schema
from tillstream.sources.tables import BatchId, Table
from tillstream.streaming.runner import RunConfig, start
from tillstream.wire import ensure_decoded_orders, decode_orders, classify_records

QUARANTINE_SCHEMA = build_schema(TOPIC_RECORD_SCHEMA, reason="string")

ENRICHED_ORDER_SCHEMA = build_schema(
    order_id="string",
    product="string",
    amount="double",
    event_time="timestamp",
    sent_category="string",
    listed="boolean",
    category="string",
    in_range="boolean",
)


def start_bronze(
    records: DataFrame,
    run: RunConfig,
    bronze: Table,
    schema: StructType = ORDER_EVENT_SCHEMA,
) -> StreamingQuery:
    """Append every decoded order to bronze exactly once, committing one version per micro-batch.

    New fields in `schema` are added to the table schema without rewriting existing data.
    """
    return start(decode_orders(records, schema), bronze.append, run)


def start_bronze_with_quarantine(
    records: DataFrame, run: RunConfig, bronze: Table, quarantine: Table
) -> StreamingQuery:
    """Like `start_bronze`, but quarantine invalid records in raw form with a rejection reason."""

    def route_batch(classified_df: DataFrame, batch: BatchId) -> None:
        is_valid = F.col("rejected").isNull()
        classified_df.persist()
        try:
            bronze.append(classified_df.filter(is_valid).drop("rejected"), batch)
            quarantine.append(
                classified_df.filter(~is_valid).select("rejected.*"), batch
            )
        finally:
            classified_df.unpersist()

    return start(classify_records(records), route_batch, run)


def enrich_orders(
    orders: DataFrame, catalog: DataFrame, prices: DataFrame
) -> DataFrame:
    """Look up each order's category in the catalog and check its amount against the category's price range.

    Products missing from the catalog keep their original category. `in_range` is null when the
    amount or price range is missing.
    """
    lookup_df = catalog.withColumnRenamed("category", "catalog_category")
    projected_df = orders.select(
        "order_id", "product", "amount", "event_time", "category"
    )
    categorized_df = join_dimension(
        projected_df, lookup_df, "product", "left"
    ).withColumns(
        {
            "sent_category": F.col("category"),
            "listed": F.col("catalog_category").isNotNull(),
            "category": F.coalesce("catalog_category", "category"),
        }
    )
    in_range = nan_to_null("amount").between(F.col("min_amount"), F.col("max_amount"))
    enriched_df = join_dimension(categorized_df, prices, "category", "left").withColumn(
        "in_range", in_range
    )
    return enriched_df.select(*ENRICHED_ORDER_SCHEMA.names)


def start_enrichment(
    source: DataFrame,
    run: RunConfig,
    enriched: Table,
    catalog: DataFrame,
    prices: DataFrame,
) -> StreamingQuery:
    """Append the output of `enrich_orders`, using the catalog and prices as of query start."""
    return start(
        enrich_orders(ensure_decoded_orders(source), catalog, prices),
        enriched.append,
        run,
    )
