"""Explicit schemas for the topic, the tables and the lookup data. Schemas are never inferred."""

from pyspark.sql.types import StructType


def build_schema(*base_schemas: StructType, **columns: str) -> StructType:
    """Build a schema from the fields of `base_schemas` followed by nullable `columns`, given as name=type."""
    schema = StructType(
        [field for base_schema in base_schemas for field in base_schema.fields]
    )
    for name, type_name in columns.items():
        schema.add(name, type_name)
    return schema


TOPIC_RECORD_SCHEMA = build_schema(
    topic_offset="long",
    topic_partition="long",
    key="binary",
    value="binary",
    timestamp="timestamp",
)

_ORDER_DETAILS_SCHEMA = build_schema(
    order_id="string",
    user_id="string",
    product="string",
    category="string",
    amount="double",
    quantity="integer",
    status="string",
)

# The JSON payload of a topic record; `timestamp` is the producer's time as an ISO-8601 string.
ORDER_EVENT_SCHEMA = build_schema(_ORDER_DETAILS_SCHEMA, timestamp="string")

# The newer payload version, in which producers also report a sales channel and a discount.
EXTENDED_ORDER_EVENT_SCHEMA = build_schema(
    ORDER_EVENT_SCHEMA, channel="string", discount="double"
)

OUTBOX_SCHEMA = build_schema(_ORDER_DETAILS_SCHEMA, created_at="timestamp")

BRONZE_SCHEMA = build_schema(
    ORDER_EVENT_SCHEMA, kafka_ingest_time="timestamp", event_time="timestamp"
)

SILVER_SCHEMA = build_schema(
    window_start="timestamp",
    window_end="timestamp",
    category="string",
    total_revenue="double",
    order_count="long",
    avg_order_value="double",
    max_order_value="double",
    total_units_sold="long",
)
SILVER_KEY = ["window_start", "category"]

PRODUCT_CATALOG_SCHEMA = build_schema(product="string", category="string")

CATEGORY_PRICES_SCHEMA = build_schema(
    category="string", min_amount="double", max_amount="double"
)

# Order statuses, in lifecycle order.
PENDING, CONFIRMED, SHIPPED = STATUSES = ("pending", "confirmed", "shipped")
