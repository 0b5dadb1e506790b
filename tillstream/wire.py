"""Serialize orders to and from the topic's keyed JSON wire format, for batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstream.functions import payloads
from tillstream.functions.times import format_timestamp, parse_timestamp
from tillstream.schemas import BRONZE_SCHEMA, ORDER_EVENT_SCHEMA


def encode_orders(outbox: DataFrame) -> DataFrame:
    """Encode each outbox row that has an order id as a (key, value) record.

    The order id is the message key, so all events for an order go to the same topic partition.
    """
    events = outbox.filter(F.col("order_id").isNotNull()).withColumns(
        {"amount": F.round("amount", 2), "timestamp": format_timestamp("created_at")}
    )
    payload = F.to_json(
        F.struct(*ORDER_EVENT_SCHEMA.names), {"ignoreNullFields": "false"}
    )
    return events.select(
        F.col("order_id").cast("binary").alias("key"),
        payload.cast("binary").alias("value"),
    )


def decode_orders(
    records: DataFrame,
    schema: StructType = ORDER_EVENT_SCHEMA,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Decode records into bronze rows, dropping any whose value is not a JSON object with an order id.

    A field with the wrong type nulls only its own column. Duplicate and late records are retained.
    The output has the bronze columns, then any fields that `schema` adds to the order event, then
    the input columns listed in `keep`.
    """
    extra_fields = [
        name for name in schema.names if name not in ORDER_EVENT_SCHEMA.names
    ]
    decoded = _decode(records, schema, [F.col(name) for name in keep])
    return decoded.filter(F.col("order_id").isNotNull()).select(
        *BRONZE_SCHEMA.names, *extra_fields, *keep
    )


def ensure_decoded_orders(source: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Decode topic records or return bronze rows unchanged, so that a job can read from either source."""
    return (
        source if "event_time" in source.columns else decode_orders(source, keep=keep)
    )


def classify_records(records: DataFrame) -> DataFrame:
    """Return each record's bronze columns plus `rejected`, which is set if `decode_orders` would drop it.

    `rejected` is a struct of the whole raw record and a `reason`: empty, not_an_object or
    no_order_id. It is null for accepted records, so their raw bytes are not passed downstream.
    """
    payload = F.col("parsed")
    reason = (
        F.when(F.coalesce(F.octet_length("value"), F.lit(0)) == 0, "empty")
        .when(payload.isNull(), "not_an_object")
        .otherwise("no_order_id")
    )
    rejected = F.when(
        payload["order_id"].isNull(), F.struct(*records.columns, reason.alias("reason"))
    )
    decoded = _decode(records, ORDER_EVENT_SCHEMA, [rejected.alias("rejected")])
    return decoded.select(*BRONZE_SCHEMA.names, "rejected")


def repair_rejected_records(rejected: DataFrame) -> DataFrame:
    """Extract recoverable orders from rejected records and return them as records to decode again.

    A JSON array is treated as a batch and exploded into one record per element. A valid object missing
    its order id gets the message key, which producers set to that id. Truncated payloads are not repaired.
    """
    text = payloads.decode_utf8(F.col("value"))
    payload_with_id = payloads.with_member(
        text, "order_id", payloads.decode_utf8(F.col("key"))
    )
    repaired = F.when(
        F.col("reason") == "no_order_id", F.array(payload_with_id)
    ).otherwise(payloads.parse_json_array(text))
    return rejected.select(
        F.explode(repaired.cast("array<binary>")).alias("value"), "timestamp"
    )


def _decode(
    records: DataFrame, schema: StructType, passthrough_columns: Sequence[Column]
) -> DataFrame:
    text = payloads.decode_utf8(F.col("value"))
    parsed = records.withColumn(
        "parsed", payloads.parse_json_strict(text, payloads.to_wire_schema(schema))
    )
    # Flatten with a generator to block predicate pushdown on the parsed fields. Catalyst would push
    # filters through a plain projection and parse every payload a second time to evaluate them.
    flattened = (
        parsed.select(
            "parsed",
            F.col("timestamp").alias("kafka_ingest_time"),
            *passthrough_columns
        )
        .select("*", F.inline(F.array("parsed")))
        .drop("parsed")
    )
    typed_columns = {
        field.name: payloads.cast_member(F.col(field.name), field.dataType)
        for field in schema
    }
    return flattened.withColumns(
        {**typed_columns, "event_time": parse_timestamp(F.col("timestamp"))}
    )
