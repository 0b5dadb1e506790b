"""Data quality checks for issues ingestion doesn't catch: schema drift, data loss, invalid values and duplicates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions import payloads
from tillstream.functions.money import finite_or_null, is_finite, sum_or_zero
from tillstream.functions.times import MINUTE, floor_time
from tillstream.operators.frames import materialize_with_metrics
from tillstream.operators.joins import join_dimension
from tillstream.operators.ordered import get_consecutive_pairs
from tillstream.schemas import ORDER_EVENT_SCHEMA, STATUSES

USUAL_QUANTITY = (1, 5)

# Offsets are unique within a partition, so those that differ only in this many low bits fit in one task.
_OFFSET_SLICE_BITS = 14


def payload_profile(records: DataFrame) -> DataFrame:
    """Return the frequency and first and last seen times of each top-level field and JSON type."""
    parsed = records.select(
        "timestamp",
        payloads.parse_members(payloads.decode_utf8(F.col("value"))).alias("parsed"),
    )
    members = payloads.deduplicate_members(F.col("parsed"))
    # Append a null entry to each object to count the objects, including empty ones, in the same pass.
    entries = parsed.select(
        "timestamp", F.explode(F.array_append(members, F.lit(None))).alias("entry")
    )
    counts = entries.groupBy(
        payloads.member_name(F.col("entry.key")).alias("field"),
        payloads.member_type(F.col("entry.value")).alias("json_type"),
    ).agg(
        F.count("*").alias("records"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
    is_member = F.col("field").isNotNull()
    counts, metrics = materialize_with_metrics(
        counts, objects=F.sum(F.when(~is_member, F.col("records")))
    )
    return counts.filter(is_member).select(
        "field",
        "json_type",
        "records",
        (F.col("records") / (metrics["objects"] or 1)).alias("share"),
        "first_seen",
        "last_seen",
        F.col("field").isin(*ORDER_EVENT_SCHEMA.names).alias("declared"),
    )


def offset_gaps(records: DataFrame) -> DataFrame:
    """Return the missing offset ranges in each topic partition, with the timestamps before and after each gap."""
    offsets = records.select(
        "topic_partition", F.struct("topic_offset", "timestamp").alias("record")
    )
    prev_offset = F.col("earlier.topic_offset")
    next_offset = F.col("later.topic_offset")
    return (
        get_consecutive_pairs(
            offsets,
            "topic_partition",
            "record",
            F.shiftright("record.topic_offset", _OFFSET_SLICE_BITS),
        )
        .filter(next_offset - prev_offset > 1)
        .select(
            "topic_partition",
            (prev_offset + 1).alias("first_missing"),
            (next_offset - 1).alias("last_missing"),
            (next_offset - prev_offset - 1).alias("missing_records"),
            F.col("earlier.timestamp").alias("time_before"),
            F.col("later.timestamp").alias("time_after"),
        )
    )


def partition_load(records: DataFrame) -> DataFrame:
    """Return each topic partition's traffic and peak minute, for finding hot partitions and sizing a stream."""
    per_minute = records.groupBy(
        "topic_partition", floor_time("timestamp", MINUTE).alias("minute")
    ).agg(
        F.count("*").alias("records"),
        F.count_if(F.col("key").isNull()).alias("keyless_records"),
        sum_or_zero(F.octet_length("value")).alias("value_bytes"),
    )
    busiest_then_earliest = F.struct("records", -F.unix_micros("minute"))
    return per_minute.groupBy("topic_partition").agg(
        *(
            F.sum(name).alias(name)
            for name in ("records", "keyless_records", "value_bytes")
        ),
        F.max("records").alias("peak_records"),
        F.max_by("minute", busiest_then_earliest).alias("peak_minute"),
    )


def rule_violations(
    bronze: DataFrame, catalog: DataFrame, prices: DataFrame
) -> DataFrame:
    """Return the number and share of orders that violate each business rule."""
    catalog_lookup = catalog.withColumnRenamed("category", "catalog_category")
    orders = join_dimension(
        join_dimension(bronze, catalog_lookup, "product", "left"),
        prices,
        "category",
        "left",
    )
    rules = _violation_conditions()
    counts = orders.agg(
        F.count("*").alias("orders"),
        *(F.count_if(cond).alias(name) for name, cond in rules.items()),
    )
    return counts.unpivot("orders", list(rules), "rule", "violations").select(
        "rule", "violations", F.try_divide("violations", "orders").alias("share")
    )


def duplicate_impact(bronze: DataFrame) -> DataFrame:
    """Per category, count rows, distinct events and order ids, and sum revenue before and after deduplication."""
    events = bronze.groupBy(*ORDER_EVENT_SCHEMA.names).agg(F.count("*").alias("copies"))
    return events.groupBy("category").agg(
        F.sum("copies").alias("row_count"),
        F.count("*").alias("event_count"),
        F.count_distinct("order_id").alias("order_ids"),
        sum_or_zero(finite_or_null("amount") * F.col("copies")).alias(
            "reported_revenue"
        ),
        sum_or_zero(finite_or_null("amount")).alias("deduplicated_revenue"),
    )


def _violation_conditions() -> dict[str, Column]:
    """Map each rule name to its violation condition on orders joined to the catalog and price ranges."""
    out_of_range = ~F.col("amount").between(F.col("min_amount"), F.col("max_amount"))
    return {
        "empty_order_id": F.col("order_id") == "",
        "no_user": _is_false_or_null(F.col("user_id") != ""),
        "no_event_time": F.col("event_time").isNull(),
        "unknown_category": F.col("min_amount").isNull(),
        "unknown_product": F.col("catalog_category").isNull(),
        "wrong_category": F.col("category") != F.col("catalog_category"),
        "bad_amount": _is_false_or_null(is_finite("amount")) | out_of_range,
        "bad_quantity": _is_false_or_null(F.col("quantity").between(*USUAL_QUANTITY)),
        "bad_status": _is_false_or_null(F.col("status").isin(*STATUSES)),
    }


def _is_false_or_null(condition: Column) -> Column:
    """Return true where the condition is false or null."""
    return ~condition.eqNullSafe(True)
