"""Batch maintenance of the bronze table: recovery by topic replay and file layout checks."""

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.money import finite_sum
from tillstream.functions.times import HOUR, parse_timestamp, period_index, utc_date
from tillstream.operators.frames import materialize
from tillstream.operators.joins import join_dimension
from tillstream.schemas import BRONZE_SCHEMA, ORDER_EVENT_SCHEMA
from tillstream.sources.tables import Table
from tillstream.wire import decode_orders


def merge_replay(bronze: Table, records: DataFrame) -> DataFrame:
    """Append the events in topic `records` that are missing from bronze, and return the appended rows.

    Use this to recover from a lost checkpoint, when it is unknown which records were ingested.
    Run it only while no stream is writing to the table.
    """
    missing_events = materialize(
        find_missing_events(bronze.read(), decode_orders(records))
    )
    bronze.append(missing_events)
    return missing_events


def find_missing_events(stored: DataFrame, replayed: DataFrame) -> DataFrame:
    """Return the earliest copy of each replayed event that matches no stored row on all payload fields.

    Uses a union and one aggregation instead of a join, so rows are deduplicated before the shuffle and
    the comparison is null-safe. Only stored rows from hours present in the replay are shuffled.
    """
    replayed = materialize(replayed.withColumn("is_stored", F.lit(False)))
    hour = F.zeroifnull(period_index(parse_timestamp(F.col("timestamp")), HOUR)).alias(
        "hour"
    )
    replay_hours = replayed.select(hour).distinct()
    candidates = join_dimension(
        stored.select(*ORDER_EVENT_SCHEMA.names, hour),
        replay_hours,
        "hour",
        "left_semi",
    )
    return (
        replayed.unionByName(
            candidates.withColumn("is_stored", F.lit(True)), allowMissingColumns=True
        )
        .groupBy(*ORDER_EVENT_SCHEMA.names)
        .agg(
            F.min("kafka_ingest_time").alias("kafka_ingest_time"),
            F.min("event_time").alias("event_time"),
            F.bool_or("is_stored").alias("is_stored"),
        )
        .filter(~F.col("is_stored"))
        .select(*BRONZE_SCHEMA.names)
    )


def layout_by_date(bronze: DataFrame) -> DataFrame:
    """Return row statistics and file counts per UTC event date. `bronze` must be a direct table read.

    A single scan counts each row under two keys, its order id and its file path. They share a column
    because a second distinct count would widen the aggregation key of every order id that a task holds.
    """
    # A newly generated random prefix keeps file keys from colliding with stored order ids.
    file_prefix = uuid4().hex
    keys = F.array("order_id", F.concat(F.lit(file_prefix), "_metadata.file_path"))
    key_stats = (
        bronze.withColumn("event_date", utc_date("event_time"))
        .withColumn("name", F.explode(keys))
        .groupBy("event_date", "name")
        .agg(
            F.count("*").alias("rows"),
            finite_sum("amount").alias("revenue"),
            F.min("kafka_ingest_time").alias("first_ingest"),
            F.max("kafka_ingest_time").alias("last_ingest"),
        )
    )
    is_order = F.col("name").isNull() | ~F.col("name").startswith(file_prefix)
    return key_stats.groupBy("event_date").agg(
        F.sum(F.when(is_order, F.col("rows"))).alias("row_count"),
        F.count(F.when(is_order, F.col("name"))).alias("order_ids"),
        F.sum(F.when(is_order, F.col("revenue"))).alias("total_revenue"),
        F.min("first_ingest").alias("first_ingest"),
        F.max("last_ingest").alias("last_ingest"),
        F.count_if(~is_order).alias("file_count"),
    )
