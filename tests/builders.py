"""Builders for small test inputs. All orders, users and malformed payloads are synthetic."""

import json
import math
import random
from collections.abc import Iterable
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstream import schemas

MIDNIGHT = datetime(2025, 3, 31, tzinfo=timezone.utc)

_SCHEMAS = {
    "bronze_orders": schemas.BRONZE_SCHEMA,
    "order_topic": schemas.TOPIC_RECORD_SCHEMA,
    "order_outbox": schemas.OUTBOX_SCHEMA,
    "product_catalog": schemas.PRODUCT_CATALOG_SCHEMA,
    "category_prices": schemas.CATEGORY_PRICES_SCHEMA,
}

INVALID_PAYLOADS = [
    None,
    b"",
    b" \n",
    b"plain text",
    b"\xff\xfe\x00",
    b"7",
    b"null",
    b"{}",
    b'[{"order_id": "in an array"}]',
    b'{"order_id": "cut", "amount": 1',
    b'{"order_id": "followed"} by more',
    b'{"order_id":"a"},null]} junk',
    b'{"order_id":"a"},null],"x":[1',
    b'{}],"items":[{},{"order_id":"a"}',
    b'{"order_id": null, "amount": NaN, "timestamp": "2025-04-01T09:00:00"}',
    b'{"ORDER_ID": "upper case"}',
    b'{"order_id": "withdrawn", "order_id": null}',
]


def timestamp_at(time_of_day: str, day: int = 0) -> datetime:
    """Return the timestamp at "HH:MM:SS.ffffff" (seconds optional), `day` days after `MIDNIGHT`."""
    hours, minutes, *seconds = time_of_day.split(":")
    return MIDNIGHT + timedelta(
        day, hours=int(hours), minutes=int(minutes), seconds=sum(map(float, seconds))
    )


def make_order_event(
    order_id: str | None = "o", time: str | datetime | None = "00:00", **overrides
) -> dict:
    """Build an order payload, using defaults for any fields not in `overrides`."""
    event_time = timestamp_at(time) if isinstance(time, str) else time
    defaults = {
        "user_id": "u",
        "product": "Lamp",
        "category": "Home",
        "amount": 10.0,
        "quantity": 1,
    }
    iso_timestamp = event_time and event_time.replace(tzinfo=None).isoformat()
    return {
        "order_id": order_id,
        **defaults,
        "status": "pending",
        "timestamp": iso_timestamp,
        **overrides,
    }


def order(
    order_id: str = "o", time: str | datetime | None = "00:00", **overrides
) -> dict:
    """Build a bronze row with no ingestion lag, unless `overrides` specifies otherwise."""
    event_time = timestamp_at(time) if isinstance(time, str) else time
    return {
        **make_order_event(order_id, event_time),
        "kafka_ingest_time": event_time or MIDNIGHT,
        "event_time": event_time,
        **overrides,
    }


def make_topic_record(
    payload: dict | bytes | None,
    offset: int = 0,
    sent: datetime = MIDNIGHT,
    partition: int = 0,
) -> dict:
    value = json.dumps(payload).encode() if isinstance(payload, dict) else payload
    key = f"key {offset}".encode() if offset % 10 != 9 else None
    return {
        "topic_offset": offset,
        "topic_partition": partition,
        "key": key,
        "value": value,
        "timestamp": sent,
    }


def make_df(spark: SparkSession, rows: Iterable[dict], schema: StructType) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def make_bronze_df(spark: SparkSession, *orders: dict) -> DataFrame:
    return make_df(spark, orders, schemas.BRONZE_SCHEMA)


def make_records_df(
    spark: SparkSession, *payloads: dict | bytes | None, sent: datetime = MIDNIGHT
) -> DataFrame:
    records = (
        make_topic_record(payload, offset, sent)
        for offset, payload in enumerate(payloads)
    )
    return make_df(spark, records, schemas.TOPIC_RECORD_SCHEMA)


def write_dataset(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write every table to `data_dir` as Parquet. Omitted tables are written empty."""
    for name, schema in _SCHEMAS.items():
        table = pa.Table.from_pylist(
            list(tables.get(name, ())), to_arrow_schema(schema)
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def write_edge_case_dataset(
    data_dir: Path, seed: int = 1, num_orders: int = 900
) -> str:
    """Write a dataset with many nulls, NaNs, duplicates, hot keys and timestamps at or near every boundary."""
    rng = random.Random(seed)
    products = [f"Item {i}" for i in range(24)] + ["", "Ｚ", "😀", 'a "b"\n\\']
    categories = ["Home", "Toys", "home", "Home ", "", "Café", "Café", None]

    def generate_order(days: list[int]) -> tuple[dict, datetime, datetime | None]:
        time_of_day = rng.choice(
            ["00:00", "00:30", "01:00", "06:00", "11:58", "13:00", "18:00", "23:57"]
        )
        ingest_time = timestamp_at(time_of_day, rng.choice(days)) + timedelta(
            seconds=10 * rng.randrange(19)
        )
        lag = rng.choice([0] * 12 + [-60, 30, 120, 180, 300, 3600, 12 * 3600])
        event_time = ingest_time - timedelta(
            seconds=lag, microseconds=rng.choice([0, 0, 0, 1, -1, 400])
        )
        event_time = None if rng.random() < 0.03 else event_time
        user_index = rng.randrange(60)
        payload = make_order_event(
            rng.choice(["", "hot"] + [f"o{rng.randrange(num_orders // 3)}"] * 14),
            event_time,
            user_id=rng.choice([None, ""] + ["reseller"] * 6 + [f"u{user_index}"] * 10),
            product=rng.choice(
                [None, rng.choice(products)]
                + [products[user_index % 7 * 4 + rng.randrange(4)]] * 12
            ),
            category=rng.choice(categories + ["Home"] * 5),
            # Multiples of 0.25 sum exactly as floats, so ranking ties don't depend on summation order.
            amount=rng.choice(
                [None, math.nan, 0.0, -7.0, 9000.0] + [rng.randrange(4, 400) / 4] * 45
            ),
            quantity=rng.choice([None, 0, -1, 2**31 - 1] + [1, 2, 5] * 5),
            status=rng.choice([None, "", "PENDING"] + list(schemas.STATUSES) * 6),
        )
        if payload["category"] == "Toys" and rng.random() < 0.03:
            payload["amount"] = math.inf
        return payload, ingest_time, event_time

    def with_duplicates(orders: list) -> list:
        return orders + rng.choices(orders, k=num_orders // 10)

    stored_orders = with_duplicates(
        [generate_order([-22, -15, -8, -7, -2, -1]) for _ in range(num_orders)]
    )
    streamed_orders = with_duplicates(
        [generate_order([0]) for _ in range(num_orders)]
    ) + [(replayed[0], timestamp_at("09:00"), None) for replayed in stored_orders[:30]]
    overrides = [{}] * 8 + [
        {"channel": "app", "discount": 0.25},
        {"channel": None, "discount": "10%"},
    ]
    overrides += [
        {"amount": "5"},
        {"quantity": 1.5},
        {"order_id": 5},
        {"gift": {"amount": 1}, "tags": [], "rush": True},
    ]
    messages = [
        ({**payload, **rng.choice(overrides)}, ingest_time)
        for payload, ingest_time, _ in streamed_orders
    ]
    messages += [(value, timestamp_at("02:00", day=1)) for value in INVALID_PAYLOADS]
    offsets = rng.sample(range(int(1.1 * len(messages))), len(messages))
    return write_dataset(
        data_dir,
        bronze_orders=[
            {**p, "kafka_ingest_time": ingest_time, "event_time": event_time}
            for p, ingest_time, event_time in stored_orders
        ],
        order_topic=[
            make_topic_record(value, n // 3, ingest_time, n % 3)
            for n, (value, ingest_time) in zip(offsets, messages, strict=True)
        ],
        order_outbox=[
            {**payload, "created_at": event_time}
            for payload, _, event_time in stored_orders
        ]
        + [make_order_event(None)],
        product_catalog=[
            {"product": name, "category": rng.choice(["Home", "Toys", "Rare"])}
            for name in products[4:]
        ],
        category_prices=[
            {"category": name, "min_amount": 5.0, "max_amount": 80.0}
            for name in categories[:2]
        ],
    )
