import math
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tests.builders import timestamp_at
from tests.comparison import assert_same_rows, collect_rows
from tillstream.functions import money, times
from tillstream.operators.frames import create_local_df
from tillstream.schemas import build_schema
from tillstream.sources import datasets


def apply(spark, column_fn, values, type_name):
    df = create_local_df(
        spark, [(value,) for value in values], build_schema(value=type_name)
    )
    return [row[0] for row in collect_rows(df.select(column_fn(F.col("value"))))]


def test_parse_timestamp_assumes_utc_unless_offset_is_given(spark):
    expected_by_text = {
        "2025-03-31T10:30:00.123456": timestamp_at("10:30:00.123456"),
        "2025-03-31T10:30:00.1234569": timestamp_at("10:30:00.123456"),
        "2025-03-31T10:30:00": timestamp_at("10:30"),
        "2025-03-31 10:30:00": timestamp_at("10:30"),
        "2025-03-31T10:30": timestamp_at("10:30"),
        "2025-03-31T10:30Z": timestamp_at("10:30"),
        "2025-03-31T10:30:00Z": timestamp_at("10:30"),
        "2025-03-31T10:30:00.5+02:00": timestamp_at("08:30:00.5"),
        "2025-03-31T10:30:00-0800": timestamp_at("18:30"),
        "2025-03-31T10:30:00+01": timestamp_at("09:30"),
        "2025-03-31": timestamp_at("00:00"),
        "2025-03-31T10:30:00,25": timestamp_at("10:30:00.25"),
        "20250331T103000": timestamp_at("10:30"),
        "20250331T103000,5+0100": timestamp_at("09:30:00.5"),
    }
    assert apply(spark, times.parse_timestamp, expected_by_text, "string") == list(
        expected_by_text.values()
    )


def test_parse_timestamp_returns_null_for_invalid_input(spark):
    texts = [
        None,
        "",
        "now",
        "2025",
        "10:30:00",
        "1743416814043",
        "31/03/2025 10:30",
        "2025-13-01T00:00:00",
    ]
    texts += ["2025-02-30T00:00:00", "2025-03-31T25:00:00", "2025-03-31T10:30:00+99:00"]
    assert apply(spark, times.parse_timestamp, texts, "string") == [None] * len(texts)


def test_stored_event_time_matches_parsed_timestamp(spark, large_shop):
    parsed = times.parse_timestamp(F.col("timestamp"))
    assert (
        datasets.bronze_orders(spark, large_shop)
        .filter(~parsed.eqNullSafe(F.col("event_time")))
        .isEmpty()
    )


def test_format_timestamp_matches_isoformat_around_dst_transitions(spark):
    start_times = [
        datetime(2025, 3, 9),
        datetime(2025, 11, 2),
        datetime(1969, 12, 31, 20),
        datetime(999, 1, 1),
    ]
    timestamps = [
        start + timedelta(minutes=25 * step, microseconds=step % 3 * 500)
        for start in start_times
        for step in range(20)
    ]
    formatted = apply(
        spark,
        times.format_timestamp,
        [ts.replace(tzinfo=timezone.utc) for ts in timestamps],
        "timestamp",
    )
    assert formatted == [ts.isoformat() for ts in timestamps]
    assert apply(spark, times.format_timestamp, [None], "timestamp") == [None]


def test_utc_date_rolls_over_at_midnight_including_before_epoch(spark):
    timestamps = [
        timestamp_at("00:00"),
        timestamp_at("23:59:59.999999"),
        datetime(1969, 12, 31, 23, tzinfo=timezone.utc),
        None,
    ]
    expected = [date(2025, 3, 31), date(2025, 3, 31), date(1969, 12, 31), None]
    assert apply(spark, times.utc_date, timestamps, "timestamp") == expected


def test_format_dollars(spark):
    amounts = [1234.5, -7.0, 0.004, 1e6, None, math.nan, math.inf, -math.inf]
    expected = [
        "$1,234.50",
        "$-7.00",
        "$0.00",
        "$1,000,000.00",
        "$nan",
        "$nan",
        "$inf",
        "$-inf",
    ]
    assert apply(spark, money.format_dollars, amounts, "double") == expected


@pytest.mark.parametrize(
    ("amounts", "finite_total", "total_without_nan"),
    [
        ([1.5, None, math.nan, 2.0], 3.5, 3.5),
        ([1.0, math.inf], 1.0, math.inf),
        ([None, math.nan], 0.0, 0.0),
    ],
)
def test_sums_skip_null_and_nan_and_finite_sum_skips_infinity(
    spark, amounts, finite_total, total_without_nan
):
    df = create_local_df(
        spark, [(amount,) for amount in amounts], build_schema(amount="double")
    )
    totals_df = df.agg(
        money.finite_sum("amount"), money.sum_or_zero(money.nan_to_null("amount"))
    )
    assert_same_rows(totals_df, [(finite_total, total_without_nan)])
