"""Tests for wire format encoding and decoding. The malformed payloads below are synthetic."""

import json
import math
import random
from contextlib import suppress

import pytest

from tests.builders import (
    MIDNIGHT,
    INVALID_PAYLOADS,
    timestamp_at,
    make_order_event,
    make_df,
    make_records_df,
)
from tests.comparison import assert_same_rows, collect_rows
from tillstream.schemas import (
    BRONZE_SCHEMA,
    ORDER_EVENT_SCHEMA,
    OUTBOX_SCHEMA,
    build_schema,
)
from tillstream.sources import datasets
from tillstream.wire import (
    decode_orders,
    encode_orders,
    repair_rejected_records,
    classify_records,
)


def decode_column(spark, column, json_fragments):
    """Embed each JSON fragment in a minimal order payload, decode it and select `column`."""
    payloads = [
        f'{{"order_id": "o", {fragment}}}'.encode() for fragment in json_fragments
    ]
    return decode_orders(make_records_df(spark, *payloads)).select(column)


def test_decodes_full_payload_to_bronze_row(spark):
    orders = decode_orders(
        make_records_df(
            spark, make_order_event("o1", "10:30:00.25", gift={"amount": 1})
        )
    )
    assert orders.dtypes == make_df(spark, [], BRONZE_SCHEMA).dtypes
    raw_ts = "2025-03-31T10:30:00.250000"
    assert collect_rows(orders) == [
        (
            "o1",
            "u",
            "Lamp",
            "Home",
            10.0,
            1,
            "pending",
            raw_ts,
            MIDNIGHT,
            timestamp_at("10:30:00.25"),
        )
    ]


def test_drops_invalid_payloads(spark):
    malformed = [
        b"{'order_id': 'o'}",
        b'{"order_id": "a"}{"order_id": "b"}',
        b'{"order_id": "a"},{}',
    ]
    malformed += [b'{"order_id": "a"}]', b'{"order_id": "\xff"}']
    assert (
        decode_orders(make_records_df(spark, *INVALID_PAYLOADS, *malformed)).count()
        == 0
    )


def test_drops_truncated_payloads(spark):
    payload = json.dumps(
        make_order_event(product='a "b" }', gift={"tags": [1, {"x": None}]}, amount="1")
    ).encode()
    prefixes = [payload[:length] for length in range(len(payload) + 1)]
    assert decode_orders(make_records_df(spark, *prefixes)).count() == 1


def test_decoding_matches_strict_json_parser_on_fuzzed_payloads(spark):
    rng = random.Random(2)
    original = json.dumps(
        make_order_event(product='é "b"', amount=12.5, gift={"tags": [1, None]}),
        ensure_ascii=False,
    ).encode()

    def fuzz_payload():
        start = rng.randrange(len(original))
        noise = bytes(rng.choices(b'{}[]",:\\ \n\t0-.eu\x00\xff', k=rng.randrange(3)))
        return original[:start] + noise + original[start + rng.randrange(3) :]

    def parse_strict(payload):
        with suppress(ValueError):
            parsed = json.loads(payload.decode())
            if isinstance(parsed, dict) and parsed.get("order_id") is not None:
                return [tuple(map(parsed.get, ("order_id", "product", "amount")))]
        return []

    payloads = [fuzz_payload() for _ in range(5000)]
    orders = decode_orders(make_records_df(spark, *payloads)).select(
        "order_id", "product", "amount"
    )
    assert collect_rows(orders) == [
        row for payload in payloads for row in parse_strict(payload)
    ]


def test_accepts_any_non_null_order_id(spark):
    payloads = [{"order_id": value} for value in ("", 5, True, {"a": 1})]
    ids = decode_orders(
        make_records_df(spark, *payloads, b' \n{"order_id":\n"x"} ')
    ).select("order_id")
    assert_same_rows(ids, [("",), ("5",), ("true",), ('{"a":1}',), ("x",)])


@pytest.mark.parametrize(
    ("column", "expected"),
    [
        (
            "amount",
            {"1": 1.0, "0.1": 0.1, "-2.5e3": -2500.0, "0.30000000000000004": 0.1 + 0.2},
        ),
        (
            "amount",
            {
                "NaN": math.nan,
                '"NaN"': math.nan,
                "Infinity": math.inf,
                '"-Infinity"': -math.inf,
            },
        ),
        (
            "amount",
            dict.fromkeys(['"1.5"', '""', "true", "null", "[1]", '{"amount": 1}']),
        ),
        ("quantity", {"3": 3, "-2147483648": -(2**31), "2147483647": 2**31 - 1}),
        (
            "quantity",
            dict.fromkeys(
                ["1.5", "2.0", "1e2", '"2"', "2147483648", "9" * 30, "true", "null"]
            ),
        ),
    ],
)
def test_numeric_field_is_parsed_or_nulled_without_dropping_row(
    spark, column, expected
):
    values = collect_rows(
        decode_column(spark, column, [f'"{column}": {text}' for text in expected])
    )
    assert [repr(row[0]) for row in values] == [
        repr(value) for value in expected.values()
    ]


def test_duplicate_json_key_uses_last_value_even_on_type_mismatch(spark):
    json_fragments = [
        '"amount": 1, "amount": 2',
        '"amount": 1, "amount": "2"',
        '"amount": "1", "amount": 2',
    ]
    assert collect_rows(decode_column(spark, "amount", json_fragments)) == [
        (2.0,),
        (None,),
        (2.0,),
    ]


def test_extended_schema_appends_columns_after_bronze_columns(spark):
    extended_schema = build_schema(ORDER_EVENT_SCHEMA, express="boolean", points="long")
    payloads = [
        make_order_event(express=True, points=2**40),
        make_order_event(express="true", points="1"),
    ]
    orders = decode_orders(
        make_records_df(spark, *payloads), extended_schema, keep=["topic_offset"]
    )
    assert orders.columns == [*BRONZE_SCHEMA.names, "express", "points", "topic_offset"]
    assert collect_rows(orders.select("express", "points")) == [
        (True, 2**40),
        (None, None),
    ]


def test_rejects_unsupported_field_type(spark):
    with pytest.raises(ValueError, match="date"):
        decode_orders(
            make_records_df(spark), build_schema(ORDER_EVENT_SCHEMA, due="date")
        )


def test_classification_returns_raw_record_and_rejection_reason(spark):
    reasons = {
        None: "empty",
        b"": "empty",
        b" ": "not_an_object",
        b"[{}]": "not_an_object",
    }
    reasons |= {
        b"\xff": "not_an_object",
        b"{}": "no_order_id",
        b'{"amount": NaN}': "no_order_id",
    }
    classified = classify_records(make_records_df(spark, *reasons, make_order_event()))
    assert_same_rows(
        classified.select("rejected.value", "rejected.reason"),
        [*reasons.items(), (None, None)],
    )


def test_repairs_batched_payloads_and_missing_ids_but_not_truncated_json(spark):
    repairable = [
        b'{"amount": 1.5, "order_id": null}\n',
        b'[{"order_id": "a", "amount": NaN}, 7, {"order_id": "b"}]',
    ]
    unrepairable = [
        b'{"amount": 1',
        b'{"gift": {"amount": 1}',
        b'[{"order_id": "c"}',
        b'[{"order_id": "d"}] x',
        b"{}",
    ]
    keyless = b'{"amount": 2}'
    records = make_records_df(spark, *repairable, *unrepairable, None, b"\xff", keyless)
    orders = decode_orders(
        repair_rejected_records(classify_records(records).select("rejected.*"))
    )
    assert_same_rows(
        orders.select("order_id", "amount"),
        [("key 0", 1.5), ("a", math.nan), ("b", None)],
    )


def test_encoding_writes_all_fields_in_schema_order(spark):
    outbox_rows = [
        {
            **make_order_event("é\n", amount=12.3456),
            "created_at": timestamp_at("01:02:03"),
        },
        {"order_id": ""},
        {**make_order_event(None), "created_at": MIDNIGHT},
    ]
    records = dict(
        collect_rows(encode_orders(make_df(spark, outbox_rows, OUTBOX_SCHEMA)))
    )
    assert list(records) == ["é\n".encode(), b""]
    full_event, minimal_event = map(json.loads, records.values())
    assert list(full_event) == list(minimal_event) == ORDER_EVENT_SCHEMA.names
    assert full_event == make_order_event("é\n", "01:02:03", amount=12.35)
    assert minimal_event == {**dict.fromkeys(ORDER_EVENT_SCHEMA.names), "order_id": ""}


def test_filters_do_not_duplicate_json_parsing(spark, small_shop, capsys):
    decode_orders(datasets.order_topic(spark, small_shop).read()).filter(
        "amount > 1 AND status = 'x'"
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("StructField(order_id") == 1
    assert (
        plan.count("from_json") == 2
    ), "the parse, and the syntax check that only follows an error"
    assert "ReadSchema: struct<value:binary,timestamp:timestamp>" in plan
