import os
import signal
import threading
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import make_bronze_df, make_order_event, order, make_records_df
from tests.comparison import assert_same_rows
from tillstream.schemas import BRONZE_SCHEMA, SILVER_SCHEMA
from tillstream.sources.parquet_table import ParquetTable
from tillstream.sources.topics import FolderTopic
from tillstream.streaming import processor
from tillstream.streaming.runner import stop_all, supervise


@pytest.fixture
def parts(spark, tmp_path):
    return {
        "spark": spark,
        "topic": FolderTopic.create(spark, str(tmp_path / "topic")),
        "bronze": ParquetTable(spark, str(tmp_path / "bronze"), BRONZE_SCHEMA),
        "silver": ParquetTable(spark, str(tmp_path / "silver"), SILVER_SCHEMA),
        "checkpoints": str(tmp_path / "checkpoints"),
    }


@pytest.mark.parametrize("through_bronze", [False, True])
def test_skips_backlog_only_on_first_start(spark, parts, through_bronze):
    parts["topic"].deliver(make_records_df(spark, make_order_event("backlog")))
    processor.run_processor(**parts, live=False, through_bronze=through_bronze)
    parts["topic"].deliver(
        make_records_df(
            spark, make_order_event("while stopped"), make_order_event("later", "00:10")
        )
    )
    processor.run_processor(**parts, live=False, through_bronze=through_bronze)
    assert_same_rows(
        parts["bronze"].read().select("order_id"), [("while stopped",), ("later",)]
    )
    assert_same_rows(parts["silver"].read().select("order_count"), [(1,)])


def test_through_bronze_reads_topic_once_for_all_live_queries(
    spark, parts, monkeypatch, capsys
):
    monkeypatch.setattr(processor, "TABLE_TRIGGER", 0)
    monkeypatch.setattr(processor, "PREVIEW_TRIGGER", 0)
    parts["bronze"].append(make_bronze_df(spark, order(category="Stored")))
    queries = processor.start_processor(**parts, through_bronze=True)
    try:
        parts["topic"].deliver(
            make_records_df(spark, make_order_event(time="00:10", category="Fresh"))
        )
        for query in queries:
            query.processAllAvailable()
    finally:
        stop_all(queries)
    assert [
        "/topic" in query.lastProgress.sources[0].description for query in queries
    ] == [True, False, False]
    assert_same_rows(parts["silver"].read().select("category"), [("Stored",)])
    stdout = capsys.readouterr().out
    assert "Fresh" in stdout and "Stored" not in stdout


def test_periodic_compaction_does_not_duplicate_rows_downstream(spark, parts):
    for time in ("00:00", "00:00", "00:10"):
        parts["topic"].deliver(make_records_df(spark, make_order_event(time=time)))
        processor.run_processor(
            **parts,
            live=False,
            skip_backlog=False,
            through_bronze=True,
            batches_per_compaction=2,
        )
    operations = [row.operation for row in parts["bronze"].history().collect()]
    assert operations == [
        "STREAMING UPDATE",
        "OPTIMIZE",
        "STREAMING UPDATE",
        "STREAMING UPDATE",
    ]
    assert_same_rows(parts["silver"].read().select("order_count"), [(2,)])


def test_extreme_payloads_do_not_fail_any_query(spark, parts):
    # Synthetic payloads at the limits of timestamp range, numeric range and nesting depth.
    timestamps = [
        "0000-01-01T00:00:00+18:00",
        "1582-10-10T00:00:00",
        "9999-12-31T23:59:59.999999-18:00",
    ]
    payloads = [
        make_order_event(timestamp=ts, amount=1.7e308, quantity=2**31 - 1)
        for ts in timestamps
    ] * 2
    payloads += [
        b'{"order_id": "o", "amount": 1e999, "quantity": {"a": 1, "a": 2}, "product": "\\ud800"}'
    ]
    parts["topic"].deliver(make_records_df(spark, *payloads, b'{"amount": ' * 100_000))
    processor.run_processor(**parts, live=False, skip_backlog=False)
    assert parts["bronze"].read().count() == len(payloads)


def test_live_queries_use_expected_trigger_intervals(parts, monkeypatch):
    mock_start = Mock()
    for func_name in ("start_bronze", "start_silver", "start_preview"):
        monkeypatch.setattr(processor, func_name, mock_start)
    processor.start_processor(**parts)
    configs = [call.args[1] for call in mock_start.call_args_list]
    assert [config.trigger()["processingTime"] for config in configs] == [
        "10 seconds",
        "10 seconds",
        "15 seconds",
    ]
    assert len({config.checkpoint for config in configs}) == 3


def test_all_queries_stop_when_one_terminates(spark, parts):
    queries = processor.start_processor(**parts)
    threading.Timer(0.5, queries[1].stop).start()
    supervise(queries)
    assert not spark.streams.active


def test_query_failure_propagates_and_stops_other_queries(spark, parts, monkeypatch):
    parts["topic"].deliver(make_records_df(spark, make_order_event()))
    monkeypatch.setattr(
        parts["bronze"], "append", Mock(side_effect=OSError("no space left"))
    )
    with pytest.raises(StreamingQueryException, match="no space left"):
        processor.run_processor(**parts, skip_backlog=False)
    assert not spark.streams.active


def test_startup_failure_leaves_no_active_queries(spark, parts, monkeypatch):
    monkeypatch.setattr(processor, "start_preview", Mock(side_effect=OSError))
    with pytest.raises(OSError):
        processor.start_processor(**parts)
    assert not spark.streams.active


@pytest.mark.parametrize("number", [signal.SIGINT, signal.SIGTERM])
def test_signal_during_jvm_call_stops_all_queries_cleanly(spark, parts, number):
    original_handler = signal.getsignal(number)
    queries = processor.start_processor(**parts)
    threading.Timer(0.5, os.kill, (os.getpid(), number)).start()
    supervise(queries)
    assert not spark.streams.active
    assert signal.getsignal(number) is original_handler


def test_keyboard_interrupt_stops_all_queries_without_raising():
    queries = [Mock(**{"awaitTermination.side_effect": KeyboardInterrupt}), Mock()]
    supervise(queries)
    assert all(query.stop.called for query in queries)
