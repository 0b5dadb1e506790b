from functools import partial

import pytest

from tests.builders import (
    timestamp_at,
    make_order_event,
    make_records_df,
    write_dataset,
)
from tillstream import cli
from tillstream.sources.topics import FolderTopic
from tillstream.streaming import live


@pytest.fixture
def tillstream(spark, tmp_path, capsys):
    """Provide a CLI runner that sets each named option to a path under ``tmp_path`` and returns stdout."""

    def run(command, *path_options):
        cli.main(
            [
                *command.split(),
                *(f"--{name}={tmp_path / name}" for name in path_options),
            ]
        )
        return capsys.readouterr().out

    return run


def test_end_to_end_from_outbox_to_report_and_dashboard(tillstream, tmp_path):
    outbox = [
        {**make_order_event(time, amount=1000.25), "created_at": timestamp_at(time)}
        for time in ("00:00", "00:10")
    ]
    write_dataset(tmp_path, order_outbox=outbox)
    tillstream(f"publish --outbox {tmp_path}/order_outbox.parquet", "topic")
    assert "1000.25" in tillstream(
        "process --from-start --catch-up", "topic", "bronze", "silver", "checkpoints"
    )
    assert "STREAMING UPDATE" in tillstream("report", "bronze", "silver")
    assert "$2,000.50" in tillstream(
        "dashboard --once --recent 5", "bronze", "silver", "export"
    )
    assert "Added 0 events" in tillstream("recover", "topic", "bronze")
    tillstream(f"compact --table {tmp_path}/bronze --by event_time")
    assert "missing" in tillstream("verify", "bronze", "silver")
    assert "updated" in tillstream("repair --date 2025-03-31", "bronze", "silver")
    write_dataset(
        tmp_path,
        order_outbox=[
            {**make_order_event(time), "created_at": timestamp_at(time)}
            for time in ("00:05", "00:20")
        ],
    )
    tillstream(f"publish --outbox {tmp_path}/order_outbox.parquet", "topic")
    tillstream(
        "process --from-start --catch-up", "topic", "bronze", "silver", "checkpoints"
    )
    assert "inserted" in tillstream("repair", "bronze", "silver")
    verify_output = tillstream(
        "verify", "bronze", "silver"
    )  # Only the open window should be missing.
    assert verify_output.count("missing") == 1 and "excess" not in verify_output
    tillstream("backfill", "bronze", "silver")
    assert "missing" not in tillstream("verify", "bronze", "silver")
    assert "version 3" in tillstream(
        f"statuses --table {tmp_path}/periods --after 0", "bronze"
    )
    assert "MERGE" in tillstream(f"history --table {tmp_path}/silver")
    tillstream(
        "stream running-totals --from-start --catch-up", "topic", "table", "checkpoints"
    )
    assert "MERGE" in tillstream("history", "table")


def test_quarantined_records_are_reprocessed_and_bronze_is_enriched(
    tillstream, awkward_shop
):
    topic_args = f"--topic {awkward_shop}/order_topic.parquet --from-start"
    tillstream(f"ingest {topic_args} --catch-up", "bronze", "quarantine", "checkpoints")
    assert "Added 0 events" not in tillstream("mend", "bronze", "quarantine")
    assert "Added 0 events" in tillstream("mend", "bronze", "quarantine")
    lookup_args = f"--catalog {awkward_shop}/product_catalog.parquet --prices {awkward_shop}/category_prices.parquet"
    tillstream(
        f"enrich {lookup_args} --catch-up --compact-every 1",
        "bronze",
        "table",
        "checkpoints",
    )
    assert "OPTIMIZE" in tillstream("history", "table")


def test_plan_command_prints_or_writes_result(tillstream, awkward_shop):
    assert "|990 " in tillstream(f"plan order_count --data {awkward_shop}")
    assert tillstream(f"plan order_count --data {awkward_shop}", "output") == ""


def test_live_dashboard_shows_orders_once_they_arrive(
    spark, tillstream, tmp_path, monkeypatch
):
    sleep_calls = []

    def fake_sleep(seconds):
        if sleep_calls:
            raise KeyboardInterrupt
        sleep_calls.append(seconds)
        FolderTopic(spark, str(tmp_path / "topic")).deliver(
            make_records_df(spark, make_order_event(amount=12.5))
        )
        for query in spark.streams.active:
            query.processAllAvailable()

    monkeypatch.setattr(cli, "sleep", fake_sleep)
    monkeypatch.setattr(live, "table_streams", partial(live.table_streams, interval=0))
    output = tillstream(
        "live --every 3", "topic", "bronze", "silver", "checkpoints", "export"
    )
    assert output.index("Nothing to show yet") < output.index("$12.50")
    assert sleep_calls == [3] and not spark.streams.active


def test_dashboard_refreshes_until_interrupted(tillstream, monkeypatch):
    sleep_calls = []

    def fake_sleep(seconds):
        sleep_calls.append(seconds)
        if len(sleep_calls) == 2:
            raise KeyboardInterrupt

    monkeypatch.setattr(cli, "sleep", fake_sleep)
    assert tillstream("dashboard", "bronze", "silver").count("$nan") == 2
    assert sleep_calls == [5, 5]


@pytest.mark.parametrize(
    "arguments", ["dashboard --recent 4", "dashboard --every 31", "--conf flag report"]
)
def test_rejects_invalid_arguments(tillstream, arguments):
    with pytest.raises(SystemExit):
        tillstream(arguments, "bronze", "silver")
