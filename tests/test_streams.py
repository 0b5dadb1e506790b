"""Tests for streaming job behaviour across micro-batches, crashes and restarts."""

import random
from datetime import datetime, timedelta, timezone
from itertools import product
from operator import add

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.builders import (
    timestamp_at,
    make_order_event,
    make_df,
    make_topic_record,
    make_records_df,
)
from tests.comparison import assert_matches_sql, assert_same_rows, collect_rows
from tillstream.cli import STREAM_JOBS
from tillstream.functions.times import MINUTE, epoch_micros, shift_time
from tillstream.plans import sql, streams
from tillstream.schemas import (
    BRONZE_SCHEMA,
    CATEGORY_PRICES_SCHEMA,
    PRODUCT_CATALOG_SCHEMA,
    SILVER_SCHEMA,
    STATUSES,
    TOPIC_RECORD_SCHEMA,
)
from tillstream.sources.parquet_table import ParquetTable
from tillstream.sources.topics import FolderTopic
from tillstream.streaming import ingest, lifecycle, progress, totals, velocity, windows
from tillstream.streaming.replay import catch_up, replay_in_blocks
from tillstream.streaming.runner import RunConfig, await_all
from tillstream.wire import decode_orders


class StreamJobHarness:
    """Test harness that restarts a streaming job from its checkpoint for each input batch."""

    def __init__(self, spark, base_dir, start, schema, **options):
        self.spark = spark
        self.start = start
        self.options = options
        self.topic = FolderTopic.create(spark, str(base_dir / "topic"))
        self.table = ParquetTable(spark, str(base_dir / "table"), schema)
        self.run = RunConfig(str(base_dir / "checkpoint"))

    def feed(self, *payloads):
        """Publish any payloads, run the job to completion and return the output table's rows."""
        if payloads:
            self.topic.deliver(make_records_df(self.spark, *payloads))
        self.query = self.start(
            self.topic.stream(), self.run, self.table, **self.options
        )
        await_all(self.query)
        return self.table.read()

    def feed_after(self, minutes, *payloads):
        """Run `feed` with processing time shifted by `minutes`."""
        shifted_now = shift_time(F.current_timestamp(), minutes * MINUTE)
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(F, "current_timestamp", lambda: shifted_now)
            return self.feed(*payloads)

    def crash_after(self, target, method_name, *payloads):
        """Run `feed`, injecting a failure after the given method returns and before the checkpoint commit."""
        original = getattr(target, method_name)

        def call_then_fail(*args):
            original(*args)
            raise OSError("lost the checkpoint store")

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException, match="lost the"
        ):
            patch.setattr(target, method_name, call_then_fail)
            self.feed(*payloads)

    def rows_in_state(self):
        return sum(
            operator.numRowsTotal for operator in self.query.lastProgress.stateOperators
        )

    def state(self):
        return self.spark.read.load(self.run.checkpoint, "statestore")


@pytest.fixture
def job(spark, tmp_path):
    return lambda start, schema, **options: StreamJobHarness(
        spark, tmp_path, start, schema, **options
    )


@pytest.fixture
def topic_with_late_orders(spark, tmp_path):
    topic = FolderTopic.create(spark, str(tmp_path))
    batches = [
        ["00:05"],
        ["00:01:30", "00:05:30"],
        ["00:01:40", "00:02:59", "00:03:01", "00:09"],
        ["00:10"],
    ]
    for batch_index, times in enumerate(batches):
        topic.deliver(
            make_records_df(
                spark,
                *make_orders_at(*times),
                sent=timestamp_at(f"{4 * batch_index}:00"),
            )
        )
    return topic


def make_orders_at(*times, **fields):
    return [make_order_event(f"o{time}", time, **fields) for time in times]


def assert_counts(silver_df, expected):
    assert_same_rows(
        silver_df.select("window_start", "order_count"),
        [(timestamp_at(time), n) for time, n in expected.items()],
    )


def test_bronze_ingests_exactly_once_after_crash(job):
    bronze_job = job(ingest.start_bronze, BRONZE_SCHEMA)
    bronze_job.feed(make_order_event("a"), make_order_event("a"), b"no order")
    bronze_job.crash_after(bronze_job.table, "append", make_order_event("b"))
    bronze_job.feed()
    assert sum(batch.numInputRows for batch in bronze_job.query.recentProgress) == 1
    assert_same_rows(bronze_job.feed().select("order_id"), [("a",), ("a",), ("b",)])
    assert bronze_job.table.history().count() == 2


def test_new_checkpoint_is_not_treated_as_retry(job, tmp_path):
    bronze_job = job(ingest.start_bronze, BRONZE_SCHEMA)
    bronze_job.feed(make_order_event())
    bronze_job.run = RunConfig(str(tmp_path / "another"))
    assert bronze_job.feed().count() == 2


def test_crash_between_bronze_and_quarantine_writes_creates_no_duplicates(
    spark, job, tmp_path
):
    quarantine_table = ParquetTable(
        spark, str(tmp_path / "quarantine"), ingest.QUARANTINE_SCHEMA
    )
    bronze_job = job(
        ingest.start_bronze_with_quarantine, BRONZE_SCHEMA, quarantine=quarantine_table
    )
    bronze_job.crash_after(bronze_job.table, "append", make_order_event(), b"no order")
    assert bronze_job.feed().count() == 1
    assert_same_rows(
        quarantine_table.read().select("topic_offset", "value", "reason"),
        [(1, b"no order", "not_an_object")],
    )


def test_enrichment_handles_catalog_too_large_to_broadcast(
    spark, job, without_broadcasts
):
    catalog_df = make_df(
        spark, [{"product": "Lamp", "category": "Light"}], PRODUCT_CATALOG_SCHEMA
    )
    prices_df = make_df(
        spark,
        [{"category": "Light", "min_amount": 10.0, "max_amount": 20.0}],
        CATEGORY_PRICES_SCHEMA,
    )
    enrichment_job = job(
        ingest.start_enrichment,
        ingest.ENRICHED_ORDER_SCHEMA,
        catalog=catalog_df,
        prices=prices_df,
    )
    result_df = enrichment_job.feed(
        make_order_event(),
        make_order_event(amount=20.5),
        make_order_event(product=None),
    )
    expected = [(True, "Light", True), (True, "Light", False), (False, "Home", None)]
    assert_same_rows(result_df.select("listed", "category", "in_range"), expected)


@pytest.mark.parametrize("name", ["silver", "sessions", "order-state", "shipments"])
def test_job_output_matches_for_bronze_and_topic_sources(spark, job, tmp_path, name):
    start_job, schema = STREAM_JOBS[name]
    payloads = [
        make_order_event(),
        make_order_event(time="00:01", status="confirmed"),
        make_order_event(time="02:00", status="shipped"),
        b"no order",
    ]
    bronze_table = ParquetTable(spark, str(tmp_path / "bronze"), BRONZE_SCHEMA)
    bronze_table.append(decode_orders(make_records_df(spark, *payloads)))
    output_table = ParquetTable(spark, str(tmp_path / "followed"), schema)
    await_all(
        start_job(
            bronze_table.stream(), RunConfig(str(tmp_path / "following")), output_table
        )
    )
    assert output_table.read().count() > 0
    assert_same_rows(output_table.read(), job(start_job, schema).feed(*payloads))


def test_late_order_filter_uses_previous_batch_watermark(topic_with_late_orders):
    silver_table = replay_in_blocks(
        topic_with_late_orders, windows.start_silver, SILVER_SCHEMA, close_windows=True
    )
    assert_counts(silver_table.read(), {"00:01": 1, "00:03": 1, "00:05": 2})


def test_silver_upserts_include_open_windows(topic_with_late_orders):
    silver_table = replay_in_blocks(
        topic_with_late_orders, windows.start_silver_upserts, SILVER_SCHEMA
    )
    assert_counts(silver_table.read(0), {"00:05": 1})
    assert_counts(
        silver_table.read(),
        {"00:01": 1, "00:03": 1, "00:05": 2, "00:09": 1, "00:10": 1},
    )


def test_silver_restores_open_windows_and_watermark_after_restart(job):
    silver_job = job(windows.start_silver, SILVER_SCHEMA)
    first_run_df = silver_job.feed(
        *make_orders_at("00:00:10", "00:00:20", "00:02:59", "00:05", None)
    )
    assert_counts(first_run_df, {"00:00": 2, "00:02": 1})
    silver_job.crash_after(
        silver_job.table, "append", *make_orders_at("00:02:30", "00:05:30", "00:20")
    )
    assert_counts(silver_job.feed(), {"00:00": 2, "00:02": 1, "00:05": 2})
    assert silver_job.rows_in_state() == 1


def test_retried_upsert_is_idempotent(job):
    silver_job = job(windows.start_silver_upserts, SILVER_SCHEMA)
    silver_job.crash_after(
        silver_job.table, "upsert", *make_orders_at("00:00", category=None)
    )
    assert_counts(
        silver_job.feed(*make_orders_at("00:00:30", category=None)), {"00:00": 2}
    )


def test_preview_prints_at_most_twenty_updated_windows_without_truncation(job, capsys):
    preview_job = job(
        lambda records_df, run_config, _: windows.start_preview(records_df, run_config),
        SILVER_SCHEMA,
    )
    long_name = "a category with a name well over twenty characters long"
    preview_job.feed(
        *(make_order_event(category=f"{long_name} {i}") for i in range(25))
    )
    assert capsys.readouterr().out.count(long_name) == 20
    preview_job.feed(make_order_event(category=f"{long_name} 9"))
    output = capsys.readouterr().out
    assert output.count(long_name) == 1 and "|20.0 " in output


def test_silver_deduplicates_across_batches_and_evicts_state(job):
    silver_job = job(windows.start_deduplicated_silver, SILVER_SCHEMA)
    silver_job.feed(make_order_event(), make_order_event())
    assert_counts(
        silver_job.feed(
            make_order_event(),
            make_order_event(status="shipped"),
            make_order_event(time="00:10"),
        ),
        {"00:00": 2},
    )
    assert silver_job.rows_in_state() == 1


def test_session_extends_across_batches_with_inclusive_gap(job):
    sessions_job = job(windows.start_sessions, windows.SESSION)
    sessions_job.feed(*make_orders_at("00:00"))
    result_df = sessions_job.feed(*make_orders_at("00:30", "01:00:00.000001", "05:00"))
    expected = [
        (timestamp_at("00:00"), timestamp_at("01:00"), 2),
        (timestamp_at("01:00:00.000001"), timestamp_at("01:30:00.000001"), 1),
    ]
    assert_same_rows(
        result_df.select("session_start", "session_end", "orders"), expected
    )


def test_running_totals_accumulate_across_batches(job):
    totals_job = job(totals.start_running_totals, totals.RUNNING_TOTAL_SCHEMA)
    totals_job.feed(
        make_order_event(time="05:00"),
        make_order_event(category=None, amount=None, quantity=None, time=None),
    )
    expected = [
        ("Home", "pending", 2, 40.0, 20.0, 2, timestamp_at("05:00")),
        (None, "pending", 1, 0.0, None, 0, None),
    ]
    assert_same_rows(totals_job.feed(make_order_event(amount=30.0)), expected)


def test_older_event_does_not_overwrite_order_state(job):
    state_job = job(lifecycle.start_order_state, lifecycle.ORDER_STATE_SCHEMA)
    state_job.feed(make_order_event(time="02:00", status="shipped", amount=None))
    result_df = lifecycle.get_latest_order_states(
        state_job.feed(
            make_order_event(time="01:00", status="confirmed"),
            make_order_event(time=None),
        )
    )
    assert_same_rows(
        result_df.select("status", "amount", "event_count"), [("shipped", None, 3)]
    )


def test_order_state_is_compacted_per_bucket_between_batches(job):
    state_job = job(lifecycle.start_order_state, lifecycle.ORDER_STATE_SCHEMA)
    orders = [make_order_event(str(i)) for i in range(20)]
    for _ in range(2):
        state_job.feed(*orders)
    lifecycle.compact_order_state(state_job.table, 0, buckets=2)
    first_bucket_files = {
        path for path in state_job.table.read().inputFiles() if "part=0" in path
    }
    lifecycle.compact_order_state(state_job.table, 1, buckets=2)
    assert state_job.table.read().count() == 20 and first_bucket_files < set(
        state_job.table.read().inputFiles()
    )
    assert_same_rows(
        lifecycle.get_latest_order_states(state_job.feed(*orders)).select(
            "event_count"
        ),
        [(3,)] * 20,
    )


def test_shipment_join_matches_once_across_batches_and_evicts_state(job):
    shipments_job = job(lifecycle.start_shipment_matching, lifecycle.SHIPMENT_SCHEMA)
    shipped_event = make_order_event(time="06:00", status="shipped")
    shipments_job.feed(make_order_event(time="00:00", status="confirmed"))
    shipments_job.feed(
        shipped_event, make_order_event(time="06:00:00.000001", status="shipped")
    )
    result_df = shipments_job.feed(
        shipped_event,
        make_order_event("x", "20:00", status="confirmed"),
        make_order_event("y", "20:00", status="shipped"),
    )
    assert_same_rows(
        result_df,
        [("o", timestamp_at("00:00"), timestamp_at("06:00"), 6 * 3600 * 10**6)],
    )
    assert shipments_job.rows_in_state() <= 4


def test_shipment_join_skips_out_of_range_pairs_for_skewed_key(job):
    """Comparing every confirmation with every shipment would take 400 million comparisons."""
    time_by_status = {"confirmed": "00:00", "shipped": "10:00"}
    skewed_events = [
        make_order_event(time=f"{time}:{n / 1000}", status=status)
        for status, time in time_by_status.items()
        for n in range(20_000)
    ]
    result_df = job(lifecycle.start_shipment_matching, lifecycle.SHIPMENT_SCHEMA).feed(
        *skewed_events, make_order_event(status="shipped")
    )
    assert_same_rows(
        result_df, [("o", timestamp_at("00:00"), timestamp_at("00:00"), 0)]
    )


def test_stuck_order_arriving_after_deadline_alerts_exactly_once(job):
    alerts_job = job(lifecycle.start_stuck_order_alerts, lifecycle.STUCK_ORDER_SCHEMA)
    alerts_job.feed(
        make_order_event("in time", "01:30", status="shipped"),
        make_order_event("slow", "12:00", status="confirmed"),
    )
    late_events = [
        make_order_event(order_id, "01:00")
        for order_id in ("in time", "slow", "silent")
    ]
    expected = [
        (order_id, timestamp_at("01:00"), timestamp_at("02:00"))
        for order_id in ("slow", "silent")
    ]
    assert_same_rows(alerts_job.feed(*late_events), expected)
    assert_same_rows(
        alerts_job.feed(*late_events, make_order_event("silent", "00:10")), expected
    )


def test_status_update_prevents_stuck_alert_after_deadline_changes(job):
    alerts_job = job(lifecycle.start_stuck_order_alerts, lifecycle.STUCK_ORDER_SCHEMA)
    alerts_job.feed(make_order_event(time="09:00:30"))
    alerts_job.feed(
        make_order_event(time="08:59:30"),
        make_order_event(time="09:01", status="confirmed"),
    )
    assert alerts_job.feed(
        make_order_event("other", "15:00", status="shipped")
    ).isEmpty()


def test_clock_skew_does_not_suppress_velocity_alerts_for_other_users(job):
    alerts_job = job(velocity.start_velocity_alerts, velocity.VELOCITY_ALERT)
    alerts_job.feed(
        *make_orders_at("00:00:01", "00:00:02"),
        make_order_event(time="00:07", user_id="fast"),
        make_order_event(time=timestamp_at("00:00", day=900)),
    )
    result_df = alerts_job.feed(
        *make_orders_at("00:00:03", "00:00:04", "00:00:05", "00:00:06")
    )
    assert_same_rows(result_df, [("u", timestamp_at("00:00:05"), 5)])


def test_progress_log_recovers_from_crash_and_matches_state_store(spark, job, tmp_path):
    silver_table = ParquetTable(spark, str(tmp_path / "silver"), SILVER_SCHEMA)
    window_counts_table = ParquetTable(
        spark, str(tmp_path / "tallies"), progress.WINDOW_COUNTS_SCHEMA
    )
    progress_job = job(
        progress.start_logged_silver,
        progress.PROGRESS_SCHEMA,
        silver=silver_table,
        tallies=window_counts_table,
    )
    progress_job.feed(*make_orders_at("00:00", "00:10", None), b"no order")
    progress_job.crash_after(progress_job.table, "append", *make_orders_at("00:11"))
    result_df = progress_job.feed(*make_orders_at("00:00:01", "00:00:02", "00:12"))
    expected = [
        (0, 4, 1, 1, 0, 2, None, 0, 2),
        (1, 1, 0, 0, 0, 1, timestamp_at("00:08"), 1, 2),
        (2, 3, 0, 0, 2, 1, timestamp_at("00:09"), 0, 3),
    ]
    assert_same_rows(result_df.drop("duration_ms"), expected)
    assert progress_job.rows_in_state() == 3
    assert_counts(silver_table.read(), {"00:00": 1})


@pytest.mark.parametrize("shop", ["awkward_shop", "small_shop"])
def test_progress_log_matches_reference_sql(spark, request, shop):
    data_dir = request.getfixturevalue(shop)
    progress_df = (
        streams.stream_progress_log(spark, data_dir)
        .filter("duration_ms >= 0")
        .drop("duration_ms")
    )
    assert_matches_sql(
        progress_df, sql.expand_fragments("{{delivery_progress}}"), data_dir
    )


def test_stuck_order_alerts_once_when_deadline_passes(job):
    alerts_job = job(lifecycle.start_stuck_order_alerts, lifecycle.STUCK_ORDER_SCHEMA)
    alerts_job.feed(
        make_order_event("early", "00:00", status="confirmed"),
        make_order_event("silent", "09:00"),
        make_order_event("saved", "09:00"),
    )
    shipped_at_deadline = make_order_event("saved", "10:00", status="shipped")
    assert (
        alerts_job.feed(
            make_order_event("early", "09:00"),
            shipped_at_deadline,
            make_order_event("waiting", "10:02"),
        ).count()
        == 0
    )
    alerts_job.crash_after(
        ParquetTable,
        "append",
        make_order_event("other", "10:02:00.001", status="shipped"),
    )
    result_df = alerts_job.feed(
        make_order_event("silent", "09:00"),
        make_order_event("silent", "10:03", status="confirmed"),
    )
    assert_same_rows(
        result_df, [("silent", timestamp_at("09:00"), timestamp_at("10:00"))]
    )


def test_bursts_and_alert_cooldowns_span_batches(job):
    alerts_job = job(velocity.start_velocity_alerts, velocity.VELOCITY_ALERT)
    assert (
        alerts_job.feed(
            *make_orders_at("00:00:01", "00:00:02", "00:00:02", "00:00:03", "00:00:50")
        ).count()
        == 0
    )
    alerts_job.crash_after(ParquetTable, "append", *make_orders_at("00:00:04"))
    alerts_job.feed(
        *make_orders_at(
            "00:00:51", "00:10:01", "00:10:02", "00:10:03", "00:10:04", "00:10:49"
        )
    )
    result_df = alerts_job.feed(*make_orders_at("00:10:50", "00:00:01"))
    assert_same_rows(
        result_df,
        [("u", timestamp_at("00:00:50"), 5), ("u", timestamp_at("00:10:50"), 6)],
    )


def test_velocity_state_stores_orders_once_per_window_in_two_minute_buckets(job):
    alerts_job = job(velocity.start_velocity_alerts, velocity.VELOCITY_ALERT)
    alerts_job.feed(
        *make_orders_at(*(f"00:00:{second}" for second in range(0, 600, 10)))
    )
    order_id_count = F.regexp_count(F.hex("value.buf"), F.hex(F.lit("o00:00:")))
    state_counts_df = (
        alerts_job.state()
        .groupBy("key.window")
        .agg(F.sum(order_id_count), F.max(order_id_count))
    )
    assert set(collect_rows(state_counts_df.drop("window"))) == {(60, 12)}


def test_initial_backlog_uses_single_processing_time_window(job):
    alerts_job = job(velocity.start_velocity_alerts, velocity.VELOCITY_ALERT)
    alerts_job.feed(
        *make_orders_at("00:00:10", "00:00:10", None),
        *make_orders_at("00:00:10", user_id=None),
    )
    # The only distinct valid order is stored in its own time bucket and counted in the nearer adjacent one.
    assert alerts_job.rows_in_state() == 2
    assert alerts_job.state().select("key.window").distinct().count() == 1


@pytest.mark.parametrize(
    ("first", "second"), [(0, 25), (25, 50), (50, 75), (-5, 5), (0, -5)]
)
def test_orders_within_state_retention_count_together_regardless_of_job_age(
    job, first, second
):
    alerts_job = job(velocity.start_velocity_alerts, velocity.VELOCITY_ALERT)
    times = ["00:01:50", "00:01:55", "00:02:00", "00:02:05"]
    assert alerts_job.feed_after(
        first,
        *make_orders_at(*times, *times, None),
        *make_orders_at("00:02:01", user_id=None),
    ).isEmpty()
    assert_same_rows(
        alerts_job.feed_after(second, *make_orders_at(times[0], "00:02:10")),
        [("u", timestamp_at("00:02:10"), 5)],
    )


def test_initial_backlog_expires_from_state(job):
    alerts_job = job(velocity.start_velocity_alerts, velocity.VELOCITY_ALERT)
    alerts_job.feed(
        *make_orders_at("00:00:01", "00:00:02", "00:00:03", "00:00:04"),
        make_order_event(user_id="gone"),
    )
    alerts_job.feed_after(65, *make_orders_at("00:00:05"))
    assert alerts_job.feed_after(66, *make_orders_at("00:00:06")).isEmpty()
    assert_same_rows(alerts_job.state().select("key.key").distinct(), [("u",)])


def test_checkpoint_without_first_start_time_retains_state(job):
    alerts_job = job(velocity.start_velocity_alerts, velocity.VELOCITY_ALERT)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(RunConfig, "first_start", lambda run_config, spark: 0)
        alerts_job.feed(*make_orders_at("00:00:01", "00:00:02", "00:00:03", "00:00:04"))
    assert_same_rows(
        alerts_job.feed(*make_orders_at("00:00:05")),
        [("u", timestamp_at("00:00:05"), 5)],
    )


def test_only_minutes_affected_by_new_order_are_reevaluated(job, monkeypatch):
    alerts_job = job(velocity.start_velocity_alerts, velocity.VELOCITY_ALERT)
    alerts_job.feed(
        *make_orders_at(*(f"00:00:{second}" for second in range(0, 600, 10)))
    )
    period_counts = []
    original_burst_instants = velocity.burst_instants

    def spy_burst_instants(events_df, *rule_args):
        period_counts.extend(collect_rows(events_df.groupBy("period").count()))
        return original_burst_instants(events_df, *rule_args)

    monkeypatch.setattr(velocity, "burst_instants", spy_burst_instants)
    alerts_job.feed(*make_orders_at("00:04:05"))
    assert_same_rows(
        period_counts,
        [
            (epoch_micros(timestamp_at(minute)) // MINUTE, 13)
            for minute in ("00:04", "00:05")
        ],
    )


def test_burst_is_detected_regardless_of_arrival_order_or_minute_boundary(job):
    alerts_job = job(velocity.start_velocity_alerts, velocity.VELOCITY_ALERT)
    first_batch, second_batch, expected = [], [], []
    for start_second, delayed_index in product(range(0, 120, 10), range(5)):
        times = [
            f"00:00:{start_second + offset}" for offset in (0, 15, 30, 45, 59.999999)
        ]
        user_id = f"u{start_second}-{delayed_index}"
        burst = make_orders_at(*times, user_id=user_id)
        second_batch.append(burst.pop(delayed_index))
        first_batch += burst
        expected.append((user_id, timestamp_at(times[-1]), 5))
    assert alerts_job.feed(*first_batch).count() == 0
    assert_same_rows(alerts_job.feed(*second_batch), expected)


def test_bursts_count_distinct_order_ids_with_non_null_user_and_time(job):
    alerts_job = job(velocity.start_velocity_alerts, velocity.VELOCITY_ALERT)
    times = ["00:01:30", "00:01:45", "00:02:00", "00:02:15", "00:02:29"]
    times_near_epoch = [
        datetime.fromtimestamp(second, timezone.utc) for second in range(-3, 2)
    ]
    # These malformed payloads are synthetic test data.
    assert alerts_job.feed(None, b"", b"no order").count() == 0
    result_df = alerts_job.feed(
        *make_orders_at(*times, user_id=None),
        *make_orders_at(*times[:4], None, user_id="no time"),
        *make_orders_at(*times[:4], "00:02:30", user_id="too slow"),
        *make_orders_at(*times[:4] * 3, user_id="resent"),
        *(make_order_event("one", time, user_id="one id") for time in times),
        *(
            make_order_event(order_id, time, user_id="no id")
            for order_id, time in zip([*"abcd", None], times, strict=True)
        ),
        *(
            make_order_event(order_id, "00:02", user_id="")
            for order_id in ["", *"abcde"]
        ),
        *make_orders_at(*times_near_epoch, user_id="early"),
    )
    assert_same_rows(
        result_df, [("", timestamp_at("00:02"), 6), ("early", times_near_epoch[-1], 5)]
    )


@pytest.mark.parametrize(
    ("name", "options", "delayed_by"),
    [
        (
            "velocity-alerts",
            {"rule": velocity.VelocityRule(quiet=3 * MINUTE)},
            "user_id",
        ),
        ("stuck-orders", {"patience": 5 * MINUTE}, "order_id"),
        ("shipments", {"longest_wait": 5 * MINUTE}, None),
        ("order-state", {}, None),
    ],
)
def test_output_is_independent_of_micro_batch_boundaries(
    spark, tmp_path, name, options, delayed_by
):
    """For alert jobs, all events for a given user or order also arrive up to 15 minutes late."""
    rng = random.Random(6)
    times = [timestamp_at(f"00:00:{rng.randrange(28 * 60)}") for _ in range(400)]
    events = [
        make_order_event(
            f"o{rng.randrange(150)}",
            time,
            user_id=rng.choice("aab"),
            status=rng.choice(STATUSES),
        )
        for time in times
    ]
    topic = FolderTopic.create(spark, str(tmp_path))
    delays = [
        timedelta(minutes=15 * (ord(payload[delayed_by][-1]) % 2) if delayed_by else 0)
        for payload in events
    ]
    topic.deliver(
        make_df(
            spark,
            map(make_topic_record, events, range(len(events)), map(add, times, delays)),
            TOPIC_RECORD_SCHEMA,
        )
    )
    single_batch_df = catch_up(topic, *STREAM_JOBS[name], **options).read()
    multi_batch_df = replay_in_blocks(
        topic,
        *STREAM_JOBS[name],
        block_length=7 * MINUTE,
        close_windows=True,
        **options,
    ).read()
    assert single_batch_df.count() > 10
    assert_same_rows(
        (
            lifecycle.get_latest_order_states(multi_batch_df)
            if name == "order-state"
            else multi_batch_df
        ),
        single_batch_df,
    )
