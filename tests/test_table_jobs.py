"""Tests for the table contents and console output of publishing, history, recovery, repair and serving jobs."""

import json
import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    timestamp_at,
    make_bronze_df,
    make_order_event,
    order,
    make_records_df,
    write_dataset,
)
from tests.comparison import assert_same_rows, connect_duckdb, collect_rows
from tillstream import bronze, silver, status_history
from tillstream.analytics import dashboard, report
from tillstream.plans import ingestion, serving, sql, upkeep
from tillstream.schemas import BRONZE_SCHEMA, SILVER_SCHEMA
from tillstream.sources import datasets
from tillstream.sources.parquet_table import ParquetTable


@pytest.fixture
def bronze_table(spark, tmp_path):
    return ParquetTable(spark, str(tmp_path / "bronze"), BRONZE_SCHEMA)


@pytest.fixture
def silver_table(spark, tmp_path):
    return ParquetTable(spark, str(tmp_path / "silver"), SILVER_SCHEMA)


@pytest.fixture(scope="module")
def totals_by_version(small_shop):
    """Return the expected (orders, revenue) totals in the bronze table after each four-hour batch."""
    versions = connect_duckdb(small_shop).sql(
        sql.load_statements()["bronze_time_travel"]
    )
    return versions.order("version").select("total_orders, total_revenue").fetchall()


def test_publish_roundtrip_preserves_orders(spark, awkward_shop):
    outbox_rows = collect_rows(
        datasets.order_outbox(spark, awkward_shop).filter("order_id IS NOT NULL")
    )
    expected = [
        (*fields, time and time.replace(tzinfo=None).isoformat(), time)
        for *fields, time in outbox_rows
    ]
    ingested_df = ingestion.publish_roundtrip(spark, awkward_shop)
    assert_same_rows(ingested_df.drop("kafka_ingest_time"), expected)
    assert ingested_df.filter("kafka_ingest_time IS NULL").count() == 0


def test_publish_rounds_amounts_and_preserves_special_values(spark, tmp_path):
    amount_cases = {
        "cents": (1.006, 1.01),
        "huge": (1e300, 1e300),
        "inf": (-math.inf, -math.inf),
        "none": (None, None),
    }
    data_dir = write_dataset(
        tmp_path,
        order_outbox=[
            make_order_event(key, amount=raw_amount)
            for key, (raw_amount, _) in amount_cases.items()
        ],
    )
    records = ingestion.publish_orders(spark, data_dir).collect()
    assert {record.key: record.amount for record in records} == {
        key: expected for key, (_, expected) in amount_cases.items()
    }
    for record in records:
        json_amount = json.loads(record.value)["amount"]
        assert (json_amount and float(json_amount)) == record.amount


def test_history_has_one_version_per_batch(spark, small_shop, totals_by_version):
    row_counts = [0, *(order_count for order_count, _ in totals_by_version)]
    expected = [
        (n, "STREAMING UPDATE", row_counts[n + 1] - row_counts[n])
        for n in reversed(range(len(totals_by_version)))
    ]
    assert (
        collect_rows(upkeep.bronze_history(spark, small_shop).drop("timestamp"))
        == expected[:5]
    )


def test_reads_during_ingest_see_only_complete_batches(
    spark, small_shop, totals_by_version
):
    revenue_by_count = dict([(0, 0.0), *totals_by_version])
    polls = collect_rows(upkeep.read_during_ingest(spark, small_shop).orderBy("poll"))
    assert all(
        revenue == pytest.approx(revenue_by_count[order_count])
        for _, order_count, revenue in polls
    )
    counts = [order_count for _, order_count, _ in polls]
    assert (
        counts == sorted(counts)
        and (counts[0], counts[-1]) == (0, max(revenue_by_count))
        and len(counts) >= 4
    )


def test_replay_inserts_only_missing_events_and_is_idempotent(spark, bronze_table):
    edge_case_fields = {"amount": math.nan, "user_id": None}
    bronze_table.append(
        make_bronze_df(
            spark,
            order("known"),
            order("known"),
            order("odd", None, **edge_case_fields),
        )
    )
    replayed_events = [
        make_order_event("known"),
        make_order_event("odd", None, **edge_case_fields),
        make_order_event("known", status="shipped"),
        make_order_event("new"),
    ]
    earlier_duplicate_df = make_records_df(
        spark, make_order_event("new"), sent=timestamp_at("01:00")
    )
    records_df = make_records_df(
        spark, *replayed_events, sent=timestamp_at("02:00")
    ).union(earlier_duplicate_df)
    inserted_df = bronze.merge_replay(bronze_table, records_df)
    assert_same_rows(
        inserted_df.select("order_id", "kafka_ingest_time"),
        [("known", timestamp_at("02:00")), ("new", timestamp_at("01:00"))],
    )
    assert bronze.merge_replay(bronze_table, records_df).count() == 0
    assert bronze_table.read().count() == 5


def test_layout_report_counts_rows_and_files_per_event_date(spark, bronze_table):
    for ingest_time in ("01:00", "02:00"):
        bronze_table.append(
            make_bronze_df(
                spark,
                order(kafka_ingest_time=timestamp_at(ingest_time)),
                order(ingest_time, None, amount=math.inf),
            )
        )
    assert {
        row.file_count for row in bronze.layout_by_date(bronze_table.read()).collect()
    } == {2}
    bronze_table.compact("event_time")
    expected = [
        (
            date(2025, 3, 31),
            2,
            1,
            20.0,
            timestamp_at("01:00"),
            timestamp_at("02:00"),
            1,
        ),
        (None, 2, 2, 0.0, timestamp_at("00:00"), timestamp_at("00:00"), 1),
    ]
    assert_same_rows(bronze.layout_by_date(bronze_table.read()), expected)


def test_layout_report_scans_table_once(spark, bronze_table, capsys):
    bronze_table.append(make_bronze_df(spark, order()))
    bronze.layout_by_date(bronze_table.read()).explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 1 and "Join" not in plan


def test_layout_report_handles_duplicate_null_and_edge_case_order_ids(
    spark, bronze_table
):
    assert bronze.layout_by_date(bronze_table.read()).isEmpty()
    order_with_nulls = order(None, None, amount=None, kafka_ingest_time=None)
    bronze_table.append(
        make_bronze_df(spark, order(), order(), order(None), order_with_nulls).coalesce(
            1
        )
    )
    order_with_file_path_id = order(
        bronze_table.read().select("_metadata.file_path").first().file_path
    )
    second_batch_df = make_bronze_df(
        spark, order(), order("", "01:00", amount=math.nan), order_with_file_path_id
    )
    bronze_table.append(second_batch_df.coalesce(1))
    expected = [
        (
            date(2025, 3, 31),
            6,
            3,
            50.0,
            timestamp_at("00:00"),
            timestamp_at("01:00"),
            2,
        ),
        (None, 1, 0, 0.0, None, None, 1),
    ]
    assert_same_rows(bronze.layout_by_date(bronze_table.read()), expected)


def test_silver_repair_matches_full_backfill_and_is_idempotent(
    spark, awkward_shop, silver_table
):
    orders_df = datasets.bronze_orders(spark, awkward_shop)
    for _ in range(2):
        silver.backfill(silver_table, orders_df.filter(~silver.is_delayed()))
    assert silver_table.read().count() == silver_table.read(0).count()
    for expected_actions in ({"inserted", "updated"}, {"updated"}):
        repaired_df = silver.repair(silver_table, orders_df)
        assert {
            row.action for row in repaired_df.select("action").collect()
        } == expected_actions
        assert (
            repaired_df.agg(F.sum("delayed_orders")).first()[0]
            == orders_df.filter(silver.is_delayed()).count()
        )
        assert_same_rows(
            silver_table.read(), silver.aggregate_revenue_windows(orders_df)
        )


def test_detect_drift_flags_missing_short_and_excess_windows(spark):
    def make_orders_df(*categories):
        return make_bronze_df(
            spark, *(order(category=category) for category in categories)
        )

    stored_df = silver.aggregate_revenue_windows(make_orders_df("same", None, "gone"))
    drift_df = silver.detect_drift(
        stored_df, make_orders_df("same", None, None, "new")
    ).drop("window_start")
    assert_same_rows(
        drift_df,
        [(None, 1, 2, "short"), ("gone", 1, 0, "excess"), ("new", 0, 1, "missing")],
    )


def test_missing_tables_produce_empty_panels(
    spark, bronze_table, silver_table, tmp_path
):
    panels = dashboard.build_dashboard(bronze_table, silver_table).panels()
    empty_kpis = [(0.0, 0, None, 0, "$0.00", "0", "$nan")]
    assert_same_rows(panels.pop("kpis"), empty_kpis)
    assert all(panel_df.isEmpty() for panel_df in panels.values())
    assert_same_rows(serving.kpi_summary(spark, str(tmp_path)), empty_kpis)


def test_all_panels_use_snapshot_from_refresh_time(spark, bronze_table, silver_table):
    def add_order():
        bronze_table.append(make_bronze_df(spark, order()))
        silver.backfill(silver_table, bronze_table.read())

    add_order()
    panels = dashboard.build_dashboard(bronze_table, silver_table)
    add_order()
    assert panels.recent.count() == panels.kpis.first().total_orders == 1
    assert panels.histogram.first().orders == panels.windows.first().order_count == 1


def test_panels_are_recomputed_only_after_commit(spark, bronze_table, silver_table):
    dashboards = dashboard.iter_dashboards(bronze_table, silver_table)
    assert next(dashboards) is next(dashboards)
    bronze_table.append(make_bronze_df(spark, order()))
    assert next(dashboards).kpis.first().total_orders == 1


def test_incremental_refresh_reads_only_new_commits_and_matches_full_refresh(
    spark, awkward_shop, bronze_table, silver_table, tmp_path
):
    orders_df = datasets.bronze_orders(spark, awkward_shop)
    in_first_batch = F.coalesce(F.col("amount") < 50, F.lit(True))
    windows_df = silver.aggregate_revenue_windows(orders_df)
    dashboards = dashboard.iter_dashboards(bronze_table, silver_table)
    bronze_table.append(orders_df.filter(in_first_batch))
    silver_table.append(windows_df.filter("order_count = 1"))
    next(dashboards)
    processed_files = list(tmp_path.rglob("*.parquet"))
    bronze_table.append(orders_df.filter(~in_first_batch))
    silver_table.append(windows_df.filter("order_count > 1"))
    bronze_table.compact()
    expected = {
        name: collect_rows(panel_df)
        for name, panel_df in dashboard.build_dashboard(bronze_table, silver_table)
        .panels()
        .items()
    }
    for path in processed_files:
        path.write_bytes(b"made unreadable for the test")
    for name, panel_df in next(dashboards).panels().items():
        assert_same_rows(panel_df, expected[name])
    assert_same_rows(
        serving.amount_histogram(spark, awkward_shop), expected["histogram"]
    )


def test_overwrite_triggers_full_refresh(spark, bronze_table, silver_table):
    dashboards = dashboard.iter_dashboards(bronze_table, silver_table)
    for amount in (1.0, 2.0):
        silver.backfill(silver_table, make_bronze_df(spark, order(amount=amount)))
        assert collect_rows(next(dashboards).timeline) == [
            (timestamp_at("00:00"), amount)
        ]


def test_long_panels_and_sections_print_without_truncation(
    spark, bronze_table, silver_table, capsys
):
    bronze_table.append(
        make_bronze_df(
            spark,
            *(order(time=f"00:{n}", category=f"kind {n % 130}") for n in range(1200)),
        )
    )
    silver.backfill(silver_table, bronze_table.read())
    report.print_report(bronze_table, silver_table)
    assert capsys.readouterr().out.split("\n\n")[2].count("kind ") == 130
    for minutes, expected_lines in ((None, 1200), (5, 5)):
        dashboard.build_dashboard(bronze_table, silver_table).show(minutes)
        timeline_output = capsys.readouterr().out.split("\n\n")[2]
        latest_timestamp = (
            spark.range(1)
            .select(F.lit(timestamp_at("19:59")).cast("string"))
            .first()[0]
        )
        assert (
            timeline_output.count("|10.0 ") == expected_lines
            and latest_timestamp in timeline_output.splitlines()[-1]
        )


def test_kpis_by_version_uses_two_scans(spark, bronze_table, capsys):
    for _ in range(6):
        bronze_table.append(make_bronze_df(spark, order()))
    dashboard.compute_kpis_by_version(bronze_table).explain()
    assert capsys.readouterr().out.count("FileScan") == 2


def test_merging_late_event_splits_status_period_and_is_idempotent(spark, tmp_path):
    history_table = ParquetTable(
        spark, str(tmp_path), status_history.STATUS_PERIOD_SCHEMA
    )
    existing_events_df = make_bronze_df(
        spark, order("a", "01:00"), order("a", "03:00"), order("b", "01:00")
    )
    history_table.overwrite(status_history.build_status_periods(existing_events_df))
    expected = [
        ("a", timestamp_at("01:00"), timestamp_at("02:00"), "pending"),
        ("a", timestamp_at("02:00"), timestamp_at("03:00"), "shipped"),
        ("a", timestamp_at("03:00"), None, "pending"),
        ("b", timestamp_at("01:00"), None, "pending"),
    ]
    for _ in range(2):
        status_history.merge_events(
            history_table,
            make_bronze_df(spark, order("a", "02:00", status="shipped")),
            existing_events_df,
        )
        assert_same_rows(history_table.read(), expected)
    assert_same_rows(
        status_history.get_statuses_as_of(history_table.read(), timestamp_at("02:00")),
        [("a", "shipped"), ("b", "pending")],
    )


def test_kpis_by_version_includes_empty_versions(spark, bronze_table):
    assert dashboard.compute_kpis_by_version(bronze_table).isEmpty()
    for orders in ([], [order(amount=4.0)], [order(amount=math.nan, category="Toys")]):
        bronze_table.append(make_bronze_df(spark, *orders))
    expected = [(0, 0, 0.0, None, 0), (1, 1, 4.0, 4.0, 1), (2, 2, 4.0, 4.0, 2)]
    assert_same_rows(dashboard.compute_kpis_by_version(bronze_table), expected)
    assert_same_rows(
        dashboard.compute_kpis_by_version(bronze_table, latest=1), expected[-1:]
    )


@pytest.mark.parametrize("count", [4, 101])
def test_recent_orders_rejects_out_of_range_count(spark, count):
    with pytest.raises(ValueError, match="from 5 to 100"):
        dashboard.recent_orders(make_bronze_df(spark), count)


@pytest.mark.parametrize(
    ("low", "high", "width"),
    [
        (5, 5, 1),
        (0, 29.99, 1),
        (0, 30, 2),
        (-0.01, 29, 2),
        (3, 1500, 100),
        (-1e308, 1e308, 1e307),
    ],
)
def test_bin_width(low, high, width):
    assert dashboard.bin_width(low, high) == width


def test_report_prints_rows_sections_and_history_without_truncation(
    spark, bronze_table, silver_table, capsys
):
    product = "a product with a name well over twenty characters long"
    for _ in range(6):
        bronze_table.append(
            make_bronze_df(spark, order(product=product), order(product=product))
        )
    silver.backfill(silver_table, bronze_table.read())
    sections_df = report.print_report(bronze_table, silver_table)
    output = capsys.readouterr().out
    assert (output.count(product), output.count("WRITE"), output.count("|120.0 ")) == (
        10,
        5,
        2,
    )
    assert [row.orders for row in sections_df.select("orders").collect()] == [
        12,
        12,
        12,
    ]
