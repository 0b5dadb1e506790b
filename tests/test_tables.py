import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.builders import timestamp_at, make_bronze_df, order
from tests.comparison import assert_same_rows, collect_rows
from tillstream.operators.frames import (
    observe_fingerprint,
    have_same_rows,
    create_local_df,
)
from tillstream.schemas import BRONZE_SCHEMA, build_schema
from tillstream.session import scoped_settings
from tillstream.sources.delta_table import SESSION_SETTINGS, DeltaTable
from tillstream.sources.files import Folder
from tillstream.sources.parquet_table import ParquetTable
from tillstream.sources.tables import BatchId, TableConflictError
from tillstream.streaming.runner import RunConfig, await_all, start

STOCK_SCHEMA = build_schema(name="string", units="long")


@pytest.fixture(params=[ParquetTable, DeltaTable])
def table_format(request, spark):
    extensions = spark.conf.get("spark.sql.extensions", "")
    if (
        request.param is DeltaTable
        and SESSION_SETTINGS["spark.sql.extensions"] not in extensions
    ):
        pytest.skip("the session has no Delta extension")
    return request.param


@pytest.fixture
def table(spark, table_format, tmp_path):
    return table_format(spark, str(tmp_path / "stock"), STOCK_SCHEMA)


@pytest.fixture
def parquet_table(spark, tmp_path):
    return ParquetTable(spark, str(tmp_path / "stock"), STOCK_SCHEMA)


@pytest.fixture
def stock(spark):
    return lambda *rows: create_local_df(spark, rows, STOCK_SCHEMA)


def inject_after_next_call(monkeypatch, table, method_name, callback):
    """Run `callback` once, right after the next call to the given table method and before the commit."""
    original = getattr(table, method_name)

    def wrapper(*args):
        monkeypatch.setattr(table, method_name, original)
        result = original(*args)
        callback()
        return result

    monkeypatch.setattr(table, method_name, wrapper)


def test_missing_table_reads_as_empty(table):
    assert table.read().columns == STOCK_SCHEMA.names
    assert table.read().count() == table.history().count() == 0


def test_reads_support_time_travel_and_snapshot_isolation(table, stock):
    table.append(stock(("a", 1)))
    snapshot_df = table.read()
    table.append(stock(("a", 1), ("b", 2)))
    table.overwrite(stock(("c", 3)))
    assert_same_rows(snapshot_df, [("a", 1)])
    assert_same_rows(table.read(1), [("a", 1), ("a", 1), ("b", 2)])
    assert_same_rows(table.read(), [("c", 3)])


def test_retried_batch_append_is_idempotent(table, stock):
    for batch_id in [
        BatchId("one", 0),
        BatchId("one", 1),
        BatchId("one", 1),
        BatchId("other", 0),
    ]:
        table.append(stock(batch_id), batch_id)
    assert_same_rows(table.read(), [("one", 0), ("one", 1), ("other", 0)])
    assert table.history().count() == 3


def test_upsert_replaces_rows_using_null_safe_key_match(table, stock):
    table.append(stock(("kept", 1), ("changed", 1), (None, 1)))
    table.upsert(stock(("changed", 2), (None, 2), ("new", 2)), ["name"])
    table.upsert(stock((None, 3)), ["name"])
    expected = [("kept", 1), ("changed", 2), ("new", 2), (None, 3)]
    assert_same_rows(table.read(), expected)
    table.compact()
    assert_same_rows(table.read(), expected)
    assert len(table.read().inputFiles()) == 1


def test_schema_evolution_adds_columns_without_rewriting_files(table, stock):
    table.append(stock(("old", 1)))
    old_files = set(table.read().inputFiles())
    table.append(stock(("new", 2)).withColumn("shelf", F.lit("A")))
    assert_same_rows(table.read(), [("old", 1, None), ("new", 2, "A")])
    assert old_files < set(table.read().inputFiles())
    assert table.read(0).columns == STOCK_SCHEMA.names


def test_stream_reads_appended_rows_exactly_once_despite_compaction(
    table, stock, tmp_path
):
    def collect_stream(checkpoint, since=0):
        collected_rows = []
        await_all(
            start(
                table.stream(since),
                lambda batch_df, _: collected_rows.extend(collect_rows(batch_df)),
                RunConfig(str(tmp_path / checkpoint)),
            )
        )
        return sorted(collected_rows)

    assert collect_stream("all") == []
    for batch_id in [BatchId("a", 1), BatchId("a", 1), BatchId("a", 2)]:
        table.append(stock(batch_id), batch_id)
    assert collect_stream("all") == [("a", 1), ("a", 2)]
    table.compact()
    table.append(stock(("b", 3)))
    assert (
        collect_stream("all")
        == collect_stream("newest", since=table.latest_version())
        == [("b", 3)]
    )


def test_history_lists_latest_commits_including_empty_ones(parquet_table, stock):
    for i in range(7):
        parquet_table.append(stock(*[("a", 1)] * (i % 3)), BatchId("stream", i))
    versions, timestamps, operations, row_counts = zip(
        *collect_rows(parquet_table.history(5)), strict=True
    )
    assert (versions, row_counts) == ((6, 5, 4, 3, 2), (0, 2, 1, 0, 2))
    assert set(operations) == {"STREAMING UPDATE"}
    assert list(timestamps) == sorted(timestamps, reverse=True)


def test_failed_write_is_not_visible_to_readers(parquet_table, spark):
    failing_df = spark.range(8).select(
        F.lit("a").alias("name"), F.expr("1 div (id - 7)").alias("units")
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        parquet_table.append(failing_df)
    assert parquet_table.read().count() == parquet_table.history().count() == 0


def test_rejects_unknown_version_and_column_type_mismatch(parquet_table, stock):
    parquet_table.upsert(stock(("a", 1)), ["name"])
    with pytest.raises(ValueError, match="no version 5"):
        parquet_table.read(5)
    with pytest.raises(ValueError, match="stored as"):
        parquet_table.append(stock(("a", 1)).withColumn("units", F.lit("many")))


def test_concurrent_appends_commit_distinct_versions(parquet_table, stock):
    with ThreadPoolExecutor(6) as pool:
        list(pool.map(lambda i: parquet_table.append(stock(("a", i))), range(6)))
    assert_same_rows(parquet_table.read(), [("a", i) for i in range(6)])
    assert parquet_table.version().number == 5


def test_write_once_succeeds_for_exactly_one_concurrent_writer(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    with ThreadPoolExecutor(8) as pool:
        write_results = list(
            pool.map(
                lambda writer_id: folder.write_once("notes/first", str(writer_id)),
                range(16),
            )
        )
    assert write_results.count(True) == 1
    assert folder.read_note("notes/first") == str(write_results.index(True))


def test_compaction_enables_partition_pruning_by_date(spark, tmp_path):
    bronze_table = ParquetTable(spark, str(tmp_path), BRONZE_SCHEMA)
    batch_df = make_bronze_df(
        spark,
        order(time="23:59"),
        order(time=timestamp_at("00:00", day=1)),
        order(time=None),
    )
    for _ in range(3):
        bronze_table.append(batch_df)
    original_df = bronze_table.read()
    bronze_table.compact("event_time")
    assert_same_rows(bronze_table.read(), original_df)
    assert len(bronze_table.read().inputFiles()) == 3
    single_date_df = bronze_table.read_date("event_time", date(2025, 3, 31))
    assert (single_date_df.count(), len(single_date_df.inputFiles())) == (3, 1)

    compacted_files = set(bronze_table.read().inputFiles())
    bronze_table.append(batch_df)
    assert bronze_table.read_date("event_time", date(2025, 3, 31)).count() == 4
    bronze_table.compact("event_time")
    assert compacted_files < set(bronze_table.read().inputFiles())
    assert bronze_table.read().count() == 12

    bronze_table.append(batch_df)
    bronze_table.compact()
    assert (
        len(bronze_table.read_date("event_time", date(2025, 3, 31)).inputFiles()) == 3
    )


def test_compaction_preserves_concurrent_writes(parquet_table, stock, monkeypatch):
    parquet_table.append(stock(("a", 1)))
    inject_after_next_call(
        monkeypatch,
        parquet_table,
        "_write",
        lambda: parquet_table.append(stock(("b", 1))),
    )
    parquet_table.compact()
    inject_after_next_call(
        monkeypatch,
        parquet_table,
        "_write",
        lambda: parquet_table.upsert(stock(("a", 2)), ["name"]),
    )
    with pytest.raises(TableConflictError):
        parquet_table.compact()
    assert_same_rows(parquet_table.read(), [("a", 2), ("b", 1)])


def test_compaction_aborts_on_concurrent_overwrite(parquet_table, stock, monkeypatch):
    parquet_table.append(stock(("old", 1)))
    inject_after_next_call(
        monkeypatch,
        parquet_table,
        "_write",
        lambda: parquet_table.overwrite(stock(("new", 1))),
    )
    with pytest.raises(TableConflictError):
        parquet_table.compact()
    assert_same_rows(parquet_table.read(), [("new", 1)])


def test_compaction_that_changes_rows_is_not_committed(
    parquet_table, stock, monkeypatch
):
    parquet_table.append(stock(("a", 1), ("a", 1), ("b", 1)))
    corrupted_df = stock(("a", 1), ("b", 1), ("b", 1))
    original_write = parquet_table._write
    monkeypatch.setattr(
        parquet_table, "_write", lambda df, *args: original_write(corrupted_df, *args)
    )
    with pytest.raises(RuntimeError, match="changed its rows"):
        parquet_table.compact()
    assert parquet_table.version().number == 0


@pytest.mark.parametrize("time_column", [None, "event_time"])
def test_compaction_does_not_rescan_source_files_after_rewrite(
    spark, tmp_path, monkeypatch, time_column
):
    bronze_table = ParquetTable(spark, str(tmp_path), BRONZE_SCHEMA)
    orders_df = make_bronze_df(
        spark, order(), order(), order("", None, user_id=None, amount=math.nan)
    )
    bronze_table.append(orders_df)

    def corrupt_source_files():
        for path in bronze_table.read().inputFiles():
            # Deliberately corrupt the files so that any further read fails.
            Path(urlparse(path).path).write_bytes(b"not Parquet")

    inject_after_next_call(monkeypatch, bronze_table, "_write", corrupt_source_files)
    bronze_table.compact(time_column)
    assert_same_rows(bronze_table.read(), orders_df)


@pytest.mark.parametrize("time_column", [None, "event_time"])
@pytest.mark.parametrize(
    "damage",
    [lambda df: df.distinct(), lambda df: df.union(df), lambda df: df.fillna("")],
    ids=["lost", "doubled", "altered"],
)
def test_compaction_aborts_when_rows_are_corrupted_after_read(
    spark, tmp_path, monkeypatch, time_column, damage
):
    bronze_table = ParquetTable(spark, str(tmp_path), BRONZE_SCHEMA)
    bronze_table.append(
        make_bronze_df(spark, order(), order(), order(time=None, user_id=None))
    )
    original_write = bronze_table._write
    monkeypatch.setattr(
        bronze_table, "_write", lambda df, *args: original_write(damage(df), *args)
    )
    with pytest.raises(RuntimeError, match="changed its rows"):
        bronze_table.compact(time_column)
    assert bronze_table.latest_version() == 0


def test_unpartitioned_table_is_compacted_without_shuffle(
    parquet_table, stock, monkeypatch, capsys
):
    rows = [("a", 1), ("a", 1), (None, None)]
    for _ in range(3):
        parquet_table.append(stock(*rows))
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **options):
        writer._df.explain()
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    for _ in range(2):
        parquet_table.compact()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 1 and "Exchange" not in plan
    assert len(parquet_table.read().inputFiles()) == 1
    assert_same_rows(parquet_table.read(), rows * 3)


def test_compaction_writes_multiple_files_above_max_partition_bytes(
    spark, parquet_table, tmp_path
):
    input_df = (
        spark.range(8000, numPartitions=16)
        .select(F.md5(F.col("id").cast("string")), "id")
        .toDF(*STOCK_SCHEMA.names)
    )
    parquet_table.append(input_df)
    max_partition_bytes = Folder(spark, str(tmp_path)).total_bytes() * 2 // 7
    with scoped_settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(max_partition_bytes)}
    ):
        parquet_table.compact()
    assert len(parquet_table.read().inputFiles()) == 4
    assert_same_rows(parquet_table.read(), input_df)


def test_row_comparison_tolerates_double_counted_observation(stock):
    input_df = stock(("a", 1), ("a", 1), (None, None))
    observed_df, observation = observe_fingerprint(input_df.union(input_df))
    observed_df.collect()
    assert observation.get["rows"] == 6
    assert have_same_rows(input_df, input_df, observation)
    assert not have_same_rows(input_df, input_df.distinct(), observation)


@pytest.mark.parametrize("time_column", [None, "event_time"])
def test_compaction_drops_empty_files(spark, tmp_path, time_column):
    bronze_table = ParquetTable(spark, str(tmp_path / "bronze"), BRONZE_SCHEMA)
    make_bronze_df(spark).write.parquet(str(tmp_path / "export"))
    bronze_table.adopt(str(tmp_path / "export"))
    bronze_table.compact(time_column)
    assert (bronze_table.version().operation, bronze_table.read().inputFiles()) == (
        "OPTIMIZE",
        [],
    )


def test_upsert_rewrites_only_affected_date_partitions_and_allows_appends(
    spark, tmp_path
):
    table = ParquetTable(spark, str(tmp_path), BRONZE_SCHEMA)
    key_columns = ["order_id", "event_time"]
    table.overwrite(
        make_bronze_df(
            spark, order(), order(time=timestamp_at("00:00", day=1)), order(time=None)
        ),
        "event_time",
    )
    old_files = set(table.read().inputFiles())
    table.append(
        make_bronze_df(
            spark, order("appended"), order("appended", timestamp_at("00:00", day=2))
        )
    )
    table.upsert(
        make_bronze_df(spark, order(amount=1.0), order("appended", amount=2.0)),
        key_columns,
        "event_time",
    )
    assert [
        path.split("/")[-2] for path in old_files - set(table.read().inputFiles())
    ] == ["part=2025-03-31"]
    table.append(make_bronze_df(spark, order("later", amount=3.0)))
    assert sorted(row.amount for row in table.read().collect()) == [
        1.0,
        2.0,
        3.0,
        10.0,
        10.0,
        10.0,
    ]


def test_incremental_read_tags_rows_with_version_and_fails_after_upsert(table, stock):
    for version in range(12):
        table.append(stock(*[("a", version)] * (version != 10)))
    table.compact()
    assert_same_rows(
        table.appended(7, 12), [("a", version, version) for version in (8, 9, 11)]
    )
    assert table.appended(11, 12).isEmpty()
    table.upsert(stock(("b", 0)), ["units"])
    with pytest.raises(TableConflictError):
        table.appended(11, 13)


def test_adopt_registers_external_files_in_place(parquet_table, stock, tmp_path):
    stock(("a", 1)).write.parquet(str(tmp_path / "export"))
    parquet_table.adopt(str(tmp_path / "export"))
    assert all("/export/" in path for path in parquet_table.read().inputFiles())
    parquet_table.append(stock(("b", 2)))
    assert_same_rows(parquet_table.read(), [("a", 1), ("b", 2)])
