from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.builders import MIDNIGHT, make_order_event, make_records_df
from tests.comparison import collect_rows
from tillstream.operators.frames import create_local_df
from tillstream.schemas import build_schema
from tillstream.session import scoped_settings
from tillstream.sources import datasets
from tillstream.sources.topics import FolderTopic, from_kafka_columns, open_topic
from tillstream.sources.workspace import (
    CHECKPOINT_DIR_CONF,
    new_workspace,
    ensure_checkpoint_dir,
)
from tillstream.streaming.runner import RunConfig, await_all, start


def collect_streamed_values(stream_df, checkpoint):
    values = []
    await_all(
        start(
            stream_df.select("value"),
            lambda batch_df, _: values.extend(collect_rows(batch_df)),
            RunConfig(checkpoint),
        )
    )
    return values


def test_kafka_url_is_parsed_into_connector_options(spark):
    topic = open_topic(
        spark, "kafka://one:9092,two:9092/orders", {"minPartitions": "64"}
    )
    assert "failOnDataLoss" not in topic.source_options("latest")
    assert topic.tolerating_loss().source_options("latest") == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "orders",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
        "minPartitions": "64",
    }
    assert (
        topic.sink_options().items() >= {"topic": "orders", "kafka.acks": "all"}.items()
    )
    with pytest.raises(ValueError, match="<topic>"):
        open_topic(spark, "kafka://one:9092")


def test_kafka_columns_map_to_topic_record_schema(spark):
    kafka_schema = build_schema(
        key="binary",
        value="binary",
        topic="string",
        partition="integer",
        offset="long",
        timestamp="timestamp",
    )
    records_df = from_kafka_columns(
        create_local_df(spark, [(b"k", b"v", "orders", 3, 70, MIDNIGHT)], kafka_schema)
    )
    assert records_df.dtypes == make_records_df(spark).dtypes
    assert collect_rows(records_df) == [(70, 3, b"k", b"v", MIDNIGHT)]


def test_staged_deliveries_are_hidden_until_released_in_order(spark, tmp_path):
    topic = FolderTopic.create(spark, str(tmp_path / "topic"))
    deliveries = topic.stage(
        make_records_df(spark, *[make_order_event()] * 3), F.col("topic_offset") * 7 - 5
    )
    assert topic.read().count() == 0
    for index, delivery in enumerate(deliveries.values()):
        topic.release(delivery)
        assert sorted(row.topic_offset for row in topic.read().collect()) == list(
            range(index + 1)
        )


def test_stream_from_end_skips_only_deliveries_released_before_first_start(
    spark, tmp_path
):
    topic = FolderTopic.create(spark, str(tmp_path / "a topic"))
    checkpoint = str(tmp_path / "checkpoint")
    (staged_delivery,) = topic.stage(
        make_records_df(spark, b"held back"), F.lit(0)
    ).values()
    topic.deliver(make_records_df(spark, b"backlog"))
    topic.stream_from_end(checkpoint)
    topic.release(staged_delivery)
    assert collect_streamed_values(topic.stream_from_end(checkpoint), checkpoint) == [
        (b"held back",)
    ]


def test_start_marker_does_not_grow_with_backlog(spark, tmp_path):
    topic = FolderTopic.create(spark, str(tmp_path / "topic"))
    checkpoint = str(tmp_path / "checkpoint")
    *backlog, last_delivery = topic.stage(
        make_records_df(spark, *[b"old"] * 40, b"new"), F.col("topic_offset")
    ).values()
    for delivery in backlog:
        topic.release(delivery)
    topic.stream_from_end(checkpoint)
    topic.release(last_delivery)
    assert collect_streamed_values(topic.stream_from_end(checkpoint), checkpoint) == [
        (b"new",)
    ]
    assert len((tmp_path / "checkpoint/topic-start/note").read_text()) < 25


def test_folder_topic_passes_options_to_stream_reader(spark, tmp_path):
    topic = open_topic(spark, str(tmp_path / "topic"), {"maxFilesPerTrigger": "1"})
    for _ in range(2):
        topic.deliver(make_records_df(spark, make_order_event()))
    batch_sizes = []
    await_all(
        start(
            topic.stream(),
            lambda batch_df, _: batch_sizes.append(batch_df.count()),
            RunConfig(str(tmp_path / "checkpoint")),
        )
    )
    assert batch_sizes == [1, 1]


def test_expired_records_fail_stream_unless_data_loss_is_tolerated(spark, tmp_path):
    topic = FolderTopic.create(spark, str(tmp_path / "topic"))
    topic.deliver(make_records_df(spark, b"expires"))
    expiring_files = list(tmp_path.glob("topic/delivery-*/*.parquet"))
    topic.deliver(make_records_df(spark, b"stays"))
    values = []

    def delete_files_then_read(batch_df, _):
        for path in expiring_files:
            path.unlink()
        values.extend(collect_rows(batch_df.select("value")))

    with pytest.raises(StreamingQueryException, match="FILE_NOT_EXIST"):
        await_all(
            start(
                topic.stream(),
                delete_files_then_read,
                RunConfig(str(tmp_path / "checkpoint")),
            )
        )
    topic.deliver(make_records_df(spark, b"expires too"))
    expiring_files = list(tmp_path.glob("topic/delivery-*2/*.parquet"))
    await_all(
        start(
            topic.tolerating_loss().stream(),
            delete_files_then_read,
            RunConfig(str(tmp_path / "tolerant")),
        )
    )
    assert values == [(b"stays",)]


def test_single_file_topic_is_decoded_in_parallel_and_can_be_skipped(
    spark, large_shop, tmp_path
):
    topic = datasets.order_topic(spark, large_shop)
    assert topic.read().select(F.spark_partition_id()).distinct().count() > 1
    assert (
        collect_streamed_values(topic.stream_from_end(str(tmp_path)), str(tmp_path))
        == []
    )


def test_workspaces_have_unique_paths_under_checkpoint_dir(spark):
    locations = {new_workspace(spark, "job").location for _ in range(2)}
    assert len(locations) == 2
    assert all(
        location.startswith(ensure_checkpoint_dir(spark)) for location in locations
    )


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONF):
        ensure_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_scoped_settings_are_restored_after_a_failure(spark):
    with pytest.raises(KeyError), scoped_settings(
        spark, {"spark.sql.shuffle.partitions": "3", "some.other": "x"}
    ):
        raise KeyError
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("some.other", None) is None
