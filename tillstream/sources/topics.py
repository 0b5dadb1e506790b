"""The order topic, backed by Kafka or by a Parquet directory containing the same records."""

import re
import time
from dataclasses import dataclass, field, replace
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.times import MILLISECOND, floor_time
from tillstream.schemas import TOPIC_RECORD_SCHEMA
from tillstream.sources.files import Folder, new_staging_name

KAFKA_SCHEME = "kafka://"

_TOPIC_START_MARKER = "topic-start"

# Target compressed input size per task.
_BYTES_PER_TASK = 768 * 1024


class Topic(Protocol):
    """A source and sink of `TOPIC_RECORD_SCHEMA` rows."""

    def read(self) -> DataFrame:
        """Read all retained records as a batch."""

    def stream(self) -> DataFrame:
        """Stream from the earliest retained record."""

    def stream_from_end(self, checkpoint: str) -> DataFrame:
        """Stream only records published after `checkpoint` was first used."""

    def publish(self, records: DataFrame) -> None:
        """Durably append binary `key` and `value` records."""

    def tolerating_loss(self) -> "Topic":
        """Return a copy whose streams continue instead of failing if retention deletes unread records."""

    def useful_tasks(self, max_tasks: int) -> int:
        """Estimate the parallelism for the currently retained records, capped at `max_tasks`."""


def open_topic(
    spark: SparkSession, address: str, options: dict[str, str] | None = None
) -> Topic:
    """Open `kafka://host:port,host:port/name` as a Kafka topic, or any other address as a directory."""
    if not address.startswith(KAFKA_SCHEME):
        return FolderTopic.create(spark, address, options)
    servers, _, name = address.removeprefix(KAFKA_SCHEME).partition("/")
    if not servers or not name:
        raise ValueError(f"expected {KAFKA_SCHEME}<servers>/<topic>, got {address}")
    return KafkaTopic(spark, servers, name, options or {})


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Spark's Kafka connector must be on the classpath.

    `options` are passed to the connector, for example `minPartitions`, `maxOffsetsPerTrigger` or
    security settings.
    """

    spark: SparkSession
    servers: str
    name: str
    options: dict[str, str] = field(default_factory=dict)

    def source_options(self, starting_offsets: str) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": starting_offsets,
            # Split offset ranges so that a topic with one hot partition still uses every core.
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
            **self.options,
        }

    def sink_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.acks": "all",
            "kafka.retries": "3",
            **self.options,
        }

    def read(self) -> DataFrame:
        return self._load(self.spark.read, "earliest")

    def stream(self) -> DataFrame:
        return self._load(self.spark.readStream, "earliest")

    def stream_from_end(self, checkpoint: str) -> DataFrame:
        """Stream from the latest offsets. The connector stores the initial offsets in the query's checkpoint."""
        return self._load(self.spark.readStream, "latest")

    def publish(self, records: DataFrame) -> None:
        records.select("key", "value").write.save(format="kafka", **self.sink_options())

    def tolerating_loss(self) -> Topic:
        return replace(self, options={"failOnDataLoss": "false", **self.options})

    def useful_tasks(self, max_tasks: int) -> int:
        return max_tasks

    def _load(self, reader, starting_offsets: str) -> DataFrame:
        return from_kafka_columns(
            reader.load(format="kafka", **self.source_options(starting_offsets))
        )


def from_kafka_columns(records: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to `TOPIC_RECORD_SCHEMA`."""
    position_columns = {
        "topic_offset": F.col("offset"),
        "topic_partition": F.col("partition").cast("long"),
    }
    return records.withColumns(position_columns).select(*TOPIC_RECORD_SCHEMA.names)


class FolderTopic:
    """A Parquet-backed topic: either a topic archive or a landing directory for producers.

    Each delivery (a batch of records) is written in parallel to a staging directory and published
    by an atomic rename, so streams never see a partial delivery. `options` are passed to the file
    stream source; for example, `maxBytesPerTrigger` splits a large backlog into micro-batches.
    """

    def __init__(
        self, spark: SparkSession, location: str, options: dict[str, str] | None = None
    ):
        self._spark = spark
        self._options = options or {}
        self._folder = Folder(spark, location)

    @classmethod
    def create(
        cls, spark: SparkSession, location: str, options: dict[str, str] | None = None
    ) -> "FolderTopic":
        """Open a topic, creating its directory if needed so streams can start before the first delivery."""
        Folder(spark, location).create()
        return cls(spark, location, options)

    def read(self) -> DataFrame:
        reader = self._spark.read.schema(TOPIC_RECORD_SCHEMA)
        return self._spread(
            reader.parquet(self._folder.location, recursiveFileLookup=True)
        )

    def stream(self) -> DataFrame:
        location = self._folder.location
        if self._folder.is_file():
            # The file source accepts a directory or a glob, but not a single file path.
            location = re.sub(r"([^/]+)$", r"{\1}", location)
        reader = self._spark.readStream.schema(TOPIC_RECORD_SCHEMA).options(
            **self._options
        )
        return self._spread(reader.parquet(location, recursiveFileLookup=True))

    def stream_from_end(self, checkpoint: str) -> DataFrame:
        """Stream deliveries after the one recorded in the checkpoint on first use, without opening earlier ones.

        Externally added files have no delivery number and are filtered by modification time.
        """
        checkpoint_dir = Folder(self._spark, checkpoint)
        if not checkpoint_dir.exists(_TOPIC_START_MARKER):
            checkpoint_dir.write_once(
                _TOPIC_START_MARKER,
                f"{self._folder.last_numbered(_get_claim_path)} {time.time_ns() // 1000}",
            )
        last_delivery, start_micros = map(
            int, checkpoint_dir.read_note(_TOPIC_START_MARKER).split()
        )
        delivery = F.regexp_extract(
            "_metadata.file_path", r"/delivery-(\d{12})/[^/]+$", 1
        ).try_cast("long")
        is_newer = F.unix_micros("_metadata.file_modification_time") > start_micros
        return self.stream().filter(F.coalesce(delivery > last_delivery, is_newer))

    def publish(self, records: DataFrame) -> None:
        """Append records with the current timestamp. No topic partitions or offsets are assigned."""
        published_at = floor_time(F.current_timestamp(), MILLISECOND)
        self.deliver(records.select("key", "value", published_at.alias("timestamp")))

    def tolerating_loss(self) -> Topic:
        return FolderTopic(
            self._spark,
            self._folder.location,
            {"ignoreMissingFiles": "true", **self._options},
        )

    def useful_tasks(self, max_tasks: int) -> int:
        return min(max_tasks, max(self._folder.total_bytes() // _BYTES_PER_TASK, 2))

    def deliver(self, records: DataFrame) -> None:
        """Append records that already have timestamps, such as those from another topic."""
        staging_dir = new_staging_name()
        records.write.parquet(self._folder / staging_dir)
        self.release(staging_dir)

    def stage(self, records: DataFrame, delivery: Column) -> dict[int, str]:
        """Stage one delivery per integer value of `delivery`. Return their paths by value, in ascending order."""
        staging_dir = new_staging_name()
        deliveries_df = records.withColumn("delivery", delivery)
        deliveries_df.write.partitionBy("delivery").parquet(self._folder / staging_dir)
        return dict(
            sorted(
                (int(name.partition("=")[2]), f"{staging_dir}/{name}")
                for name in self._folder.names(staging_dir)
            )
        )

    def release(self, staging_dir: str) -> None:
        """Publish a staged delivery under the next sequence number, retrying if another producer claims it."""
        delivery = self._folder.last_numbered(_get_claim_path) + 1
        while not self._folder.write_once(_get_claim_path(delivery), staging_dir):
            delivery += 1
        self._folder.rename(staging_dir, f"delivery-{delivery:012d}")

    def _spread(self, records: DataFrame) -> DataFrame:
        """Repartition a single-file source that has too few row groups to use the available cores."""
        if not self._folder.is_file():
            return records
        num_tasks = self.useful_tasks(self._spark.sparkContext.defaultParallelism)
        return (
            records.repartition(num_tasks)
            if num_tasks > 2 * self._folder.row_groups()
            else records
        )


def _get_claim_path(delivery: int) -> str:
    """Return a delivery's claim path. Claims are hidden from readers and remain after retention deletes the data."""
    return f"_claims/{delivery:012d}"
