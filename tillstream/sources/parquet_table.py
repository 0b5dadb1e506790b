"""A `Table` backed by plain Parquet directories, for clusters without a table format.

Each change is written to a staging directory, along with a manifest listing the directories in the
new snapshot. A single rename commits it as the next version. Failed writes are therefore never
visible, and committed files are never modified or deleted. The file system must support atomic
directory renames, as HDFS and mounted disks do.
"""

import json
import time
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstream.functions.times import is_on_date
from tillstream.operators.frames import (
    observe_fingerprint,
    have_same_rows,
    materialize_with_metrics,
    estimate_scan_partitions,
)
from tillstream.operators.joins import null_safe_join_condition
from tillstream.sources.files import Folder, new_staging_name
from tillstream.sources.tables import (
    HISTORY_SCHEMA,
    SINGLE_PARTITION,
    BatchId,
    Transform,
    Table,
    TableConflictError,
    partition_by_date,
)


@dataclass(frozen=True)
class Version:
    """A committed table snapshot. The defaults describe the table before its first commit."""

    number: int = -1
    committed_micros: int = 0
    operation: str = ""
    rows_written: int = 0
    schema: dict | None = None
    # Paths relative to the table, or URIs of external data. Those ending in part=... are partitioned by `layout`.
    folders: list[str] = field(default_factory=list)
    layout: str = SINGLE_PARTITION
    # The latest version that changed data other than by appending.
    last_replaced: int = -1
    # The last micro-batch committed by each stream.
    batches: dict[str, int] = field(default_factory=dict)


class ParquetTable(Table):
    """A versioned Parquet table. Before the first commit, reads return an empty DataFrame with `schema`."""

    def __init__(self, spark: SparkSession, location: str, schema: StructType):
        self._spark = spark
        self._root = Folder(spark, location)
        self._declared = schema

    def latest_version(self) -> int:
        return self._root.last_numbered(_version_folder)

    def version(self, number: int | None = None) -> Version:
        if number is None:
            if (number := self.latest_version()) < 0:
                return Version()
        elif not self._root.exists(_version_folder(number)):
            raise ValueError(f"{self._root.location} has no version {number}")
        return Version(**json.loads(self._root.read_note(_version_folder(number))))

    def read(self, version: int | None = None) -> DataFrame:
        snapshot = self.version(version)
        return self._scan(snapshot, snapshot.folders)

    def read_date(self, time_column: str, day: date) -> DataFrame:
        snapshot = self.version()
        folders = _get_partition_folders(
            snapshot, partition_by_date(time_column), [day.isoformat()]
        )
        return self._scan(snapshot, folders).filter(is_on_date(time_column, day))

    def appended(self, after: int, until: int) -> DataFrame:
        snapshot = self.version(until)
        if snapshot.last_replaced > after:
            raise TableConflictError(
                f"version {snapshot.last_replaced} of {self._root.location} replaced rows"
            )
        df = self._scan(snapshot, self._in_versions(after + 1, until, "appended"))
        return df.withColumn("version", _version_from_file_path()).filter(
            _version_from_file_path().between(after + 1, until)
        )

    def stream(self, start_version: int = 0) -> DataFrame:
        df = self._spark.readStream.schema(self._schema(self.version())).parquet(
            self._root / "versions/*/appended"
        )
        return (
            df.filter(_version_from_file_path() >= start_version)
            if start_version
            else df
        )

    def history(self, limit: int | None = None) -> DataFrame:
        last = self.latest_version()
        first = 0 if limit is None else max(last - limit + 1, 0)
        reader = self._spark.read.schema(
            "number long, committed_micros long, operation string, rows_written long"
        )
        manifests_df = reader.json(self._in_versions(first, last, "note")).filter(
            F.col("number").between(first, last)
        )
        history_df = manifests_df.withColumn(
            "committed_micros", F.timestamp_micros("committed_micros")
        ).toDF(*HISTORY_SCHEMA.names)
        return history_df.orderBy(F.desc("version"))

    def append(self, df: DataFrame, batch: BatchId | None = None) -> None:
        def update_snapshot(head: Version, new_folders: list[str]) -> Version:
            return replace(
                head, schema=_merge_schema(head, df), folders=head.folders + new_folders
            )

        self._commit(
            "STREAMING UPDATE" if batch else "WRITE",
            *self._write(df, "appended"),
            update_snapshot,
            batch,
        )

    def overwrite(self, df: DataFrame, time_column: str | None = None) -> None:
        layout = time_column and partition_by_date(time_column)

        def update_snapshot(head: Version, new_folders: list[str]) -> Version:
            return _mark_replaced(
                replace(
                    head,
                    schema=df.schema.jsonValue(),
                    folders=new_folders,
                    layout=layout or SINGLE_PARTITION,
                )
            )

        self._commit("WRITE", *self._write(df, "rewritten", layout), update_snapshot)

    def adopt(self, location: str) -> None:
        """Register existing Parquet data in place. It must match the table schema and is not visible to `stream`."""
        uri = Folder(self._spark, location).qualified()
        staged_write = new_staging_name(), [], self._scan(self.version(), [uri]).count()
        self._commit(
            "CONVERT",
            *staged_write,
            lambda head, _: _mark_replaced(replace(head, folders=[*head.folders, uri])),
        )

    def upsert(
        self,
        df: DataFrame,
        key_columns: Sequence[str],
        time_column: str | None = None,
        batch: BatchId | None = None,
    ) -> None:
        layout = partition_by_date(time_column) if time_column else SINGLE_PARTITION
        df, metrics = materialize_with_metrics(df, parts=F.collect_set(F.expr(layout)))

        def merge(target_df: DataFrame) -> DataFrame:
            return target_df.join(
                df, null_safe_join_condition(target_df, df, key_columns), "left_anti"
            ).unionByName(df)

        self.rewrite(layout, metrics["parts"], merge, batch)

    def rewrite(
        self,
        layout: str,
        parts: Collection[str],
        transform: Transform,
        batch: BatchId | None = None,
    ) -> None:
        """Rewrite the given partitions. Rows not yet partitioned by `layout` are repartitioned in the same commit."""
        base = self.version()
        is_selected = F.expr(layout).isin(list(parts))
        old_folders = _get_partition_folders(base, layout, parts)
        df = self._scan(base, old_folders)
        rewritten_df = (
            transform(df.filter(is_selected))
            .to(df.schema)
            .union(df.filter(~is_selected))
        )

        def update_snapshot(head: Version, new_folders: list[str]) -> Version:
            return _mark_replaced(
                _replace_folders(base, head, old_folders, new_folders, layout)
            )

        self._commit(
            "MERGE",
            *self._write(rewritten_df, "rewritten", layout),
            update_snapshot,
            batch,
        )

    def compact(self, time_column: str | None = None) -> None:
        """Compact data that is not yet in the target layout, validating the new files before committing."""
        base = self.version()
        layout = partition_by_date(time_column) if time_column else base.layout
        if old_folders := _get_partition_folders(base, layout, parts=()):
            existing_df = self._scan(base, old_folders)
            df, fingerprint = observe_fingerprint(existing_df)
            if layout == SINGLE_PARTITION:
                # No row changes partition, so coalesce can merge the files without a shuffle.
                staging_dir, parts, row_count = self._write(
                    df.coalesce(estimate_scan_partitions(existing_df)),
                    "rewritten/part=all",
                )
            else:
                staging_dir, parts, row_count = self._write(df, "rewritten", layout)
            if not have_same_rows(
                existing_df,
                self._scan(base, [f"{staging_dir}/{part}" for part in parts]),
                fingerprint,
            ):
                raise RuntimeError(
                    f"compacting {self._root.location} would have changed its rows"
                )
            self._commit(
                "OPTIMIZE",
                staging_dir,
                parts,
                row_count,
                lambda head, new_folders: _replace_folders(
                    base, head, old_folders, new_folders, layout
                ),
            )

    def _schema(self, version: Version) -> StructType:
        return StructType.fromJson(version.schema) if version.schema else self._declared

    def _scan(self, version: Version, folders: Sequence[str]) -> DataFrame:
        locations = [name if ":" in name else self._root / name for name in folders]
        return self._spark.read.schema(self._schema(version)).parquet(
            *locations, recursiveFileLookup=True
        )

    def _in_versions(self, first: int, last: int, name: str) -> list[str]:
        return self._root.between(
            _version_folder(first), _version_folder(last), f"/{name}"
        )

    def _write(
        self, df: DataFrame, subdir: str, layout: str | None = None
    ) -> tuple[str, list[str], int]:
        """Stage `df` and return the staging directory, its non-empty data directories and the row count."""
        staging_dir = new_staging_name()
        observation = Observation()
        if layout:
            # Rebalancing merges small partitions and splits large ones, so a skewed partition gets many tasks.
            df = df.withColumn("part", F.expr(layout)).hint("rebalance", "part")
        observed_df = df.observe(observation, F.count("*").alias("rows"))
        observed_df.write.parquet(
            self._root / f"{staging_dir}/{subdir}", partitionBy=layout and "part"
        )
        parts = (
            [f"{subdir}/{part}" for part in self._root.names(f"{staging_dir}/{subdir}")]
            if layout
            else [subdir]
        )
        return (
            staging_dir,
            parts if observation.get["rows"] else [],
            observation.get["rows"],
        )

    def _commit(
        self,
        operation: str,
        staging_dir: str,
        parts: list[str],
        rows_written: int,
        update_snapshot: Callable[[Version, list[str]], Version],
        batch: BatchId | None = None,
    ) -> None:
        """Commit `update_snapshot(head, new_folders)`, retrying if a concurrent writer commits first."""
        while True:
            head = self.version()
            if batch and head.batches.get(batch.stream, -1) >= batch.number:
                return
            target_dir = _version_folder(head.number + 1)
            snapshot = update_snapshot(head, [f"{target_dir}/{part}" for part in parts])
            version = replace(
                snapshot,
                number=head.number + 1,
                committed_micros=max(time.time_ns() // 1000, head.committed_micros),
                operation=operation,
                rows_written=rows_written,
                schema=self._schema(snapshot).jsonValue(),
                batches=(
                    {**head.batches, batch.stream: batch.number}
                    if batch
                    else head.batches
                ),
            )
            self._root.write_note(staging_dir, json.dumps(asdict(version)))
            if (staging_dir := self._root.claim(staging_dir, target_dir)) == target_dir:
                return


def _version_folder(number: int) -> str:
    return f"versions/{number:012d}"


def _version_from_file_path() -> Column:
    return F.regexp_extract("_metadata.file_path", r"/(\d+)/appended/[^/]+$", 1).cast(
        "long"
    )


def _get_partition_folders(
    version: Version, layout: str, parts: Collection[str]
) -> list[str]:
    """Return the directories that may contain rows from the given partitions."""
    partition_by_folder = {
        name: name.partition("/rewritten/part=")[2] for name in version.folders
    }
    return [
        name
        for name, part in partition_by_folder.items()
        if version.layout != layout or not part or part in parts
    ]


def _mark_replaced(head: Version) -> Version:
    return replace(head, last_replaced=head.number + 1)


def _replace_folders(
    base: Version,
    head: Version,
    old_folders: list[str],
    new_folders: list[str],
    layout: str,
) -> Version:
    """Return `head` with `old_folders` replaced by `new_folders`. Only appends are allowed since `base`."""
    if head.last_replaced != base.last_replaced or not set(base.folders) <= set(
        head.folders
    ):
        raise TableConflictError("another writer has rewritten the table")
    return replace(
        head,
        folders=sorted(set(head.folders) - set(old_folders)) + new_folders,
        layout=layout,
    )


def _merge_schema(version: Version, df: DataFrame) -> dict:
    """Return the schema of `version` extended with new columns from `df`. Type changes are rejected."""
    schema = StructType.fromJson(version.schema) if version.schema else StructType()
    for column in df.schema.toNullable():
        if column.name not in schema.names:
            schema.add(column.name, column.dataType)
        elif (
            existing_type := schema[column.name].dataType
        ).simpleString() != column.dataType.simpleString():
            raise ValueError(
                f"column {column.name} is stored as {existing_type}, not {column.dataType}"
            )
    return schema.jsonValue()
