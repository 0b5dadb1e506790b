"""Delta Lake implementation of `Table`. Requires the Delta package and session extension."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstream.functions.times import is_on_date
from tillstream.operators.frames import materialize, create_local_df
from tillstream.sources.files import Folder
from tillstream.sources.tables import (
    HISTORY_SCHEMA,
    BatchId,
    Transform,
    Table,
    TableConflictError,
)

# Session settings required by Delta Lake, in addition to the package itself.
SESSION_SETTINGS = {
    "spark.sql.extensions": "io.delta.sql.DeltaSparkSessionExtension",
    "spark.sql.catalog.spark_catalog": "org.apache.spark.sql.delta.catalog.DeltaCatalog",
}

# `appended` reads the change data feed, which must be enabled when the table is created.
_CHANGE_DATA_FEED_PROPERTY = "delta.enableChangeDataFeed"


class DeltaTable(Table):
    """A Delta Lake table. Before the first commit, reads return an empty DataFrame with `schema`."""

    def __init__(self, spark: SparkSession, location: str, schema: StructType):
        self._spark = spark
        self._root = Folder(spark, location)
        self._declared = schema
        self._sql_name = f"delta.`{self._root.qualified().replace('`', '``')}`"

    def read(self, version: int | None = None) -> DataFrame:
        if version is None and (version := self.latest_version()) < 0:
            return create_local_df(self._spark, [], self._declared)
        return self._spark.read.load(self._root.location, "delta", versionAsOf=version)

    def read_date(self, time_column: str, day: date) -> DataFrame:
        return self.read().filter(is_on_date(time_column, day))

    def appended(self, after_version: int, end_version: int) -> DataFrame:
        version_range = {
            "startingVersion": after_version + 1,
            "endingVersion": end_version,
        }
        changes_df = self._spark.read.load(
            self._root.location, "delta", readChangeFeed=True, **version_range
        )
        if not changes_df.filter(F.col("_change_type") != "insert").isEmpty():
            raise TableConflictError(
                f"rows of {self._root.location} were replaced after version {after_version}"
            )
        return changes_df.withColumnRenamed("_commit_version", "version").drop(
            "_change_type", "_commit_timestamp"
        )

    def stream(self, start_version: int = 0) -> DataFrame:
        """Read the table as a stream. Delta requires an existing table, so a missing one is created empty."""
        schema_ddl = self._declared.toDDL()
        if not self._exists():
            table_ddl = f"({schema_ddl}) USING delta TBLPROPERTIES ({_CHANGE_DATA_FEED_PROPERTY} = true)"
            self._spark.sql(f"CREATE TABLE IF NOT EXISTS {self._sql_name} {table_ddl}")
        options = (
            {
                "startingVersion": (
                    "latest" if start_version > self.latest_version() else start_version
                )
            }
            if start_version
            else {}
        )
        return self._spark.readStream.load(
            self._root.location, "delta", skipChangeCommits=True, **options
        )

    def latest_version(self) -> int:
        return self.history(1).first()["version"] if self._exists() else -1

    def history(self, limit: int | None = None) -> DataFrame:
        if not self._exists():
            return create_local_df(self._spark, [], HISTORY_SCHEMA)
        limit_clause = "" if limit is None else f"LIMIT {limit:d}"
        num_output_rows = F.try_element_at(
            "operationMetrics", F.lit("numOutputRows")
        ).cast("long")
        history_df = self._spark.sql(
            f"DESCRIBE HISTORY {self._sql_name} {limit_clause}"
        )
        return history_df.withColumn("num_output_rows", num_output_rows).select(
            *HISTORY_SCHEMA.names
        )

    def append(self, df: DataFrame, batch_id: BatchId | None = None) -> None:
        self._save(df, "append", batch_id, mergeSchema=True)

    def overwrite(self, df: DataFrame, time_column: str | None = None) -> None:
        output_df = df.repartitionByRange(time_column) if time_column else df
        self._save(output_df, "overwrite", None, overwriteSchema=True)

    def upsert(
        self,
        df: DataFrame,
        key_columns: Sequence[str],
        time_column: str | None = None,
        batch_id: BatchId | None = None,
    ) -> None:
        """Merge `df` into the table on `key_columns`. Retries are idempotent because they merge the same rows."""
        if not self._exists():
            self.append(df, batch_id)
            return
        merge_condition = " AND ".join(
            f"stored.`{name}` <=> changed.`{name}`" for name in key_columns
        )
        df.sparkSession.sql(
            f"MERGE INTO {self._sql_name} AS stored USING {{changed}} AS changed ON {merge_condition} "
            "WHEN MATCHED THEN UPDATE SET * WHEN NOT MATCHED THEN INSERT *",
            changed=materialize(df),
        )

    def rewrite(
        self,
        partition_expr: str,
        partitions: Collection[str],
        transform: Transform,
        batch_id: BatchId | None = None,
    ) -> None:
        predicate = (
            f"{partition_expr} IN ({', '.join(map(repr, partitions))})"
            if partitions
            else "false"
        )
        # Unlike a read pinned to a version, this read is part of the write's transaction.
        existing_df = (
            self._spark.read.load(self._root.location, "delta")
            if self._exists()
            else self.read()
        )
        self._save(
            transform(existing_df.filter(predicate)),
            "overwrite",
            batch_id,
            replaceWhere=predicate,
        )

    def compact(self, time_column: str | None = None) -> None:
        zorder_clause = f"ZORDER BY (`{time_column}`)" if time_column else ""
        self._spark.sql(f"OPTIMIZE {self._sql_name} {zorder_clause}")

    def _exists(self) -> bool:
        return self._root.exists("_delta_log")

    def _save(
        self, df: DataFrame, mode: str, batch_id: BatchId | None, **options
    ) -> None:
        txn_options = (
            {"txnAppId": batch_id.stream, "txnVersion": batch_id.number}
            if batch_id
            else {}
        )
        df.write.option(_CHANGE_DATA_FEED_PROPERTY, True).save(
            self._root.location, "delta", mode, **options, **txn_options
        )
