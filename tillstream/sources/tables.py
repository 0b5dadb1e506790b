"""The table interface used by jobs: atomic commits, idempotent writes and version history."""

from collections.abc import Callable, Collection, Sequence
from datetime import date
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame

from tillstream.functions.times import DAY
from tillstream.schemas import build_schema

HISTORY_SCHEMA = build_schema(
    version="long", timestamp="timestamp", operation="string", num_output_rows="long"
)

# A layout is a SQL expression that computes a row's partition value.
SINGLE_PARTITION = "'all'"

Transform = Callable[[DataFrame], DataFrame]


def partition_by_date(time_column: str) -> str:
    """Return a partition expression for the UTC date, such as 2025-01-31, or 'none' for null timestamps."""
    micros = f"unix_micros(`{time_column}`)"
    return f"coalesce(string(date_from_unix_date(int(({micros} - pmod({micros}, {DAY})) div {DAY}))), 'none')"


def partition_by_hash(column: str, num_buckets: int) -> str:
    """Return a partition expression that hashes `column` into buckets 0 to `num_buckets` - 1."""
    return f"string(pmod(xxhash64(`{column}`), {num_buckets}))"


class TableConflictError(RuntimeError):
    """Another writer changed the rows that this read or write was based on."""


class BatchId(NamedTuple):
    """Identifies a stream's micro-batch. The stream ID is tied to the lifetime of its checkpoint."""

    stream: str
    number: int


class Table(Protocol):
    """A versioned table. Writes that specify a `batch` are idempotent."""

    def read(self, version: int | None = None) -> DataFrame:
        """Read a snapshot, by default the latest. Later commits don't change the result."""

    def read_date(self, time_column: str, day: date) -> DataFrame:
        """Read rows whose `time_column` falls on a UTC date, pruning compacted partitions for other dates."""

    def appended(self, after: int, until: int) -> DataFrame:
        """Read rows appended in versions (`after`, `until`], with a `version` column.

        Raises `TableConflictError` if any of those versions replaced rows. Compaction does not conflict.
        """

    def stream(self, start_version: int = 0) -> DataFrame:
        """Stream rows appended in `start_version` and later. Compaction does not re-emit rows."""

    def latest_version(self) -> int:
        """Return the latest version number, or -1 before the first commit."""

    def history(self, limit: int | None = None) -> DataFrame:
        """Return `HISTORY_SCHEMA` rows for all versions, or the latest `limit` versions, newest first."""

    def append(self, df: DataFrame, batch: BatchId | None = None) -> None:
        """Append rows. New columns are merged into the schema and read as null in older rows."""

    def overwrite(self, df: DataFrame, time_column: str | None = None) -> None:
        """Replace all rows in a new version, partitioned by `time_column`. Earlier versions stay readable."""

    def upsert(
        self,
        df: DataFrame,
        key_columns: Sequence[str],
        time_column: str | None = None,
        batch: BatchId | None = None,
    ) -> None:
        """Insert or replace rows using a null-safe match on `key_columns`, which must be unique in `df`.

        If the key includes a `time_column`, only the date partitions present in `df` are rewritten.
        """

    def rewrite(
        self,
        layout: str,
        parts: Collection[str],
        transform: Transform,
        batch: BatchId | None = None,
    ) -> None:
        """Apply `transform` to the given partitions of `layout` and replace them in a single commit."""

    def compact(self, time_column: str | None = None) -> None:
        """Compact small files, partitioning by `time_column` if given and otherwise keeping the current layout."""
