"""Helpers for creating, checkpointing and comparing DataFrames."""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import Any, TypeVar
from uuid import uuid4

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstream.sources.workspace import ensure_checkpoint_dir

_Result = TypeVar("_Result")


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from local rows without a Python worker. Timestamps may be epoch microseconds."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def array_literal(values: Sequence[float], element_type: str = "long") -> Column:
    """Build a numeric array from one literal, which is far cheaper to construct and plan than one per element."""
    string_array = (
        F.split(F.lit(",".join(map(str, values))), ",") if values else F.array()
    )
    return string_array.cast(f"array<{element_type}>")


def quoted_col(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def estimate_scan_partitions(scan: DataFrame) -> int:
    """Estimate the number of input partitions from the scan size and the session's max partition bytes."""
    size_bytes = scan._jdf.queryExecution().analyzed().stats().sizeInBytes()
    return size_bytes // scan.sparkSession._jconf.filesMaxPartitionBytes() + 1


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint `frame` to shared storage, so that it survives executor loss."""
    ensure_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def materialize_with_metrics(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `frame` and return it with aggregate metrics computed over all rows in the same pass."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(frame.observe(observation, *metric_exprs)), observation.get


def map_concurrently(
    action: Callable[..., _Result], frames: Sequence[DataFrame], *iterables: Iterable
) -> list[_Result]:
    """Run `map(action, frames, *iterables)` as concurrent jobs, so none waits for another's stragglers."""
    thread_target = inheritable_thread_target(frames[0].sparkSession)(action)
    with ThreadPoolExecutor(len(frames)) as pool:
        return list(pool.map(thread_target, frames, *iterables))


def observe_fingerprint(frame: DataFrame) -> tuple[DataFrame, Observation]:
    """Return the same rows with an observation that records their count and checksum on the first action."""
    observation = Observation()
    hash_col = f"hash_{uuid4().hex}"
    # Hashing is cheaper in a separate column than inside the observation.
    hashed = frame.withColumn(hash_col, _row_hash(frame.columns))
    return (
        hashed.observe(observation, *_fingerprint_aggregates(F.col(hash_col))).drop(
            hash_col
        ),
        observation,
    )


def have_same_rows(
    left: DataFrame, right: DataFrame, left_observation: Observation | None = None
) -> bool:
    """Compare row counts and order-independent checksums, both of which include duplicate rows.

    `left_observation`, from `observe_fingerprint(left)`, avoids rescanning `left`. Spark double-counts observed
    metrics when it reruns a stage, so a mismatch is reported only after both DataFrames have been scanned.
    """

    def get_fingerprint(
        frame: DataFrame, precomputed: dict[str, Any] | None
    ) -> dict[str, Any]:
        return (
            precomputed
            or frame.agg(*_fingerprint_aggregates(_row_hash(left.columns)))
            .first()
            .asDict()
        )

    observed = left_observation and _get_observed_metrics(left_observation)
    left_fingerprint, right_fingerprint = map_concurrently(
        get_fingerprint, [left, right], [observed, None]
    )
    if observed and left_fingerprint != right_fingerprint:
        left_fingerprint = get_fingerprint(left, None)
    return left_fingerprint == right_fingerprint


def _row_hash(columns: Sequence[str]) -> Column:
    values = [quoted_col(name) for name in columns]
    return F.xxhash64(*values, *map(F.isnull, values))


def _fingerprint_aggregates(row_hash: Column) -> list[Column]:
    return [
        F.count("*").alias("rows"),
        F.sum(row_hash.cast("decimal(20,0)")).alias("checksum"),
    ]


def _get_observed_metrics(observation: Observation) -> dict[str, Any] | None:
    """Return the metrics, if available. A bare `get` blocks until a job runs, and fails if Spark pruned an empty stage."""
    result = observation._jo.future().value()
    return (
        observation.get if result.isDefined() and result.get().get().length() else None
    )
