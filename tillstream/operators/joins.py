"""Skew-aware joins between a large DataFrame and a dimension whose size isn't known in advance."""

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import add, and_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    NumericType,
    StringType,
    TimestampType,
)

from tillstream.operators.frames import (
    array_literal,
    materialize_with_metrics,
    quoted_col,
)
from tillstream.session import get_shuffle_partitions

BROADCAST_LIMIT_CONF = "spark.tillstream.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 32 * 1024 * 1024

# Detecting keys with a smaller fraction of the rows than this would require too large a sketch.
_MIN_HOT_KEY_FRACTION = 1e-4
_SKETCH_GROUPS = 64
# Salted keys are hash-partitioned, which is balanced only if each partition gets several salts.
_SALTS_PER_PARTITION = 4
# A stream's hot keys can't be known in advance, so every key gets this many salts.
_STREAM_SALTS = 16
_HASHABLE_TYPES = (BinaryType, NumericType, StringType, TimestampType)


def null_safe_join_condition(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str]
) -> Column:
    """Build an equi-join condition that treats nulls as equal."""
    return reduce(and_, (left[name].eqNullSafe(right[name]) for name in join_keys))


@dataclass(frozen=True)
class Dimension:
    """A materialized DataFrame with size statistics that tell a join whether to broadcast it."""

    rows: DataFrame
    count: int
    fits_broadcast: bool
    measures: dict[str, Any]

    @classmethod
    def of(cls, df: DataFrame, **measures: Column) -> "Dimension":
        """Materialize `df`, computing its size and any additional aggregates in `measures` in the same pass."""
        broadcast_limit = int(
            df.sparkSession.conf.get(BROADCAST_LIMIT_CONF, str(DEFAULT_BROADCAST_LIMIT))
        )
        materialized_df, metrics = materialize_with_metrics(
            df, _rows=F.count("*"), _bytes=F.sum(_estimate_row_bytes(df)), **measures
        )
        return cls(
            materialized_df,
            metrics["_rows"],
            (metrics["_bytes"] or 0) <= broadcast_limit,
            {name: metrics[name] for name in measures},
        )

    def bounding(self, df: DataFrame) -> "Dimension":
        """Wrap `df` with this dimension's statistics. It must not exceed this dimension's row count or row width."""
        return replace(self, rows=df)

    def renamed(self, *names: str) -> "Dimension":
        return self.bounding(self.rows.toDF(*names))


def join_dimension(
    df: DataFrame,
    dimension: DataFrame | Dimension,
    on: str | Sequence[str],
    how: str = "inner",
    keys_df: DataFrame | None = None,
) -> DataFrame:
    """Join `df` to `dimension` (inner, left, left_semi or left_anti), avoiding stragglers caused by skew.

    The dimension is broadcast if its measured size allows. Otherwise a shuffle join is used, with
    hot keys salted across many tasks. Detecting those keys takes one pass over `df`, or over
    `keys_df`, an optional cheaper DataFrame with the same keys.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if not isinstance(dimension, Dimension):
        dimension = Dimension.of(dimension)
    if dimension.fits_broadcast:
        return df.join(F.broadcast(dimension.rows), join_keys, how)
    num_salts = (
        F.lit(_STREAM_SALTS)
        if df.isStreaming
        else _salt_count_for_key(df if keys_df is None else keys_df, join_keys)
    )
    return _salted_join(df, dimension.rows, join_keys, how, num_salts)


def hot_keys(df: DataFrame, *keys: Sequence[str]) -> list[Column]:
    """Return a predicate per key that matches every value that would overload a task, detected in one pass.

    It may also match values with a quarter of a task's rows, so it matches at most 40,000 values in total.
    """
    return [
        F.xxhash64(*key).isin(list(loads))
        for key, loads in zip(keys, _estimate_hot_key_loads(df, keys), strict=True)
    ]


def _estimate_hot_key_loads(
    df: DataFrame, keys: Sequence[Sequence[str]]
) -> list[dict[int, float]]:
    """For each key, map the hash of each hot value to the estimated number of tasks it would fill, largest first.

    Frequent-items sketches are merged per group of partitions, so that no single task merges them all. A value
    is hot if it has at least half a task's rows across the groups where it reaches half the hot-key threshold.
    """
    threshold = _hot_key_threshold(df)
    hash_cols = [f"key_{index}" for index in range(len(keys))]
    # Tracking this many values keeps the sketch's overestimate below a quarter of the hot-key threshold.
    sketch_limits = F.lit(math.ceil(4 / threshold)), F.lit(math.ceil(12 / threshold))
    sketches = (
        F.call_function("approx_top_k", F.col(name), *sketch_limits).alias(name)
        for name in hash_cols
    )
    hashed = df.select(
        F.spark_partition_id() % _SKETCH_GROUPS, *(F.xxhash64(*key) for key in keys)
    )
    groups = (
        hashed.toDF("group", *hash_cols)
        .groupBy("group")
        .agg(F.count("*").alias("rows"), *sketches)
    )
    frequent_items = (
        F.filter(
            name, lambda entry: entry["count"] >= threshold / 2 * F.col("rows")
        ).alias(name)
        for name in hash_cols
    )
    group_stats = groups.select("rows", *frequent_items).collect()
    rows_per_task = threshold * sum(group.rows for group in group_stats)

    def compute_loads(hash_col: str) -> dict[int, float]:
        counts = sum(
            (Counter(dict(group[hash_col])) for group in group_stats), Counter()
        )
        return {
            key_hash: count / rows_per_task
            for key_hash, count in counts.most_common()
            if count >= rows_per_task / 2
        }

    return list(map(compute_loads, hash_cols))


def _estimate_row_bytes(df: DataFrame) -> Column:
    sizes = [F.lit(8 * (len(df.columns) + 1)).cast("long")]
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            sizes.append(F.coalesce(F.octet_length(field.name), F.lit(0)))
        elif not isinstance(field.dataType, AtomicType):
            sizes.append(F.coalesce(F.octet_length(F.to_json(field.name)), F.lit(0)))
    return reduce(add, sizes)


def _salted_join(
    df: DataFrame,
    dimension: DataFrame,
    join_keys: list[str],
    how: str,
    num_salts: Column,
) -> DataFrame:
    # Hashing row values spreads a hot key, and the input partition ID spreads even identical rows. Both are stable on retry.
    hashable_cols = [
        quoted_col(field.name)
        for field in df.schema
        if isinstance(field.dataType, _HASHABLE_TYPES)
    ]
    salt = F.when(
        num_salts > 1,
        F.pmod(F.xxhash64(F.spark_partition_id(), *hashable_cols), num_salts),
    ).otherwise(0)
    salted_df = df.withColumn("_salt", salt.cast("int"))
    replicated_dimension = dimension.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(
        replicated_dimension.hint("merge"), [*join_keys, "_salt"], how
    ).drop("_salt")


def _salt_count_for_key(df: DataFrame, join_keys: list[str]) -> Column:
    """Return the number of salts for a key: proportional to its row count if it is hot, otherwise 1.

    This limits replicated dimension rows to a few per task, regardless of how many keys are hot.
    """
    (loads,) = _estimate_hot_key_loads(df, [join_keys])
    # Equal numbers of different types hash differently, and both sides must use the same salt count for a key.
    key_hash = F.xxhash64(
        *(F.col(name).try_cast(df.schema[name].dataType) for name in join_keys)
    )
    salt_counts = array_literal(
        [math.ceil(_SALTS_PER_PARTITION * load) for load in loads.values()], "int"
    )
    num_salts = F.map_from_arrays(array_literal(list(loads)), salt_counts)[key_hash]
    return F.when(key_hash.isin(list(loads)), num_salts).otherwise(1)


def _hot_key_threshold(df: DataFrame) -> float:
    return min(
        max(1 / get_shuffle_partitions(df.sparkSession), _MIN_HOT_KEY_FRACTION), 0.05
    )
