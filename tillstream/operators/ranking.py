"""Ranking operators that add a 1-based row number column named `position`."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.operators.frames import materialize_with_metrics

# `monotonically_increasing_id` stores the row offset in this many low bits, and the partition ID above them.
_ROW_BITS = 33


def top_rows(df: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """Return the top `n` rows. Each task keeps only its local top `n`, which avoids a full sort."""
    top_df = df.orderBy(*order_by).limit(n).coalesce(1).sortWithinPartitions(*order_by)
    return top_df.withColumn(
        "position", (F.monotonically_increasing_id() + 1).cast("int")
    )


def top_rows_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top `n` rows of each group. Spark applies the per-group limit before the shuffle."""
    position = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= n)


def with_global_row_number(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Sort and number all rows. Each range partition is numbered locally and offset by the preceding partitions' sizes."""
    with_ids = df.orderBy(*order_by).withColumn(
        "position", F.monotonically_increasing_id()
    )
    sorted_df, metrics = materialize_with_metrics(with_ids, last=F.max("position"))
    partition_id = F.shiftright("position", _ROW_BITS)
    row_offset = F.col("position") % 2**_ROW_BITS
    last_partition_id = (metrics["last"] or 0) >> _ROW_BITS
    partition_sizes = (
        dict(sorted_df.groupBy(partition_id).count().collect())
        if last_partition_id
        else {}
    )
    start_positions = list(
        accumulate(
            (partition_sizes.get(index, 0) for index in range(last_partition_id)),
            initial=1,
        )
    )
    return sorted_df.withColumn(
        "position",
        (F.get(F.lit(start_positions), partition_id.cast("int")) + row_offset).cast(
            "int"
        ),
    )
