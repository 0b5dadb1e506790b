"""Global prefix sums, computed from per-partition totals to avoid a single-task sort."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate
from operator import le, lt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.llm.tables import row_as_struct
from tillstream.operators.frames import array_literal
from tillstream.session import get_shuffle_partitions

# Ranges are hash-partitioned, so the load is balanced only if each partition gets several.
_RANGES_PER_PARTITION = 8


@dataclass(frozen=True)
class PrefixSums:
    """A range partitioning on an integer key, with the cumulative row count and size before each range.

    Each list has an entry per range, so it grows with the cluster's parallelism rather than the data.
    """

    key: Column
    spread: Column
    size: Column
    in_range: Column
    rows_before: list[int]
    size_before: list[int]

    @classmethod
    def of(
        cls, rows: DataFrame, key: Column, size: Column, salt: Column | None = None
    ) -> "PrefixSums":
        """Build from two passes over `rows`: one for the range boundaries and one for the totals.

        `salt` is an unsigned 32-bit hash. It orders rows with the same key and distributes them over
        the ranges that key spans, so a hot key, including null, doesn't end up in a single task.
        """
        num_ranges = _RANGES_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
        salt = F.lit(0) if salt is None else salt
        fractions = array_literal(
            [i / num_ranges for i in range(1, num_ranges)], "double"
        )
        quantiles = F.percentile_approx(key.cast("long"), fractions, 10 * num_ranges)
        boundaries, null_fraction = rows.agg(
            quantiles, F.avg(key.isNull().cast("int"))
        ).first()
        range_index = _get_range_index(
            key, salt, boundaries or [], math.ceil(num_ranges * (null_fraction or 0))
        )
        counts = [0] * 2 * num_ranges
        sizes = [0] * 2 * num_ranges
        for index, count, total in (
            rows.groupBy(range_index).agg(F.count("*"), F.sum(size)).collect()
        ):
            counts[index], sizes[index] = count, total
        return cls(
            key,
            salt,
            size,
            range_index,
            [0, *accumulate(counts)],
            [0, *accumulate(sizes)],
        )

    @property
    def total_size(self) -> int:
        return self.size_before[-1]

    def number(self, rows: DataFrame, *tiebreakers: Column) -> DataFrame:
        """Return (`row` struct, `rows_before`, `size_before`) for the rows passed to `of`, in one shuffle.

        Rows are ordered by key with nulls first, then by salt (`spread`), size and `tiebreakers`.
        """
        sort_key = F.struct(self.key, self.spread, self.size, *tiebreakers).alias(
            "order"
        )
        ranged_df = rows.select(
            row_as_struct(rows),
            sort_key,
            self.size.alias("size"),
            self.in_range.alias("range"),
        )
        window = (
            Window.partitionBy("range")
            .orderBy("order")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        rows_before = F.get(array_literal(self.rows_before), "range") + F.count(
            "*"
        ).over(window)
        size_before = F.get(array_literal(self.size_before), "range") + F.zeroifnull(
            F.sum("size").over(window)
        )
        return ranged_df.select(
            "row", rows_before.alias("rows_before"), size_before.alias("size_before")
        )


def bisect(
    boundaries: list[int],
    value: Column,
    precedes: Callable[[Column, Column], Column] = le,
) -> Column:
    """Count the sorted `boundaries` that precede `value` (<= by default) by binary search; 0 for null."""
    if not boundaries:
        return F.lit(0).cast("int")
    steps = array_literal(
        [2**bit for bit in reversed(range(len(boundaries).bit_length()))], "int"
    )
    boundaries_col = array_literal(boundaries)

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            precedes(F.get(boundaries_col, index + step - 1), value), index + step
        ).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance)


def _get_range_index(
    key: Column, salt: Column, boundaries: list[int], num_null_ranges: int
) -> Column:
    """Return a row's range index, nulls first. Keys on a boundary are salted across all adjoining ranges."""
    start = F.when(key.isNull(), 0).otherwise(
        num_null_ranges + bisect(boundaries, key, lt)
    )
    end = F.when(key.isNull(), num_null_ranges).otherwise(
        num_null_ranges + bisect(boundaries, key) + 1
    )
    return F.shiftright(start * (2**32 - salt) + end * salt, 32).cast("int")
