"""Running totals and consecutive values per key, without sorting a hot key in a single task.

A window partitioned by key sends all rows of a key to one task. Here the few keys that would
overload a task are split into slices of consecutive `order_col` values. Windows run per slice, and a
small table of slice summaries propagates the result from each slice to the next. Other keys are not
split, so the rows are still shuffled only once. A large run of rows with the same key and order value
forms a tie slice; its summary fully determines their results, so they aren't shuffled at all.

Neither `key_col` nor `order_col` may contain nulls; `order_col` may be a struct.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.operators.frames import materialize
from tillstream.session import get_shuffle_partitions

_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 50


def with_running_totals(
    df: DataFrame, key_col: str, order_col: str, **sum_exprs: Column
) -> DataFrame:
    """Add per-key running totals and the previous order value to each row.

    Each name in `sum_exprs` becomes the sum of that non-null expression over the key's rows up to and
    including the current `order_col` value. `previous` is the key's preceding distinct `order_col` value, if any.
    """
    split_points = _choose_split_points(df, key_col, order_col)
    slice_window = Window.partitionBy(key_col, "_slice").orderBy(order_col)
    key_window = Window.partitionBy(key_col).orderBy("_slice")
    sums = [F.sum(expr).alias(name) for name, expr in sum_exprs.items()]
    summaries = (
        _assign_slices(df, split_points, key_col, order_col, "inner")
        .groupBy(key_col, "_slice")
        .agg(F.max(order_col).alias("_last"), *sums)
    )

    def get_slice_offset(name: str) -> Column:
        preceding_total = F.zeroifnull(
            F.sum(name).over(key_window.rowsBetween(Window.unboundedPreceding, -1))
        )
        return (
            preceding_total + F.when(_is_tie_slice(), F.col(name)).otherwise(0)
        ).alias(name)

    previous = F.lag("_last").over(key_window).alias("previous")
    # Safe to broadcast: at most two summaries per split point, and the split point count doesn't depend on the data.
    slice_offsets = F.broadcast(
        materialize(
            summaries.select(
                key_col, "_slice", *map(get_slice_offset, sum_exprs), previous
            )
        )
    )
    totals = {
        name: F.zeroifnull(name) + F.sum(expr).over(slice_window)
        for name, expr in sum_exprs.items()
    }
    previous_if_distinct = F.when(F.col("_before") < F.col(order_col), F.col("_before"))
    untied_df = (
        _assign_slices(df, split_points, key_col, order_col, "left")
        .filter(~_is_tie_slice())
        .join(slice_offsets, [key_col, "_slice"], "left")
        .withColumn("_before", F.lag(order_col).over(slice_window))
        .withColumns(
            {
                **totals,
                "previous": F.coalesce(
                    F.max(previous_if_distinct).over(slice_window), "previous"
                ),
            }
        )
    )
    # Usually no split point repeats; this side of the join is then empty, and Spark skips the scan.
    repeated_splits = split_points.filter(F.array_distinct("_cuts") != F.col("_cuts"))
    tied_df = (
        _assign_slices(df, repeated_splits, key_col, order_col, "inner")
        .filter(_is_tie_slice())
        .join(slice_offsets, [key_col, "_slice"])
    )
    columns = [*df.columns, *sum_exprs, "previous"]
    return untied_df.select(columns).union(tied_df.select(columns))


def get_consecutive_pairs(
    df: DataFrame, key_col: str, order_col: str, slice_id: Column | None = None
) -> DataFrame:
    """Return one (key, earlier, later) row for each pair of consecutive distinct `order_col` values of a key.

    Pass `slice_id` to number ranges of `order_col` that are known to be small, which skips hot-key detection.
    """
    if slice_id is None:
        split_points = _choose_split_points(df, key_col, order_col)
        window_input = _assign_slices(
            df, split_points, key_col, order_col, "left"
        ).filter(~_is_tie_slice())
        bounds_input = _assign_slices(df, split_points, key_col, order_col, "inner")
    else:
        window_input = bounds_input = df.withColumn("_slice", slice_id)
    slice_window = Window.partitionBy(key_col, "_slice").orderBy(order_col)
    key_window = Window.partitionBy(key_col).orderBy("_slice")
    intra_slice_pairs = window_input.select(
        key_col,
        F.lag(order_col).over(slice_window).alias("earlier"),
        F.col(order_col).alias("later"),
    )
    slice_bounds = bounds_input.groupBy(key_col, "_slice").agg(
        F.min(order_col).alias("later"), F.max(order_col).alias("_last")
    )
    cross_slice_pairs = slice_bounds.select(
        key_col, F.lag("_last").over(key_window).alias("earlier"), "later"
    )
    return intra_slice_pairs.union(cross_slice_pairs).filter(
        F.col("earlier") < F.col("later")
    )


def _max_split_points(df: DataFrame) -> int:
    return _SLICES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)


def _choose_split_points(df: DataFrame, key_col: str, order_col: str) -> DataFrame:
    """Return (key, `_cuts`) for each hot key, with the sorted `order_col` values at which to split it.

    Like range partition bounds, the split points are quantiles of a fixed-size random sample. They affect
    only partitioning, never the result. A very frequent value appears as a repeated split point.
    """
    sample_fraction = min(
        1.0, _max_split_points(df) * _SAMPLES_PER_SLICE / max(df.count(), 1)
    )
    rank = F.row_number().over(Window.partitionBy(key_col).orderBy(order_col))
    return materialize(
        df.select(key_col, order_col)
        .sample(sample_fraction, seed=0)
        .withColumn("_rank", rank)
        .filter(F.col("_rank") % _SAMPLES_PER_SLICE == 0)
        .groupBy(key_col)
        .agg(
            F.slice(
                F.sort_array(F.collect_list(order_col)), 1, _max_split_points(df)
            ).alias("_cuts")
        )
    )


def _assign_slices(
    df: DataFrame, split_points: DataFrame, key_col: str, order_col: str, how: str
) -> DataFrame:
    """Return all rows ("left") or hot-key rows ("inner") with an increasing `_slice`, odd at a repeated split point."""
    value = F.col(order_col)
    num_below = F.col("_below")
    df = df.join(F.broadcast(split_points), key_col, how).withColumn("_below", F.lit(0))
    # Count the split points below the value by binary search, unrolled so that it stays in generated code.
    for bit in reversed(range(_max_split_points(df).bit_length())):
        is_above_split = F.get("_cuts", num_below + (2**bit - 1)) < value
        df = df.withColumn(
            "_below", num_below + F.when(is_above_split, 2**bit).otherwise(0)
        )
    is_tied = F.get("_cuts", num_below + 1).eqNullSafe(value)
    # The explode blocks predicate pushdown, which would inline copies of the binary search into a filter on the slice.
    return df.withColumn(
        "_slice", F.explode(F.array(2 * num_below + is_tied.cast("int")))
    ).drop("_cuts", "_below")


def _is_tie_slice() -> Column:
    return F.col("_slice").bitwiseAND(1) == 1
