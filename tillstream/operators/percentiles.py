"""Exact percentiles per group, without sorting or collecting a group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.times import floor_div
from tillstream.operators.joins import Dimension, join_dimension

# The maximum number of values that one task may sort to resolve a percentile.
SORT_LIMIT = 100_000

_BINS_PER_LOG_UNIT = 32
_BINS_PER_REFINEMENT = 4096


def exact_percentiles(
    df: DataFrame,
    key_col: str,
    value_col: str,
    percents: Sequence[int],
    sort_limit: int = SORT_LIMIT,
) -> DataFrame:
    """Return one row per key with `p<percent>` columns holding the value at rank ceil(percent / 100 * n).

    A histogram locates the bin that contains each target rank. That bin is refined in further
    passes until it has few rows or one distinct value. Only counts are shuffled, so a huge group costs no
    more than many small ones. Keys must not be null and values must be finite numbers.
    """
    df = df.select(key_col, F.col(value_col).alias("value"))
    value = F.col("value")
    magnitude = F.floor(F.log(F.abs(value)) * _BINS_PER_LOG_UNIT)
    histogram_with_ranks = (
        _histogram(df, [key_col], 2 * magnitude + (value < 0).cast("int"))
        .withColumn("total", F.sum("size").over(Window.partitionBy(key_col)))
        .withColumn("percent", F.explode(F.lit(list(percents))))
        .withColumn("rank", floor_div(F.col("total") * F.col("percent") + 99, 100))
    )
    bins = _find_rank_bins(histogram_with_ranks, key_col)
    fits_sort_limit = False
    while not fits_sort_limit:
        unresolved_bin_size = F.when(F.col("low") < F.col("high"), F.col("size"))
        target_bins = Dimension.of(bins, largest=F.max(unresolved_bin_size))
        fits_sort_limit = (target_bins.measures["largest"] or 0) <= sort_limit
        relative_position = F.try_divide(
            value - F.col("low"), F.col("high") - F.col("low")
        )
        refined_bin = (
            value
            if fits_sort_limit
            else F.floor(relative_position * _BINS_PER_REFINEMENT)
        )
        in_bin_df = join_dimension(df, target_bins, key_col).filter(
            value.between(F.col("low"), F.col("high"))
        )
        bins = _find_rank_bins(
            _histogram(in_bin_df, [key_col, "percent", "rank"], refined_bin), key_col
        )
    percentile_cols = [
        F.max(F.when(F.col("percent") == p, F.col("low"))).alias(f"p{p}")
        for p in percents
    ]
    return bins.groupBy(key_col).agg(*percentile_cols)


def _histogram(df: DataFrame, group_cols: Sequence[str], bin_expr: Column) -> DataFrame:
    return df.groupBy(*group_cols, bin_expr.alias("bin")).agg(
        F.count("*").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )


def _find_rank_bins(histogram: DataFrame, key_col: str) -> DataFrame:
    """Return the bin that contains `rank` for each key and percent, with `rank` made relative to that bin."""
    preceding_count = F.sum("size").over(
        Window.partitionBy(key_col, "percent").orderBy("low")
    ) - F.col("size")
    return (
        histogram.withColumn("rank", F.col("rank") - preceding_count)
        .filter(F.col("rank").between(1, F.col("size")))
        .select(key_col, "percent", "rank", "size", "low", "high")
    )
