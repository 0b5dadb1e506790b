"""Exact co-occurrence counts for item pairs, when some baskets contain most of the items.

Generating the pairs of a large basket is quadratic. Prefix filtering (Chaudhuri, Ganti and Kaushik,
ICDE 2006) avoids this: a pair with a minimum support of n baskets is still found if each item is
pruned from fewer than n of them. Items are pruned from their largest baskets, which are counted
afterwards, by lookup, for the candidate pairs from the other baskets. The remaining items of a large
basket are paired in tiles of bounded size across many tasks. No basket or pair is ever lost.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.operators.frames import map_concurrently, materialize
from tillstream.operators.joins import Dimension, join_dimension
from tillstream.session import get_shuffle_partitions

# A basket with more items than this is treated as large; it is also the target tile size.
LARGE_BASKET_THRESHOLD = 128

_PAIR_COLUMNS = [
    *(f"{name}_{side}" for name in ("item", "label", "owners") for side in "ab"),
    "shared",
]


@dataclass(frozen=True)
class Baskets:
    """Basket-item membership. Items get numeric IDs, so their labels aren't copied into pairs."""

    # label, owners (the number of baskets that contain the item), item
    items: Dimension
    # basket, size
    sizes: Dimension
    # basket, owners, item
    contents: DataFrame

    @classmethod
    def of(cls, rows: DataFrame, basket: str, label: str) -> "Baskets":
        """Build from the distinct pairs of two columns, ignoring rows with a null in either."""
        non_null_df = rows.filter(F.col(basket).isNotNull() & F.col(label).isNotNull())
        memberships = materialize(
            non_null_df.select(basket, label).toDF("basket", "label").distinct()
        )
        label_counts = memberships.groupBy("label").agg(F.count("*").alias("owners"))
        indexed_labels = label_counts.withColumn(
            "item", F.monotonically_increasing_id()
        )
        items, sizes = map_concurrently(
            Dimension.of,
            [
                indexed_labels,
                memberships.groupBy("basket").agg(F.count("*").alias("size")),
            ],
        )
        return cls(
            items, sizes, join_dimension(memberships, items, "label").drop("label")
        )


def find_frequent_pairs(
    baskets: Baskets, needed: Column, bulk_size: int = LARGE_BASKET_THRESHOLD
) -> DataFrame:
    """Return each unordered item pair whose co-occurrence count meets both items' minimum support.

    `needed` is the minimum support; it is at least 1 and may depend on the item's `owners`. The result
    has `shared`, plus `item`, `label` and `owners` with the suffixes `_a` and `_b`.
    """
    is_eligible = F.col("owners") >= needed
    eligible = baskets.contents.filter(is_eligible)
    large_sizes = Dimension.of(baskets.sizes.rows.filter(F.col("size") > bulk_size))
    small_baskets = join_dimension(eligible, large_sizes, "basket", "left_anti")

    # Pruning about half the required baskets, rather than all but one, limits false-positive candidates.
    prune_limit = F.least(needed - 1, F.ceil(needed / 2), F.lit(large_sizes.count))
    large_baskets = _get_large_basket_items(eligible, large_sizes, prune_limit)
    pairs = _count_pairs(
        _baskets_as_single_tiles(small_baskets).union(
            _build_tile_pairs(large_baskets.rows.filter(~F.col("sits_out")), bulk_size)
        )
    )

    items = Dimension.of(
        baskets.items.rows.filter(is_eligible).withColumns(
            {"needed": needed, "allowance": prune_limit}
        )
    )
    pairs = _with_items(pairs, items, large_baskets)
    min_pair_support = F.greatest("needed_a", "needed_b")
    # Both items rank their baskets in the same order, so the number of shared baskets that either was
    # pruned from is at most the larger prune limit.
    candidates = pairs.filter(
        F.col("shared") + F.greatest("allowance_a", "allowance_b") >= min_pair_support
    )
    exact_counts = _add_pruned_basket_counts(
        candidates, large_baskets, F.col("out_a") | F.col("out_b")
    )
    return exact_counts.filter(F.col("shared") >= min_pair_support).select(
        *_PAIR_COLUMNS
    )


def find_directed_frequent_pairs(
    baskets: Baskets, needed: Column, bulk_size: int = LARGE_BASKET_THRESHOLD
) -> DataFrame:
    """Like `find_frequent_pairs`, but return each ordered pair that meets the minimum support of item `_a`.

    An item is pruned from large baskets only on the `_a` side, and a higher minimum support allows
    more pruning. Large baskets therefore generate pairs only for items found in few small baskets.
    """
    large_sizes = Dimension.of(baskets.sizes.rows.filter(F.col("size") > bulk_size))
    prune_limit = F.least(needed - 1, F.ceil(needed * 0.75), F.lit(large_sizes.count))
    large_baskets = _get_large_basket_items(baskets.contents, large_sizes, prune_limit)
    small_basket_pairs = _count_pairs(
        _baskets_as_single_tiles(
            join_dimension(baskets.contents, large_sizes, "basket", "left_anti")
        )
    )
    reversed_pairs = small_basket_pairs.select("item_b", "item_a", "shared")
    # Fix the partition count: adaptive execution would size partitions by input bytes, not by pairs generated.
    unpruned = large_baskets.rows.filter(~F.col("sits_out")).repartition(
        get_shuffle_partitions(small_basket_pairs.sparkSession), "item"
    )
    large_basket_pairs = join_dimension(
        unpruned.select("basket", "item"),
        large_baskets.renamed("basket", "other", "size", "sits_out"),
        "basket",
    )
    partial_counts = small_basket_pairs.union(reversed_pairs).union(
        large_basket_pairs.select("item", "other", F.lit(1)).filter("item != other")
    )
    pairs = partial_counts.groupBy("item_a", "item_b").agg(
        F.sum("shared").alias("shared")
    )

    items = Dimension.of(
        baskets.items.rows.withColumns({"needed": needed, "allowance": prune_limit})
    )
    candidates = _with_items(pairs, items, large_baskets).filter(
        F.col("shared") + F.col("allowance_a") >= F.col("needed_a")
    )
    exact_counts = _add_pruned_basket_counts(candidates, large_baskets, F.col("out_a"))
    return exact_counts.filter(F.col("shared") >= F.col("needed_a")).select(
        *_PAIR_COLUMNS
    )


def _get_large_basket_items(
    contents: DataFrame, large_sizes: Dimension, allowance: Column
) -> Dimension:
    is_pruned = (
        F.row_number().over(
            Window.partitionBy("item").orderBy(F.desc("size"), "basket")
        )
        <= allowance
    )
    large_basket_items = join_dimension(contents, large_sizes, "basket")
    return Dimension.of(
        large_basket_items.select("basket", "item", "size", is_pruned.alias("sits_out"))
    )


def _count_pairs(tile_pairs: DataFrame) -> DataFrame:
    return (
        tile_pairs.select(F.explode("left").alias("one"), "right", "same_tile")
        .select("one", F.explode("right").alias("other"), "same_tile")
        .filter(~F.col("same_tile") | (F.col("one") < F.col("other")))
        .groupBy(
            F.least("one", "other").alias("item_a"),
            F.greatest("one", "other").alias("item_b"),
        )
        .agg(F.count("*").alias("shared"))
    )


def _with_items(pairs: DataFrame, items: Dimension, bulk: Dimension) -> DataFrame:
    if not (items.fits_broadcast and bulk.fits_broadcast):
        # Each downstream shuffle join reads its input twice, and the pairs are too expensive to recompute.
        pairs = materialize(pairs)
    for side in "ab":
        pairs = join_dimension(
            pairs,
            items.renamed(*(f"{name}_{side}" for name in items.rows.columns)),
            f"item_{side}",
        )
    return pairs


def _baskets_as_single_tiles(contents: DataFrame) -> DataFrame:
    tiles = contents.groupBy("basket").agg(F.collect_list("item").alias("left"))
    return tiles.select(
        "left", F.col("left").alias("right"), F.lit(True).alias("same_tile")
    )


def _build_tile_pairs(contents: DataFrame, tile_size: int) -> DataFrame:
    """Split each basket into tiles and return every unordered pair of its tiles, including self-pairs."""
    num_tiles = F.ceil(F.col("size") / tile_size)
    tiles = contents.groupBy(
        "basket",
        num_tiles.alias("tiles"),
        F.pmod(F.xxhash64("item"), num_tiles).alias("tile"),
    ).agg(F.collect_list("item").alias("items"))
    replicated_tiles = tiles.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    ).withColumns(
        {"low": F.least("tile", "partner"), "high": F.greatest("tile", "partner")}
    )

    def get_tile_items(tile_col: str) -> Column:
        """Return the tile's items, or null for an empty tile so that it yields no item pairs."""
        return F.first(
            F.when(F.col("tile") == F.col(tile_col), F.col("items")), ignorenulls=True
        )

    return (
        # Fix the partition count: adaptive execution would size partitions by tile bytes, not by pairs generated.
        replicated_tiles.repartition(
            get_shuffle_partitions(contents.sparkSession), "basket", "low", "high"
        )
        .groupBy("basket", "low", "high")
        .agg(get_tile_items("low").alias("left"), get_tile_items("high").alias("right"))
        .select("left", "right", (F.col("low") == F.col("high")).alias("same_tile"))
    )


def _add_pruned_basket_counts(
    pairs: DataFrame, bulk: Dimension, is_pruned: Column
) -> DataFrame:
    if not bulk.count:
        return pairs
    joined_a = join_dimension(
        pairs, bulk.renamed("basket", "item_a", "size_a", "out_a"), "item_a", "left"
    )
    joined_both = join_dimension(
        joined_a,
        bulk.renamed("basket", "item_b", "size_b", "out_b"),
        ["basket", "item_b"],
        "left",
    )
    is_uncounted = F.col("out_b").isNotNull() & is_pruned
    totals = joined_both.groupBy(*pairs.columns).agg(
        F.count_if(is_uncounted).alias("missed")
    )
    return totals.withColumn("shared", F.col("shared") + F.col("missed"))
