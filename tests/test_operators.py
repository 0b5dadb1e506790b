"""Compare the generic operators with brute-force results on data with hot keys, ties and duplicates."""

import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, collect_rows
from tillstream.operators import baskets, joins
from tillstream.operators.baskets import (
    Baskets,
    find_directed_frequent_pairs,
    find_frequent_pairs,
)
from tillstream.operators.bursts import (
    burst_instants,
    overlapping_periods,
    throttle_events,
)
from tillstream.operators.frames import create_local_df
from tillstream.operators.graphs import connected_components, page_rank
from tillstream.operators.joins import Dimension, hot_keys, join_dimension
from tillstream.operators.ordered import get_consecutive_pairs, with_running_totals
from tillstream.operators.percentiles import exact_percentiles
from tillstream.operators.ranking import with_global_row_number
from tillstream.schemas import build_schema
from tillstream.session import scoped_settings


@pytest.fixture
def rng():
    return random.Random(5)


@pytest.fixture
def table(spark):
    return lambda rows, **columns: create_local_df(
        spark, list(rows), build_schema(**columns)
    )


@pytest.fixture
def unmerged_partitions(spark):
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def group_by_key(rows):
    groups = defaultdict(list)
    for key, *values in rows:
        groups[key].append(values[0] if len(values) == 1 else tuple(values))
    return groups


def max_partition_size(df):
    return max(
        Counter(
            row[0] for row in collect_rows(df.select(F.spark_partition_id(), "*"))
        ).values()
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_dimension_matches_plain_join(table, rng, either_join, how):
    fact_df = table(
        [(rng.choice([None, 0, 0, 0, rng.randrange(40)]), n) for n in range(300)],
        key="long",
        n="long",
    )
    dimension_df = table(
        [(key, str(key)) for key in [None, 0, *range(20)]], key="long", name="string"
    )
    assert_same_rows(
        join_dimension(fact_df, dimension_df, "key", how),
        fact_df.join(dimension_df, "key", how),
    )


def test_dimension_broadcast_check_uses_size_in_bytes(spark):
    text_df = spark.range(40).select(F.repeat(F.lit("x"), 1_000_000).alias("text"))
    assert not Dimension.of(text_df).fits_broadcast
    assert Dimension.of(text_df.select(F.length("text").alias("length"))).fits_broadcast


def test_shuffle_join_spreads_duplicate_rows_across_partitions(
    spark, without_broadcasts, unmerged_partitions
):
    fact_df = spark.range(4000, numPartitions=20).select((F.col("id") * 0).alias("id"))
    assert max_partition_size(join_dimension(fact_df, spark.range(10), "id")) <= 1600


def test_shuffle_join_matches_hot_keys_with_different_types(spark, without_broadcasts):
    fact_df = spark.range(300).select((F.col("id") % 2).cast("int").alias("id"))
    assert (
        join_dimension(
            fact_df, spark.range(2).union(spark.range(2**40, 2**40 + 1)), "id"
        ).count()
        == 300
    )


def test_hot_keys_flags_only_skewed_keys_regardless_of_partitioning(spark):
    row_id = F.col("id")
    key = (
        F.when(row_id % 19 == 0, -1).when(row_id < 12_000, -2).otherwise(row_id % 5000)
    )
    df = spark.range(200_000, numPartitions=70).select(key.alias("key"), "id")
    is_hot_key, is_hot_id = hot_keys(df, ["key"], ["id"])
    assert_same_rows(
        df.filter(is_hot_key | is_hot_id).select("key").distinct(), [(-1,), (-2,)]
    )
    assert df.filter(hot_keys(df.limit(0), ["key"])[0]).isEmpty()


def test_salted_dimension_replication_scales_linearly_with_shuffle_partitions(spark):
    fact_df = spark.range(300_000).select(
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 20_000).alias("id")
    )
    with scoped_settings(spark, {"spark.sql.shuffle.partitions": "1000"}):
        salt_count = joins._salt_count_for_key(fact_df, ["id"])
    max_salt_count, extra_copies = (
        spark.range(20_000).agg(F.max(salt_count), F.sum(salt_count - 1)).first()
    )
    assert max_salt_count >= 1000 and extra_copies < 2000


def test_running_totals_match_brute_force(table, rng):
    rows = [
        (
            rng.choice(["hot", "hot", f"k{n % 50}"]),
            rng.choice([7, rng.randrange(300)]),
            n % 9,
        )
        for n in range(3000)
    ]
    history = group_by_key(rows)
    expected = [
        (
            key,
            time,
            units,
            sum(
                other_units
                for other_time, other_units in history[key]
                if other_time <= time
            ),
            max(
                (other_time for other_time, _ in history[key] if other_time < time),
                default=None,
            ),
        )
        for key, time, units in rows
    ]
    result_df = with_running_totals(
        table(rows, key="string", time="long", units="long"),
        "key",
        "time",
        total=F.col("units"),
    )
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("time", ["id", "id * 0"])
def test_running_totals_spread_single_hot_key_across_partitions(
    spark, unmerged_partitions, time
):
    df = spark.range(8000, numPartitions=32).select(
        F.lit("only").alias("key"), F.expr(time).alias("time")
    )
    assert (
        max_partition_size(with_running_totals(df, "key", "time", count=F.lit(1)))
        <= 3000
    )


@pytest.mark.parametrize("slices", [None, "time div 100"])
def test_consecutive_pairs_match_brute_force(table, rng, slices):
    rows = [
        (rng.choice(["hot", "hot", f"k{n % 50}"]), rng.choice([7, rng.randrange(900)]))
        for n in range(3000)
    ]
    expected = [
        (key, *pair)
        for key, times in group_by_key(rows).items()
        for pair in itertools.pairwise(sorted(set(times)))
    ]
    result_df = get_consecutive_pairs(
        table(rows, key="string", time="long"), "key", "time", slices and F.expr(slices)
    )
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("size", [0, 3, 2000])
def test_global_row_number_follows_sort_order_across_partitions(
    table, rng, unmerged_partitions, size
):
    values = [rng.choice([5, rng.randrange(500)]) for _ in range(size)]
    numbered_df = with_global_row_number(
        table(zip(values, range(size), strict=True), x="long", n="long"),
        [F.desc("x"), F.asc("n")],
    )
    assert collect_rows(numbered_df.select("position", "x")) == list(
        enumerate(sorted(values, reverse=True), 1)
    )
    assert size < 100 or max_partition_size(numbered_df) < size / 4


@pytest.mark.parametrize("sort_limit", [1, 10_000])
def test_exact_percentiles_match_full_sort(table, rng, either_join, sort_limit):
    groups = {
        "wide": [
            rng.choice([-1, 1]) * 10 ** rng.uniform(-300, 300) for _ in range(300)
        ],
        "narrow": [1e15 + rng.randrange(10**9) for _ in range(300)],
        "tied": [float(rng.randrange(3)) for _ in range(100)],
        "extreme": [1.7e308, -1.7e308, 5e-324, 0.0],
        "single": [4.0],
    }
    percentiles = [1, 25, 50, 99, 100]
    df = table(
        [(key, value) for key, values in groups.items() for value in values],
        key="string",
        x="double",
    )
    expected = {
        (
            key,
            *(
                sorted(values)[-(-len(values) * percentile // 100) - 1]
                for percentile in percentiles
            ),
        )
        for key, values in groups.items()
    }
    assert (
        set(collect_rows(exact_percentiles(df, "key", "x", percentiles, sort_limit)))
        == expected
    )


@pytest.mark.parametrize(("least", "share"), [(1, 0), (3, 0), (2, 0.25)])
def test_frequent_pairs_match_brute_force(table, rng, least, share):
    sizes = [40, 38, 35, 30, 12, 9] + [rng.randrange(1, 6) for _ in range(80)]
    rows = [
        (f"b{basket}", f"i{item}")
        for basket, size in enumerate(sizes)
        for item in rng.sample(range(40), size)
    ]
    item_baskets = {
        item: set(basket_ids)
        for item, basket_ids in group_by_key(
            (item, basket) for basket, item in rows
        ).items()
    }
    expected = [
        (a, b, len(item_baskets[a] & item_baskets[b]))
        for a, b in itertools.combinations(sorted(item_baskets), 2)
        if len(item_baskets[a] & item_baskets[b])
        >= max(least, share * len(item_baskets[a]), share * len(item_baskets[b]))
    ]
    df = table(
        rows + rows[:50] + [(None, "i1"), ("b1", None)],
        buyer="string",
        product="string",
    )
    min_support = F.greatest(F.lit(least), F.ceil(F.col("owners") * share))
    pairs_df = find_frequent_pairs(
        Baskets.of(df, "buyer", "product"), min_support, bulk_size=5
    )
    assert expected
    assert_same_rows(
        pairs_df.select(
            F.least("label_a", "label_b"), F.greatest("label_a", "label_b"), "shared"
        ),
        expected,
    )
    expected_directed = [
        (a, b, len(item_baskets[a] & item_baskets[b]))
        for a, b in itertools.permutations(item_baskets, 2)
        if len(item_baskets[a] & item_baskets[b])
        >= max(least, share * len(item_baskets[a]))
    ]
    directed_pairs_df = find_directed_frequent_pairs(
        Baskets.of(df, "buyer", "product"), min_support, bulk_size=5
    )
    assert_same_rows(
        directed_pairs_df.select("label_a", "label_b", "shared"), expected_directed
    )


def test_bulk_baskets_add_no_candidate_pairs(spark, monkeypatch):
    """Each of 1,000 items appears in 20 bulk baskets containing every item, and in 280 with only its paired item."""
    basket_index = F.col("id") % 300
    item = F.floor(F.col("id") / 300)
    candidate_counts = []
    basket = F.when(basket_index < 20, -1 - basket_index).otherwise(
        F.floor(item / 2) * 300 + basket_index
    )
    original_with_items = baskets._with_items

    def spy_with_items(pairs_df, *args):
        candidate_counts.append(pairs_df.count())
        return original_with_items(pairs_df, *args)

    monkeypatch.setattr(baskets, "_with_items", spy_with_items)
    buyer_baskets = Baskets.of(
        spark.range(300_000).select(basket.alias("buyer"), item.alias("product")),
        "buyer",
        "product",
    )
    assert collect_rows(
        find_directed_frequent_pairs(buyer_baskets, F.ceil(F.col("owners") / 10))
        .groupBy("shared")
        .count()
    ) == [(300, 1000)]
    assert candidate_counts == [1000]


def test_bulk_baskets_are_counted_without_pair_explosion(spark):
    """Generating all item pairs for the two bulk baskets would produce 1.6 billion rows."""
    basket = F.explode(F.array(F.lit(-1), F.lit(-2), F.floor(F.col("id") / 2)))
    pairs_df = find_frequent_pairs(
        Baskets.of(spark.range(40_000).withColumn("buyer", basket), "buyer", "id"),
        F.lit(3),
    )
    assert collect_rows(pairs_df.groupBy("shared").count()) == [(3, 20_000)]


def test_connected_components_on_chain_star_and_ring_graphs(table, rng):
    nodes = rng.sample(range(10_000), 130)
    chain = nodes[:100]
    star = nodes[100:120]
    ring = nodes[120:]
    edges = [
        *itertools.pairwise(chain),
        *((star[0], leaf) for leaf in star),
        *itertools.pairwise(ring + ring),
    ]
    expected = [
        (node, min(component))
        for component in (chain, star, ring)
        for node in component
        if node != min(component)
    ]
    assert_same_rows(connected_components(table(edges, a="long", b="long")), expected)


@pytest.mark.parametrize(
    "senders", [8, 12], ids=["with dead ends", "without dead ends"]
)
def test_page_rank_matches_power_iteration(table, rng, either_join, senders):
    weights = np.zeros((12, 12))
    for source in range(senders):
        weights[source, rng.sample(range(1, 12), 3)] = [1, 2, 7]
    out_weights = weights.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_weights > 0, weights / np.maximum(out_weights, 1), 1 / 12
    )
    scores = np.full(12, 1 / 12)
    for _ in range(6):
        scores = 0.15 / 12 + 0.85 * scores @ transition_matrix
    edges = [(int(a), int(b), int(weights[a, b])) for a, b in np.argwhere(weights)]
    nodes_df = table([(node,) for node in range(12)], node="long")
    result_df = page_rank(
        nodes_df,
        table(edges, source="long", target="long", weight="long"),
        iterations=6,
        damping=0.85,
    )
    assert_same_rows(result_df, enumerate(scores.tolist()))


def test_burst_instants_match_brute_force(table, rng):
    events = [
        (rng.choice("aaab"), f"i{rng.randrange(12)}", rng.randrange(-200, 400))
        for _ in range(500)
    ]
    counts = {
        (
            key,
            time,
            len(
                {
                    item
                    for item, other_time in key_events
                    if time - 10 < other_time <= time
                }
            ),
        )
        for key, key_events in group_by_key(events).items()
        for _, time in key_events
    }
    events_df = table(events, key="string", item="string", at="long")
    windowed_df = events_df.withColumn(
        "period", F.explode(overlapping_periods(F.col("at"), span=10))
    )
    result_df = burst_instants(windowed_df, span=10, min_items=4)
    assert_same_rows(result_df, [row for row in counts if row[2] >= 4])


def test_throttle_events_matches_sequential_scan(table, rng):
    times = {
        "dense": rng.sample(range(-20, 40), 45),
        "sparse": rng.sample(range(200), 25),
        "once": [5],
    }
    previously_emitted = {"dense": -25, "sparse": 100, "once": -14, "gone": 0}
    expected = []
    for key, candidates in times.items():
        last_emitted = -math.inf
        for time in sorted(candidates):
            if time >= last_emitted + 20 and abs(time - previously_emitted[key]) >= 20:
                expected.append((key, time, -time))
                last_emitted = time
    events_df = table(
        [(key, time, -time) for key in times for time in times[key]],
        key="string",
        at="long",
        note="long",
    )
    with scoped_settings(
        events_df.sparkSession, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        assert_same_rows(
            throttle_events(
                events_df,
                table(previously_emitted.items(), key="string", at="long"),
                20,
            ),
            expected,
        )
