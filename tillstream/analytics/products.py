"""Product analytics: best sellers, co-purchase associations, affinity groups and PageRank."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.analytics.buyers import filter_attributable_orders
from tillstream.functions.money import finite_sum, revenue_ratio, sum_or_zero
from tillstream.operators.baskets import Baskets, find_frequent_pairs
from tillstream.operators.frames import materialize
from tillstream.operators.graphs import connected_components, page_rank
from tillstream.operators.joins import Dimension, join_dimension
from tillstream.operators.ordered import get_consecutive_pairs
from tillstream.operators.ranking import with_global_row_number, top_rows_per_group

# Minimum support: pairs with fewer shared buyers are treated as noise.
MIN_SHARED_BUYERS = 3


def top_products_by_category(bronze: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each category's `top_n` products by revenue, with their cumulative share of category revenue."""
    sales = materialize(
        bronze.filter(F.col("category").isNotNull() & F.col("product").isNotNull())
        .groupBy("category", "product")
        .agg(
            F.count("*").alias("orders"),
            sum_or_zero("quantity").alias("units"),
            F.round(finite_sum("amount"), 2).alias("revenue"),
        )
    )
    category_totals = sales.groupBy("category").agg(
        F.sum("revenue").alias("category_revenue")
    )
    top_products = top_rows_per_group(
        sales, "category", [F.desc("revenue"), F.asc("product")], top_n
    )
    cumulative_revenue = F.sum("revenue").over(
        Window.partitionBy("category").orderBy("position")
    )
    share = revenue_ratio(cumulative_revenue, F.col("category_revenue")).alias(
        "cumulative_share"
    )
    return top_products.join(category_totals, "category").select(
        "category", "position", "product", "orders", "units", "revenue", share
    )


def associated_pairs(bronze: DataFrame, support_denominator: int = 2000) -> DataFrame:
    """Find product pairs with support of at least 1 / `support_denominator` and at least `MIN_SHARED_BUYERS` buyers.

    `lift` is the ratio of observed shared buyers to the number expected if the products were independent.
    """
    baskets = Baskets.of(bronze, "user_id", "product")
    buyer_count = baskets.sizes.count
    pairs = find_frequent_pairs(
        baskets, F.lit(max(MIN_SHARED_BUYERS, -(-buyer_count // support_denominator)))
    )
    items = [
        F.struct(
            F.col(f"label_{side}").alias("label"),
            F.col(f"owners_{side}").alias("owners"),
        )
        for side in "ab"
    ]
    first = F.least(*items)
    second = F.greatest(*items)
    return pairs.select(
        first["label"].alias("product_a"),
        second["label"].alias("product_b"),
        F.col("shared").alias("shared_buyers"),
        first["owners"].alias("buyers_a"),
        second["owners"].alias("buyers_b"),
        (
            F.col("shared")
            * float(buyer_count)
            / (F.col("owners_a").cast("double") * F.col("owners_b"))
        ).alias("lift"),
    )


def affinity_groups(bronze: DataFrame, jaccard_denominator: int = 10) -> DataFrame:
    """Group products into connected components, using the minimum product name as each group's ID.

    Two products are connected if they share at least `MIN_SHARED_BUYERS` buyers and the Jaccard
    similarity of their buyer sets is at least 1 / `jaccard_denominator`.
    """
    baskets = Baskets.of(bronze, "user_id", "product")
    min_support = F.greatest(
        F.lit(MIN_SHARED_BUYERS), F.ceil(F.col("owners") / jaccard_denominator)
    )
    union_size = F.col("owners_a") + F.col("owners_b") - F.col("shared")
    edges = find_frequent_pairs(baskets, min_support).filter(
        F.col("shared") * jaccard_denominator >= union_size
    )
    components = connected_components(
        edges.select("item_a", "item_b")
    ).withColumnRenamed("node", "item")
    members = baskets.items.rows.join(components, "item", "left").select(
        F.col("label").alias("product"), F.coalesce("root", "item").alias("root")
    )
    groups = members.groupBy("root").agg(
        F.min("product").alias("group_id"), F.count("*").alias("group_size")
    )
    return join_dimension(members, groups, "root").drop("root")


def product_pagerank(
    bronze: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank on the graph of product transitions between each buyer's consecutive orders.

    Products are assigned integer IDs in name order, so integers are shuffled and sorted instead of strings.
    """
    orders = filter_attributable_orders(bronze).filter(F.col("product").isNotNull())
    product_ids = with_global_row_number(
        orders.select("product").distinct(), [F.asc("product")]
    )
    products = Dimension.of(
        product_ids.select("product", F.col("position").cast("long").alias("node"))
    )
    steps = join_dimension(orders, products, "product").select(
        "user_id", F.struct("event_time", "node").alias("step")
    )
    edges = materialize(
        # `steps` is read more than once, so materialize it after a non-broadcast join to avoid repeating the shuffle.
        get_consecutive_pairs(
            steps if products.fits_broadcast else materialize(steps), "user_id", "step"
        )
        .select(
            F.col("earlier.node").alias("source"), F.col("later.node").alias("target")
        )
        .filter(F.col("source") != F.col("target"))
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )
    in_weights = edges.groupBy(F.col("target").alias("node")).agg(
        F.sum("weight").alias("in_weight")
    )
    scores = page_rank(products.rows, edges, iterations, damping)
    ranked = products.rows.join(scores, "node").join(in_weights, "node", "left")
    return ranked.select(
        "product", F.zeroifnull("in_weight").alias("in_weight"), "score"
    )
