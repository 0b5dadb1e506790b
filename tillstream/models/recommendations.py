"""Product recommendations based on co-purchase association rules."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.analytics.products import MIN_SHARED_BUYERS
from tillstream.functions.times import timestamp_lit
from tillstream.operators.baskets import Baskets, find_directed_frequent_pairs
from tillstream.operators.frames import union_all
from tillstream.operators.joins import join_dimension
from tillstream.operators.ranking import with_global_row_number, top_rows_per_group

# Keep a rule only if at least this fraction of the antecedent's buyers also ordered the consequent.
MIN_CONFIDENCE = 0.1
# Smoothing term added to the confidence denominator to down-weight rules based on few buyers.
_PRIOR_BUYERS = 10


def recommend_products(
    bronze: DataFrame, cutoff: datetime, top_k: int = 5
) -> DataFrame:
    """For each buyer seen before `cutoff`, return the `top_k` highest-scoring products they hadn't yet ordered.

    A product's score is the fraction of all buyers who ordered it, plus the confidence of every rule
    that recommends it from one of the buyer's products. The top k is exact without scoring every
    product, because a product with no matching rule is ranked on popularity alone.
    """
    baskets = Baskets.of(
        bronze.filter(F.col("event_time") < timestamp_lit(cutoff)), "user_id", "product"
    )
    purchased = baskets.contents.select("basket", "item")
    rule_candidates = join_dimension(
        purchased, mine_association_rules(baskets), "item"
    ).select("basket", F.col("suggested").alias("item"), "owners", "confidence")
    candidates = union_all(
        [
            rule_candidates,
            _get_popular_candidates(baskets, top_k),
            purchased.withColumn("is_owned", F.lit(True)),
        ]
    )
    score = F.zeroifnull(F.sum("confidence")) + F.max("owners") / max(
        baskets.sizes.count, 1
    )
    scored = (
        candidates.groupBy("basket", "item")
        .agg(score.alias("score"), F.bool_or("is_owned").alias("is_owned"))
        .filter(F.col("is_owned").isNull())
    )
    top_items = top_rows_per_group(
        scored, "basket", [F.desc("score"), F.asc("item")], top_k
    )
    recommendations = join_dimension(top_items, baskets.items, "item").select(
        "basket", "position", "label", "score"
    )
    return recommendations.toDF("user_id", "position", "product", "score")


def mine_association_rules(baskets: Baskets) -> DataFrame:
    """Return (item, suggested, suggested item's buyer count, confidence) for rules that meet the thresholds."""
    confidence = F.col("shared") / (F.col("owners_a") + _PRIOR_BUYERS)
    min_support = F.greatest(
        F.lit(MIN_SHARED_BUYERS),
        F.floor(MIN_CONFIDENCE * (F.col("owners") + _PRIOR_BUYERS)),
    )
    rules = find_directed_frequent_pairs(baskets, min_support).filter(
        confidence >= MIN_CONFIDENCE
    )
    return rules.select("item_a", "item_b", "owners_b", confidence).toDF(
        "item", "suggested", "owners", "confidence"
    )


def _get_popular_candidates(baskets: Baskets, top_k: int) -> DataFrame:
    """Return enough of the most popular items per basket to leave `top_k` after excluding its own items."""
    ranked_items = with_global_row_number(
        baskets.items.rows.select("item", "owners"), [F.desc("owners"), F.asc("item")]
    )
    rank = F.explode(F.sequence(F.lit(1), (F.col("size") + top_k).cast("int"))).alias(
        "position"
    )
    popular = join_dimension(
        baskets.sizes.rows.select("basket", rank),
        baskets.items.bounding(ranked_items),
        "position",
    )
    return popular.drop("position")
