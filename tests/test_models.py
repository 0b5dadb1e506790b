"""Model tests covering holdout accuracy, data leakage, and edge-case or sparse input."""

import math
import random
from collections import Counter
from datetime import timedelta
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.builders import MIDNIGHT, timestamp_at, make_bronze_df, make_df, order
from tests.comparison import assert_same_rows
from tillstream.models import (
    anomalies,
    demand,
    imputation,
    recommendations,
    repurchase,
    segments,
)
from tillstream.plans import predictions
from tillstream.plans.predictions import BACKTEST_CUTOFF as CUTOFF
from tillstream.schemas import CATEGORY_PRICES_SCHEMA
from tillstream.sources import datasets

WEEK = timedelta(days=7)


@pytest.fixture(params=["small_shop", "large_shop"])
def shop(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def shop_orders(shop):
    return pd.read_parquet(f"{shop}/bronze_orders.parquet")


@pytest.fixture
def awkward_orders(spark, awkward_shop):
    return datasets.bronze_orders(spark, awkward_shop)


@pytest.fixture
def categories(spark):
    return make_df(
        spark, [{"category": "Home"}, {"category": "Toys"}], CATEGORY_PRICES_SCHEMA
    )


def filter_before_cutoff(orders_df):
    return orders_df.where(F.col("event_time") < F.lit(CUTOFF))


def build_baskets(orders_pdf):
    return (
        orders_pdf.dropna(subset=["user_id", "product"])
        .groupby("user_id")["product"]
        .agg(set)
        .to_dict()
    )


def test_segments_converge_with_low_within_cluster_variance(spark, shop, shop_orders):
    buyers_pdf = (
        predictions.buyer_segments(spark, shop)
        .toPandas()
        .set_index("user_id")
        .sort_index()
    )
    valid_pdf = shop_orders.dropna(subset=["user_id", "event_time"])
    last_order_date = (
        valid_pdf["event_time"].dt.floor("D").groupby(valid_pdf["user_id"]).max()
    )
    assert buyers_pdf["orders"].tolist() == valid_pdf.groupby("user_id").size().tolist()
    assert (
        buyers_pdf["idle_days"].tolist()
        == (last_order_date.max() - last_order_date).dt.days.tolist()
    )
    assert np.allclose(
        buyers_pdf["spend"],
        valid_pdf["amount"].clip(lower=0).groupby(valid_pdf["user_id"]).sum(),
    )

    features = np.column_stack(
        [
            np.log1p(buyers_pdf["orders"]),
            np.log1p(buyers_pdf["spend"]),
            buyers_pdf["idle_days"],
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = buyers_pdf["segment"].to_numpy()
    assert set(labels) == set(range(5))
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((features - centroids[labels]) ** 2).sum() <= 0.35 * (features**2).sum()


@pytest.mark.parametrize("amounts", [[], [5.0, 5.0], [5.0, 5.0, math.nan]])
def test_segmentation_handles_fewer_distinct_buyers_than_clusters(spark, amounts):
    orders_df = make_bronze_df(
        spark,
        *(order(user_id=str(n), amount=amount) for n, amount in enumerate(amounts)),
    )
    buyers = segments.segment_buyers(orders_df).collect()
    assert len(buyers) == len(amounts)
    assert len({buyer.segment for buyer in buyers}) == len(
        {buyer.spend for buyer in buyers}
    )


def test_forecast_beats_seasonal_naive_baseline(spark, shop, shop_orders):
    counts = (
        shop_orders.groupby(["category", shop_orders["event_time"].dt.floor("h")])
        .size()
        .to_dict()
    )
    forecast_pdf = predictions.demand_forecast(spark, shop).toArrow().to_pandas()
    keys = list(zip(forecast_pdf["category"], forecast_pdf["hour_start"], strict=True))
    assert (
        len(set(keys))
        == len(keys)
        == 168 * datasets.category_prices(spark, shop).count()
    )
    assert forecast_pdf["actual_orders"].tolist() == [
        counts.get(key, 0) for key in keys
    ]
    baseline = [counts.get((category, hour - WEEK), 0) for category, hour in keys]
    actual = forecast_pdf["actual_orders"]
    assert (actual - forecast_pdf["forecast_orders"]).abs().sum() < (
        actual - baseline
    ).abs().sum()


def test_forecast_has_no_data_leakage_and_handles_empty_history(
    spark, awkward_orders, categories
):
    def run_forecast(orders_df):
        return demand.forecast_demand(orders_df, categories, CUTOFF).drop(
            "actual_orders"
        )

    assert_same_rows(
        run_forecast(awkward_orders), run_forecast(filter_before_cutoff(awkward_orders))
    )
    assert {
        row.forecast_orders
        for row in run_forecast(make_bronze_df(spark, order())).collect()
    } == {0.0}


def test_weekly_profile_captures_seasonality_and_ignores_outlier(spark):
    profile = np.outer([1, 1, 1, 1, 1, 2, 2], np.arange(100, 340, 10)).ravel()
    history = {hour: profile[hour % 168] for hour in range(-3 * 168, 0)} | {-30: 5000}
    hourly_orders_df = spark.createDataFrame(
        pa.table({"hour": list(history), "orders": list(history.values())})
    )
    assert demand.fit_weekly_profile(
        hourly_orders_df, range(min(history), 0)
    ) == pytest.approx(profile, rel=0.02)


def test_imputed_categories_match_catalog(spark, shop, shop_orders):
    imputed_pdf = predictions.category_imputation(spark, shop).toPandas()
    labeled_pdf = imputed_pdf.dropna(subset=["catalog_category"])
    assert len(imputed_pdf) == shop_orders["category"].isna().sum()
    assert (
        labeled_pdf["predicted_category"] == labeled_pdf["catalog_category"]
    ).mean() >= 0.9


@pytest.mark.parametrize(
    "taught",
    [{}, {"Desk Lamp": "Home"}, {"Desk Lamp": "Home", "Red Kite": "Toys", "Kite": "?"}],
)
def test_imputation_always_predicts_valid_category(spark, categories, taught):
    inputs = [
        ("blue KITE", 10.0),
        (None, None),
        ("", math.nan),
        ("unheard of", -1.0),
        ("茶碗", math.inf),
    ]
    orders = [
        order(product=product, category=category)
        for product, category in taught.items()
    ]
    orders += [
        order(product=product, amount=amount, category=None)
        for product, amount in inputs
    ]
    rows = imputation.impute_categories(
        make_bronze_df(spark, *orders), categories
    ).collect()
    assert len(rows) == len(inputs)
    assert all(
        row.predicted_category in ("Home", "Toys") and 0 <= row.confidence <= 1
        for row in rows
    )
    if "Red Kite" in taught:
        assert {row.product: row.predicted_category for row in rows}[
            "blue KITE"
        ] == "Toys"


@pytest.mark.parametrize("shop", ["large_shop"], indirect=True)
def test_recommendations_beat_popularity_baseline(spark, shop, shop_orders):
    train_baskets = build_baskets(shop_orders[shop_orders["event_time"] < CUTOFF])
    holdout_baskets = build_baskets(shop_orders[shop_orders["event_time"] >= CUTOFF])
    buyer_counts = Counter(
        product for basket in train_baskets.values() for product in basket
    )
    ranking = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = [
        (user, p)
        for user in train_baskets
        for p in islice((p for p in ranking if p not in train_baskets[user]), 5)
    ]
    recommended = (
        predictions.product_recommendations(spark, shop)
        .select("user_id", "product")
        .collect()
    )

    def count_hits(pairs):
        return sum(product in holdout_baskets.get(user, ()) for user, product in pairs)

    assert len(set(recommended)) == len(baseline)
    assert not any(product in train_baskets[user] for user, product in recommended)
    assert count_hits(recommended) > 1.5 * count_hits(baseline)


def test_recommendations_match_brute_force_top_k(spark):
    rng = random.Random(3)
    products = [f"p{i}" for i in range(20)]
    baskets = {
        f"u{n}": {rng.choice(products), *rng.sample(products[n % 4 :: 4], n % 3 + 1)}
        for n in range(60)
    }
    baskets |= {"nearly all": set(products[2:]), "all": set(products), "": {""}}
    buyers = {
        p: {user for user in baskets if p in baskets[user]} for p in ["", *products]
    }

    def score_product(user, product):
        ratios = [
            (len(buyers[product] & buyers[purchased]), len(buyers[purchased]) + 10)
            for purchased in baskets[user]
        ]
        return len(buyers[product]) / len(baskets) + sum(
            n / denom for n, denom in ratios if n >= 3 and n / denom >= 0.1
        )

    def get_top_scores(user):
        return sorted(
            (score_product(user, product) for product in buyers.keys() - baskets[user]),
            reverse=True,
        )[:5]

    expected = [
        (user, rank, score)
        for user in baskets
        for rank, score in enumerate(get_top_scores(user), 1)
    ]
    orders = [
        order(user_id=user, product=product)
        for user in baskets
        for product in baskets[user]
    ]
    orders += [
        order(user_id=None),
        order(product=None),
        order(time=None),
        order(time="01:00"),
    ]
    assert_same_rows(
        recommendations.recommend_products(
            make_bronze_df(spark, *orders), timestamp_at("01:00")
        ).drop("product"),
        expected,
    )


def test_repurchase_model_meets_auc_and_calibration_thresholds(
    spark, shop, shop_orders
):
    buyers_pdf = (
        predictions.repeat_purchase_model(spark, shop).toPandas().set_index("user_id")
    )
    event_times = shop_orders["event_time"]
    assert (
        buyers_pdf["past_orders"].to_dict()
        == shop_orders[event_times < CUTOFF].groupby("user_id").size().to_dict()
    )
    repurchased = buyers_pdf.index.isin(
        shop_orders[(event_times >= CUTOFF) & (event_times < CUTOFF + WEEK)]["user_id"]
    )
    assert (buyers_pdf["returned"] == repurchased).all()
    auc = (
        buyers_pdf["probability"].rank()[repurchased].mean()
        - (repurchased.sum() + 1) / 2
    ) / (~repurchased).sum()
    assert auc >= 0.75
    assert buyers_pdf["probability"].mean() == pytest.approx(
        repurchased.mean(), abs=0.1
    )


def test_repurchase_model_has_no_data_leakage(awkward_orders):
    def predict_probabilities(orders_df):
        return repurchase.predict_repurchase(orders_df, CUTOFF).select(
            "user_id", F.round("probability", 6)
        )

    assert_same_rows(
        predict_probabilities(awkward_orders),
        predict_probabilities(filter_before_cutoff(awkward_orders)),
    )


def test_repurchase_model_handles_empty_training_set(spark):
    orders_df = make_bronze_df(
        spark,
        order(time=timestamp_at("23:59", -1)),
        order(time=timestamp_at("00:00", 7)),
        order(user_id="new"),
    )
    assert_same_rows(
        repurchase.predict_repurchase(orders_df, MIDNIGHT), [("u", 1, False, 0.5)]
    )


def test_injected_anomalies_score_highest_with_expected_reason(spark, either_join):
    rng = random.Random(4)
    normal_orders = [
        order(
            f"{user}-{day}",
            timestamp_at("12:00", -day),
            user_id=user,
            product=f"for {user}",
            amount=rng.uniform(8, 12),
        )
        for user in "abcde"
        for day in range(60)
    ]
    anomalous_orders = [
        order("amount", user_id="a", product="for a", amount=1000.0),
        order("amount", user_id="e", product="for e", amount=math.nan),
        order("quantity", user_id="b", product="for b", quantity=40),
        order("product", user_id="c", product="for d"),
        *(order(f"pace {i}", user_id="d", product="for d") for i in range(8)),
    ]
    scored = (
        anomalies.score_orders(make_bronze_df(spark, *normal_orders, *anomalous_orders))
        .orderBy(F.desc("anomaly_score"))
        .collect()
    )
    assert all(
        row.order_id.startswith(row.main_reason)
        for row in scored[: len(anomalous_orders)]
    )


def test_anomaly_scores_are_finite_for_edge_case_orders(awkward_orders):
    scores = anomalies.score_orders(awkward_orders).select("anomaly_score").collect()
    assert len(scores) == awkward_orders.count()
    assert all(0 <= score < math.inf for (score,) in scores)


def test_forecast_uses_full_order_history(spark, categories):
    old_orders = [
        order(time=CUTOFF - 30 * WEEK + timedelta(hours=hour)) for hour in range(168)
    ]
    forecast_df = demand.forecast_demand(
        make_bronze_df(spark, *old_orders), categories, CUTOFF
    ).where("category = 'Home'")
    assert [row.forecast_orders for row in forecast_df.collect()] == pytest.approx(
        [1.0] * 168
    )


def test_splitting_hot_keys_preserves_anomaly_scores(
    awkward_orders, without_broadcasts, monkeypatch, capsys
):
    scores_df = anomalies.score_orders(awkward_orders)
    scores_df.explain("formatted")
    exchanges = [
        node for node in capsys.readouterr().out.split("\n\n") if ") Exchange" in node
    ]
    assert sum("event_time#" in node for node in exchanges) == 2
    for is_hot_buyer, is_hot_burst in ((False, False), (True, False), (True, True)):
        monkeypatch.setattr(
            anomalies,
            "hot_keys",
            lambda *_, flags=(is_hot_buyer, is_hot_burst): list(map(F.lit, flags)),
        )
        assert_same_rows(
            anomalies.score_orders(awkward_orders).drop("main_reason"),
            scores_df.drop("main_reason"),
        )
