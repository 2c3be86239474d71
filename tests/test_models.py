"""Validate models against holdout data, brute-force reference implementations and synthetic cases."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from tests.awkward import build_edge_case_shop
from tests.comparison import assert_same_rows, query
from tests.shop import day
from tillbook import models
from tillbook.models.forecast import FORECAST_ORIGIN
from tillbook.models.recommendations import CHAIN_PRIOR_PRODUCTS, recommend

SALE_LINES_SQL = "order_items JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)"


@pytest.mark.parametrize(
    "job, first_unseen_day, columns",
    [
        (
            models.store_sales_forecast,
            date(2025, 3, 4),
            ["store_id", "forecast_date", "forecast"],
        ),
        (
            models.customer_churn_scores,
            date(2025, 1, 1),
            ["customer_id", "churn_probability"],
        ),
        (
            models.product_recommendations,
            date(2025, 1, 1),
            ["customer_id", "position", "product_id", "score"],
        ),
    ],
)
def test_holdout_sales_do_not_leak_into_training(
    spark, tmp_path, job, first_unseen_day, columns
):
    shop = build_edge_case_shop(tmp_path)
    before = job(spark, shop.save()).select(columns).collect()
    for i in range(60):
        shop.sale(
            500, first_unseen_day + timedelta(i % 3), i % 30, store=i % 4, customer=i
        )
    assert_same_rows(job(spark, shop.save()).select(columns).collect(), before)


@pytest.mark.parametrize("scale", [0.01, 0.1])
def test_forecast_beats_seasonal_naive_baseline(spark, sample_data, scale):
    rows = models.store_sales_forecast(spark, sample_data(scale)).collect()
    total_abs_error = sum(abs(row.forecast - float(row.actual)) for row in rows)
    assert total_abs_error < 0.9 * float(
        sum(abs(row.baseline - row.actual) for row in rows)
    )
    assert sum(row.forecast for row in rows) == pytest.approx(
        float(sum(row.actual for row in rows)), rel=0.15
    )


def test_forecast_actuals_and_baselines_match_sql(spark, awkward_data):
    sql = f"""SELECT store_id, order_date, sum(quantity::DECIMAL(24, 0) * unit_price) AS total FROM {SALE_LINES_SQL}
        WHERE store_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2 HAVING total IS NOT NULL"""
    sales = {
        (store, (sale_date - FORECAST_ORIGIN).days): total
        for store, sale_date, total in query(awkward_data, sql)
    }
    expected = [
        (
            store,
            FORECAST_ORIGIN + timedelta(step),
            sales.get((store, step), 0),
            sales.get((store, -(-step % 7)), 0),
        )
        for store in {store for store, offset in sales if -28 < offset <= 0}
        for step in range(1, 29)
    ]
    rows = models.store_sales_forecast(spark, awkward_data).collect()
    assert_same_rows([row[:4] for row in rows], expected)
    assert all(0 <= row.forecast < math.inf for row in rows)


def test_forecast_is_robust_to_spike_and_past_store_closure(spark, shop):
    for days_ago in [*range(20), *range(50, 200)]:
        sale_date = FORECAST_ORIGIN - timedelta(days_ago)
        if sale_date.weekday() != 6:
            shop.sale(90_000 if days_ago == 3 else 100, sale_date)
    for row in models.store_sales_forecast(spark, shop.save()).collect():
        assert row.forecast == pytest.approx(
            0 if row.forecast_date.weekday() == 6 else 100, abs=6
        )


def roc_auc(scores, labels):
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


@pytest.mark.parametrize("scale", [0.01, 0.1])
def test_churn_model_beats_recency_and_base_rate_baselines(spark, sample_data, scale):
    pdf = pd.DataFrame(
        row.asDict()
        for row in models.customer_churn_scores(spark, sample_data(scale)).collect()
    )
    assert roc_auc(pdf.churn_probability, pdf.churned) > roc_auc(
        pdf.recency_days, pdf.churned
    )
    assert ((pdf.churn_probability - pdf.churned) ** 2).mean() < pdf.churned.var(ddof=0)


def test_churn_features_and_labels_match_sql(spark, awkward_data):
    sql = """SELECT customer_id, count(*) FILTER (order_date <= '2024-12-31') AS n_orders,
            DATE '2024-12-31' - max(order_date) FILTER (order_date <= '2024-12-31'),
            count(*) FILTER (order_date BETWEEN '2025-01-01' AND '2025-03-31') = 0
        FROM shop_orders WHERE customer_id IS NOT NULL GROUP BY 1 HAVING n_orders > 0"""
    rows = models.customer_churn_scores(spark, awkward_data).collect()
    assert_same_rows([row[:4] for row in rows], query(awkward_data, sql))
    assert all(0 <= row.churn_probability <= 1 for row in rows)


def test_churn_probability_defaults_to_half_without_training_data(spark, shop):
    shop.order(date(2024, 12, 30))
    assert_same_rows(
        models.customer_churn_scores(spark, shop.save()).collect(),
        [(1, 1, 1, True, 0.5)],
    )


@pytest.mark.parametrize("tables", ["awkward", "sample"])
def test_segments_are_a_stable_k_means_solution(
    spark, awkward_data, sample_data, output, tables
):
    data_dir = awkward_data if tables == "awkward" else sample_data(0.01)
    sql = f"SELECT customer_id, category FROM {SALE_LINES_SQL} WHERE customer_id IS NOT NULL AND category IS NOT NULL"
    counts = pd.crosstab(*map(pd.Series, zip(*query(data_dir, sql))))
    profiles = counts.div(counts.sum(axis=1), axis=0).to_numpy()

    rows = sorted(models.customer_segments(spark, data_dir, output).collect())
    segments = np.array([row.segment for row in rows])
    centroids = np.array(
        [profiles[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), segments]
    assert_same_rows(
        rows, zip(counts.index, counts.sum(axis=1), segments, assigned_distances)
    )
    assert set(segments) == set(range(5))
    assert (assigned_distances <= distances.min(axis=1) + 1e-12).mean() >= 0.95

    stored = (
        spark.read.parquet(f"{output}/segment_profiles").drop("category_id").collect()
    )
    expected = [
        (s, sum(segments == s), *share)
        for s in range(5)
        for share in zip(counts.columns, centroids[s])
    ]
    assert_same_rows(stored, expected)
    assert_same_rows(models.customer_segments(spark, data_dir).collect(), rows)


@pytest.mark.parametrize("n_profiles", [1, 5, 6])
def test_segments_with_few_distinct_profiles(spark, shop, n_profiles):
    shop.product(2, category="Óptica")
    for customer in range(3 * n_profiles):
        shop.basket(
            ([1] + [2] * (customer % n_profiles)) * (1 + customer // n_profiles),
            customer=customer,
        )
    rows = models.customer_segments(spark, shop.save()).collect()
    assert {row.segment for row in rows} == set(range(min(5, n_profiles)))
    assert (
        len({(row.customer_id % n_profiles, row.segment) for row in rows}) == n_profiles
    )


def test_recommendations_match_brute_force_scoring(spark):
    rng = random.Random(2)
    category = {
        product: rng.choice(["a", "a", "b", "c", None]) for product in range(60)
    }
    history = {
        customer: set(rng.choices(range(60), range(60, 0, -1), k=rng.randint(1, 15)))
        for customer in range(80)
    }
    history |= {80: set(range(60)), 81: set(range(57)), 82: {0}}
    buyer_counts = Counter(
        product for products in history.values() for product in products
    )
    eligible = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )[5:]

    def score(seen, product):
        same_category = {
            other for other in eligible if category[other] == category[product]
        }
        share = len(seen & same_category) / sum(
            buyer_counts[other] for other in same_category
        )
        share += CHAIN_PRIOR_PRODUCTS / sum(buyer_counts[other] for other in eligible)
        return (
            buyer_counts[product]
            * share
            / (len(seen.intersection(eligible)) + CHAIN_PRIOR_PRODUCTS)
        )

    expected = [
        (customer, position, product, score(seen, product))
        for customer, seen in history.items()
        for position, product in enumerate(
            sorted(set(eligible) - seen, key=lambda p: (-score(seen, p), p))[:10], 1
        )
    ]
    pairs = [
        (customer, product)
        for customer, products in history.items()
        for product in products
    ]
    purchases_df = spark.createDataFrame(pairs, "customer_id bigint, product_id bigint")
    products_df = spark.createDataFrame(
        list(category.items()), "product_id bigint, category string"
    )
    assert_same_rows(
        recommend(purchases_df, products_df, n_staples=5).collect(), expected
    )


def test_recommendations_beat_popularity_baseline(spark, sample_data):
    sql = f"""SELECT DISTINCT order_date >= '2025-01-01', customer_id, product_id FROM {SALE_LINES_SQL}
        WHERE customer_id IS NOT NULL AND order_date IS NOT NULL"""
    train = defaultdict(set)
    holdout = defaultdict(set)
    for is_holdout, customer, product in query(sample_data(0.1), sql):
        (holdout if is_holdout else train)[customer].add(product)
    buyer_counts = Counter(
        product for products in train.values() for product in products
    )
    popular = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline_hits = sum(
        len(
            holdout[customer].intersection(
                [p for p in popular[20 : len(seen) + 30] if p not in seen][:10]
            )
        )
        for customer, seen in train.items()
    )
    rows = models.product_recommendations(spark, sample_data(0.1)).collect()
    assert Counter(row.customer_id for row in rows) == dict.fromkeys(train, 10)
    for customer, _, product, _, bought_later in rows:
        assert product not in train[customer] and product not in popular[:20]
        assert bought_later == (product in holdout[customer])
    assert sum(row.bought_later for row in rows) >= 1.4 * baseline_hits


def test_injected_anomalies_rank_near_top(spark, shop):
    rng = random.Random(4)
    shop.product(1, price=10)
    for i in range(1500):
        order = shop.order(day(i % 90))
        for _ in range(rng.randint(1, 6)):
            discount_pct = rng.choice([0, 0, 10, 20])
            shop.line(
                order,
                price=10 - discount_pct // 10,
                quantity=rng.randint(1, 4),
                discount=discount_pct / 100,
            )
    anomalies = [
        {"quantity": 900},
        {"price": 1000},
        {"price": 1, "discount": "0.9"},
        {"quantity": -30},
        {"price": None},
    ]
    anomalous_orders = [shop.order() for _ in anomalies]
    for order, anomaly in zip(anomalous_orders, anomalies):
        shop.line(order, quantity=3, copies=3)
        shop.line(order, **anomaly)

    rows = (
        models.order_anomaly_scores(spark, shop.save()).orderBy("review_rank").collect()
    )
    assert len(rows) == 1505 and rows[0].review_rank == 1
    assert [row.anomaly_score for row in rows] == sorted(
        (row.anomaly_score for row in rows), reverse=True
    )
    reasons = {row.order_id: row.main_reason for row in rows[:15]}
    assert set(anomalous_orders) <= set(reasons)
    assert (reasons[anomalous_orders[2]], reasons[anomalous_orders[4]]) == (
        "max_discount",
        "faulty_lines",
    )
