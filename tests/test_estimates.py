"""Test sketch-based estimates and samples against exact results."""

import bisect
import math
from collections import defaultdict
from itertools import combinations

import pytest

from tests.comparison import assert_same_rows, query
from tests.shop import day
from tillbook import reports

SALE_LINES_SQL = "order_items JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)"
MONTH_SQL = "strftime(order_date, '%Y-%m')"


@pytest.fixture(params=["awkward", "sample"])
def data(request, awkward_data, sample_data):
    return awkward_data if request.param == "awkward" else sample_data(0.1)


def test_approx_unique_customers_at_every_grouping_level(spark, data):
    levels = ["month_category", "month", "category", "all"]
    sql = f"""SELECT grouping(month, category), month, category, count(*), count(DISTINCT customer_id)
        FROM (SELECT *, {MONTH_SQL} AS month FROM {SALE_LINES_SQL} WHERE customer_id IS NOT NULL AND order_date IS NOT NULL)
        GROUP BY CUBE (month, category)"""
    exact_counts = {
        (levels[level], *key): n_customers
        for level, *key, n_customers in query(data, sql)
    }
    estimates = reports.approx_unique_customers(spark, data).collect()
    assert_same_rows([row[:4] for row in estimates], exact_counts)
    for *key, estimate in estimates:
        assert estimate == pytest.approx(exact_counts[tuple(key)], rel=0.05, abs=2)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data):
    sql = f"""SELECT {MONTH_SQL}, category, list_sort(list(quantity::DECIMAL(24, 0) * unit_price)) FROM {SALE_LINES_SQL}
        WHERE quantity IS NOT NULL AND unit_price IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2"""
    amounts_by_group = {
        (month, category, len(amounts)): amounts
        for month, category, amounts in query(data, sql)
    }
    estimates = reports.approx_line_amount_quantiles(spark, data).collect()
    assert_same_rows([row[:3] for row in estimates], amounts_by_group)
    for row in estimates:
        amounts, tolerance = amounts_by_group[row[:3]], 0.001 * row.n_lines + 1
        assert row.p50 <= row.p90 <= row.p99
        for quantile, value in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            min_rank = bisect.bisect_left(amounts, value) + 1
            max_rank = bisect.bisect_right(amounts, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * row.n_lines
                <= max_rank + tolerance
            )


def assert_heavy_hitters_are_found(spark, data):
    sql = """SELECT strftime(received_at, '%Y-%m') AS month, product_id, count(*),
            sum(count(*)) OVER (PARTITION BY month)
        FROM order_items WHERE product_id IS NOT NULL GROUP BY 1, 2"""
    exact_counts = {
        (month, product): (n, total) for month, product, n, total in query(data, sql)
    }
    estimates = {
        row[:2]: row for row in reports.approx_heavy_products(spark, data).collect()
    }
    assert {key for key, (n, total) in exact_counts.items() if 100 * n >= total} <= set(
        estimates
    )
    for key, row in estimates.items():
        n, total = exact_counts[key]
        assert (
            row.month_lines == total
            and n >= 0.008 * total
            and abs(row.lines_estimate - n) <= 0.002 * total
        )


def test_finds_heavy_hitters(spark, data):
    assert_heavy_hitters_are_found(spark, data)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark, shop):
    for i in range(100_000):
        shop.line(order=1, product=-1 if i % 100 == 0 else -2 if i % 127 == 1 else i)
    assert_heavy_hitters_are_found(spark, shop.save())


def assert_overlaps_are_close(spark, data):
    sql = "SELECT store_id, list(customer_id) FROM shop_orders WHERE store_id + customer_id IS NOT NULL GROUP BY 1"
    customers_by_store = {
        store: set(customers) for store, customers in query(data, sql)
    }
    estimates = reports.approx_store_overlap(spark, data).collect()
    assert_same_rows(
        [row[:2] for row in estimates], combinations(sorted(customers_by_store), 2)
    )
    for a, b, union_estimate, intersection_estimate in estimates:
        union_size = len(customers_by_store[a] | customers_by_store[b])
        assert (union_estimate, intersection_estimate) == pytest.approx(
            (union_size, len(customers_by_store[a] & customers_by_store[b])),
            abs=max(2, 0.05 * union_size),
        )
        assert 0 <= intersection_estimate <= union_estimate


def test_store_overlap_is_within_tolerance(spark, data):
    assert_overlaps_are_close(spark, data)


def test_store_overlap_when_cardinality_exceeds_sketch_capacity(spark, shop):
    for store, customers in enumerate(
        [range(60_000), range(40_000, 90_000), range(-5, 0)]
    ):
        for customer in customers:
            shop.order(store=store, customer=customer)
    assert_overlaps_are_close(spark, shop.save())


def test_audit_sample_draws_uniformly_from_every_stratum(spark, data):
    sql = f"SELECT store_id, {MONTH_SQL}, list(order_id ORDER BY order_id) FROM shop_orders GROUP BY 1, 2"
    strata = {(store, month): orders for store, month, orders in query(data, sql)}
    draws_by_stratum = defaultdict(list)
    relative_ranks = []
    for row in reports.order_audit_sample(spark, data).orderBy("order_id").collect():
        orders = strata[row.store_id, row.month]
        draws_by_stratum[row.store_id, row.month].append(row.draw)
        relative_ranks.append((orders.index(row.order_id) + 0.5) / len(orders))
        assert (row.stratum_size, row.weight) == (
            len(orders),
            len(orders) / min(5, len(orders)),
        )
    assert draws_by_stratum == {
        stratum: [1, 2, 3, 4, 5][: len(orders)] for stratum, orders in strata.items()
    }
    assert abs(sum(relative_ranks) / len(relative_ranks) - 0.5) <= 2 / math.sqrt(
        len(relative_ranks)
    )


def test_audit_sample_is_independent_of_row_order(spark, shop):
    for i in range(200):
        shop.order(day(i % 60))
    expected = reports.order_audit_sample(spark, shop.save()).collect()
    shop.rows["shop_orders"].reverse()
    assert_same_rows(reports.order_audit_sample(spark, shop.save()).collect(), expected)
