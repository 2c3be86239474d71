"""Tests for the growth, pricing, assortment and customer reports against hand-calculated results."""

import pytest

from tests.comparison import assert_same_rows
from tests.shop import day
from tillbook import reports


def test_category_spelling_variants_are_grouped_together(spark, shop):
    for product, spelling in enumerate(
        ["Óptica", " OPTICA ", "O\N{COMBINING ACUTE ACCENT}ptica", "Ópticas", None]
    ):
        shop.product(product, category=spelling)
    shop.basket(range(5))
    kpis_df = reports.monthly_kpis_by_official_category(spark, shop.save()).select(
        "category", "num_lineas", "num_pedidos"
    )
    assert_same_rows(kpis_df.collect(), [("Óptica", 3, 1), (None, 2, 1)])


def test_revenue_bridge_reconciles_month_over_month_change(spark, shop):
    shop.sale(10, day(0), product=1, quantity=10)
    shop.sale(12, day(31), product=1, quantity=7)
    shop.sale(5, day(0), product=2)
    shop.sale(8, day(31), product=3)
    bridge_df = reports.revenue_bridge(spark, shop.save())
    assert_same_rows(
        bridge_df.collect(), [("2024-02", "Despensa", 105, 14, -30, 8, -5, 92)]
    )


def test_like_for_like_sales_exclude_new_stores_and_closed_days(spark, shop):
    for store, day_offset, price in [
        (1, 7, 100),
        (1, 371, 110),
        (1, 8, 500),
        (1, 373, 500),
        (2, 371, 900),
    ]:
        shop.sale(price, day(day_offset), store=store)
    expected = [("2025-01", store, 1, 110, 100, 0.1) for store in (1, None)]
    assert_same_rows(
        reports.like_for_like_sales(spark, shop.save()).collect(), expected
    )


def test_assortment_gaps_include_only_top_products_in_categories_the_store_sells(
    spark, shop
):
    shop.product(9, category="Óptica")
    for store, product, price in [(1, 1, 60), (1, 2, 15), (2, 2, 25), (3, 9, 5)]:
        shop.sale(price, day(450), product, store=store)
    gaps_df = reports.store_assortment_gaps(spark, shop.save())
    assert_same_rows(gaps_df.collect(), [(2, 1, "Despensa", 1, 60, 15.0)])


def test_price_change_impact_compares_four_weeks_before_and_after(spark, shop):
    for price, day_offset in [(9, 0), (9, 50), (11, 100), (12, 440)]:
        shop.price_change(1, price, day(day_offset))
    for day_offset, quantity in [
        (71, 500),
        (72, 20),
        (99, 10),
        (100, 4),
        (127, 6),
        (128, 500),
    ]:
        shop.sale(9, day(day_offset), quantity=quantity)
    assert_same_rows(
        reports.price_change_impact(spark, shop.save()).collect(),
        [(1, day(100), 9, 11, 30, 10, -5.0)],
    )


def test_stockout_requires_unusually_long_sales_gap_for_the_product(spark, shop):
    for day_offset in [*range(20), *range(25, 43)]:
        shop.sale(1, day(day_offset), product=1, quantity=2)
    for day_offset in range(0, 200, 6):
        shop.sale(1, day(day_offset), product=2)
    (stockout,) = reports.suspected_stockouts(spark, shop.save()).collect()
    assert stockout == (1, day(20), day(24), 5, pytest.approx(0.05**5), 10)


def test_active_customers_counts_distinct_customers_in_thirty_day_window(spark, shop):
    for day_offset, customer in [(0, 1), (10, 1), (39, 2), (40, None)]:
        shop.order(day(day_offset), customer=customer)
    active_df = reports.active_customers_30d(spark, shop.save()).drop("store_id")
    assert_same_rows(
        active_df.collect(),
        [(day(0), 1, 1), (day(10), 1, 1), (day(39), 1, 2), (day(40), 0, 1)],
    )
