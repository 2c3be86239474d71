"""Tests for reports and quality checks on small, hand-calculated examples covering ties, nulls and boundaries."""

import math
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.comparison import assert_same_rows
from tests.shop import DEFAULT_RECEIVED_AT, day
from tillbook import models, plans, quality, reports

JANUARY, FEBRUARY, MARCH, APRIL = (date(2024, month, 1) for month in (1, 2, 3, 4))


def test_value_checks_use_inclusive_bounds_and_count_nulls_separately(spark, shop):
    for quantity, discount in [
        (1, "0.35"),
        (0, "0.351"),
        (None, 0),
        (2, None),
        (2, "-0.001"),
    ]:
        shop.line(1, quantity=quantity, discount=discount)
    for order_date, method in [
        (date(2025, 3, 31), "bizum"),
        (date(2025, 4, 1), "Card"),
        (None, ""),
        (JANUARY, None),
    ]:
        shop.order(order_date, method=method)
    shop.product(1, "ÓPT-1", "Óptica", "1.00")
    shop.product(2, "ÓPT-2", "Optica", "0.99")
    shop.product(3, None, "", None)
    expected = [
        ("order_items", "quantity", 5, 1, 1),
        ("order_items", "discount", 5, 1, 2),
        ("shop_orders", "payment_method", 4, 1, 2),
        ("shop_orders", "order_date", 4, 1, 1),
        ("shop_products", "list_price", 3, 1, 1),
        ("shop_products", "category", 3, 0, 2),
        ("shop_products", "name_prefix", 3, 1, 1),
    ]
    assert_same_rows(quality.feed_value_checks(spark, shop.save()).collect(), expected)


def test_daily_store_sales_leave_missing_statistics_null(spark, shop):
    for day_offset, price in enumerate([10, None, 20, 5]):
        shop.sale(price, day(day_offset))
    expected = [
        (1, day(0), 10, 0, None, None),
        (1, day(1), None, 1, 10.0, None),
        (1, day(2), 20, 1, 10.0, None),
        (1, day(3), 5, 2, 15.0, math.sqrt(50)),
    ]
    assert_same_rows(reports.daily_store_sales(spark, shop.save()).collect(), expected)


def test_daily_product_totals_include_duplicates_and_skip_nulls(spark, shop):
    shop.sale("2.50", quantity=2)
    shop.line(order=1, price=1, quantity=-1, copies=2)
    shop.line(order=1, price=None, quantity=7)
    shop.line(order=1, product=99)
    shop.sale(None, None, quantity=None)
    expected = [(day(0), 1, "DES-1", 7, 3), (None, 1, "DES-1", None, None)]
    assert_same_rows(
        reports.daily_product_totals(spark, shop.save()).collect(), expected
    )


def test_category_growth_is_null_for_missing_month_and_divides_by_absolute_baseline(
    spark, shop
):
    shop.product(1, category=None)
    for order_date, quantity in [
        (JANUARY, -2),
        (FEBRUARY, 0),
        (MARCH, 3),
        (date(2025, 1, 1), 1),
    ]:
        shop.sale(10, order_date, quantity=quantity)
    expected = [
        ("2024-01", None, -20, None, None, None, None),
        ("2024-02", None, 0, -20, None, 1.0, None),
        ("2024-03", None, 30, 0, None, None, None),
        ("2025-01", None, 10, None, -20, None, 1.5),
    ]
    assert_same_rows(reports.category_growth(spark, shop.save()).collect(), expected)


def test_city_flows_ignore_case_and_padding_but_not_accents(spark, shop):
    for customer, city in enumerate([" MÁLAGA ", "málaga", "Malaga", " "], start=1):
        shop.add("shop_customers", None, city, None, key=customer, copies=2)
    shop.add("shop_stores", "Centro", "Vado ")
    for buyer, store, price in [
        (1, 1, 10),
        (2, 1, 20),
        (2, 9, 10),
        (3, 1, 0),
        (4, 1, 5),
        (None, 1, 5),
    ]:
        shop.sale(price, None, store=store, customer=buyer)
    expected = [
        ("málaga", "vado", 2, 2, 30, 0.75),
        ("málaga", None, 1, 1, 10, 0.25),
        ("malaga", "vado", 1, 1, 0, None),
        (None, "vado", 2, 1, 10, 1.0),
    ]
    assert_same_rows(
        reports.customer_city_flows(spark, shop.save()).collect(), expected
    )


def test_rfm_scores_are_equal_for_ties_and_exclude_sales_after_report_date(spark, shop):
    report_date = date(2025, 3, 31)
    for customer, days_ago, price in [
        (1, 0, 10),
        (2, 0, 10),
        (3, 5, 4),
        (3, 9, 4),
        (4, 30, 50),
        (4, -1, 900),
    ]:
        shop.sale(price, report_date - timedelta(days_ago), customer=customer)
    expected = [
        (1, 0, 1, 10, 3, 1, 2),
        (2, 0, 1, 10, 3, 1, 2),
        (3, 5, 2, 8, 2, 4, 1),
        (4, 30, 1, 50, 1, 1, 4),
    ]
    assert_same_rows(
        reports.customer_rfm_scores(spark, shop.save()).collect(), expected
    )


def test_discount_bands_include_their_upper_bounds(spark, shop):
    shop.sale(1)
    for discount in (
        "0.001",
        "0.1",
        "0.101",
        "0.2",
        "0.201",
        "0.35",
        "0.351",
        "-0.001",
        None,
    ):
        shop.line(order=1, price=1, quantity=2, discount=discount)
    expected = [
        ("Despensa", band, 2, 4, 4, 2.0, 0.2)
        for band in ("low", "medium", "high", "invalid")
    ]
    expected += [
        ("Despensa", "none", 1, 1, 1, 1.0, 0.1),
        ("Despensa", "unknown", 1, 2, 2, 2.0, 0.1),
    ]
    assert_same_rows(
        reports.discount_band_sales(spark, shop.save()).collect(), expected
    )


def test_discount_regression_returns_nulls_for_zero_variance(spark, shop):
    points_by_category = {
        "rising": [(0, 1), ("0.1", 3), ("0.2", 2), ("0.351", 90), ("0.1", 0)],
        "one discount": [("0.35", 1), ("0.35", 5)],
        None: [(0, 2), ("0.3", 2)],
    }
    order_id = shop.order(None)
    for product, (category, points) in enumerate(points_by_category.items()):
        shop.product(product, category=category)
        for discount, quantity in points:
            shop.line(order_id, product, quantity=quantity, discount=discount)
    expected = [
        ("rising", 3, 1.5, 5.0, 0.25),
        ("one discount", 2, None, None, None),
        (None, 2, 2.0, 0.0, None),
    ]
    assert_same_rows(
        models.discount_response_model(spark, shop.save()).collect(), expected
    )


def test_historic_price_applies_from_effective_date_and_uses_latest_entry(spark, shop):
    shop.price_change(1, 11, day(1))
    shop.price_change(1, 12, day(1), copies=2)
    shop.price_change(1, None, day(2))
    shop.price_change(1, 10, day(3))
    line_ids = [shop.sale(10, day(day_offset)) for day_offset in range(4)]
    markdown_df = reports.markdown_at_historic_prices(spark, shop.save())
    assert_same_rows(markdown_df.collect(), [("2024-01", "Despensa", 4, 1, 34, 30, 4)])
    mispriced_df = quality.historic_price_check(spark, shop.save())
    assert_same_rows(
        mispriced_df.collect(),
        [(line_id, 1, 10, 12, -2, -2) for line_id in line_ids[1:3]],
    )


def test_customer_movement_has_a_row_for_an_empty_month(spark, shop):
    for customer, order_date in [
        (1, JANUARY),
        (2, JANUARY),
        (1, FEBRUARY),
        (None, MARCH),
        (2, APRIL),
        (3, APRIL),
        (4, None),
    ]:
        shop.order(order_date, customer=customer)
    expected = [
        ("2024-01", 2, 2, 0, 0, 0),
        ("2024-02", 1, 0, 1, 0, 1),
        ("2024-03", 0, 0, 0, 0, 1),
        ("2024-04", 2, 1, 0, 1, 0),
    ]
    assert_same_rows(
        reports.monthly_customer_movement(spark, shop.save()).collect(), expected
    )


def test_outlier_day_drivers_share_rank_when_tied(spark, shop):
    for product, category in [(1, "steady"), (2, None), (3, "gone")]:
        shop.product(product, category=category)
    for day_offset, product, price in [
        (0, 1, 10),
        (1, 1, 6),
        (1, 3, 4),
        (2, 1, 28),
        (2, 2, 20),
    ]:
        shop.sale(price, day(day_offset), product)
    expected = [
        ("steady", 28, 8.0, 20.0, 1),
        (None, 20, 0.0, 20.0, 1),
        ("gone", 0, 2.0, -2.0, 3),
    ]
    assert_same_rows(
        reports.outlier_day_drivers(spark, shop.save()).collect(),
        [(1, day(2), *row) for row in expected],
    )


def test_day_at_exactly_three_median_absolute_deviations_is_not_an_outlier(spark, shop):
    cases_by_store = {
        1: ("19", "normal"),
        2: ("19.01", "high"),
        3: ("7", "normal"),
        4: ("6.99", "low"),
    }
    for store, (last_price, _) in cases_by_store.items():
        for week, price in enumerate([10, 12, 14, 16, last_price]):
            shop.sale(price, day(7 * week), store=store)
    rows = reports.outliers_robust_weekday(spark, shop.save()).collect()
    expected = [
        (store, day(28), Decimal(price), 4, 13.0, 2.0, flag)
        for store, (price, flag) in cases_by_store.items()
    ]
    assert_same_rows([row for row in rows if row.n_history == 4], expected)
    assert {row[4:] for row in rows if row.n_history < 4} == {(None, None, "normal")}


def test_payment_methods_are_normalised_and_running_total_resets_monthly(spark, shop):
    shop.product(1)
    for day_offset, method, price in [
        (29, " CARD ", 1),
        (30, "", 2),
        (30, None, 4),
        (30, "Bizum", 8),
        (31, "cash", 16),
    ]:
        shop.line(shop.order(day(day_offset), store=None, method=method), price=price)
    expected = [
        (None, day(29), 1, 0, 0, 0, 0, 1, 1),
        (None, day(30), 0, 0, 0, 8, 6, 14, 15),
        (None, day(31), 0, 16, 0, 0, 0, 16, 16),
    ]
    assert_same_rows(
        reports.payment_mix_by_store(spark, shop.save()).collect(), expected
    )


def test_demand_spike_requires_ten_selling_days_and_quantity_strictly_above_threshold(
    spark, shop
):
    histories = {1: (range(10), 3, 4), 2: (range(-1, 9), 3, 90), 3: (range(30), 2, 2)}
    for product, (day_offsets, baseline_quantity, latest_quantity) in histories.items():
        for day_offset in day_offsets:
            shop.sale(1, day(day_offset), product, baseline_quantity)
        shop.sale(1, day(30), product, latest_quantity)
    spikes_df = reports.product_demand_spikes(spark, shop.save())
    assert_same_rows(
        spikes_df.collect(), [(1, day(30), 4, 10, 1.0, math.sqrt(60 / 29))]
    )


def test_revenue_arrival_curve_uses_later_of_line_and_order_arrival(spark, shop):
    shop.sale(10)
    shop.line(order=1, price=20, at=DEFAULT_RECEIVED_AT + timedelta(hours=12))
    shop.line(shop.order(at=DEFAULT_RECEIVED_AT + timedelta(days=5)), price=10)
    shop.sale(99, None)
    expected = [
        ("2024-01", 0, 1, 10, 0.25),
        ("2024-01", 1, 1, 20, 0.75),
        ("2024-01", 5, 1, 10, 1.0),
    ]
    assert_same_rows(
        quality.revenue_arrival_curve(spark, shop.save()).collect(), expected
    )


def test_reconciliation_assigns_line_to_first_matching_bucket(spark, shop):
    shop.sale(1)
    shop.line(None, None, price=2, copies=2)
    shop.line(1, 99, price=8)
    shop.line(1, price=None, copies=2)
    shop.line(shop.order(None), price=16, copies=3)
    expected = [
        ("no_order", 2, 4),
        ("no_product", 1, 8),
        ("repeat", 3, 32),
        ("no_amount", 1, 0),
        ("no_date", 1, 16),
    ]
    buckets_df = quality.revenue_reconciliation(spark, shop.save())
    assert_same_rows(
        buckets_df.collect(),
        [("2024-01", *row) for row in [*expected, ("clean", 1, 1)]],
    )


def test_cohort_includes_customers_without_purchases_and_excludes_sales_before_signup(
    spark, shop
):
    for key, signup_date in enumerate([day(30), day(0), None], start=1):
        shop.add("shop_customers", None, None, signup_date, key=key, copies=2)
    for customer, order_date, price in [
        (1, day(29), 100),
        (1, day(30), 4),
        (1, MARCH, 6),
        (3, MARCH, 100),
    ]:
        shop.sale(price, order_date, customer=customer)
    expected = [("2024-01", 0, 2, 1, 0.5, 4, 2.0), ("2024-01", 2, 2, 1, 0.5, 6, 5.0)]
    assert_same_rows(
        reports.signup_cohort_retention(spark, shop.save()).collect(), expected
    )


def test_scorecard_ranks_ties_equally_and_keeps_unknown_stores(spark, shop):
    shop.add("shop_stores", "Centro", " VADO")
    for store, customer, price in [
        (1, 1, 15),
        (1, None, 5),
        (None, 1, 20),
        (9, None, 10),
    ]:
        shop.sale(price, store=store, customer=customer)
    expected = [
        ("2024-01", 1, "Centro", " VADO", 20, 2, 1, 10.0, 0.4, 1),
        ("2024-01", None, None, None, 20, 1, 1, 20.0, 0.4, 1),
        ("2024-01", 9, None, None, 10, 1, 0, 10.0, 0.2, 3),
    ]
    assert_same_rows(
        reports.store_monthly_scorecard(spark, shop.save()).collect(), expected
    )


def test_sales_gaps_extend_to_trading_period_boundaries(spark, shop):
    period_end = date(2025, 3, 31)
    for _ in range(2):
        shop.add("shop_stores", None, None)
    for store, order_date in [
        (1, day(1)),
        (1, period_end),
        (2, day(-1)),
        (2, None),
        (9, day(5)),
    ]:
        shop.order(order_date, store)
    expected = [
        (1, day(0), day(0), 1, False),
        (1, day(2), day(454), 453, False),
        (2, day(0), period_end, 456, True),
    ]
    assert_same_rows(reports.store_sales_gaps(spark, shop.save()).collect(), expected)


def test_chain_rank_includes_sales_outside_store_top_ten(spark, shop):
    for product in range(1, 12):
        shop.sale(5, product=product)
    shop.sale(4, product=12)
    shop.sale(2, product=12, store=2)
    expected = [
        ("2024-01", 1, product, "Despensa", 5, 1, 2) for product in range(1, 12)
    ]
    top_products_df = reports.top_products_by_store_category(spark, shop.save())
    assert_same_rows(
        top_products_df.collect(), [*expected, ("2024-01", 2, 12, "Despensa", 2, 1, 1)]
    )


def test_corrections_move_products_into_and_out_of_top_ten(spark, shop):
    line_ids = {
        product: shop.sale(100 - product, None, product) for product in range(1, 12)
    }
    corrected_at = datetime(2024, 2, 1)
    shop.correction(
        line_ids[10], "upsert", corrected_at, order=1, product=10, quantity=1, price=500
    )
    shop.correction(line_ids[10], "delete", corrected_at)
    shop.correction(
        line_ids[2], "upsert", corrected_at, order=1, product=2, quantity=1, price=99
    )
    shop.correction(line_ids[1], "DELETE", corrected_at)
    expected = [
        (2, "changed", 2, 98, 1, 99),
        (10, "left", 10, 90, None, None),
        (11, "entered", None, None, 10, 89),
    ]
    assert_same_rows(
        plans.top_products_restatement(spark, shop.save()).collect(),
        [(None, *row) for row in expected],
    )


def test_revenue_bridge_includes_categories_sold_in_only_one_month(spark, shop):
    for product, category in [(1, "stays"), (2, "vanishes"), (3, "appears")]:
        shop.product(product, category=category)
    shop.sale(10, JANUARY, 1)
    shop.sale(1000, JANUARY, 2)
    shop.sale(12, FEBRUARY, 1, quantity=3)
    shop.sale(300, FEBRUARY, 3)
    rows = reports.revenue_bridge(spark, shop.save()).collect()
    expected = [
        ("2024-02", "stays", 10, 6, 20, 0, 0, 36),
        ("2024-02", "vanishes", 1000, 0, 0, 0, -1000, 0),
        ("2024-02", "appears", 0, 0, 0, 300, 0, 300),
    ]
    assert_same_rows(rows, expected)
    assert sum(sum(row[3:7]) for row in rows) == 336 - 1010


def test_duplicate_orders_requires_identical_lines_and_flags_later_arrival(spark, shop):
    def create_order(*lines, hours=0):
        order_id = shop.order(at=DEFAULT_RECEIVED_AT + timedelta(hours=hours))
        for product, quantity, price in lines:
            shop.line(order_id, product, price, quantity)
        return order_id

    shop.product(1)
    duplicate_id = create_order((1, 1, 10), hours=1)
    original_id = create_order((1, 1, 10))
    create_order((1, 1, 10), (99, 1, 500), (1, 2, None))
    create_order((1, None, None))
    create_order((None, None, "0.01"))
    unpriced_id = create_order((99, 2, None))
    unpriced_duplicate_id = create_order((99, 2, None))
    duplicates_df = quality.duplicate_orders(spark, shop.save()).select(
        "order_id", "duplicate_of", "n_lines", "total"
    )
    assert_same_rows(
        duplicates_df.collect(),
        [
            (duplicate_id, original_id, 1, 10),
            (unpriced_duplicate_id, unpriced_id, 1, 0),
        ],
    )


def test_returns_are_validated_against_purchased_quantity_even_with_null_prices(
    spark, shop
):
    histories = {
        1: [(1, None), (-1, 10)],
        2: [(1, 10), (-100, 10)],
        3: [(2, 10), (-2, 10), (-1, None)],
        4: [(1, 10), (-1, "10.01")],
        5: [(-1, 10), (1, 10)],
    }
    for customer, lines in histories.items():
        for day_offset, (quantity, price) in enumerate(lines):
            shop.sale(price, day(day_offset), quantity=quantity, customer=customer)
    expected = [
        (1, day(1), 1, 10, day(0), None, "ok"),
        (2, day(1), 100, 1000, day(0), 10, "more_than_bought"),
        (3, day(1), 2, 20, day(0), 10, "ok"),
        (3, day(2), 1, 0, day(0), 10, "more_than_bought"),
        (4, day(1), 1, Decimal("10.01"), day(0), 10, "over_refund"),
        (5, day(0), 1, 10, None, None, "no_purchase"),
    ]
    assert_same_rows(
        quality.return_checks(spark, shop.save()).drop("product_id").collect(), expected
    )


def test_stockout_depends_only_on_gap_probability_for_product_with_few_selling_days(
    spark, shop
):
    for product, day_offsets in [
        (1, [*range(6), 60]),
        (2, [*range(6), 20]),
        (3, [0, 400]),
    ]:
        for day_offset in day_offsets:
            shop.sale(1, day(day_offset), product)
    stockouts_df = reports.suspected_stockouts(spark, shop.save())
    assert_same_rows(
        stockouts_df.collect(), [(1, day(6), day(59), 54, (2 / 9) ** 54, 54.0)]
    )


def test_forecast_uses_history_older_than_one_year(spark, shop):
    def get_sunday_forecast():
        forecast_df = models.store_sales_forecast(
            spark, shop.save(), origin=day(420), horizon_days=7
        )
        return forecast_df.filter("weekday(forecast_date) = 6").first().forecast

    for day_offset in (406, 413, 420):
        shop.sale(10, day(day_offset))
    assert get_sunday_forecast() == 0
    shop.sale(10, day(6))
    assert get_sunday_forecast() > 0


def test_seasonality_zero_fills_missing_days_and_requires_full_week_window(spark, shop):
    for day_offset, price in [(0, 7), (3, 14), (7, 28)]:
        shop.sale(price, day(day_offset))
    partial_window_rows = [
        (1, day(day_offset), {0: 7, 7: 28}.get(day_offset, 0), None, None, None)
        for day_offset in (0, 1, 2, 5, 6, 7)
    ]
    full_window_rows = [
        (1, day(3), 14, 3.0, 14 / 3, 3.0),
        (1, day(4), 0, 6.0, 0.0, None),
    ]
    assert_same_rows(
        reports.store_sales_seasonality(spark, shop.save()).collect(),
        partial_window_rows + full_window_rows,
    )
