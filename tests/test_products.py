from decimal import Decimal

from tests.comparison import assert_same_rows
from tests.shop import day
from tillbook import reports
from tillbook.business import REPORT_DAY


def collect_product_ranks(report_df):
    return {row.product_id: row.ranking for row in report_df.collect()}


def test_ties_share_a_rank_and_leave_a_gap(spark, shop):
    for product, price in enumerate([9, 8, 8, 7], start=1):
        shop.sale(price, product=product)
    assert collect_product_ranks(reports.top_products_daily(spark, shop.save())) == {
        1: 1,
        2: 2,
        3: 2,
        4: 4,
    }


def test_top_ten_includes_ties_and_exact10_breaks_ties_by_id(spark, shop):
    for product, price in enumerate([*range(19, 10, -1), 5, 5, 5, 4], start=1):
        shop.sale(price, product=product)
    data_dir = shop.save()
    assert collect_product_ranks(reports.top_products_daily(spark, data_dir)) == {
        n: min(n, 10) for n in range(1, 13)
    }
    assert collect_product_ranks(
        reports.top_products_daily_exact10(spark, data_dir)
    ) == {n: n for n in range(1, 11)}


def test_ranking_uses_exact_decimal_totals(spark, shop):
    for product, price in [(1, "0.10"), (1, "0.20"), (2, "0.30"), (4, "0.01")]:
        shop.sale(price, product=product)
    for product in (3, 4):
        shop.sale("9999999999.99", product=product, quantity=2**31 - 1)
    assert collect_product_ranks(reports.top_products_daily(spark, shop.save())) == {
        4: 1,
        3: 2,
        1: 3,
        2: 3,
    }


def test_null_totals_rank_after_negative_totals(spark, shop):
    shop.sale(None, product=1)
    shop.sale(5, product=2, quantity=None)
    shop.sale(5, product=3, quantity=-1)
    assert collect_product_ranks(reports.top_products_daily(spark, shop.save())) == {
        3: 1,
        1: 2,
        2: 2,
    }


def test_ranking_excludes_lines_with_unmatched_order_or_product(spark, shop):
    shop.sale(1, product=1)
    for order, product in [(1, 99), (1, None), (99, 1), (None, 1)]:
        shop.line(order, product, price=500)
    assert_same_rows(
        reports.top_products_daily(spark, shop.save()).collect(),
        [(day(0), 1, "DES-1", 1, 1.0, 1)],
    )


def test_monthly_kpis_distinguish_line_count_from_order_count(spark, shop):
    shop.sale(10)
    shop.line(order=1, price=20)
    data_dir = shop.save()
    assert_same_rows(
        reports.monthly_kpis_by_product(spark, data_dir).collect(),
        [("2024-01", 1, 1, 2, 15.0, 30.0)],
    )
    by_category = reports.monthly_kpis_by_category(spark, data_dir).collect()
    assert_same_rows(by_category, [("2024-01", "Despensa", 1, 2, 1, 15.0, 30.0, 30.0)])


def test_abc_classes_split_exactly_at_cumulative_share_thresholds(spark, shop):
    for product, price in enumerate([80, 15, 5, 0], start=1):
        shop.sale(price, product=product)
    classes_df = reports.product_abc_classes(spark, shop.save()).select(
        "position", "cumulative_share", "abc_class"
    )
    assert_same_rows(
        classes_df.collect(),
        [(1, 0.8, "A"), (2, 0.95, "B"), (3, 1.0, "C"), (4, None, "C")],
    )


def test_day_without_sales_ends_streak(spark, shop):
    for offset in (0, 1, 3):
        shop.sale(2, day(offset))
    expected = [
        (1, day(0), day(1), 2, 1, Decimal(4)),
        (1, day(3), day(3), 1, 1, Decimal(2)),
    ]
    assert_same_rows(
        reports.top_product_streaks(spark, shop.save()).collect(), expected
    )


def test_dormancy_check_ignores_returns_and_future_sales(spark, shop):
    report_offset = (REPORT_DAY - day(0)).days
    shop.sale(1, day(report_offset - 120), product=1)
    shop.sale(1, day(report_offset - 121), product=2)
    shop.sale(1, day(report_offset), product=2, quantity=-1)
    shop.sale(1, day(report_offset + 1), product=3)
    dormant_df = reports.dormant_products(spark, shop.save()).select(
        "product_id", "idle_days", "units"
    )
    assert_same_rows(dormant_df.collect(), [(2, 121, 1), (3, None, 0)])
